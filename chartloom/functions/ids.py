"""Track-reference parsing.

Chart files reference tracks as ``lyre:track:<id>`` URIs, as web links
``https://open.lyre.example/track/<id>?si=...``, or as bare ids, sometimes
padded with white space. Lookups need the bare 22-character id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# URI scheme prefix of a track reference and the path marker of a web link.
TRACK_URI_PREFIX = "lyre:track:"
TRACK_LINK_MARKER = "open.lyre.example/track/"

# Unicode white space at either end (Java regex with Unicode character classes).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c) -> Column:
    """Trim Unicode white space (tabs, newlines, no-break spaces...) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_track_id(c) -> Column:
    """Bare track id from a URI, a web link or a bare id; null stays null.

    After trimming: a ``lyre:track:`` URI gives the text after its last ':';
    a web link gives the text after the last '/track/', cut at the first '?'
    and then the first '/'; anything else (an album URI, a bare id) is kept.
    """
    t = strip_unicode_space(c)
    after_link = F.substring_index(F.substring_index(
        F.substring_index(t, "/track/", -1), "?", 1), "/", 1)
    return (F.when(t.startswith(TRACK_URI_PREFIX), F.substring_index(t, ":", -1))
            .when(t.contains(TRACK_LINK_MARKER), after_link)
            .otherwise(t))


def last_uri_segment(c) -> Column:
    """Naive id extraction: the untrimmed text after the last ':'."""
    return F.substring_index(_col(c), ":", -1)


def is_base62_id(c) -> Column:
    """True when the value is exactly 22 characters of 0-9, A-Z, a-z."""
    return F.coalesce(_col(c).rlike(r"^[0-9A-Za-z]{22}$"), F.lit(False))
