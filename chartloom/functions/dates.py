"""Chart calendar helpers: weekly charts are published for Thursdays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A chart date inside a file name such as regional-vn-weekly-2026-05-28.csv.
FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def chart_date_from_file(c, fallback_date: Column | None = None) -> Column:
    """First YYYY-MM-DD in a file name as a DATE; ``fallback_date``, or null without one, when there is none."""
    s = F.regexp_extract(_col(c), FILE_DATE_PATTERN, 1)
    # The pattern guarantees yyyy-MM-dd, so a plain (fast) cast parses it;
    # try_cast turns impossible dates such as 2026-13-45 into null.
    found = F.when(s != "", s.try_cast("date"))
    return found if fallback_date is None else F.coalesce(found, fallback_date.cast("date"))


def chart_name(c) -> Column:
    """The chart a file belongs to: its name before '-weekly'."""
    return F.substring_index(_col(c), "-weekly", 1)


def snap_to_thursday(c) -> Column:
    """The Thursday on or before a date (idempotent)."""
    d = _col(c)
    # weekday(): Monday = 0 ... Thursday = 3
    return F.date_sub(d, F.pmod(F.weekday(d) - 3, F.lit(7)).cast("int"))


def chart_calendar(anchors: DataFrame, anchor_col: str = "anchor", weeks: int = 52,
                   base_url: str | None = None) -> DataFrame:
    """Expand each anchor into the ``weeks`` Thursdays ending at its snapped date.

    Returns the anchor columns plus ``week_no`` (0 = newest), ``chart_date``
    and, when ``base_url`` is given, ``locator`` = ``<base_url>/<yyyy-MM-dd>``.
    ``weeks <= 0`` yields no rows.
    """
    if weeks <= 0:
        return (anchors.limit(0).withColumn("week_no", F.lit(0))
                .withColumn("chart_date", F.current_date()))
    snapped = snap_to_thursday(F.col(anchor_col))
    out = (anchors
           .withColumn("week_no", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
           .withColumn("chart_date", F.date_sub(snapped, F.col("week_no") * 7)))
    if base_url is not None:
        out = out.withColumn("locator", F.concat_ws("/", F.lit(base_url.rstrip("/")),
                                                    F.date_format("chart_date", "yyyy-MM-dd")))
    return out


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
