"""Column -> Column helpers; all are native Spark expressions (no Python UDFs)."""

from chartloom.functions.dates import (chart_calendar, chart_date_from_file, chart_name,
                                       snap_to_thursday)
from chartloom.functions.ids import (is_base62_id, last_uri_segment, normalize_track_id,
                                     strip_unicode_space)

__all__ = [
    "chart_calendar", "chart_date_from_file", "chart_name", "snap_to_thursday",
    "is_base62_id", "last_uri_segment", "normalize_track_id", "strip_unicode_space",
    
]
