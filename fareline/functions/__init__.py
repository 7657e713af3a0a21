"""Column expressions: names, time parts, keys and strict text parsers."""

from fareline.functions.keys import composite_key, qualified_name
from fareline.functions.names import column, require_columns
from fareline.functions.time_parts import TIME_PARTS, quarter_hour_slot, time_part, whole_seconds

__all__ = [
    "TIME_PARTS",
    "column",
    "composite_key",
    "qualified_name",
    "quarter_hour_slot",
    "require_columns",
    "time_part",
    "whole_seconds",
]
