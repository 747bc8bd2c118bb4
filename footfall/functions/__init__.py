"""Column expressions shared by every job: time parsing, epoch seconds,
text clean-up and audit stamps."""

from footfall.functions.time import (
    WALL_TIME_FORMAT,
    action_end_second,
    epoch_second,
    parse_wall_date,
    parse_wall_time,
    strip_space,
)
from footfall.functions.text import lower_clean, upper_clean
from footfall.functions.audit import with_audit_columns

__all__ = [
    "WALL_TIME_FORMAT",
    "action_end_second",
    "epoch_second",
    "lower_clean",
    "parse_wall_date",
    "parse_wall_time",
    "strip_space",
    "upper_clean",
    "with_audit_columns",
]
