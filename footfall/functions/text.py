"""Text clean-up for attribute grouping (case and surrounding space)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.time import strip_space


def lower_clean(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case; NULL stays NULL."""
    return F.lower(strip_space(c))


def upper_clean(c: Column | str) -> Column:
    """Trim surrounding white space and upper-case; NULL stays NULL."""
    return F.upper(strip_space(c))
