"""footfall: user-activity analytics on Spark.

Daily, weekly and monthly active users, duration-aware sessionization,
skew-resistant enrichment joins, data-quality reports, re-delivery merges
and streaming variants, all written as lazy DataFrame functions built
from Spark's own expressions.
"""

__version__ = "0.1.0"
