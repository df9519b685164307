"""Status predicates.

The feed's status is an open set of strings.  Reports compare statuses
exactly (case and spaces matter), as the stored tables hold them; a
canonical form (trimmed, upper case) is offered for inventories.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AVAILABLE = "AVAILABLE"
CHARGING = "CHARGING"
OUT_OF_ORDER = "OUT_OF_ORDER"
UNKNOWN = "UNKNOWN"

# Statuses a plug reading may validly carry.
VALID_PLUG_STATUSES = (AVAILABLE, CHARGING, OUT_OF_ORDER, UNKNOWN)
# Statuses that mean the plug could not serve a vehicle (NULL counts too).
FAULTY_PLUG_STATUSES = (OUT_OF_ORDER, UNKNOWN)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_status(c: Column | str, value: str) -> Column:
    """True only when the status equals ``value`` exactly; NULL gives false."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))


def count_status(c: Column | str, value: str) -> Column:
    """Aggregate: rows whose status equals ``value`` exactly."""
    return F.count_if(is_status(c, value)).cast("long")


def canonical_status(c: Column | str) -> Column:
    """Status with surrounding white space removed and upper-cased."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
