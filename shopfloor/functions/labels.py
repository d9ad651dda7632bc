"""Categorical labels derived from raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw values of the product export's removed column.
STILL_AVAILABLE = "Still_available"
REMOVED = "Removed"
# The store type of the online shop, and the two channel labels.
WEB_STORE_TYPE = "Web Portal"
WEB_CHANNEL = "Web"
OFFLINE_CHANNEL = "Offline"


def availability_flag(removed: Column) -> Column:
    """True for Still_available, false for Removed, null for anything else (case-sensitive)."""
    return (F.when(removed == STILL_AVAILABLE, F.lit(True))
            .when(removed == REMOVED, F.lit(False)))


def sales_channel(store_type: Column) -> Column:
    """Web for the web portal store type, Offline for every other value, null included."""
    return F.when(store_type == WEB_STORE_TYPE, F.lit(WEB_CHANNEL)).otherwise(F.lit(OFFLINE_CHANNEL))
