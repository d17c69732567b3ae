"""Price tiers of the price mini-dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.labels import col

#: Tier names and their upper bounds: below 20 is Low, below 100 Medium, else High.
TIER_LOW, TIER_MEDIUM, TIER_HIGH, TIER_UNKNOWN = "Low", "Medium", "High", "Unknown"
LOW_BELOW = 20
MEDIUM_BELOW = 100


def price_tier(price: str | Column) -> Column:
    p = col(price)
    return (
        F.when(p < LOW_BELOW, F.lit(TIER_LOW))
        .when(p < MEDIUM_BELOW, F.lit(TIER_MEDIUM))
        .when(p.isNotNull(), F.lit(TIER_HIGH))
    )
