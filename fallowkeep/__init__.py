"""Data retention on Spark: delete stale rows, and identify, archive and purge dormant accounts."""

from fallowkeep.policy import (
    DEFAULT_POLICY,
    Age,
    Collection,
    Guard,
    Pacing,
    Policy,
    Tier,
)
from fallowkeep.sources.store import Store
from fallowkeep.sources.tables import Export

__all__ = [
    "DEFAULT_POLICY",
    "Age",
    "Collection",
    "Export",
    "Guard",
    "Pacing",
    "Policy",
    "Store",
    "Tier",
]
