"""Cluster dormant accounts by their past activity."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.times import whole_days
from fallowkeep.operators.candidates import account_tiers, tier_cutoff
from fallowkeep.operators.grouping import count_by_key
from fallowkeep.policy import Tier
from fallowkeep.sources.scratch import Materialized
from fallowkeep.sources.tables import Tables

SEGMENT_FEATURES = ("logon_rows", "inventory_rows", "idle_days")


def build_dormant_features(
    tables: Tables, tiers: Sequence[Tier], as_of: datetime
) -> DataFrame:
    """Compute ``SEGMENT_FEATURES`` for each account last seen before its tier's cutoff."""
    activity_df = (
        tables["logons"]
        .groupBy("account_id")
        .agg(F.count("*").alias("logon_rows"), F.max("seen_at").alias("last_seen_at"))
    )
    inventory_counts_df = count_by_key(
        ["account_id"], inventory_rows=tables["inventory"]
    )
    return (
        account_tiers(tables["accounts"], tiers)
        .join(activity_df, "account_id")
        .filter(F.col("last_seen_at") < tier_cutoff(tiers, as_of))
        .join(inventory_counts_df, "account_id", "left")
        .fillna(0, ["inventory_rows"])
        .withColumn("idle_days", whole_days(F.col("last_seen_at"), as_of))
        .select("account_id", *SEGMENT_FEATURES)
    )


def segment_dormant_accounts(
    tables: Tables,
    tiers: Sequence[Tier],
    as_of: datetime,
    num_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Add a k-means ``segment`` to the output of ``build_dormant_features``.

    Segments are numbered from 1 by increasing idle time. Features are transformed with
    ``log(1 + x)`` and scaled to unit variance, so that neither outliers nor the feature with the
    widest range dominate the clustering.
    """
    dormant_df = Materialized(build_dormant_features(tables, tiers, as_of)).rows
    log_cols = [F.log1p(name) for name in SEGMENT_FEATURES]
    stddevs = (F.when(F.min(col) < F.max(col), F.stddev_pop(col)) for col in log_cols)
    scaled_cols = [
        col / stddev
        for col, stddev in zip(log_cols, dormant_df.agg(*stddevs).first())
        if stddev
    ]
    if not scaled_cols:
        return dormant_df.withColumn("segment", F.lit(1))

    features_df = dormant_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01).fit(features_df)
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    return model.transform(features_df).select(
        *dormant_df.columns, segment_ids[F.col("prediction")].alias("segment")
    )
