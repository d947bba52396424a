"""Approximate queries and ML models. Neither has an exact SQL equivalent."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fallowkeep.models import segments
from fallowkeep.models.scores import LATE_PAYER_SCORE, RETURN_SCORE, ScoringModel
from fallowkeep.models.tiers import TierLearner
from fallowkeep.plans.queue import approximate_candidates, build_guard_bloom_filter
from fallowkeep.policy import DEFAULT_GUARDS, DEFAULT_TIERS
from fallowkeep.queries.common import (
    EXPORTED_AT,
    GUARD_TABLES,
    POLICY_TABLES,
    load_export,
    create_store_from_export,
)
from fallowkeep.reports import estimates
from fallowkeep.sources.schemas import DEPENDENT_TABLES, QUEUE
from fallowkeep.sources.store import Store

# The gap exceeds the prediction horizon, so data after SCORED_AT cannot leak into training.
TRAINED_AT = datetime(2025, 3, 1)
SCORED_AT = datetime(2025, 6, 1)


def approx_guard_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct protected IDs, per guard and overall."""
    tables = load_export(spark, data_dir, *GUARD_TABLES)
    return estimates.approx_guard_cardinality(tables, DEFAULT_GUARDS)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-, 30- and 180-day active account counts for each day of the last year."""
    logons_df = load_export(spark, data_dir, "logons")["logons"]
    end_date = EXPORTED_AT.date()
    return estimates.approx_active_accounts(
        logons_df, end_date - timedelta(days=364), end_date, (7, 30, 180)
    )


def approx_idle_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate idle time percentiles for each tier."""
    tables = load_export(spark, data_dir, "accounts", "logons")
    percentiles = (10, 25, 50, 75, 90, 99)
    return estimates.approx_idle_quantiles(
        tables, DEFAULT_TIERS, EXPORTED_AT, percentiles
    )


def approx_heavy_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with at least 1% of the rows in one of the 4 largest tables."""
    table_names = ("cash_log", "logons", "inventory", "ip_log")
    return estimates.approx_heavy_owners(
        load_export(spark, data_dir, *table_names), table_names
    )


def approx_purge_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from a 10% sample how many dependent rows purging the whole queue would delete."""
    tables = load_export(spark, data_dir, QUEUE, *DEPENDENT_TABLES)
    return estimates.approx_purge_size(tables, DEPENDENT_TABLES)


def approx_safe_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select candidates using a persisted Bloom filter of protected IDs.

    A false positive can only cause an account to be retained, never purged.
    """
    store = create_store_from_export(spark, data_dir, *POLICY_TABLES)
    build_guard_bloom_filter(store)
    return approximate_candidates(store, EXPORTED_AT).select("account_id", "tier")


def return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score idle players by probability of returning, alongside the actual outcome."""
    return _backtest(
        RETURN_SCORE,
        create_store_from_export(spark, data_dir, "accounts", "logons"),
        "returned",
    )


def late_payer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by probability of a first payment, alongside the actual outcome."""
    store = create_store_from_export(
        spark, data_dir, "accounts", "logons", "payments", "cash_log"
    )
    return _backtest(LATE_PAYER_SCORE, store, "converted")


def dormant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dormant accounts into five segments by logons, inventory and idle time."""
    tables = load_export(spark, data_dir, "accounts", "logons", "inventory")
    return segments.segment_dormant_accounts(tables, DEFAULT_TIERS, EXPORTED_AT)


def learned_retention_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn retention tiers and compare them with the current policy on a holdout date.

    The tiers are trained on three dates and adopted only if they perform better on a later
    validation date.
    """
    tables = load_export(spark, data_dir, *POLICY_TABLES, "inventory")
    learner = TierLearner()
    holdout_at, validation_at, last_train_at = (
        EXPORTED_AT - n * learner.horizon for n in (1, 2, 3)
    )
    learned_policy = learner.learn(
        tables, [last_train_at - timedelta(days=60 * n) for n in range(3)]
    )
    adopted_name = (
        "learned"
        if learner.is_better(tables, learned_policy, validation_at)
        else "current"
    )
    report_df = learner.compare(tables, learned_policy, holdout_at)
    return report_df.withColumn("adopted", report_df.policy == adopted_name)


def _backtest(model: ScoringModel, store: Store, label_col: str) -> DataFrame:
    model.train(store, TRAINED_AT)
    scored_df = model.with_outcome(
        model.apply(store, SCORED_AT), store, SCORED_AT, label_col
    )
    return scored_df.select("account_id", label_col, "score")
