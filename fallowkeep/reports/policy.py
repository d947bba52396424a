"""Retention policy reports: current results, what-if analysis and backtests.

All reports ignore nulls in guard columns, so that a blocked purge can still be analyzed.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import first_match, is_true
from fallowkeep.functions.times import cutoff, first_eligible_date, moment
from fallowkeep.operators.candidates import (
    build_account_facts,
    account_tiers,
    guard_columns,
    guard_mentions,
    first_and_last_logons,
    tier_value,
    tier_cutoff,
    tier_name,
)
from fallowkeep.operators.filters import keep_unaffiliated
from fallowkeep.operators.grouping import (
    with_total_group,
    count_by_key,
    fill_missing_groups,
    sum_by_key,
)
from fallowkeep.operators.keys import exclude_referenced
from fallowkeep.policy import Age, Policy
from fallowkeep.sources.tables import Tables, create_small_df

_LOGON_COLUMN_BY_MODE = {"any": "first_seen_at", "latest": "last_seen_at"}


def retention_verdicts(tables: Tables, policy: Policy, as_of: datetime) -> DataFrame:
    """Return the first matching retention reason for each account, or ``purge`` if none match."""
    logon_col = _LOGON_COLUMN_BY_MODE[policy.activity]
    reasons = {
        "no_tier": F.col("tier").isNull(),
        "in_clan": F.col("in_clan"),
        "protected": F.col("protected"),
        "never_seen": F.col(logon_col).isNull(),
        "too_recent": F.col(logon_col) >= F.col("cutoff"),
    }
    return build_account_facts(tables, policy, as_of).select(
        "account_id",
        "tier",
        "cutoff",
        logon_col,
        first_match(reasons, "purge").alias("verdict"),
    )


def candidate_funnel(tables: Tables, policy: Policy, as_of: datetime) -> DataFrame:
    """Count accounts passing each successive filter by registration month and tier, with totals."""
    filters = {
        "total_accounts": F.lit(True),
        "clanless": ~F.col("in_clan"),
        "unprotected": ~F.col("protected"),
        "old_logon": F.col("first_seen_at") < F.col("cutoff"),
        "still_idle": F.col("last_seen_at") < F.col("cutoff"),
    }
    stage_counts = [
        F.count_if(reduce(and_, list(filters.values())[:stage])).alias(name)
        for stage, name in enumerate(filters, 1)
    ]
    month = F.date_format(F.col("registered_at").cast("date"), "yyyy-MM")
    counts_df = (
        build_account_facts(tables, policy, as_of)
        .groupBy(
            F.coalesce(month, F.lit("unknown")).alias("cohort"),
            F.coalesce("tier", F.lit("none")).alias("tier"),
        )
        .agg(*stage_counts)
    )
    with_totals_df = with_total_group(with_total_group(counts_df, "cohort"), "tier")
    total_key_df = create_small_df(
        counts_df.sparkSession, [("all", "all")], "cohort string, tier string"
    )
    return sum_by_key(["cohort", "tier"], [with_totals_df, total_key_df])


def account_due_dates(tables: Tables, policy: Policy, first_run: datetime) -> DataFrame:
    """Return the date each account would be selected for purging if it stays inactive.

    Assumes daily runs starting at ``first_run``.
    """
    due_date = tier_value(
        policy.tiers,
        lambda tier: first_eligible_date(
            F.col("last_seen_at"), tier.idle_limit, first_run
        ),
    )
    return _get_unprotected_accounts(tables, policy).withColumn("due_date", due_date)


def policy_what_if(
    tables: Tables, policy: Policy, as_of: datetime, idle_days: Sequence[int]
) -> DataFrame:
    """Count purge candidates and their inventory rows per tier and ``idle_days`` threshold."""
    inventory_counts_df = count_by_key(["account_id"], pieces=tables["inventory"])
    exceeded_thresholds = [
        F.when(F.col("last_seen_at") < cutoff(as_of, Age(days=days)), days)
        for days in idle_days
    ]
    counts_df = (
        _get_unprotected_accounts(tables, policy)
        .join(inventory_counts_df, "account_id", "left")
        .withColumn("idle_days", F.explode(F.array(*exceeded_thresholds)))
        .groupBy("tier", "idle_days")
        .agg(F.count("*").alias("candidates"), F.sum("pieces").alias("inventory_rows"))
    )
    group_keys = product((tier.name for tier in policy.tiers), idle_days)
    all_groups_df = create_small_df(
        counts_df.sparkSession, group_keys, "tier string, idle_days int"
    )
    return fill_missing_groups(counts_df, all_groups_df)


def policy_change_diff(
    tables: Tables, old_policy: Policy, new_policy: Policy, as_of: datetime
) -> DataFrame:
    """Return the accounts that would enter or leave the purge queue after a policy change."""
    if old_policy.guards != new_policy.guards:
        raise ValueError("the two policies must have the same guards")

    def is_selected(policy: Policy) -> Column:
        return is_true(
            F.col(_LOGON_COLUMN_BY_MODE[policy.activity])
            < tier_cutoff(policy.tiers, as_of)
        )

    direction = F.when(F.col("was_selected"), "leaves").otherwise("enters")
    return (
        build_account_facts(tables, old_policy, as_of)
        .filter("NOT in_clan AND NOT protected")
        .withColumns(
            {"old_tier": F.col("tier"), "was_selected": is_selected(old_policy)}
        )
        .withColumn("tier", tier_name(new_policy.tiers))
        .filter(F.col("was_selected") != is_selected(new_policy))
        .select(
            "account_id",
            "old_tier",
            F.col("tier").alias("new_tier"),
            direction.alias("direction"),
        )
    )


def get_historical_eligible_accounts(
    tables: Tables, policy: Policy, run_times: Sequence[datetime], until: datetime
) -> DataFrame:
    """Return one row per past run and clanless account that was unprotected and had a prior logon.

    Columns: ``account_id``, ``level``, ``tier``, ``run_at``, ``last_seen_at`` (before the run), and
    the ``returned`` and ``paid_later`` flags, which cover ``run_at`` through ``until``. Current
    levels and clans are used because their history is not recorded.

    Each log table is scanned once for all runs and pre-aggregated by account before the shuffle.
    """
    protection_df = (
        guard_mentions(tables, policy.guards)
        .groupBy("account_id")
        .agg(
            F.min("at").alias("protected_from"),
            F.bool_or(F.isnull("at")).alias("undated"),
        )
    )
    payments_df = tables["payments"].filter(F.col("paid_at") <= moment(until))
    last_payment_df = payments_df.groupBy("account_id").agg(
        F.max("paid_at").alias("paid_until")
    )
    run_at = F.col("run_at")
    return (
        keep_unaffiliated(tables["accounts"], "clan_id")
        .select(
            F.col("id").alias("account_id"),
            "level",
            tier_name(policy.tiers).alias("tier"),
        )
        .join(
            _get_last_logons_per_run(tables["logons"], run_times, until), "account_id"
        )
        .join(protection_df, "account_id", "left")
        .join(last_payment_df, "account_id", "left")
        .select("*", F.inline("runs"))
        .filter(F.col("last_seen_at").isNotNull())
        .filter(~is_true(F.col("undated") | (F.col("protected_from") < run_at)))
        .withColumn("returned", is_true(F.col("seen_until") >= run_at))
        .withColumn("paid_later", is_true(F.col("paid_until") >= run_at))
        .select(
            "account_id",
            "level",
            "tier",
            "run_at",
            "last_seen_at",
            "returned",
            "paid_later",
        )
    )


def policy_backtest(
    tables: Tables, policy: Policy, run_times: Sequence[datetime], until: datetime
) -> DataFrame:
    """Count accounts selected by latest logon per past run and tier, with false positives.

    A false positive is a selected account that later logged on or made a payment.
    """
    counts_df = (
        get_historical_eligible_accounts(tables, policy, run_times, until)
        .filter(F.col("tier").isNotNull())
        .filter(F.col("last_seen_at") < tier_cutoff(policy.tiers, F.col("run_at")))
        .groupBy("run_at", "tier")
        .agg(
            F.count("*").alias("selected"),
            F.count_if("returned").alias("returned"),
            F.count_if("paid_later").alias("paid_later"),
        )
    )
    group_keys = product(run_times, [tier.name for tier in policy.tiers])
    all_groups_df = create_small_df(
        counts_df.sparkSession, group_keys, "run_at timestamp_ntz, tier string"
    )
    return fill_missing_groups(counts_df, all_groups_df).select(
        F.col("run_at").cast("date").alias("run_date"),
        "tier",
        "selected",
        "returned",
        "paid_later",
    )


def _get_last_logons_per_run(
    logons_df: DataFrame, run_times: Sequence[datetime], until: datetime
) -> DataFrame:
    """Return each account's last logon before each run, and its last logon through ``until``."""

    def last_logon_where(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("seen_at")))

    run_structs = (
        F.struct(
            run_at.alias("run_at"),
            last_logon_where(F.col("seen_at") < run_at).alias("last_seen_at"),
        )
        for run_at in map(moment, run_times)
    )
    return logons_df.groupBy("account_id").agg(
        F.array(*run_structs).alias("runs"),
        last_logon_where(F.col("seen_at") <= moment(until)).alias("seen_until"),
    )


def _get_unprotected_accounts(tables: Tables, policy: Policy) -> DataFrame:
    """Return ``account_id``, ``tier`` and ``last_seen_at`` for clanless, unprotected accounts."""
    tiered_df = account_tiers(
        keep_unaffiliated(tables["accounts"], "clan_id"), policy.tiers
    )
    last_seen_df = tiered_df.join(
        first_and_last_logons(tables["logons"]).drop("first_seen_at"), "account_id"
    )
    return exclude_referenced(
        last_seen_df, "account_id", guard_columns(tables, policy.guards), "ignore"
    )
