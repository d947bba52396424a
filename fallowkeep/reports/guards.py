"""Reports on which accounts are protected by transaction history, and by which guards."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fallowkeep.functions.columns import is_true, sum_or_zero
from fallowkeep.functions.times import cutoff
from fallowkeep.operators.candidates import (
    unguarded_candidates,
    guard_mentions,
    tier_name,
)
from fallowkeep.operators.grouping import with_total_group, sum_by_key
from fallowkeep.operators.keys import account_ids, flag_key_matches, join_parent
from fallowkeep.policy import Age, Guard, Policy, Tier
from fallowkeep.sources.tables import Tables, create_small_df


def protected_accounts(tables: Tables, guards: Sequence[Guard]) -> DataFrame:
    """Return the guards, reference count and latest timestamp per referenced id, including null."""
    reference_counts_df = _count_references_per_guard(tables, guards)
    return reference_counts_df.groupBy("account_id").agg(
        F.sort_array(F.collect_list("guard")).alias("guards"),
        F.sum("mentions").alias("mentions"),
        F.max("last_at").alias("last_at"),
    )


def guard_null_audit(tables: Tables, guards: Sequence[Guard]) -> DataFrame:
    """Count null keys and unprotected accounts for each guard and for ``all`` guards combined.

    ``free_lenient`` ignores nulls. Under ``free_strict`` a single null blocks every purge.
    """
    account_ids_df = account_ids(tables["accounts"])
    references_df = flag_key_matches(
        _count_references_per_guard(tables, guards), account_ids_df, "live"
    )
    key_stats_df = (
        with_total_group(references_df, "guard")
        .groupBy("account_id", "guard")
        .agg(
            F.sum("mentions").alias("total_rows"),
            sum_or_zero("mentions", F.isnull("account_id")).alias("null_rows"),
            F.max(F.col("live").cast("int")).alias("named_accounts"),
        )
    )
    total_group_df = create_small_df(
        account_ids_df.sparkSession, [("all",)], "guard string"
    )
    has_nulls = F.col("null_rows") > 0
    return (
        sum_by_key(["guard"], [key_stats_df.drop("account_id"), total_group_df])
        .withColumn(
            "free_lenient",
            account_ids_df.agg(F.count("*")).scalar() - F.col("named_accounts"),
        )
        .withColumn(
            "free_strict", F.when(has_nulls, 0).otherwise(F.col("free_lenient"))
        )
        .withColumn("blocks_purge", has_nulls)
        .drop("named_accounts")
    )


def guard_sole_protection(tables: Tables, policy: Policy, as_of: datetime) -> DataFrame:
    """Count the otherwise purgeable accounts each guard protects, in total and exclusively."""
    candidates_df = unguarded_candidates(
        tables["accounts"], tables["logons"], policy, as_of
    )
    is_candidate = F.col("tier").isNotNull()
    return (
        _count_references_per_guard(tables, policy.guards)
        .join(candidates_df, "account_id", "left")
        .withColumn("guards", F.count("*").over(Window.partitionBy("account_id")))
        .groupBy("guard")
        .agg(
            F.count_if(is_candidate).alias("protects"),
            F.count_if(is_candidate & (F.col("guards") == 1)).alias("protects_alone"),
        )
    )


def lapsed_protection(
    tables: Tables, policy: Policy, as_of: datetime, max_age: Age = Age(months=12)
) -> DataFrame:
    """Return inactive accounts whose transactions are all older than ``max_age``.

    Inactivity is measured from the latest logon. A guard row with a null timestamp never expires.
    """
    transaction_summary_df = (
        guard_mentions(tables, policy.guards)
        .groupBy("account_id")
        .agg(
            F.max("at").alias("last_money_at"),
            F.bool_or(F.col("table_name") == "payments").alias("ever_paid"),
            F.every(is_true(F.col("at") < cutoff(as_of, max_age))).alias("lapsed"),
        )
    )
    latest_logon_policy = replace(policy, activity="latest")
    candidates_df = unguarded_candidates(
        tables["accounts"], tables["logons"], latest_logon_policy, as_of
    )
    return candidates_df.join(
        transaction_summary_df.filter("lapsed"), "account_id"
    ).selectExpr(
        "account_id", "tier", "idle_since AS last_seen_at", "last_money_at", "ever_paid"
    )


def cash_log_with_owner(tables: Tables, tiers: Sequence[Tier]) -> DataFrame:
    """Inner-join ledger rows to accounts to add each account's name, level, clan and tier."""
    ledger_df = tables["cash_log"].select(
        "id", "currency", "account_id", "amount", "logged_at"
    )
    tier = tier_name(tiers).alias("tier")
    accounts_df = tables["accounts"].select("id", "name", "level", "clan_id", tier)
    return join_parent(ledger_df, accounts_df, "account_id", "id")


def _count_references_per_guard(tables: Tables, guards: Sequence[Guard]) -> DataFrame:
    """Pre-aggregate to one row per account id and guard, so even hot keys have only a few rows."""
    return (
        guard_mentions(tables, guards)
        .groupBy("account_id", "guard")
        .agg(F.count("*").alias("mentions"), F.max("at").alias("last_at"))
    )
