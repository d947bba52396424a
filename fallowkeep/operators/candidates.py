"""Select the accounts that are eligible for purging under a policy."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import first_match
from fallowkeep.functions.times import Time, cutoff
from fallowkeep.operators.filters import keep_unaffiliated
from fallowkeep.operators.grouping import union_all
from fallowkeep.operators.keys import KeyColumn, exclude_referenced, flag_key_matches
from fallowkeep.policy import ActivityRule, Guard, Policy, Tier, validate_choice
from fallowkeep.sources.tables import Tables


def tier_name(tiers: Sequence[Tier], default: str | None = None) -> Column:
    """Return the name of the first tier whose condition the account matches."""
    return first_match({tier.name: F.expr(tier.condition) for tier in tiers}, default)


def tier_value(tiers: Sequence[Tier], value_fn: Callable[[Tier], Column]) -> Column:
    """Return ``value_fn`` applied to the tier named in each row's ``tier`` column."""
    return F.coalesce(
        *(F.when(F.col("tier") == tier.name, value_fn(tier)) for tier in tiers)
    )


def tier_cutoff(tiers: Sequence[Tier], as_of: Time) -> Column:
    """Return ``as_of`` minus the idle limit of each row's ``tier``."""
    return tier_value(tiers, lambda tier: cutoff(as_of, tier.idle_limit))


def account_tiers(accounts: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    """Return ``account_id`` and ``tier`` for the accounts that match a tier."""
    return _filter_in_any_tier(accounts, tiers).select(
        F.col("id").alias("account_id"), tier_name(tiers).alias("tier")
    )


def assign_tier(accounts: DataFrame, tiers: Sequence[Tier], as_of: Time) -> DataFrame:
    """Add ``tier`` and its ``cutoff``, dropping the accounts that match no tier."""
    tiered = _filter_in_any_tier(accounts, tiers).withColumn("tier", tier_name(tiers))
    return tiered.withColumn("cutoff", tier_cutoff(tiers, as_of))


def first_and_last_logons(logons: DataFrame) -> DataFrame:
    """Return ``first_seen_at`` and ``last_seen_at`` per ``account_id``, ignoring nulls."""
    return (
        logons.filter(F.col("account_id").isNotNull() & F.col("seen_at").isNotNull())
        .groupBy("account_id")
        .agg(
            F.min("seen_at").alias("first_seen_at"),
            F.max("seen_at").alias("last_seen_at"),
        )
    )


def inactive_accounts(
    accounts: DataFrame,
    activity: DataFrame,
    key: str,
    foreign_key: str,
    time_column: str,
    cutoff_time: Column,
    mode: ActivityRule = "any",
) -> DataFrame:
    """Keep the accounts with any activity, or their latest, strictly before ``cutoff_time``.

    ``mode`` selects the rule, and ``cutoff_time`` may vary by account. The timestamp that was
    compared is added as ``idle_since``. Accounts with no timestamped activity never qualify.
    """
    validate_choice(mode, ActivityRule)
    agg_fn = F.min if mode == "any" else F.max
    activity_times = activity.groupBy(F.col(foreign_key).alias(key)).agg(
        agg_fn(time_column).alias("idle_since")
    )
    return accounts.join(activity_times, key).filter(F.col("idle_since") < cutoff_time)


def guard_columns(tables: Tables, guards: Iterable[Guard]) -> list[KeyColumn]:
    """Resolve each guard to its DataFrame and column name."""
    return [(tables[guard.table], guard.column) for guard in guards]


def guard_mentions(tables: Tables, guards: Iterable[Guard]) -> DataFrame:
    """Return ``guard``, ``table_name``, ``account_id`` and timestamp ``at`` per guard value."""

    def select_references(guard: Guard) -> DataFrame:
        name = F.lit(guard.name)
        return tables[guard.table].select(
            (F.concat_ws("/", name, guard.split_by) if guard.split_by else name).alias(
                "guard"
            ),
            F.lit(guard.table).alias("table_name"),
            F.col(guard.column).alias("account_id"),
            F.col(guard.time_column).alias("at"),
        )

    return union_all(map(select_references, guards))


def unguarded_candidates(
    accounts: DataFrame, logons: DataFrame, policy: Policy, as_of: Time
) -> DataFrame:
    """Return the inactive accounts that have no clan, before guards are applied.

    Columns: ``account_id``, ``level``, ``tier`` and ``idle_since``.
    """
    tiered = assign_tier(keep_unaffiliated(accounts, "clan_id"), policy.tiers, as_of)
    inactive = inactive_accounts(
        tiered, logons, "id", "account_id", "seen_at", F.col("cutoff"), policy.activity
    )
    return inactive.select(
        F.col("id").alias("account_id"), "level", "tier", "idle_since"
    )


def purge_candidates(
    accounts: DataFrame,
    logons: DataFrame,
    guards: Iterable[KeyColumn],
    policy: Policy,
    as_of: Time,
) -> DataFrame:
    """Return the ``unguarded_candidates`` that no guard references.

    All tiers share one query plan. Logons and guards are pre-aggregated to one row per account
    before the shuffle, and both joins reuse that partitioning.
    """
    candidates = unguarded_candidates(accounts, logons, policy, as_of)
    return exclude_referenced(candidates, "account_id", guards, policy.nulls)


def select_candidates(tables: Tables, policy: Policy, as_of: Time) -> DataFrame:
    """Run ``purge_candidates`` on inputs resolved from ``tables`` according to the policy."""
    guards = guard_columns(tables, policy.guards)
    return purge_candidates(tables["accounts"], tables["logons"], guards, policy, as_of)


def build_account_facts(tables: Tables, policy: Policy, as_of: Time) -> DataFrame:
    """Return every account, keyed by ``account_id``, with the attributes the policy evaluates.

    Adds the nullable columns ``tier``, ``cutoff``, ``first_seen_at`` and ``last_seen_at``, and
    the flags ``in_clan`` and ``protected``. Null guard values are ignored.
    """
    accounts = (
        tables["accounts"]
        .withColumns(
            {"tier": tier_name(policy.tiers), "in_clan": F.col("clan_id").isNotNull()}
        )
        .withColumn("cutoff", tier_cutoff(policy.tiers, as_of))
        .withColumnRenamed("id", "account_id")
        .join(first_and_last_logons(tables["logons"]), "account_id", "left")
    )
    referenced_ids = guard_mentions(tables, policy.guards).select("account_id")
    return flag_key_matches(accounts, referenced_ids, "protected")


def _filter_in_any_tier(accounts: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    """Filter on an OR of the tier conditions, which is pushed down unlike a tier name filter."""
    return accounts.filter(" OR ".join(f"({tier.condition})" for tier in tiers))
