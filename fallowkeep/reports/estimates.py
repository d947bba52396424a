"""Low-cost approximate reports based on sketches and sampling."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import product
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import sum_or_zero
from fallowkeep.functions.times import moment, whole_seconds
from fallowkeep.operators.candidates import (
    account_tiers,
    guard_mentions,
    first_and_last_logons,
)
from fallowkeep.operators.grouping import (
    with_total_group,
    fill_missing_groups,
    sum_by_key,
    union_labelled,
)
from fallowkeep.operators.keys import flag_key_matches
from fallowkeep.policy import Guard, Tier
from fallowkeep.sources.schemas import QUEUE
from fallowkeep.sources.tables import Tables, create_small_df

# A HyperLogLog sketch with 2^14 registers has a standard error of about 0.8%.
SKETCH_BITS = 14


def approx_guard_cardinality(tables: Tables, guards: Sequence[Guard]) -> DataFrame:
    """Return exact reference counts and approximate distinct id counts per guard and overall.

    Only one sketch per task and guard is shuffled; the ``all`` row merges those sketches.
    """
    references_df = guard_mentions(tables, guards)
    sketches_df = references_df.groupBy("guard").agg(
        F.count("account_id").alias("mentions"),
        F.hll_sketch_agg("account_id", SKETCH_BITS).alias("ids"),
    )
    estimates_df = (
        with_total_group(sketches_df, "guard")
        .groupBy("guard")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("id_estimate"),
        )
    )
    total_group_df = create_small_df(
        estimates_df.sparkSession, [("all",)], "guard string"
    )
    return sum_by_key(["guard"], [estimates_df, total_group_df])


def approx_active_accounts(
    logons_df: DataFrame, start_date: date, end_date: date, window_sizes: Sequence[int]
) -> DataFrame:
    """Estimate distinct active accounts over trailing windows for each date in the inclusive range.

    ``window_sizes`` are in days. Logons are scanned once to build one sketch per day, and each
    window merges the sketches of the days it covers.
    """
    day, span_days = F.col("day"), F.col("span_days")
    daily_sketches_df = (
        logons_df.withColumn("day", F.col("seen_at").cast("date"))
        .filter(
            day.between(start_date - timedelta(days=max(window_sizes) - 1), end_date)
        )
        .groupBy("day")
        .agg(F.hll_sketch_agg("account_id", SKETCH_BITS).alias("ids"))
    )
    estimates_df = (
        daily_sketches_df.withColumn("span_days", F.explode(F.lit(list(window_sizes))))
        .withColumn(
            "report_date", F.explode(F.sequence(day, F.date_add(day, span_days - 1)))
        )
        .filter(F.col("report_date").between(start_date, end_date))
        .groupBy("report_date", "span_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("active_estimate"))
    )
    dates = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    group_keys = product(dates, window_sizes)
    all_groups_df = create_small_df(
        logons_df.sparkSession, group_keys, "report_date date, span_days int"
    )
    return fill_missing_groups(estimates_df, all_groups_df)


def approx_idle_quantiles(
    tables: Tables, tiers: Sequence[Tier], as_of: datetime, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the time since last logon per tier, with at most 0.01% rank error."""
    activity_df = first_and_last_logons(
        tables["logons"].filter(F.col("seen_at") <= moment(as_of))
    )
    idle_seconds = whole_seconds(F.col("last_seen_at"), as_of)
    quantiles = F.percentile_approx(
        idle_seconds, [pct / 100 for pct in percentiles], 10_000
    )
    return (
        account_tiers(tables["accounts"], tiers)
        .join(activity_df, "account_id")
        .groupBy("tier")
        .agg(F.count("*").alias("tier_size"), quantiles.alias("idle_seconds"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("tier", "tier_size", F.inline(F.arrays_zip("pct", "idle_seconds")))
        .select("tier", "pct", "tier_size", "idle_seconds")
    )


def approx_heavy_owners(
    tables: Tables, table_names: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: accounts with at least ``min_share`` of a table's non-null-key rows.

    Accounts below half that share are never returned. Rows are scanned once into one frequent-items
    sketch per task and table. The sketch tracks enough accounts to keep the error within
    ``min_share / 20`` of the row count, regardless of table size.
    """
    owner_ids_df = union_labelled(
        {name: tables[name].select("account_id").dropna() for name in table_names}
    )
    top_k = F.expr(
        f"approx_top_k(account_id, {ceil(2 / min_share)}, {ceil(70 / min_share)})"
    )
    return (
        owner_ids_df.groupBy("table_name")
        .agg(F.count("*").alias("table_rows"), top_k.alias("owners"))
        .select(
            "table_name",
            "table_rows",
            F.inline("owners").alias("account_id", "row_estimate"),
        )
        .filter(F.col("row_estimate") >= 0.75 * min_share * F.col("table_rows"))
        .select("table_name", "account_id", "table_rows", "row_estimate")
    )


def approx_purge_size(
    tables: Tables, table_names: Sequence[str], sampling_factor: int = 10, seed: int = 1
) -> DataFrame:
    """Estimate the rows a purge would delete per table from a ``1 / sampling_factor`` sample.

    Unsampled rows have their key set to null before the shuffle, so they only add to the total.
    """
    flagged_dfs = {
        name: tables[name].select(
            "account_id", (F.rand(seed) < 1 / sampling_factor).alias("sampled")
        )
        for name in table_names
    }
    is_sampled = F.col("sampled")
    sampled_key = F.when(is_sampled, F.col("account_id")).alias("account_id")
    counts_df = (
        union_labelled(flagged_dfs)
        .groupBy("table_name", "sampled", sampled_key)
        .count()
    )
    estimates_df = (
        flag_key_matches(counts_df, tables[QUEUE].select("account_id"), "queued")
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("total_rows"),
            sum_or_zero("count", is_sampled).alias("sampled_rows"),
            (sum_or_zero("count", F.col("queued")) * sampling_factor).alias(
                "row_estimate"
            ),
        )
    )
    all_groups_df = create_small_df(
        estimates_df.sparkSession,
        ((name,) for name in table_names),
        "table_name string",
    )
    return fill_missing_groups(estimates_df, all_groups_df)
