"""Dry-run, integrity and row-age reports for the tables covered by the retention sweep."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fallowkeep.functions.columns import first_match, is_true, sum_or_zero
from fallowkeep.functions.times import cutoff, moment
from fallowkeep.operators.grouping import union_all, union_labelled
from fallowkeep.operators.keys import account_ids
from fallowkeep.operators.sweep import SweepRule, sweep_tables, group_rules_into_passes
from fallowkeep.policy import Age
from fallowkeep.sources.schemas import ACCOUNT_COLUMNS, TIME_COLUMNS, owner_column
from fallowkeep.sources.tables import Tables, create_small_df

# The IP log retention period and the three idle limits, in ascending order.
AGE_BANDS = {
    "2_days": Age(days=2),
    "1_week": Age(days=7),
    "1_month": Age(months=1),
    "6_months": Age(months=6),
}


def sweep_dry_run(
    tables: Tables, rules: Sequence[SweepRule], as_of: datetime
) -> DataFrame:
    """Count the rows each rule would evaluate and delete, without deleting anything.

    Also reports the distinct owner count and timestamp range of the matched rows.
    """
    summary_dfs = []
    for table_pass in group_rules_into_passes(rules):
        table_name, matched_rule = table_pass.table, F.col("rule_no")
        owner_id = F.when(matched_rule.isNotNull(), F.col(owner_column(table_name)))
        labelled_df = table_pass.label(tables, as_of)
        rule_stats_df = labelled_df.groupBy("rule_no").agg(
            F.count("*").alias("rows"),
            F.count_distinct(owner_id).alias("owners"),
            F.min(TIME_COLUMNS[table_name]).alias("oldest_at"),
            F.max(TIME_COLUMNS[table_name]).alias("newest_at"),
        )
        rule_structs = [
            F.struct(
                F.lit(rule_no).alias("rule_no"),
                F.lit(table_name).alias("table_name"),
                sum_or_zero("rows", ~is_true(matched_rule < rule_no)).alias(
                    "rows_seen"
                ),
                sum_or_zero("rows", matched_rule == rule_no).alias("rows_matched"),
                sum_or_zero("owners", matched_rule == rule_no).alias("owners"),
                F.min(F.when(matched_rule == rule_no, F.col("oldest_at"))).alias(
                    "oldest_at"
                ),
                F.max(F.when(matched_rule == rule_no, F.col("newest_at"))).alias(
                    "newest_at"
                ),
            )
            for rule_no in table_pass.rules
        ]
        summary_dfs.append(
            rule_stats_df.agg(F.array(*rule_structs).alias("rules")).select(
                F.inline("rules")
            )
        )
        tables = sweep_tables(tables, list(table_pass.rules.values()), as_of)
    return union_all(summary_dfs)


def orphan_audit(
    tables: Tables, columns_by_table: Mapping[str, Sequence[str]] = ACCOUNT_COLUMNS
) -> DataFrame:
    """Return null and orphan counts and the most frequent orphan ID per account foreign key."""
    foreign_keys = [
        (table, column)
        for table, columns in columns_by_table.items()
        for column in columns
    ]
    references_df = union_all(
        tables[table].select(
            F.lit(index).alias("number"), F.col(column).alias("account_id")
        )
        for index, (table, column) in enumerate(foreign_keys)
    )
    accounts_df = account_ids(tables["accounts"]).withColumn("live", F.lit(True))
    is_null = F.col("account_id").isNull()
    is_orphan = ~is_null & F.col("live").isNull()
    count_exprs = {
        "total_rows": F.sum("count"),
        "null_rows": sum_or_zero("count", is_null),
        "orphan_rows": sum_or_zero("count", is_orphan),
        "orphan_ids": F.count_if(is_orphan),
    }
    top_orphan_id = F.min(F.when(is_orphan, F.struct(-F.col("count"), "account_id")))[
        "account_id"
    ]
    stats_df = (
        references_df.groupBy("number", "account_id")
        .count()
        .join(accounts_df, "account_id", "left")
        .groupBy("number")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            top_orphan_id.alias("top_orphan_id")
        )
    )
    labels_df = create_small_df(
        references_df.sparkSession,
        ((index, *foreign_key) for index, foreign_key in enumerate(foreign_keys)),
        "number int, table_name string, column_name string",
    )
    return (
        labels_df.join(stats_df, "number", "left")
        .fillna(0, list(count_exprs))
        .drop("number")
    )


def row_age_profile(
    tables: Tables,
    table_names: Sequence[str],
    as_of: datetime,
    bands: Mapping[str, Age] = AGE_BANDS,
) -> DataFrame:
    """Return the row count, distinct owner count and share of rows per log table and age band."""

    def assign_age_bands(name: str) -> DataFrame:
        timestamp = F.col(TIME_COLUMNS[name])
        conditions = {
            "unknown": timestamp.isNull(),
            "future": timestamp > moment(as_of),
        }
        conditions |= {
            band: timestamp >= cutoff(as_of, age) for band, age in bands.items()
        }
        return tables[name].select(
            first_match(conditions, "older").alias("band"),
            F.col(owner_column(name)).alias("owner"),
        )

    table_row_count = F.sum("total_rows").over(Window.partitionBy("table_name"))
    return (
        union_labelled({name: assign_age_bands(name) for name in table_names})
        .groupBy("table_name", "band")
        .agg(
            F.count("*").alias("total_rows"), F.count_distinct("owner").alias("owners")
        )
        .withColumn("row_share", F.col("total_rows") / table_row_count)
    )
