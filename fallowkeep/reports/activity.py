"""Reports on player and clan inactivity and on player return rates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fallowkeep.functions.times import Time, moment
from fallowkeep.operators.candidates import account_tiers, first_and_last_logons
from fallowkeep.policy import Tier
from fallowkeep.sources.tables import Tables


def dormant_clans(tables: Tables, active_since: Time) -> DataFrame:
    """Summarize clan activity; ``dormant`` means no member logon at or after ``active_since``."""
    members_df = (
        tables["accounts"].select(F.col("id").alias("account_id"), "clan_id").dropna()
    )
    last_seen_at = F.col("last_seen_at")
    # Invert the id's bits so that max() breaks timestamp ties in favor of the lowest id.
    sort_key = F.struct(last_seen_at, F.bitwise_not("account_id").alias("inverted_id"))
    clan_stats_df = (
        members_df.join(first_and_last_logons(tables["logons"]), "account_id", "left")
        .groupBy("clan_id")
        .agg(
            F.count("*").alias("members"),
            F.count_if(last_seen_at >= moment(active_since)).alias("active_members"),
            F.max(F.when(last_seen_at.isNotNull(), sort_key)).alias("latest"),
        )
    )
    return clan_stats_df.select(
        "clan_id",
        "members",
        "active_members",
        "latest.last_seen_at",
        F.bitwise_not("latest.inverted_id").alias("last_member_id"),
        (F.col("active_members") == 0).alias("dormant"),
    )


def return_curve(
    tables: Tables, tiers: Sequence[Tier], start_date: date, end_date: date
) -> DataFrame:
    """Compute the Kaplan-Meier probability of being ``still_away`` after ``break_days``, per tier.

    Each logon day starts a gap that ends on the account's next logon day or is right-censored at
    ``end_date``. Window partitions hold at most one row per day in the date range.
    """
    logon_days_df = (
        tables["logons"]
        .select("account_id", F.col("seen_at").cast("date").alias("day"))
        .filter(F.col("day").between(start_date, end_date))
        .distinct()
    )
    gap_counts_df = (
        logon_days_df.join(account_tiers(tables["accounts"], tiers), "account_id")
        .withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy("account_id").orderBy("day")),
        )
        .groupBy(
            "tier",
            F.datediff(F.coalesce("next_day", F.lit(end_date)), "day").alias(
                "break_days"
            ),
        )
        .agg(F.count("*").alias("breaks"), F.count("next_day").alias("returned"))
    )
    tier_window = Window.partitionBy("tier")
    survival_factor = 1 - F.col("returned") / F.col("at_risk")
    return (
        gap_counts_df.withColumn(
            "at_risk", F.sum("breaks").over(tier_window.orderBy(F.desc("break_days")))
        )
        .filter("returned > 0")
        .withColumn(
            "still_away",
            F.product(survival_factor).over(tier_window.orderBy("break_days")),
        )
        .select("tier", "break_days", "at_risk", "returned", "still_away")
    )
