"""Learn level bands and idle limits by backtesting purges.

Purges are simulated at past dates. The gain from selecting an account is the number of rows it had
at that date, minus a penalty, also in rows, if the player returned or paid in the following months.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.times import cutoff, moment
from fallowkeep.operators.candidates import assign_tier
from fallowkeep.operators.filters import delete_where
from fallowkeep.operators.grouping import (
    count_by_key,
    fill_missing_groups,
    union_all,
    union_labelled,
)
from fallowkeep.policy import DEFAULT_POLICY, Age, Policy, Tier
from fallowkeep.reports.policy import get_historical_eligible_accounts
from fallowkeep.sources.schemas import TIME_COLUMNS
from fallowkeep.sources.scratch import Materialized, scratch_scope
from fallowkeep.sources.tables import Tables, create_small_df

Grid = Mapping[tuple[int, int], int]


class LevelBand(NamedTuple):
    """An inclusive range of levels whose accounts are purged after ``idle_days`` of inactivity."""

    lowest: int
    highest: int
    idle_days: int

    def as_tier(self, max_level: int) -> Tier:
        """Convert the band to a ``Tier``, omitting any bound outside 0 to ``max_level``."""
        predicates = [f"level >= {self.lowest}"] if self.lowest >= 0 else []
        predicates += [f"level <= {self.highest}"] if self.highest <= max_level else []
        lowest = self.lowest if self.lowest >= 0 else "lowest"
        highest = self.highest if self.highest <= max_level else "highest"
        condition = " AND ".join(predicates) or "level IS NOT NULL"
        return Tier(f"levels_{lowest}_{highest}", condition, Age(days=self.idle_days))


def find_optimal_bands(
    gains: Grid, max_bands: int, support: Grid | None = None, min_support: int = 0
) -> list[LevelBand]:
    """Find up to ``max_bands`` disjoint bands that maximise the sum of ``gains[level, idle_days]``.

    Solved exactly by dynamic programming over the levels. A band is excluded if its gain is not
    positive or its total ``support`` is below ``min_support``.
    """
    levels = sorted({level for level, _ in gains})
    idle_limits = sorted({days for _, days in gains}, reverse=True)
    # best[n] holds the maximum gain over the n lowest levels and the bands that achieve it.
    best: list[tuple[int, list[LevelBand]]] = [(0, [])] * (len(levels) + 1)
    for _ in range(max_bands):
        prev_best, best = best, [(0, [])]
        for end, highest in enumerate(levels, 1):
            candidates = [prev_best[end], best[-1]]
            for days in idle_limits:
                band_gain = band_support = 0
                for start in reversed(range(end)):
                    band_gain += gains.get((levels[start], days), 0)
                    band_support += (support or {}).get((levels[start], days), 0)
                    prev_gain, bands = prev_best[start]
                    if band_support >= min_support:
                        candidates.append(
                            (
                                prev_gain + band_gain,
                                [*bands, LevelBand(levels[start], highest, days)],
                            )
                        )
            best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


@dataclass(frozen=True)
class TierLearner:
    """Learns purge tiers for a given search space and false-positive costs.

    Attributes:
        max_level: Levels from 0 to this are treated individually. All lower levels share one
            bucket, as do all higher levels.
        min_support: Minimum number of accounts a band must select per run, on average.
        return_cost: Penalty, in rows, for purging a player who would have returned.
        payer_cost: Additional penalty for purging a player who would have paid.
        horizon: The window after a simulated purge in which returns and payments are counted.
        current: The policy that supplies the guards and the baseline tiers for comparison.
    """

    idle_limits: Sequence[int] = (7, 14, 30, 60, 90, 180, 365)
    max_level: int = 80
    max_bands: int = 4
    min_support: int = 20
    return_cost: int = 100
    payer_cost: int = 1000
    horizon: timedelta = timedelta(days=180)
    current: Policy = DEFAULT_POLICY

    def learn(self, tables: Tables, run_dates: Sequence[datetime]) -> list[Tier]:
        """Return the tiers that maximise the total gain over all ``run_dates``.

        Spark aggregates the gain per level and idle limit. Only that grid, whose size is bounded
        by the settings, is collected and searched on the driver.
        """
        exceeded_limits = [
            F.when(
                F.col("last_seen_at") < cutoff(F.col("run_at"), Age(days=days)), days
            )
            for days in self.idle_limits
        ]
        clamped_level = F.least(
            F.greatest("level", F.lit(-1)), F.lit(self.max_level + 1)
        )
        grid = (
            self._replay(tables, run_dates)
            .filter("level IS NOT NULL")
            .withColumn(
                "idle_days", F.explode(F.array_compact(F.array(*exceeded_limits)))
            )
            .groupBy(clamped_level, "idle_days")
            .agg(self._gain(), F.count("*"))
            .collect()
        )
        gains = {(level, days): gain for level, days, gain, _ in grid}
        support = {(level, days): count for level, days, _, count in grid}
        bands = find_optimal_bands(
            gains, self.max_bands, support, self.min_support * len(run_dates)
        )
        return [band.as_tier(self.max_level) for band in bands]

    def is_better(
        self, tables: Tables, learned_tiers: Sequence[Tier], run_at: datetime
    ) -> bool:
        """Check whether ``learned_tiers`` outperform the current tiers at a later holdout date.

        The improvement must exceed the cost of purging one returning, paying player.
        """
        with scratch_scope():
            totals_df = (
                self.compare(tables, learned_tiers, run_at)
                .groupBy("policy")
                .agg(F.sum("gain"))
            )
            gains = dict(totals_df.collect())
        margin = self.return_cost + self.payer_cost
        return bool(learned_tiers) and gains["learned"] > gains["current"] + margin

    def compare(
        self, tables: Tables, learned_tiers: Sequence[Tier], run_at: datetime
    ) -> DataFrame:
        """Backtest a purge at ``run_at`` and return the outcomes per current and learned tier."""
        policies = {"current": self.current.tiers, "learned": learned_tiers}
        accounts_df = Materialized(self._replay(tables, [run_at])).rows
        selected_by_policy = {
            name: assign_tier(accounts_df, tiers, run_at).filter(
                "last_seen_at < cutoff"
            )
            for name, tiers in policies.items()
            if tiers
        }
        outcomes_df = (
            union_labelled(selected_by_policy, "policy")
            .groupBy("policy", "tier")
            .agg(
                F.count("*").alias("selected"),
                F.sum("rows").alias("rows_freed"),
                F.count_if("returned").alias("returned"),
                F.count_if("paid_later").alias("paid_later"),
                self._gain().alias("gain"),
            )
        )
        tier_rows = [
            (
                name,
                tier.name,
                tier.condition,
                tier.idle_limit.months,
                tier.idle_limit.days,
            )
            for name, tiers in policies.items()
            for tier in tiers
        ]
        schema = "policy string, tier string, condition string, idle_months int, idle_days int"
        return fill_missing_groups(
            outcomes_df, create_small_df(accounts_df.sparkSession, tier_rows, schema)
        )

    def _replay(self, tables: Tables, run_dates: Sequence[datetime]) -> DataFrame:
        """Return ``get_historical_eligible_accounts`` for each run date, with a ``rows`` count.

        The count covers the account row plus its logon and inventory rows from before the run.
        """

        def replay_run(run_at: datetime) -> DataFrame:
            snapshots = {
                name: delete_where(
                    tables[name], F.col(TIME_COLUMNS[name]) >= moment(run_at)
                )
                for name in ("logons", "inventory")
            }
            return (
                get_historical_eligible_accounts(
                    tables, self.current, [run_at], run_at + self.horizon
                )
                .join(count_by_key(["account_id"], **snapshots), "account_id")
                .withColumn("rows", 1 + F.col("logons") + F.col("inventory"))
            )

        return union_all(map(replay_run, run_dates))

    def _gain(self) -> Column:
        return (
            F.sum("rows")
            - self.return_cost * F.count_if("returned")
            - self.payer_cost * F.count_if("paid_later")
        )
