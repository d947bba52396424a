"""Deletion rules for null-key, orphaned and expired rows."""

from collections import ChainMap
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.times import Time, cutoff
from fallowkeep.operators.filters import delete_where, drop_null_keys, drop_older_than
from fallowkeep.operators.keys import drop_orphans, flag_has_owner
from fallowkeep.policy import Age
from fallowkeep.sources.tables import Tables

_MATCHED = "_matched"


@dataclass(frozen=True)
class NullKeyRule:
    """Deletes rows with a null ``key``, optionally ``only`` those matching a (column, value)."""

    table: str
    key: str = "account_id"
    only: tuple[str, str] | None = None

    def survivors(self, df: DataFrame, tables: Tables, as_of: Time) -> DataFrame:
        """Return the rows that the rule retains."""
        if self.only is None:
            return drop_null_keys(df, self.key)
        return delete_where(df, self._condition())

    def flag(self, df: DataFrame, tables: Tables, as_of: Time) -> DataFrame:
        """Return all rows, flagging those that the rule deletes."""
        return df.withColumn(_MATCHED, self._condition())

    def _condition(self) -> Column:
        key_is_null = F.col(self.key).isNull()
        return (
            key_is_null & (F.col(self.only[0]) == self.only[1])
            if self.only
            else key_is_null
        )


@dataclass(frozen=True)
class OrphanRule:
    """Deletes rows whose foreign ``key`` has no match in ``parent``."""

    table: str
    key: str = "account_id"
    parent: str = "accounts"
    parent_key: str = "id"

    def survivors(self, df: DataFrame, tables: Tables, as_of: Time) -> DataFrame:
        """Return the rows that the rule retains."""
        return drop_orphans(df, tables[self.parent], self.key, self.parent_key)

    def flag(self, df: DataFrame, tables: Tables, as_of: Time) -> DataFrame:
        """Return all rows, flagging those that the rule deletes."""
        flagged_df = flag_has_owner(df, tables[self.parent], self.key, self.parent_key)
        return flagged_df.withColumn(_MATCHED, ~F.col("has_owner")).drop("has_owner")


@dataclass(frozen=True)
class ExpiryRule:
    """Deletes rows whose timestamp in ``column`` is older than the retention period ``after``."""

    table: str
    column: str
    after: Age = Age()

    def survivors(self, df: DataFrame, tables: Tables, as_of: Time) -> DataFrame:
        """Return the rows that the rule retains."""
        return drop_older_than(df, self.column, self.after, as_of)

    def flag(self, df: DataFrame, tables: Tables, as_of: Time) -> DataFrame:
        """Return all rows, flagging those that the rule deletes."""
        return df.withColumn(_MATCHED, F.col(self.column) < cutoff(as_of, self.after))


SweepRule = NullKeyRule | OrphanRule | ExpiryRule

# Daily sweep rules, in execution order. The first two remove known-harmless null keys from guard
# tables, which would otherwise block every purge.
DAILY_RULES: tuple[SweepRule, ...] = (
    NullKeyRule("payments", only=("channel", "kiosk")),
    NullKeyRule("gateway_log"),
    OrphanRule("gateway_log"),
    ExpiryRule("auth_keys", "expires_at"),
    ExpiryRule("ip_log", "added_at", after=Age(days=2)),
)
NULL_KEY_RULES = tuple(rule for rule in DAILY_RULES if isinstance(rule, NullKeyRule))


def select_rows_to_delete(
    rule: SweepRule, df: DataFrame, tables: Tables, as_of: Time
) -> DataFrame:
    """Return the rows that ``rule`` deletes, using a filter that is pushed down to the scan."""
    return rule.flag(df, tables, as_of).filter(_MATCHED).drop(_MATCHED)


def sweep_tables(tables: Tables, rules: Sequence[SweepRule], as_of: Time) -> Tables:
    """Return ``tables`` with ``rules`` applied in order, each to the output of the earlier ones."""
    swept_tables = ChainMap({}, tables)
    for rule in rules:
        swept_tables[rule.table] = rule.survivors(
            swept_tables[rule.table], swept_tables, as_of
        )
    return swept_tables


@dataclass(frozen=True)
class TablePass:
    """Consecutive rules for one table, keyed by rule number and evaluated in a single scan."""

    table: str
    rules: dict[int, SweepRule]

    def label(self, tables: Tables, as_of: Time) -> DataFrame:
        """Return the table with ``rule_no``: the first rule that deletes each row, or null."""
        df = tables[self.table].withColumn("rule_no", F.lit(None).cast("int"))
        for rule_no, rule in self.rules.items():
            first_rule_no = F.coalesce("rule_no", F.when(F.col(_MATCHED), rule_no))
            df = (
                rule.flag(df, tables, as_of)
                .withColumn("rule_no", first_rule_no)
                .drop(_MATCHED)
            )
        return df


def group_rules_into_passes(rules: Sequence[SweepRule]) -> Iterator[TablePass]:
    """Number ``rules`` from 1 and group consecutive rules for the same table into passes."""
    for table, numbered_rules in groupby(
        enumerate(rules, 1), key=lambda pair: pair[1].table
    ):
        yield TablePass(table, dict(numbered_rules))


def select_retained_rows(labeled_df: DataFrame) -> DataFrame:
    """Return the rows from ``TablePass.label`` that no rule deletes, with the original schema."""
    return labeled_df.filter(F.col("rule_no").isNull()).drop("rule_no")
