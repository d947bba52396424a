"""Retention settings: purge eligibility, the tables to archive first, and the deletion rate."""

import math
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from typing import Literal, get_args

ActivityRule = Literal["any", "latest"]
NullRule = Literal["sql", "ignore"]


def validate_choice(value: str, choices: object) -> None:
    """Raise ``ValueError`` unless ``value`` is allowed by the ``Literal`` type ``choices``."""
    if value not in get_args(choices):
        raise ValueError(f"expected one of {get_args(choices)}, got {value!r}")


@dataclass(frozen=True)
class Age:
    """An interval of calendar months and days."""

    months: int = 0
    days: int = 0

    def __post_init__(self) -> None:
        if self.months < 0 or self.days < 0:
            raise ValueError(f"an age cannot be negative: {self}")


@dataclass(frozen=True)
class Tier:
    """A retention tier: accounts matching the SQL ``condition`` may be idle for ``idle_limit``."""

    name: str
    condition: str
    idle_limit: Age


@dataclass(frozen=True)
class Guard:
    """A foreign key column that protects every account it references from being purged.

    Reports treat each value of ``split_by`` as a separate guard named ``name/value``.
    """

    name: str
    table: str
    column: str
    time_column: str
    split_by: str | None = None


@dataclass(frozen=True)
class Policy:
    """Selects accounts that have no clan or guard reference and exceed their tier's idle limit.

    Attributes:
        tiers: Evaluated in order; the first match applies. Accounts matching no tier are retained.
        guards: The financial history columns that protect accounts from being purged.
        activity: ``"any"`` treats an account as idle if any logon is past the limit, which suits
            tables with one row per account. ``"latest"`` uses the most recent logon, which suits
            event logs.
        nulls: ``"sql"`` follows ``NOT IN`` semantics: a null guard key could match any account,
            so none are selected. ``"ignore"`` skips null guard keys.
    """

    tiers: tuple[Tier, ...]
    guards: tuple[Guard, ...]
    activity: ActivityRule = "any"
    nulls: NullRule = "sql"

    def __post_init__(self) -> None:
        validate_choice(self.activity, ActivityRule)
        validate_choice(self.nulls, NullRule)
        if not self.tiers or not self.guards:
            raise ValueError("a policy needs at least one tier and one guard")
        if len({tier.name for tier in self.tiers}) < len(self.tiers):
            raise ValueError("tier names must differ")


@dataclass(frozen=True)
class Collection:
    """A table whose rows are archived as documents before their owner is purged.

    Set ``prefer`` when ``id_column`` is not unique: rows are deduplicated by keeping the first
    in ascending order of these columns.
    """

    name: str
    id_column: str
    owner_column: str
    prefer: tuple[str, ...] = ()

    @property
    def keyed_by_owner(self) -> bool:
        """Whether documents are keyed by account id, so each account has at most one."""
        return self.id_column == self.owner_column


@dataclass(frozen=True)
class Pacing:
    """Spreads a purge over the rest of the day, one batch every ``period_seconds``."""

    period_seconds: int
    slack: int

    def __post_init__(self) -> None:
        if self.period_seconds <= 0 or self.slack < 0:
            raise ValueError(
                f"the period must be positive and the slack not negative: {self}"
            )

    @property
    def period(self) -> timedelta:
        """The interval between batches."""
        return timedelta(seconds=self.period_seconds)

    def quota(self, backlog: int, as_of: datetime) -> int:
        """Return the batch size that clears ``backlog`` rows by the midnight after ``as_of``."""
        midnight = datetime.combine(as_of.date() + timedelta(days=1), time.min)
        remaining_periods = (midnight - as_of).total_seconds() / self.period_seconds
        return math.ceil(backlog / remaining_periods) + self.slack


# Defaults: idle limits by level, the financial columns that protect an account, the tables to
# archive (in write order), and one batch every five minutes with 50 rows of headroom.
DEFAULT_TIERS = (
    Tier("new", "level = 0", Age(days=7)),
    Tier("low", "level BETWEEN 1 AND 3", Age(months=1)),
    Tier("mid", "level BETWEEN 4 AND 7", Age(months=6)),
)
DEFAULT_GUARDS = (
    Guard("transfers/from", "transfers", "from_id", "sent_at"),
    Guard("transfers/to", "transfers", "to_id", "sent_at"),
    Guard("cash_log", "cash_log", "account_id", "logged_at", split_by="currency"),
    Guard("payments", "payments", "account_id", "paid_at", split_by="channel"),
    Guard("gateway_log", "gateway_log", "account_id", "logged_at"),
)
INVENTORY = Collection("inventory", "id", "account_id")
WALLETS = Collection(
    "wallets", "account_id", "account_id", ("gold", "crystals", "updated_at")
)
ACCOUNTS = Collection("accounts", "id", "id")
DEFAULT_COLLECTIONS = (INVENTORY, WALLETS, ACCOUNTS)
DEFAULT_PACING = Pacing(period_seconds=300, slack=50)

DEFAULT_POLICY = Policy(DEFAULT_TIERS, DEFAULT_GUARDS)
EVENT_LOG_POLICY = Policy(
    DEFAULT_TIERS, DEFAULT_GUARDS, activity="latest", nulls="ignore"
)
