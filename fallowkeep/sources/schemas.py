"""Table schemas and schema validation for the account database."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

QUEUE = "purge_queue"
ARCHIVE = "archive_docs"
LEGAL_HOLDS = "legal_holds"

SCHEMAS = {
    "accounts": """
        id bigint, name string, email string, level int, clan_id bigint,
        registered_at timestamp_ntz, rating decimal(9,3), banned boolean,
        settings struct<locale: string, newsletter: boolean, volume: decimal(3,2)>,
        badges array<string>, about string""",
    "logons": """
        account_id bigint, seen_at timestamp_ntz, received_at timestamp_ntz, platform string""",
    "wallets": """
        account_id bigint, gold decimal(20,2), crystals decimal(20,2), updated_at timestamp_ntz""",
    "inventory": """
        id bigint, account_id bigint, container_id bigint, item_code string, quantity int,
        price decimal(14,2), durability int, acquired_at timestamp_ntz""",
    "transfers": """
        id bigint, from_id bigint, to_id bigint, amount decimal(14,2), sent_at timestamp_ntz""",
    "cash_log": """
        id bigint, currency string, account_id bigint, amount decimal(14,2), reason string,
        logged_at timestamp_ntz""",
    "payments": """
        id bigint, channel string, account_id bigint, amount decimal(12,2), status string,
        paid_at timestamp_ntz""",
    "gateway_log": """
        id bigint, account_id bigint, status string, payload string, logged_at timestamp_ntz""",
    "auth_keys": """
        id bigint, account_id bigint, token string, issued_at timestamp_ntz,
        expires_at timestamp_ntz""",
    "ip_log": "id bigint, account_id bigint, ip string, added_at timestamp_ntz",
    QUEUE: "account_id bigint",
    ARCHIVE: """
        doc_id bigint, collection string, account_id bigint, archived_at timestamp_ntz,
        body string""",
    LEGAL_HOLDS: "account_id bigint, placed_at timestamp_ntz, released_at timestamp_ntz",
}

# The timestamp column that determines row retention for each table.
TIME_COLUMNS = {
    "logons": "seen_at",
    "inventory": "acquired_at",
    "transfers": "sent_at",
    "cash_log": "logged_at",
    "payments": "paid_at",
    "gateway_log": "logged_at",
    "auth_keys": "expires_at",
    "ip_log": "added_at",
}

# Foreign keys to the accounts table; the first column identifies the row's owner.
ACCOUNT_COLUMNS = {
    "logons": ("account_id",),
    "wallets": ("account_id",),
    "inventory": ("account_id",),
    "transfers": ("from_id", "to_id"),
    "cash_log": ("account_id",),
    "payments": ("account_id",),
    "gateway_log": ("account_id",),
    "auth_keys": ("account_id",),
    "ip_log": ("account_id",),
    QUEUE: ("account_id",),
}

# Child tables whose rows are meaningless without their account. Excludes financial history.
DEPENDENT_TABLES = ("logons", "wallets", "inventory", "auth_keys", "ip_log")


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def owner_column(table: str) -> str:
    """Return the name of the column in ``table`` that holds the owning account's ID."""
    return {"accounts": "id", ARCHIVE: "account_id"}.get(table) or ACCOUNT_COLUMNS[
        table
    ][0]


def to_struct_type(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``; return an existing ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def require_columns(df: DataFrame, schema: StructType | str, source: str) -> DataFrame:
    """Validate that ``df`` has every column in ``schema`` with the declared type, and return it.

    Passing the schema to the reader is not enough: it fills missing columns with nulls, and an
    all-null ``clan_id`` column would expose every clan member to purging.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in to_struct_type(schema)
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")
    return df
