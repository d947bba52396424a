"""Reports on archive integrity and completeness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import first_match
from fallowkeep.functions.json_values import json_type, with_document
from fallowkeep.operators.archive import (
    DOCUMENT_KEY,
    select_queued_document_rows,
    first_versions,
    filter_by_collection,
    decode_archived_rows,
)
from fallowkeep.operators.grouping import count_by_key, union_labelled
from fallowkeep.operators.keys import account_ids
from fallowkeep.policy import DEFAULT_COLLECTIONS, Collection
from fallowkeep.sources.schemas import ARCHIVE, QUEUE
from fallowkeep.sources.tables import Tables


def archive_drift(
    tables: Tables, fields_by_collection: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the fields that differ between each document's first version and its live row.

    The fields listed in ``fields_by_collection`` are compared as strings. Each collection's table
    must be keyed by ``id``. An unparseable body yields one row with ``field_name`` set to ``body``.
    """

    def select_live_fields(table_name: str) -> DataFrame:
        field_names = list(fields_by_collection[table_name])
        string_values = F.array(*(F.col(name).cast("string") for name in field_names))
        field_map = F.map_from_arrays(F.lit(field_names), string_values)
        return tables[table_name].select(
            F.col("id").alias("doc_id"), field_map.alias("live")
        )

    live_df = union_labelled(
        {name: select_live_fields(name) for name in fields_by_collection}, "collection"
    )
    unreadable_placeholder = F.create_map(F.lit("body"), F.lit(None).cast("string"))
    fields = F.when(F.col("document").isNull(), unreadable_placeholder).otherwise(
        F.col("live")
    )
    archived_value = F.try_variant_get(
        "document", F.concat(F.lit("$."), "field_name"), "string"
    )
    return (
        first_versions(filter_by_collection(tables[ARCHIVE], *fields_by_collection))
        .join(live_df, DOCUMENT_KEY)
        .transform(with_document)
        .select(
            *DOCUMENT_KEY,
            "document",
            F.explode(fields).alias("field_name", "live_value")
        )
        .filter(
            F.col("document").isNull() | ~archived_value.eqNullSafe(F.col("live_value"))
        )
        .select(
            *DOCUMENT_KEY,
            "field_name",
            archived_value.alias("archived_value"),
            "live_value"
        )
    )


def restore_rehearsal(
    tables: Tables, collections: Sequence[Collection] = DEFAULT_COLLECTIONS
) -> DataFrame:
    """Dry-run a post-purge restore of every document required for the queued accounts.

    The pre-purge check only verifies that a document exists. This report decodes its first version
    and compares it with the live row, giving an ``outcome`` of missing, unreadable, differs or
    exact. A document archived under another ``account_id`` is reported as differs, because
    restoring the account would not find it.
    """

    def validate_collection(collection: Collection) -> DataFrame:
        source_df = tables[collection.name]
        owner_id = F.col("live")[collection.owner_column]
        live_df = select_queued_document_rows(
            source_df, collection, tables[QUEUE]
        ).select(
            F.col(collection.id_column).alias("doc_id"),
            F.struct(*source_df.columns).alias("live"),
        )
        archived_df = first_versions(
            filter_by_collection(tables[ARCHIVE], collection.name)
        )
        failure_conditions = {
            "missing": F.col("collection").isNull(),
            "unreadable": F.col("status") != "ok",
            "differs": ~(
                F.expr("row <=> live") & F.col("account_id").eqNullSafe(owner_id)
            ),
        }
        return decode_archived_rows(
            live_df.join(archived_df, "doc_id", "left"), collection, source_df.schema
        ).select(
            "doc_id",
            owner_id.alias("account_id"),
            first_match(failure_conditions, "exact").alias("outcome"),
        )

    return union_labelled(
        {entry.name: validate_collection(entry) for entry in collections}, "collection"
    )


def archive_field_census(archive_df: DataFrame) -> DataFrame:
    """Profile row counts and first/last archive times by collection, top-level field and JSON type.

    Unparseable bodies are counted with an empty ``field_name`` and ``json_type`` ``unreadable``.
    """
    fields = F.coalesce(
        F.col("document").cast("map<string,variant>"),
        F.create_map(F.lit(""), F.lit(None).cast("variant")),
    )
    value_type = F.coalesce(json_type(F.col("value")), F.lit("unreadable"))
    return (
        archive_df.transform(with_document)
        .select(
            "collection", "archived_at", F.explode(fields).alias("field_name", "value")
        )
        .groupBy("collection", "field_name", value_type.alias("json_type"))
        .agg(
            F.count("*").alias("total_rows"),
            F.min("archived_at").alias("first_at"),
            F.max("archived_at").alias("last_at"),
        )
    )


def unarchived_deletions(tables: Tables) -> DataFrame:
    """Return referenced ids that have neither an account row nor a parseable account document."""
    account_docs_df = filter_by_collection(tables[ARCHIVE], "accounts").select(
        F.col("doc_id").alias("account_id"), "body"
    )
    parsed_df = account_docs_df.transform(with_document)
    reference_counts_df = count_by_key(
        ["account_id"],
        wallet_rows=tables["wallets"],
        inventory_rows=tables["inventory"],
        queue_rows=tables[QUEUE],
        archive_rows=tables[ARCHIVE],
        live=account_ids(tables["accounts"]),
        documents=account_docs_df,
        readable=parsed_df.filter(F.col("document").isNotNull()),
    )
    return (
        reference_counts_df.filter(
            "account_id IS NOT NULL AND live = 0 AND readable = 0"
        )
        .filter("wallet_rows + inventory_rows + queue_rows + archive_rows > 0")
        .select(
            "account_id",
            F.when(F.col("documents") == 0, "no_document")
            .otherwise("unreadable")
            .alias("problem"),
            "wallet_rows",
            "inventory_rows",
            (F.col("queue_rows") > 0).alias("queued"),
        )
    )
