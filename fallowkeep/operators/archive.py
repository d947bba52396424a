"""Operators for the document archive.

Each archive row stores one version of a document: ``collection`` and ``doc_id`` form the key,
``account_id`` is the owner, and ``body`` is a JSON snapshot of the source row at ``archived_at``.
The keys are stored as columns, so existence checks never read or parse the body.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fallowkeep.functions.columns import first_match
from fallowkeep.functions.json_values import to_json_object
from fallowkeep.functions.times import Time, moment
from fallowkeep.operators.documents import (
    decode_bodies,
    deduplicate_by_key,
    to_documents,
)
from fallowkeep.operators.grouping import first_row_per_group, union_all, union_labelled
from fallowkeep.operators.keys import flag_key_matches, select_by_keys
from fallowkeep.operators.skew import NO_HOT_KEYS, lookup_join
from fallowkeep.policy import DEFAULT_COLLECTIONS, Collection
from fallowkeep.sources.tables import Tables

DOCUMENT_KEY = ["collection", "doc_id"]


def filter_by_collection(archive: DataFrame, *names: str) -> DataFrame:
    """Return the archive rows whose collection exactly matches one of ``names``."""
    return archive.filter(F.col("collection").isin(*names))


def first_versions(archive: DataFrame) -> DataFrame:
    """Return the earliest archived version of each document, even if it is unreadable."""
    return first_row_per_group(
        archive, DOCUMENT_KEY, ["archived_at", "body", "account_id"]
    )


def select_queued_document_rows(
    df: DataFrame, collection: Collection, queue: DataFrame
) -> DataFrame:
    """Return one source row per document in ``collection`` that a queued account owns."""
    key = collection.id_column
    prefer = collection.prefer
    if not prefer:
        return _filter_queued(df, collection, queue)
    # In both branches, deduplication shares its shuffle with a join on the same key.
    if collection.keyed_by_owner:
        return _filter_queued(deduplicate_by_key(df, key, prefer), collection, queue)
    return deduplicate_by_key(_filter_queued(df, collection, queue), key, prefer)


def lookup_document_rows(
    df: DataFrame, collection: Collection, documents: DataFrame
) -> DataFrame:
    """Return the ``select_queued_document_rows`` output for a subset of ``required_documents``.

    The join uses the document key which, unlike the owner key, is never skewed.
    """
    key = collection.id_column
    requested_docs = filter_by_collection(documents, collection.name)
    if collection.prefer and collection.keyed_by_owner:
        df = deduplicate_by_key(df, key, collection.prefer)
    elif collection.prefer:
        df = select_queued_document_rows(df, collection, requested_docs)
    return lookup_join(
        df, key, requested_docs.select("doc_id"), "doc_id", "left_semi", NO_HOT_KEYS
    )


def archive_rows(df: DataFrame, collection: Collection, as_of: Time) -> DataFrame:
    """Convert source rows to archive rows. The body has all columns, with the key as ``_id``."""
    owner_column = "_id" if collection.keyed_by_owner else collection.owner_column
    return to_documents(df, collection.id_column).select(
        F.col("_id").alias("doc_id"),
        F.lit(collection.name).alias("collection"),
        F.col(owner_column).alias("account_id"),
        moment(as_of).alias("archived_at"),
        to_json_object("*").alias("body"),
    )


def decode_archived_rows(
    documents: DataFrame, collection: Collection, schema: StructType
) -> DataFrame:
    """Decode archive rows, adding ``status`` and the restored ``row`` (null unless ``ok``)."""
    key_columns = {
        collection.owner_column: F.col("account_id"),
        collection.id_column: F.col("doc_id"),
    }
    body_schema = StructType(
        [field for field in schema if field.name not in key_columns]
    )
    row = F.struct(
        *(
            key_columns.get(name, F.col("record")[name]).alias(name)
            for name in schema.names
        )
    )
    decoded = decode_bodies(documents, body_schema)
    return decoded.withColumn("row", F.when(F.col("status") == "ok", row)).drop(
        "record"
    )


def archived_ids(archive: DataFrame, collection: Collection) -> DataFrame:
    """Return the archived document ids of ``collection``, named after its source id column."""
    return (
        filter_by_collection(archive, collection.name)
        .select("doc_id")
        .toDF(collection.id_column)
    )


def required_documents(
    tables: Tables,
    queue: DataFrame,
    collections: Sequence[Collection] = DEFAULT_COLLECTIONS,
) -> DataFrame:
    """Return ``collection``, ``doc_id`` and ``account_id`` for each queued account's documents."""

    def select_document_keys(collection: Collection) -> DataFrame:
        df = tables[collection.name]
        key = collection.id_column
        owner_column = collection.owner_column
        if collection.prefer and collection.keyed_by_owner:
            # The keys are the same whichever of an owner's rows deduplication would keep.
            keys = _filter_queued(df.select(key).distinct(), collection, queue)
        else:
            keys = select_queued_document_rows(df, collection, queue)
        return keys.select(key, owner_column).toDF("doc_id", "account_id")

    return union_labelled(
        {entry.name: select_document_keys(entry) for entry in collections}, "collection"
    )


def flag_archived(documents: DataFrame, archive: DataFrame) -> DataFrame:
    """Add an ``archived`` flag that is true if the archive has any version of the document."""
    return flag_key_matches(documents, archive.select(*DOCUMENT_KEY), "archived")


def missing_documents(required_docs: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the ``required_documents`` that have no version in the archive."""
    return required_docs.join(
        archive.select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY, "left_anti"
    )


def find_unrestorable_documents(
    tables: Tables,
    queue: DataFrame,
    archive: DataFrame,
    collections: Sequence[Collection] = DEFAULT_COLLECTIONS,
) -> DataFrame:
    """Return the ``required_documents`` that cannot be restored, with the reason in ``problem``.

    The reason is ``missing``, or ``unreadable`` if the earliest version fails to decode.
    """

    def find_problems(collection: Collection) -> DataFrame:
        required_docs = required_documents(tables, queue, [collection])
        archived_docs = first_versions(
            filter_by_collection(archive, collection.name)
        ).select(*DOCUMENT_KEY, "body", F.lit(True).alias("found"))
        documents = required_docs.join(archived_docs, DOCUMENT_KEY, "left")
        conditions = {
            "missing": F.col("found").isNull(),
            "unreadable": F.col("status") != "ok",
        }
        return (
            decode_archived_rows(documents, collection, tables[collection.name].schema)
            .select(*required_docs.columns, first_match(conditions).alias("problem"))
            .dropna(subset="problem")
        )

    return union_all(map(find_problems, collections))


def archive_coverage(
    tables: Tables,
    queue: DataFrame,
    archive: DataFrame,
    collections: Sequence[Collection] = DEFAULT_COLLECTIONS,
) -> DataFrame:
    """Count the queue's ``expected``, ``archived`` and ``missing`` documents per collection.

    ``purge_allowed`` is true only if no collection has missing documents.
    """
    required_docs = flag_archived(
        required_documents(tables, queue, collections), archive
    )

    def count_documents(name: str) -> Column:
        in_collection = F.col("collection") == name
        return F.struct(
            F.lit(name).alias("collection"),
            F.count_if(in_collection).alias("expected"),
            F.count_if(in_collection & F.col("archived")).alias("archived"),
            F.count_if(in_collection & ~F.col("archived")).alias("missing"),
        )

    totals = required_docs.agg(
        F.array(
            *(count_documents(collection.name) for collection in collections)
        ).alias("figures"),
        (F.count_if(~F.col("archived")) == 0).alias("purge_allowed"),
    )
    return totals.select(F.inline("figures"), "purge_allowed")


def _filter_queued(
    documents: DataFrame, collection: Collection, queue: DataFrame
) -> DataFrame:
    owner_column = collection.owner_column
    queued_ids = queue.select("account_id")
    return select_by_keys(
        documents, owner_column, queued_ids, unique=collection.keyed_by_owner
    )
