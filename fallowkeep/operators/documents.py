"""Convert rows of any schema to keyed documents, and decode JSON bodies back into rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from fallowkeep.functions.columns import first_match, named
from fallowkeep.functions.json_values import (
    get_typed_field,
    matches_type,
    to_json_object,
    with_document,
)
from fallowkeep.operators.filters import drop_null_keys
from fallowkeep.operators.grouping import first_row_per_group
from fallowkeep.operators.keys import join_parent, filter_new_keys
from fallowkeep.operators.ranking import with_position_in_group
from fallowkeep.sources.schemas import SchemaError, to_struct_type


def rename_id_column(df: DataFrame, id_column: str) -> DataFrame:
    """Rename ``id_column`` to ``_id``, preserving column order."""
    if id_column not in df.columns:
        raise SchemaError(f"no key column {id_column} among {df.columns}")
    if id_column != "_id" and "_id" in df.columns:
        raise SchemaError(f"cannot rename {id_column}: there is a column _id already")
    return df.withColumnRenamed(id_column, "_id")


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast top-level decimal columns to double. Nested decimals are left unchanged."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: named(name).cast("double") for name in decimal_columns}
    )


def to_documents(df: DataFrame, id_column: str, exact: bool = False) -> DataFrame:
    """Convert rows to documents keyed by ``_id``, casting decimals to double unless ``exact``."""
    keyed_df = rename_id_column(df, id_column)
    return keyed_df if exact else decimals_to_double(keyed_df)


def deduplicate_by_key(
    df: DataFrame, key: str, prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per non-null ``key``, ordered by ``prefer`` and then by JSON text."""
    non_null_df = drop_null_keys(df, key)
    other_columns = [named(name) for name in df.columns if name not in (key, *prefer)]
    tiebreaker = to_json_object(*other_columns) if other_columns else F.lit("")
    return first_row_per_group(
        non_null_df.withColumn("_text", tiebreaker), [key], [*prefer, "_text"]
    ).drop("_text")


def insert_if_absent(
    existing_df: DataFrame,
    docs: DataFrame,
    key: str = "_id",
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Return the ``docs`` to append: one row for each key that is not in ``existing_df``."""
    return filter_new_keys(deduplicate_by_key(docs, key, prefer), existing_df, key)


def decode_bodies(docs: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse each JSON ``body`` against ``schema``, adding ``status`` and ``record``.

    ``status`` is ``malformed`` if the body is not one complete JSON object, ``mistyped`` if a value
    does not match its field's type, and ``ok`` otherwise. ``record`` is null unless it is ``ok``.
    Missing fields are null and unknown fields are ignored, so older formats remain readable.
    """
    schema = to_struct_type(schema).toNullable()
    document = F.col("_document")
    converted = F.col("_converted")
    type_checks = (
        matches_type(get_typed_field(document, f.name), converted[f.name], f.dataType)
        for f in schema
    )
    error_conditions = {
        "malformed": document.isNull(),
        "mistyped": ~reduce(and_, type_checks),
    }
    return (
        with_document(docs, "_document")
        .withColumn("_converted", document.try_cast(schema))
        .withColumn("status", first_match(error_conditions, "ok"))
        .withColumn("record", F.when(F.col("status") == "ok", converted))
        .drop("_document", "_converted")
    )


def build_paged_documents(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    order_by: str,
    nest_as: str,
    page_size: int,
) -> DataFrame:
    """Nest each parent's ``children`` into pages of ``page_size``, sorted by ``order_by``.

    Each page has the parent's columns, ``page_no`` and ``page_count``. A parent without children
    gets one empty page. No array exceeds ``page_size``, regardless of the number of children.
    """
    child_columns = [
        order_by,
        *(name for name in children.columns if name not in (key, order_by)),
    ]
    parent_columns = [name for name in parents.columns if name != key]
    ranked_children = with_position_in_group(
        join_parent(children, parents, key, key), key, order_by
    )
    page_no = (F.expr(f"position div {page_size:d}") + 1).cast("int")
    page_count = (F.expr(f"(group_size - 1) div {page_size:d}") + 1).cast("int")
    pages = ranked_children.groupBy(
        key, page_no.alias("page_no"), page_count.alias("page_count"), *parent_columns
    ).agg(F.sort_array(F.collect_list(F.struct(*child_columns))).alias(nest_as))
    childless_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    empty_page = {
        "page_no": F.lit(1),
        "page_count": F.lit(1),
        nest_as: F.array().cast(pages.schema[nest_as].dataType),
    }
    return pages.unionByName(childless_parents.withColumns(empty_page))
