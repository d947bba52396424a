"""Lossless JSON serialization and parsing of untrusted JSON.

Values are parsed as Spark variants, so no schema is required up front.
"""

from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from fallowkeep.functions.columns import named

# By default Spark omits null fields and truncates timestamps to milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?\z"
# Randomized so that the input cannot spoof it.
_END_SENTINEL = uuid4().hex
# Parse strict JSON, without the parser's default limits on value length.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# A variant is limited to 128 MB and can be up to about four times the size of its JSON text.
_MAX_SAFE_VARIANT_BYTES = 32 << 20


def to_json_object(*fields: Column | str) -> Column:
    """Serialize ``fields`` as one JSON object, preserving nulls and microsecond precision."""
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def with_document(rows: DataFrame, name: str = "document") -> DataFrame:
    """Parse ``body`` into a variant column, which is null unless it is exactly one JSON object.

    For duplicate keys the last value is used. This requires a Spark config that remains set for
    the session. If a body fails to parse and is large enough that its size may be the cause, the
    job fails instead of treating the record as corrupt.

    Spark's parser stops after the first value, so a sentinel is appended to detect trailing
    garbage. Passing the result through a generator prevents Catalyst from inlining the parse into
    every filter that references a field.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")
    size_error = F.raise_error(
        "an archived body is too large to tell whether it is damaged"
    )

    def unwrap(pair: Column) -> Column:
        has_sentinel = F.get(pair, 1).try_cast("string") == _END_SENTINEL
        is_oversized = F.octet_length(body) > _MAX_SAFE_VARIANT_BYTES
        return F.when(has_sentinel, F.get(pair, 0)).when(is_oversized, size_error)

    wrapped = F.when(
        body.rlike(r"^\s*\{"), F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]'))
    )
    parsed = F.from_json(wrapped, "array<variant>", _PARSER_OPTIONS)
    # Spark lowers its size estimate when a variant column is dropped, but only raises it when a
    # projection adds one. Adding it directly from a generator would make a large table look small
    # enough to broadcast.
    parsed_df = rows.withColumn(name, F.transform(F.array(parsed), unwrap))
    return parsed_df.withColumn(name, F.explode_outer(named(name)))


def get_typed_field(document: Column, name: str, as_type: str = "variant") -> Column:
    """Extract a top-level field, returning null if it is missing or not castable to ``as_type``."""
    quote = "'" if '"' in name else '"'
    return F.try_variant_get(document, f"$[{quote}{name}{quote}]", as_type)


def json_type(value: Column) -> Column:
    """Return ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    # Keyed by the first three letters of the Spark type name: VOID, BOOLEAN, BIGINT and so on.
    types_by_prefix = {
        "VOI": "null",
        "BOO": "boolean",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "STR": "string",
        "ARR": "array",
        "OBJ": "object",
    }
    type_map = F.create_map(
        *(F.lit(item) for pair in types_by_prefix.items() for item in pair)
    )
    return type_map[F.substring(F.schema_of_variant(value), 1, 3)]


def number(value: Column) -> Column:
    """Cast a JSON number to double. Anything else, including a numeric string, becomes null."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def matches_type(value: Column, converted: Column, data_type: DataType) -> Column:
    """Check whether the variant ``value`` is missing, null, or strictly of ``data_type``.

    ``converted`` is the result of ``try_cast`` to that type. The cast catches out-of-range values
    but accepts "7" or 7.5 as an integer, so the JSON type is checked as well.
    """
    if isinstance(data_type, StructType):
        checks = (
            matches_type(get_typed_field(value, f.name), converted[f.name], f.dataType)
            for f in data_type
        )
        is_valid = reduce(and_, checks, F.lit(True))
    elif isinstance(data_type, ArrayType):
        is_valid = _all_match_type(
            value.try_cast("array<variant>"), converted, data_type.elementType
        )
    elif isinstance(data_type, MapType):
        map_values = F.map_values(value.try_cast("map<string,variant>"))
        is_valid = _all_match_type(
            map_values, F.map_values(converted), data_type.valueType
        )
    elif isinstance(data_type, IntegralType):
        is_valid = F.schema_of_variant(value) == "BIGINT"
    elif isinstance(data_type, NumericType):
        is_valid = json_type(value) == "number"
    elif isinstance(data_type, BooleanType):
        is_valid = json_type(value) == "boolean"
    elif isinstance(data_type, TimestampNTZType):
        is_valid = value.try_cast("string").rlike(_ISO_TIME)
    else:
        is_valid = json_type(value) == "string"
    return F.when(
        converted.isNull(), value.isNull() | F.is_variant_null(value)
    ).otherwise(is_valid)


def _all_match_type(values: Column, converted: Column, data_type: DataType) -> Column:
    checks = F.zip_with(
        values, converted, lambda value, typed: matches_type(value, typed, data_type)
    )
    return ~F.array_contains(checks, False)
