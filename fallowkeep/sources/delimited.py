r"""Read and write tab-separated exports in PostgreSQL's ``COPY`` text format.

Null is written as ``\N``; backslashes, tabs and line breaks in a value are escaped. Each record is
therefore a single line, so Spark can split files of any size across tasks, which it cannot do
for multiline CSV.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from fallowkeep.functions.columns import named
from fallowkeep.sources.schemas import SchemaError, to_struct_type

# The format's separator, null marker and escape sequences.
SEPARATOR = "\t"
NULL = r"\N"
BACKSLASH = "\\"
ESCAPES = {"\b": r"\b", "\f": r"\f", "\n": r"\n", "\r": r"\r", "\t": r"\t", "\v": r"\v"}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of text files, one record per line."""
    _require_flat_schema(df.schema)
    values = [
        _escape(named(name)) if dtype == "string" else named(name).cast("string")
        for name, dtype in df.dtypes
    ]
    line = F.concat_ws(SEPARATOR, *(F.coalesce(value, F.lit(NULL)) for value in values))
    df.select(line).write.text(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Parse each line into a typed ``record``, its ``raw`` text and a ``valid`` flag.

    A line is valid if it has one value per column and every value casts to its column's type.
    Invalid lines keep the values that could be parsed, which usually identifies the record.
    """
    schema = to_struct_type(schema)
    _require_flat_schema(schema)
    values, cast_checks = [], []
    for index, field in enumerate(schema):
        text = F.nullif(F.get("texts", index), F.lit(NULL))
        if isinstance(field.dataType, StringType):
            value = _unescape(text)
        else:
            value = text.try_cast(field.dataType)
            cast_checks.append(text.isNull() | value.isNotNull())
        values.append(value.alias(field.name))
    # Wrap the split in explode() so it runs once per line, not once per downstream predicate.
    lines_df = spark.read.text(path).select(
        F.col("value").alias("raw"),
        F.explode(F.array(F.split("value", SEPARATOR))).alias("texts"),
    )
    is_valid = reduce(and_, cast_checks, F.size("texts") == len(schema))
    return lines_df.select(
        F.struct(*values).alias("record"), "raw", is_valid.alias("valid")
    )


def _require_flat_schema(schema: StructType) -> None:
    for field in schema:
        if not isinstance(field.dataType, AtomicType) or isinstance(
            field.dataType, BinaryType
        ):
            raise SchemaError(f"{field.simpleString()} has no delimited text form")


def _escape(text: Column) -> Column:
    for character, escape in {BACKSLASH: BACKSLASH * 2, **ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape(text: Column) -> Column:
    """Decode the escape sequences in ``text``.

    Splits on escaped backslashes first, so that the next character is not read as an escape.
    """

    def unescape_segment(segment: Column) -> Column:
        for character, escape in ESCAPES.items():
            segment = F.replace(segment, F.lit(escape), F.lit(character))
        return segment

    segments = F.transform(F.split(text, r"\\\\"), unescape_segment)
    return F.when(
        text.contains(BACKSLASH), F.array_join(segments, BACKSLASH)
    ).otherwise(text)
