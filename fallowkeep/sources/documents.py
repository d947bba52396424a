"""Read and write document collections, stored as plain directories that other systems can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fallowkeep.functions.json_values import JSON_OPTIONS
from fallowkeep.sources.files import Location
from fallowkeep.sources.tables import create_small_df

_STRICT_JSON = JSON_OPTIONS | {"mode": "FAILFAST"}


def write_documents(
    df: DataFrame, path: str, format: str = "json", append: bool = True, **options: str
) -> None:
    """Write ``df`` to the collection at ``path``, preserving nulls and microsecond precision.

    If ``append`` is false, the collection must not already exist.
    """
    mode = "append" if append else "errorifexists"
    df.write.options(**(JSON_OPTIONS | options)).save(path, format=format, mode=mode)


def read_documents(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    format: str = "json",
    **options: str
) -> DataFrame:
    """Read a collection with the given schema, failing on malformed documents.

    Returns an empty DataFrame if the collection does not exist.
    """
    if not Location(spark, path).exists():
        return create_small_df(spark, [], schema)
    return spark.read.load(
        path, format=format, schema=schema, **(_STRICT_JSON | options)
    )


def read_documents_with_field_count(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a JSON collection, adding the number of top-level fields in each raw document.

    Explicit nulls and missing fields both parse to null; ``field_count`` tells them apart.
    """
    parsed_df = spark.read.text(path).select(
        F.from_json("value", schema, _STRICT_JSON).alias("document"),
        F.size(F.json_object_keys("value")).alias("field_count"),
    )
    return parsed_df.select("document.*", "field_count")
