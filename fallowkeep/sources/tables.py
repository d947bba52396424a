"""Read-only input tables."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fallowkeep.functions.columns import named
from fallowkeep.session import run_concurrently
from fallowkeep.sources.files import Location
from fallowkeep.sources.schemas import ARCHIVE, SCHEMAS, to_struct_type, require_columns

Tables = Mapping[str, DataFrame]


def scan_table(
    spark: SparkSession,
    source: str,
    format: str = "parquet",
    columns: Sequence[str] | None = None,
    **options: str,
) -> DataFrame:
    """Read the table at ``source`` in any Spark file format, optionally selecting ``columns``."""
    df = spark.read.load(source, format=format, **options)
    return df.select(*columns) if columns else df


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = to_struct_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def compute_checksum(df: DataFrame) -> str:
    """Return an order-independent checksum of all rows."""
    # xxhash64 skips nulls, so swapping a value with a null could leave the hash unchanged. To
    # detect that, add a null flag for each column and cast nested columns to strings.
    hash_inputs = [
        named(name).cast("string" if "<" in dtype else dtype)
        for name, dtype in df.dtypes
    ]
    hash_inputs += [column.isNull() for column in hash_inputs]
    return str(df.agg(F.sum(F.xxhash64(*hash_inputs).cast("decimal(20,0)"))).first()[0])


class Export(Tables):
    """A database export: one Parquet file or folder called ``<table>.parquet`` per table.

    Each table is validated against its declared schema on first access. Extra columns are kept,
    so that jobs store and archive them too. The archive does not exist before the first backup,
    so that table alone reads as empty if it is missing.

    Args:
        names: Limits the export to these tables and validates them eagerly, in parallel.
    """

    def __init__(
        self, spark: SparkSession, folder: str, names: Iterable[str] = ()
    ) -> None:
        self.spark = spark
        self._folder = Location(spark, folder).qualified()
        self._opened: dict[str, DataFrame] = {}
        required_names = list(dict.fromkeys(names))
        self._names = required_names or list(SCHEMAS)
        run_concurrently(spark, self.__getitem__, required_names)

    def fingerprint(self, name: str) -> str:
        """Return a hash of the paths, sizes and modification times of a table's files."""
        spark = self.spark
        path = self._location(name).path
        files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
        return compute_checksum(files_df.select("path", "length", "modificationTime"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self:
                raise KeyError(f"no table {name} in {self._folder.path}")
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        if name not in self._names:
            return False
        return name in self._opened or name == ARCHIVE or self._location(name).exists()

    def __iter__(self) -> Iterator[str]:
        return (name for name in self._names if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _open(self, name: str) -> DataFrame:
        spark, location = self.spark, self._location(name)
        if name == ARCHIVE and not location.exists():
            return create_small_df(spark, [], SCHEMAS[name])
        return require_columns(
            scan_table(spark, location.path), SCHEMAS[name], location.path
        )

    def _location(self, name: object) -> Location:
        return self._folder / f"{name}.parquet"
