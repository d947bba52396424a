"""Versioned Parquet tables with atomic commits.

Parquet has no ``DELETE``, and overwriting a folder that a plan is reading destroys it. So every
change writes a new folder and then commits a manifest of the paths that now make up the table.
Readers see the old version or the new one, never a partial write, and a job that fails midway
loses no data. Each table supports one writer at a time.

Obsolete files remain until ``remove_retired`` is called, which deletes those that this application
wrote. Any others are only listed, by ``retired_files``.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fallowkeep.operators.filters import delete_where
from fallowkeep.operators.keys import delete_by_keys, select_by_keys
from fallowkeep.operators.skew import fits_broadcast
from fallowkeep.session import get_shuffle_partitions
from fallowkeep.sources.files import Journal, Location, ManagedFolder, plain_path
from fallowkeep.sources.schemas import ARCHIVE, QUEUE, SchemaError, require_columns
from fallowkeep.sources.scratch import write_and_count
from fallowkeep.sources.tables import Tables, create_small_df

PARTITION_COLUMN = "part"
# Amendments (merge-on-read deltas) are merged into the table once they exceed this fraction of its
# rows, for a constant amortized cost per row. Until then they use at most MAX_AMENDMENTS folders.
MAX_AMENDED_FRACTION = 0.25
MAX_AMENDMENTS = 32

Transform = Callable[[DataFrame], DataFrame]

# Folders written by this application, keyed by table path.
_managed_folders: defaultdict[str, list[ManagedFolder]] = defaultdict(list)


class SortSpec(NamedTuple):
    """Sort each file by ``column`` so that range scans can skip most Parquet pages.

    If ``ranged``, rows are also range-partitioned, so that deleting a range rewrites few files.
    """

    column: str
    ranged: bool = False


# A purge batch is one range of account ids. It is deleted from two tables and looked up in three.
SORT_SPECS = {
    "accounts": SortSpec("id", ranged=True),
    QUEUE: SortSpec("account_id", ranged=True),
    "wallets": SortSpec("account_id"),
    "inventory": SortSpec("account_id"),
    ARCHIVE: SortSpec("account_id"),
}


class WriteValidationError(RuntimeError):
    """The written rows do not reconcile with their source, so they were not committed."""


class CommitMarker(NamedTuple):
    """Committed with a change to record that ``writer`` completed ``step``, which must increase."""

    writer: str
    step: int


@dataclass(frozen=True)
class _Version:
    """The manifest of one table version. Version 0 means the table is not stored yet."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    paths: Sequence[str] = ()
    rows: int = 0
    layout: str | None = None
    receipts: dict[str, int] = field(default_factory=dict)
    amendments: Sequence[str] = ()
    amended_rows: int = 0
    amended_by: str | None = None

    def plus(self, paths: Sequence[str], row_count: int) -> "_Version":
        """Return a copy that also includes the existing ``paths``, holding ``row_count`` rows."""
        return replace(self, paths=[*paths, *self.paths], rows=row_count + self.rows)


class StoredTable:
    """A mutable, versioned table at a fixed location.

    Args:
        initial: Supplies the rows until the first change, which stores a copy of them.
        empty: The schema of the empty DataFrame returned if there is no stored or initial data.
        layout: A SQL expression to partition the output by. Once used, it is saved with the
            table and applies to later writes.
        sort_spec: The sort order and range partitioning applied on write.
    """

    def __init__(
        self,
        location: Location,
        initial: Callable[[], DataFrame] | None = None,
        empty: StructType | str | None = None,
        layout: str | None = None,
        sort_spec: SortSpec | None = None,
    ) -> None:
        self.location = location.qualified()
        self._initial = initial
        self._empty = empty
        self._layout = layout
        self._order = sort_spec
        self._versions = Journal(location / "_versions")
        self._latest = _Version()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return len(self._versions)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later changes do not affect the returned DataFrame."""
        current = self._current()
        if current.amendments:
            return self._scan_amended(current)
        if current.number:
            return self._scan(current, current.paths)
        if self._initial is not None:
            return self._initial()
        if self._empty is not None:
            return create_small_df(self.location.spark, [], self._empty)
        raise KeyError(f"no table at {self.location.path}")

    def count(self) -> int:
        """Return the row count, without a scan if the table is stored and has no amendments."""
        current = self._current()
        if current.amendments:
            return self.read().count()
        return current.rows if current.number else self._initial_count

    def files(self) -> list[str]:
        """List the data files in the current version."""
        return sorted(map(plain_path, self.read().inputFiles())) if self.version else []

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read the given ``files`` with the table's schema."""
        return self._scan(self._current(), files)

    def files_holding(
        self, select_matches: Transform, among: Sequence[str]
    ) -> list[str]:
        """List the files under the ``among`` paths with a row that ``select_matches`` returns."""
        if not among:
            return []
        with_path_df = self.read_files(among).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        # Safe to collect: at most one row per file, and the driver already holds the file list.
        file_rows = select_matches(with_path_df).select("_file").distinct().collect()
        return sorted(plain_path(file) for (file,) in file_rows)

    def read_every_file(self) -> DataFrame:
        """Read all data files under a stored table's location, including obsolete ones."""
        return self.read_files([self.location.path])

    def retired_files(self) -> list[str]:
        """List files left by old versions and failed jobs. Delete them only while no job runs."""
        if not self.version:
            return []
        return sorted(
            set(map(plain_path, self.read_every_file().inputFiles()))
            - set(self.files())
        )

    def remove_retired(self) -> None:
        """Delete the files that this application wrote and the table no longer references.

        This invalidates DataFrames that were read before the last change. Files written by other
        applications are never deleted.
        """
        self._merge_amendments()
        current_paths = set(self._current().paths)
        owned_folders = _managed_folders[self.location.path]
        for folder in owned_folders:
            folder.remove_all_but(current_paths)
        owned_folders[:] = [folder for folder in owned_folders if folder.exists()]

    def appended_since(self, version: int) -> DataFrame:
        """Return the rows added after ``version``. All changes since then must be appends."""
        current = self._current()
        old_paths = set(self._load(version).paths)
        if not old_paths <= set(current.paths):
            raise ValueError(
                f"{self.location.path} was rewritten after version {version}"
            )
        return self._scan(
            current, [path for path in current.paths if path not in old_paths]
        )

    def last_step(self, writer: str) -> int:
        """Return the step in the latest ``CommitMarker`` of ``writer``, or -1 if there is none."""
        return self._current().receipts.get(writer, -1)

    def ensure_stored(self) -> int:
        """Write the initial rows if the table is not stored yet, and return its version."""
        if not self.version:
            self.replace_rows(self.read())
        return self.version

    def replace_rows(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        marker: CommitMarker | None = None,
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        ``df`` may be derived from the table itself. ``check`` validates the written data before
        the commit and can raise to abort it.
        """
        current = self._current()
        staged = self._write(df, current)
        if check is not None:
            check(self._scan(staged, staged.paths))
        self._publish(staged, marker)
        return staged.rows

    def append_rows(self, df: DataFrame, marker: CommitMarker | None = None) -> int:
        """Append ``df`` as new files and return the number of rows written.

        If ``marker`` is already committed, nothing is appended, which makes retrying a step
        after a crash idempotent.
        """
        if marker and self.last_step(marker.writer) >= marker.step:
            return 0
        if self._initial is not None:
            self.ensure_stored()
        self._merge_amendments()
        current = self._current()
        staged = self._write(self._conform(df, current), current)
        if staged.rows or not current.number:
            self._publish(staged.plus(current.paths, current.rows), marker)
        return staged.rows

    def replace_files(self, files: Sequence[str], df: DataFrame) -> None:
        """Atomically replace the given data ``files`` with the rows of ``df``."""
        current = self._current()
        prefixes = tuple(f"{path}/" for path in current.paths)
        if current.amendments or not all(
            f"{file}/".startswith(prefixes) for file in files
        ):
            raise ValueError(
                f"not current files of {self.location.path}: {min(files)} and others"
            )
        # Files are listed individually only for folders in which some were replaced.
        spark, replaced = self.location.spark, set(files)
        retained_paths = [
            entry.path
            for path in current.paths
            for entry in Location(spark, path).all_but(replaced)
        ]
        retained_count = (
            current.rows - self._scan(current, files).count() if retained_paths else 0
        )
        staged = self._write(self._conform(df, current), current)
        self._publish(staged.plus(sorted(retained_paths), retained_count))

    def compact(self) -> None:
        """Rewrite the table into evenly sized files. Useful after many small appends."""
        self.replace_rows(self.read().hint("rebalance"))

    def delete(
        self, select_matches: Transform, apply_delete: Transform, likely: bool = False
    ) -> int:
        """Keep the rows that ``apply_delete`` returns, and return the number of rows deleted.

        Only files with a row that ``select_matches`` returns are rewritten, so it must return at
        least the rows to be deleted. If matches are ``likely``, a small single-file table is
        rewritten without scanning for them first, which would cost nearly as much.
        """
        self._merge_amendments()
        count_before = self.count()
        if not self.version:
            self.replace_rows(apply_delete(self.read()))
        elif files := self._files_to_rewrite(select_matches, likely):
            self.replace_files(files, apply_delete(self.read_files(files)))
        return count_before - self.count()

    def delete_where(self, condition: Column) -> int:
        """Delete the rows for which ``condition`` is true and return the number deleted."""
        return self.delete(
            lambda df: df.filter(condition), lambda df: delete_where(df, condition)
        )

    def delete_by_keys(
        self, column: str, keys_df: DataFrame, unique: bool = False
    ) -> int:
        """Delete the rows whose ``column`` is in ``keys_df`` and return the number deleted."""
        return self.delete(
            lambda df: select_by_keys(df, column, keys_df, unique),
            lambda df: delete_by_keys(df, column, keys_df, unique),
        )

    def amend(self, keys_df: DataFrame, df: DataFrame | None = None) -> None:
        """Replace all rows for the given keys with ``df``, or delete them if ``df`` is omitted.

        Only the delta is written, and it is merged on read. This suits frequent small changes to
        scattered keys, each of which would otherwise rewrite most files.

        Args:
            keys_df: Distinct, non-null keys in a single column named after the table's key column.
        """
        (key,) = keys_df.columns
        df = self.read().limit(0) if df is None else df
        if self._current().amended_by != key:
            self._merge_amendments()
        current = self._current()
        if not current.rows:
            self.replace_rows(delete_by_keys(self.read(), key, keys_df).unionByName(df))
            return

        delta_df = (
            self._conform(df, current)
            .withColumn("_erases", F.lit(False))
            .unionByName(
                keys_df.withColumn("_erases", F.lit(True)), allowMissingColumns=True
            )
            .withColumn("_amendment", F.lit(current.number))
        )
        prior_paths = current.amendments
        prior_count = current.amended_rows
        if len(prior_paths) >= MAX_AMENDMENTS:
            delta_df = delta_df.unionByName(self._scan_amendments(current))
            prior_paths = ()
            prior_count = 0
        folder = self._new_folder()
        if not (delta_count := write_and_count(delta_df, folder.path)):
            folder.remove()
            return
        updates = {
            "amendments": [*prior_paths, folder.path],
            "amended_rows": prior_count + delta_count,
        }
        self._publish(
            replace(current, number=current.number + 1, amended_by=key, **updates)
        )
        if prior_count + delta_count > MAX_AMENDED_FRACTION * current.rows:
            self._merge_amendments()

    @cached_property
    def _initial_count(self) -> int:
        return self.read().count()

    def _files_to_rewrite(self, select_matches: Transform, likely: bool) -> list[str]:
        if likely and fits_broadcast(self.read()) and len(files := self.files()) == 1:
            return files
        return self.files_holding(select_matches, self._current().paths)

    def _merge_amendments(self) -> None:
        if self._current().amendments:
            self.replace_rows(self.read())

    def _scan_amendments(self, version: _Version) -> DataFrame:
        schema = StructType.fromJson(version.schema).add("_erases", "boolean")
        reader = self.location.spark.read.schema(schema.add("_amendment", "integer"))
        return reader.parquet(*version.amendments)

    def _scan_amended(self, version: _Version) -> DataFrame:
        """Read the table, replacing each amended key's rows with those of its latest amendment."""
        key = version.amended_by
        deltas_df = self._scan_amendments(version)
        latest_df = (
            deltas_df.filter("_erases")
            .groupBy(key)
            .agg(F.max("_amendment").alias("_amendment"))
        )
        unchanged_df = delete_by_keys(
            self._scan(version, version.paths), key, latest_df.select(key)
        )
        upserts_df = deltas_df.filter("NOT _erases").join(
            latest_df, latest_df.columns, "left_semi"
        )
        return unchanged_df.unionByName(upserts_df.drop("_erases", "_amendment"))

    def _current(self) -> _Version:
        if self._latest.number != (number := self.version):
            self._latest = self._load(number)
        return self._latest

    def _load(self, number: int) -> _Version:
        version = _Version(**self._versions.record(number))
        return _map_version_paths(version, lambda path: f"{self.location.path}/{path}")

    def _scan(self, version: _Version, paths: Sequence[str]) -> DataFrame:
        spark = self.location.spark
        schema = StructType.fromJson(version.schema)
        if not paths:
            return create_small_df(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _conform(self, df: DataFrame, current: _Version) -> DataFrame:
        if not current.number:
            return df
        schema = StructType.fromJson(current.schema)
        if extra_columns := set(df.columns) - set(schema.names):
            raise SchemaError(
                f"{self.location.path} has no columns {sorted(extra_columns)}"
            )
        return require_columns(df, schema, f"rows for {self.location.path}").to(schema)

    def _write(self, df: DataFrame, current: _Version) -> _Version:
        """Write ``df`` to a new folder and return an uncommitted version with only those rows."""
        folder = self._new_folder()
        layout = self._layout or current.layout
        output_df = self._arranged(df, layout)
        row_count = write_and_count(
            output_df, folder.path, *output_df.columns[len(df.columns) :]
        )
        if not row_count:
            folder.remove()
        paths = [folder.path] if row_count else []
        schema = df.schema.toNullable().jsonValue()
        return _Version(
            current.number + 1, schema, paths, row_count, layout, current.receipts
        )

    def _arranged(self, df: DataFrame, layout: str | None) -> DataFrame:
        """Apply the table's sort spec to ``df`` and append the partition column, if any."""
        if self._order and self._order.ranged:
            df = df.repartitionByRange(self._order.column)
            # Group adjacent files into subfolders so the manifest stays small after a range delete.
            if (files_per_folder := isqrt(get_shuffle_partitions(df.sparkSession))) > 2:
                layout = layout or f"spark_partition_id() div {files_per_folder}"
        partition_columns = [PARTITION_COLUMN] if layout else []
        if layout:
            df = df.select("*", F.expr(layout).alias(PARTITION_COLUMN))
        return (
            df.sortWithinPartitions(*partition_columns, self._order.column)
            if self._order
            else df
        )

    def _new_folder(self) -> ManagedFolder:
        folder = ManagedFolder(self.location, "rows")
        _managed_folders[self.location.path].append(folder)
        return folder

    def _publish(self, version: _Version, marker: CommitMarker | None = None) -> None:
        """Commit ``version`` with table-relative paths, so that a store can be copied or moved."""
        manifest = _map_version_paths(
            version, lambda path: path.removeprefix(f"{self.location.path}/")
        )
        markers = version.receipts | ({marker.writer: marker.step} if marker else {})
        self._versions.add(asdict(replace(manifest, receipts=markers)), version.number)


def _map_version_paths(version: _Version, path_fn: Callable[[str], str]) -> _Version:
    paths, amendments = (
        list(map(path_fn, group)) for group in (version.paths, version.amendments)
    )
    return replace(version, paths=paths, amendments=amendments)


class Store(Tables):
    """The root folder for state that persists between runs: tables, journals and checkpoints.

    A table that no job has changed yet is read from ``initial``, usually an ``Export``, which
    is never written to.
    """

    def __init__(
        self, spark: SparkSession, folder: str, initial: Tables | None = None
    ) -> None:
        self.spark = spark
        self.location = Location(spark, folder)
        self.initial = {} if initial is None else initial

    def table(
        self,
        name: str,
        empty: StructType | str | None = None,
        layout: str | None = None,
    ) -> StoredTable:
        """Return the table ``name``. If it does not exist, it starts with the schema ``empty``."""
        initial = (lambda: self.initial[name]) if name in self.initial else None
        return StoredTable(
            self.location / name, initial, empty, layout, SORT_SPECS.get(name)
        )

    def quarantine(
        self, name: str, empty: StructType | str | None = None
    ) -> StoredTable:
        """Return the quarantine table for rows rejected while loading ``name``."""
        return self.table(f"{name}_quarantine", empty)

    def journal(self, name: str) -> Journal:
        """Return the journal ``name``, a log of small records for other jobs and operators."""
        return Journal(self.location / f"_journals/{name}")

    def retired_files(self) -> list[str]:
        """List the ``retired_files`` of all tables."""
        return [file for name in self for file in self.table(name).retired_files()]

    def remove_retired(self) -> None:
        """Call ``remove_retired`` on all tables, including those whose first write failed."""
        for name in self.location.names():
            self.table(name).remove_retired()

    def __contains__(self, name: object) -> bool:
        return name in self.initial or self.table(str(name)).version > 0

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def __iter__(self) -> Iterator[str]:
        stored_names = (
            name for name in self.location.names() if self.table(name).version
        )
        return iter(sorted({*self.initial, *stored_names}))

    def __len__(self) -> int:
        return sum(1 for _ in self)
