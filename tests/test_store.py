from pathlib import Path
from shutil import copytree
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fallowkeep.session import run_concurrently
from fallowkeep.sources.schemas import ARCHIVE, QUEUE, SchemaError
from fallowkeep.sources.scratch import (
    Materialized,
    scratch_scope,
    settled,
    get_shared_folder,
)
from fallowkeep.sources.store import WriteValidationError, CommitMarker, Store
from fallowkeep.sources.tables import Export, compute_checksum, create_small_df
from tests.support import to_multiset, get_physical_plan, table, values


@pytest.fixture
def numbers(spark, new_store):
    """A table with ids 0 to 39, stored as four files of ten rows each."""
    stored_table = new_store().table("numbers")
    stored_table.replace_rows(spark.range(0, 40, numPartitions=4))
    return stored_table


def ids(stored_table):
    stored_ids = values(stored_table.read(), "id")
    assert stored_table.count() == len(stored_ids)
    return stored_ids


@pytest.mark.parametrize("cached", [False, True])
def test_table_can_be_overwritten_with_rows_derived_from_itself(numbers, cached):
    original_df = numbers.read().cache() if cached else numbers.read()
    numbers.replace_rows(original_df.filter("id < 3"))
    assert ids(numbers) == [0, 1, 2]
    assert original_df.unpersist().count() == 40


def test_failed_write_or_validation_leaves_table_unchanged(numbers):
    def fail_validation(written_df):
        raise WriteValidationError(f"{written_df.count()} rows")

    failing_df = numbers.read().selectExpr(
        "if(id = 35, raise_error('disk full'), 0) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        numbers.replace_rows(failing_df)
    with pytest.raises(WriteValidationError, match="3 rows"):
        numbers.replace_rows(numbers.read().filter("id < 3"), check=fail_validation)
    assert ids(numbers) == list(range(40))


def test_delete_rewrites_only_affected_files(spark, numbers, new_store):
    original_files = set(numbers.files())
    assert numbers.delete_where(F.col("id").between(12, 14)) == 3
    assert numbers.delete_by_keys("id", spark.range(38, 45)) == 2

    assert ids(numbers) == [*range(12), *range(15, 38)]
    assert len(original_files & set(numbers.files())) == 2
    assert set(new_store().retired_files()) == original_files - set(numbers.files())
    assert all(Path(file.removeprefix("file://")).exists() for file in original_files)


def test_retired_files_are_not_reread_with_their_directory(spark, numbers):
    numbers.append_rows(spark.range(40, 60, numPartitions=2))
    numbers.append_rows(spark.range(60, 70))
    for id_to_delete in (5, 45, 15):
        numbers.delete_where(F.col("id") == id_to_delete)
    assert ids(numbers) == [id_ for id_ in range(70) if id_ not in (5, 15, 45)]


def test_remove_retired_leaves_only_live_rows_on_disk(spark, numbers, new_store):
    with pytest.raises(Exception, match="disk full"):
        numbers.replace_rows(
            numbers.read().filter("id < 35 OR raise_error('disk full')")
        )
    numbers.delete_where(F.col("id").between(5, 14))
    numbers.amend(spark.range(39, 40))
    for _ in range(2):
        new_store().remove_retired()
    on_disk_df = spark.read.parquet(numbers.location.path, recursiveFileLookup=True)
    assert values(on_disk_df, "id") == ids(numbers) == [*range(5), *range(15, 39)]


def test_external_files_are_listed_as_retired_but_never_removed(
    spark, numbers, new_store, tmp_path
):
    store = Store(spark, str(copytree(new_store().location.path, tmp_path / "copy")))
    external_files = store.table("numbers").files()
    store.table("numbers").delete_where(F.lit(True))
    store.remove_retired()
    assert store.retired_files() == external_files


def test_amendments_defer_rewrite_until_threshold(spark, new_store, monkeypatch):
    def amend(keys, *rows):
        states.amend(
            create_small_df(spark, zip(keys), "id bigint"),
            create_small_df(spark, rows, schema),
        )

    monkeypatch.setattr("fallowkeep.sources.store.MAX_AMENDMENTS", 2)
    states = new_store().table("states")
    schema = "id bigint, state string"
    states.replace_rows(
        spark.range(0, 100, numPartitions=4).withColumn("state", F.lit("old"))
    )
    original_files = set(states.files())
    amend([1, 30, 200], (1, "a"), (1, "b"), (200, "c"))
    amend([1, 60], (1, "d"))
    amend([30, 200], (30, "e"))

    updated_rows = {(1, "d"), (30, "e")}
    assert (
        original_files < set(states.files()) and len(states._current().amendments) == 1
    )
    assert (
        set(to_multiset(new_store()["states"].filter("state != 'old'"))) == updated_rows
    )
    assert ids(states) == [id_ for id_ in range(100) if id_ != 60]

    amend(range(70, 100))
    assert not original_files & set(states.files())
    amend([2])
    assert states.delete_where(F.col("state") == "old") == 66
    assert set(to_multiset(states.read())) == updated_rows


def test_compaction_merges_small_files(numbers):
    numbers.compact()
    assert (ids(numbers), len(numbers.files())) == (list(range(40)), 1)


def test_copied_store_reads_its_own_files(spark, numbers, new_store, tmp_path):
    numbers.delete_where(F.col("id") < 5)
    copy_path = copytree(new_store().location.path, tmp_path / "copy")
    copied_table = Store(spark, str(copy_path)).table("numbers")
    assert ids(copied_table) == list(range(5, 40))
    assert all("/copy/" in file for file in copied_table.files())


def test_delete_without_matches_creates_no_new_version(numbers):
    assert numbers.delete_where(F.lit(None).cast("boolean")) == 0
    assert numbers.version == 1


def test_deleting_all_rows_leaves_readable_empty_table(numbers, new_store):
    numbers.delete_where(F.lit(True))
    reopened = new_store().table("numbers")
    assert (ids(reopened), reopened.read().columns) == ([], ["id"])


def test_append_keeps_existing_files_and_is_idempotent_per_commit_marker(
    spark, numbers
):
    original_files = set(numbers.files())
    assert numbers.append_rows(spark.range(2), CommitMarker("loader", 0)) == 2
    assert original_files < set(numbers.files())
    assert values(numbers.appended_since(1), "id") == [0, 1]

    numbers.delete_where(F.col("id") > 0)
    assert numbers.append_rows(spark.range(2), CommitMarker("loader", 0)) == 0
    assert numbers.append_rows(spark.range(2), CommitMarker("other", 0)) == 2
    assert ids(numbers) == [0, 0, 0, 1]


@pytest.mark.parametrize(
    "columns", [["int(id) AS id"], ["id", "1 AS more"], ["id AS other"]]
)
def test_append_rejects_schema_mismatch(spark, numbers, columns):
    with pytest.raises(SchemaError):
        numbers.append_rows(spark.range(1).selectExpr(*columns))


def test_concurrent_write_conflict_fails_later_commit(spark, numbers, new_store):
    def commit_concurrent_write(_):
        new_store().table("numbers").replace_rows(spark.range(1))

    with pytest.raises(FileExistsError):
        numbers.replace_rows(spark.range(5), check=commit_concurrent_write)
    assert ids(numbers) == [0]


def test_store_lists_tables_and_rejects_unknown_names(spark, new_store, numbers):
    store = new_store(given=spark.range(1))
    assert list(store) == ["given", "numbers"]
    assert "payments" not in store
    with pytest.raises(KeyError):
        store["payments"]


def test_export_is_validated_against_declared_schemas(spark, tmp_path):
    accounts = (
        table(spark, "accounts", "id", 1)
        .withColumn("level", F.lit("1"))
        .drop("clan_id")
    )
    accounts.write.parquet(str(tmp_path / "accounts.parquet"))
    queue = table(spark, QUEUE, "account_id", 1).withColumn("note", F.lit("by hand"))
    queue.write.parquet(str(tmp_path / f"{QUEUE}.parquet"))
    export = Export(spark, str(tmp_path))

    assert export[QUEUE].columns == ["account_id", "note"]
    assert export[ARCHIVE].count() == 0
    with pytest.raises(
        SchemaError, match="level should be int but is string; clan_id .* missing"
    ):
        export["accounts"]
    with pytest.raises(KeyError, match="payments"):
        Export(spark, str(tmp_path), [QUEUE, "payments"])


def test_scratch_files_are_written_to_shared_folder_and_cleaned_up(spark):
    with Materialized(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
    assert not file.exists()


def test_small_materialized_table_uses_single_partition(spark, scattering):
    partition_ids = (
        scattering.range(100).repartitionByRange("id").select(F.spark_partition_id())
    )
    written_df = Materialized(partition_ids.toDF("partition")).rows
    assert len(written_df.inputFiles()) == 1 and set(to_multiset(written_df)) == set(
        range(8)
    )
    assert "Exchange" not in get_physical_plan(
        Materialized(spark.range(100)).rows.distinct()
    )


@pytest.mark.parametrize(("how", "start"), [("left_anti", -100), ("left_semi", 0)])
def test_small_materialized_table_joins_large_table_in_parallel(spark, how, start):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with Materialized(session.range(-100, 100)) as small_df:
        joined = small_df.join(session.range(100_000), "id", how)
        assert values(joined, "id") == list(range(start, start + 100))
        assert max(to_multiset(joined, F.spark_partition_id()).values()) < 50


def test_checksum_ignores_row_order_but_detects_null_position(spark):
    def checksum(*rows):
        return compute_checksum(
            create_small_df(spark, rows, "a int, b int, c array<int>, d map<int, int>")
        )

    row1 = (1, None, [1, None], {})
    row2 = (None, 1, [1, None], {})
    row3 = (1, None, [None, 1], {})
    assert checksum(row1, row2) == checksum(row2, row1)
    assert (
        len({checksum(row1), checksum(row2), checksum(row3), checksum(row1, row1)}) == 4
    )


def test_settled_releases_intermediates_and_scratch_scope_releases_result(spark):
    intermediates = []

    @settled
    def double_ids():
        intermediates.extend(run_concurrently(spark, Materialized, [spark.range(3)]))
        return intermediates[0].rows.selectExpr("2 * id AS id")

    with scratch_scope():
        result = double_ids()
        file = Path(result.inputFiles()[0].removeprefix("file://"))
        assert not intermediates[0].folder.exists() and values(result, "id") == [
            0,
            2,
            4,
        ]
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
