import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fallowkeep.__main__ import main
from fallowkeep.queries.__main__ import main as run_query
from fallowkeep.sources.schemas import ARCHIVE, QUEUE, SchemaError
from fallowkeep.sources.store import Store
from tests.awkward_export import EdgeCaseRowGenerator, write_export
from tests.support import LONG_AGO, NOW, values


def test_cli_runs_daily_cycle_without_modifying_export(spark, tmp_path):
    def read_export_files():
        return {
            path: path.read_bytes() for path in export_dir.rglob("*") if path.is_file()
        }

    export_dir = tmp_path / "export"
    store_dir = str(tmp_path / "store")
    rows = EdgeCaseRowGenerator(seed=4).tables()
    write_export(export_dir, rows)
    files_before = read_export_files()
    store = Store(spark, store_dir)
    path_args = ["--export", str(export_dir), "--store", store_dir]

    with pytest.raises(SystemExit):
        main(path_args)
    main(["daily", *path_args, "--as-of", NOW.isoformat()])
    main(["backup", *path_args, "--as-of", NOW.isoformat()])
    queued_ids = set(values(store[QUEUE], "account_id"))
    main(["purge", *path_args, "--as-of", "2025-08-31T23:55:00"])

    assert queued_ids and store[QUEUE].count() == 0
    assert (
        set(values(store["accounts"], "id"))
        == {row["id"] for row in rows["accounts"]} - queued_ids
    )
    assert queued_ids <= set(
        values(store[ARCHIVE].filter("collection = 'accounts'"), "doc_id")
    )
    assert read_export_files() == files_before


def test_payment_in_next_export_protects_account_despite_stale_stored_copy(
    spark, tmp_path
):
    rows = {
        "accounts": [{"id": id_, "level": 0} for id_ in (1, 2)],
        "logons": [{"account_id": id_, "seen_at": LONG_AGO} for id_ in (1, 2)],
    }
    payments = {
        "monday": [],
        "tuesday": [{"id": 1, "channel": "kiosk", "account_id": 2}],
    }
    store_dir = str(tmp_path / "store")
    for day, mode in (("monday", "daily"), ("tuesday", "backup")):
        export_dir = write_export(tmp_path / day, rows | {"payments": payments[day]})
        main(
            [
                mode,
                "--export",
                str(export_dir),
                "--store",
                store_dir,
                "--as-of",
                NOW.isoformat(),
            ]
        )
    assert values(Store(spark, store_dir)[QUEUE], "account_id") == [1]


def test_detects_new_payer_when_file_name_size_and_mtime_are_unchanged(spark, tmp_path):
    def write_payment(payer_id):
        payment = pq.read_table(payments_file).set_column(
            2, "account_id", pa.array([payer_id])
        )
        pq.write_table(payment, payments_file, compression="none")
        os.utime(payments_file, (0, 0))
        return payments_file.stat().st_size

    rows = {
        "accounts": [{"id": id_, "level": 0} for id_ in (1, 2)],
        "logons": [{"account_id": id_, "seen_at": LONG_AGO} for id_ in (1, 2)],
        "payments": [{"id": 1, "channel": "kiosk"}],
    }
    export_dir = write_export(tmp_path / "export", rows)
    store_dir = str(tmp_path / "store")
    payments_file = export_dir / "payments.parquet" / "0.parquet"
    options = [
        "--export",
        str(export_dir),
        "--store",
        store_dir,
        "--as-of",
        NOW.isoformat(),
    ]

    file_size = write_payment(9)
    main(["daily", *options])
    assert write_payment(2) == file_size
    main(["backup", *options, "--remove-retired"])

    store = Store(spark, store_dir)
    assert (values(store[QUEUE], "account_id"), store.retired_files()) == ([1], [])


def test_invalid_export_schema_leaves_stored_tables_unchanged(spark, tmp_path):
    def get_table_versions():
        return {name: store.table(name).version for name in store}

    store = Store(spark, str(tmp_path / "store"))
    valid_export = write_export(tmp_path / "monday", {})
    invalid_export = write_export(
        tmp_path / "tuesday", {"payments": [{"id": 1, "channel": "kiosk"}]}
    )
    for file in (invalid_export / "logons.parquet").iterdir():
        pq.write_table(pq.read_table(file).drop_columns("seen_at"), file)
    main(["daily", "--export", str(valid_export), "--store", store.location.path])
    versions_before = get_table_versions()

    with pytest.raises(SchemaError, match="seen_at"):
        main(
            ["backup", "--export", str(invalid_export), "--store", store.location.path]
        )
    assert get_table_versions() == versions_before


@pytest.mark.parametrize(
    ("options", "queued"),
    [("", []), ("--nulls ignore", [1, 2]), ("--nulls ignore --activity latest", [1])],
)
def test_backup_applies_policy_options(spark, tmp_path, options, queued):
    logons = [(1, LONG_AGO), (2, LONG_AGO), (2, NOW)]
    rows = {
        "accounts": [{"id": id_, "level": 0} for id_ in (1, 2)],
        "logons": [{"account_id": id_, "seen_at": seen_at} for id_, seen_at in logons],
        "transfers": [{"id": 1}],
    }
    export_dir = str(write_export(tmp_path / "export", rows))
    store_dir = str(tmp_path / "store")
    main(
        [
            "backup",
            "--export",
            export_dir,
            "--store",
            store_dir,
            "--as-of",
            str(NOW),
            *options.split(),
        ]
    )
    assert values(Store(spark, store_dir)[QUEUE], "account_id") == queued


def test_cli_lists_queries_and_runs_them_by_name(
    spark, awkward_export, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        run_query(["--help"])
    assert "retention_verdicts" in capsys.readouterr().out

    output_path = str(tmp_path / "result")
    run_query(
        ["queue_backlog", "--export", str(awkward_export), "--output", output_path]
    )
    assert values(spark.read.parquet(output_path), "backlog") == [500] * 5
