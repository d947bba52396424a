import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from fallowkeep.operators.documents import decode_bodies, insert_if_absent, to_documents
from fallowkeep.plans.archive import read_collection
from fallowkeep.plans.exchange import export_documents, load_delimited
from fallowkeep.plans.restore import restore_accounts
from fallowkeep.policy import INVENTORY, WALLETS
from fallowkeep.sources.delimited import read_delimited, write_delimited
from fallowkeep.sources.documents import read_documents, write_documents
from fallowkeep.sources.schemas import SchemaError
from fallowkeep.sources.tables import create_small_df
from tests.awkward_export import EDGE_CASE_STRINGS
from tests.support import to_multiset, get_physical_plan, table, values

MICROSECOND_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 123_456)


def test_documents_preserve_nulls_microseconds_and_nested_decimals(spark, tmp_path):
    schema = "`a.b` decimal(9,3), key int, at timestamp_ntz, inner struct<volume: decimal(3,2)>"
    rows = [
        (Decimal("1.5"), 1, MICROSECOND_TIMESTAMP, {"volume": Decimal("0.10")}),
        (None, 2, None, None),
    ]
    docs_df = to_documents(create_small_df(spark, rows, schema), "key")
    write_documents(docs_df, str(tmp_path))

    assert values(spark.read.text(str(tmp_path)), "value") == [
        '{"a.b":1.5,"_id":1,"at":"2025-03-09T02:30:00.123456","inner":{"volume":0.10}}',
        '{"a.b":null,"_id":2,"at":null,"inner":null}',
    ]
    assert to_multiset(
        read_documents(spark, str(tmp_path), docs_df.schema)
    ) == to_multiset(docs_df)


def test_rejects_missing_or_conflicting_key_column(spark):
    with pytest.raises(SchemaError, match="no key column"):
        to_documents(spark.range(1), "account_id")
    with pytest.raises(SchemaError, match="_id already"):
        to_documents(spark.range(1).selectExpr("id", "id AS _id"), "id")


def test_missing_collection_reads_as_empty(spark, tmp_path):
    assert (
        read_documents(spark, str(tmp_path / "nothing"), "_id bigint").collect() == []
    )


def test_insert_if_absent_skips_existing_keys_and_deduplicates_new_keys(spark):
    schema = "_id int, tags map<string, int>"
    existing_df = create_small_df(spark, [(1, {"old": 1})] * 2, schema)
    incoming_rows = [
        (1, {"new": 1}),
        (2, {"b": 1}),
        (2, {"a": 1}),
        (None, {"keyless": 1}),
    ]
    inserted_df = insert_if_absent(
        existing_df, create_small_df(spark, incoming_rows, schema)
    )
    assert [tuple(row) for row in inserted_df.collect()] == [(2, {"a": 1})]


def test_exact_export_preserves_precision_and_quarantines_null_keys(
    spark, new_store, tmp_path
):
    large_balance = Decimal("123456789012345678.91")
    wallets_df = table(
        spark,
        "wallets",
        "account_id gold",
        (1, None),
        (1, large_balance),
        (None, large_balance),
    )
    store = new_store(wallets=wallets_df)
    output_path = str(tmp_path / "documents")
    schema = export_documents(store, WALLETS, output_path, exact=True)
    assert to_multiset(read_documents(spark, output_path, schema), "_id", "gold") == {
        (1, large_balance): 1
    }
    assert to_multiset(store.quarantine("wallets").read(), "account_id", "gold") == {
        (None, large_balance): 1
    }
    with pytest.raises(AnalysisException, match="already exists"):
        export_documents(store, WALLETS, output_path)


def test_decode_bodies_validates_types_and_ranges(spark):
    schema = """
        n int, price decimal(4,2), text string, at timestamp_ntz, tags array<int>,
        inner struct<on: boolean>, scores map<string, int>"""
    # Synthetic bodies, some deliberately invalid.
    valid = [
        {},
        {"n": None, "unknown": "n/a"},
        {"N": "x"},
        {"price": 5},
        {"tags": [1, None]},
    ]
    valid += [
        {"inner": {"on": None}},
        {"scores": {"a": 1}},
        {"at": "2025-01-31T08:15:00"},
    ]
    mistyped = [
        {"n": "7"},
        {"n": 7.5},
        {"n": 2**31},
        {"n": True},
        {"price": 100},
        {"price": "1"},
    ]
    mistyped += [
        {"text": 5},
        {"text": {}},
        {"at": "2025"},
        {"at": "2025-01-31T08:15:00+02:00"},
    ]
    mistyped += [{"tags": ["1"]}, {"tags": 1}, {"inner": []}, {"inner": {"on": "true"}}]
    mistyped += [{"scores": {"a": "1"}}]
    malformed = [
        None,
        "",
        "[]",
        "null",
        '{"n": 1',
        '{"n": 1}}',
        '{"n": 1}, {}',
        '{"n": NaN}',
    ]
    expected = dict.fromkeys(map(json.dumps, valid), "ok")
    expected |= dict.fromkeys(map(json.dumps, mistyped), "mistyped")
    expected |= dict.fromkeys(malformed, "malformed")

    decoded_rows = decode_bodies(
        create_small_df(spark, zip(expected), "body string"), schema
    ).collect()

    assert {row.body: row.status for row in decoded_rows} == expected
    assert all((row.record is not None) == (row.status == "ok") for row in decoded_rows)


def test_handles_duplicate_fields_injected_end_markers_and_long_values(
    spark, new_store
):
    # Synthetic bodies with deliberate defects.
    expected_by_body = {
        '{"quantity":1,"shard":1,"shard":2}': ("ok", "restored"),
        '{"quantity":1},"end of document"] junk': ("malformed", "unreadable"),
        json.dumps({"quantity": 1, "note": "x" * 21_000_000}): ("ok", "restored"),
    }
    documents = [
        ("inventory", id_, 7, body) for id_, body in enumerate(expected_by_body)
    ]
    archive_df = table(
        spark, "archive_docs", "collection doc_id account_id body", *documents
    )
    store = new_store(archive_docs=archive_df, inventory=table(spark, "inventory"))
    store.table("archive_docs").ensure_stored()

    decoded_df = read_collection(store, "inventory", "quantity int")
    restored = restore_accounts(
        store, spark.range(7, 8).toDF("account_id"), [INVENTORY]
    )

    actual = to_multiset(
        decoded_df.join(restored["inventory"], "doc_id"), "doc_id", "status", "outcome"
    )
    assert [statuses for _, *statuses in sorted(actual)] == list(
        map(list, expected_by_body.values())
    )


def test_parsing_does_not_shrink_size_estimate_below_broadcast_threshold(
    spark, tmp_path
):
    session = spark.newSession()
    bodies_dir = tmp_path / "bodies"
    ids_df = session.range(50_000)
    ids_df.selectExpr("id", "to_json(struct(id AS level)) AS body").write.parquet(
        str(bodies_dir)
    )
    size_bytes = sum(file.stat().st_size for file in bodies_dir.glob("*.parquet"))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", size_bytes // 4)

    decoded_df = decode_bodies(session.read.parquet(str(bodies_dir)), "level int")
    joined_df = decoded_df.select("id", "record.level").join(ids_df, "id")

    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_physical_plan(joined_df.filter("level >= 0")).count("from_json") == 1
    assert joined_df.filter("level = id").count() == 50_000


def test_floats_are_rounded_to_decimal_column_scale(spark):
    bodies_df = create_small_df(
        spark, zip(['{"gold": 1.005}', '{"gold": 6.5e+16}']), "body string"
    )
    decoded_df = decode_bodies(bodies_df, "gold decimal(20,2)")
    assert values(decoded_df, "record.gold") == [Decimal("1.01"), Decimal(65 * 10**15)]


def test_delimited_text_round_trips_any_string(spark, tmp_path):
    texts = [
        None,
        *(
            first + second
            for first in EDGE_CASE_STRINGS
            for second in EDGE_CASE_STRINGS
        ),
    ]
    rows = [
        (id_, text, MICROSECOND_TIMESTAMP, Decimal("-0.001"), text)
        for id_, text in enumerate(texts)
    ]
    schema = "id int, text string, at timestamp_ntz, rating decimal(9,3), last string"
    original_df = create_small_df(spark, rows, schema)
    output_path = str(tmp_path / "export")

    write_delimited(original_df, output_path)

    assert to_multiset(
        read_delimited(spark, output_path, schema).filter("valid"), "record.*"
    ) == to_multiset(original_df)


def test_invalid_records_are_quarantined_with_raw_text(new_store, tmp_path):
    # Synthetic records, deliberately invalid.
    invalid_lines = {
        "2\tunknown\tb": 2,
        "3\t1": 3,
        "4\t1\td\textra": 4,
        "x\t1\te": None,
        "": None,
    }
    (tmp_path / "export.txt").write_text(
        "\n".join(["1\t\\N\t", *invalid_lines, "5\t7\tNULL"])
    )
    store = new_store()

    load_delimited(
        store, "people", str(tmp_path / "export.txt"), "id int, level int, name string"
    )

    assert set(to_multiset(store["people"])) == {(1, None, ""), (5, 7, "NULL")}
    assert (
        dict(store.quarantine("people").read().select("raw", "id").collect())
        == invalid_lines
    )


def test_write_delimited_rejects_nested_columns(spark, tmp_path):
    with pytest.raises(SchemaError, match="settings"):
        write_delimited(table(spark, "accounts"), str(tmp_path / "export"))
