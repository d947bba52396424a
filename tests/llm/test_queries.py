"""Integration tests for the queries and the pipeline, using the sample corpus."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fallowkeep.llm import queries
from fallowkeep.llm.bpe import resolve_tokenizer_path
from fallowkeep.sources.scratch import Materialized
from tests.llm.support import create_df, split
from tests.support import assert_same_rows, connect_duckdb

SQL_BY_QUERY = {
    queries.jaccard_classes: queries.JACCARD_CLASSES_SQL,
    queries.substring_dedup: queries.SUBSTRING_DEDUP_SQL,
    queries.quality_rules: queries.QUALITY_RULES_SQL,
    queries.embedding_duplicates: queries.EMBEDDING_DUPLICATES_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
}
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{n}" for n in range(count))


def staged(spark, rows):
    """Run the pipeline stages in sequence and return each stage's output rows by stage name."""
    docs_df = create_df(spark, rows, f"{DOCUMENT_SCHEMA}, kept string, size string")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = Materialized(stage(spark, docs_df, "")).rows
        outputs[name] = docs_df.collect()
    return outputs


@pytest.fixture(scope="module")
def corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, corpus, tmp_path_factory):
    texts = [
        make_numbered_words("a", 99),
        make_numbered_words("a", 98),
        f"{make_numbered_words('b', 60)} {make_numbered_words('a', 30)}",
    ]
    rows = [
        *enumerate([*texts, None, "", "too short"]),
        (0, texts[0]),
        (None, make_numbered_words("c", 61)),
    ]
    rows = [(id_, text, None, None, None, "mine", "mine") for id_, text in rows]
    empty_dir = tmp_path_factory.mktemp("no documents")
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(empty_dir / "documents.parquet")
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            "stages": pool.submit(staged, spark, rows),
            "empty": pool.submit(
                lambda: corpus_pipeline.run(spark, str(empty_dir)).count()
            ),
        } | {
            query: pool.submit(
                lambda query_fn: query_fn(spark, corpus).toArrow(), query
            )
            for query in SQL_BY_QUERY
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(results, corpus, query):
    expected = connect_duckdb(corpus).sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(results[query].result(), expected)


def test_token_checksums_match_reference_tokenizer(spark, corpus):
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.VOCABULARY_FILE))
    expected = []
    for id_, text in (
        connect_duckdb(corpus).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                id_,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert Counter(
        map(tuple, queries.bpe_round_trip(spark, corpus).collect())
    ) == Counter(expected)


def test_detects_toxic_documents_in_holdout_set(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus_table(spark, corpus_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_each_pipeline_stage_produces_expected_output(results):
    *text_outputs, encoded = results["stages"].result().values()
    cleaned, deduplicated, spans_removed, mixed = (
        Counter((row.doc_id, len(split(row.text))) for row in rows)
        for rows in text_outputs
    )
    assert cleaned == Counter([(0, 99), (0, 99), (1, 98), (2, 90), (None, 61)])
    assert deduplicated == Counter([(0, 99), (2, 90), (None, 61)])
    assert spans_removed == Counter([(0, 99), (2, 60), (None, 61)])
    assert sum(word_count for _, word_count in mixed.elements()) == 1.5 * 220
    assert Counter(row.doc_id for row in encoded) == Counter(
        id_ for id_, _ in mixed.elements()
    )
    for row in (row for rows in text_outputs for row in rows):
        assert list(row.asDict()) == DOCUMENT_SCHEMA.split()[
            ::2
        ] and row.n_chars == len(row.text)


def test_pipeline_handles_empty_corpus(results):
    assert results["empty"].result() == 0
