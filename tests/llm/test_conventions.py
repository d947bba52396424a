"""Contract tests for all operators: empty input works and unrelated columns are preserved."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from fallowkeep.llm.bpe import round_trip, resolve_tokenizer_path
from fallowkeep.llm.embeddings import find_near_duplicates
from fallowkeep.llm.jaccard import jaccard_join
from fallowkeep.llm.mixing import mix_sources, expand_mixture
from fallowkeep.llm.quality import apply_quality_rules
from fallowkeep.llm.queries import MIXTURE, URL_RULES, VOCABULARY_FILE
from fallowkeep.llm.quotations import build_chat_transcripts, link_quotations
from fallowkeep.llm.rows import split_by_bloom_filter, join_results
from fallowkeep.llm.substrings import remove_repeated_spans
from fallowkeep.llm.token_files import count_tokens, write_token_files
from fallowkeep.llm.toxicity import score_toxicity, train_toxicity
from fallowkeep.llm.urls import filter_urls, create_rule_table
from tests.llm.support import create_df
from tests.support import to_multiset, get_physical_plan

SCHEMA = """
    doc_id bigint, vec_id bigint, conv_id bigint, turn bigint, toxic int, role string, text string,
    source string, url string, embedding array<float>"""
INTERNAL_COLUMN_NAMES = """
    id key _salt _lookup_key _input_0 _slice _ranked document chars spans links lowest group thread
    message vector trip cut part a.b `odd`""".split()
OUTPUT_COLUMN_NAMES = "kept SIZE score ids host n_links n_removed position".split()

NATIVE_OPERATORS = {
    "mixing": lambda df: expand_mixture(mix_sources(df, MIXTURE)),
    "quality": apply_quality_rules,
    "quotations": link_quotations,
    "urls": lambda df: filter_urls(df, create_rule_table(df.sparkSession, URL_RULES)),
}
OPERATORS = NATIVE_OPERATORS | {
    "jaccard": jaccard_join,
    "substrings": remove_repeated_spans,
    "embeddings": find_near_duplicates,
    "toxicity": lambda df: score_toxicity(df, train_toxicity(df, df)),
    "bpe": lambda df: round_trip(df, resolve_tokenizer_path(VOCABULARY_FILE)),
}


@pytest.fixture(scope="module")
def results(spark):
    rows = [
        (n, n, 1, n, n, "user", "some text", "web", "http://a.com/", [1.0])
        for n in (0, 1)
    ]
    extra_columns = {
        name: F.lit("mine") for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    }
    inputs = {"empty": [], "clashing": rows + rows[:1]}

    def run_operator(name, case):
        result_df = OPERATORS[name](
            create_df(spark, inputs[case], SCHEMA).withColumns(extra_columns)
        )
        return result_df, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, case): pool.submit(run_operator, name, case)
            for name in OPERATORS
            for case in inputs
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result_with_same_schema(results, name):
    (empty_df, rows), (nonempty_df, _) = (
        results[name, case].result() for case in ("empty", "clashing")
    )
    assert rows == [] and empty_df.dtypes == nonempty_df.dtypes


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_columns_are_preserved_or_overwritten(results, name):
    result_df, rows = results[name, "clashing"].result()
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert rows and all(
        row[column] == "mine" for row in rows for column in INTERNAL_COLUMN_NAMES
    )
    assert any(rows[0].asDict().get(column) != "mine" for column in OUTPUT_COLUMN_NAMES)


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, results, write_plans, name
):
    for future in results.values():
        future.exception()
    write_plans.clear()
    df = create_df(
        spark, [(1, 1, 1, 1, 1, "user", "text", "web", "http://a.com/", None)], SCHEMA
    )
    plans = [get_physical_plan(OPERATORS[name](df)), *(plan for _, plan in write_plans)]
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_transcripts_and_token_files_handle_empty_input(spark, results, tmp_path):
    assert (
        build_chat_transcripts(results["quotations", "empty"].result()[0]).count() == 0
    )
    write_token_files(results["bpe", "empty"].result()[0], str(tmp_path / "tokens"), 0)
    assert count_tokens(spark, str(tmp_path / "tokens"), 0).count() == 0


@pytest.mark.parametrize(
    "sieve_words", [1, 1 << 19], ids=["overfull sieve", "roomy sieve"]
)
def test_join_results_matches_left_join_at_any_bloom_filter_size(
    spread, monkeypatch, sieve_words
):
    monkeypatch.setattr("fallowkeep.llm.rows.SIEVE_WORDS", sieve_words)
    input_df = create_df(spread, zip([None, None, *range(-200, 200)]), "id bigint")
    results_df = spread.range(-300, 300, 7).selectExpr("id", "-id AS found")
    assert to_multiset(join_results(input_df, results_df)) == to_multiset(
        input_df.join(results_df, "id", "left")
    )
    assert (split_by_bloom_filter(input_df, results_df)[0].count() == 57) == (
        sieve_words > 1
    )
