"""Exact substring deduplication using de Bruijn graph compaction.

Repeated k-mers in the corpus are compacted into unitigs (see ``debruijn``). Each duplicate of a
unitig is verified against the words at its source position and then removed. The source of a
passage is read only once, regardless of how many documents repeat it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import is_true, named
from fallowkeep.llm.debruijn import EdgeShuffleConfig, find_duplicate_unitigs
from fallowkeep.llm.rows import (
    integer_id,
    deduplicate_by_id,
    restored,
    to_working_frame,
    split_by_bloom_filter,
    join_results,
)
from fallowkeep.llm.words import digest, let, total, words
from fallowkeep.operators.skew import lookup_join
from fallowkeep.sources.scratch import Materialized, settled

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    id: str = "doc_id",
    text: str = "text",
    layout: EdgeShuffleConfig = EdgeShuffleConfig(),
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a lower id, or at a lower offset in the same text. Windows are
    matched against the original input, not the deduplicated text. Adds the ``n_removed`` word count
    and ``removed_spans``, each with a ``start`` and exclusive ``stop``. Modified texts keep the
    whitespace after each remaining word and are trimmed at both ends. All other texts are
    unchanged, including those that are null, empty or shorter than a window.

    For duplicate ids, only the row with the lowest text is used and returned. Rows with a null id
    cannot be ordered, so they are returned unchanged and do not affect other rows.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    working_df = to_working_frame(
        docs, id=integer_id(docs, id), text=named(text).cast("string")
    )
    working_df = deduplicate_by_id(working_df, "text")
    spans_df = _find_repeated_spans(
        working_df.filter("id IS NOT NULL").select("id", "text"), window, layout
    )
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    result_cols = {
        text: F.when(F.size(spans) > 0, _remove_spans(F.col("text"), spans)).otherwise(
            F.col("text")
        ),
        "n_removed": total(F.transform(spans, lambda span: span.stop - span.start)),
        "removed_spans": spans,
    }
    return restored(join_results(working_df, spans_df), docs, result_cols)


@settled
def _find_repeated_spans(
    texts: DataFrame, window: int, layout: EdgeShuffleConfig
) -> DataFrame:
    """Return the sorted, non-overlapping ``spans`` for each ``id`` that has repeated text."""
    # Row order after a shuffle is nondeterministic, but a retried task must produce the same chunks.
    if "Exchange" in texts._jdf.queryExecution().executedPlan().toString():
        texts = Materialized(texts).rows
    duplicates_df = _verify_duplicates(
        Materialized(find_duplicate_unitigs(texts, window, layout)).rows, texts, window
    )
    span = F.struct(
        "start", (F.col("start") + F.col("edges") + window - 1).alias("stop")
    )
    spans_df = duplicates_df.groupBy("id").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    return spans_df.withColumn("spans", _merged(F.col("spans")).cast(SPANS_TYPE))


def _verify_duplicates(
    candidates_df: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return the ``id``, ``start`` and ``edges`` of each confirmed duplicate.

    If a unitig's occurrences have different words, their fingerprints collided. Its windows are
    then rematched individually by content.
    """
    keyed_df = candidates_df.withColumn(
        "unitig", F.concat_ws(":", "source", "source_start")
    )
    originals_df = keyed_df.selectExpr(
        "source AS id", "source_start AS start", "edges", "unitig"
    )
    occurrences_df = (
        keyed_df.select(*originals_df.columns)
        .withColumn("copy", F.lit(True))
        .unionByName(originals_df.distinct().withColumn("copy", F.lit(False)))
    )
    digests_df = Materialized(_with_path_digest(occurrences_df, texts, window)).rows
    digest_counts_df = digests_df.groupBy("unitig").agg(
        F.count_distinct("spelling").alias("spellings")
    )
    collisions = Materialized(digest_counts_df.filter("spellings > 1").select("unitig"))
    verified_df = lookup_join(
        digests_df.filter("copy"), "unitig", collisions.rows, "unitig", "left_anti"
    )
    verified_df = verified_df.select("id", "start", "edges")
    if not collisions.count:
        return verified_df

    windows_df = lookup_join(
        digests_df, "unitig", collisions.rows, "unitig", "left_semi"
    ).selectExpr(
        "id", "explode(sequence(start, start + edges - 1)) AS start", "1L AS edges"
    )
    windows_df = Materialized(_with_path_digest(windows_df, texts, window)).rows
    first_seen_df = windows_df.groupBy("spelling").agg(
        F.min(F.struct("id", "start")).alias("first")
    )
    joined_df = lookup_join(windows_df, "spelling", first_seen_df, "spelling", "inner")
    return verified_df.unionByName(
        joined_df.filter("struct(id, start) > first").select(*verified_df.columns)
    )


def _with_path_digest(paths_df: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add ``spelling``, a digest of each path's words.

    Paths are collected per document, which is safe as a document has no more paths than words.
    """

    def add_digests(tokens: Column) -> Column:
        def add_digest(path: Column) -> Column:
            num_tokens = (path.edges + window - 1).cast("int")
            path_tokens = F.slice(tokens, (path.start + 1).cast("int"), num_tokens)
            return path.withField("spelling", digest(F.concat_ws(" ", path_tokens)))

        return F.transform("paths", add_digest)

    doc_paths_df = paths_df.groupBy("id").agg(
        F.collect_list(F.struct(*paths_df.columns)).alias("paths")
    )
    candidates_df, _ = split_by_bloom_filter(texts, paths_df)
    return candidates_df.join(doc_paths_df, "id").select(
        F.inline(let(words(F.col("text")), add_digests))
    )


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and stops must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: ~is_true(F.get(spans, i - 1).stop >= span.start)
    )
    last_spans = F.filter(
        spans, lambda span, i: ~is_true(F.get(spans, i + 1).start <= span.stop)
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: F.struct(first.start, last.stop)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining(tokens: Column) -> Column:
        starts = F.array_prepend(spans.stop, 0)
        stops = F.array_append(spans.start, F.size(tokens))
        segments = F.zip_with(
            starts, stops, lambda start, stop: F.slice(tokens, start + 1, stop - start)
        )
        return F.rtrim(F.concat_ws("", F.flatten(segments)), F.lit(" \t\n\v\f\r"))

    return let(F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0), join_remaining)
