"""N-gram Jaccard similarity self-join of a corpus, using the Chosen Path search.

Documents with identical shingle sets are deduplicated first. The search then clusters the distinct
sets into candidate groups by signature, and full sets are compared only within a group. Every
reported link is therefore exact, and the pairs are never materialized as rows.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import named
from fallowkeep.llm.batches import map_texts
from fallowkeep.llm.chosen_paths import PathSearchConfig, find_candidate_edges
from fallowkeep.llm.links import TileSize, count_neighbours, lowest_connected
from fallowkeep.llm.rows import (
    integer_id,
    deduplicate_by_id,
    restored,
    to_working_frame,
    split_by_bloom_filter,
    join_results,
)
from fallowkeep.llm.shingles import (
    SUMMARY_SCHEMA,
    JaccardMetric,
    build_shingle_sets,
    compute_minhash_summaries,
)
from fallowkeep.operators.graph import connected_components, undirected_edges
from fallowkeep.operators.skew import lookup_join
from fallowkeep.sources.scratch import Materialized, settled


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    search: PathSearchConfig = PathSearchConfig(),
    id: str = "doc_id",
    text: str = "text",
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Annotate each document with its near-duplicate cluster, based on ``width``-word shingles.

    Adds ``n_links``, the number of other documents whose Jaccard similarity with it meets the
    search threshold; ``class_id``, the lowest id in its connected component; and ``kept``, which is
    true for the document with that id.

    Words are not normalized. A text with fewer than ``width`` words is a single shingle, so it only
    matches its exact duplicates. Rows with no words or a null id have no links and are kept. Rows
    with the same id are deduplicated: only the one with the lowest text is used and returned.
    """
    if width < 1:
        raise ValueError("a shingle holds at least one word")
    working_df = to_working_frame(
        docs, id=integer_id(docs, id), text=named(text).cast("string")
    )
    working_df = deduplicate_by_id(working_df, "text")
    texts = working_df.filter(
        F.col("id").isNotNull() & F.col("text").rlike(r"\S")
    ).select("id", "text")
    joined = join_results(working_df, _cluster_documents(texts, width, search, tile))
    class_id = F.coalesce("lowest", "id")
    output_cols = {
        "n_links": F.coalesce("links", F.lit(0)),
        "class_id": class_id,
        "kept": class_id.eqNullSafe(F.col("id")),
    }
    return restored(joined, docs, output_cols)


@settled
def _cluster_documents(
    texts: DataFrame, width: int, search: PathSearchConfig, tile: TileSize
) -> DataFrame:
    """Return each linked ``id``, its ``links`` count and the ``lowest`` id in its component."""
    seed = search.seed
    summary = map_texts(
        lambda chunk: compute_minhash_summaries(chunk, width, seed),
        F.col("text"),
        SUMMARY_SCHEMA,
    )
    summaries = Materialized(
        texts.select("id", summary.alias("of")).select("id", "of.*")
    ).rows
    representatives = summaries.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("weight")
    )
    sets = Materialized(representatives.join(summaries.drop("digest"), "id")).rows

    def serialize_shingle_sets(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in build_shingle_sets(chunk, width)]
        )

    groups = connected_components(
        undirected_edges(find_candidate_edges(sets, search), "id", "root")
    )
    groups = groups.toDF("id", "group")
    candidate_texts, _ = split_by_bloom_filter(texts, groups)
    members = (
        groups.join(sets.select("id", "weight"), "id")
        .join(candidate_texts, "id")
        .withColumn("item", map_texts(serialize_shingle_sets, F.col("text"), "binary"))
        .drop("text")
    )
    neighbour_counts = count_neighbours(
        Materialized(members).rows, JaccardMetric(search.threshold), tile
    )
    set_results = sets.join(
        _resolve_components(Materialized(neighbour_counts).rows), "id", "left"
    ).selectExpr(
        "digest",
        "weight - 1 + coalesce(links, 0) AS links",
        "coalesce(lowest, id) AS lowest",
    )
    linked_sets = Materialized(set_results.filter("links > 0")).rows
    linked_docs = lookup_join(summaries, "digest", linked_sets, "digest", "inner")
    return linked_docs.select("id", "links", "lowest")


def _resolve_components(neighbour_counts: DataFrame) -> DataFrame:
    """Return each set's total ``links`` and the ``lowest`` id in its component.

    Only roots from separate tiles need merging; the others are already final.
    """
    totals = neighbour_counts.groupBy("id").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    return totals.join(
        lowest_connected(neighbour_counts.filter("tiled")), "id", "left"
    ).selectExpr("id", "links", "coalesce(lowest, root) AS lowest")
