"""Mix data sources to target weights using only built-in Spark operators.

Each document gets a pseudorandom sort key from a hash. Within each source, documents are
range-sorted by that key, a distributed prefix sum accumulates their word counts, and the source is
cut off at the exact word where its budget runs out. A budget larger than the source is filled with
full epochs first.

Only keys and sizes are shuffled. A single cutoff per source is joined back to the documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import named
from fallowkeep.llm.rows import columns_by_name, restored, to_working_frame
from fallowkeep.llm.scans import prefix_scan
from fallowkeep.llm.words import first_words, indices, word_count
from fallowkeep.operators.skew import lookup_join
from fallowkeep.sources.scratch import Materialized, settled

# Prefix for source names and sentinel for a null source, so null is joinable and sorts last.
_NAMED, _UNNAMED = "0", "1"


@dataclass(frozen=True)
class MixtureConfig:
    """Settings that determine how many words are sampled from each source.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources have weight zero; or a
            sequence of weights assigned round-robin to the sources in code point order, null last.
        corpus_share: Mixture size as a multiple of the corpus word count.
        words: Mixture size in words. Overrides ``corpus_share``.
        max_epochs: Maximum number of passes over a source. Any shortfall is redistributed by weight
            among sources with spare capacity. If there are none, the mixture is smaller.
        seed: Random seed for the document order.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    corpus_share: float = 1.0
    words: int | None = None
    max_epochs: float = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values = (*weights, self.corpus_share, self.words or 0, self.max_epochs)
        if not weights or not all(0 <= value < inf for value in values):
            raise ValueError(
                "a mixture needs weights, and finite figures that are not negative"
            )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add ``taken``, the number of words each row contributes to the mixture, including repeats.

    Also adds the row's ``size`` in words, and its source's ``source_size`` and ``target``. Each
    source contributes exactly its rounded target. The result is independent of row order.

    Null is treated as a separate source. A null or empty text has size 0 and contributes nothing.
    Ids are only used as hash input, so they may be null or duplicated. Rows with the same id,
    source and text get the same result; if the cutoff falls on them, their source misses its target
    by less than one word per row.
    """
    working_df = to_working_frame(
        docs,
        source=F.coalesce(
            F.concat(F.lit(_NAMED), named(source).cast("string")), F.lit(_UNNAMED)
        ),
        key=F.xxhash64(F.lit(mixture.seed), named(id), named(text)),
        size=word_count(named(text)),
    )
    cutoffs = _compute_source_cutoffs(
        working_df.select("source", "key", "size"), mixture
    )
    sort_key = F.struct("key", "size")
    size = F.col("size")
    partial_epoch_words = (
        F.when(sort_key < F.col("cut"), size)
        .when(sort_key == F.col("cut"), F.col("part"))
        .otherwise(0)
    )
    output_cols = columns_by_name("size", "source_size", "target")
    output_cols["taken"] = F.col("epochs") * size + partial_epoch_words
    return restored(
        lookup_join(working_df, "source", cutoffs, "source", "left"), docs, output_cols
    )


def expand_mixture(plan_df: DataFrame, text: str = "text") -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per ``epoch`` that uses the document.

    The document at a source's cutoff is truncated after the last word taken.
    """
    working_df = to_working_frame(
        plan_df, text=named(text), size=F.col("size"), taken=F.col("taken")
    )
    num_epochs = F.expr("int((taken + size - 1) div greatest(size, 1))")
    exploded = working_df.withColumn("epoch", F.explode(indices(num_epochs)))
    remaining_words = F.expr("taken - epoch * size")
    truncated_text = F.when(
        remaining_words < F.col("size"), first_words(F.col("text"), remaining_words)
    ).otherwise(F.col("text"))
    return restored(exploded, plan_df, {text: truncated_text, "epoch": F.col("epoch")})


@settled
def _compute_source_cutoffs(sized: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each source's full ``epochs``, ``cut`` document and extra ``part`` words from it."""
    key_counts = Materialized(
        sized.groupBy("source", "key", "size").agg(F.count("*").alias("copies"))
    )
    word_counts = key_counts.rows.withColumn("words", F.expr("size * copies"))
    sources = Materialized(
        word_counts.groupBy("source").agg(F.sum("words").alias("source_size"))
    ).rows
    budgets = _with_targets(
        _with_weights(sources, mixture.weights), mixture
    ).selectExpr(
        "source",
        "source_size",
        "target",
        "budget div greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )
    budgets = Materialized(budgets).rows

    running_totals = prefix_scan(
        word_counts, ["key", "size"], within="source", before=(F.sum, "words")
    )
    cutoffs = (
        lookup_join(
            running_totals,
            "source",
            budgets.select("source", "rest"),
            "source",
            "inner",
        )
        .filter("before <= rest AND rest < before + words")
        .selectExpr(
            "source", "struct(key, size) AS cut", "(rest - before) div copies AS part"
        )
    )
    return budgets.drop("rest").join(cutoffs, "source", "left")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    """Add each source's ``weight``."""
    if isinstance(weights, Mapping):
        keys = [_UNNAMED if name is None else f"{_NAMED}{name}" for name in weights]
        weight_map = F.map_from_arrays(
            F.lit(keys), F.lit([float(w) for w in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], F.lit(0.0))
        )
    ranked = prefix_scan(
        sources.withColumn("one", F.lit(1)), ["source"], rank=(F.sum, "one")
    )
    weight = F.lit([float(w) for w in weights])[F.col("rank") % len(weights)]
    return Materialized(ranked.select(*sources.columns, weight.alias("weight"))).rows


def _with_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each source's ``target`` word count and the corresponding integer ``budget``.

    Uses water-filling: redistribution converges to a single level of words per unit of weight. With
    sources ordered by when they reach their cap, that level is the maximum, over all sources, of
    the words left by the earlier sources divided by the remaining weight.
    """
    corpus_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    target_words = (
        mixture.corpus_share * (corpus_words or 0)
        if mixture.words is None
        else mixture.words
    )
    capped = sources.withColumn("cap", F.col("source_size") * float(mixture.max_epochs))
    running_totals = prefix_scan(
        capped.filter("weight > 0").withColumn("full_at", F.expr("cap / weight")),
        ["full_at", "source"],
        given=(F.sum, "cap"),
        weight_gone=(F.sum, "weight"),
    )
    candidate_levels = F.try_divide(
        target_words - F.col("given"), (total_weight or 0) - F.col("weight_gone")
    )
    level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    targets = capped.withColumn("target", F.least("cap", level * F.col("weight")))
    return targets.withColumn(
        "budget", F.expr("least(bigint(round(target)), floor(cap))")
    )
