"""Quality filtering by cross-document line frequency, using only built-in Spark operators.

Lines are normalised and hashed, and each line's document frequency is computed per host. Lines
above the thresholds are removed as boilerplate (menus, footers, notices). A document is rejected
if too little text remains, or if the original was too short or too repetitive.

Boilerplate detection shuffles only hashes. Text is shuffled only if the caller reads the cleaned
text column.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import named
from fallowkeep.llm.rows import columns_by_name, restored, to_working_frame
from fallowkeep.llm.words import digest, indices, let, total, words
from fallowkeep.operators.skew import detect_hot_keys, lookup_join
from fallowkeep.sources.scratch import Materialized, settled

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    Attributes:
        max_line_documents: A line is removed if it appears in more than this many of a host's
            documents and also exceeds ``max_line_share``.
        max_line_share: Fraction of a host's documents that a line must exceed to be removed.
        min_chars_left: A document that had lines removed is marked ``depleted`` if fewer than
            this many characters remain.
        min_share_left: It is also marked ``depleted`` if less than this fraction remains.
        min_words: A document with fewer words fails the base rules.
        max_repeat_share: A document also fails the base rules if more than this fraction of its
            words are in repeated n-grams.
    """

    max_line_documents: int = 10
    max_line_share: float = 0.005
    min_chars_left: int = 100
    min_share_left: float = 0.2
    min_words: int = 50
    max_repeat_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return every row with boilerplate lines removed and a ``kept`` flag added.

    Also adds ``n_removed_lines``, ``depleted``, ``base_failed`` and these metrics of the original
    text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    one) and ``n_repeat_words`` (words in trigrams that occur more than once).

    Lines are compared by their lowercased letters, or as written if they have no letters. Blank
    lines are never removed. Rows with the same host and text count as one document, so duplicate
    rows and exact copies do not turn a text into boilerplate. Null is treated as a separate host.
    Null or empty text is unchanged, has all metrics 0 and fails the base rules. No id is required.
    """
    host_key = F.xxhash64(named(host))
    content = F.coalesce(named(text), F.lit(""))
    document_key = digest(F.concat_ws(" ", host_key.cast("string"), content))
    work = to_working_frame(
        docs, text=named(text), host=host_key, document=document_key
    )

    # Emit the metrics from a generator so they are evaluated once, not once per reference.
    metrics_df = work.select(
        "*", F.inline(F.array(_compute_quality_metrics(F.coalesce("text", F.lit("")))))
    )
    boilerplate_df = _find_boilerplate_lines(work, limits)
    hot_keys = detect_hot_keys(work, "document")
    joined_df = lookup_join(
        metrics_df, "document", boilerplate_df, "document", "left", hot_keys
    )

    has_boilerplate = F.col("removed").isNotNull()
    remaining_chars = F.col("chars") - F.col("removed_chars")
    too_short = (remaining_chars < limits.min_chars_left) | (
        remaining_chars < limits.min_share_left * F.col("chars")
    )
    too_repetitive = F.col("n_repeat_words") > limits.max_repeat_share * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < limits.min_words) | too_repetitive
    result_cols = columns_by_name(*QUALITY_METRICS) | {
        text: F.when(
            has_boilerplate, _remove_lines(F.col("text"), "removed")
        ).otherwise(F.col("text")),
        "base_failed": base_failed,
        "n_removed_lines": F.when(has_boilerplate, F.size("removed"))
        .otherwise(0)
        .cast("long"),
        "depleted": has_boilerplate & too_short,
        "kept": ~base_failed & ~(has_boilerplate & too_short),
    }
    return restored(joined_df, docs, result_cols)


@settled
def _find_boilerplate_lines(work: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the ``removed`` line indices and ``removed_chars`` for each affected ``document``."""
    letters = F.regexp_replace("content", r"[^\p{L}\p{M}]+", "")
    normalised = let(
        letters, lambda x: F.when(x == "", F.trim("content")).otherwise(F.lower(x))
    )
    lines_df = Materialized(
        work.select(
            "host",
            "document",
            F.posexplode(F.split("text", "\n")).alias("n", "content"),
        )
        .filter(F.col("content").rlike(r"\S"))
        .select(
            "host",
            "document",
            F.xxhash64("host", normalised).alias("line"),
            F.struct("n", (F.length("content") + 1).alias("chars")).alias("extent"),
        )
    ).rows

    host_counts_df = lines_df.groupBy("host").agg(
        F.count_distinct("document").alias("in_host")
    )
    line_counts_df = lines_df.groupBy("host", "line").agg(
        F.count_distinct("document").alias("holders")
    )
    candidates_df = Materialized(
        line_counts_df.filter(F.col("holders") > limits.max_line_documents)
    ).rows
    boilerplate_df = lookup_join(
        candidates_df, "host", host_counts_df, "host", "inner"
    ).filter(F.col("holders") > limits.max_line_share * F.col("in_host"))
    return (
        lookup_join(
            lines_df,
            "line",
            Materialized(boilerplate_df.select("line")).rows,
            "line",
            "left_semi",
        )
        .groupBy("document")
        .agg(F.collect_set("extent").alias("extents"))
        .select(
            "document",
            F.col("extents.n").alias("removed"),
            total(F.col("extents.chars")).alias("removed_chars"),
        )
    )


def _remove_lines(text: Column, indices_col: str) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(indices(F.size(lines)), indices_col), lambda i: lines[i]
        )

    return let(
        F.split(text, "\n"), lambda lines: F.array_join(filter_lines(lines), "\n")
    )


def _compute_quality_metrics(text: Column) -> Column:
    """Return a struct of the ``QUALITY_METRICS`` and the character count, ``chars``."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_metrics(tokens: Column) -> Column:
        metrics = {
            "chars": F.length(text),
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda x: F.size(x) - F.size(F.array_distinct(x))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(words(text), build_metrics)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each n-gram is encoded as a string followed by its position. Sorting then makes equal n-grams
    adjacent, which stays fast even for very long or highly repetitive texts.
    """
    offsets = range(REPEAT_WINDOW)
    entries = F.transform(
        indices(F.size(tokens) - (REPEAT_WINDOW - 1)),
        lambda start: F.concat_ws(
            " ", *(tokens[start + i] for i in offsets), start.cast("string")
        ),
    )

    def get_positions(entry: Column) -> Column:
        start = F.substring_index(entry, " ", -1).cast("int")
        return F.sequence(start, start + offsets[-1])

    def count_repeated_positions(sorted_entries: Column) -> Column:
        def get_ngram(index: Column) -> Column:
            return F.substring_index(sorted_entries[index], " ", REPEAT_WINDOW)

        duplicate_indices = F.filter(
            indices(F.size(sorted_entries) - 1),
            lambda i: get_ngram(i) == get_ngram(i + 1),
        )
        positions = F.transform(
            duplicate_indices,
            lambda i: F.concat(
                get_positions(sorted_entries[i]), get_positions(sorted_entries[i + 1])
            ),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return let(F.sort_array(entries), count_repeated_positions)
