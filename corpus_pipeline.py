"""Clean, deduplicate, mix and tokenize a corpus of raw documents.

Run it as ``python corpus_pipeline.py CORPUS OUTPUT``, where CORPUS contains ``documents.parquet``.

Each stage consumes the full output of the previous one. All but the last return exactly the
``documents`` schema, with ``n_chars`` recomputed from the text. Nulls, ties, duplicate rows and
empty tables are handled as documented by each stage's operator; ``lang`` is only passed through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallowkeep.llm.bpe import round_trip, resolve_tokenizer_path
from fallowkeep.llm.jaccard import jaccard_join
from fallowkeep.llm.mixing import mix_sources, expand_mixture
from fallowkeep.llm.quality import apply_quality_rules
from fallowkeep.llm.queries import (
    MIXTURE,
    VOCABULARY_FILE,
    read_corpus_table,
    token_checksums,
)
from fallowkeep.llm.substrings import remove_repeated_spans
from fallowkeep.session import build_session
from fallowkeep.sources.scratch import settled

# A batch can exceed this limit by one row, and its buffers are rounded up to a power of two.
ARROW_BATCH_BYTES = 3 << 20


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop boilerplate-heavy, repetitive, short or null texts."""
    return _to_document_schema(apply_quality_rules(docs).filter("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of exact or near duplicates, and all texts with no words."""
    _use_small_batches(spark)
    return _to_document_schema(jaccard_join(docs).filter("kept"))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that duplicate earlier text. Documents are kept even if they become empty."""
    _use_small_batches(spark)
    return _to_document_schema(remove_repeated_spans(docs))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, repeat and truncate documents to fit each source's budget, preserving ``doc_id``."""
    return _to_document_schema(expand_mixture(mix_sources(docs, MIXTURE)))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` with checksums of the ids and decoded text. Null texts have no ids."""
    _use_small_batches(spark)
    encoded_df = round_trip(docs, resolve_tokenizer_path(VOCABULARY_FILE))
    return encoded_df.select("doc_id", *token_checksums(), "source", "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("source_mix", source_mix),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the documents in ``sf_dir``.

    Each stage reads the previous stage's output from Parquet. That intermediate data is released
    once the stage's own output has been written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 1:
            docs = read_corpus_table(spark, sf_dir, "documents")
        else:
            docs = settled(run_stages)(num_stages - 1)
        _, stage = STAGES[num_stages - 1]
        return stage(spark, docs, sf_dir)

    return run_stages(len(STAGES))


def _use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size, because earlier stages have already grown the JVM heap."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def _to_document_schema(df: DataFrame) -> DataFrame:
    n_chars = F.length("text").cast("long").alias("n_chars")
    return df.select("doc_id", "text", "lang", "source", n_chars)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mix and encode a corpus."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
