"""Corpus queries with production settings: ``query(spark, data_dir) -> DataFrame``.

Each query reads full tables from ``<table>.parquet`` in ``data_dir``. Where the result can be
expressed in SQL, a ``*_SQL`` constant provides a brute-force reference query for DuckDB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallowkeep.llm.bpe import round_trip, resolve_tokenizer_path
from fallowkeep.llm.embeddings import find_near_duplicates
from fallowkeep.llm.jaccard import jaccard_join
from fallowkeep.llm.mixing import MixtureConfig, mix_sources
from fallowkeep.llm.quality import QUALITY_METRICS, apply_quality_rules
from fallowkeep.llm.substrings import remove_repeated_spans
from fallowkeep.llm.toxicity import score_toxicity, train_toxicity
from fallowkeep.llm.urls import filter_urls, create_rule_table
from fallowkeep.llm.words import words
from fallowkeep.sources.tables import scan_table

MIXTURE = MixtureConfig(weights=(3, 1, 2), corpus_share=1.5, max_epochs=2)
VOCABULARY_FILE = "word_bpe_49k.json"
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
NUM_FOLDS = 5

WORDS_SQL = r"""
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read a corpus table, optionally selecting only ``columns``."""
    return scan_table(spark, f"{data_dir}/{table_name}.parquet", columns=columns)


def token_checksums() -> list[Column]:
    """Return the token count and the token id and decoded text checksums of a ``round_trip``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mixture 1.5 times the corpus size."""
    mixture_df = mix_sources(read_corpus_table(spark, data_dir, "documents"), MIXTURE)
    return mixture_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one fifth of the labels held out, then score every document."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag the documents to keep after removing source boilerplate."""
    quality_df = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "n_removed_lines"
    )


QUALITY_RULES_SQL = rf"""
WITH docs AS ({WORDS_SQL}),
windows AS (
    SELECT doc_id, n, count(*) OVER (PARTITION BY doc_id, gram) AS times
    FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS n,
                 unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS gram FROM docs)
),
repeats AS (
    SELECT doc_id, count(DISTINCT n + step) AS covered
    FROM windows, range(3) AS steps(step) WHERE times > 1 GROUP BY doc_id
),
lines AS (
    SELECT *, coalesce(nullif(lower(regexp_replace(line, '[^\pL\pM]', '', 'g')), ''), trim(line))
              AS normalised
    FROM (SELECT doc_id, source, sha256(text) AS content,
                 unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised)
              > greatest(10, 0.005 * count(DISTINCT content) OVER (PARTITION BY source)) AS removed
    FROM lines
),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS again, count(*) FILTER (removed) AS lost,
           sum(length(line) + 1) FILTER (removed) AS lost_chars
    FROM counted GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(again, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND coalesce(length(text) - lost_chars >= greatest(100, 0.2 * length(text)), true)
           AS kept,
       coalesce(lost, 0) AS n_removed_lines
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows, and return word counts and a checksum of what remains."""
    deduplicated_df = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.withColumn("kept", words(F.col("text"))).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = f"""
WITH docs AS ({WORDS_SQL}),
repeated AS (
    SELECT doc_id, n
    FROM (SELECT doc_id, unnest(range(1, len(words) - 18)) AS n,
                 unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)])
                 AS content
          FROM docs)
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, n) > 1
),
covered AS (SELECT doc_id, unnest(range(n, n + 20)) AS n FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY n) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS n FROM docs)
    ANTI JOIN covered USING (doc_id, n) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return checksums of the tokens and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return round_trip(docs, resolve_tokenizer_path(VOCABULARY_FILE)).select(
        "doc_id", *token_checksums()
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.95, and flag one per cluster to keep."""
    clusters_df = find_near_duplicates(read_corpus_table(spark, data_dir, "embeddings"))
    return clusters_df.select("vec_id", "n_links", "component_id", "kept")


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.95
),
reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with 5-gram Jaccard similarity >= 0.8, and flag one per cluster to keep."""
    clusters_df = jaccard_join(read_corpus_table(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", "class_id", "n_links", "kept")


JACCARD_CLASSES_SQL = f"""
WITH RECURSIVE docs AS ({WORDS_SQL}),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id,
                 unnest([array_to_string(words[i:i + 4], ' ')
                         FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
          FROM docs WHERE len(words) > 0)
),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, min(origin) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(origin) AS kept
FROM reached GROUP BY doc_id
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    verdicts_df = filter_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(decision, domain, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(decision, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
