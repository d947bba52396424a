"""A fastText-style toxicity classifier (Joulin, Grave, Bojanowski and Mikolov, 2017).

Each text is represented as a bag of its words' character n-grams. Their embeddings are averaged
and fed to a linear softmax layer, and both are trained jointly. An unseen misspelling shares most
of its n-grams, and therefore embeddings, with the word seen in training.

Training uses a bounded sample of the labelled texts. Scoring reads every text in full and needs
no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.columns import named
from fallowkeep.llm import batches
from fallowkeep.sources.scratch import Materialized
from fallowkeep.sources.tables import create_small_df

NGRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 23
OUTER_PUNCTUATION = ".,;:!?\"'()[]"
# Number of zero vectors added to each bag, so that a single n-gram cannot dominate the average.
PADDING = 32
# Test statistic threshold for p of about 1e-4. N-grams below it would only add noise to the
# average, but the top MIN_VOCABULARY are kept even if the sample is too small for significance.
SIGNIFICANCE_THRESHOLD = 15
MIN_VOCABULARY = 64
CLASSES = (0, 1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and model hyperparameters.

    Attributes:
        max_documents: Maximum number of sampled texts per label.
        max_bytes: Maximum total size of the sampled texts per label. Texts are never truncated.
        min_lift: Minimum ratio of toxic to clean frequency for a significant n-gram to get an
            embedding. In a large sample even slight differences are significant, and those
            reflect language and topic.
        dimensions: Embedding dimension.
        steps: Number of full-batch Adam steps.
        learning_rate: Initial learning rate, which decays linearly.
        sparsity: Penalty on each embedding's L2 norm, which shrinks unneeded n-grams towards zero.
        seed: Random seed for sampling and weight initialisation.
    """

    max_documents: int = 4000
    max_bytes: int = 12 << 20
    min_lift: float = 4
    dimensions: int = 8
    steps: int = 200
    learning_rate: float = 0.2
    sparsity: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        products = (self.weights * values[self.columns] for values in dense.T)
        return np.stack(
            [np.bincount(self.rows, product, self.shape[0]) for product in products],
            axis=1,
        )

    def transposed(self) -> "_SparseMatrix":
        """Return the transpose."""
        return _SparseMatrix(self.columns, self.rows, self.weights, self.shape[::-1])


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the vocabulary's hash ``buckets``, ``embeddings`` and the softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 (toxic) for each text."""
        logits = (
            _bag_of_ngrams(texts, self.buckets) @ (self.embeddings @ self.weights)
            + self.bias
        )
        return _softmax(logits)[:, 1]


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on a sample of the documents labelled 0 or 1 in ``labels_df``.

    Rows with a null id or any other label are ignored. An id with conflicting labels counts as 1,
    and all texts with that id are used as examples. Texts are deduplicated. If either class has no
    examples, the model gives every text the same score, which is below 0.5 unless all examples
    are toxic.
    """
    texts_by_label = _sample_training_texts(
        docs_df.select(
            named(id_col).alias("id"),
            F.coalesce(named(text_col), F.lit("")).alias("text"),
        ),
        labels_df.select(
            named(id_col).alias("id"),
            named(label_col).try_cast("double").alias("label"),
        ),
        config,
    )
    class_counts = np.array([len(texts) for texts in texts_by_label])
    if not class_counts.all():
        empty_buckets = np.empty(0, np.int64)
        log_prior = np.log(class_counts + (1, 0.5))
        return ToxicityModel(
            empty_buckets, np.zeros((0, 1)), np.zeros((1, len(CLASSES))), log_prior
        )
    buckets = _select_ngram_features(texts_by_label, config)
    features = _bag_of_ngrams(pa.concat_arrays(texts_by_label), buckets)
    return ToxicityModel(
        buckets, *_fit(features, np.repeat(CLASSES, class_counts), config)
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``predicted``: 1 if ``score >= 0.5``, else 0.

    Only the text column is read, so ids, other columns and duplicate rows do not affect the score.
    A null or empty text scores the same as a text with no in-vocabulary n-grams.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    scored_df = docs_df.withColumn(
        "score", batches.map_texts(score_batch, named(text_col), "double")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample_training_texts(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> list[pa.Array]:
    """Sample distinct texts for each label in hash order, up to the configured limits.

    Sampling uses only hashes and sizes, so only the selected texts are shuffled or collected.
    """
    docs_df = docs_df.withColumn("draw", F.xxhash64(F.lit(config.seed), "text"))
    valid_labels_df = labels_df.filter(F.col("label").isin(*CLASSES))
    id_labels_df = valid_labels_df.groupBy("id").agg(F.max("label").alias("label"))
    sizes_df = docs_df.select(
        "id", "draw", F.octet_length("text").alias("bytes")
    ).distinct()
    labelled_df = (
        sizes_df.join(id_labels_df, "id")
        .groupBy("draw", "bytes")
        .agg(F.max("label").alias("label"))
    )
    sample_keys = []
    with Materialized(
        labelled_df.filter(F.col("bytes") <= config.max_bytes)
    ) as candidates_df:
        for label in CLASSES:
            class_df = candidates_df.filter(F.col("label") == label)
            top_rows = class_df.orderBy("draw").take(config.max_documents)
            within_limit = (
                np.cumsum([row.bytes for row in top_rows]) <= config.max_bytes
            )
            sample_keys += [(row.draw, label) for row in top_rows[: within_limit.sum()]]

    keys_df = F.broadcast(
        create_small_df(docs_df.sparkSession, sample_keys, "draw long, label int")
    )
    sample = (
        docs_df.join(keys_df, "draw")
        .select("label", "draw", "text")
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by("draw")
    return [
        sample.filter(pc.field("label") == label)["text"].combine_chunks()
        for label in CLASSES
    ]


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield every n-gram's index into ``words`` and its hash bucket."""
    normalised = pc.utf8_trim(pc.utf8_lower(words), OUTER_PUNCTUATION)
    delimited = "".join(f"<{word}>" for word in normalised.to_pylist())
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
    word_ids = batches.owners(
        batches.sizes_to_offsets(pc.utf8_length(normalised).to_numpy() + 2)
    )
    for size in NGRAM_SIZES:
        hashes = batches.hash_windows(code_points, size)
        valid_starts = np.flatnonzero(word_ids[: len(hashes)] == word_ids[size - 1 :])
        yield word_ids[valid_starts], (
            hashes[valid_starts] >> np.uint64(64 - BUCKET_BITS)
        ).view(np.int64)


def _select_ngram_features(
    texts_by_label: list[pa.Array], config: TrainingConfig
) -> np.ndarray:
    """Select the buckets overrepresented in toxic texts, by lift and a likelihood-ratio test.

    Each word is counted once per text, so that one long text cannot dominate its class.
    """
    observed = np.zeros((len(CLASSES), 1 << BUCKET_BITS), np.float32)
    for label, texts in zip(CLASSES, texts_by_label, strict=True):
        for chunk in batches.chunk_texts(texts):
            words = batches.split_words(texts[chunk])
            doc_word_pairs = np.sort(batches.owners(words.bounds) << 32 | words.codes)
            deduped_codes = doc_word_pairs[
                batches.run_offsets(doc_word_pairs)[:-1]
            ].astype(np.int32)
            doc_freq = np.bincount(
                deduped_codes, minlength=len(words.vocabulary)
            ).astype(np.float32)
            for word_ids, bucket_ids in _hash_ngrams(words.vocabulary):
                np.add.at(observed[label], bucket_ids, doc_freq[word_ids])
    buckets = np.flatnonzero(observed.any(axis=0))
    observed = observed[:, buckets].astype(float)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    ratios = np.divide(
        observed, expected, where=observed > 0, out=np.ones_like(observed)
    )
    has_min_lift = (
        observed[1] * expected[0] >= config.min_lift * observed[0] * expected[1]
    )
    buckets = buckets[has_min_lift]
    log_likelihood_ratio = (observed * np.log(ratios)).sum(axis=0)[has_min_lift]
    vocab_size = max(
        np.count_nonzero(2 * log_likelihood_ratio >= SIGNIFICANCE_THRESHOLD),
        MIN_VOCABULARY,
    )
    return buckets[np.argsort(-log_likelihood_ratio, kind="stable")[:vocab_size]]


def _bag_of_ngrams(texts: pa.Array, buckets: np.ndarray) -> _SparseMatrix:
    """Build the normalised text-by-n-gram matrix; multiplying by the embeddings averages them."""
    bucket_to_column = np.zeros(1 << BUCKET_BITS, np.int32)
    bucket_to_column[buckets] = np.arange(1, len(buckets) + 1)
    chunk_counts = [np.empty((2, 0), np.int64)]
    for chunk in batches.chunk_texts(texts):
        words = batches.split_words(texts[chunk])
        vocab_matches = []
        for word_ids, bucket_ids in _hash_ngrams(words.vocabulary):
            column_ids = bucket_to_column[bucket_ids]
            vocab_matches.append(
                np.stack((word_ids[column_ids > 0], column_ids[column_ids > 0] - 1))
            )
        word_ids, column_ids = np.hstack(vocab_matches)
        sizes = np.bincount(word_ids, minlength=len(words.vocabulary))
        entries = batches.concat_ranges(
            batches.sizes_to_offsets(sizes)[words.codes], sizes[words.codes]
        )
        rows = np.repeat(chunk.start + batches.owners(words.bounds), sizes[words.codes])
        flat_indices = rows << BUCKET_BITS | column_ids[np.argsort(word_ids)][entries]
        chunk_counts.append(np.stack(np.unique(flat_indices, return_counts=True)))
    flat_indices, counts = np.hstack(chunk_counts)
    rows, columns = np.divmod(flat_indices, 1 << BUCKET_BITS)
    totals = np.bincount(rows, counts, len(texts)) + PADDING
    return _SparseMatrix(
        rows, columns, counts / totals[rows], (len(texts), len(buckets))
    )


def _fit(
    features: _SparseMatrix, labels: np.ndarray, config: TrainingConfig
) -> list[np.ndarray]:
    """Fit the embeddings, weights and bias by minimising cross-entropy with Adam."""
    rng = np.random.default_rng(config.seed)
    parameters = embeddings, weights, bias = [
        rng.normal(0, 0.01, (features.shape[1], config.dimensions)),
        rng.normal(0, 1, (config.dimensions, len(CLASSES))),
        np.zeros(len(CLASSES)),
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    targets = np.eye(len(CLASSES))[labels]
    for step in range(1, config.steps + 1):
        logits = features @ (embeddings @ weights) + bias
        logit_grads = (_softmax(logits) - targets) / len(labels)
        ngram_grads = features.transposed() @ logit_grads
        norms = np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-9
        gradients = (
            ngram_grads @ weights.T + config.sparsity * embeddings / norms,
            embeddings.T @ ngram_grads,
            logit_grads.sum(axis=0),
        )
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            lr = config.learning_rate * (1 - (step - 1) / config.steps)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-12)
    return parameters


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
