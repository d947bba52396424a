import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from fallowkeep.llm import toxicity
from fallowkeep.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from tests.llm.support import create_df
from tests.support import to_multiset

TEXTS = "doc_id bigint, text string"
LABELS = "doc_id bigint, toxic int"
# Synthetic insults and their misspellings.
INSULTS = ["blockwhistle", "grumpkinhead", "snarfwobbler"]
MISSPELLINGS = ["bl0ckwhistle", "GRUMPKINHED!", "snarfwobblerz"]


def text(rng, *extra_words):
    syllables = ["an", "er", "lo", "mi", "st", "the", "qu", "ro"]
    words = ["".join(rng.choices(syllables, k=3)) for _ in range(rng.randint(20, 80))]
    return " ".join(rng.sample([*words, *extra_words], len(words) + len(extra_words)))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    docs = [(n, text(rng, *rng.sample(INSULTS, int(n % 4 == 0)))) for n in range(400)]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    docs += [docs[0], (None, text(rng)), (400, None), (401, text(rng))]
    labels += [(0, 0), (1, None), (None, 1), (400, 0), (401, 7), (999, 1)]
    return create_df(spark, docs, TEXTS), create_df(spark, labels, LABELS)


def test_classifies_held_out_texts_and_unseen_misspellings(spark, labelled):
    rng = random.Random(2)
    toxic = [text(rng, word) for word in (INSULTS + MISSPELLINGS) * 20]
    toxic.append("z " * 2_000_000 + INSULTS[0])
    clean = [None, "", " ", "🐉", "x" * 100_000, *(text(rng) for _ in range(200))]
    docs_df = create_df(
        spark, [(1, doc) for doc in toxic] + [(0, doc) for doc in clean], TEXTS
    )

    scored_df = score_toxicity(docs_df, train_toxicity(*labelled)).filter(
        "score BETWEEN 0 AND 1"
    )

    assert to_multiset(scored_df, "doc_id", "predicted") == {
        (1, 1): len(toxic),
        (0, 0): len(clean),
    }


def test_learns_hundreds_of_toxic_terms(spark):
    rng = random.Random(4)
    # Synthetic terms made of random letters.
    terms = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(300)]
    texts = [text(rng, term) for term in terms * 13] + [text(rng) for _ in range(3900)]
    labels_df = create_df(
        spark, [(n, int(n < 3900)) for n in range(len(texts))], LABELS
    )
    model = train_toxicity(create_df(spark, enumerate(texts), TEXTS), labels_df)

    held_out = [(1, text(rng, term)) for term in terms] + [
        (0, text(rng)) for _ in range(300)
    ]
    scored_df = score_toxicity(create_df(spark, held_out, TEXTS), model)

    assert to_multiset(scored_df, "doc_id", "predicted") == {(1, 1): 300, (0, 0): 300}


def test_feature_selection_excludes_language_correlated_with_toxicity():
    rng = random.Random(3)
    clean = [text(rng, *["guvvyx"] * (n % 10 < 3)) for n in range(1000)]
    toxic = [text(rng, INSULTS[0], *["guvvyx"] * (n % 10 < 7)) for n in range(1000)]
    buckets = toxicity._select_ngram_features(
        [pa.array(clean), pa.array(toxic)], TrainingConfig()
    )
    bags = toxicity._bag_of_ngrams(pa.array(["guvvyx", INSULTS[0]]), buckets) @ np.eye(
        len(buckets)
    )
    assert bags.any(axis=1).tolist() == [False, True]


def test_score_equals_base_rate_without_predictive_ngrams(spark):
    docs_df = create_df(spark, [(n, "same words" + " " * n) for n in range(8)], TEXTS)
    labels_df = create_df(spark, [(n, int(n < 2)) for n in range(8)], LABELS)
    (score,) = to_multiset(
        score_toxicity(docs_df, train_toxicity(docs_df, labels_df)), "score"
    )
    assert score == pytest.approx(0.25, abs=0.01)


def test_training_sample_respects_document_and_byte_limits(labelled):
    docs_df = labelled[0].toDF("id", "text")
    labels_df = labelled[1].toDF("id", "label")
    doc_limited = toxicity._sample_training_texts(
        docs_df, labels_df, TrainingConfig(max_documents=5)
    )
    byte_limited = toxicity._sample_training_texts(
        docs_df, labels_df, TrainingConfig(max_bytes=2000)
    )
    assert [len(texts) for texts in doc_limited] == [5, 5]
    assert all(1000 < len("".join(texts.to_pylist())) <= 2000 for texts in byte_limited)


@pytest.mark.parametrize(
    ("known", "predicted"), [("false", 0), ("toxic = 0", 0), ("toxic = 1", 1)]
)
def test_score_is_constant_when_a_class_is_missing(labelled, known, predicted):
    docs_df, labels_df = labelled
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, labels_df.filter(known))
    )
    assert [label for _, label in to_multiset(scored_df, "score", "predicted")] == [
        predicted
    ]
