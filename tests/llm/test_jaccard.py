import random
from collections import Counter

import pytest

from fallowkeep.llm.chosen_paths import PathSearchConfig
from fallowkeep.llm.jaccard import jaccard_join
from fallowkeep.llm.links import TileSize
from tests.llm.support import (
    replace_random_words,
    create_df,
    find_components_brute_force,
    generate_random_words,
)
from tests.support import to_multiset

TEXT_SCHEMA = "doc_id bigint, text string"


def meets_jaccard_threshold(left, right):
    return 5 * len(left & right) >= 4 * len(left | right)


def test_links_match_brute_force_with_split_buckets_and_tiled_clusters(spread):
    rng = random.Random(1)
    dense_base = generate_random_words(rng, 150)
    sparse_base = generate_random_words(rng, 150)
    passage = generate_random_words(rng, 25)
    long_doc = generate_random_words(rng, 9000)
    texts = [
        replace_random_words(rng, dense_base, rng.choice([0, 1, 1, 1, 3, 6]))
        for _ in range(150)
    ]
    texts += [replace_random_words(rng, sparse_base, 2) for _ in range(25)] + [
        long_doc,
        replace_random_words(rng, long_doc, 150),
    ]
    texts += [passage + generate_random_words(rng, 50) for _ in range(60)]
    texts += [long_doc[start : start + 100] for start in range(0, 300, 10)]
    for _ in range(50):
        # Sharing 40 of 50 shingles is exactly at the threshold; sharing 39 is just below it.
        words = generate_random_words(rng, 54)
        texts += [words, words[:44], words[11:]]
    docs = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    df = create_df(
        spread, [(id_, " ".join(words)) for id_, words in docs.items()], TEXT_SCHEMA
    )

    result_df = jaccard_join(
        df, search=PathSearchConfig(bucket_limit=20), tile=TileSize(items=24)
    )

    shingle_sets = {
        id_: set(zip(*(words[n:] for n in range(5)))) for id_, words in docs.items()
    }
    expected = find_components_brute_force(
        shingle_sets, lambda a, b: not a.isdisjoint(b) and meets_jaccard_threshold(a, b)
    )
    assert {
        row.doc_id: (row.n_links, row.class_id) for row in result_df.collect()
    } == expected


def test_handles_null_blank_and_duplicate_rows(spark):
    rows = [(1, "a b"), (2, " a\nb"), (2, " a\nb"), (2, "z"), (3, "A b"), (None, "a b")]
    rows += [(4, None), (5, None), (6, ""), (7, " ")]
    actual = to_multiset(
        jaccard_join(create_df(spark, rows, TEXT_SCHEMA)),
        "doc_id",
        "n_links",
        "class_id",
        "kept",
    )
    singletons = [(id_, 0, id_, True) for id_ in (3, 4, 5, 6, 7, None)]
    assert actual == Counter([(1, 1, 1, True), (2, 1, 1, False), *singletons])


def test_recall_increases_with_runs_and_decreases_with_depth():
    recall = PathSearchConfig().recall_after
    assert recall([]) == 0 and recall([1]) == pytest.approx(0.84, abs=0.01)
    assert (
        recall([6] * 5) < recall([2] * 5) < recall([2] * 10)
        and recall([2] * 10) > 0.9999
    )
