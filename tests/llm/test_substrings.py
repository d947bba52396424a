import random
from collections import Counter

import pytest

from fallowkeep.llm.debruijn import EdgeShuffleConfig, find_duplicate_unitigs
from fallowkeep.llm.substrings import remove_repeated_spans
from tests.llm.support import (
    replace_random_words,
    create_df,
    generate_random_words,
    split,
)
from tests.support import to_multiset

TEXT_SCHEMA = "doc_id bigint, text string"


def deduplicate_brute_force(texts, window):
    seen, results = set(), {}
    for id_ in sorted(texts):
        words, removed_positions = split(texts[id_]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        results[id_] = [
            word for n, word in enumerate(words) if n not in removed_positions
        ], len(removed_positions)
    return results


@pytest.mark.parametrize(
    ("window", "layout"),
    [
        (20, EdgeShuffleConfig()),
        (4, EdgeShuffleConfig(group_bytes=20_000, fan_out=3, fingerprint_bits=12)),
    ],
    ids=["standard", "several hops and colliding fingerprints"],
)
def test_span_removal_matches_brute_force(spread, window, layout):
    rng = random.Random(window)
    passage = generate_random_words(rng, 70)
    long_doc = generate_random_words(rng, 3000)
    texts = [
        generate_random_words(rng, rng.randrange(30))
        + replace_random_words(rng, passage, n % 3)
        for n in range(60)
    ]
    texts += [rng.choices("ab", k=200) for _ in range(5)]
    texts += [
        long_doc,
        replace_random_words(rng, long_doc, 4),
        long_doc[:900] * 3,
        ["ha"] * 2000,
        passage[: window - 1],
        [],
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    docs = {
        id_: rng.choice([" ", "\n", " \t"]).join(words)
        for id_, words in zip(ids, texts)
    }

    shuffled_df = create_df(spread, docs.items(), TEXT_SCHEMA).repartition(3)
    actual = remove_repeated_spans(shuffled_df, window, layout=layout).collect()

    assert {
        r.doc_id: (split(r.text), r.n_removed) for r in actual
    } == deduplicate_brute_force(docs, window)


def test_compacts_paths_into_unitigs_between_branch_points(spark):
    texts = enumerate(["a b c d e f", "a b c d x", "y c d e f", "a b c d e f"])
    duplicates_df = find_duplicate_unitigs(
        create_df(spark, texts, "id bigint, text string"), 2, EdgeShuffleConfig()
    )
    unitigs = to_multiset(duplicates_df, "source", "source_start", "edges")
    assert unitigs == {(0, 0, 2): 2, (0, 2, 1): 3, (0, 3, 2): 2}


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    rows = [
        (1, " a b "),
        (1, " a b "),
        (2, "x\na\u00a0b a b y\tz a b"),
        (2, "z"),
        (2, None),
    ]
    rows += [(None, "a b"), (None, "a b"), (3, None), (4, ""), (5, "a b")]
    result_df = remove_repeated_spans(create_df(spark, rows, TEXT_SCHEMA), window=2)
    unchanged_rows = [(1, " a b "), (None, "a b"), (None, "a b"), (3, None), (4, "")]
    modified_rows = [(2, "x\na\u00a0b y\tz", ((2, 4), (6, 8))), (5, "", ((0, 2),))]
    expected = Counter(modified_rows + [(*row, ()) for row in unchanged_rows])
    assert to_multiset(result_df, "doc_id", "text", "removed_spans") == expected
