import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fallowkeep.llm.mixing import MixtureConfig, mix_sources, expand_mixture
from fallowkeep.llm.scans import prefix_scan
from tests.llm.support import DOCUMENT_SCHEMA, create_df, generate_random_words, split
from tests.support import to_multiset


def compute_expected_targets(sizes, weights, budget, max_epochs):
    """Compute targets by repeatedly capping sources at ``max_epochs`` and reallocating the rest."""
    capped = {}
    while uncapped := {
        name: weight for name, weight in weights.items() if name not in capped
    }:
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        over_cap = [
            name
            for name in uncapped
            if scale * uncapped[name] > max_epochs * sizes[name]
        ]
        if not over_cap:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= {name: max_epochs * sizes[name] for name in over_cap}
    return capped


def test_prefix_scan_accumulates_across_partitions(spread):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n, rng.randrange(99))
        for n in range(300)
    ]
    scanned_df = prefix_scan(
        create_df(spread, rng.sample(rows, 300), "kind string, n int, value bigint"),
        ["n"],
        within="kind",
        total=(F.sum, "value"),
        most=(F.max, "value"),
    )
    expected = []
    for kind in ("hot", "cold", None):
        sort_keys, values = zip(
            *((n, value) for row_kind, n, value in rows if row_kind == kind)
        )
        expected += zip(
            sort_keys, accumulate(values, initial=0), accumulate(values, max, initial=0)
        )
    assert to_multiset(scanned_df, "n", "total", "most") == Counter(expected)


def test_each_source_meets_its_reallocated_target_exactly(spark, spread):
    rng = random.Random(2)
    doc_counts = {"Z": 3, "a": 150, "b": 40, "é": 9, "🐉": 25, None: 30}
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, " \n".join(generate_random_words(rng, rng.randrange(60))), name)
        for n, name in enumerate(sources)
    ]
    rows += [(None, "no id", "a"), (900, None, "b"), (901, " long" * 100_000, "a")]
    mixture = MixtureConfig((3, 1, 2), corpus_share=1.5, max_epochs=2)

    plan_df = mix_sources(create_df(spread, rows, DOCUMENT_SCHEMA), mixture)

    sizes = Counter()
    sampled_words = Counter()
    emitted_words = Counter()
    for row in plan_df.collect():
        assert row.size == len(split(row.text)) and 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_expected_targets(
        sizes, dict(zip(doc_counts, [3, 1, 2] * 2)), 1.5 * sizes.total(), 2
    )
    assert dict(list(to_multiset(plan_df, "source", "target"))) == pytest.approx(
        targets
    )
    assert sampled_words == {name: round(target) for name, target in targets.items()}

    texts = {id_: text for id_, text, _ in rows}
    for row in expand_mixture(plan_df).collect():
        assert texts[row.doc_id].startswith(row.text)
        emitted_words[row.source] += len(split(row.text))
    assert emitted_words == sampled_words
    reversed_plan_df = mix_sources(
        create_df(spark, rows[::-1], DOCUMENT_SCHEMA), mixture
    )
    assert to_multiset(reversed_plan_df, "doc_id", "taken") == to_multiset(
        plan_df, "doc_id", "taken"
    )


def test_handles_named_weights_and_duplicate_rows(spark):
    rows = [(1, "a b c d", "twice")] * 2 + [
        (2, "a b", None),
        (3, "a", "unlisted"),
        (4, "", "void"),
    ]
    mixture = MixtureConfig({"twice": 1, None: 1, "void": 5}, words=12, max_epochs=3)
    plan_df = mix_sources(create_df(spark, rows, DOCUMENT_SCHEMA), mixture)
    assert to_multiset(plan_df, "doc_id", "taken") == {
        (1, 3): 2,
        (2, 6): 1,
        (3, 0): 1,
        (4, 0): 1,
    }


@pytest.mark.parametrize("weights", [(), (-1,), (float("nan"),)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights)
