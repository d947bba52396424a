from collections import Counter
from math import inf, nan

import numpy as np

from fallowkeep.llm.embeddings import ProjectionSearchConfig, find_near_duplicates
from fallowkeep.llm.links import TileSize
from tests.llm.support import create_df, find_components_brute_force
from tests.support import to_multiset


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly that ``cosine`` similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_cluster_larger_than_window_matches_brute_force(spread):
    rng = np.random.default_rng(1)
    background = normalize(rng.normal(size=(100, 16)))
    cluster = rotate_to_cosine(
        rng, background[[0] * 200], rng.uniform(0.96, 1, (200, 1))
    )
    near = rotate_to_cosine(rng, background[1:30], 0.97)
    far = rotate_to_cosine(rng, background[30:60], 0.9499)
    vectors = np.vstack([background, cluster, cluster[[0] * 20], near, far])
    vectors = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    scaled_rows = [
        (id_, (vector * (1 + id_)).tolist()) for id_, vector in vectors.items()
    ]
    df = create_df(spread, scaled_rows, "vec_id bigint, embedding array<double>")

    config = ProjectionSearchConfig(window=8, passes_at_once=8)
    actual = find_near_duplicates(df, config, tile=TileSize(items=64)).collect()

    expected = find_components_brute_force(vectors, lambda a, b: a @ b >= 0.95)
    assert {row.vec_id: (row.n_links, row.component_id) for row in actual} == expected


def test_recall_of_isolated_pairs_at_threshold(spark):
    rng = np.random.default_rng(2)
    originals = normalize(rng.normal(size=(3000, 64)))
    vectors = np.vstack([originals, rotate_to_cosine(rng, originals, 0.9501)])
    df = create_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<float>"
    )
    duplicates = find_near_duplicates(df).filter("NOT kept").collect()
    assert len(duplicates) >= 0.995 * 3000
    assert all(
        (row.n_links, row.component_id) == (1, row.vec_id - 3000) for row in duplicates
    )


def test_recall_holds_with_a_third_of_vectors_in_one_topic(spark):
    rng = np.random.default_rng(3)
    background = normalize(rng.normal(size=(6000, 64)))
    topic = rotate_to_cosine(rng, background[[0] * 1500], np.sqrt(0.85))
    vectors = rng.permutation(
        np.vstack([background, topic, rotate_to_cosine(rng, topic, 0.9501)])
    )
    df = create_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<double>"
    )

    config = ProjectionSearchConfig(window=4, passes_at_once=32)
    actual = (
        find_near_duplicates(df, config, tile=TileSize(items=256))
        .orderBy("vec_id")
        .collect()
    )

    link_counts = np.array([row.n_links for row in actual])
    expected = np.hstack(
        [(chunk @ vectors.T >= 0.95).sum(1) - 1 for chunk in np.split(vectors, 9)]
    )
    assert (link_counts <= expected).all()
    assert link_counts.sum() >= config.recall * expected.sum()


def test_handles_invalid_and_extreme_vectors(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [*enumerate(invalid_vectors), (None, [1.0, 1.0]), (19, [1.0, 1.0, 1.0])]
    rows += [
        (20, [1e-320, 1e-320]),
        (21, [1e308, 1e308]),
        (21, [1e308, 1e308]),
        (21, None),
    ]
    result_df = find_near_duplicates(
        create_df(spark, rows, "vec_id int, embedding array<double>")
    )
    singletons = [(id_, 0, id_, True) for id_ in (*range(12), 19, None)]
    expected = Counter([(20, 1, 20, True), (21, 1, 20, False), *singletons])
    assert (
        to_multiset(result_df, "vec_id", "n_links", "component_id", "kept") == expected
    )
