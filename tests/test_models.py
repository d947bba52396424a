from datetime import timedelta
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fallowkeep.functions.times import moment
from fallowkeep.models.scores import LATE_PAYER_SCORE, RETURN_SCORE
from fallowkeep.models.segments import SEGMENT_FEATURES, segment_dormant_accounts
from fallowkeep.models.tiers import TierLearner, find_optimal_bands
from fallowkeep.policy import DEFAULT_TIERS, Age
from fallowkeep.queries import estimates
from fallowkeep.queries.common import GUARD_TABLES, NOW_SQL, ACCOUNT_ACTIVITY_SQL
from fallowkeep.queries.estimates import SCORED_AT, TRAINED_AT
from fallowkeep.sources.schemas import TIME_COLUMNS
from fallowkeep.sources.tables import Export
from tests.support import LONG_AGO, NOW, connect_duckdb, table, values

LAST_SEEN_BEFORE_SQL = """
    SELECT id AS account_id, max(seen_at) AS last_seen_at
    FROM accounts JOIN logons ON id = account_id WHERE seen_at < '2025-06-01' GROUP BY id"""

# The accounts each query should score or segment, with all columns except the model outputs.
GROUND_TRUTH_SQL = {
    estimates.return_scores: f"""
        SELECT *, EXISTS (FROM logons WHERE account_id = a.account_id
                          AND seen_at >= '2025-06-01' AND seen_at < '2025-08-30') AS returned
        FROM ({LAST_SEEN_BEFORE_SQL}) a WHERE last_seen_at < '2025-05-25'""",
    estimates.late_payer_scores: f"""
        SELECT a.*, coalesce(first_paid < '2025-08-30', false) AS converted
        FROM ({LAST_SEEN_BEFORE_SQL}) a
        LEFT JOIN (SELECT account_id, min(paid_at) AS first_paid FROM payments GROUP BY 1)
        USING (account_id) WHERE (first_paid < '2025-06-01') IS NOT TRUE""",
    estimates.dormant_segments: f"""
        SELECT account_id, date_sub('day', last_seen_at, {NOW_SQL}) AS idle_days,
               (SELECT count(*) FROM logons WHERE account_id = a.id) AS logon_rows,
               (SELECT count(*) FROM inventory WHERE account_id = a.id) AS inventory_rows
        FROM ({ACCOUNT_ACTIVITY_SQL}) a WHERE last_seen_at < cutoff""",
}


@pytest.fixture(scope="module")
def export(data_root):
    return str(data_root / "sf0.1")


def join_with_ground_truth(query, spark, export_path):
    """Join a query's result to its ``GROUND_TRUTH_SQL``, asserting that shared columns match."""
    expected = connect_duckdb(export_path).sql(GROUND_TRUTH_SQL[query]).df()
    actual = query(spark, str(export_path)).toArrow().to_pandas()
    merged = actual.merge(expected)
    assert len(merged) == len(actual) == len(expected)
    return merged


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 100
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_return_scores_beat_recency_baseline_on_holdout_and_are_calibrated(
    spark, export
):
    df = join_with_ground_truth(estimates.return_scores, spark, export)
    baseline_auc = compute_roc_auc(df.returned, df.last_seen_at)
    assert compute_roc_auc(df.returned, df.score) > baseline_auc
    assert df.score.between(0, 1).all()
    assert df.score.mean() == pytest.approx(df.returned.mean(), abs=0.02)


def test_late_payer_scores_beat_recency_baseline_on_holdout(spark, export):
    df = join_with_ground_truth(estimates.late_payer_scores, spark, export)
    baseline_auc = compute_roc_auc(df.converted, df.last_seen_at)
    assert compute_roc_auc(df.converted, df.score) > baseline_auc
    assert df.score.between(0, 1).all()


@pytest.mark.parametrize(
    "score", [RETURN_SCORE, LATE_PAYER_SCORE], ids=lambda score: score.name
)
def test_scores_do_not_leak_future_data(spark, new_store, awkward_export, score):
    def train_and_score(tables):
        score.train(new_store(**tables), TRAINED_AT)
        return dict(score.apply(new_store(**tables), SCORED_AT).collect())

    logs = ("logons", "payments", "cash_log")
    all_tables = dict(Export(spark, str(awkward_export), ["accounts", *logs]))
    past_logs = {
        name: all_tables[name].where(F.col(TIME_COLUMNS[name]) < moment(SCORED_AT))
        for name in logs
    }
    assert train_and_score(all_tables) == pytest.approx(
        train_and_score(all_tables | past_logs), abs=1e-6
    )


@pytest.mark.parametrize("query", GROUND_TRUTH_SQL)
def test_models_handle_edge_case_and_empty_exports(
    spark, awkward_export, empty_export, query
):
    df = join_with_ground_truth(query, spark, awkward_export)
    assert len(df) > 0 and df.notna().all(axis=None)
    assert query(spark, str(empty_export)).collect() == []


def test_segments_are_compact_and_ordered_by_idle_time(spark, export):
    df = join_with_ground_truth(estimates.dormant_segments, spark, export)
    log_features = np.log1p(df[list(SEGMENT_FEATURES)])
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(df.segment).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.idle_days.is_monotonic_increasing
    )
    assert (sq_distances.argmin(axis=1) + 1 == df.segment).mean() >= 0.97
    assert (
        sq_distances[df.index, df.segment - 1].sum()
        <= 0.35 * (scaled.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(("extra_logons", "segments"), [(0, [1, 1, 1]), (9, [1, 1, 2])])
def test_segments_ignore_zero_variance_features(spark, extra_logons, segments):
    logons = [(id_, LONG_AGO) for id_ in [1, 2, 3, *[3] * extra_logons]]
    tables = {
        "accounts": table(spark, "accounts", "id level", (1, 0), (2, 0), (3, 0)),
        "logons": table(spark, "logons", "account_id seen_at", *logons),
        "inventory": table(spark, "inventory"),
    }
    assert (
        values(segment_dormant_accounts(tables, DEFAULT_TIERS, NOW), "segment")
        == segments
    )


@settings(deadline=None)
@given(st.lists(st.integers(-9, 9), min_size=10, max_size=10), st.integers(0, 4))
def test_optimal_bands_match_brute_force(gain_values, max_bands):
    levels, limits = [0, 1, 2, 5, 9], [7, 30]
    gains = dict(zip(product(levels, limits), gain_values))
    best_gain = max(
        sum(gains.get(cell, 0) for cell in zip(levels, assignment))
        for assignment in product([None, *limits], repeat=len(levels))
        if sum(days is not None for days, _ in groupby(assignment)) <= max_bands
    )
    bands = find_optimal_bands(gains, max_bands)
    cells = [
        (level, days)
        for low, high, days in bands
        for level in levels
        if low <= level <= high
    ]
    assert len(bands) <= max_bands and len(dict(cells)) == len(cells)
    assert sum(gains[cell] for cell in cells) == best_gain


def learn_tiers_from_players(spark, players, min_support=1):
    """Learn tiers from ``players``, given as (level, idle days at run time, returned) tuples."""
    run_at = NOW - timedelta(days=200)
    logons = [
        (id_, run_at - timedelta(days=idle)) for id_, (_, idle, _) in enumerate(players)
    ]
    logons += [(id_, run_at) for id_, (*_, returned) in enumerate(players) if returned]
    tables = {name: table(spark, name) for name in (*GUARD_TABLES, "inventory")}
    levels = enumerate(level for level, *_ in players)
    tables["accounts"] = table(spark, "accounts", "id level", *levels)
    tables["logons"] = table(spark, "logons", "account_id seen_at", *logons)
    return TierLearner(min_support=min_support).learn(tables, [run_at])


def test_learner_extends_idle_limit_for_levels_with_returning_players(spark):
    players = [
        (0, 10, False),
        (1, 40, True),
        (1, 70, False),
        (2, 400, True),
        (None, 400, False),
    ]
    limits = [
        (tier.name, tier.idle_limit)
        for tier in learn_tiers_from_players(spark, players)
    ]
    assert limits == [("levels_0_0", Age(days=7)), ("levels_1_1", Age(days=60))]
    assert learn_tiers_from_players(spark, players, min_support=2) == []


def test_learner_handles_extreme_levels(spark):
    tiers = learn_tiers_from_players(
        spark, [(-1, 10, False), (5, 400, True), (500, 10, False)]
    )
    assert [tier.condition for tier in tiers] == ["level <= -1", "level >= 81"]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_adopted_tiers_do_not_regress_on_holdout_period(spark, data_root, size):
    report = (
        estimates.learned_retention_policy(spark, str(data_root / size))
        .toArrow()
        .to_pandas()
    )
    assert (
        report.gain[report.adopted].sum()
        >= report.gain[report.policy == "current"].sum()
    )


def test_learned_tiers_beat_current_tiers_on_holdout_period(spark, export):
    report = estimates.learned_retention_policy(spark, export).toArrow().to_pandas()
    totals = report.groupby("policy").sum(numeric_only=True)
    assert totals.gain["learned"] > max(totals.gain["current"], 0)
    assert totals.returned["learned"] < totals.returned["current"]


def test_empty_export_yields_no_learned_tiers(spark, empty_export):
    report = estimates.learned_retention_policy(spark, str(empty_export))
    assert values(report, "policy") == ["current"] * 3
