"""Tests comparing trained models with the exact optimum, computed by Newton's method on examples built without Spark."""

import math
import random
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest

from celltide.errors import DataQualityError, UnknownModelError
from celltide.jobs.risk import (
    process_risk_requests,
    import_models,
    roll_out_model,
    score_risk_history,
    train_batch_model,
)
from celltide.operators import training
from celltide.operators.evidence import get_cell_states, review_incidents
from celltide.operators.grid import mapped_cells
from celltide.operators.models import RiskModel
from celltide.queries import risk
from celltide.schemas import DAY_FEATURES, SIX_HOUR_FEATURES
from celltide.sources import tables
from celltide.sources.inputs import read_input
from tests.builders import (
    MODELS,
    fact_row,
    create_facts_df,
    create_input_df,
    hour,
    default_grid_rows,
    hourly_series,
    values,
    write_table,
)
from tests.comparing import run_sql


def six_hour_vector(totals, shares, _):
    window = totals[-6:]
    previous_window = totals[-12:-6]
    if len(totals) >= 12 and window.any():
        growth = window.mean() - previous_window.mean()
        return [
            window.mean(),
            growth,
            (window > 0).sum(),
            window.max() / window.mean(),
            window.std(ddof=1),
            shares[-6:].mean(),
        ]
    return None


def day_vector(totals, _, internet):
    window = totals[-24:]
    previous_window = totals[-48:-24]
    if len(totals) >= 48 and previous_window.any() and totals[-1]:
        growth = window.mean() / previous_window.mean() - 1
        share = internet[-1] / totals[-1]
        return [
            window.mean(),
            growth,
            (window > 0).sum(),
            window.max() / window.mean(),
            window.std(ddof=1),
            share,
        ]
    return None


class TrainingProblem:
    """Reference train/test split for a data directory, with the weights that minimise the L2-regularised log loss."""

    def __init__(self, data_dir, feature_fn, threshold=None):
        sql = """SELECT grid_id, ts, total_activity, internet_share, internet_activity
            FROM warehouse_activity ORDER BY grid_id, ts"""
        keys, vectors, targets = [], [], []
        for _, rows in groupby(run_sql(sql, data_dir)[1], key=lambda row: row[0]):
            rows = list(rows)
            measures = np.array([row[2:] for row in rows]).T
            for i in range(len(rows) - 1):
                if vector := feature_fn(*measures[:, : i + 1]):
                    keys.append(rows[i][:2])
                    vectors.append([1, *vector])
                    targets.append(measures[0, i + 1])
        dates = np.array([ts.date() for _, ts in keys])
        vectors = np.array(vectors)
        targets = np.array(targets)
        *earlier_dates, last_date = sorted(set(dates))
        train_mask = np.isin(dates, earlier_dates[:6])
        test_mask = dates == last_date
        labels = targets > (threshold or np.quantile(targets[train_mask], 0.95))
        self.train = (vectors[train_mask], labels[train_mask])
        self.test = (vectors[test_mask], labels[test_mask])
        self.test_keys = [
            key for key, is_test in zip(keys, test_mask, strict=True) if is_test
        ]
        self.best = self._minimise()

    def objective(self, weights):
        vectors, labels = self.train
        return (
            log_losses(vectors @ weights, labels).sum() + weights[1:] @ weights[1:] / 2
        )

    def _minimise(self):
        vectors, labels = self.train
        weights = np.zeros(7)
        penalty = np.diag([0.0] + [1.0] * 6)
        for _ in range(50):
            probabilities = np.exp(-np.logaddexp(0, -vectors @ weights))
            gradient = vectors.T @ (probabilities - labels) + penalty @ weights
            weights -= np.linalg.solve(
                (vectors.T * probabilities * (1 - probabilities)) @ vectors + penalty,
                gradient,
            )
        assert np.abs(gradient).max() < 1e-6
        return weights


def log_losses(log_odds, labels):
    return np.logaddexp(0, np.where(labels, -log_odds, log_odds))


def write_seasonal_activity(folder, shares):
    """Write activity with daily seasonality for eight cells, each with one of two fixed internet shares."""
    rng = random.Random(1)
    rows = [
        fact_row(
            cell,
            offset,
            round(
                cell * 200 * (1.2 + math.sin(offset / 3.82)) * rng.uniform(0.8, 1.2), 4
            ),
            share,
        )
        for cell, share in enumerate(shares * 4, 1)
        for offset in range(168)
    ]
    write_table(folder / "warehouse_activity.parquet", "warehouse_activity", rows)
    return str(folder)


@pytest.fixture
def flat_share_dir(tmp_path):
    """A dataset whose internet share is constant apart from floating-point error."""
    return write_seasonal_activity(tmp_path, [0.3, 0.1 + 0.2])


@pytest.fixture
def nearly_flat_share_dir(tmp_path):
    return write_seasonal_activity(tmp_path, [0.101, 0.1])


@pytest.fixture(
    params=["awkward_dir", "sample_dir", "flat_share_dir", "nearly_flat_share_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "vector_of", "threshold"),
    [
        (risk.risk_model_training, six_hour_vector, None),
        (risk.risk_model_training_24h, day_vector, 1154.5988),
    ],
)
def test_holdout_loss_matches_exact_optimum(
    spark, data_dir, query, vector_of, threshold
):
    problem = TrainingProblem(data_dir, vector_of, threshold)
    vectors, labels = problem.test
    rows = query(spark, data_dir).orderBy("grid_id", "ts").collect()
    assert [(row.grid_id, row.ts) for row in rows] == problem.test_keys
    assert [row.label for row in rows] == labels.tolist()
    assert all(row.predicted == (row.probability > 0.5) for row in rows)
    loss = -np.mean(
        [np.log(row.probability if row.label else 1 - row.probability) for row in rows]
    )
    assert loss == pytest.approx(
        log_losses(vectors @ problem.best, labels).mean(), abs=0.001
    )


def test_coefficients_minimise_objective(spark, data_dir):
    problem = TrainingProblem(data_dir, six_hour_vector)
    terms = values(
        risk.risk_model_coefficients(spark, data_dir),
        "term_no",
        "coefficient",
        "raises_risk",
    )
    assert [term_no for term_no, *_ in terms] == list(range(7))
    assert all(
        raises_risk == (coefficient > 0) for _, coefficient, raises_risk in terms
    )
    assert problem.objective(
        np.array([term[1] for term in terms])
    ) <= 1.001 * problem.objective(problem.best)


def test_low_variance_features_converge_to_optimal_weights(spark):
    rng = np.random.default_rng(2)
    vectors = 1 + rng.normal(size=(400, 5)) * [3, 0.004, 0.004, 0.004, 1e-12]
    labels = vectors[:, 0] + 300 * (vectors[:, 1:4].sum(axis=1) - 3) > 1
    rows = [
        (*vector, int(label))
        for vector, label in zip(vectors.tolist(), labels, strict=True)
    ]
    weights = np.array(
        training.fit_logistic(spark.createDataFrame(rows, [*"abcde", "label"]), "abcde")
    )
    design_matrix = np.column_stack([np.ones(400), vectors])
    gradient = design_matrix.T @ (
        1 / (1 + np.exp(-design_matrix @ weights)) - labels
    ) + np.append(0, weights[1:])
    assert np.abs(gradient).max() < 1e-4
    assert weights[2:5].min() > 0.05


def test_deployed_model_uses_training_features_in_all_scoring_paths(
    spark, lake, sample_dir
):
    facts_df = read_input(spark, sample_dir, "warehouse_activity")
    problem = TrainingProblem(sample_dir, day_vector, 1154.5988)
    import_models(lake, create_input_df(spark, "risk_models", MODELS))
    assert roll_out_model(lake, facts_df)["model_version"] == "risk_v3"
    catalogue_df = lake.read(tables.MODEL_CATALOGUE)
    assert RiskModel.load(catalogue_df, "risk_v1") == RiskModel(**MODELS[0])

    expected = {}
    history = values(
        facts_df,
        "grid_id",
        "ts",
        "total_activity",
        "internet_share",
        "internet_activity",
    )
    for cell, rows in groupby(history, key=lambda row: row[0]):
        rows = list(rows)
        if vector := day_vector(*np.array([row[2:] for row in rows]).T):
            expected[cell, rows[-1][1] + timedelta(hours=1)] = 1 / (
                1 + np.exp(-problem.best @ [1, *vector])
            )
    forecasts = {
        row[:2]: row.risk_score for row in lake.read(tables.RISK_FORECASTS).collect()
    }
    assert forecasts == pytest.approx(expected, abs=1e-4)

    model = RiskModel.load(catalogue_df, "risk_v3")
    cell_scores = values(
        get_cell_states(facts_df, model).dropna(subset="risk_score"),
        "grid_id",
        "risk_score",
    )
    assert dict(cell_scores) == pytest.approx(
        {cell: score for (cell, _), score in forecasts.items()}
    )
    test_predictions = lake.read(tables.TEST_PREDICTIONS).collect()
    request_rows = [
        {
            "request_id": request_id,
            "grid_id": row.grid_id,
            "as_of": row.ts,
            "model_version": "risk_v3",
        }
        for request_id, row in enumerate(test_predictions)
    ]
    requests_df = create_input_df(spark, "risk_requests", request_rows)
    cells_df = facts_df.select("grid_id").distinct()
    for responses_df in (
        process_risk_requests(lake, requests_df, facts_df, cells_df, catalogue_df),
        review_incidents(requests_df, facts_df, model),
    ):
        scores = [
            score for _, score in values(responses_df, "request_id", "risk_score")
        ]
        assert scores == pytest.approx([row.probability for row in test_predictions])


def test_failed_rollout_publishes_neither_model_nor_forecasts(
    spark, lake, awkward_dir, monkeypatch
):
    monkeypatch.setattr("celltide.jobs.risk.next_hour_forecasts", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        roll_out_model(lake, read_input(spark, awkward_dir, "warehouse_activity"))
    assert lake.snapshot().folders == {}


def test_trained_model_is_added_to_catalogue_and_can_score(spark, lake, sample_dir):
    facts_df = read_input(spark, sample_dir, "warehouse_activity")
    import_models(lake, create_input_df(spark, "risk_models", MODELS))
    report = train_batch_model(lake, facts_df, "risk_v3")
    assert report["accuracy"] > 1 - report["base_rate"]
    assert report["recall_rate"] == report["true_pos"] / (
        report["true_pos"] + report["false_neg"]
    )

    catalogue_df = lake.read(tables.MODEL_CATALOGUE)
    saved_model = RiskModel.load(catalogue_df, "risk_v3")
    assert (
        saved_model.features,
        saved_model.target_threshold,
        catalogue_df.count(),
    ) == (SIX_HOUR_FEATURES, report["threshold"], 3)
    for version in ("risk_v3", "risk_v1"):
        assert (
            score_risk_history(lake, facts_df, catalogue_df, version)["scored_rows"] > 0
        )
        assert values(
            lake.read(tables.RISK_SCORES).select("model_version").distinct(), "*"
        ) == [(version,)]
    with pytest.raises(UnknownModelError, match="risk_v9"):
        score_risk_history(lake, facts_df, catalogue_df, "risk_v9")


@pytest.mark.parametrize(
    "rows",
    [[], hourly_series(1, range(1, 20)), hourly_series(1, [5] * 80)],
    ids=["no rows", "one date", "one label"],
)
def test_training_is_skipped_without_both_classes(spark, lake, rows):
    assert train_batch_model(lake, create_facts_df(spark, rows))["trained"] is False
    assert lake.snapshot().folders == {}


def test_unconverged_model_is_not_saved(spark, lake, awkward_dir, monkeypatch):
    monkeypatch.setattr(training, "_MOST_ITERATIONS", 2)
    with pytest.raises(DataQualityError, match="converge"):
        train_batch_model(lake, read_input(spark, awkward_dir, "warehouse_activity"))
    assert lake.snapshot().folders == {}


def test_responses_list_missing_features_and_explain_point_in_time_scores(spark, lake):
    requests = [
        {"request_id": 1, "grid_id": 1, "as_of": hour(49)},
        {"request_id": 2, "grid_id": 2, "avg_activity": 5.0, "peak_ratio": 1.0},
    ]
    scored_response, rejected_response = sorted(
        process_risk_requests(
            lake,
            create_input_df(spark, "risk_requests", requests),
            create_facts_df(spark, hourly_series(1, [100, 100, 250, 100, 10], step=24)),
            mapped_cells(
                create_input_df(spark, "grid_reference", default_grid_rows(1, 2))
            ),
            create_input_df(spark, "risk_models", MODELS),
        ).collect()
    )
    assert scored_response.explanation == (
        "Model risk_v1 gives activity_growth the most weight (0.400). "
        "The cell's activity at 2025-03-09 00:00:00 was HIGH (150.0% from its baseline)."
    )
    assert rejected_response.status == "MISSING_FEATURES"
    assert rejected_response.missing_features == [
        name for name in DAY_FEATURES if name not in requests[1]
    ]
