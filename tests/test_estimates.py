"""Test exact fits and bounded-error estimates against NumPy results or known values."""

import numpy as np
import pytest
from tests.support.compare import collect_rows, run_sql
from tests.support.tables import labs_row, patient, write_tables
from wardflow.models.clustering import trajectory_clusters
from wardflow.models.newton import LikelihoodEvaluation, maximize
from wardflow.models.recalibration import logistic_recalibration
from wardflow.plans.alerts.thresholds import approx_alerted_patients
from wardflow.schema import HOUR_COL, LABS, PATIENT_COL, PATIENTS, SCORE_COL
from wardflow.sqltext import load_statement


def table(data_dir, name):
    return run_sql(data_dir, load_statement(name)).to_pandas()


def load_valid_scores(data_dir):
    valid_filter = f"{SCORE_COL} BETWEEN 0 AND 1 AND {PATIENT_COL} IS NOT NULL AND {HOUR_COL} IS NOT NULL"
    return run_sql(
        data_dir, f"FROM ({load_statement('labs_without_nan')}) WHERE {valid_filter}"
    ).to_pandas()


def test_batched_newton_matches_individual_solves():
    def evaluate(x):
        """Evaluate -log(2 cosh(x)), where a full Newton step overshoots when far from the optimum."""
        value = -(np.logaddexp(x, -x)).sum(axis=-1)
        return LikelihoodEvaluation(
            value, -np.tanh(x), (1 - np.tanh(x) ** 2)[..., None]
        )

    initial_points = np.array([[0.05], [3.0], [-1.0]])
    batched_solutions, _ = maximize(evaluate, initial_points, tolerance=0.1)
    assert batched_solutions.tolist() == [
        maximize(evaluate, x, tolerance=0.1)[0].tolist() for x in initial_points
    ]
    assert np.abs(batched_solutions).max() < 0.01


def test_logistic_recalibration_has_no_fit_under_quasi_complete_separation(
    spark, tmp_path
):
    labs = [
        labs_row(1, hour, **{SCORE_COL: score})
        for hour, score in enumerate([0.9, 0.5, 0.5, 0.1, 1.0])
    ]
    data_dir = write_tables(
        tmp_path, {PATIENTS: [patient(1, event_hour=2)], LABS: labs}
    )
    expected_loss = pytest.approx(-np.log([0.9, 0.5]).mean())
    assert collect_rows(logistic_recalibration(spark, data_dir)) == [
        (4, 2, None, None, expected_loss, None)
    ]


@pytest.mark.parametrize("levels", [[0.2], [0.1, 0.9], [0.1, 0.1001, 0.1002, 0.9]])
def test_few_distinct_trajectories_get_separate_clusters(spark, tmp_path, levels):
    scores = levels + [levels[0]] * 200
    labs = [
        labs_row(patient_id, 0, **{SCORE_COL: score})
        for patient_id, score in enumerate(scores)
    ]
    assignments = sorted(
        collect_rows(trajectory_clusters(spark, write_tables(tmp_path, {LABS: labs})))
    )
    assert [row[1] for row in assignments] == [levels.index(score) for score in scores]


def test_approx_alerted_patients_is_accurate_and_ignores_duplicates(spark, tmp_path):
    labs = [labs_row(i * 7, i % 3, **{SCORE_COL: 0.4}) for i in range(60_000)]
    baseline_df, with_duplicates_df = (
        approx_alerted_patients(
            spark, write_tables(tmp_path / name, {LABS: rows}), [30]
        )
        for name, rows in {"once": labs, "twice": labs[::-1] + labs[::2]}.items()
    )
    estimates = sorted(collect_rows(baseline_df.drop("alert_rows")))
    assert estimates == sorted(collect_rows(with_duplicates_df.drop("alert_rows")))
    assert [row[2] for row in estimates[:3]] == pytest.approx(
        [20_000, 40_000, 60_000], rel=0.03
    )
