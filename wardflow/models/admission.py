"""Admission-time models using only age, gender, comorbidity and admission type."""

from __future__ import annotations

from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from wardflow.functions.values import sql_value
from wardflow.models.logistic import fit_logistic_grid
from wardflow.models.newton import LikelihoodEvaluation, maximize
from wardflow.models.study import unambiguous
from wardflow.operators.reshape import create_literal_df, union_by_name
from wardflow.plans.cohort.outcomes import with_follow_up
from wardflow.plans.features.splits import FOLDS, assign_folds, other_folds
from wardflow.runtime import run_concurrently, materialize
from wardflow.schema import (
    ADMISSION_FEATURES,
    CATEGORIES,
    EARLY_EVENT_COL,
    EVENT_COL,
    PATIENT_COL,
    PATIENTS,
    VALID_RANGES,
)
from wardflow.sources.tables import read_table

# Cox model covariates. Centering keeps the sums well scaled without changing the coefficients.
HAZARD_TERMS = {
    "age": "age - 54",
    "comorbidity_index": "comorbidity_index - 4",
    "male": "int(gender = 'M')",
    "elective": "int(admission_type = 'Elective')",
    "transfer": "int(admission_type = 'Transfer')",
}


def _is_valid(name: str) -> Column:
    if name in CATEGORIES:
        return col(name).isin(*CATEGORIES[name])
    return col(name).between(*VALID_RANGES[name])


def _partial_likelihood(
    cells: DataFrame, coefficients: np.ndarray
) -> LikelihoodEvaluation:
    """Evaluate the Cox log partial likelihood (Breslow ties) from aggregates per end hour."""
    terms = list(HAZARD_TERMS)
    predictor = " + ".join(
        f"{sql_value(b)} * {x}" for b, x in zip(coefficients.tolist(), terms)
    )

    def sum_each(exprs: list[str]) -> Column:
        return F.expr(f"array({', '.join(f'sum({expr})' for expr in exprs)})")

    hourly_sums = (
        cells.withColumn("risk", F.expr(f"stays * exp({predictor})"))
        .groupBy("end_hour")
        .agg(
            F.sum("events"),
            sum_each([f"events * {x}" for x in terms]),
            F.sum("risk"),
            sum_each([f"risk * {x}" for x in terms]),
            sum_each(
                [
                    f"risk * {min(x, y)} * {max(x, y)}"
                    for x, y in product(terms, repeat=2)
                ]
            ),
        )
        .collect()
    )
    # Sort by descending hour so that each cumulative sum covers that hour's risk set.
    _, events, event_terms, *moments = map(
        np.array, zip(*sorted(hourly_sums, reverse=True))
    )
    total_risk, first_moment, second_moment = (
        np.cumsum(moment, axis=0) for moment in moments
    )
    with np.errstate(all="ignore"):
        means = first_moment / total_risk[:, None]
        cross_products = (events / total_risk) @ second_moment
        return LikelihoodEvaluation(
            event_terms.sum(axis=0) @ coefficients - events @ np.log(total_risk),
            event_terms.sum(axis=0) - events @ means,
            cross_products.reshape(len(terms), -1) - (means.T * events) @ means,
        )


def admission_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Cox model for time to deterioration and return the admission features' hazard ratios.

    Stays are pre-aggregated by covariates and end hour, so each iteration scans fewer than
    300,000 rows regardless of cohort size.
    """
    stays = with_follow_up(read_table(spark, data_dir, PATIENTS))
    for name in ADMISSION_FEATURES:
        stays = stays.filter(_is_valid(name))
    terms = (F.expr(sql).alias(name) for name, sql in HAZARD_TERMS.items())
    cells = materialize(
        stays.groupBy("end_hour", *terms).agg(
            count("*").alias("stays"), count_if("is_event").alias("events")
        )
    )
    stay_count, event_count = cells.agg(F.sum("stays"), F.sum("events")).first()

    coefficients = [None] * len(HAZARD_TERMS)
    if event_count:
        initial_params = np.zeros(len(HAZARD_TERMS))
        coefficients, _ = maximize(partial(_partial_likelihood, cells), initial_params)
    coef_df = create_literal_df(
        spark, zip(HAZARD_TERMS, coefficients), "term string, coefficient double"
    )
    return coef_df.selectExpr(
        "*",
        "exp(coefficient) AS hazard_ratio",
        f"{stay_count or 0}L AS stays",
        f"{event_count or 0}L AS event_stays",
    )


def admission_outcome_models(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, penalty: float = 0.01
) -> DataFrame:
    """Return each patient's out-of-fold probabilities of any event and of an early event.

    The early probability is P(event) * P(early | event), so it never exceeds the probability of
    any event.
    """
    patients = read_table(spark, data_dir, PATIENTS)
    study = materialize(
        unambiguous(patients, [PATIENT_COL])
        .filter(f"{EVENT_COL} IN (0, 1) AND {EARLY_EVENT_COL} IN (0, 1)")
        .join(assign_folds(patients, folds).select(PATIENT_COL, "fold"), PATIENT_COL)
    )
    train_folds = other_folds(folds)
    train_dfs_by_label = {
        EVENT_COL: study,
        EARLY_EVENT_COL: study.filter(col(EVENT_COL) == 1),
    }
    fit_jobs = (
        partial(
            fit_logistic_grid,
            df,
            ADMISSION_FEATURES,
            label,
            col("fold"),
            train_folds,
            [penalty],
        )
        for label, df in train_dfs_by_label.items()
    )
    event_models, early_models = run_concurrently(spark, fit_jobs)

    def score_fold(fold: int) -> DataFrame:
        (event_model,), (early_model,) = event_models[fold], early_models[fold]
        holdout_df = event_model.score(
            study.filter(col("fold") == fold), "event_probability"
        )
        return early_model.score(holdout_df, "early_share")

    return union_by_name(map(score_fold, range(folds))).selectExpr(
        PATIENT_COL,
        "fold",
        EVENT_COL,
        EARLY_EVENT_COL,
        "event_probability",
        "event_probability * early_share AS early_probability",
    )
