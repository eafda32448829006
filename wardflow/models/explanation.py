"""Global feature importance and per-prediction feature attributions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wardflow.functions.values import sql_value
from wardflow.models.classifier import random_forest
from wardflow.models.encoding import TrainingSet, training_set
from wardflow.models.logistic import fit_logistic
from wardflow.models.study import load_study
from wardflow.operators.reshape import create_literal_df
from wardflow.runtime import run_concurrently
from wardflow.schema import CATEGORIES, FEATURES, KEY_COLS, LABEL_COL

_IMPORTANCE_SCHEMA = (
    "model_name string, feature string, importance double, importance_rank int"
)


def _term_deviations(training: TrainingSet) -> dict[str, float]:
    model = fit_logistic(training)
    return {name: model.term_deviation(name) for name in FEATURES}


def _impurity_reductions(training: TrainingSet) -> dict[str, float]:
    reductions = dict.fromkeys(FEATURES, 0.0)
    if training.examples is not None:
        importances = (
            training.fit(random_forest()).featureImportances.toArray().tolist()
        )
        for encoded_input, importance in zip(training.encoding.inputs, importances):
            reductions[encoded_input.feature] += importance
    return reductions


def _rank_features(
    model_name: str, importances: Mapping[str, float]
) -> Iterator[tuple]:
    total = sum(importances.values()) or 1.0
    normalized = {
        feature: importance / total for feature, importance in importances.items()
    }
    for rank, feature in enumerate(
        sorted(normalized, key=lambda name: (-normalized[name], name)), start=1
    ):
        yield model_name, feature, normalized[feature], rank


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by normalized importance in a logistic regression and a random forest.

    Logistic importance is the standard deviation of the feature's log-odds term. Random forest
    importance is its impurity reduction. A categorical feature's indicator columns are combined.
    """
    study = load_study(spark, data_dir)
    for name, allowed in CATEGORIES.items():
        study = study.filter(col(name).isin(*allowed))
    training = training_set(study, FEATURES, LABEL_COL, KEY_COLS)
    jobs = {
        "logistic": partial(_term_deviations, training),
        "random_forest": partial(_impurity_reductions, training),
    }
    importances = run_concurrently(spark, jobs.values())
    ranked = [
        row
        for name, scores in zip(jobs, importances)
        for row in _rank_features(name, scores)
    ]
    return create_literal_df(spark, ranked, _IMPORTANCE_SCHEMA)


def prediction_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each hour's logistic log-odds into a base value and per-feature contributions.

    For a linear model, these are exact Shapley values with the cohort as the background dataset.
    ``contributions`` follows the order of the features in the model-ready view.
    """
    study = load_study(spark, data_dir)
    model = fit_logistic(training_set(study, FEATURES, LABEL_COL))
    base_value = sql_value(model.intercept)
    terms = {f"{name}_term": expr(model.term_sql(name)) for name in FEATURES}
    return study.withColumns(terms).selectExpr(
        *KEY_COLS,
        LABEL_COL,
        f"{base_value} + {' + '.join(terms)} AS log_odds",
        f"{base_value} AS base_value",
        f"array({', '.join(terms)}) AS contributions",
    )
