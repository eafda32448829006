"""Score streaming vitals with a model trained on the stored cohort."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.models.classifier import RiskModel
from wardflow.models.logistic import PROBABILITY
from wardflow.models.risk import fit_vitals_model
from wardflow.runtime import resolve_output_dir
from wardflow.schema import KEY_COLS
from wardflow.streaming.feed import is_kind, run_on_stored_feed
from wardflow.streaming.runner import DEFAULT_BATCHES, append_to_table, has_started

ALERT_PROBABILITY = 0.2


def score_vitals(
    feed: DataFrame,
    out_dir: str,
    model: RiskModel,
    threshold: float = ALERT_PROBABILITY,
) -> DataFrame:
    """Deduplicate vitals messages and append a probability and alert flag for each to ``scores``."""
    readings = (
        feed.filter(is_kind("vitals") & col("vital_values").isNotNull())
        .select("message_id", *KEY_COLS, "vital_values.*")
        .dropDuplicates(["message_id"])
    )
    scores = model.score(readings).select(
        "message_id",
        *KEY_COLS,
        PROBABILITY,
        (col(PROBABILITY) >= threshold).alias("alert"),
    )
    return append_to_table(scores, out_dir, "scores")


def stream_score_vitals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Train and save a vitals-only model, then use it to score each streaming vitals message.

    Once scoring has started, later runs load the saved model so that all scores stay comparable.
    """
    out_dir = resolve_output_dir(spark, out_dir, "live-scores")
    if not has_started(spark, out_dir):
        fit_vitals_model(spark, data_dir).save(spark, f"{out_dir}/model")
    job = partial(score_vitals, model=RiskModel.load(f"{out_dir}/model"))
    return run_on_stored_feed(job, spark, data_dir, out_dir, batches)
