"""Cluster patients by risk score trajectory."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from wardflow.functions.values import sql_value
from wardflow.models.classifier import SEED
from wardflow.models.encoding import lay_out
from wardflow.plans.alerts.scores import select_valid_scores
from wardflow.runtime import materialize
from wardflow.schema import HOUR_COL, KEY_COLS, LABS, PATIENT_COL, SCORE_COL
from wardflow.sources.tables import read_table

# Aggregate expressions that summarize a patient's hourly scores as four features.
TRAJECTORY_FEATURES = {
    "earliest": f"min_by({SCORE_COL}, {HOUR_COL})",
    "average": f"avg({SCORE_COL})",
    "highest": f"max({SCORE_COL})",
    "latest": f"max_by({SCORE_COL}, {HOUR_COL})",
}

_MAX_STARTS = 5


def trajectory_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, seed: int = SEED
) -> DataFrame:
    """Return each patient's k-means cluster (numbered by ascending risk) and centroid distance."""
    trajectories = materialize(
        select_valid_scores(read_table(spark, data_dir, LABS))
        .groupBy(*KEY_COLS)
        .agg(avg(SCORE_COL).alias(SCORE_COL))
        .groupBy(PATIENT_COL)
        .agg(*(expr(sql).alias(name) for name, sql in TRAJECTORY_FEATURES.items()))
    )
    patient_count = trajectories.count()
    if not patient_count:
        return trajectories.selectExpr(PATIENT_COL, "0 AS cluster_no", "0D AS distance")
    assembler = VectorAssembler(
        inputCols=list(TRAJECTORY_FEATURES), outputCol="features"
    )
    features_df = lay_out(
        assembler.transform(trajectories), patient_count, [PATIENT_COL]
    )

    # K-means occasionally produces an empty cluster, so retry with a different seed.
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=clusters, initSteps=clusters, maxIter=100, seed=seed + attempt
        ).fit(features_df)
        predictions = model.transform(features_df)
        centroids = (
            predictions.groupBy("prediction").avg(*TRAJECTORY_FEATURES).collect()
        )
        if len(centroids) == len(model.clusterCenters()):
            break

    cases = []
    for rank, (cluster_id, *centroid) in enumerate(
        sorted(centroids, key=lambda row: sum(row[1:]))
    ):
        squared_dist = " + ".join(
            f"pow({x} - {sql_value(c)}, 2)"
            for x, c in zip(TRAJECTORY_FEATURES, centroid)
        )
        cases.append(
            f"WHEN {cluster_id} THEN ({rank} AS cluster_no, sqrt({squared_dist}) AS distance)"
        )
    clustered_df = predictions.withColumn(
        "place", expr(f"CASE prediction {' '.join(cases)} END")
    )
    return clustered_df.select(PATIENT_COL, "place.*")
