"""Cluster instances with similar peak load so they can be right-sized together."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop, when

from fleetmeter.operators.lookup import Lookup
from fleetmeter.plans.peaks import PEAK_COLUMNS
from fleetmeter.workspace import MaterializedResult, run_concurrently, materialize

NUM_PROFILES = 4

# K-means only finds a local optimum, so fit with several seeds and keep the lowest-cost model.
NUM_RESTARTS = 4


def cluster_instances(peaks: DataFrame, num_clusters: int = NUM_PROFILES) -> DataFrame:
    """Assign each instance with positive peak CPU a `cluster_id` and its `distance` from the centroid.

    Clusters are numbered in ascending order of mean peak CPU. The metrics span orders of magnitude,
    so they are log-transformed and standardised before clustering.
    """
    log_peaks = _log_transform(peaks.filter("max_cpu_pct > 0"))
    features = _standardise_features(log_peaks)
    if any(log_peaks.measures[f"spread_{metric}"] for metric in PEAK_COLUMNS):
        predictions = _fit_best_model(features, num_clusters).transform(features)
    else:
        predictions = features.withColumn("prediction", lit(0))

    centroid_sql = ", ".join(f"avg({metric}) AS {metric}" for metric in PEAK_COLUMNS)
    centroids = predictions.groupBy("prediction").agg(
        expr(f"struct({centroid_sql}) AS centre"), expr("avg(cpu) AS mean_cpu")
    )
    # There is only one row per cluster, so the collected list is small.
    sorted_centroids = centroids.agg(
        expr(
            "sort_array(collect_list(struct(mean_cpu, prediction, centre))) AS clusters"
        )
    )
    clusters = sorted_centroids.selectExpr(
        "posexplode(clusters) AS (cluster_id, cluster)"
    ).select("cluster_id", "cluster.*")

    squared_distance_sql = " + ".join(
        f"pow({metric} - centre.{metric}, 2)" for metric in PEAK_COLUMNS
    )
    return (
        Lookup.measure(clusters)
        .attach(predictions.drop("features"), ["prediction"])
        .selectExpr(
            "uuid",
            "cpu AS max_cpu_pct",
            "cluster_id",
            f"sqrt({squared_distance_sql}) AS distance",
        )
    )


def _log_transform(peaks: DataFrame) -> MaterializedResult:
    log_exprs = (
        f"log1p(greatest(double({metric}), 0)) AS {metric}" for metric in PEAK_COLUMNS
    )
    stats = {}
    for metric in PEAK_COLUMNS:
        stats[f"mean_{metric}"] = avg(metric)
        stats[f"spread_{metric}"] = when(
            F.min(metric) < F.max(metric), stddev_pop(metric)
        )
    return materialize(
        peaks.selectExpr("uuid", "max_cpu_pct AS cpu", *log_exprs), **stats
    )


def _standardise_features(log_peaks: MaterializedResult) -> DataFrame:
    scaled_columns = {}
    for metric in PEAK_COLUMNS:
        mean = log_peaks.measures[f"mean_{metric}"]
        stddev = log_peaks.measures[f"spread_{metric}"]
        scaled_columns[metric] = (col(metric) - mean) / stddev if stddev else lit(0.0)
    return log_peaks.frame.withColumns(scaled_columns).withColumn(
        "features", array_to_vector(array(*PEAK_COLUMNS))
    )


def _fit_best_model(features: DataFrame, num_clusters: int) -> KMeansModel:
    estimators = (
        KMeans(k=num_clusters, seed=seed, initSteps=3, maxIter=30, tol=0.01)
        for seed in range(NUM_RESTARTS)
    )
    fit_tasks = (partial(estimator.fit, features) for estimator in estimators)
    return min(
        run_concurrently(features.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
