"""Validate sketches against exact results, and models against brute-force search or holdout data."""

import itertools
import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fleetmeter.plans import failure_model, metrics, trends
from fleetmeter.plans.peaks import PEAK_COLUMNS
from fleetmeter.plans.workload_profiles import cluster_instances
from fleetmeter.queries import SNAPSHOT_TIME, billing, capacity, monitoring
from fleetmeter.queries.registry import duckdb_sql
from tests.awkward_data import write_edge_case_data
from tests.support import assert_same_rows, data_dir, connect_duckdb, frame, rows, utc

PEAKS_SCHEMA = (
    f"uuid string, {', '.join(f'{column} double' for column in PEAK_COLUMNS)}"
)
ATTEMPTS_SCHEMA = "event_id int, event_time timestamp, region string, availability_zone string, instance_type string, failed boolean"
TRAINING_CUTOFF = utc("2026-02-10T10:00")


@pytest.fixture(scope="module", params=["sf0.01", "awkward"])
def folder(request, spark, tmp_path_factory) -> str:
    if request.param == "awkward":
        return write_edge_case_data(tmp_path_factory.mktemp("awkward"), seed=4)
    return data_dir(request.param)


def run_reference_sql(folder: str, name: str):
    return connect_duckdb(folder).sql(duckdb_sql(name)).to_arrow_table()


def standardize(peaks: np.ndarray) -> np.ndarray:
    log_peaks = np.log1p(np.maximum(peaks, 0))
    has_variance = np.ptp(log_peaks, axis=0) > 0
    return (log_peaks - log_peaks.mean(axis=0))[:, has_variance] / log_peaks.std(
        axis=0
    )[has_variance]


def squared_error(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def assign_to_nearest_centroid(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)


def assert_percentiles(
    estimates: list[tuple], values_by_type: dict[str, list[float]]
) -> None:
    assert {row[0] for row in estimates} == values_by_type.keys()
    for instance_type, count, max_value, *percentiles in estimates:
        values = sorted(values_by_type[instance_type])
        assert (count, max_value) == (len(values), values[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            low_rank = bisect_left(values, value)
            high_rank = bisect_right(values, value)
            assert (
                low_rank < high_rank
                and low_rank / count <= quantile + 0.01
                and high_rank / count >= quantile - 0.01
            )


def test_small_instance_counts_are_exact(spark, folder):
    assert_same_rows(
        billing.instance_counts_approx(spark, folder),
        run_reference_sql(folder, "exact_instance_counts"),
    )


def test_large_instance_counts_are_within_tolerance_and_ignore_duplicates(spark):
    line_items_df = spark.range(240_000).selectExpr(
        "'i-' || id % 150000 AS resource_id",
        "'2025' AS year",
        "string(id DIV 80000 + 3) AS month",
        "inline(array(struct('Usage', 'AmazonEC2', 'BoxUsage', '2', 'east-1a', 'm7a.large')))"
        " AS (line_item_type, product_code, usage_type, product_vcpu, zone, instance_type)",
    )
    counts, counts_with_duplicates = (
        dict(
            rows(
                trends.approximate_instance_counts(df, SNAPSHOT_TIME),
                "period",
                "instances",
            )
        )
        for df in (line_items_df, line_items_df.union(line_items_df).repartition(5))
    )
    expected = dict.fromkeys(["2025-03", "2025-04", "2025-05", "2025-Q1"], 80_000)
    assert (
        counts
        == counts_with_duplicates
        == pytest.approx(expected | {"2025-Q2": 150_000, "all": 150_000}, rel=0.03)
    )


def test_cpu_percentiles_are_within_rank_tolerance(spark, folder):
    samples = connect_duckdb(folder).sql(f"""
        SELECT instance_type, list(cpu) FROM ({duckdb_sql("cpu_samples")}) JOIN ec2_instances USING (instance_id)
        WHERE ts BETWEEN '2026-02-05 12:00' AND '2026-02-10 12:00' GROUP BY ALL""")
    assert_percentiles(
        rows(monitoring.cpu_percentiles_approx(spark, folder)), dict(samples.fetchall())
    )


def test_percentiles_stay_accurate_when_sketches_are_compressed_and_merged(spark):
    sample = ("i-1", "InstanceId", "AWS/EC2", "CPUUtilization", SNAPSHOT_TIME)
    values = expr("explode(transform(sequence(1, 200000), n -> sqrt(n)))")
    points_df = frame(spark, "metric_points", [sample]).withColumn(
        "metric_value", values
    )
    instances_df = frame(spark, "ec2_instances", [("i-1", "account", "m7a.large")])
    estimates = rows(
        metrics.compute_cpu_percentiles(
            points_df.repartitionByRange(40, "metric_value"),
            instances_df,
            SNAPSHOT_TIME,
        )
    )
    assert_percentiles(
        estimates, {"m7a.large": [math.sqrt(n) for n in range(1, 200_001)]}
    )


def test_clusters_are_compact_and_ordered_by_cpu(spark, folder):
    peaks = [
        row
        for row in rows(
            run_reference_sql(folder, "instance_peak_export"), "uuid", *PEAK_COLUMNS
        )
        if row[1] > 0
    ]
    assignments = rows(monitoring.utilization_clusters(spark, folder))
    assert [row[:2] for row in assignments] == [row[:2] for row in peaks]

    points = standardize(np.array([row[1:] for row in peaks]))
    _, cpu, labels, distances = map(np.array, zip(*assignments))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1), abs=1e-9
    )
    assert np.all(np.diff([cpu[labels == label].mean() for label in range(4)]) >= 0)
    assert (assign_to_nearest_centroid(points, labels) == labels).mean() >= 0.95

    rng, errors = np.random.default_rng(0), []
    for _ in range(100):
        trial_labels = rng.integers(4, size=len(points))
        for _ in range(20):
            trial_labels = assign_to_nearest_centroid(points, trial_labels)
        errors.append(squared_error(points, trial_labels))
    assert squared_error(points, labels) <= 1.5 * min(errors)


def test_clustering_error_is_near_brute_force_optimum(spark):
    peaks = np.random.default_rng(1).lognormal(2, 2, (8, 5)) * [1, 1, -1, 1, 0]
    clustered_df = cluster_instances(
        frame(spark, PEAKS_SCHEMA, [(str(i), *row) for i, row in enumerate(peaks)])
    )
    points = standardize(peaks)
    min_error = min(
        squared_error(points, np.array((0, *labels)))
        for labels in itertools.product(range(4), repeat=7)
    )
    assert (
        sum(distance**2 for (distance,) in rows(clustered_df, "distance"))
        <= 1.5 * min_error
    )


@pytest.mark.parametrize(
    "loads", [[], [0.0], [5.0], [5.0] * 9 + [50.0], [5.0] * 500 + [6.0, 7.0, 99.0]]
)
def test_low_cardinality_input_gets_one_cluster_per_distinct_point(spark, loads):
    peaks_df = frame(
        spark,
        PEAKS_SCHEMA,
        [(str(i), load, 0.1, 0.1, 0.1, 0.1) for i, load in enumerate(loads)],
    )
    clusters = sorted(
        set(rows(cluster_instances(peaks_df), "cluster_id", "max_cpu_pct"))
    )
    assert clusters == list(enumerate(sorted(set(loads) - {0.0})))


def test_failure_model_scores_every_holdout_attempt(spark, folder):
    attempts = rows(
        run_reference_sql(folder, "launch_attempts"),
        "event_id",
        "instance_type",
        "failed",
        "event_time",
    )
    predictions = rows(capacity.capacity_failure_model(spark, folder))
    assert [row[:3] for row in predictions] == [
        row[:3] for row in attempts if row[3] >= TRAINING_CUTOFF
    ]
    assert all(0 < row[3] < 1 for row in predictions)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_failure_model_beats_base_rate_on_holdout_data(spark, scale):
    attempts = rows(
        run_reference_sql(data_dir(scale), "launch_attempts"), "failed", "event_time"
    )
    base_rate = np.mean(
        [failed for failed, event_time in attempts if event_time < TRAINING_CUTOFF]
    )
    failed, risk = map(
        np.array,
        zip(
            *rows(
                capacity.capacity_failure_model(spark, data_dir(scale)),
                "failed",
                "risk",
            )
        ),
    )

    def log_loss(predicted) -> float:
        return -np.log(np.where(failed, predicted, 1 - predicted)).mean()

    assert log_loss(risk) < 0.95 * log_loss(base_rate)


@pytest.mark.parametrize(
    "outcomes", [[], [False] * 3, [True] * 3, [True, False, False]]
)
def test_failure_model_handles_small_training_sets_without_label_leakage(
    spark, outcomes
):
    train_rows = [
        (i, utc("2026-02-09"), "east", None, f"m{i}a.large", failed)
        for i, failed in enumerate(outcomes)
    ]
    holdout_rows = [
        (8 + failed, TRAINING_CUTOFF, "west", None, "", failed)
        for failed in (False, True)
    ]
    (low,), (high,) = rows(
        failure_model.score_attempts(
            frame(spark, ATTEMPTS_SCHEMA, train_rows + holdout_rows), TRAINING_CUTOFF
        ),
        "risk",
    )
    assert 0 < low == high < 1
