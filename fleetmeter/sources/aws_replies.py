"""Readers for instances, metrics and audit events, from landed tables or saved AWS CLI responses.

A source ending in `.json`, such as `replies/*.json`, is read as saved responses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    forall,
    from_json,
    get_json_object,
    inline,
    isnotnull,
    isnull,
    lit,
    replace,
    rint,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    xxhash64,
)

from fleetmeter.filesystem import FileSystem
from fleetmeter.functions.periods import iso_time
from fleetmeter.functions.text import regexp_extract_or_null, number
from fleetmeter.operators.parsing import evaluate_once, with_json_object
from fleetmeter.sinks.metric_store import (
    DIMENSIONS_TYPE,
    MetricStore,
    to_metric_points,
    deduplicate_datapoints,
)
from fleetmeter.sources.documents import read_saved_documents
from fleetmeter.sources.saved_files import (
    ParseResult,
    materialize_parsed,
    percent_decode,
    read_texts,
    unreadable,
)
from fleetmeter.sources.tables import read_table

_INSTANCE_LISTING_SCHEMA = """
    Reservations array<struct<
        OwnerId: string,
        Instances: array<struct<
            InstanceId: string, InstanceType: string, Placement: struct<AvailabilityZone: string>,
            State: struct<Name: string>, StateTransitionReason: string, LaunchTime: timestamp,
            CpuOptions: struct<CoreCount: int, ThreadsPerCore: int>,
            Tags: array<struct<Key: string, Value: string>>>>>>"""
_METRIC_STATISTICS_SCHEMA = """
    Label string, Datapoints array<map<string, string>>,
    Namespace string, Dimensions array<struct<Name: string, Value: string>>"""
_EVENTS_SCHEMA = """
    Events array<struct<EventId: string, EventName: string, EventTime: string, CloudTrailEvent: string>>,
    events array<struct<eventId: string, timestamp: string, message: string>>"""

# Default CloudWatch namespace and dimension, inferred from the metric name.
_DEFAULT_NAMESPACE_SQL = """
    CASE WHEN startswith(Label, 'mem_') THEN 'CWAgent' WHEN startswith(Label, 'Group') THEN 'AWS/AutoScaling'
         ELSE 'AWS/EC2' END"""
_DEFAULT_DIMENSION_SQL = (
    "if(startswith(Label, 'Group'), 'AutoScalingGroupName', 'InstanceId')"
)
# Spark's directory name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_instances(spark: SparkSession, source: str) -> DataFrame:
    """Read the `ec2_instances` table, or the latest record per instance from `ec2 describe-instances` responses."""
    if not source.endswith(".json"):
        return read_table(spark, source, "ec2_instances")
    pages = read_saved_documents(spark, source, "ec2_page").all_rows()
    page = from_json(
        "body", _INSTANCE_LISTING_SCHEMA, {"timeZone": "UTC", "mode": "FAILFAST"}
    )
    reservations = pages.select(inline(page["Reservations"]), "saved_at")
    instances = reservations.selectExpr(
        "OwnerId", "inline(Instances)", "saved_at"
    ).selectExpr(
        "InstanceId AS instance_id",
        "OwnerId AS account_id",
        "InstanceType AS instance_type",
        "Placement.AvailabilityZone AS availability_zone",
        "State.Name AS state",
        "StateTransitionReason AS state_reason",
        "LaunchTime AS launch_time",
        "CAST(CpuOptions AS struct<core_count: int, threads_per_core: int>) AS cpu_options",
        "CAST(Tags AS array<struct<key: string, value: string>>) AS tags",
        "row_number() OVER (PARTITION BY InstanceId ORDER BY saved_at DESC) AS age",
    )
    return instances.filter("age = 1").drop("age")


def read_metric_points(
    spark: SparkSession,
    source: str,
    statistic: str,
    namespace: str | None = None,
    dimension: str | None = None,
) -> DataFrame:
    """Read one `statistic` as `metric_points` rows, from the landed table, saved responses or a metric store."""
    if source.endswith(".json"):
        parsed = read_datapoints(
            spark, source, [statistic], namespace, [dimension] if dimension else []
        )
        points = to_metric_points(deduplicate_datapoints(parsed.all_rows()))
    elif FileSystem(spark).matches(f"{source}/versions/*.json"):
        points = MetricStore(spark, source).points()
    else:
        points = read_table(spark, source, "metric_points", "statistic string")
    return points.filter(isnull("statistic") | (col("statistic") == statistic)).drop(
        "statistic"
    )


def read_datapoints(
    spark: SparkSession,
    source: str,
    statistics: Sequence[str],
    namespace: str | None,
    dimensions: Sequence[str],
) -> ParseResult:
    """Parse `cloudwatch get-metric-statistics` responses into one row per datapoint and available `statistic`.

    Responses do not identify their resource. The namespace and dimensions come from the request's `Namespace` and
    `Dimensions` if saved with the response, falling back to the arguments and then to defaults for the metric name.
    Each entry in `dimensions` is `Name=Value`, or a bare name whose value is the file's parent directory name.
    Output dimensions are deduplicated and sorted.
    """
    responses = with_json_object(
        read_texts(spark, source), "reply", col("body"), _METRIC_STATISTICS_SCHEMA
    )
    responses = responses.select("*", "reply.*")
    timestamps_valid = forall(
        "Datapoints", lambda point: iso_time(point["Timestamp"]).isNotNull()
    )
    dimensions_valid = expr(
        "forall(Dimensions, one -> one.Name || one.Value IS NOT NULL) IS NOT FALSE"
    )
    is_valid = coalesce(
        isnotnull("Label") & timestamps_valid & dimensions_valid, lit(False)
    )
    responses = materialize_parsed(responses, "reply.*", is_valid.alias("readable"))
    resolved_dimensions = coalesce(
        col("Dimensions").cast(DIMENSIONS_TYPE), _requested_dimensions(dimensions)
    )
    points = responses.filter("readable").select(
        coalesce("Namespace", lit(namespace), expr(_DEFAULT_NAMESPACE_SQL)).alias(
            "namespace"
        ),
        col("Label").alias("metric_name"),
        sort_array(array_distinct(resolved_dimensions)).alias("dimensions"),
        col("saved_at").alias("received_at"),
        explode("Datapoints").alias("point"),
    )
    values = points.withColumn(
        "statistic", explode(lit(sorted(set(statistics))))
    ).withColumns(
        {
            "ts": iso_time(expr("point['Timestamp']")),
            "metric_value": expr("try_cast(point[statistic] AS double)"),
        }
    )
    return ParseResult(
        values.filter("metric_value IS NOT NULL").drop("point"),
        unreadable(responses.filter("NOT readable")),
    )


def read_api_logs(spark: SparkSession, source: str) -> DataFrame:
    """Read the `api_logs` table, or saved responses with the same columns but the provider's event IDs."""
    if not source.endswith(".json"):
        return read_table(spark, source, "api_logs")
    events = read_events(spark, source).all_rows()
    return events.withColumn("event_id", col("source_id")).drop("source_id", "source")


def read_events(
    spark: SparkSession, source: str, region: str | None = None
) -> ParseResult:
    """Parse `cloudtrail lookup-events` and `logs filter-log-events` responses into `api_logs` rows.

    `source_id` is the provider's event ID, `event_id` is its hash, and `source` is `audit` or `log`. `region` defaults
    to the value of a `region=<name>` directory, then to the event's own region. A response is reported as unreadable
    if it has no event list, or if any event lacks an ID or timestamp; its valid events are still returned.
    """
    responses = with_json_object(
        read_texts(spark, source), "reply", col("body"), _EVENTS_SCHEMA
    )
    # Spark resolves names case-insensitively, so rename `Events` and `events` by position to disambiguate them.
    event_lists = col("reply").cast(
        "struct<audit: array<struct<id: string, name: string, time: string, message: string>>,"
        "log: array<struct<id: string, time: string, message: string>>>"
    )
    audit = transform(
        event_lists["audit"],
        lambda event: _normalize_event(
            event, "audit", event["name"], micros_per_unit=10**6
        ),
    )
    log = transform(
        event_lists["log"],
        lambda event: _normalize_event(event, "log", lit(None), micros_per_unit=10**3),
    )
    is_complete = expr(
        "forall(listed, one -> one.source_id IS NOT NULL AND one.event_time IS NOT NULL) IS TRUE"
    )
    parsed = materialize_parsed(
        evaluate_once(responses, listed=coalesce(audit, log)),
        "listed",
        is_complete.alias("complete"),
    )
    path_region = percent_decode(
        percent_decode(regexp_extract_or_null(col("saved_as"), ".*/region=([^/]+)/"))
    )
    inferred_region = coalesce(
        replace(path_region, lit(_HIVE_DEFAULT_PARTITION)),
        get_json_object("message", "$.awsRegion"),
    )
    events = (
        parsed.select("saved_as", "saved_at", inline("listed"))
        .dropna(subset=["source_id", "event_time"])
        .select(
            xxhash64("source_id").alias("event_id"),
            "event_time",
            coalesce(lit(region), inferred_region, lit("unknown")).alias("region"),
            "event_name",
            "message",
            col("saved_at").alias("received_at"),
            "source_id",
            "source",
        )
    )
    return ParseResult(events, unreadable(parsed.filter("NOT complete")))


def _normalize_event(
    event: Column, source: str, event_name: Column, micros_per_unit: int
) -> Column:
    """Convert an audit or log event to a common struct, accepting ISO 8601 or epoch timestamps."""
    epoch_timestamp = timestamp_micros(
        rint(number(event["time"]) * micros_per_unit).try_cast("long")
    )
    return struct(
        event["id"].alias("source_id"),
        lit(source).alias("source"),
        coalesce(iso_time(event["time"]), epoch_timestamp).alias("event_time"),
        event_name.cast("string").alias("event_name"),
        event["message"].alias("message"),
    )


def _requested_dimensions(dimensions: Sequence[str]) -> Column:
    parent_dir = percent_decode(expr("split_part(saved_as, '/', -2)"))
    parsed = [dimension.partition("=") for dimension in dimensions]
    pairs = [
        struct(lit(name), lit(value) if has_value else parent_dir)
        for name, has_value, value in parsed
    ]
    defaults = [struct(expr(_DEFAULT_DIMENSION_SQL), parent_dir)]
    return array(
        *(
            pair.cast("struct<name: string, value: string>")
            for pair in pairs or defaults
        )
    )
