"""Read JSON documents from inventory services as `(doc_id, body)` rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    when,
)

from fleetmeter.operators.parsing import with_json_object
from fleetmeter.sources.json_lists import read_json_lists
from fleetmeter.sources.saved_files import PREVIEW_LENGTH, ParseResult, read_texts
from fleetmeter.sources.tables import is_landed_table, read_table

# Schema for each document kind, limited to the fields that the jobs use.
DOCUMENT_SCHEMAS = {
    "gcp_asset": """
        resource struct<data: struct<
            name: string, zone: string, machineType: string, status: string,
            scheduling: struct<provisioningModel: string, preemptible: boolean>>>""",
    "azure_resource": """
        type string, location string,
        properties struct<
            hardwareProfile: struct<vmSize: string>, priority: string,
            extended: struct<instanceView: struct<powerState: struct<code: string>>>>""",
    "aws_config": """
        resourceType string, availabilityZone string,
        configuration struct<instanceType: string, state: struct<name: string>>""",
    "capacity_reservation": """
        State string, InstanceType string, AvailabilityZone string, TotalInstanceCount string,
        StartDate string, EndDate string""",
    "health_event": "arn string, eventTypeCode string, statusCode string, region string, startTime string",
    "ec2_page": "Reservations variant",
}

# The field that contains the document array in each service's response.
_LIST_FIELDS = {
    "gcp_asset": "assets",
    "azure_resource": "data",
    "aws_config": "Results",
    "capacity_reservation": "CapacityReservations",
    "health_event": "events",
    "ec2_page": "Reservations",
}


def read_documents(spark: SparkSession, source: str, kind: str) -> DataFrame:
    """Read documents of one kind from the landed table or JSON files as `(doc_id, kind, body)`."""
    if is_landed_table(source):
        return read_table(spark, source, "resource_docs").filter(col("kind") == kind)
    return read_saved_documents(spark, source, kind).all_rows().drop("saved_at")


def read_saved_documents(spark: SparkSession, source: str, kind: str) -> ParseResult:
    """Read documents of one kind from JSON files, with their `saved_at` time. `doc_id` is unique across kinds.

    A `.jsonl` file has one document per line. Any other file is a saved response of any size: an array of documents,
    an object wrapping that array, or a single document. Large instance listings are split into multiple pages.
    """
    responses = read_json_lists(spark, source, _LIST_FIELDS[kind])
    if kind == "ec2_page":
        page = concat(lit('{"Reservations":['), array_join("elements", ","), lit("]}"))
        documents = responses.rows.select(
            when(col("listed"), page).otherwise(get("elements", 0)), "saved_at"
        )
    else:
        # Some services return each document as a JSON-encoded string.
        element = col("element")
        unquoted = from_json(concat(lit("["), element, lit("]")), "array<string>")[0]
        elements = responses.rows.withColumn("element", explode("elements"))
        documents = elements.select(
            when(element.startswith('"'), unquoted).otherwise(element), "saved_at"
        )
    lines = read_texts(spark, source).filter("is_line").select("body", "saved_at")
    doc_id = monotonically_increasing_id() * len(_LIST_FIELDS) + list(
        _LIST_FIELDS
    ).index(kind)
    return responses._replace(
        rows=lines.union(documents).select(
            doc_id.alias("doc_id"), lit(kind).alias("kind"), "*"
        )
    )


def invalid_documents(documents: DataFrame) -> DataFrame:
    """Return the `kind` and a preview (`opening`) of each body that is not a single JSON object.

    All analyses skip these documents.
    """
    parsed = with_json_object(documents, "document", col("body"), "name string")
    return parsed.filter("document IS NULL").selectExpr(
        "kind", f"left(body, {PREVIEW_LENGTH}) AS opening"
    )


def mentioning(documents: DataFrame, value: str) -> DataFrame:
    """Prefilter to documents that may contain `value`, without parsing them.

    Bodies containing a backslash are retained because the value could be written with escape sequences.
    """
    body = col("body")
    return documents.filter(body.contains(value) | body.contains("\\"))


def parse_documents(documents: DataFrame, kind: str) -> DataFrame:
    """Parse documents of one kind into `doc_id` and their top-level fields, which are null for an invalid body."""
    filtered = documents.filter(col("kind") == kind)
    parsed = with_json_object(filtered, "document", col("body"), DOCUMENT_SCHEMAS[kind])
    return parsed.selectExpr("doc_id", "document.*")
