"""Check machine image compatibility with the tested instance types, using recorded lookups and dry runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

REQUIRED_ARCHITECTURE = "x86_64"

# EC2 returns this error code when a dry-run request would have succeeded.
DRY_RUN_SUCCESS_CODE = "DryRunOperation"

# Error messages for the incompatibility report.
NOT_FOUND_MESSAGE = "AMI not found in any region"
WRONG_ARCHITECTURE_MESSAGE = "Architecture %s not AMD compatible"
NO_COMPATIBLE_TYPE_MESSAGE = "No AMD instances compatible (marketplace restrictions)"

COMPATIBLE_COLUMNS = (
    "image_id",
    "region",
    "architecture",
    "platform",
    "owner_alias",
    "image_name",
    "compatible_types",
)
INCOMPATIBLE_COLUMNS = (
    "image_id",
    "region",
    "platform",
    "owner_alias",
    "image_name",
    "error_message",
)

_PASSING_TYPES_SQL = f"""
    filter(dry_runs, run ->
        run.instance_type IS NOT NULL AND (run.exit_code = 0 OR contains(run.reply, '{DRY_RUN_SUCCESS_CODE}'))
    ).instance_type"""


def get_lookup_outcomes(probes: DataFrame) -> DataFrame:
    """Return each lookup's image details, dry-run count and passing instance types in the order tested."""
    return probes.selectExpr(
        *(
            "image_id",
            "region_ord",
            "region",
            "architecture",
            "state",
            "platform",
            "owner_alias",
            "image_name",
        ),
        "coalesce(array_size(dry_runs), 0L) AS dry_run_count",
        f"array_join(nullif({_PASSING_TYPES_SQL}, array()), ';') AS passed_types",
    )


def check_image_compatibility(probes: DataFrame) -> DataFrame:
    """Return one row per image, from the first region where it is available. `error_message` is null if compatible."""
    first_available = expr("""
        min_by(struct(region, architecture, platform, owner_alias, image_name, passing),
               if(state = 'available', region_ord, NULL)) AS probe""")
    selected_probes = (
        probes.withColumn("passing", expr(_PASSING_TYPES_SQL))
        .groupBy("image_id")
        .agg(first_available)
    )
    detail_columns = ("platform", "owner_alias", "image_name")
    return selected_probes.selectExpr(
        "image_id",
        "if(probe IS NULL, 'none', probe.region) AS region",
        "probe.architecture",
        *(
            f"if(probe IS NULL, 'unknown', probe.{column}) AS {column}"
            for column in detail_columns
        ),
        "array_join(probe.passing, ';') AS compatible_types",
        f"""CASE WHEN probe IS NULL THEN '{NOT_FOUND_MESSAGE}'
                 WHEN probe.architecture IS DISTINCT FROM '{REQUIRED_ARCHITECTURE}'
                     THEN format_string('{WRONG_ARCHITECTURE_MESSAGE}', coalesce(probe.architecture, 'None'))
                 WHEN coalesce(array_size(probe.passing), 0) = 0 THEN '{NO_COMPATIBLE_TYPE_MESSAGE}'
            END AS error_message""",
    )


def filter_compatible_images(check_results: DataFrame) -> DataFrame:
    """Return compatible images with their supported instance types."""
    return check_results.filter("error_message IS NULL").select(*COMPATIBLE_COLUMNS)


def filter_incompatible_images(check_results: DataFrame) -> DataFrame:
    """Return incompatible images with their error messages."""
    return check_results.filter("error_message IS NOT NULL").select(
        *INCOMPATIBLE_COLUMNS
    )
