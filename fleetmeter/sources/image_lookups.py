"""Parse saved machine image lookups and dry-run launches into rows of the `image_probes` table.

Each lookup is stored in a directory named `<image id>/<search position>-<region>`, which contains:

- `lookup.txt`: five tab-separated detail fields, or just `None` if the image does not exist in the region;
- `<position>-<instance type>.dry-run` for each dry run: the exit code on the first line, followed by the response.

Characters that are not valid in a file name are percent-encoded.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    expr,
    get,
    max_by,
    regexp_extract,
    regexp_replace,
    split,
    struct,
)

from fleetmeter.functions.text import integer
from fleetmeter.operators.parsing import evaluate_once
from fleetmeter.sources.saved_files import (
    ParseResult,
    percent_decode,
    read_folder,
    unreadable,
)
from fleetmeter.workspace import working_table

LOOKUP, DRY_RUN = "lookup.txt", ".dry-run"
DETAIL_COLUMNS = ("architecture", "state", "platform", "owner_alias", "image_name")
# Represents null in the provider's text output.
NULL_MARKER = "None"

_PATH_PATTERN = (
    rf"\A([^/]*)/(-?[0-9]+)-([^/]*)/(?:{LOOKUP}|([0-9]+)-([^/]*){DRY_RUN})\z"
)
_LOOKUP_KEY = ["image_id", "region_ord", "region"]


def read_image_lookups(spark: SparkSession, folder: str) -> ParseResult:
    """Return one row per lookup, using the latest version of any file that was saved more than once.

    Unrecognized file names, malformed lookups and dry runs without a valid lookup are reported as unreadable.
    """
    image_id, region_ord, region, position, instance_type = (
        regexp_extract("path", _PATH_PATTERN, group) for group in range(1, 6)
    )
    files = evaluate_once(
        read_folder(spark, folder),
        image_id=percent_decode(image_id),
        region_ord=region_ord.try_cast("int"),
        region=percent_decode(region),
        position=position.try_cast("long"),
        instance_type=percent_decode(instance_type),
        fields=split(regexp_replace("body", r"\r?\n\z", ""), "\t"),
    )
    files = working_table(files.drop("path"), "image-replies")
    is_dry_run = expr("region_ord IS NOT NULL AND position IS NOT NULL")
    well_formed = (
        f"size(fields) = {len(DETAIL_COLUMNS)} OR fields = array('{NULL_MARKER}')"
    )
    is_lookup = expr(f"region_ord IS NOT NULL AND position IS NULL AND ({well_formed})")
    lookups = (
        files.filter(is_lookup)
        .groupBy(*_LOOKUP_KEY)
        .agg(max_by("fields", "saved_at").alias("fields"))
    )

    lines = split(max_by("body", "saved_at"), "\n", 2)
    dry_run = struct(
        "instance_type",
        integer(lines[0]).try_cast("int").alias("exit_code"),
        get(lines, 1).alias("reply"),
    )
    dry_runs = (
        files.filter(is_dry_run)
        .groupBy(*_LOOKUP_KEY, "position", "instance_type")
        .agg(dry_run.alias("run"))
    )
    sorted_runs = dry_runs.groupBy(*_LOOKUP_KEY).agg(
        expr("sort_array(collect_list((position, run))).run AS dry_runs")
    )

    detail_exprs = (
        f"nullif(get(fields, {index}), '{NULL_MARKER}') AS {name}"
        for index, name in enumerate(DETAIL_COLUMNS)
    )
    rows = lookups.join(sorted_runs, _LOOKUP_KEY, "left").selectExpr(
        *_LOOKUP_KEY, *detail_exprs, "dry_runs"
    )
    unmatched_runs = files.filter(is_dry_run).join(lookups, _LOOKUP_KEY, "left_anti")
    return ParseResult(
        rows,
        unreadable(files.filter(~is_dry_run & ~is_lookup)).union(
            unreadable(unmatched_runs)
        ),
    )
