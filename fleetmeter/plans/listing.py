"""Build a browsable index of a bucket's object keys, catalog archives and diff run listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    split,
    substring_index,
    when,
)

from fleetmeter.functions.choices import map_lookup
from fleetmeter.functions.periods import parse_timestamp_with_pattern
from fleetmeter.functions.text import last_path_segment, lines, trimmed
from fleetmeter.operators.ordering import add_row_number
from fleetmeter.operators.parsing import evaluate_once

# Maps Font Awesome file icons to file extensions.
ICON_EXTENSIONS = {
    "pdf": "pdf",
    "word": "doc docx",
    "excel": "xls xlsx",
    "csv": "csv",
    "powerpoint": "ppt pptx",
    "alt": "txt rtf md",
    "image": "jpg jpeg png gif bmp svg",
    "archive": "zip rar tar gz 7z",
    "audio": "mp3 wav ogg",
    "video": "mp4 avi mov wmv flv",
    "code": "html css js php py java c cpp h rb json xml sql sh bash",
}
DEFAULT_ICON = "fa-file"

MIN_TERM_LENGTH = 2
LISTING_FILE_GLOB = "{before,after}.lst"

TREE_COLUMNS = ("kind", "path", "name", "parent", "depth", "position")

_ARCHIVE_NAME_PATTERN = r"\A[^_]+_[^_]+_([0-9]{8}_[0-9]{6})\.zip\z"


def build_tree(listing: DataFrame) -> DataFrame:
    """Return every folder and file with its position among siblings: folders first, then files case-insensitively."""
    nodes = _explode_path_nodes(_keys(listing)).select("kind", "path").distinct()
    with_parents = nodes.withColumns(
        {"name": last_path_segment(col("path")), "parent": _parent_folder(col("path"))}
    )
    with_sort_keys = with_parents.selectExpr(
        "*",
        "kind = 'file' AS is_file",
        "if(kind = 'file', lower(name), name) AS sort_name",
    )
    numbered = add_row_number(
        with_sort_keys, ["parent"], ["is_file", "sort_name", "path"], "position"
    )
    return numbered.withColumn(
        "depth", expr("if(parent = '', 1, size(split(parent, '/')) + 1)")
    ).select(*TREE_COLUMNS)


def index(listing: DataFrame, base_url: str) -> DataFrame:
    """Build the folder tree and add each file's URL, extension and icon."""
    is_file = expr("kind = 'file'")
    link_columns = _links(col("path"), base_url)
    return build_tree(listing).withColumns(
        {name: when(is_file, column) for name, column in link_columns.items()}
    )


def build_file_links(listing: DataFrame, base_url: str) -> DataFrame:
    """Return each file's download URL, extension and icon."""
    files = _keys(listing).filter("is_file").selectExpr("key AS path").distinct()
    return files.withColumns(_links(col("path"), base_url))


def search(listing: DataFrame, term: str) -> DataFrame:
    """Return files whose path contains `term` (case-insensitive), along with their ancestor folders.

    A term shorter than `MIN_TERM_LENGTH` disables filtering, so even empty folders are returned.
    """
    keys = _keys(listing)
    if len(term) >= MIN_TERM_LENGTH:
        keys = keys.filter(col("is_file") & lower("key").contains(lower(lit(term))))
    return get_visible_nodes(keys.selectExpr("key AS object_key"))


def get_visible_nodes(matches: DataFrame, *group_columns: str) -> DataFrame:
    """Expand matched keys into file and folder nodes, counting the matching files at or below each node."""
    nodes = _explode_path_nodes(
        _keys(matches, *group_columns).distinct(), *group_columns
    )
    return nodes.groupBy(*group_columns, "kind", "path").agg(
        expr("count_if(is_file) AS matching_files")
    )


def archive_catalog(objects: DataFrame) -> DataFrame:
    """Aggregate archives named `<instance>_<mode>_<yyyymmdd>_<hhmmss>.zip` by instance and mode."""
    zip_files = objects.filter(col("object_key").endswith(".zip")).withColumn(
        "name", last_path_segment(col("object_key"))
    )
    timestamped_files = evaluate_once(
        zip_files, stamp=regexp_extract("name", _ARCHIVE_NAME_PATTERN, 1)
    )
    created_at = parse_timestamp_with_pattern(
        col("stamp"), "(....)(..)(..)_(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    archives = evaluate_once(timestamped_files, made_at=created_at).filter(
        "made_at IS NOT NULL"
    )
    parsed_archives = archives.selectExpr(
        "*", "split_part(name, '_', 1) AS instance", "split_part(name, '_', 2) AS mode"
    )
    return parsed_archives.groupBy("instance", "mode").agg(
        expr("count(*) AS archives"),
        expr("sum(size_bytes) AS total_bytes"),
        expr("min(made_at) AS first_at"),
        expr("max(made_at) AS last_at"),
    )


def find_new_entries(objects: DataFrame) -> DataFrame:
    """Return entries that occur more often in a run's `after.lst` than in its `before.lst`."""
    entries = _parse_run_listings(objects).select(
        "run_folder", "sign", explode(lines(col("content"))).alias("entry")
    )
    counts = (
        entries.filter("entry != ''")
        .groupBy("run_folder", "entry")
        .agg(expr("sum(sign) AS new_count"))
    )
    return counts.filter("new_count > 0")


def unproductive_runs(objects: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return runs that have a listing but no rows from `find_new_entries`.

    Either listing is enough to identify a run, because an empty `after.lst` may be missing from the input.
    """
    runs = _parse_run_listings(objects).select("run_folder").distinct()
    return runs.join(
        new_entries.select("run_folder").distinct(), "run_folder", "left_anti"
    )


def _parse_run_listings(objects: DataFrame) -> DataFrame:
    listings = objects.filter(
        "endswith(object_key, '/after.lst') OR endswith(object_key, '/before.lst')"
    )
    return listings.selectExpr(
        "left(object_key, length(object_key) - length(substring_index(object_key, '/', -1)) - 1) AS run_folder",
        "if(endswith(object_key, '/after.lst'), 1, -1) AS sign",
        "content",
    )


def _keys(listing: DataFrame, *passthrough_columns: str) -> DataFrame:
    keys = evaluate_once(listing, key=trimmed(col("object_key")))
    return keys.selectExpr(
        *passthrough_columns, "key", "key != '' AND NOT endswith(key, '/') AS is_file"
    )


def _parent_folder(path: Column) -> Column:
    """Return the parent path, dropping empty segments caused by repeated slashes."""
    prefix = left(path, length(path) - length(last_path_segment(path)))
    return array_join(array_remove(split(prefix, "/"), ""), "/")


def _explode_path_nodes(keys: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each key into one `(kind, path)` row per ancestor folder, plus one for the key itself if it is a file."""
    with_folder = keys.withColumn("folder", _parent_folder(col("key")))
    with_depth = with_folder.withColumn(
        "folders", expr("if(folder = '', 0, size(split(folder, '/')))")
    )
    levels = with_depth.withColumn("level", expr("explode(sequence(1, folders + 1))"))
    return levels.filter("level <= folders OR is_file").selectExpr(
        *passthrough_columns,
        "if(level <= folders, 'folder', 'file') AS kind",
        "if(level <= folders, substring_index(folder, '/', level), key) AS path",
        "is_file",
    )


def _links(path: Column, base_url: str) -> dict[str, Column]:
    icon_by_extension = {
        extension: f"{DEFAULT_ICON}-{icon}"
        for icon, extensions in ICON_EXTENSIONS.items()
        for extension in extensions.split()
    }
    name = last_path_segment(path)
    extension = when(
        name.contains("."), lower(substring_index(name, ".", -1))
    ).otherwise("")
    return {
        "url": concat(lit(f"{base_url.rstrip('/')}/"), path),
        "extension": extension,
        "icon": coalesce(map_lookup(extension, icon_by_extension), lit(DEFAULT_ICON)),
    }
