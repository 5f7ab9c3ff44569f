"""Queries on the runs, hosts and instance types in a bucket of benchmark results."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetmeter.functions.text import trimmed
from fleetmeter.jobs import benchmarks as jobs
from fleetmeter.plans import benchmark_runs, compression, hosts, listing, perf_counters
from fleetmeter.sinks.search_index import SearchIndex
from fleetmeter.sources.tables import load, table_path
from fleetmeter.workspace import run_folder

BUCKET_URL = "https://results.example.test/"
PREVIOUS_UPDATE_TIME = datetime(2026, 1, 1, tzinfo=UTC)
PREVIOUS_INDEX_TIME = datetime(2026, 2, 1, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)
PARTIAL_UPLOAD_SUFFIX = ".partial"
SEARCH_TERMS = (
    "FLAME",
    "ÜBERSICHT",
    "結果",
    "7z",
    ".zip",
    "m6a-large_",
    "run00000",
    "logs//",
    "e g",
    "no-such-file",
    "x",
)


def perf_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each profiled run's instructions per cycle, miss rates and vector-width shares."""
    return jobs.analyse_perf_reports(
        spark, table_path(data_dir, "bench_objects"), run_folder(spark, "perf")
    )


def perf_counter_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all hardware counters for each profiled run."""
    return perf_counters.extract_counter_rows(_load_objects(spark, data_dir))


def perf_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each profiled run on instruction throughput, cache behaviour and use of 512-bit vectors."""
    return perf_counters.grade_runs(
        perf_counters.analyse_runs(_load_objects(spark, data_dir))
    )


def perf_operation_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each profiled run's vector multiply-adds, multiplications and additions, and how many are fused."""
    return perf_counters.summarize_operation_types(_load_objects(spark, data_dir))


def sevenzip_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compression and decompression ratings for each pass in the 7-Zip logs."""
    return compression.passes(compression.parse_logs(_load_objects(spark, data_dir)))


def sevenzip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-pass results from the 7-Zip logs, and return each log's best and mean ratings."""
    source_path = table_path(data_dir, "bench_objects")
    return jobs.summarise_compression_logs(
        spark, source_path, run_folder(spark, "compression")
    )


def sevenzip_type_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instance types with equally many vCPUs, ranked by compression speed."""
    return compression.rank_instance_types(sevenzip_runs(spark, data_dir))


def dgemm_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GFLOPS, memory requirement and outcome of each matrix-multiplication run."""
    return benchmark_runs.parse_matrix_results(_load_objects(spark, data_dir))


def run_info_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's metadata file into one row."""
    return benchmark_runs.parse_run_info(_load_objects(spark, data_dir))


def benchmark_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each completed run's scores, and return each instance type's median scores side by side."""
    return jobs.score_benchmarks(
        spark, table_path(data_dir, "bench_objects"), run_folder(spark, "scorecard")
    )


def latest_run_upsert(
    spark: SparkSession, data_dir: str, updated_at: datetime = PREVIOUS_UPDATE_TIME
) -> DataFrame:
    """Store the latest run per instance type as of the previous update, then upsert newer runs."""
    objects = _load_objects(spark, data_dir)
    table = jobs.open_latest_runs(spark, run_folder(spark, "latest-runs"))
    is_new = col("last_modified") >= updated_at
    jobs.upsert_latest_runs(table, objects.filter(~is_new))
    jobs.upsert_latest_runs(table, objects.filter(is_new))
    return table.read()


def run_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's heap size, labels and run identifier."""
    return hosts.build_run_identifiers(_load_objects(spark, data_dir))


def host_cpu_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's vCPUs, CPU generation, vector extensions and compression dictionary size."""
    return hosts.build_cpu_profiles(_load_objects(spark, data_dir))


def container_fit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each host's requested container sizes are valid and fit its CPUs and memory."""
    return hosts.check_container_fit(_load_objects(spark, data_dir))


def listing_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bucket's browsable index, and return its ordered tree of folders and files."""
    index = jobs.index_bucket(
        spark,
        table_path(data_dir, "bench_objects"),
        run_folder(spark, "index"),
        BUCKET_URL,
    )
    return index.select(*listing.TREE_COLUMNS)


def listing_file_links(
    spark: SparkSession, data_dir: str, base_url: str = BUCKET_URL
) -> DataFrame:
    """Return each file's download link and icon."""
    return listing.build_file_links(_load_objects(spark, data_dir), base_url)


def listing_search(
    spark: SparkSession, data_dir: str, term: str = "FLAME"
) -> DataFrame:
    """Return the files matching a search term (flame graphs by default) and their ancestor folders."""
    return listing.search(_load_objects(spark, data_dir), term)


def listing_index_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Index the bucket, add this month's keys, remove partial uploads, and search the index for the given terms."""
    objects = _load_objects(spark, data_dir)
    output_dir = run_folder(spark, "search")
    is_before_cutoff = col("last_modified") < PREVIOUS_INDEX_TIME
    index = SearchIndex(spark, f"{output_dir}/index")
    partial_uploads = objects.filter(
        trimmed(col("object_key")).endswith(PARTIAL_UPLOAD_SUFFIX)
    )
    index.update(objects.filter(is_before_cutoff), objects.limit(0))
    index.update(objects.filter(~is_before_cutoff.eqNullSafe(True)), partial_uploads)
    return jobs.search_index(spark, f"{output_dir}/index", output_dir, terms)


def listing_index_compaction(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Index the bucket, remove entries older than the retention cutoff, then compact and search the index."""
    objects = _load_objects(spark, data_dir)
    output_dir = run_folder(spark, "search")
    index = SearchIndex(spark, f"{output_dir}/index")
    index.update(objects, objects.limit(0))
    index.update(
        objects.limit(0), objects.filter(col("last_modified") < RETENTION_CUTOFF)
    )
    jobs.compact_search_index(spark, f"{output_dir}/index")
    return jobs.search_index(spark, f"{output_dir}/index", output_dir, terms)


def archive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result archives by instance type and profiling mode."""
    return listing.archive_catalog(_load_objects(spark, data_dir))


def listing_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of profiler folders each run created, and report the runs that created none."""
    return jobs.find_new_profiles(
        spark, table_path(data_dir, "bench_objects"), run_folder(spark, "profiles")
    )


def _load_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bench_objects")
