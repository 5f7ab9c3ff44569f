"""Derive benchmark settings from host facts and check container requests against host capacity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    expr,
    regexp_extract,
    struct,
    transform,
    when,
)

from fleetmeter.functions.choices import case_when, map_lookup
from fleetmeter.functions.periods import utc_date
from fleetmeter.functions.text import whole_number, words
from fleetmeter.operators.parsing import evaluate_once, with_report_fields
from fleetmeter.sources.objects import filter_reports_by_name

REPORT_NAME = "host.txt"

# Maps column names to their keys in the host report.
FACT_KEYS = {
    "instance_type": "Instance type",
    "cpus": "CPU(s)",
    "model": "Model name",
    "threads": "Thread(s) per core",
    "cores": "Core(s) per socket",
    "sockets": "Socket(s)",
    "flags": "Flags",
    "memory_gb": "Memory GB",
    "kernel": "Kernel",
    "codename": "Codename",
    "java": "Java",
    "args": "Args",
}
_NUMERIC_FACT_NAMES = {"cpus", "threads", "cores", "sockets", "memory_gb"}

# Java heap size by instance size pattern. Larger sizes come first because patterns match substrings:
# `12xlarge` also contains `2xlarge` and `large`.
HEAP_BY_SIZE = {
    "metal|48xlarge|32xlarge": "96g",
    "24xlarge|16xlarge": "64g",
    "12xlarge|8xlarge": "32g",
    "4xlarge": "16g",
    "2xlarge": "8g",
    "xlarge": "4g",
    "large": "2g",
    "medium": "250m",
}
GARBAGE_COLLECTOR = "G1GC"

# CPU generation by model name pattern.
CPU_FAMILIES = {"EPYC 9[0-9]{3}": "Genoa", "Xeon": "SapphireRapids"}

# Compression dictionary size by minimum host memory in GB.
DICTIONARY_SIZE_BY_MEMORY = {256: "512m", 128: "256m", 64: "128m", 32: "64m", 16: "32m"}
MIN_DICTIONARY_SIZE = "16m"

# CPU count per container shape, and memory required per CPU.
CPUS_BY_SHAPE = {
    "xlarge": 4,
    "2xlarge": 8,
    "4xlarge": 16,
    "8xlarge": 32,
    "12xlarge": 48,
    "16xlarge": 64,
    "24xlarge": 96,
    "32xlarge": 128,
    "metal-48xl": 192,
}
GB_PER_CPU = 4

_CONTAINER_REQUEST_PATTERN = r"(?s)\A(?:([0-9]+)\.)?(.+)"


def build_run_identifiers(objects: DataFrame) -> DataFrame:
    """Derive each host's labels and heap size, and concatenate them into a run identifier."""
    hosts = _parse_host_facts(
        objects, "instance_type", "memory_gb", "kernel", "codename", "java"
    )
    labeled_hosts = hosts.withColumns(
        {
            "instance": expr(r"array_join(split(instance_type, r'\.', 2), '-')"),
            "size": expr(
                "substring_index(substring_index(instance_type, '.', 2), '.', -1)"
            ),
            "kernel": expr("replace(kernel, '.')"),
            "jvm": expr("'OpenJDK' || substring_index(java, '.', 1)"),
            "day": date_format(utc_date(col("last_modified")), "MM-dd-yyyy"),
        }
    )
    size = col("size")
    default_heap = expr("coalesce(memory_gb, 0) DIV 2 || 'g'")
    heap = case_when(
        ((size.rlike(pattern), heap) for pattern, heap in HEAP_BY_SIZE.items()),
        default_heap,
    )
    run_id_parts = f"instance, codename, kernel, jvm, '{GARBAGE_COLLECTOR}', heap, day || '_' || unix_seconds(last_modified)"
    return labeled_hosts.withColumn("heap", heap).selectExpr(
        "object_key",
        "instance",
        "size",
        "heap",
        "kernel",
        "jvm",
        f"concat_ws('-', {run_id_parts}) AS run_id",
    )


def build_cpu_profiles(objects: DataFrame) -> DataFrame:
    """Return each host's vCPU count, CPU generation, AVX flags and compression dictionary size."""
    model = col("model")
    memory_gb = col("memory_gb")
    family_cases = (
        (model.rlike(f"(?i){pattern}"), family)
        for pattern, family in CPU_FAMILIES.items()
    )
    dictionary_cases = (
        (memory_gb >= min_gb, size)
        for min_gb, size in DICTIONARY_SIZE_BY_MEMORY.items()
    )
    return _parse_host_facts(
        objects, "cores", "sockets", "threads", "model", "flags", "memory_gb"
    ).select(
        "object_key",
        expr("try_multiply(try_multiply(cores, sockets), threads) AS vcpus"),
        case_when(family_cases, "Unknown").alias("cpu_family"),
        expr(
            "array_join(sort_array(array_distinct(regexp_extract_all(flags, 'avx[^ ]*', 0))), ',') AS avx_flags"
        ),
        case_when(dictionary_cases, MIN_DICTIONARY_SIZE).alias("dictionary"),
    )


def check_container_fit(objects: DataFrame) -> DataFrame:
    """Check whether each host's container requests, such as `5.xlarge 8xlarge`, are valid and within its capacity."""
    hosts = _parse_host_facts(objects, "cpus", "memory_gb", "args")
    host_requests = evaluate_once(
        hosts, requests=transform(words(col("args")), _parse_container_request)
    )
    totals = evaluate_once(
        host_requests,
        containers=expr(
            "aggregate(requests, 0L, (total, request) -> try_add(total, request.count))"
        ),
        required_cpus=expr(
            "aggregate(requests, 0L, (total, request) -> try_add(total, try_multiply(request.count, request.cpus)))"
        ),
    )
    return totals.selectExpr(
        "object_key",
        "containers",
        "required_cpus",
        f"try_multiply(required_cpus, {GB_PER_CPU}) AS required_gb",
        """CASE WHEN size(requests) = 0 THEN 'no_request'
                WHEN exists(requests, request -> request.cpus IS NULL) THEN 'invalid_shape'
                WHEN cpus IS NULL OR memory_gb IS NULL THEN 'unknown_host'
                WHEN required_cpus <= cpus AND required_gb <= memory_gb THEN 'fits'
                ELSE 'too_large'
           END AS status""",
        "if(containers <= 1, NULL, array_join(requests.label, '_')) AS group_label",
    )


def _parse_container_request(word: Column) -> Column:
    digits, shape = (
        regexp_extract(word, _CONTAINER_REQUEST_PATTERN, group) for group in (1, 2)
    )
    count = when(digits == "", 1).otherwise(digits.try_cast("bigint"))
    return struct(
        count.alias("count"),
        map_lookup(shape, CPUS_BY_SHAPE).alias("cpus"),
        when(count == 1, shape).otherwise(word).alias("label"),
    )


def _parse_host_facts(objects: DataFrame, *fact_names: str) -> DataFrame:
    """Parse the given facts for each host. Missing strings are empty; missing or malformed numbers are null."""
    reports = filter_reports_by_name(objects, REPORT_NAME)
    raw_facts = with_report_fields(
        reports, col("content"), {name: FACT_KEYS[name] for name in fact_names}
    )
    return raw_facts.withColumns(
        {
            name: (
                whole_number(col(name))
                if name in _NUMERIC_FACT_NAMES
                else expr(f"coalesce({name}, '')")
            )
            for name in fact_names
        }
    )
