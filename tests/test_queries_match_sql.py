"""Test that exact queries match their DuckDB reference SQL on regular and edge-case data."""

import pyarrow as pa
import pytest

from fleetmeter.queries.registry import all_queries, duckdb_sql, sql_files
from tests.awkward_data import write_edge_case_data
from tests.support import assert_same_rows, data_dir, connect_duckdb

EXACT_QUERIES = sorted(all_queries().keys() & sql_files().keys())
APPROXIMATE_QUERIES = {
    "capacity_failure_model",
    "cpu_percentiles_approx",
    "instance_counts_approx",
    "utilization_clusters",
}


def column_types(table: pa.Table) -> list[str]:
    return [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]


@pytest.fixture(scope="module", params=["sf0.01", "awkward"])
def folder(request, spark, tmp_path_factory) -> str:
    if request.param == "awkward":
        return write_edge_case_data(tmp_path_factory.mktemp("awkward"), seed=1)
    return data_dir(request.param)


@pytest.mark.parametrize(
    "name", ["azure_export_audit", "instance_vendor_moves", "vcpu_file_validation"]
)
def test_matches_sql_when_lookups_are_too_large_to_broadcast(
    spark, tmp_path, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_dir = write_edge_case_data(tmp_path, seed=5)
    assert_same_rows(
        all_queries()[name](spark, input_dir),
        connect_duckdb(input_dir).sql(duckdb_sql(name)).to_arrow_table(),
    )
