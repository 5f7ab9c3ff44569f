"""Tests for merging deliveries with different column types into one table losslessly. All line items are synthetic."""

from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.sql.types import DataType

from fleetmeter.errors import JobError
from fleetmeter.jobs.catalog import load_aws_usage, merge_usage_deliveries
from fleetmeter.plans.catalog import PERIOD_COLUMNS
from fleetmeter.sinks.widening_table import SchemaEvolvingTable
from fleetmeter.sources.layouts import widen_type
from fleetmeter.sources.tables import load
from tests.support import rows, write_files, write_parquet

LINE_ITEM_SCHEMA = "year string, month string, line_item_usage_amount {}, vcpus {}"


@pytest.mark.parametrize(
    ("left", "right", "common"),
    [
        ("int", "bigint", "bigint"),
        ("tinyint", "smallint", "smallint"),
        ("int", "float", "double"),
        ("decimal(5,4)", "decimal(6,0)", "decimal(10,4)"),
        ("bigint", "decimal(4,2)", "decimal(22,2)"),
        ("void", "string", "string"),
        (
            "map<int,array<float>>",
            "map<bigint,array<int>>",
            "map<bigint,array<double>>",
        ),
        ("bigint", "double", None),
        ("decimal(38,0)", "decimal(2,1)", None),
        ("decimal(4,2)", "double", None),
        ("int", "string", None),
        ("double", "array<double>", None),
        ("struct<a:int>", "int", None),
    ],
)
def test_widens_types_only_when_lossless(spark, left, right, common):
    for current_ddl, incoming_ddl in ((left, right), (right, left)):
        widened_type, conflicts = widen_type(
            DataType.fromDDL(current_ddl), DataType.fromDDL(incoming_ddl), "column"
        )
        assert (widened_type.simpleString(), conflicts) == (
            (common, [])
            if common
            else (current_ddl, [("column", current_ddl, incoming_ddl)])
        )


def test_reads_existing_files_with_widened_schema_without_rewriting(spark, tmp_path):
    table = SchemaEvolvingTable(
        spark, f"{tmp_path}/table", PERIOD_COLUMNS, "year string"
    )
    narrow_schema = "n int, cost int, tag struct<x: float>"
    write_parquet(
        tmp_path / "a/year=2026/month=01/[1].parquet", narrow_schema, [(1, 7, (0.5,))]
    )
    write_parquet(
        tmp_path / "a/year=2026/month=1/2.parquet", "N bigint", [(2**62 + 1,)]
    )
    evolved_schema = (
        "year string, month string, cost decimal(4,2), tag struct<x: double, y: string>"
    )
    write_parquet(
        tmp_path / "b/3.parquet",
        evolved_schema,
        [("2026", "02", Decimal("0.25"), (0.1, "new"))],
    )
    assert table.add(f"{tmp_path}/a") is None
    initial_files = set(table.read().inputFiles())
    assert table.add(f"{tmp_path}/b") is None and table.add(f"{tmp_path}/a/") is None
    assert initial_files < set(table.read().inputFiles())
    assert rows(table.read(), "month", "n", "cost", "tag") == [
        ("01", 1, Decimal(7), {"x": 0.5, "y": None}),
        ("02", None, Decimal("0.25"), {"x": 0.1, "y": "new"}),
        ("1", 2**62 + 1, None, None),
    ]


def test_rejects_entire_incompatible_delivery_and_reports_invalid_files(
    spark, tmp_path
):
    data_dir = f"{tmp_path}/data"
    write_parquet(
        tmp_path / "unreadable/0.parquet",
        LINE_ITEM_SCHEMA.format("bigint", "int"),
        [("2026", "01", 1, 1)],
    )
    write_parquet(
        tmp_path / "narrow/1.parquet",
        LINE_ITEM_SCHEMA.format("int", "int"),
        [("2026", "01", 2**30, 8)],
    )
    write_parquet(
        tmp_path / "mixed/2.parquet",
        LINE_ITEM_SCHEMA.format("double", "bigint"),
        [("2026", "01", 0.5, 2)],
    )
    write_parquet(
        tmp_path / "mixed/3.parquet",
        LINE_ITEM_SCHEMA.format("double", "string"),
        [("2026", "01", 0.5, "NA")],
    )
    write_files(tmp_path, {"mixed/4.parquet": "a download that failed"})
    summary_df = merge_usage_deliveries(
        spark,
        [f"{tmp_path}/{name}" for name in ("unreadable", "narrow", "mixed")],
        data_dir,
    )
    assert rows(summary_df) == [
        ("mixed", "2026", "01", 2, None, None, None, "vcpus"),
        ("narrow", "2026", "01", 1, "int", "int", 2.0**33, None),
        ("unreadable", "2026", "01", 1, None, None, None, "line_item_usage_amount"),
    ]
    rejections = rows(
        spark.read.parquet(f"{data_dir}/notices/aws_usage"),
        "file",
        "column",
        "table_type",
        "file_type",
    )
    assert [(file_path[-9:], *conflict) for file_path, *conflict in rejections] == [
        ("3.parquet", "vcpus", "bigint", "string"),
        ("4.parquet", None, None, "not Parquet"),
        ("0.parquet", "line_item_usage_amount", "double", "bigint"),
    ]
    assert rows(
        load(spark, data_dir, "aws_usage"), "month", "line_item_usage_amount"
    ) == [("01", 2.0**30)]


def test_catalog_table_widens_within_and_across_deliveries_and_rejects_type_conflicts(
    spark, tmp_path
):
    table_name = f"line_items_{uuid4().hex}"
    new_table_name = f"line_items_{uuid4().hex}"
    output_dir = f"{tmp_path}/out"

    def write_delivery(name: str, month: str, vcpus_type: str, vcpus: object) -> str:
        schema = f"vcpus {vcpus_type}, line_item_id bigint, line_item_usage_account_id string, delivered_at timestamp"
        write_parquet(
            tmp_path / name / f"year=2026/month={month}/{name}.parquet",
            schema,
            [(vcpus,)],
        )
        return f"{tmp_path}/{name}"

    write_delivery("first", "01", "smallint", 1)
    load_aws_usage(
        spark, write_delivery("first", "02", "int", 2**20), output_dir, table_name
    )
    load_aws_usage(
        spark,
        write_delivery("second", "03", "bigint", 2**62 + 1),
        output_dir,
        table_name,
    )
    write_delivery("third", "01", "int", 5)
    with pytest.raises(JobError, match="do not fit"):
        load_aws_usage(
            spark, write_delivery("third", "04", "double", 0.5), output_dir, table_name
        )
    ((file_path, *conflict),) = rows(spark.read.parquet(f"{output_dir}/refused_files"))
    assert file_path.endswith("month=04/third.parquet") and conflict == [
        "vcpus",
        "bigint",
        "double",
    ]
    expected = [("01", 1), ("02", 2**20), ("03", 2**62 + 1)]
    assert rows(spark.table(table_name), "month", "vcpus") == expected

    # When the table is not yet in the catalog, its schema must account for the types in existing files.
    load_aws_usage(
        spark, write_delivery("fourth", "05", "tinyint", 2), output_dir, new_table_name
    )
    assert rows(spark.table(new_table_name), "month", "vcpus") == [*expected, ("05", 2)]
