"""End-to-end tests for the billing jobs, using synthetic input files."""

import gzip
import json
import logging
from datetime import date
from uuid import uuid4

import pytest

from fleetmeter.errors import JobError, MissingSourceError, NoUsableRecordsError
from fleetmeter.jobs import catalog, landing, portfolio, vcpu_exports, vendor_report
from fleetmeter.jobs.vcpu_refresh import AwsVcpuStore, refresh_aws_vcpus
from fleetmeter.plans.catalog import profile_columns
from fleetmeter.sources.csv_files import CsvFiles
from tests.records import azure_vm, gcp_charge, line_item
from tests.support import frame, read_csv_folder, rows, utc, write_files, write_parquet

RUN_DATE = date(2026, 2, 10)
PORTFOLIO_HEADER = [
    "Cloud",
    "Region",
    "Size",
    "Quantity",
    "Total number of hours per month",
    "Pricing Model",
]
LONG_HEADER = "cloud,year,month,region,arch,family,vcpu_hours,vcpus"
SHEETS = [
    "Account-Monthly",
    "Account-Quarterly",
    "Family-Detail",
    "Region-Monthly",
    "Region-Quarterly",
]


def read_csv_lines(folder) -> list[str]:
    return [",".join(record) for record in read_csv_folder(folder)]


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def aws_source(spark, tmp_path) -> str:
    items = [
        *(line_item(f"i-{i}", 100.0, pricing_purchase_option="Spot") for i in range(3)),
        line_item("i-3", 2.5, "c7g.large", "2"),
        line_item("i-0", 10.0, period="2025-12"),
        line_item("i-0", 99.0, period="2026-02"),
    ]
    frame(spark, "aws_usage", items).write.partitionBy("year", "month").parquet(
        str(tmp_path / "aws")
    )
    return str(tmp_path / "aws")


@pytest.fixture
def gcp_source(tmp_path) -> str:
    charges = [
        gcp_charge("a", "n2d-standard-8", 800.0),
        gcp_charge("a", "n2d-standard-8", 3_200.0, "Instance Ram"),
        gcp_charge("b", "e2-micro", 5.0, "Spot Core"),
    ]
    return write_parquet(tmp_path / "gcp.parquet", "gcp_billing", charges)


@pytest.fixture
def azure_exports(tmp_path) -> str:
    details = '"{""ServiceType"":""Standard_D4as_v5"",""VCPUs"":%d}"'
    return write_files(
        tmp_path / "azure",
        {
            "1.csv": f"Date,Quantity,ResourceId,AdditionalInfo\n1/5/2026,10,/VM/a,{details % 8}\n1/6/2026,0,/vm/a,\n",
            "2.csv": f"x_SkuDetails,ResourceId,ChargePeriodStart,ConsumedQuantity\n{details % 4},/vm/A ,2026-01-02,5\n"
            '"{""ServiceType"":""Standard_D2ps_v5""}",,2026-01-02,0.0625\n',
            "3.csv": "Date,Cost\n2026-01-01,1\n",
        },
    )


def test_aws_portfolio_reads_partitions_and_overwrites_on_rerun(spark, aws_source, out):
    write_files(out, {"notes.txt": "kept"})
    portfolio.export_aws_portfolio(spark, aws_source, str(out), RUN_DATE)
    assert read_csv_folder(out / "aws_portfolio") == [
        PORTFOLIO_HEADER,
        ["AWS", "us-east-1", "c7g.large", "1", "3", "not supported"],
        ["AWS", "us-east-1", "m7a.2xlarge", "3", "300", "Spot"],
    ]
    portfolio.export_aws_portfolio(spark, aws_source, str(out), date(2026, 1, 1))
    assert read_csv_lines(out / "aws_portfolio")[1:] == [
        "AWS,us-east-1,m7a.2xlarge,1,10,not supported"
    ]
    assert (out / "notes.txt").read_text() == "kept"


def test_legacy_portfolio_reads_plain_and_gzip_files(spark, tmp_path, out):
    common_columns = (
        "line_item_type,product_code,usage_type,availability_zone,product_instance_type"
    )
    charge = "Usage,AmazonEC2,BoxUsage,us-east-1a,m6a.large"
    source = write_files(
        tmp_path / "legacy",
        {
            "year=2026/month=01/a.csv": f"{common_columns},resource_id,usage_amount\n{charge},i-1,24\n{charge},i-2,bad\n",
            "year=2026/month=01/b.csv.gz": gzip.compress(
                f"usage_amount,reserved_instance_arn,{common_columns}\n5,arn,{charge}".encode()
            ),
            "year=2025/month=12/c.csv": f"{common_columns},usage_amount\n{charge},1000\n",
        },
    )
    portfolio.export_aws_legacy_portfolio(spark, source, str(out), RUN_DATE)
    expected = [
        "AWS,us-east-1,m6a.large,2,24,On-Demand",
        "AWS,us-east-1,m6a.large,1,5,Reserved",
    ]
    assert read_csv_lines(out / "aws_legacy_portfolio")[1:] == expected

    portfolio.export_aws_legacy_portfolio(spark, source, str(out), date(2020, 1, 1))
    assert read_csv_folder(out / "aws_legacy_portfolio") == [PORTFOLIO_HEADER]
    with pytest.raises(MissingSourceError):
        portfolio.export_aws_legacy_portfolio(
            spark, f"{source}-absent", str(out), RUN_DATE
        )


def test_gcp_portfolio_logs_written_rows(spark, gcp_source, out, caplog):
    caplog.set_level(logging.INFO, "fleetmeter")
    portfolio.export_gcp_portfolio(
        spark, gcp_source, str(out), RUN_DATE, hours_per_month=744
    )
    lines = read_csv_lines(out / "gcp_portfolio")
    assert lines[1:] == [
        "GCP,us-central1,e2-micro,1,744,Spot",
        "GCP,us-central1,n2d-standard-8,1,744,On-Demand",
    ]
    assert "wrote 2 rows" in caplog.text and "\n".join(lines) in caplog.text


def test_gcp_asset_portfolio_writes_nothing_for_empty_input(spark, tmp_path, out):
    source = write_files(tmp_path / "assets", {"assets.json": "[]"})
    assert rows(portfolio.export_gcp_asset_portfolio(spark, source, str(out))) == []
    assert not out.exists()


def test_azure_portfolio_options_and_first_page(spark, tmp_path, out, caplog):
    vms = [
        azure_vm("B", "east"),
        azure_vm("A", "west"),
        azure_vm("A", "west", "deallocated"),
    ]
    source = write_files(
        tmp_path / "resources", {"reply.json": json.dumps({"data": vms})}
    )
    portfolio.export_azure_portfolio(
        spark, source, str(out), hours_per_month=100, running_only=True
    )
    assert read_csv_lines(out / "azure_portfolio")[1:] == [
        "Azure,west,A,1,100,On-Demand",
        "Azure,east,B,1,100,On-Demand",
    ]

    assert rows(portfolio.get_azure_first_page(spark, source, 1)) == [
        (1, "Azure", "west", "A", 2, 1460, "On-Demand", 2, True)
    ]
    assert "first 1 of 2 groups" in caplog.text


def test_aws_vcpu_export_writes_csv_and_report(spark, aws_source, out):
    vcpu_exports.export_aws_vcpus(spark, aws_source, str(out), RUN_DATE)
    assert read_csv_lines(out / "aws_vcpus") == [
        LONG_HEADER,
        "AWS,2025,12,us-east-1,AMD,m7a,80.0,8",
        "AWS,2026,1,us-east-1,AMD,m7a,2400.0,24",
        "AWS,2026,1,us-east-1,ARM,c7g,5.0,2",
    ]
    assert sorted(path.name for path in (out / "aws_vcpus_report").glob("[A-Z]*")) == [
        "About.txt",
        *SHEETS,
    ]


def test_aws_vcpu_export_is_preserved_when_report_fails(spark, aws_source, out, caplog):
    vcpu_exports.export_aws_vcpus(spark, aws_source, str(out), date(2020, 1, 1))
    assert read_csv_lines(out / "aws_vcpus") == [LONG_HEADER]
    assert (
        "no report was built" in caplog.text and not (out / "aws_vcpus_report").exists()
    )


def test_gcp_vcpu_export_uses_custom_shared_core_vcpus(spark, gcp_source, out):
    vcpu_exports.export_gcp_vcpus(
        spark, gcp_source, str(out), RUN_DATE, shared_core_vcpus=1
    )
    expected = [
        "GCP,2026,1,us-central1,AMD,n2d,800.0,8",
        "GCP,2026,1,us-central1,Intel,e2,5.0,1",
    ]
    assert read_csv_lines(out / "gcp_vcpus")[1:] == expected


def test_azure_vcpu_export_handles_mixed_schemas(
    spark, tmp_path, azure_exports, out, caplog
):
    caplog.set_level(logging.INFO, "fleetmeter")
    vcpu_exports.export_azure_vcpus(spark, f"{azure_exports}/*.csv", str(out))
    assert read_csv_lines(out / "azure_vcpus") == [
        LONG_HEADER,
        "Azure,2026,1,unknown,AMD,D4as,100.0,4",
    ]
    assert (
        "4 scanned, 2 used, 1 without vCPUs" in caplog.text
        and "3.csv, quantity" in caplog.text
    )

    write_files(tmp_path, {"map.csv": "Standard_D2ps_v5,2"})
    vcpu_exports.export_azure_vcpus(
        spark, f"{azure_exports}/*.csv", str(out), size_map=f"{tmp_path}/map.csv"
    )
    assert read_csv_lines(out / "azure_vcpus")[2:] == [
        "Azure,2026,1,unknown,ARM,D2ps,0.12,"
    ]


def test_azure_vcpu_export_raises_without_files_or_usable_records(
    spark, azure_exports, out
):
    with pytest.raises(MissingSourceError):
        vcpu_exports.export_azure_vcpus(spark, f"{azure_exports}/*.txt", str(out))
    with pytest.raises(NoUsableRecordsError):
        vcpu_exports.export_azure_vcpus(spark, f"{azure_exports}/3.csv", str(out))
    assert not (out / "azure_vcpus").exists()


def test_azure_ingest_writes_records(spark, azure_exports, out):
    vcpu_exports.ingest_azure_exports(spark, azure_exports, str(out))
    assert rows(spark.read.parquet(f"{out}/azure_records"), "quantity") == [
        ("0",),
        ("0.0625",),
        ("10",),
        ("5",),
    ]


def test_failed_multicloud_report_can_be_rebuilt_from_exports(
    spark, aws_source, gcp_source, azure_exports, out, monkeypatch
):
    monkeypatch.setattr(vcpu_exports, "write_report", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        vcpu_exports.run_multicloud_report(
            spark, aws_source, gcp_source, azure_exports, str(out), RUN_DATE
        )
    summary_df = vendor_report.build_vendor_report(
        spark, [f"{out}/*_vcpus"], f"{out}/report"
    )
    assert rows(summary_df) == [
        (sheet, count, 6, 3, "2025-12", "2026-01")
        for sheet, count in zip(SHEETS, [4, 4, 6, 4, 4])
    ]


def test_vendor_report_writes_tables_peaks_and_rejected_records(
    spark, tmp_path, out, caplog
):
    records = [
        "AWS,2025,8,r,AMD,f,1,4",
        "AWS,2025,7,r,AMD,f,1.5,10",
        "AWS,2025,7,r,x,f,2,3",
        "AWS,2025,8,r,Intel,f,0.5,9",
    ]
    source = write_files(
        tmp_path / "in",
        {
            "aws.csv": "\n".join([LONG_HEADER, *records, "AWS,2025,13,r,AMD,f,1,1"]),
            "old.txt": "cloud,year,month,region,arch,vcpu_hours\nAzure,2025,7,r,AMD,5",
            "bad.txt": "cloud,year,month,vcpu_hours\nGCP,2025,7,5",
        },
    )
    caplog.set_level(logging.INFO, "fleetmeter")
    vendor_report.build_vendor_report(
        spark, [f"{source}/*.csv", f"{source}/*.txt"], str(out)
    )
    assert [record[2] for record in read_csv_folder(out / "Account-Monthly")] == [
        "month",
        "Jul",
        "Aug",
        "Jul",
    ]
    assert read_csv_lines(out / "Account-Quarterly")[1:] == [
        f"AWS,2025,Q3,2,2,0,5,9,10,0,19,{10 / 19},0.0",
        "Azure,2025,Q3,0,5,0,5,0,0,0,0,0.0,0.0",
    ]
    assert (
        "bad.txt, arch,region" in caplog.text
        and "5 records of 2 clouds, 2025-07 to 2025-08" in caplog.text
    )
    assert rows(spark.read.parquet(f"{out}/rejected_records"), "line_no", "month") == [
        (6, "13")
    ]

    vendor_report.build_vendor_report(spark, [f"{source}/old.txt"], str(out))
    assert read_csv_lines(out / "Account-Quarterly")[1:] == [
        "Azure,2025,Q3,0,5,0,5,,,,,1.0,0.0"
    ]
    assert read_csv_lines(out / "Family-Detail")[1:] == ["Azure,r,2025,Jul,Q3,AMD,,5,"]
    assert spark.read.parquet(f"{out}/rejected_records").isEmpty()


def test_load_vcpu_files_splits_valid_and_rejected_records(spark, tmp_path, out):
    text = f"{LONG_HEADER}\n,2025.0,7, ,arm,,1.5,x\nAWS,FY25,7,r,AMD,f,1,1\nAWS,2025,7,r,AMD,f,0,1"
    vendor_report.load_vcpu_files(
        spark, [write_files(tmp_path / "in", {"a.csv": text})], str(out)
    )
    valid_df = spark.read.parquet(f"{out}/vcpu_records").drop("file_path")
    assert rows(valid_df) == [
        (2, "Unknown", 2025, 7, "unknown", "Intel", "", 1.5, None)
    ]
    assert rows(spark.read.parquet(f"{out}/rejected_records"), "line_no", "year") == [
        (3, "FY25")
    ]


def test_vendor_report_writes_nothing_without_usable_records(spark, tmp_path, out):
    source = write_files(
        tmp_path / "in", {"bad.csv": "cloud,year,month,region,arch\nAWS,2025,1,r,AMD"}
    )
    with pytest.raises(NoUsableRecordsError, match="bad.csv lacks vcpu_hours"):
        vendor_report.build_vendor_report(spark, [source], str(out))
    with pytest.raises(MissingSourceError):
        vendor_report.build_vendor_report(spark, [source, f"{source}/*.txt"], str(out))
    assert not out.exists()


def test_late_delivery_is_idempotent_after_partial_failure(
    spark, tmp_path, aws_source, out, monkeypatch
):
    late_items = [line_item("i-0", -50.0), line_item("i-9", 1.0, "m7i.large", "2")]
    late_path = write_parquet(tmp_path / "late.parquet", "aws_usage", late_items)
    refresh_aws_vcpus(spark, aws_source, str(out), 1, RUN_DATE)
    store = AwsVcpuStore(spark, str(out))
    december_partition = store.groups.version.folders["202512"]
    monkeypatch.setattr(store.groups, "replace", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.apply(spark.read.parquet(late_path), 2)

    for _ in range(2):
        refreshed_df = refresh_aws_vcpus(spark, late_path, str(out), 2, RUN_DATE)
        assert rows(
            refreshed_df, "month", "family", "vcpu_hours", "vcpus", "change_kind"
        ) == [
            (1, "c7g", 5.0, 2, "unchanged"),
            (1, "m7a", 2_000.0, 24, "updated"),
            (1, "m7i", 2.0, 2, "inserted"),
            (12, "m7a", 80.0, 8, "unchanged"),
        ]
    assert store.groups.version.folders["202512"] == december_partition
    assert "AWS,2026,1,us-east-1,AMD,m7a,2000.0,24" in read_csv_lines(out / "aws_vcpus")


def test_store_retains_current_month_but_reads_last_twelve_complete_months(spark, out):
    store = AwsVcpuStore(spark, str(out))
    store.apply(
        frame(
            spark,
            "aws_usage",
            [line_item("i-0", 25.0, period=month) for month in ("2025-02", "2026-02")],
        ),
        1,
    )
    assert rows(store.read(RUN_DATE), "year", "vcpu_hours") == [(2025, 200.0)]
    store.apply(
        frame(spark, "aws_usage", [line_item("i-0", 0.25, period="2026-02")]), 2
    )
    assert rows(store.read(date(2026, 3, 2)), "year", "vcpu_hours", "vcpus") == [
        (2026, 202.0, 8)
    ]


def test_out_of_order_deliveries_are_applied_exactly_once(spark, out):
    store = AwsVcpuStore(spark, str(out))
    items_df = frame(spark, "aws_usage", [line_item("i-0", 0.25)])
    for delivery_id in (1, 3, 2, 3):
        store.apply(items_df, delivery_id)
    assert rows(store.read(RUN_DATE), "vcpu_hours", "change_kind") == [(6.0, "updated")]
    store.apply(items_df.limit(0), 4)
    assert rows(store.read(RUN_DATE), "vcpu_hours", "change_kind") == [
        (6.0, "unchanged")
    ]


@pytest.mark.parametrize("form", ["plain", "gzip", "landed"])
def test_unclosed_quotes_do_not_consume_subsequent_lines(spark, tmp_path, out, form):
    def build_csv(header: str, record: str) -> bytes:
        truncated_line = f'{record},"{{""note"":""cut'
        content = "\n".join(
            [header, truncated_line, *[record] * 100, truncated_line]
        ).encode()
        return gzip.compress(content) if form == "gzip" else content

    filename = "a.csv.gz" if form == "gzip" else "a.csv"
    files = {
        f"azure/{filename}": build_csv(
            "Date,Quantity,AdditionalInfo", '202601,1,"{""VCPUs"":2}"'
        ),
        f"legacy/year=2026/month=01/{filename}": build_csv(
            "line_item_type,product_code,usage_type,product_instance_type,usage_amount",
            "Usage,AmazonEC2,BoxUsage,m,1",
        ),
        f"vcpu/{filename}": build_csv(LONG_HEADER, "AWS,2025,7,r,AMD,f,1,1"),
    }
    root = write_files(tmp_path / "in", files) + "/"
    line_table = None
    if form == "landed":
        landing.land_csv_files(spark, root, str(tmp_path))
        root = ""
        line_table = f"{tmp_path}/export_lines.parquet"

    azure_df = vcpu_exports.export_azure_vcpus(
        spark, f"{root}azure", str(out), line_table=line_table
    )
    assert rows(azure_df, "vcpu_hours") == [(204.0,)]
    legacy_df = portfolio.export_aws_legacy_portfolio(
        spark, f"{root}legacy", str(out), RUN_DATE, line_table
    )
    assert rows(legacy_df, "total_hours") == [(102,)]
    report_df = vendor_report.build_vendor_report(
        spark, [f"{root}vcpu"], str(out), line_table
    )
    assert set(rows(report_df, "input_rows")) == {(102,)}


def test_reload_adds_partitions_and_columns_and_overwrites_redelivered_partitions(
    spark, tmp_path, out
):
    table = f"line_items_{uuid4().hex}"
    delivered_at = utc("2026-02-01")
    schema = (
        "line_item_id bigint, line_item_usage_account_id string, delivered_at timestamp"
    )
    items = [
        (item_id, "a", delivered_at, "2026", month)
        for item_id, month in ((1, "01"), (1, "01"), (2, "1"), (3, "02"))
    ]
    first_path = write_parquet(
        tmp_path / "first.parquet", f"{schema}, year string, month string", items
    )
    for _ in range(2):
        periods_df = catalog.load_aws_usage(spark, first_path, str(out), table)
        assert rows(periods_df, "month", "row_count", "line_items") == [
            ("01", 2, 1),
            ("02", 1, 1),
            ("1", 1, 1),
        ]

    write_parquet(
        tmp_path / "second/year=2026/month=02/a.parquet",
        schema,
        [(4, "a", delivered_at)],
    )
    write_parquet(
        tmp_path / "second/year=2026/month=03/a.parquet",
        f"{schema}, team string",
        [(5, "a", delivered_at, "x")],
    )
    catalog.load_aws_usage(spark, str(tmp_path / "second"), str(out), table)
    expected = [
        (1, "01", None),
        (1, "01", None),
        (2, "1", None),
        (4, "02", None),
        (5, "03", "x"),
    ]
    assert rows(spark.table(table), "line_item_id", "month", "team") == expected
    with pytest.raises(JobError, match="exists already"):
        catalog.load_aws_usage(spark, first_path, str(tmp_path / "elsewhere"), table)


def test_legacy_reports_are_written_with_merged_schema(spark, tmp_path, out):
    files = {
        "year=2025/month=12/a.csv": "id,cost\n1,\n",
        "year=2026/month=01/b.csv": "Cost,id,a.b/c d,year\n9,2,x,y\n",
    }
    profile_df = catalog.merge_legacy_reports(
        spark, write_files(tmp_path / "legacy", files), str(out)
    )
    assert ("id", 2, 2, 2, "2025-12", "2026-01") in rows(profile_df)
    assert ("cost", 1, 1, 0, "2025-12", "2025-12") in rows(profile_df)
    merged_df = spark.read.parquet(f"{out}/aws_legacy")
    assert merged_df.columns == [
        "Cost",
        "a.b/c d",
        "cost_",
        "id",
        "year_",
        "year",
        "month",
    ]
    assert rows(merged_df) == [
        (None, None, "", "1", None, 2025, 12),
        ("9", "x", None, "2", "y", 2026, 1),
    ]

    empty_line_table = write_parquet(tmp_path / "lines.parquet", "export_lines", [])
    empty_profile_df = catalog.merge_legacy_reports(
        spark, "legacy", str(out), empty_line_table
    )
    assert (rows(empty_profile_df), empty_profile_df.dtypes) == ([], profile_df.dtypes)


def test_profile_columns_handles_wide_headers(spark):
    names = [f"c{i}" for i in range(12_000)]
    path = "legacy/year=2026/month=01/a.csv"
    lines_df = frame(
        spark,
        "export_lines",
        [(path, 1, ",".join([*names, "c1"])), (path, 2, 'x,"",y')],
    )
    profile_df = profile_columns(CsvFiles.from_lines(lines_df))
    assert rows(profile_df, "column_name", "filled") == sorted(
        (name, int(name in ("c0", "c2"))) for name in names
    )
