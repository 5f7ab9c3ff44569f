"""Unit tests for the column expression helpers."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetmeter.functions import machines, periods, text
from fleetmeter.functions.choices import case_when, map_lookup
from fleetmeter.functions.pairs import deduplicate_by_key, tag_keys, tag_value
from tests.support import frame, pairs, rows, utc

AWS_VENDORS = {
    "ARM": "a1 m7g c7gn g5g x2gd is4gen t4g c8g a1.metal m7g.large".split(),
    "AMD": "m7a g4ad hpc7a m5ad r8a m7a.2xlarge".split(),
    "Intel": [
        *"g4dn g5 m7i-flex u-6tb1 p5 trn1 inf2 m7i.2xlarge a1x M7A".split(),
        "",
        None,
    ],
}
GCP_TYPES = {
    "n2d-standard-8": ("n2d", "AMD", 8),
    "n2-custom-8-16384": ("n2", "Intel", 8),
    "custom-8-16384": ("custom", "Intel", 2),
    "e2-medium": ("e2", "Intel", 2),
    "a2-highgpu-1g": ("a2", "Intel", 2),
    "c4a-standard-4": ("c4a", "ARM", 4),
    "t2a-standard-1": ("t2a", "ARM", 1),
    "t2d-standard-4": ("t2d", "AMD", 4),
    "m1-ultramem-160": ("m1", "Intel", 160),
    "foo": ("other", "Intel", 2),
}
AZURE_SIZES = {
    "Standard_D2as_v5": ("D2as", "AMD"),
    "Standard_D2ps_v5": ("D2ps", "ARM"),
    "Standard_D2s_v5": ("D2s", "Intel"),
    "Standard_E4-2as_v5": ("E4-2as", "AMD"),
    "Standard_HB120rs_v3": ("HB120rs", "Intel"),
    "Standard_NC24ads_A100_v4": ("NC24ads", "AMD"),
    "Standard_D2AS_v5": ("D2AS", "Intel"),
    "Basic_A1": ("Basic", "Intel"),
    "Standard_": ("other", "Intel"),
    None: ("other", "Intel"),
}


@pytest.fixture
def check(spark):
    """Assert that column functions map each input string to its expected value, or tuple of values."""

    def assert_outputs(expected: dict, *functions) -> None:
        input_df = frame(spark, "given string", [(value,) for value in expected])
        result_cols = (
            function(F.col("given")).alias(f"result_{i}")
            for i, function in enumerate(functions)
        )
        actual = {
            row[0]: row[1:] if len(functions) > 1 else row[1]
            for row in rows(input_df.select("given", *result_cols))
        }
        assert actual == expected

    return assert_outputs


def test_number_parses_only_finite_decimals(check):
    valid = {"1.5E4": 15_000.0, " -2.\t": -2.0, "+.5": 0.5, "7\n": 7.0}
    invalid = ["1,5", "NaN", "inf", "1e999", "4d", "0x1p3", "1 2", ".", "", None]
    check(valid | dict.fromkeys(invalid), text.number)


def test_parses_integer_whole_and_truncated_numbers(check):
    expected = {
        "007": (7, 7, 7),
        " -4 ": (-4, None, -4),
        "4.0": (None, None, 4),
        "-0.9": (None, None, 0),
        "4\n": (4, None, 4),
        "9" * 19: (None, None, None),
    }
    check(expected, text.integer, text.whole_number, text.truncated_number)


def test_trims_only_ascii_whitespace(check):
    check(
        {
            "\t\v\f a b\r\n": "a b",
            "\N{NO-BREAK SPACE}a": "\N{NO-BREAK SPACE}a",
            " ": "",
            None: None,
        },
        text.trimmed,
    )


def test_only_asterisk_is_a_wildcard(check):
    expected = {
        "m6a._%\\": True,
        "x\n6a._%\\y": True,
        "m6ax_%\\": False,
        "m6a.xx\\": False,
        None: None,
    }
    check(expected, lambda col: text.matches_wildcard(col, "*6a._%\\*"))


def test_aws_region_strips_zone_suffix(check):
    expected = {
        "us-east-1a": "us-east-1",
        "us-east-1": "us-east-1",
        "ab": "a",
        "1A": "1A",
        "": "",
        None: None,
    }
    check(expected, machines.aws_region)


def test_aws_vendors(check):
    check(
        {name: vendor for vendor, names in AWS_VENDORS.items() for name in names},
        machines.aws_vendor,
    )


def test_gcp_machine_types(check):
    check(GCP_TYPES, machines.gcp_family, machines.gcp_vendor, machines.gcp_vcpus)


def test_azure_sizes(check):
    check(AZURE_SIZES, machines.azure_family, machines.azure_vendor)


def test_vendor_functions_in_sql(spark, check):
    machines.register_sql_functions(spark)
    expected_aws = {
        name: vendor for vendor, names in AWS_VENDORS.items() for name in names
    }
    check(expected_aws, lambda _: expr("aws_vendor(given)"))
    check(
        {name: specs[1] for name, specs in GCP_TYPES.items()},
        lambda _: expr("gcp_vendor(given)"),
    )
    check(
        {name: specs[1] for name, specs in AZURE_SIZES.items()},
        lambda _: expr("azure_vendor(given)"),
    )


def test_extracts_year_and_month_from_mixed_date_formats(check):
    august_dates = [
        "2025-08-01T00:00:00Z",
        "08/01/2025",
        " 8/1/2025\t",
        "20250801",
        "2025/08",
        "8/99/2025 00:00",
    ]
    invalid = [
        "2025-99",
        "2025-8-1",
        "8/1/25",
        "13/1/2025",
        "8/1/2025T00",
        "junk",
        "",
        None,
    ]
    expected = (
        dict.fromkeys(august_dates, (2025, 8))
        | {"202511": (2025, 11)}
        | dict.fromkeys(invalid, (None, None))
    )
    extractors = (
        lambda col, i=i: periods.extract_year_and_month(
            periods.extract_date_prefix(col)
        )[i]
        for i in (0, 1)
    )
    check(expected, *extractors)


def test_iso_time_requires_timezone_and_valid_date(check):
    valid = dict.fromkeys(
        ["2026-01-30T04:00:00Z", "2026-01-30T05:00:00.0+01:00"], utc("2026-01-30T04:00")
    )
    check(
        valid
        | dict.fromkeys(
            ["2026-02-30T04:00:00Z", "2026", "now", "0000-01-01T00:00:00Z"]
        ),
        periods.iso_time,
    )


def test_completed_months_cross_year_boundary():
    assert periods.MonthRange.completed(date(2026, 1, 31), 1) == periods.MonthRange(
        utc("2025-12-01"), utc("2025-12-01")
    )
    assert periods.MonthRange.completed(date(2026, 2, 1)) == periods.MonthRange(
        utc("2025-02-01"), utc("2026-01-01")
    )


def test_periods_are_aligned_to_the_epoch(check):
    expected = {
        "2026-02-10T23:59:59.999999Z": (utc("2026-02-10T23:30"), date(2026, 2, 10)),
        "1969-12-31T23:59:59.5Z": (utc("1969-12-31T23:30"), date(1969, 12, 31)),
    }
    check(
        expected,
        lambda col: periods.period_start(
            periods.iso_time(col), periods.HALF_HOUR_SECONDS
        ),
        lambda col: periods.utc_date(periods.iso_time(col)),
    )


def test_case_when_and_map_lookup(check):
    check(
        {"ab": ("first", 1), "b": ("second", None), None: ("neither", None)},
        lambda col: case_when(
            [(col.contains("a"), "first"), (col.contains("b"), "second")], "neither"
        ),
        lambda col: map_lookup(col, {"ab": 1}),
    )


def test_duplicate_tag_keys_keep_first_value_even_if_null(spark):
    tags = [
        None,
        *pairs(("b", None), (None, "x"), ("a", "2"), ("b", "late"), ("a", "1")),
    ]
    instances_df = frame(
        spark,
        "ec2_instances",
        [{"instance_id": "1", "tags": tags}, {"instance_id": "2"}],
    )
    column = F.col("tags")
    result_df = instances_df.select(
        "instance_id",
        tag_value(column, "b"),
        tag_keys(column),
        deduplicate_by_key(column),
    )
    assert rows(result_df) == [
        ("1", None, ["b", "a"], pairs(("a", "2"), ("b", None))),
        ("2", None, [], None),
    ]
