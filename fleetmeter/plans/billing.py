"""Extract virtual machine charges from AWS and GCP billing exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetmeter.functions.machines import aws_family, aws_region
from fleetmeter.functions.pairs import tag_value
from fleetmeter.functions.periods import MonthRange, utc_date
from fleetmeter.functions.text import number
from fleetmeter.operators.parsing import evaluate_once

# VM charges are identified by a usage type substring on AWS and by a label on GCP.
INSTANCE_USAGE_TYPE = "BoxUsage"
MACHINE_TYPE_LABEL = "compute.googleapis.com/machine_spec"

_COLUMN_ALIASES = {
    "line_item_usage_account_id": "account_id",
    "line_item_usage_start_date": "used_at",
    "line_item_line_item_type": "line_item_type",
    "line_item_product_code": "product_code",
    "line_item_usage_type": "usage_type",
    "line_item_availability_zone": "zone",
    "line_item_resource_id": "resource_id",
    "line_item_usage_amount": "hours",
    "product_instance_type": "instance_type",
    "pricing_purchase_option": "purchase_option",
}


def is_instance_charge() -> Column:
    """Check whether a line item bills EC2 instance running time rather than storage or data transfer."""
    return expr(
        f"product_code = 'AmazonEC2' AND contains(usage_type, '{INSTANCE_USAGE_TYPE}')"
    )


def get_ec2_charges(line_items: DataFrame) -> DataFrame:
    """Return instance charges of all line item types with short column names. `year` and `month` remain strings."""
    return line_items.withColumnsRenamed(_COLUMN_ALIASES).filter(is_instance_charge())


def get_ec2_charges_for_months(line_items: DataFrame, months: MonthRange) -> DataFrame:
    """Return instance charges billed in `months`, with `year` and `month` cast to integers."""
    year, month = col("year"), col("month")
    charges = get_ec2_charges(line_items).withColumns(
        {"year": year.try_cast("int"), "month": month.try_cast("int")}
    )
    return charges.filter(months.hold_month(year, month))


def get_ec2_usage(line_items: DataFrame, months: MonthRange) -> DataFrame:
    """Return `Usage` line items for instances with a positive `vcpus` count, adding `region` and `family`."""
    usage = get_ec2_charges_for_months(line_items, months).filter(
        "line_item_type = 'Usage'"
    )
    with_vcpus = evaluate_once(usage, vcpus=number(col("product_vcpu"))).filter(
        "vcpus > 0"
    )
    return with_vcpus.withColumns(
        {"region": aws_region(col("zone")), "family": aws_family(col("instance_type"))}
    )


def get_compute_engine_charges(
    billing: DataFrame, months: MonthRange | None = None
) -> DataFrame:
    """Compute Engine rows with their nested fields flattened; `machine_type` is null unless it is a VM's."""
    charges = billing.filter("service.description = 'Compute Engine'")
    start_time = col("usage_start_time")
    if months:
        charges = charges.filter(months.hold_time(start_time))
    usage_date = utc_date(start_time)
    return charges.select(
        F.year(usage_date).alias("year"),
        F.month(usage_date).alias("month"),
        expr("location.region"),
        expr("resource.name AS vm_name"),
        tag_value(col("system_labels"), MACHINE_TYPE_LABEL).alias("machine_type"),
        expr("sku.description AS sku"),
        expr("usage.amount_in_pricing_units AS amount"),
    )
