"""Factories for synthetic source table rows, with typical defaults that tests can override."""

from fleetmeter.plans.billing import MACHINE_TYPE_LABEL
from tests.support import pairs, utc


def line_item(
    resource_id: str,
    hours: float,
    instance_type="m7a.2xlarge",
    vcpus="8",
    period="2026-01",
    **overrides,
) -> dict:
    return {
        "line_item_line_item_type": "Usage",
        "line_item_product_code": "AmazonEC2",
        "line_item_usage_type": "BoxUsage",
        "line_item_availability_zone": "us-east-1a",
        "line_item_resource_id": resource_id,
        "line_item_usage_amount": hours,
        "product_instance_type": instance_type,
        "product_vcpu": vcpus,
        "year": period[:4],
        "month": period[5:],
    } | overrides


def gcp_charge(
    name: str, machine_type: str, amount: float, sku="Instance Core", **overrides
) -> dict:
    return {
        "service": {"description": "Compute Engine"},
        "sku": {"description": sku},
        "usage_start_time": utc("2026-01-31T23:59"),
        "location": {"region": "us-central1"},
        "resource": {"name": name},
        "usage": {"amount_in_pricing_units": amount},
        "system_labels": pairs((MACHINE_TYPE_LABEL, machine_type)),
    } | overrides


def azure_vm(size: str, location: str, state="running") -> dict:
    instance_view = {"instanceView": {"powerState": {"code": f"PowerState/{state}"}}}
    properties = {"hardwareProfile": {"vmSize": size}, "extended": instance_view}
    return {
        "type": "Microsoft.Compute/virtualMachines",
        "location": location,
        "properties": properties,
    }


def instance(
    identifier: str, instance_type="m7a.xlarge", state="running", name=None, **overrides
) -> dict:
    return {
        "instance_id": identifier,
        "instance_type": instance_type,
        "state": state,
        "tags": pairs(("Name", name)),
    } | overrides


def sample(
    resource_id: str,
    metric: str,
    timestamp: str,
    value: float | None,
    received_at="2026-02-10T12:00",
) -> tuple:
    namespace = {"mem": "CWAgent", "Gro": "AWS/AutoScaling"}.get(metric[:3], "AWS/EC2")
    dimension = "AutoScalingGroupName" if metric.startswith("Group") else "InstanceId"
    return (
        resource_id,
        dimension,
        namespace,
        metric,
        utc(timestamp),
        value,
        utc(received_at),
    )


def csv_lines(path: str, *lines: str) -> list[tuple]:
    return [(path, line_number, line) for line_number, line in enumerate(lines, 1)]
