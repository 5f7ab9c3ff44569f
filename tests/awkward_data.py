"""Generate a small dataset from random combinations of edge-case values.

All data is synthetic, including the deliberately corrupted CSV, JSON and report text.
"""

import csv
import io
import json
from datetime import timedelta
from pathlib import Path
from random import Random

from fleetmeter.plans import azure_usage, benchmark_runs, hosts, perf_counters
from fleetmeter.plans.billing import MACHINE_TYPE_LABEL
from fleetmeter.plans.metrics import (
    CPU_UTILIZATION,
    MEMORY_UTILIZATION,
    TERMINATING_CAPACITY,
    Metric,
)
from fleetmeter.plans.peaks import METRICS_BY_NAMESPACE
from fleetmeter.plans.placement import CONTROL_PLANE_LABELS, SHARED_POOL_PATH
from fleetmeter.sources.tables import SCHEMAS
from tests.support import pairs, utc, write_parquet

ZONES = [
    "us-east-1a",
    "us-east-1b",
    "eu-west-1z",
    "us-east-1",
    "US-EAST-1A",
    "a",
    "zoné",
    "zone-a\n",
    "",
    None,
]
INSTANCE_TYPES = [
    *"m7a.large m6a.2xlarge m7g.large a1.metal g5.xlarge g4ad.xlarge m7i-flex.large m7a .x".split(),
    "",
]
VALID_NUMBERS = [
    "24",
    "2.5",
    "0.125",
    "1.5E2",
    " 8 ",
    "\t3",
    "+4",
    ".5",
    "6.",
    "0",
    "-2.5",
    "-0",
]
INVALID_NUMBERS = [
    "",
    "NaN",
    "Infinity",
    "1,5",
    "1e999",
    "4d",
    "0x10",
    "1_0",
    "٤",
    "1 2",
    "-",
    ".",
]
AZURE_SIZES = [
    "Standard_D2as_v5",
    "Standard_D4ps_v5",
    "Standard_E4-2as_v5",
    "Standard_D2s_v5",
    "Basic_A1",
    "Standard_",
    "_x",
]


class EdgeCaseGenerator(Random):
    """Generate random edge-case rows. Each table has a method of the same name."""

    def pick(self, *choices):
        return self.choice(choices)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def mostly(self, value, *alternatives):
        return value if self.random() < 0.85 else self.pick(*(alternatives or (None,)))

    def number_text(self) -> str:
        return self.mostly(self.choice(VALID_NUMBERS), *INVALID_NUMBERS)

    def time(self, start: str, step_seconds: int, steps: int):
        offset = timedelta(
            seconds=step_seconds * self.randrange(steps),
            microseconds=self.pick(0, 0, -1, 1),
        )
        return utc(start) + offset

    def with_copies(self, records: list) -> list:
        return records + self.choices(records, k=len(records) // 5)

    def json_text(self, document: dict) -> str | None:
        def corrupt(value):
            if isinstance(value, list):
                return [self.mostly(corrupt(item), None, 7, "text") for item in value]
            if isinstance(value, dict):
                fields = {
                    key: corrupt(item)
                    for key, item in value.items()
                    if self.random() > 0.04
                }
                return (
                    fields
                    if self.random() > 0.04
                    else self.pick(None, "text", [fields], 5)
                )
            return value

        text = json.dumps(corrupt(document), indent=self.pick(None, None, 1))
        truncated = text[: self.randrange(len(text))]
        return self.mostly(
            text,
            None,
            truncated,
            f"{text} x",
            text + text,
            f"{text}}}",
            text.replace('"', "'"),
            f" {text}\n",
        )

    def text(self, lines: list[str]) -> str | None:
        sampled = [
            line
            for line in lines + self.choices(lines, k=self.randint(0, 2))
            if self.random() > 0.08
        ]
        newline = self.pick("\n", "\r\n")
        return self.mostly(
            newline.join(sampled) + self.pick("", newline),
            None,
            "",
            newline.join(sampled)[:25],
        )

    def sheet(self, values: dict[str, list[str]]) -> list[str]:
        keys = [*values, *self.choices(list(values), k=2)]
        padding = ("", "", " ", "\t ")
        lines = [
            f"{self.choice(padding)}{key}{self.choice(padding)}: {self.choice(values[key])}{self.choice(padding)}"
            for key in keys
        ]
        return [*lines, "no colon here", ": no key"]

    def aws_usage(self) -> list:
        periods = "2026-01 2026-01 2026-1 2026-02 2025-02 2025-2 2025-01 2025-12 2025-13 x-01".split()
        items = []
        for item_id in range(900):
            year, month = self.choice(periods).split("-")
            items.append(
                {
                    "line_item_id": item_id,
                    "line_item_usage_account_id": self.mostly(
                        self.pick("one", "two"), f"rare-{item_id % 20}"
                    ),
                    "line_item_usage_start_date": self.time("2025-12-30", 86_400, 4),
                    "line_item_line_item_type": self.mostly("Usage", "usage", "Tax"),
                    "line_item_product_code": self.mostly(
                        "AmazonEC2", "AmazonS3", None
                    ),
                    "line_item_usage_type": self.mostly(
                        "USE1-BoxUsage:x", "boxusage", None
                    ),
                    "line_item_availability_zone": self.choice(ZONES),
                    "line_item_resource_id": self.pick(
                        "i-hot", "i-hot", f"i-{item_id % 30}", "I-HOT", "", None
                    ),
                    "product_instance_type": self.mostly(self.choice(INSTANCE_TYPES)),
                    "product_vcpu": self.mostly(self.number_text()),
                    "line_item_usage_amount": self.pick(
                        24.0, 0.5, 2.5, -0.5, -30.0, 0.0, None
                    ),
                    "pricing_purchase_option": self.pick(
                        "Reserved", "Spot", "On-Demand", "spot", "", None
                    ),
                    "delivered_at": self.time("2026-01-14", 86_400, 3),
                    "year": year,
                    "month": month,
                }
            )
        return self.with_copies(items)

    def gcp_billing(self) -> list:
        machine_types = [
            "n2d-standard-8",
            "n2d-highmem-16",
            "n2-custom-8-16384",
            "custom-8-16384",
            "t2a",
            "c4a-standard-4",
        ]

        def make_label():
            key = self.pick(MACHINE_TYPE_LABEL, MACHINE_TYPE_LABEL, "cores", None)
            return self.mostly(
                {
                    "key": key,
                    "value": self.mostly(self.choice(machine_types), "N2-x", "", None),
                }
            )

        def make_row():
            sku = self.pick("N2D Core", "Spot core", "PREEMPTIBLE Core", "Ram", None)
            return {
                "billing_account_id": "account",
                "service": self.mostly(
                    {"description": "Compute Engine"},
                    None,
                    {"description": "compute engine"},
                ),
                "sku": self.mostly({"description": sku}),
                "usage_start_time": self.time(
                    self.pick("2025-02-01", "2026-01-01", "2026-02-01"), 1, 1
                ),
                "location": self.mostly(
                    {"region": self.pick("us-central1", "unknown", "", None)}
                ),
                "resource": self.mostly(
                    {"name": self.pick("vm-1", "VM-1", "vm-2", "", None)}
                ),
                "usage": self.mostly(
                    {"amount_in_pricing_units": self.pick(192.0, 0.25, -8.0, None)}
                ),
                "system_labels": self.mostly(self.some(make_label, 4)),
                "export_time": self.time("2026-02-01", 3_600, 100),
            }

        return self.with_copies([make_row() for _ in range(700)])

    def csv_file(
        self, path: str, values: dict[str, list[str]], columns: list[str]
    ) -> list:
        def format_line(fields: list[str]) -> str:
            buffer = io.StringIO()
            quoting = self.mostly(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
            csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
            return buffer.getvalue()

        def make_record() -> str:
            fields = [
                self.choice(values.get(name.lower(), ['x, "y"', "\\", '"' * 3_000, ""]))
                for name in header
            ]
            return self.mostly(
                format_line(fields),
                "",
                " ",
                format_line(fields[:-2]),
                format_line([*fields, "extra"]),
            )

        header = [
            *columns,
            *self.some(
                lambda: self.pick("note, long", "Note", "note", "", "Year", columns[0]),
                2,
            ),
        ]
        self.shuffle(header)
        lines = [
            self.pick("", "\N{BYTE ORDER MARK}") + format_line(header),
            *self.mostly(self.some(make_record, 50), []),
        ]
        return [
            (path, line_no, text)
            for line_no, text in enumerate(lines, 1)
            if line_no > 1 or self.random() > 0.1
        ]

    def azure_details(self) -> str:
        vcpu_counts = (
            2,
            4,
            8.9,
            0.5,
            -2,
            0,
            0.0,
            "4",
            " 16 ",
            "0",
            "4.0",
            "many",
            "",
            None,
            True,
        )
        details = {
            field: self.choice(vcpu_counts)
            for field in azure_usage.VCPU_FIELDS
            if self.random() < 0.4
        }
        details |= {
            field: self.mostly(self.choice(AZURE_SIZES), "", 0, None)
            for field in azure_usage.SIZE_FIELDS
            if self.random() < 0.7
        }
        text = json.dumps(details)
        return self.mostly(
            text,
            ' "' + text.replace('"', '""') + '" ',
            text[:-1],
            f"{text}x",
            f"[{text}]",
            '"',
            "",
        )

    def export_lines(self) -> list:
        dates = [
            "2026-01-05",
            " 202601",
            "2026/01/99",
            "1/5/2026",
            "01/05/2026 10:00",
            "202502",
            "12/31/2025",
        ]
        azure_values = {
            "usage_date": dates * 2
            + [
                "2025-01-31",
                "2026-1-5",
                "13/1/2026",
                "1/5/2026T10",
                "1/5/26",
                "2026-13",
                "",
            ],
            "category": [
                *["Virtual Machines"] * 6,
                "VIRTUAL MACHINES Licenses",
                "Storage",
                "",
            ],
            "subcategory": ["Dasv5 Series", " ", ""],
            "service": [
                "Microsoft.Compute",
                "microsoft.compute",
                "Microsoft.Storage",
                "",
            ],
            "region": ["eastus", " eastus ", "Ost, Süd", " ", ""],
            "quantity": [self.number_text() for _ in range(60)],
            "info": [self.azure_details() for _ in range(300)],
            "meter": ['D2 "v5"', ""],
            "resource_id": ["/vm/1", " /VM/1 ", "/vm/Ü", "/vm/ü", " ", ""],
        }
        azure_values_by_alias = {
            name.lower(): azure_values[field]
            for field, names in azure_usage.HEADER_ALIASES.items()
            for name in names
        }
        legacy_values = {
            "record_type": ["LineItem"] * 5 + ["Total"],
            "line_item_type": ["Usage"] * 5 + [" Usage"],
            "product_code": ["AmazonEC2"] * 5 + [""],
            "usage_type": ["EU-BoxUsage:x"] * 5 + ["EBS"],
            "availability_zone": ["us-east-1a", "us-east-1b", " ", ""],
            "product_instance_type": INSTANCE_TYPES,
            "resource_id": ["i-1", "i-2", ""],
            "usage_amount": VALID_NUMBERS + INVALID_NUMBERS,
            "purchase_option": ["Spot", "Reserved", "All Upfront", ""],
            "pricing_term": ["Spot", "OnDemand", ""],
            "reserved_instance_arn": ["arn:made-up", " ", "", ""],
        }
        vcpu_values = {
            "cloud": ["AWS"] * 8 + ["aws", " AWS ", " ", ""],
            "year": ["2025"] * 12 + ["2025.9", " 2026", "999", "1e4", "x", ""],
            "month": [*map(str, range(14)), "01", "12.9", "0.9", "Jan"],
            "region": ["us-east-1", "us-east-1", " us-east-1\t", " ", ""],
            "arch": ["Intel", "AMD", "ARM", " ARM ", "amd", ""],
            "family": ["m7a", " m7a", ""],
            "vcpu_hours": VALID_NUMBERS * 3 + INVALID_NUMBERS,
            "vcpus": VALID_NUMBERS + INVALID_NUMBERS,
        }
        lines = []
        for i in range(30):
            aliases = [
                name
                for names in azure_usage.HEADER_ALIASES.values()
                for name in names
                if self.random() < 0.6
            ]
            headers = [self.pick(name, name.upper(), name.lower()) for name in aliases]
            lines += self.csv_file(f"azure/sub/{i}.csv", azure_values_by_alias, headers)
            partition = self.pick(
                *["year=2026/month=01"] * 3, "year=2025/month=12", "year=2026/month=1"
            )
            lines += self.csv_file(
                f"aws_legacy/{partition}/{i}.csv",
                legacy_values,
                [n for n in legacy_values if self.random() > 0.1],
            )
            lines += self.csv_file(
                f"vcpu/{i}.csv",
                vcpu_values,
                [
                    n
                    for n in list(vcpu_values)[: self.pick(7, 8)]
                    if self.random() > 0.03
                ],
            )
        return lines + self.csv_file("vcpu_other/0.csv", vcpu_values, list(vcpu_values))

    def azure_sizes(self) -> list:
        def make_capability():
            return self.mostly(
                {
                    "name": self.pick("vCPUs", "vCPUs", "vcpus", None),
                    "value": self.mostly(self.number_text()),
                }
            )

        names = [
            *AZURE_SIZES,
            f" {AZURE_SIZES[0]} ",
            *(f"size-{i}" for i in range(20)),
            "",
            " ",
            None,
        ]
        return [
            (
                i,
                self.pick("map", "sku", "other"),
                self.choice(names),
                self.mostly(self.number_text()),
                self.mostly(self.some(make_capability, 3)),
            )
            for i in range(120)
        ]

    def ec2_instances(self) -> list:
        def make_tag():
            key = self.pick(
                "Name", "Name", "AutoStop", "AutoStop", "autostop", "team", "", None
            )
            return self.mostly(
                {
                    "key": key,
                    "value": self.pick(
                        "true", "true", "True", 'my "benchmark",\nhost', "", None
                    ),
                }
            )

        return [
            {
                "instance_id": f"i-{i}",
                "account_id": "account",
                "instance_type": self.choice(INSTANCE_TYPES),
                "availability_zone": self.choice(ZONES),
                "state": (
                    "running" if i < 8 else self.pick("running", "pending", "stopped")
                ),
                "state_reason": self.pick("no capacity", "Capacity", "", None),
                "launch_time": utc("2026-01-01"),
                "cpu_options": self.mostly(
                    {"core_count": self.pick(2, None), "threads_per_core": 2}
                ),
                "tags": self.mostly(self.some(make_tag, 5)),
            }
            for i in range(100)
        ]

    def resource_docs(self) -> list:
        def make_timestamp():
            return self.mostly(
                "2026-01-30T04:00:00Z", "2026-02-30T04:00:00Z", "soon", "", None
            )

        def make_instance():
            placement = {"AvailabilityZone": self.choice(ZONES)}
            return {
                "InstanceId": "i-1",
                "InstanceType": self.choice(INSTANCE_TYPES),
                "Placement": placement,
                "State": {"Name": "running"},
            }

        def make_documents() -> dict:
            asset = {
                "name": self.pick("vm-1", "vm-2"),
                "zone": self.pick(
                    "https://x.test/us-west9/zones/us-central1-a",
                    "us-central1-b",
                    "zones/global",
                    "a/",
                ),
                "machineType": self.pick("types/n2d-standard-8", "t2a", "types/"),
                "status": self.pick("RUNNING", "running"),
                "scheduling": {
                    "provisioningModel": self.pick("SPOT", "spot"),
                    "preemptible": self.pick(True, False, "true", 1),
                },
            }
            properties = {
                "hardwareProfile": {"vmSize": self.choice(AZURE_SIZES)},
                "priority": self.pick("Spot", "SPOT", "Regular", None),
                "extended": {
                    "instanceView": {
                        "powerState": {
                            "code": self.pick("PowerState/Running", "stopped")
                        }
                    }
                },
            }
            return {
                "gcp_asset": {"resource": {"data": asset}},
                "azure_resource": {
                    "properties": properties,
                    "type": self.mostly(
                        "Microsoft.Compute/virtualMachines",
                        "microsoft.compute/virtualmachines/extensions",
                    ),
                    "location": self.pick("eastus", "EastUS", "", None),
                },
                "aws_config": {
                    "configuration": {
                        "state": {"name": self.mostly("running", "Running")},
                        "instanceType": self.choice(INSTANCE_TYPES),
                    },
                    "resourceType": self.mostly(
                        "AWS::EC2::Instance", "AWS::EC2::Volume"
                    ),
                    "availabilityZone": self.choice(ZONES),
                },
                "capacity_reservation": {
                    "State": self.mostly("failed", "Failed"),
                    "InstanceType": self.pick(
                        "m7a.large", "r6a.metal", "m7ad.large", "xm7a.large", "m7a"
                    ),
                    "AvailabilityZone": self.choice(ZONES),
                    "TotalInstanceCount": self.pick(4, 2**40, "many", None),
                    "StartDate": make_timestamp(),
                    "EndDate": make_timestamp(),
                },
                "health_event": {
                    "arn": "arn:made-up",
                    "eventTypeCode": self.mostly(
                        "AWS_EC2_INSUFFICIENT_CAPACITY", "OTHER"
                    ),
                    "statusCode": self.pick("open", "upcoming", "Open"),
                    "region": "us-east-1",
                    "startTime": make_timestamp(),
                },
                "ec2_page": {
                    "Reservations": self.some(
                        lambda: {
                            "ReservationId": "r-1",
                            "Instances": self.some(make_instance, 3),
                        },
                        3,
                    )
                },
            }

        payloads = [
            (kind, self.json_text(document))
            for _ in range(150)
            for kind, document in make_documents().items()
        ]
        return [(i, *payload) for i, payload in enumerate(self.with_copies(payloads))]

    def metric_points(self) -> list:
        def make_point(
            metric: Metric, event_time, values: list, num_resources: int = 8
        ):
            resource_id = f"i-{self.pick(*range(num_resources), 500)}"
            series = (
                self.mostly(metric.dimension, "Other"),
                self.mostly(metric.namespace, "Custom"),
                metric.name,
            )
            arrival_time = event_time + timedelta(hours=self.pick(0, 0, 6, 100))
            return (
                resource_id,
                *series,
                event_time,
                self.mostly(self.choice(values)),
                arrival_time,
            )

        peak_metrics = [
            Metric(namespace, name)
            for namespace, names in METRICS_BY_NAMESPACE.items()
            for name in names
        ]
        points = []
        for _ in range(1_500):
            start = self.pick(
                "2026-02-05T11:00", "2026-02-08T22:30", "2026-02-10T09:30"
            )
            points.append(
                make_point(
                    CPU_UTILIZATION, self.time(start, 900, 12), [0.5, 2.0] * 25 + [2.25]
                )
            )
            points.append(
                make_point(
                    MEMORY_UTILIZATION,
                    self.time(start, 150, 60),
                    [70.0, 80.0, 90.0, 95.5],
                )
            )
            boundary_time = self.time("2026-02-09T12:00", 43_200, 3)
            points.append(
                make_point(
                    self.choice(peak_metrics),
                    boundary_time,
                    [0.0, 30.0, 90.0, -5.0, 2.0**31],
                    num_resources=40,
                )
            )
        for _ in range(300):
            points.append(
                make_point(
                    TERMINATING_CAPACITY,
                    self.time("2026-02-09T23:50", 30, 60),
                    [0.0, 1.0, 3.0, -1.0],
                )
            )
        return self.with_copies(points)

    def api_logs(self) -> list:
        def make_event(event_id: int):
            request = {
                "instanceType": self.choice(INSTANCE_TYPES[:4]),
                "availabilityZone": self.pick(*ZONES[:3], "", None),
                "maxCount": 1,
            }
            error = self.pick(
                "Server.InsufficientInstanceCapacity",
                "insufficientinstancecapacity",
                None,
            )
            message = self.json_text(
                {
                    "errorCode": error,
                    "requestParameters": request,
                    "requestID": self.pick("1c6a9", "0"),
                }
            )
            event_time = self.time("2026-02-10T09:30", 1_800, 7)
            event_name = self.mostly("RunInstances", "CreateFleet", None)
            arrival_time = event_time + timedelta(hours=self.pick(0, 6))
            return (
                event_id,
                event_time,
                self.pick("us-east-1", "eu-west-1"),
                event_name,
                message,
                arrival_time,
            )

        return self.with_copies([make_event(event_id) for event_id in range(400)])

    def telemetry_lines(self) -> list:
        def make_row():
            fields = [
                self.pick("3400", "50.25", "0", "1e2", "7.")
                for _ in range(self.pick(5, 6, 6, 6, 7))
            ]
            fields[self.randrange(len(fields))] = self.number_text()
            text = (
                self.mostly("", " ")
                + self.pick("\t", "  ").join(fields)
                + self.pick("", "\r", " sec")
            )
            event_time = self.time("2026-02-09T23:59:20", 1, 80)
            instance_id = f"i-{self.pick(1, 2, 500, self.randrange(60))}"
            arrival_time = event_time + timedelta(hours=self.pick(0, 6))
            return (
                instance_id,
                event_time,
                text,
                self.randint(-1, 8),
                self.pick(0, 4, 8, 48),
                arrival_time,
            )

        return self.with_copies([make_row() for _ in range(500)])

    def image_probes(self) -> list:
        def make_dry_run():
            reply = self.pick("error (DryRunOperation)", "dryrunoperation", None)
            return self.mostly(
                {
                    "instance_type": self.mostly(self.choice(INSTANCE_TYPES)),
                    "exit_code": self.pick(0, 254, 254, None),
                    "reply": reply,
                }
            )

        def make_probe(image: int, order: int):
            details = (self.pick('Linux, "new"', "unknown", None) for _ in range(3))
            state_and_arch = (
                self.pick("available", "available", "pending", None),
                self.mostly("x86_64", "arm64", "%s", None),
            )
            return (
                f"ami-{image}",
                f"region-{order}",
                order,
                *state_and_arch,
                *details,
                self.mostly(self.some(make_dry_run, 4)),
            )

        return self.with_copies(
            [
                make_probe(image, order)
                for image in range(80)
                for order in self.sample(range(12), self.randint(1, 3))
            ]
        )

    def node_dumps(self) -> list:
        def make_container_id():
            return f"{self.randrange(10):012x}{self.pick('', 'aa', 'bb')}"

        def make_pod():
            container_id = self.mostly(
                f"containerd://{make_container_id()}",
                make_container_id(),
                f"docker://{make_container_id()}",
                "containerd://",
                None,
            )
            return self.mostly(
                {
                    "pod_name": self.mostly(
                        f"sysbench-{self.randrange(99)}", "Sysbench", None
                    ),
                    "container_id": container_id,
                }
            )

        def make_cgroup_line():
            entries = [
                *map(str, range(0, 24, 2)),
                "3-4",
                " 7-9 ",
                "11-12",
                "9-7",
                "1-",
                "12345",
                "0099",
                "x:y",
            ]
            cpuset = ",".join(self.some(lambda: self.choice(entries), 3))
            return self.mostly(
                f"/x/cri-containerd-{make_container_id()}.scope:{cpuset}",
                f"{SHARED_POOL_PATH}:{cpuset}",
                SHARED_POOL_PATH,
                f"/y:cri-containerd-{make_container_id()}",
            )

        def make_node(node_id: int):
            keys = [
                *(f"custom.io/ccd-group-{n}" for n in (0, 1, 2, 7, 10, 50, 51, "01")),
                "x/custom.io/ccd-group",
                "customXio/ccd-group-1",
                None,
            ]
            labels = pairs(
                *(
                    (key, self.pick("true", "false", None))
                    for key in self.some(lambda: self.choice(keys), 6)
                )
            )
            labels += self.mostly(
                [], pairs((self.choice(CONTROL_PLANE_LABELS), None)), [None]
            )
            cpus_per_l3 = self.pick(2, 4, 4)
            caches = [
                self.mostly(
                    {
                        "cpu": self.mostly(cpu, 0, None),
                        "l3_id": self.mostly(cpu // cpus_per_l3),
                    }
                )
                for cpu in range(24)
            ]
            cgroup_text = self.text([make_cgroup_line() for _ in range(20)])
            details = (
                self.mostly(labels),
                self.mostly(self.some(make_pod, 14)),
                cgroup_text,
                self.mostly(caches, [], None),
            )
            return f"node-{node_id}", "m7a.large", self.pick("static", None), *details

        return [make_node(node_id) for node_id in range(90)]

    def bench_objects(self) -> list:
        int_strings = [
            "0",
            "1",
            "4",
            "16",
            "64",
            "0256",
            "768",
            "4.0",
            "-4",
            "",
            "9" * 18,
            "9" * 19,
        ]
        timestamps = [
            "01-26-2026_07-04",
            "12-31-2025_23-59",
            "02-30-2026_07-04",
            "01-26-2026_24-00",
            "1-26-2026_07-04",
            "",
        ]
        counts = [
            "0",
            "7",
            "1,000",
            "2,500",
            "30",
            "950",
            "999,999,999,999,999,999",
            "333,333,333,333,333,333",
        ]
        run_info = {
            key: ["m7a-large", "M7A-large", "a: b", ""]
            for key in benchmark_runs.TEXT_KEYS.values()
        }
        run_info |= {
            "CPUS": int_strings,
            "MEM": int_strings,
            "DATE": timestamps,
            "Benchmarks ended at": timestamps,
            "RESULTS": ["/x", "/x", "/x/GROUP-1"],
        }
        host_facts = {key: int_strings for key in hosts.FACT_KEYS.values()} | {
            "Instance type": [
                *INSTANCE_TYPES,
                "m7a.12xlarge",
                "m7a.48xlarge",
                "t3.medium",
                "a.24xlarge.b",
                "t3.nano",
            ],
            "Model name": ["AMD epyc 9654", "EPYC 9R14", "XEON", ""],
            "Flags": ["avx2 avx fpu avx2", "noavx_avx AVX avx512f\tavx10", ""],
            "Kernel": ["6.8.0-1", ""],
            "Java": ["17.0.2", "21", ""],
            "Args": [
                "xlarge",
                "5.xlarge\t2.8xlarge",
                "1.xlarge 01.2xlarge 02.xlarge",
                "0.xlarge",
                "2.huge xlarge",
                "3.",
                "2.2.xlarge",
                "",
            ],
        }
        log_header = {
            "Instance Type": INSTANCE_TYPES,
            "vCPUs": ["4", "4", "8", "0", "x"],
        }
        dgemm_values = {
            "Matrix size": ["4096 x 4096", "4096 x 4096", "4096x4096", "9" * 12],
            "Total iterations": int_strings,
            "Actual duration": ["60 seconds", "0 seconds", "1.5"],
            "Validation": [
                "C[0] = 8192.99",
                "8.192e3",
                "C[0] = 8191.99",
                "C[0] = nan",
                "",
            ],
        }

        def make_rating_line():
            label = self.pick("Tot:", "Avr:", "Tot:", "Avr:", " Tot:", "Tot:9")
            return "  ".join(
                [label, *self.choices(int_strings, k=self.pick(2, 3, 9, 10))]
            )

        def make_counter_line(event: str):
            reading = self.mostly(
                self.choice(counts), "<not supported>", "<not counted>", "1.5", "9" * 19
            )
            return f"  {reading}\t{event}{self.mostly('', ':u', ' (50%)')}"

        events = [
            *perf_counters.EVENTS.values(),
            *perf_counters.OPERATION_EVENTS.values(),
            "cycles",
        ]
        objects = {}
        for run in range(90):
            files = {
                "perf.txt": [make_counter_line(event) for event in events],
                "7zip.txt": self.sheet(log_header) + self.some(make_rating_line, 8),
                "dgemm.txt": self.sheet(dgemm_values),
                "INFO": self.sheet(run_info),
                "host.txt": self.sheet(host_facts),
                "before.lst": self.choices(["a", "b", " b", ""], k=3),
                "after.lst": self.choices(["a", "b", " b", "c", ""], k=4),
            }
            objects |= {
                f"results/run{run}/{name}": self.text(lines)
                for name, lines in files.items()
                if self.random() > 0.1
            }
        segments = [
            "",
            " s p ",
            *"a A b Flames é É Zeta x.FLAME.svg raw.tar.GZ draft. .sh 結果 😀 ～".split(),
        ]
        archives = [
            "m7a_bare_20250407_235959.zip",
            "m7a_bare_20240229_000000.zip",
            "m7a_bare_20250229_000000.zip",
            "a_b_20250407_240000.zip",
            "a_b_c_20250407_000000.zip",
            "a_b_20250407_000000.ZIP",
            "perf.txt",
        ]
        for _ in range(300):
            objects.setdefault(
                "/".join(
                    self.choices(segments, k=self.randint(0, 3))
                    + [self.choice(segments + archives)]
                ),
                None,
            )
        return [
            (key, self.time("2025-12-31", 86_400, 3), self.randrange(1_000), content)
            for key, content in objects.items()
        ]


def write_edge_case_data(data_dir: Path, seed: int) -> str:
    generator = EdgeCaseGenerator(seed)
    for table in SCHEMAS:
        write_parquet(data_dir / f"{table}.parquet", table, getattr(generator, table)())
    return str(data_dir)
