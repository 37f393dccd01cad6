"""Generate a small synthetic inventory for the tests by randomly sampling edge-case values.

Only the tables' guaranteed constraints hold: primary keys are unique and non-null, and snapshot
rows or export records with the same key are exact duplicates. Any other value may be null,
duplicated or a dangling foreign key.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from stocktake.jobs.imports import EXPORT_HEADER
from stocktake.sources.schemas import TABLE_SCHEMAS

DEVICE_KEYS = [-(2**63), -5, 0, *range(1, 70), 2**63 - 1]

TEXTS = [
    *(
        "",
        " ",
        " pad ",
        "NULL",
        "a | b",
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\r\nlf",
        "\\",
        "%_",
    ),
    *(
        "\ttab",
        "\u00a0",
        "Émile",
        "émile",
        "\uff5e",
        "\U0001f600",
        "#x",
        "nas",
        " NAS ",
        "10",
    ),
]
TITLES = "Alpha, alpha ,ALPHA,beta,Gamma,ÉCLAIR,éclair,\tbeta,, ,a|b".split(",")
VERSIONS = [
    "1.2",
    "1.2.0",
    "01.2",
    "1.10",
    "1.9",
    "2.1-rc1",
    "",
    "1.2.3.4.5",
    "1234567890",
    "3\n",
]
FILESYSTEMS = [
    *(
        "/dev/a",
        "/dev/A",
        "",
        "tmpfs",
        "\\one",
        "\\\\nas\\x",
        "\\\\NAS.corp.test\\",
        "\\\\nas",
    ),
    *(
        "nas:/x",
        "nas:/",
        "10.0.0.1:/v",
        "-bad:/v",
        "h1:/a\nb",
        "h2.x:/a",
        "h3:/a",
        "C:/data",
    ),
]
FILESYSTEM_TYPES = [
    "ext4",
    "EXT4",
    " ext4",
    "NTFS",
    "nfs",
    "NFS4",
    "cifs",
    "tmpfs",
    "",
    "vmfs",
]
PATHS = ["C:\\", "C:\\", "\\\\s\\x", "\\\\s\\c:", "/", ""]
SIZES = [0, 511, 512, 1024, 1536, 2560, -512, -1536, 10**12]
ADDRESSES = [
    *(
        "10.0.0.1",
        "10.0.0.1/24",
        "10.0.0.15/28",
        "10.0.0.0/31",
        "10.0.1.7/16",
        "10.9.0.3/8",
    ),
    *(
        "0.0.0.0/0",
        "255.255.255.255/1",
        "10.0.0.2/32",
        "10.1.255.255/15",
        "10.0.0.256",
        "1",
    ),
    *(
        "010.0.0.1",
        "10.0.0.1/33",
        "10.0.0.1/08",
        "10.0.0.9\n",
        "10.0.0.1/",
        "/24",
        "",
        "::1",
    ),
    *(
        "fd00::1",
        "fd00::1/64",
        "FD00::1",
        "a.*",
        "é\U0001f600",
        " 10",
        "1.1.1.1",
        "]^-\\",
    ),
]
ALIAS_NAMES = [f"n{number}" for number in range(40)]

# Some of these fall in the daylight saving time gap of the tests' time zone.
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 45),
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 3, 31, 23, 30),
    datetime(2025, 6, 23, 23),
]
OFFSETS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (0, 30, 60, 90, 150)
    for micros in (0, 0, 1, -1)
]
RUN_TIMES = [
    datetime(2025, 1, 6),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30, 0, 500_000),
    datetime(2025, 4, 1),
    datetime(2025, 6, 24),
]
DATES = [
    date(2024, 2, 29),
    date(2025, 3, 31),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(2026, 9, 1),
]
COSTS = [
    Decimal(text)
    for text in ("0", "0.01", "-0.05", "100", "-100.01", "9999999999999999.99")
]

LOOKUP_KINDS = (
    "vendor os oseoleos hardware partmodel building room rack dnszone Vendor".split()
)

# A (valid values, invalid values) pair for each field of an export record.
EXPORT_FIELDS = [
    (["1", "2", "003", '"4"', "9" * 18], ["", "-1", " 1", "1" * 19, "١"]),
    (
        ["", '""', "2025-03-09 02:30:00", '"2024-02-29 23:59:59"'],
        [
            "2025-02-29 00:00:00",
            "2025-01-01 24:00:00",
            "2025-01-01 00:00:60",
            "2025-01-01",
        ],
    ),
    (
        ["", '""', " x ", '"a,""b"""', "\\", '"é\r\n"', '""""'],
        ['a"b', '"a"b', '"a', "a\nb"],
    ),
    (["", "true", "FALSE", '"True"'], ["yes", "1", "true "]),
    (["", "8", "0.50"], ["1.", ".5", "1e3", "-1", "NaN", '"8\n"']),
    (["", "2024-02-29", "1582-10-10"], ["2023-02-29", "2024-2-9", "0000-01-01"]),
    (
        ["", '""', "plain", '",\n,"', '"' + 'long "" ' * 3000 + '"'],
        ["x\n", "a,b", '"open'],
    ),
]


class _RowSampler(random.Random):
    def value(self, pool):
        """Return a random value from the pool, or null with 10% probability."""
        return self.choice(pool) if self.random() > 0.1 else None

    def rows(self, count: int, **pools) -> list[dict]:
        return [
            {name: self.value(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def keyed(self, key: str, keys, **pools) -> list[dict]:
        return [
            {key: value, **row}
            for value, row in zip(keys, self.rows(len(keys), **pools))
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def _lookup_keys(kind: str) -> list[int]:
    """Mostly entries of the kind, but also one of another kind and one that does not exist."""
    base_key = 100 * (LOOKUP_KINDS.index(kind) + 1)
    return [
        base_key,
        base_key,
        base_key,
        base_key + 1,
        base_key + 1,
        base_key + 2,
        1000,
        9999,
    ]


def _generate_lookups(sampler: _RowSampler) -> list[dict]:
    return [
        {**row, "kind": kind}
        for index, kind in enumerate(LOOKUP_KINDS, start=1)
        for row in sampler.keyed(
            "lookup_pk",
            range(100 * index, 100 * index + 12),
            name=["z", "Z"] if kind == "dnszone" else TEXTS,
            vendor_fk=_lookup_keys("vendor"),
            category_name=TEXTS,
            type_id=[1, 1, 1, 2],
            size=[1.0, 2.5, float("nan"), float("inf")],
            rack_row=TEXTS,
            os_fk=_lookup_keys("os"),
            version=["1", "2", ""],
            eol=DATES,
            eos=DATES[2:],
        )
    ]


def _generate_devices(sampler: _RowSampler) -> list[dict]:
    string_pools = {
        field.name: TEXTS
        for field in TABLE_SCHEMAS["devices"]
        if field.dataType.simpleString() == "string"
    }
    identifiers = [
        "N/A",
        " Unknown",
        "",
        " ",
        *(f"{prefix}{n}" for n in range(40) for prefix in ("s", " S")),
    ]
    float_values = [0.0, -0.0, 0.5, 8.0, 4096.0, -1.0, float("nan"), float("inf")]
    pools = string_pools | {
        "last_edited": [
            *TIMESTAMPS,
            datetime(2025, 6, 1),
            datetime(2025, 3, 9, 2, 0, 0, 1),
        ],
        "name": [*TEXTS, "h1", "H2", "h3 "],
        "in_service": [True, True, True, False],
        "service_level": ["Production", "QA", "qa", ""],
        "type": ["physical", "physical", "virtual", "virtual", "Virtual"],
        "serial_no": identifiers,
        "asset_no": identifiers,
        "virtual_host": [True, False],
        "network_device": [True, False],
        "total_cpus": [0, 1, 2, 4, -1],
        "core_per_cpu": [0, 4, 8],
        "cpu_speed": float_values,
        "threads_per_core": [1, 2, 4],
        "ram": float_values,
        "ram_size_type": ["GB", "gb", "MB", "TB"],
        "os_name": ["L", "l", ""],
        "os_version": ["1", "2", "", " "],
        "bios_release_date": [
            *DATES,
            date(1, 1, 1),
            date(1582, 10, 10),
            date(9999, 12, 31),
        ],
        "os_fk": _lookup_keys("os"),
        "hardware_fk": _lookup_keys("hardware"),
        "storage_room_fk": _lookup_keys("room"),
        "calculated_rack_fk": _lookup_keys("rack"),
        "calculated_room_fk": _lookup_keys("room"),
        "calculated_building_fk": _lookup_keys("building"),
        "host_device_fk": [*DEVICE_KEYS, 404],
    }
    return sampler.keyed("device_pk", DEVICE_KEYS, **pools)


def _generate_dns_records(sampler: _RowSampler) -> list[dict]:
    hosts = [address.split("/")[0] for address in ADDRESSES]
    separators = ["", "", " ", ".", ":", "9", "x", "\n", "é"]
    txt_contents = [
        "".join(
            sampler.choice(pool)
            for pool in (separators, hosts, separators, hosts, separators)
        )
        for _ in range(40)
    ]
    targets = [f"{name}.{zone}" for name in ALIAS_NAMES for zone in ("z", "Z.")]
    shared_pools = {"name": ALIAS_NAMES, "dnszone_fk": _lookup_keys("dnszone")}
    rows = [
        *sampler.rows(
            80, content=[*targets, "", ".", "n1.z.."], type=["CNAME"], **shared_pools
        ),
        *sampler.rows(
            14, content=[*hosts, "10.7.7.7"], type=["A", "AAAA", "a"], **shared_pools
        ),
        *sampler.rows(
            40,
            content=[*txt_contents, "1.1.1.1.1 1.1.1.1"],
            type=["TXT"],
            **shared_pools,
        ),
    ]
    return [
        {**row, "dnsrecord_pk": key}
        for key, row in enumerate(sampler.with_copies(rows))
    ]


def _generate_snapshots(sampler: _RowSampler) -> list[dict]:
    pools = {
        "name": TEXTS,
        "in_service": [True, False],
        "service_level": ["Production", "QA"],
        "os_name": ["L", ""],
        "os_version": ["1", "2"],
        "total_cpus": [1, 2],
    }
    rows = []
    for device_pk in [*DEVICE_KEYS[:60], 404]:
        (state,) = sampler.rows(1, **pools)
        for run_time in RUN_TIMES:
            changed_column = sampler.choice(list(pools))
            (updates,) = sampler.rows(
                1,
                last_edited=TIMESTAMPS,
                capacity=[5000],
                free_capacity=[-10, 100, 100, 4000],
                **{changed_column: pools[changed_column]},
            )
            state = state | updates
            if sampler.random() < 0.8:
                rows.append({"device_pk": device_pk, "snapshot_at": run_time, **state})
    return sampler.with_copies(rows)


def _generate_export_records(sampler: _RowSampler) -> list[dict]:
    headers = {
        "team-a-20250309023000.csv": EXPORT_HEADER,
        "team-a-20250101000000.csv": EXPORT_HEADER,
        "team-a-20250401000000.csv": None,
        "Team-a-20250101000000.csv": EXPORT_HEADER + " ",
        "team-a-20250230000000.csv": EXPORT_HEADER,
        "team-a-20250101240000.csv": "<html>",
        "-20250101000000.csv": EXPORT_HEADER,
        "team-a-20250101000000.CSV": EXPORT_HEADER,
        "team-a-20250101000000.csv\n": EXPORT_HEADER,
        "a\nb-20250101000000.csv": EXPORT_HEADER,
    }

    def generate_record() -> str:
        fields = [
            sampler.choice(pools[sampler.random() < 0.08]) for pools in EXPORT_FIELDS
        ]
        return ",".join(fields[: sampler.choice([7] * 12 + [0, 6])])

    rows = [
        ("only-header.csv", 0, EXPORT_HEADER),
        ("below-zero.csv", -1, generate_record()),
    ]
    for file_name, header in headers.items():
        rows += [(file_name, 0, header)] if header else []
        record_numbers = sampler.sample(range(1, 30), sampler.randint(9, 25))
        rows += [(file_name, number, generate_record()) for number in record_numbers]
    return sampler.with_copies(
        [dict(zip(TABLE_SCHEMAS["export_records"].names, row)) for row in rows]
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, deterministically for a given seed."""
    sampler = _RowSampler(seed)
    device_fks = [*DEVICE_KEYS[:55], DEVICE_KEYS[-1], 404, *[1] * 20]
    times = [timestamp + offset for timestamp in TIMESTAMPS for offset in OFFSETS]
    kinds = [
        *["software"] * 6,
        "service",
        "service",
        "appcomp",
        "networkshare",
        "device_part",
        "X",
    ]
    discoveries = sampler.rows(
        1200,
        device_fk=device_fks,
        name=TITLES,
        version=VERSIONS,
        partmodel_fk=_lookup_keys("partmodel"),
        seen_at=times,
    )
    device_resources = sampler.rows(
        260,
        device_fk=device_fks[:-15],
        resource_fk=[*range(12), *range(220)],
        relation=["mountpoint", "MountPoint", "mountpoint ", "database"],
    ) + sampler.rows(
        60,
        device_fk=device_fks[:-15],
        resource_fk=range(22),
        relation=["purchaselineitem", "PurchaseLineItem"],
    )
    return {
        "devices": _generate_devices(sampler),
        "lookups": _generate_lookups(sampler),
        "dns_records": _generate_dns_records(sampler),
        "device_snapshots": _generate_snapshots(sampler),
        "export_records": _generate_export_records(sampler),
        "device_resources": sampler.with_copies(device_resources),
        "discoveries": sampler.with_copies(
            [
                dict(row, kind=sampler.choice(kinds), received_at=sampler.choice(times))
                for row in discoveries
            ]
        ),
        "mountpoints": sampler.keyed(
            "mountpoint_pk",
            range(200),
            device_fk=device_fks,
            mountpoint=PATHS,
            label=PATHS,
            filesystem=[*FILESYSTEMS, *[None] * 6],
            fstype_name=FILESYSTEM_TYPES,
            capacity=SIZES,
            free_capacity=SIZES,
        ),
        "ip_addresses": sampler.keyed(
            "ipaddress_pk",
            range(90),
            device_fk=device_fks,
            ip_address=ADDRESSES,
            label=TEXTS,
        ),
        "cloud_instances": sampler.keyed(
            "cloudinstance_pk",
            range(50),
            device_fk=[*device_fks[:-15], *[404] * 10],
            vendor_fk=_lookup_keys("vendor"),
            account=["a", "A", ""],
            service_name=["compute"],
            instance_id=TEXTS,
            instance_name=TEXTS,
            instance_type=["small"],
            status=["running", "Running", "STOPPED", "terminated", " running", ""],
            location=["east", "west"],
            notes=TEXTS,
        ),
        "purchases": sampler.keyed(
            "purchase_pk",
            range(30),
            po_date=DATES,
            cost=COSTS,
            order_no=["PO1", "PO2", ""],
            cc_code=["007", "7"],
            cc_description=["b", "a", "B", ""],
        ),
        "purchase_lines": sampler.keyed(
            "purchaselineitem_pk", range(20), purchase_fk=[*range(12), 404], cost=COSTS
        ),
    }
