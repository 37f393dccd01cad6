"""Hand-computed test cases that catch bugs shared by a query and its reference SQL."""

from datetime import date
from decimal import Decimal

from stocktake.plans import listings, report
from stocktake.plans.report.counts import COUNT_COLUMNS
from stocktake.plans.report.storage import sum_storage
from stocktake.sources.inventory import Inventory
from tests.support import make_records, sorted_rows, write_tables

MOUNT_COLUMNS = "mountpoint label filesystem fstype_name capacity free_capacity"
LOCAL_DRIVE = ("C:\\", "C:\\", None, "NTFS", 2560, 511)
NETWORK_SHARE = ("\\\\s\\x", "\\\\s\\x", "\\\\s\\x", "cifs", 2048, 1024)


def make_mount_tables(mounts_by_device: dict[int, list[tuple]]) -> dict:
    """Build the input tables for devices that own, and are linked to, the given mounts."""
    pairs = [
        (device, mount)
        for device, mounts in mounts_by_device.items()
        for mount in mounts
    ]
    return {
        "devices": [{"device_pk": device} for device in mounts_by_device],
        "mountpoints": make_records(
            f"mountpoint_pk device_fk {MOUNT_COLUMNS}",
            *((key, device, *mount) for key, (device, mount) in enumerate(pairs)),
        ),
        "device_resources": make_records(
            "device_fk resource_fk relation",
            *((device, key, "MountPoint") for key, (device, _) in enumerate(pairs)),
        ),
    }


def test_local_disk_count_requires_non_remote_type_and_filesystem(spark, tmp_path):
    filesystems = [
        ("/dev/a", "ext4"),
        ("tmpfs", "tmpfs"),
        ("\\x", "ntfs"),
        ("\\\\x", "ntfs"),
        ("n:/v", "NFS"),
        ("/dev/b", None),
        (None, "NTFS"),
    ]
    tables = make_mount_tables(
        {1: [(None, None, *fs, None, None) for fs in filesystems], 2: []}
    )
    counts_df = report.discovery_counts(spark, write_tables(tmp_path, **tables))
    assert counts_df.columns == ["device_pk", *COUNT_COLUMNS]
    assert sorted_rows(counts_df) == [
        (1, 0, 0, 0, 3, 7, 0, 0),
        (2, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_network_shares_keep_duplicates_and_empty_names_but_skip_nulls(spark, tmp_path):
    names_by_device = {1: ["b", None, "a", "b"], 2: [None], 3: [""], 4: ["", "", "a"]}
    shares = [
        {"device_fk": device, "kind": "networkshare", "name": name}
        for device in names_by_device
        for name in names_by_device[device]
    ]
    result_df = report.network_shares(spark, write_tables(tmp_path, discoveries=shares))
    assert sorted_rows(result_df) == [
        (1, "a | b | b"),
        (2, None),
        (3, ""),
        (4, " |  | a"),
    ]


def test_windows_storage_requires_local_drive_and_rounds_before_subtracting(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        **make_mount_tables(
            {1: [LOCAL_DRIVE], 2: [NETWORK_SHARE], 3: [LOCAL_DRIVE, NETWORK_SHARE]}
        ),
    )
    assert sorted_rows(report.windows_storage(spark, data_dir)) == [
        (1, 3, 0, 0, 0, "WIN"),
        (3, 3, 0, 2, 1, "WIN"),
    ]
    assert sorted_rows(report.storage_summary(spark, data_dir))[0] == (
        1,
        "WIN",
        3,
        3,
        0,
    )


def test_unix_storage_deduplicates_disks_by_case_sensitive_fstype(spark, tmp_path):
    fstypes = {"/": "ext4", "/bind": "ext4", "/x": "EXT4"}
    tables = make_mount_tables(
        {
            1: [
                (path, None, "/dev/a", fstype, 1024, 0)
                for path, fstype in fstypes.items()
            ],
            2: [("/", None, "/dev/a", None, None, None)],
            3: [(None, "x", "/dev/a", "ext4", 1024, 0)],
        }
    )
    assert sorted_rows(
        report.unix_storage(spark, write_tables(tmp_path, **tables))
    ) == [
        (1, 2, 0, 0, 0, "NIX"),
        (2, 0, 0, 0, 0, "NIX"),
    ]


def test_sum_storage_rounds_total_unless_truncate_each_is_set(spark, tmp_path):
    sizes = enumerate([2, 2, 2, 2, 2, 502])
    mounts = make_mount_tables(
        {1: [("/", None, "/dev/a", "xfs", size, free) for free, size in sizes]}
    )
    inventory = Inventory(spark, write_tables(tmp_path, **mounts))
    for truncate_each, expected in ((False, 1), (True, 0)):
        storage_df = sum_storage(
            inventory.mountpoints, inventory.device_resources, truncate_each
        )
        assert sorted_rows(storage_df, "local_size_gb") == [(expected,)]


def test_mounted_filesystems_are_deduplicated(spark, tmp_path):
    names = ["/dev/b", "/dev/a", "/dev/a", None]
    tables = make_mount_tables(
        {1: [("/", None, name, None, None, None) for name in names]}
    )
    result_df = report.mounted_filesystems(spark, write_tables(tmp_path, **tables))
    assert sorted_rows(result_df) == [(1, "/dev/a | /dev/b")]


def test_ip_dns_summary_matches_substrings_once_per_record_in_known_zone(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        lookups=make_records("lookup_pk kind name", (9, "dnszone", "z")),
        ip_addresses=make_records(
            "ipaddress_pk device_fk ip_address label",
            (1, 1, "10.0.0.1", "eth0"),
            (2, 1, "10.9.9.9", "eth1"),
            (3, 2, "fd00::7", None),
        ),
        dns_records=make_records(
            "dnsrecord_pk name content dnszone_fk",
            (1, "b", "110.0.0.15", 9),
            (2, "a", "10.0.0.1", 9),
            (3, "twice", "fd00::7 fd00::7", 9),
            (4, "homeless", "fd00::7", None),
        ),
    )
    assert sorted_rows(report.ip_dns_summary(spark, data_dir)) == [
        (1, "10.0.0.1/32 | 10.0.0.1/32", "eth0 | eth0", "a.z | b.z"),
        (2, "fd00::7/128", None, "twice.z"),
    ]


def test_cpu_parts_require_model_and_vendor_from_any_cpu(spark, tmp_path):
    parts = [(1, 1), (1, 1), (1, 2), (1, 3), (2, 2)]
    data_dir = write_tables(
        tmp_path,
        lookups=make_records(
            "lookup_pk kind name type_id vendor_fk",
            (1, "partmodel", "m1", 1, 9),
            (2, "partmodel", "m2", 1, None),
            (3, "partmodel", "disk", 2, 9),
            (9, "vendor", "v", None, None),
        ),
        discoveries=make_records(
            "device_fk partmodel_fk kind", *((*p, "device_part") for p in parts)
        ),
    )
    assert sorted_rows(report.cpu_parts(spark, data_dir)) == [(1, "m1,m2", "v")]


def test_compute_profile_derives_cores_hyperthreading_and_ram(spark, tmp_path):
    devices = make_records(
        "device_pk total_cpus core_per_cpu threads_per_core ram ram_size_type",
        (1, 2, 8, 2, 8, "GB"),
        (2, 2, None, 1, 8, "gb"),
        (3, 2, 0, None, 8, "TB"),
        (4, None, 8, 4, 8, None),
    )
    profile_df = report.compute_profile(spark, write_tables(tmp_path, devices=devices))
    assert sorted_rows(
        profile_df, "device_pk", "total_cores", "hyperthreaded", "ram"
    ) == [
        (1, 16, "YES", 8192),
        (2, 2, "NO", 8),
        (3, 0, "NO", 8),
        (4, None, "YES", 8),
    ]


def test_os_name_includes_version_when_present(spark, tmp_path):
    devices = make_records(
        "device_pk os_name os_version",
        (1, "L", "9"),
        (2, "L", ""),
        (3, "L", None),
        (4, None, "9"),
    )
    os_df = report.os_lifecycle(spark, write_tables(tmp_path, devices=devices))
    assert sorted_rows(os_df, "device_pk", "os_name") == [
        (1, "L - 9"),
        (2, "L"),
        (3, "L"),
        (4, None),
    ]


def test_device_report_fans_out_deduplicates_and_sorts_rows(spark, tmp_path):
    same_size_mount = ("/", None, "/dev/a", "xfs", 3072, 0)
    larger_mount = ("/", None, "/dev/a", "xfs", 9000, 0)
    tables = make_mount_tables(
        {1: [LOCAL_DRIVE, larger_mount], 2: [LOCAL_DRIVE, same_size_mount]}
    )
    tables["devices"] = make_records(
        "device_pk name os_fk os_version",
        (1, "b", None, None),
        (2, None, 7, "1"),
        (3, "a", None, None),
        (4, "B", None, None),
    )
    purchase_links = [(3, 1), (3, 2), (3, 3), (3, 3), (4, 1), (4, 4)]
    tables["device_resources"] += make_records(
        "device_fk resource_fk relation",
        *((*link, "purchaselineitem") for link in purchase_links),
    )
    data_dir = write_tables(
        tmp_path,
        **tables,
        cloud_instances=make_records(
            "cloudinstance_pk device_fk instance_id", (1, 3, "x"), (2, 3, "y")
        ),
        purchase_lines=make_records(
            "purchaselineitem_pk cost",
            *zip((1, 2, 3, 4), map(Decimal, (10, 20, 30, 10))),
        ),
        lookups=make_records(
            "lookup_pk kind os_fk version eol",
            *((key, "oseoleos", 7, "1", date(2030, 1, 1)) for key in (1, 2)),
        ),
    )
    report_df = report.device_report(spark, data_dir)
    assert len(report_df.columns) == 70
    assert [row["Device_Name"] for row in report_df.collect()] == [
        "B",
        *["a"] * 6,
        "b",
        "b",
        None,
    ]


def test_devices_by_name_sorts_in_byte_order_with_nulls_last(spark, tmp_path):
    names = ["", "B", "a", "\uff5e", "\U0001f600", None]
    devices = make_records("device_pk name", *enumerate(reversed(names)))
    result_df = listings.devices_by_name(spark, write_tables(tmp_path, devices=devices))
    assert [row.name for row in result_df.collect()] == names
