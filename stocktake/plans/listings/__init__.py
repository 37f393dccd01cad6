"""Short, common listing queries that also serve as starting points for new queries."""

from stocktake.plans.listings.devices import (
    device_identifiers,
    device_register,
    device_subtypes,
    device_support_dates,
    device_vendors,
    devices_by_name,
    devices_by_type,
    guests_per_device,
    infrastructure_devices,
    oversized_guests,
    unplaced_hardware,
)
from stocktake.plans.listings.findings import (
    findings_by_kind,
    part_models_in_use,
    parts_with_cpu_models,
    software_spellings,
)
from stocktake.plans.listings.mounts import (
    borrowed_mounts,
    capacity_by_device,
    devices_by_mount_count,
    distinct_disks,
    drive_letters,
    filesystem_types,
    linked_mounts,
    mount_fill_states,
    mount_sizes,
    mount_usage,
    mount_weights,
    mounts_named_by_label,
    network_mounts,
    non_unc_mounts,
    unlisted_type_mounts,
    windows_mounts,
)
from stocktake.plans.listings.network import (
    address_hosts,
    dns_full_names,
    interface_labels,
    prefixed_addresses,
    text_record_mentions,
    zone_contents,
)
from stocktake.plans.listings.procurement import (
    devices_by_order_line,
    instance_billing,
    links_by_relation,
    order_lines,
    reused_order_numbers,
)

__all__ = [
    "address_hosts",
    "borrowed_mounts",
    "capacity_by_device",
    "device_identifiers",
    "device_register",
    "device_subtypes",
    "device_support_dates",
    "device_vendors",
    "devices_by_mount_count",
    "devices_by_name",
    "devices_by_order_line",
    "devices_by_type",
    "distinct_disks",
    "dns_full_names",
    "drive_letters",
    "filesystem_types",
    "findings_by_kind",
    "guests_per_device",
    "infrastructure_devices",
    "instance_billing",
    "interface_labels",
    "linked_mounts",
    "links_by_relation",
    "mount_fill_states",
    "mount_sizes",
    "mount_usage",
    "mount_weights",
    "mounts_named_by_label",
    "network_mounts",
    "non_unc_mounts",
    "order_lines",
    "oversized_guests",
    "part_models_in_use",
    "parts_with_cpu_models",
    "prefixed_addresses",
    "reused_order_numbers",
    "software_spellings",
    "text_record_mentions",
    "unlisted_type_mounts",
    "unplaced_hardware",
    "windows_mounts",
    "zone_contents",
]
