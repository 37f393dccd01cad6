"""Test cost, history and network queries against hand-computed results on small inventories."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stocktake.plans import costs, history, network
from tests.support import assert_same_rows, make_records, sorted_rows, write_tables

FIRST, SECOND, THIRD = (
    datetime(2025, 1, 1) + timedelta(days=days) for days in (0, 10, 30)
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: sorted_rows(
        query(spark, write_tables(tmp_path, **tables))
    )


def make_line_items(*rows):
    typed_rows = (
        (key, purchase_fk, cost and Decimal(cost)) for key, purchase_fk, cost in rows
    )
    return make_records("purchaselineitem_pk purchase_fk cost", *typed_rows)


def make_line_item_links(*pairs):
    return make_records(
        "device_fk resource_fk relation", *((*p, "PurchaseLineItem") for p in pairs)
    )


def test_cost_allocation_assigns_signed_remainder_cents_to_lowest_keys(run):
    assert run(
        costs.device_cost_allocation,
        purchases=make_records("purchase_pk cc_code", (1, "007")),
        purchase_lines=make_line_items(
            (10, 1, "1.00"), (11, 99, "-0.05"), (12, 1, None)
        ),
        device_resources=make_line_item_links(
            (3, 10), (2, 10), (1, 10), (1, 10), (2, 11), (3, 11), (1, 12)
        ),
    ) == [
        (1, "007", 1, Decimal("0.34")),
        (2, "007", 1, Decimal("0.33")),
        (2, None, 1, Decimal("-0.03")),
        (3, "007", 1, Decimal("0.33")),
        (3, None, 1, Decimal("-0.02")),
    ]


def test_chargeback_propagates_host_costs_to_applications_except_in_cycles(run):
    hosts = [(1, 404), (2, 1), (3, 1), (4, 3), (5, 3), (6, 6), (7, 6)]
    apps = [
        (1, "Web"),
        (2, "web "),
        (2, "WEB"),
        (2, "db"),
        (4, "db"),
        (5, ""),
        (7, "db"),
    ]
    assert run(
        costs.application_chargeback,
        devices=make_records("device_pk host_device_fk", *hosts),
        purchase_lines=make_line_items(
            (1, 1, "800"), (2, 1, "10"), (3, 1, "40"), (6, 1, "7"), (8, 1, "99")
        ),
        device_resources=make_line_item_links((1, 1), (2, 2), (3, 3), (6, 6), (404, 8)),
        discoveries=make_records(
            "device_fk name kind", *((*row, "appcomp") for row in apps)
        ),
    ) == [("db", 3, 5, 420), ("web", 2, 5, 200), (None, 3, 7, 220)]


def test_purchases_are_reconciled_against_line_items(run):
    order_cost = Decimal(10)
    assert run(
        costs.purchase_reconciliation,
        devices=make_records("device_pk", (1,), (2,)),
        purchases=make_records(
            "purchase_pk cost", *((key, order_cost) for key in (1, 2, 3, 4))
        ),
        purchase_lines=make_line_items(
            (1, 1, "6"), (2, 1, "4"), (3, 2, "11"), (4, 3, None)
        ),
        device_resources=make_line_item_links((1, 1), (2, 1), (404, 2)),
    ) == [
        (1, None, 10, 2, 10, 4, 0, "balanced"),
        (2, None, 10, 1, 11, 11, -1, "mismatch"),
        (3, None, 10, 1, 0, 0, 10, "incomplete"),
        (4, None, 10, 0, 0, 0, 10, "no_lines"),
    ]


def test_cost_center_spend_compares_quarters_year_over_year(run):
    orders = make_records(
        "purchase_pk po_date cost cc_description",
        (1, date(2024, 3, 31), Decimal(5), "b"),
        (2, date(2024, 10, 1), Decimal(-2), "a"),
        (3, date(2025, 1, 1), None, None),
        (4, None, Decimal(99), "b"),
    )
    assert run(costs.cost_center_spend, purchases=orders) == [
        (None, date(2024, 1, 1), "a", 1, 5, 5, None),
        (None, date(2024, 10, 1), "a", 1, -2, 3, None),
        (None, date(2025, 1, 1), "a", 1, 0, 3, 5),
    ]


SNAPSHOTS = make_records(
    "device_pk snapshot_at os_version service_level capacity free_capacity",
    (1, FIRST, "8", "QA", 1000, 900),
    (1, FIRST, "8", "QA", 1000, 900),
    (1, SECOND, "9", None, 1000, 800),
    (1, THIRD, "9", None, 1000, 600),
    (2, FIRST, "8", "QA", 1000, 900),
    (2, THIRD, "8", "QA", 1000, 100),
)


def test_device_missing_from_one_snapshot_is_removed_then_added(run):
    assert run(history.snapshot_diff, device_snapshots=SNAPSHOTS) == [
        (SECOND, 1, "changed", "service_level,os_version"),
        (SECOND, 2, "removed", None),
        (THIRD, 2, "added", None),
    ]


def test_fleet_trend_includes_empty_groups(run):
    assert run(history.fleet_trend, device_snapshots=SNAPSHOTS) == [
        (FIRST, None, "8", 2, 1.0, 2, 0),
        (FIRST, None, "9", 0, 0.0, 0, 0),
        (SECOND, None, "8", 0, 0.0, 0, 2),
        (SECOND, None, "9", 1, 1.0, 1, 0),
        (THIRD, None, "8", 1, 0.5, 1, 0),
        (THIRD, None, "9", 1, 0.5, 0, 0),
    ]


def test_disk_fill_forecast_requires_three_observations(run):
    actual = run(history.disk_fill_forecast, device_snapshots=SNAPSHOTS)
    assert_same_rows(actual, [(1, 3, 10.0, 600, 60.0)])


def test_as_of_join_uses_service_level_at_event_time_even_if_null(run):
    epsilon = timedelta(microseconds=1)
    events = [
        (1, FIRST - epsilon),
        (1, FIRST),
        (1, SECOND - epsilon),
        (2, SECOND),
        (1, SECOND),
    ]
    discoveries = make_records(
        "device_fk seen_at kind", *((*row, "service") for row in events)
    )
    assert run(
        history.discoveries_as_of, device_snapshots=SNAPSHOTS, discoveries=discoveries
    ) == [
        (date(2024, 12, 1), "service", False, None, 1, 1),
        (date(2025, 1, 1), "service", True, "QA", 3, 2),
        (date(2025, 1, 1), "service", True, None, 1, 1),
    ]


NETWORK = {
    "devices": make_records(
        "device_pk in_service last_edited",
        (1, True, None),
        (2, True, FIRST),
        (3, False, THIRD),
    ),
    "ip_addresses": make_records(
        "ipaddress_pk device_fk ip_address",
        (1, 1, "10.0.0.1/29"),
        (2, 1, "10.0.0.1"),
        (3, 2, "10.0.0.1/31"),
        (4, 3, "10.0.0.1"),
        (5, 3, "10.0.0.6"),
        (6, None, "10.0.0.0"),
        (7, 2, "fd00::1"),
    ),
    "lookups": make_records("lookup_pk kind name", (1, "dnszone", "example.test")),
    "dns_records": make_records(
        "dnsrecord_pk name content dnszone_fk type",
        (1, "gone", "10.0.0.15", 1, "A"),
        (2, "spare", "10.0.0.0", 1, "A"),
        (3, "retired", "10.0.0.6", 404, "A"),
        (4, "live", "10.0.0.1", 404, "A"),
    ),
}


def test_address_conflicts_include_only_in_service_devices(run):
    assert run(network.address_conflicts, **NETWORK) == [
        ("10.0.0.1", 1, 2, 2, False),
        ("10.0.0.1", 2, 2, 1, True),
    ]


def test_address_counts_toward_every_containing_subnet(run):
    assert run(network.subnet_utilization, **NETWORK) == [
        ("10.0.0.0/29", 8, 3, 0.375, 4),
        ("10.0.0.0/31", 2, 2, 1.0, 0),
    ]


def test_stale_dns_records_include_reason(run):
    assert run(network.stale_dns_records, **NETWORK) == [
        (1, "gone.example.test", "10.0.0.15", "unknown_address"),
        (2, "spare.example.test", "10.0.0.0", "no_device"),
        (3, None, "10.0.0.6", "not_in_service"),
    ]


def test_addresses_without_dns_excludes_substring_matches(run):
    assert run(network.addresses_without_dns, **NETWORK) == [
        (5, 3, None, "10.0.0.6/32", "unknown_zone"),
        (7, 2, None, "fd00::1/128", "no_record"),
    ]
