"""The seven report columns derived from scan findings, computed for a subset of devices."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stocktake.functions.aggregates import or_zero
from stocktake.functions.times import timestamp_ntz_literal
from stocktake.operators.joins import skew_join
from stocktake.plans.relations import filter_has_device
from stocktake.plans.report.all_devices import REPORT_HEADERS
from stocktake.plans.report.counts import FINDING_COUNTS, count_findings
from stocktake.plans.report.lists import list_cpus, list_network_shares
from stocktake.workspace import Scratch

_COUNT_COLUMNS = [name for name in FINDING_COUNTS.values() if name in REPORT_HEADERS]
_LIST_COLUMNS = ["network_shares", "cpu_model", "cpu_manufacturer"]

FINDING_HEADERS = [REPORT_HEADERS[name] for name in _COUNT_COLUMNS + _LIST_COLUMNS]


def received_since(cutoff: datetime) -> Column:
    return col("received_at") >= timestamp_ntz_literal(cutoff)


def find_updated_devices(discoveries: DataFrame, since: datetime) -> DataFrame:
    """Return the distinct `device_fk` values of findings received at or after `since`."""
    return (
        filter_has_device(discoveries)
        .where(received_since(since))
        .select("device_fk")
        .distinct()
    )


def build_finding_columns(
    device_keys: DataFrame, discoveries: DataFrame, lookups: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return `device_pk` and `FINDING_HEADERS` for each distinct `device_fk` in `device_keys`.

    Counts and CPUs are aggregated to one row per device before they are joined to the keys. Only
    shares, whose lists are expensive to build, are filtered to the requested devices first.
    """
    counts_df = scratch.save(
        device_keys.join(count_findings(discoveries), "device_fk", "left")
    )
    matched_findings = skew_join(discoveries, device_keys, "device_fk", "left_semi")
    return (
        counts_df.join(
            list_network_shares(matched_findings, counts_df), "device_fk", "left"
        )
        .join(list_cpus(discoveries, lookups), "device_fk", "left")
        .select("device_fk", *map(or_zero, _COUNT_COLUMNS), *_LIST_COLUMNS)
        .toDF("device_pk", *FINDING_HEADERS)
    )
