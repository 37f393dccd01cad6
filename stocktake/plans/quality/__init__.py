"""Data quality checks for the inventory and its report."""

from stocktake.plans.quality.completeness import (
    device_column_profile,
    discovery_count_outliers,
    discovery_gaps,
)
from stocktake.plans.quality.identity import (
    cloud_instance_matching,
    device_identity_clusters,
)
from stocktake.plans.quality.integrity import referential_integrity_audit
from stocktake.plans.quality.report_audits import mount_rule_audit, report_fanout_audit
from stocktake.plans.quality.sampling import audit_sample

__all__ = [
    "audit_sample",
    "cloud_instance_matching",
    "device_column_profile",
    "device_identity_clusters",
    "discovery_count_outliers",
    "discovery_gaps",
    "mount_rule_audit",
    "referential_integrity_audit",
    "report_fanout_audit",
]
