"""Installed software: licences, versions, baselines and images."""

from stocktake.plans.software.images import similar_software_profiles, software_bundles
from stocktake.plans.software.install_base import (
    missing_baseline_software,
    outdated_software,
    software_install_base,
)

__all__ = [
    "missing_baseline_software",
    "outdated_software",
    "similar_software_profiles",
    "software_bundles",
    "software_install_base",
]
