"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each run processes the files added since the last run with the same `work_dir`, then exits. No job
drops late-arriving rows, and an interruption at any point causes no data loss or duplicates.
"""

from stocktake.streaming.deduplication import stream_discovery_dedup
from stocktake.streaming.device_activity import (
    stream_discovery_counts,
    stream_silent_devices,
)
from stocktake.streaming.export_ingest import stream_export_ingest
from stocktake.streaming.os_changes import stream_os_changes
from stocktake.streaming.scans import stream_scan_sessions
from stocktake.streaming.started_software import stream_started_software
from stocktake.streaming.volume import stream_discovery_volume

__all__ = [
    "stream_discovery_counts",
    "stream_discovery_dedup",
    "stream_discovery_volume",
    "stream_export_ingest",
    "stream_os_changes",
    "stream_scan_sessions",
    "stream_silent_devices",
    "stream_started_software",
]
