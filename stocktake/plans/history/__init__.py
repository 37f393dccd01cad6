"""Historical analysis based on snapshots of the saved device query."""

from stocktake.plans.history.as_of import discoveries_as_of
from stocktake.plans.history.changes import fleet_trend, snapshot_diff
from stocktake.plans.history.forecast import disk_fill_forecast

__all__ = ["discoveries_as_of", "disk_fill_forecast", "fleet_trend", "snapshot_diff"]
