"""Spark MLlib models that predict labels, costs and size classes."""

from stocktake.plans.models.device_costs import device_cost_model
from stocktake.plans.models.service_levels import service_level_classifier
from stocktake.plans.models.size_classes import device_sizing_clusters

__all__ = ["device_cost_model", "device_sizing_clusters", "service_level_classifier"]
