"""Inputs: the raw text exports, the typed warehouse tables and the feature catalog."""

from uptake.sources.raw import (
    classify_events,
    load_app_users,
    load_feature_events,
    read_app_users,
    read_feature_events,
    rejected_events,
    valid_events,
)
from uptake.sources.warehouse import (
    normalize_product_events,
    normalize_product_users,
    read_product_events,
    read_product_users,
)

__all__ = [
    "classify_events",
    "load_app_users",
    "load_feature_events",
    "normalize_product_events",
    "normalize_product_users",
    "read_app_users",
    "read_feature_events",
    "read_product_events",
    "read_product_users",
    "rejected_events",
    "valid_events",
]
