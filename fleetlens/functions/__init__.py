"""Column expressions shared by the operators."""

from fleetlens.functions.text import (
    blank_to_null,
    ci_key,
    is_ipv4,
    port_int,
    strip_v4_mapped,
    trim_ws,
)
from fleetlens.functions.aggs import ci_max, ci_min, ci_pick
from fleetlens.functions.weeks import (
    iso_yearweek,
    week_monday,
    week_name,
    whole_seconds,
)
from fleetlens.functions.ids import dense_ids

__all__ = [
    "blank_to_null",
    "ci_key",
    "ci_max",
    "ci_min",
    "ci_pick",
    "dense_ids",
    "is_ipv4",
    "iso_yearweek",
    "port_int",
    "strip_v4_mapped",
    "trim_ws",
    "week_monday",
    "week_name",
    "whole_seconds",
]
