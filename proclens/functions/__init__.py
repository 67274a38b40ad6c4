"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from proclens.functions.columns import (
    epoch_to_timestamp, hour_key, hour_floor, round_half_up, time_of_day)
from proclens.functions.labels import byte_label, cpu_label, proc_label
from proclens.functions.listings import cwd_from_listing, fd_count
from proclens.functions.children import children_json, parse_children

__all__ = [
    "epoch_to_timestamp", "hour_key", "hour_floor", "round_half_up", "time_of_day",
    "byte_label", "cpu_label", "proc_label", "cwd_from_listing", "fd_count",
    "children_json", "parse_children",
]
