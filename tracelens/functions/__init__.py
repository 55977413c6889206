"""Column expressions and aggregation helpers shared by the operators."""

from tracelens.functions.aggregates import floor_div, modal_value, pack_count_value, salted_join, unpack_value
from tracelens.functions.order_stats import approx_order_statistics, exact_order_statistics
from tracelens.functions.timelines import look_back

__all__ = ["floor_div", "look_back", "modal_value", "pack_count_value", "salted_join", "unpack_value", "approx_order_statistics", "exact_order_statistics"]
