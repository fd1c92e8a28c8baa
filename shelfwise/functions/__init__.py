"""Column functions: name resolution and exact rounded ratios."""

from shelfwise.functions.names import display_name, translation_map, translation_rows
from shelfwise.functions.ratios import average_daily_usage, days_in_inventory, round_ratio

__all__ = [
    "average_daily_usage",
    "days_in_inventory",
    "display_name",
    "round_ratio",
    "translation_map",
    "translation_rows",
]
