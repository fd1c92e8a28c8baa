"""Operators: DataFrame functions over :class:`~shelfwise.sources.InventoryTables`.

Each takes the input tables and a :class:`~shelfwise.params.ReportParams` and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from shelfwise.operators.ageing import stock_ageing, stock_tracing
from shelfwise.operators.availability import (
    active_days,
    product_availability,
    closing_stock,
    daily_balance,
    negative_balance_days,
    stockout_days,
)
from shelfwise.operators.baskets import sold_together
from shelfwise.operators.cover import (
    adu,
    adu_dii,
    adu_dii_by_location,
    adu_trend,
    dead_stock,
    dii,
    low_cover_products,
    pool_cover,
)
from shelfwise.operators.forecast import demand_forecast, usage_backtest
from shelfwise.operators.ledger import (
    backdated_moves,
    calendar,
    daily_moves,
    movement_legs,
    opening_stock,
    pool_flows,
    stock_as_of,
)
from shelfwise.operators.locations import stock_by_location_tree
from shelfwise.operators.products import (
    eligible_products,
    product_labels,
    template_display_names,
    template_translations,
)
from shelfwise.operators.ranking import abc_classes
from shelfwise.operators.replenishment import replenishment_plan, store_balancing
from shelfwise.operators.sales import daily_sales, returns_data, sale_lines, sales_data
from shelfwise.operators.simulation import cover_simulation
from shelfwise.operators.statement import stock_statement
from shelfwise.operators.stock import stock_by_location, stock_data, stock_reconciliation

__all__ = [
    "abc_classes", "cover_simulation", "demand_forecast", "replenishment_plan", "sold_together", "stock_ageing",
    "stock_by_location_tree", "stock_statement", "stock_tracing", "store_balancing", "usage_backtest",
    "active_days", "adu", "adu_dii", "adu_dii_by_location", "adu_trend", "product_availability",
    "backdated_moves", "calendar", "closing_stock", "daily_balance", "daily_moves", "daily_sales",
    "dead_stock", "dii", "eligible_products", "low_cover_products", "movement_legs",
    "negative_balance_days", "opening_stock", "pool_cover", "pool_flows", "product_labels",
    "returns_data", "sale_lines", "sales_data", "stock_as_of", "stock_by_location", "stock_data",
    "stock_reconciliation", "stockout_days", "template_display_names", "template_translations",
]
