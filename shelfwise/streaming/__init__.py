"""Streaming jobs: running balances, daily flows and sales kept current from the ledger."""

from shelfwise.streaming.ledger_stream import (
    balance_updates,
    daily_move_updates,
    read_ledger_stream,
    read_upserted,
    run_daily_moves_stream,
    run_sales_stream,
    run_stock_balance_stream,
    sales_updates,
    start_upsert_stream,
)

__all__ = [
    "balance_updates", "daily_move_updates", "read_ledger_stream", "read_upserted",
    "run_daily_moves_stream", "run_sales_stream", "run_stock_balance_stream", "sales_updates",
    "start_upsert_stream",
]
