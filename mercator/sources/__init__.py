"""Readers for delivered trade lines and the reference tables."""

from mercator.sources.tables import (
    load_table,
    read_delivered_text,
    read_trade_files,
    read_trade_lines,
)

__all__ = ["load_table", "read_delivered_text", "read_trade_files", "read_trade_lines"]
