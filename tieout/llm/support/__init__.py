"""Shared helpers for corpus operators: text columns, Arrow tasks, shuffles and materialization."""
