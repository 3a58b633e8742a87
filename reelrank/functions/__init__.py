"""Utilities with no I/O: SQL expressions, DataFrame helpers and executor-side array helpers."""
