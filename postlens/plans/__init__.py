"""Analyses and reports, built from ``postlens.operators`` and ``postlens.functions``.

Each module pairs DataFrame functions with expected-result SQL (DuckDB dialect, over
a view named after the table) that states the same result for tests.
"""
