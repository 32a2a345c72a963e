"""Reference SQL for DuckDB that states what the fact-based jobs return.

``fact_rows.sql`` derives the clean rows and the fact from a view named ``txn_feed``; each
other file is one query over those common table expressions. Tests run both engines on the
same tables and compare the answers.
"""

from __future__ import annotations

from importlib import resources
