"""Builders of small, made-up feed rows for edge-case tests."""

from __future__ import annotations

from ledgerflow.schemas import FEED_COLUMNS, FEED_SCHEMA

_BASE = {
    "transaction_id": "TXN0000000000000001",
    "transaction_date": "2024-01-10",
    "transaction_timestamp": "2024-01-10 12:00:00",
    "customer_id": "CUST00000001",
    "transaction_type": "PAYMENT",
    "amount": 50.0,
    "currency": "EUR",
    "status": "COMPLETED",
    "merchant_id": "MERCH00000001",
    "merchant_name": "Shop One",
    "merchant_category": "Supermarket",
    "country": "DE",
    "channel": "POS",
    "card_type": "DEBIT",
    "is_fraudulent": False,
    "processing_time_ms": 120,
    "source_file": "transactions_20240110_120000.csv",
}


def feed_row(n: int | None = None, **overrides) -> tuple:
    """One valid made-up feed row; ``n`` gives it a distinct id, keywords change fields."""
    row = dict(_BASE)
    if n is not None:
        row["transaction_id"] = f"TXN{n:016X}"
    row.update(overrides)
    return tuple(row[c] for c in FEED_COLUMNS)


def feed_df(spark, rows):
    return spark.createDataFrame(list(rows), FEED_SCHEMA)
