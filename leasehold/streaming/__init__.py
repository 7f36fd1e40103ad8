"""Structured Streaming versions of the incremental jobs."""

from leasehold.streaming.jobs import (
    current_receipts, daily_collections, late_receipt_alerts, read_current_receipts, read_daily_collections,
    read_extract_stream, read_late_receipt_alerts, read_statement_matching, statement_matching,
)
from leasehold.streaming.unpaid import read_unpaid_invoice_alerts, unpaid_invoice_alerts

__all__ = [
    "current_receipts", "daily_collections", "late_receipt_alerts", "read_current_receipts",
    "read_daily_collections", "read_extract_stream", "read_late_receipt_alerts", "read_statement_matching",
    "read_unpaid_invoice_alerts", "statement_matching", "unpaid_invoice_alerts",
]
