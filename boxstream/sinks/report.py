"""Delivery of the volume report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def append_report(report: DataFrame, log_path: str) -> None:
    """Append the report rows (labels, count, JSON text) to a JSON-lines report log."""
    report.write.mode("append").json(log_path)


def deliver_report(report: DataFrame, deliver: Callable[[str], None]) -> None:
    """Hand each report's JSON text to the caller's delivery target, such as an HTTP client.

    A report is one row, so only its text reaches the driver. Credentials
    belong to the delivery target, never to the report.
    """
    for row in report.select("report").toLocalIterator():
        deliver(row["report"])
