"""Running summaries and ingestion over the payment feed read as a stream."""

from paytables.streaming.changelog import KeyedChangeLog
from paytables.streaming.feeds import (
    company_sales_stream,
    daily_sales_stream,
    decline_alert_stream,
    payment_ingest,
)

__all__ = [
    "KeyedChangeLog",
    "company_sales_stream",
    "daily_sales_stream",
    "decline_alert_stream",
    "payment_ingest",
]
