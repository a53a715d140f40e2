"""Structured Streaming jobs over the receipt exports."""
from fidelis.streaming.monthly_revenue import monthly_revenue_table, run_monthly_revenue_stream

__all__ = [
    "monthly_revenue_table",
    "run_monthly_revenue_stream",
]
