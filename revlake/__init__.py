"""Subscription analytics on PySpark: from CSV exports to revenue, churn and feedback tables."""

__version__ = "0.1.0"


class DataError(Exception):
    """Raised when the data cannot support the requested operation. The message is user-facing."""
