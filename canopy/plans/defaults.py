"""Default parameters of the jobs."""

from datetime import date, datetime, timezone

# Reference instant for "now": scores and reports are reproducible against it.
AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
AS_OF_DATE = date(2025, 1, 1)
READY_THRESHOLD = 80.0
SLOW_QUERY_SECONDS = 0.5
