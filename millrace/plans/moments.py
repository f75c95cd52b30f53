"""Reference timestamps in the shop dataset, shared across plans."""

from datetime import UTC, datetime

SECOND_WEEK = datetime(2025, 3, 10, tzinfo=UTC)
INCIDENT_START = datetime(2025, 3, 6, tzinfo=UTC)
INCIDENT_END = datetime(2025, 3, 13, tzinfo=UTC)
TRAINING_END = datetime(2025, 3, 13, tzinfo=UTC)
CLEANUP_TIME = datetime(2025, 3, 18, tzinfo=UTC)
