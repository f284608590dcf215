"""Default cutoff timestamps that queries use to split an archive."""

from datetime import UTC, datetime

# Models train on bars before this time, and time-travel queries use the last commit before it.
CUTOFF = datetime(2025, 3, 6, tzinfo=UTC)

# Replays of the Bronze topic start, or stop and restart, at this append time.
HANDOVER = datetime(2025, 3, 9, tzinfo=UTC)

# Two nightly archival runs move trades ingested before these cutoffs out of Silver.
ARCHIVE_CUTOFFS = (datetime(2025, 3, 7, tzinfo=UTC), datetime(2025, 3, 8, tzinfo=UTC))
