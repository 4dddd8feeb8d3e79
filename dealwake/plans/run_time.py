"""The fixed run time of the predefined jobs, also the as-of time of the input replicas, buffer and archive."""

from datetime import UTC, datetime

from dealwake.functions.dates import epoch_millis

RUN_TIME = datetime(2024, 1, 1, 7, tzinfo=UTC)
RUN_TIME_MS = epoch_millis(RUN_TIME)
