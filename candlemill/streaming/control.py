"""Run multiple streaming queries as a single job."""

import logging
import math
import signal
import time
from contextlib import ExitStack
from typing import Self

from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 0.05
_WATCH_SECONDS = 0.25

_log = logging.getLogger(__name__)


class Streams:
    """Queries with a shared lifecycle, ordered upstream first. Exiting a ``with`` block stops them."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = list(queries)
        self._logged_batch: dict[str, int] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until every query has processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self, timeout_seconds: float) -> bool:
        """Wait for any query to terminate. Return True if one did, False on timeout; raise if it failed."""
        deadline = time.monotonic() + timeout_seconds
        while not any(query.awaitTermination(_POLL_SECONDS) for query in self.queries):
            if time.monotonic() >= deadline:
                return False
        return True

    def run_until_signalled(self) -> None:
        """Log progress until a query terminates or SIGINT or SIGTERM is received. Main thread only.

        PySpark's default signal handler would cancel the running jobs, including the batch being written.
        """
        received_signals = []
        with ExitStack() as stack:
            for signum in (signal.SIGINT, signal.SIGTERM):
                previous_handler = signal.signal(
                    signum, lambda signum, frame: received_signals.append(signum)
                )
                stack.callback(signal.signal, signum, previous_handler)
            while not received_signals and not self.wait(_WATCH_SECONDS):
                for query in self.queries:
                    self._log_progress(query)

    def stop(self, grace_seconds: float = math.inf) -> None:
        """Stop all queries gracefully, letting each finish its current batch first.

        A batch still running after ``grace_seconds`` is aborted and retried on restart.
        """
        with ExitStack() as stack:
            for query in self.queries:
                stack.callback(query.stop)
            for query in self.queries:
                _await_current_batch(query, time.monotonic() + grace_seconds)
                query.stop()

    def _log_progress(self, query: StreamingQuery) -> None:
        """Log the latest batch once if it had input, including how much late data Spark silently dropped."""
        progress = query.lastProgress
        if (
            not progress
            or not progress.numInputRows
            or self._logged_batch.get(query.id) == progress.batchId
        ):
            return
        self._logged_batch[query.id] = progress.batchId
        n_dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        _log.log(
            logging.WARNING if n_dropped else logging.INFO,
            "%s: batch %d read %d rows in %d ms and dropped %d late groups",
            query.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            n_dropped,
        )


def _await_current_batch(query: StreamingQuery, deadline: float) -> None:
    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        if time.monotonic() > deadline:
            return
        time.sleep(_POLL_SECONDS)
