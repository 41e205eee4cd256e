"""Streaming query monitoring: record dropped rows and send heartbeats to idle inputs.

A heartbeat never advances past the job's actual read progress, which is the arrival time of its latest message, or
wall-clock time once the idle timeout has elapsed without a message. For jobs that read upstream tables, it is also
capped at the time up to which the upstream jobs have declared their output complete.
"""

import math
import time
from collections import Counter
from datetime import datetime
from threading import Thread
from typing import TYPE_CHECKING

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallyhouse.sources.messages import ARRIVAL_METRIC_PREFIX
from tallyhouse.streaming.event_time import EVENT_METRIC_PREFIX

if TYPE_CHECKING:
    from tallyhouse.streaming.job import Job

_POLL_INTERVAL_SECONDS = 0.5


class QueryMonitor:
    """Polls a query's progress in a background thread until it terminates. Stops the query if monitoring fails."""

    def __init__(
        self,
        job: "Job",
        query: StreamingQuery,
        input_names: list[str],
        continuous: bool,
    ):
        self._job = job
        self._query = query
        self._continuous = continuous
        self._idle_seconds = job.idle_seconds
        self._started = self._last_read = time.time()
        self._last_heard = dict.fromkeys(input_names, self._started)
        self._newest_arrivals: dict[str, float] = {}
        self._upstream_at_start = self._upstream_complete_until()
        self._batch_id = -1
        self._last_beat = 0
        self._beat_unread = False
        self._thread = Thread(
            target=self._follow, name=f"watch of {job.name}", daemon=True
        )
        self._thread.start()

    def wind_up(self) -> bool:
        """Finish monitoring a query that has caught up, and return whether a final heartbeat is pending."""
        self._thread.join()
        if self._idle_seconds is None:
            return False
        return self._advance(
            list(self._last_heard),
            min(self._started - self._idle_seconds, self._upstream_at_start),
        )

    def join(self) -> None:
        self._thread.join()

    def _follow(self) -> None:
        try:
            while self._query.isActive:
                self._read_progress()
                if self._continuous and self._idle_seconds is not None:
                    self._tend_silence()
                time.sleep(_POLL_INTERVAL_SECONDS)
            self._read_progress()
        finally:
            self._query.stop()

    def _read_progress(self) -> None:
        last_progress = self._query.lastProgress
        if last_progress is None:
            return
        for progress in (
            self._query.recentProgress
            if last_progress.batchId > self._batch_id + 1
            else [last_progress]
        ):
            # A trigger with no new data reports the next batch id without running that batch.
            if progress.batchId > self._batch_id and "addBatch" in progress.durationMs:
                self._batch_id = progress.batchId
                self._note(progress)

    def _note(self, progress: StreamingQueryProgress) -> None:
        drop_counts = Counter(
            late=sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
        )
        for name, metrics in progress.observedMetrics.items():
            if name.startswith(ARRIVAL_METRIC_PREFIX) and metrics.newest is not None:
                self._newest_arrivals[name], self._last_read = (
                    metrics.newest,
                    time.time(),
                )
            elif name.startswith(EVENT_METRIC_PREFIX):
                drop_counts["stamped_in_the_future"] += metrics.from_future
                self._beat_unread &= not metrics.heartbeats
                if metrics.events > metrics.from_future:
                    self._last_heard[name.removeprefix(EVENT_METRIC_PREFIX)] = (
                        time.time()
                    )
        if drop_counts.total():
            self._job.record_dropped(progress.batchId, +drop_counts)
        if "watermark" in progress.eventTime:
            watermark = datetime.fromisoformat(
                progress.eventTime["watermark"]
            ).timestamp()
            self._job.declare_complete_until(watermark - self._job.holdback_seconds())

    def _upstream_complete_until(self) -> float:
        return min(
            (upstream_job.complete_until() for upstream_job in self._job.feeds),
            default=math.inf,
        )

    def _tend_silence(self) -> None:
        now = time.time()
        upstream_complete_until = self._upstream_complete_until()
        is_caught_up = (
            self._query.lastProgress is not None
            and not self._query.status["isDataAvailable"]
        )
        if is_caught_up and now - self._last_read >= self._idle_seconds:
            read_until = now - self._job.settings.trigger_seconds
        else:
            read_until = min(now, min(self._newest_arrivals.values(), default=0))
        idle_inputs = [
            name
            for name, last_seen in self._last_heard.items()
            if now - last_seen >= self._idle_seconds
        ]
        self._advance(
            idle_inputs, min(read_until - self._idle_seconds, upstream_complete_until)
        )

    def _advance(self, idle_inputs: list[str], target_time: float) -> bool:
        if not self._last_heard:
            # A job without a watermark buffers no rows, so everything it has read is already written.
            self._job.declare_complete_until(target_time)
        elif (
            idle_inputs and int(target_time) > self._last_beat and not self._beat_unread
        ):
            self._last_beat, self._beat_unread = int(target_time), True
            self._job.heartbeats.send(idle_inputs, self._last_beat)
        return self._beat_unread
