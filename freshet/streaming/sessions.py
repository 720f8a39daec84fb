"""Sessionize order placements per user, handling arbitrarily late events."""

from datetime import timedelta

from pyspark.sql import DataFrame

from freshet.functions.orders import STATUS
from freshet.functions.time import shift_timestamp
from freshet.operators.changes import CHANGE_PRECEDENCE
from freshet.operators.grouping import summarize
from freshet.operators.sequences import Sequences
from freshet.operators.skew import row_count_bound
from freshet.operators.temporal import with_session_start
from freshet.paths import HadoopPath
from freshet.schemas import LONG, STRING, TIMESTAMP, build_schema
from freshet.sinks.spec import Batch, TableSpec
from freshet.sinks.table import Table
from freshet.streaming.event_log import EventLog
from freshet.streaming.job import StreamJob

# Each revision tombstones the affected sessions and adds the recomputed ones. A recomputed session
# takes precedence over its own tombstone because its `changes` is non-null.
_SESSIONS_SPEC = TableSpec(
    build_schema(
        user_id=STRING,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        changes=LONG,
        orders=LONG,
        revision=LONG,
    ),
    keys=("user_id", "session_start"),
    precedence=("revision", "changes"),
    bucket_by=("user_id",),
)
_IS_NOT_TOMBSTONE = "changes IS NOT NULL"

_USER_DAY_KEYS = ["user_id", "slot"]


class UserSessions:
    """Groups each user's order placements into sessions, split by inactivity longer than `gap`.

    Sessions are stored in `folder`. Each batch recomputes only the sessions on the days around its
    placements, using the stored placements of those sessions.
    """

    def __init__(
        self,
        changes: DataFrame,
        folder: HadoopPath,
        gap: timedelta = timedelta(minutes=30),
    ):
        spark = changes.sparkSession
        placements = changes.where(
            f"{STATUS} = 'pending' AND user_id IS NOT NULL AND updated_time IS NOT NULL"
        ).selectExpr("user_id", "updated_time", "change_id", "order_id")
        self._gap = gap
        slot_length = max(timedelta(days=1), gap)
        self._log = EventLog(
            placements, folder / "placements", "user_id", slot_length=slot_length
        )
        self._sessions = Table.ensure(spark, folder / "sessions", _SESSIONS_SPEC)
        self.job = StreamJob.for_each_batch(
            placements, self._handle, folder / "checkpoint"
        )

    def read(self) -> DataFrame:
        return self._sessions.read().where(_IS_NOT_TOMBSTONE).drop("revision")

    def _handle(self, placements: DataFrame, batch: Batch) -> None:
        new_events = self._log.add(placements, batch)
        if new_events is None:
            return
        gap_windows = self._by_day(
            new_events.selectExpr(
                "user_id",
                f"{shift_timestamp('updated_time', -self._gap)} AS session_start",
                f"{shift_timestamp('updated_time', self._gap)} AS session_end",
            )
        )
        snapshot = self._sessions.refresh()
        # Sessions are more than `gap` apart, so even a hot user key has only a few per day.
        affected_sessions = (
            self._by_day(
                self._sessions.read_buckets(new_events).where(_IS_NOT_TOMBSTONE)
            )
            .join(
                gap_windows.selectExpr(*_USER_DAY_KEYS).distinct(),
                _USER_DAY_KEYS,
                "left_semi",
            )
            .drop("slot")
            .distinct()
        )
        time_ranges = summarize(
            gap_windows.unionByName(self._by_day(affected_sessions)),
            _USER_DAY_KEYS,
            "min(session_start) AS span_start",
            "max(session_end) AS span_end",
        )
        with row_count_bound(time_ranges, 2 * self._log.size):
            affected_events = (
                self._log.in_slots(time_ranges)
                .where("updated_time BETWEEN span_start AND span_end")
                .selectExpr(*placements.columns)
            )
            with row_count_bound(affected_events, self._log.size) as max_rows:
                recomputed = self._sessions_of(affected_events, max_rows)
                updates = recomputed.unionByName(
                    affected_sessions, allowMissingColumns=True
                ).selectExpr("*", f"{snapshot.number}L AS revision")
                self._sessions.upsert(updates, batch)

    def _by_day(self, sessions: DataFrame) -> DataFrame:
        """Explode each session into one row per `slot` that it overlaps."""
        slots = f"sequence({self._log.slot('session_start')}, {self._log.slot('session_end')})"
        return sessions.selectExpr(
            "user_id", "session_start", "session_end", f"explode({slots}) AS slot"
        )

    def _sessions_of(self, events: DataFrame, max_rows: int) -> DataFrame:
        sequences = Sequences.of_distinct(
            events, ["user_id"], CHANGE_PRECEDENCE, at_most=max_rows
        )
        return summarize(
            with_session_start(sequences, "updated_time", self._gap),
            ["user_id", "session_start"],
            "max(updated_time) AS session_end",
            "count(*) AS changes",
            "count(DISTINCT order_id) AS orders",
        )
