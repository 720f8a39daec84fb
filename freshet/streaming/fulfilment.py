"""Match payments to subsequent shipments, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame

from freshet.functions.orders import STATUS
from freshet.functions.time import seconds_between, shift_timestamp
from freshet.operators.changes import IS_VERSION
from freshet.operators.sequences import Sequences, next_non_null
from freshet.operators.skew import row_count_bound
from freshet.paths import HadoopPath
from freshet.schemas import DOUBLE, STRING, TIMESTAMP, build_schema
from freshet.sinks.spec import Batch, TableSpec
from freshet.sinks.table import Table, WriteRequest, apply_writes
from freshet.streaming.event_log import EventLog
from freshet.streaming.job import StreamJob

# New events can only shorten the time to shipment, so the smallest wait is the latest version.
_MATCHES_SPEC = TableSpec(
    build_schema(
        order_id=STRING,
        paid_time=TIMESTAMP,
        shipped_time=TIMESTAMP,
        wait_seconds=DOUBLE,
    ),
    keys=("order_id", "paid_time"),
    precedence=("-wait_seconds",),
)


class FulfilmentMatches:
    """Matches each payment to its order's first shipment within `deadline`, if any.

    Results are stored in `folder`. A stream-stream join would pair every payment of a hot order
    with every shipment. Sorting events per order means each payment only needs the next shipment.
    """

    def __init__(
        self,
        changes: DataFrame,
        folder: HadoopPath,
        deadline: timedelta = timedelta(hours=72),
    ):
        spark = changes.sparkSession
        events = changes.where(
            f"{IS_VERSION} AND {STATUS} IN ('paid', 'shipped')"
        ).selectExpr("order_id", "updated_time", f"{STATUS} = 'shipped' AS is_shipment")
        self._deadline = deadline
        self._log = EventLog(
            events, folder / "events", "order_id", slot_length=deadline
        )
        self._matches = Table.ensure(spark, folder / "matches", _MATCHES_SPEC)
        self.job = StreamJob.for_each_batch(events, self._handle, folder / "checkpoint")

    def read(self) -> DataFrame:
        return self._matches.read()

    def _handle(self, events: DataFrame, batch: Batch) -> None:
        new_events = self._log.add(events, batch)
        if new_events is None:
            return
        # The slot length equals the deadline, so matches are in the same or an adjacent time slot.
        slot_expr = self._log.slot("updated_time")
        slots = new_events.selectExpr(
            "order_id",
            f"explode(array({slot_expr}, {slot_expr} + IF(is_shipment, -1, 1))) AS slot",
        ).distinct()
        with row_count_bound(slots, 2 * self._log.size):
            candidates = self._log.in_slots(slots).drop("slot")
            with row_count_bound(candidates, self._log.size) as max_rows:
                matches = self._match(candidates, max_rows)
                apply_writes(
                    [WriteRequest(self._matches, "upsert", matches, batch, unique=True)]
                )

    def _match(self, events: DataFrame, max_rows: int) -> DataFrame:
        sort_columns = ["updated_time", "is_shipment"]
        sequences = Sequences.of_distinct(
            events, ["order_id"], sort_columns, at_most=max_rows
        )
        within_deadline = (
            f"shipment <= {shift_timestamp('updated_time', self._deadline)}"
        )
        return (
            sequences.annotate(
                shipment=next_non_null("IF(is_shipment, updated_time, NULL)")
            )
            .rows()
            .where("NOT is_shipment")
            .selectExpr(
                "order_id",
                "updated_time AS paid_time",
                f"IF({within_deadline}, shipment, NULL) AS shipped_time",
                f"{seconds_between('paid_time', 'shipped_time')} AS wait_seconds",
            )
        )
