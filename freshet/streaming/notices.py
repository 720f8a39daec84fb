"""Emit a notification for each order status transition."""

from pyspark.sql import DataFrame

from freshet.functions.orders import STATUS
from freshet.operators.changes import IS_VERSION
from freshet.operators.sequences import Sequences, max_before
from freshet.operators.skew import row_count_bound
from freshet.paths import HadoopPath
from freshet.runtime import cached
from freshet.schemas import LONG, STRING, TIMESTAMP, build_schema
from freshet.sinks.spec import Batch, TableSpec
from freshet.sinks.table import Table, WriteRequest, apply_writes
from freshet.streaming.job import StreamJob

# A change is applied unless it is older than the last applied one. The last applied change is thus
# the latest so far, with ties going to the later arrival, so no sequential processing is needed.
_APPLIED_CHANGES_SPEC = TableSpec(
    build_schema(
        order_id=STRING,
        updated_time=TIMESTAMP,
        batch_id=LONG,
        change_id=LONG,
        status=STRING,
    ),
    keys=("order_id",),
    precedence=("updated_time", "batch_id", "change_id"),
)

_NOTIFICATIONS_SPEC = TableSpec(
    build_schema(
        change_id=LONG,
        order_id=STRING,
        updated_time=TIMESTAMP,
        old_status=STRING,
        new_status=STRING,
    )
)


class StatusNotifications:
    """Writes notifications to `folder` from changes arriving in `batch_id`, `change_id` order.

    Duplicate changes, stale changes and those that leave the status unchanged emit no notification.
    """

    def __init__(self, changes: DataFrame, folder: HadoopPath):
        spark = changes.sparkSession
        self._notices = Table.ensure(spark, folder / "notices", _NOTIFICATIONS_SPEC)
        self._applied = Table.ensure(spark, folder / "applied", _APPLIED_CHANGES_SPEC)
        valid_changes = changes.selectExpr("*", f"{STATUS} AS status").where(
            f"{IS_VERSION} AND status != ''"
        )
        self.job = StreamJob.for_each_batch(
            _APPLIED_CHANGES_SPEC.conform(valid_changes),
            self._handle,
            folder / "checkpoint",
        )

    def read(self) -> DataFrame:
        return self._notices.read()

    def _handle(self, changes: DataFrame, batch: Batch) -> None:
        with cached(changes) as batch_size:
            prior_state = self._applied.lookup(changes)
            with row_count_bound(prior_state, batch_size) as max_state_rows:
                notifications = _notices(
                    prior_state, changes, at_most=max_state_rows + batch_size
                )
                # Commit the notifications first, while the stored state still predates the batch.
                apply_writes(
                    [
                        WriteRequest(self._notices, "append", notifications, batch),
                        WriteRequest(self._applied, "upsert", changes, batch),
                    ]
                )


def _notices(prior_state: DataFrame, changes: DataFrame, at_most: int) -> DataFrame:
    all_changes = prior_state.selectExpr("*", "false AS is_new").unionByName(
        changes.selectExpr("*", "true AS is_new")
    )
    arrival_order = ["is_new", "batch_id", "change_id"]
    change_struct = f"struct({', '.join(_APPLIED_CHANGES_SPEC.precedence)}, status)"
    return (
        Sequences.of_distinct(all_changes, ["order_id"], arrival_order, at_most=at_most)
        .annotate(last=max_before(change_struct))
        .rows()
        .where(
            f"is_new AND (last IS NULL OR ({change_struct} > last AND status != last.status))"
        )
        .selectExpr("*", "last.status AS old_status", "status AS new_status")
    )
