"""Route late changes to a side table instead of letting a watermark silently drop them."""

from datetime import timedelta

from pyspark.sql import DataFrame

from freshet.functions.time import seconds_between, to_micros
from freshet.paths import HadoopPath
from freshet.schemas import DOUBLE, TIMESTAMP, build_schema
from freshet.sinks.spec import Batch, TableSpec
from freshet.sinks.table import Table, WriteRequest, apply_writes
from freshet.streaming.job import StreamJob

_MAX_EVENT_TIME_KEY = "newest_micros"


class LateChangeRouter:
    """Splits a stream of changes into the tables `main` and `late` in `folder`.

    A batch's watermark is the maximum `updated_time` of earlier batches minus `allowed_lateness`.
    Changes older than the watermark are late. The maximum event time is committed atomically with
    the main table's rows, so a batch retried after a failure uses the same watermark.
    """

    def __init__(
        self,
        changes: DataFrame,
        folder: HadoopPath,
        allowed_lateness: timedelta = timedelta(hours=1),
    ):
        spark = changes.sparkSession
        schema = changes.schema
        self._allowance = allowed_lateness
        self.main = Table.ensure(spark, folder / "main", TableSpec(schema))
        late_schema = build_schema(schema, mark_time=TIMESTAMP, seconds_late=DOUBLE)
        self.late = Table.ensure(spark, folder / "late", TableSpec(late_schema))
        self.job = StreamJob.for_each_batch(
            changes, self._handle, folder / "checkpoint"
        )

    def _handle(self, changes: DataFrame, batch: Batch) -> None:
        previous_max = self.main.refresh().notes.get(_MAX_EVENT_TIME_KEY)
        watermark = (
            "NULL"
            if previous_max is None
            else previous_max - to_micros(self._allowance)
        )
        annotated = changes.distinct().selectExpr(
            "*",
            f"timestamp_micros(CAST({watermark} AS BIGINT)) AS mark_time",
            f"{seconds_between('updated_time', 'mark_time')} AS seconds_late",
        )

        def build_metadata(on_time: DataFrame) -> dict:
            batch_max = on_time.selectExpr("unix_micros(max(updated_time))").first()[0]
            return {
                _MAX_EVENT_TIME_KEY: max(
                    {previous_max, batch_max} - {None}, default=None
                )
            }

        is_late = "updated_time < mark_time"
        apply_writes(
            [
                WriteRequest(self.late, "append", annotated.where(is_late), batch),
                WriteRequest(
                    self.main,
                    "append",
                    annotated.where(f"({is_late}) IS NOT TRUE"),
                    batch,
                    build_metadata,
                ),
            ]
        )
