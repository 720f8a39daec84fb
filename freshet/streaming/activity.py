"""Order activity per category in sliding event-time windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.orders import AMOUNT, STATUS
from freshet.paths import HadoopPath
from freshet.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from freshet.sinks.spec import Batch, TableSpec
from freshet.sinks.table import Table, WriteRequest, apply_writes
from freshet.streaming.dedup import deduplicate_stream
from freshet.streaming.job import StreamJob

# Upsert keys must be non-null but category is nullable, so the key wraps it in a struct.
_WINDOWS_SPEC = TableSpec(
    build_schema(
        cell=build_schema(window_start=TIMESTAMP, category=STRING),
        changes=LONG,
        completions=LONG,
        completed_amount=DOUBLE,
    ),
    keys=("cell",),
    precedence=("changes",),
)


class WindowActivity:
    """Aggregate changes and completions per window and category, storing the results in `folder`.

    There is no watermark, so arbitrarily late changes still update their windows. Each batch
    upserts only the windows that it changed.
    """

    def __init__(
        self,
        changes: DataFrame,
        folder: HadoopPath,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        self._windows = Table.ensure(
            changes.sparkSession, folder / "windows", _WINDOWS_SPEC
        )
        events_df = changes.where("updated_time IS NOT NULL").selectExpr(
            "change_id",
            "updated_time",
            "category",
            f"{STATUS} <=> 'completed' AS completed",
            f"{AMOUNT} AS amount",
        )
        activity_df = (
            deduplicate_stream(events_df, "change_id")
            .groupBy(F.window("updated_time", length, slide), "category")
            .agg(
                F.expr("count(*) AS changes"),
                F.expr("count_if(completed) AS completions"),
                F.expr(
                    "coalesce(sum(IF(completed, amount, NULL)), 0D) AS completed_amount"
                ),
            )
            .selectExpr("*", "struct(window.start AS window_start, category) AS cell")
        )
        self.job = StreamJob.for_each_batch(
            activity_df, self._handle, folder / "checkpoint", "update"
        )

    def read(self) -> DataFrame:
        return self._windows.read().selectExpr("cell.*", "* EXCEPT (cell)")

    def _handle(self, batch_df: DataFrame, batch: Batch) -> None:
        if self._windows.has_applied(batch):
            # The state store only advances once every row is computed, even on a retried batch.
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_writes(
                [WriteRequest(self._windows, "upsert", batch_df, batch, unique=True)]
            )
