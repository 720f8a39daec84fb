"""An event history table for looking up past events close in time to those in a micro-batch."""

from datetime import timedelta

from pyspark.sql import DataFrame

from freshet.functions.time import to_micros
from freshet.operators.skew import lookup_join
from freshet.paths import HadoopPath
from freshet.schemas import LONG, build_schema
from freshet.sinks.spec import Batch, TableSpec
from freshet.sinks.table import Table, WriteRequest, apply_writes

# Number of consecutive time slots stored in one partition.
SLOTS_PER_PERIOD = 16


class EventLog:
    """An append-only log at `path` of stream events, each with a `key` and an `updated_time`.

    A state store would hold all of a key's events in one task. This table is instead partitioned
    by period and key bucket, so each batch reads only the partitions near its own events.
    """

    def __init__(
        self, events: DataFrame, path: HadoopPath, key: str, slot_length: timedelta
    ):
        spec = TableSpec(
            build_schema(events.schema, period=LONG), "period", bucket_by=(key,)
        )
        self._table = Table.ensure(events.sparkSession, path, spec)
        self._columns = events.columns
        self._key = key
        self._slot_micros = to_micros(slot_length)

    @property
    def size(self) -> int:
        """The number of stored events, including duplicates across batches."""
        return self._table.refresh().notes.get("events", 0)

    def slot(self, timestamp_expr: str) -> str:
        """Return a SQL expression that maps a timestamp to its time slot."""
        return f"(unix_micros({timestamp_expr}) DIV {self._slot_micros})"

    def add(self, events: DataFrame, batch: Batch) -> DataFrame | None:
        """Append a batch's distinct events and read them back. Return None for an empty batch."""

        def build_metadata(written_df: DataFrame) -> dict:
            return {"events": self.size + written_df.count()}

        period_expr = f"{self.slot('updated_time')} DIV {SLOTS_PER_PERIOD} AS period"
        with_period_df = events.distinct().selectExpr("*", period_expr)
        apply_writes(
            [WriteRequest(self._table, "append", with_period_df, batch, build_metadata)]
        )
        return self._table.last_written() if self._table.has_applied(batch) else None

    def in_slots(self, slots_df: DataFrame) -> DataFrame:
        """Join the stored events to `slots_df`, which must have one row per key and `slot`."""
        periods_df = slots_df.selectExpr(
            self._key, f"slot DIV {SLOTS_PER_PERIOD} AS period"
        )
        candidates_df = self._table.read(cells=self._table.cells_of(periods_df))
        return lookup_join(
            candidates_df.selectExpr(
                *self._columns, f"{self.slot('updated_time')} AS slot"
            ),
            slots_df,
            [self._key, "slot"],
            spread_by=self._columns,
            at_most=self.size,
        )
