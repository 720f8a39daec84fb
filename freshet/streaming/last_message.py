"""Compact a topic to the latest message per key, treating tombstones as deletes."""

from pyspark.sql import DataFrame

from freshet.paths import HadoopPath
from freshet.schemas import MESSAGE
from freshet.sinks.spec import TableSpec
from freshet.sinks.table import Table
from freshet.streaming.job import StreamJob

# Tombstones are retained so that an older, late-arriving message can't restore a deleted key.
_LATEST_MESSAGES_SPEC = TableSpec(
    MESSAGE, keys=("msg_key",), precedence=("msg_time", "msg_partition", "msg_offset")
)


class LatestMessages:
    """Maintains the latest message per key in `folder`. Messages without a key are ignored."""

    def __init__(self, messages: DataFrame, folder: HadoopPath):
        self.table = Table.ensure(
            messages.sparkSession, folder / "last_messages", _LATEST_MESSAGES_SPEC
        )
        self.job = StreamJob.for_each_batch(
            messages, self.table.upsert, folder / "checkpoint"
        )

    def read(self) -> DataFrame:
        return self.table.read().where("msg_value IS NOT NULL")
