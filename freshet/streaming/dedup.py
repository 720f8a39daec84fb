"""Streaming deduplication with no time limit between duplicates."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, tracking seen keys in the state store.

    Streaming deduplication has no partial aggregation, so all rows of a hot key would go to one
    task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    # Nested so that it is pickled by value and executors need only Arrow to run it.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def deduplicate_payloads(messages: DataFrame) -> DataFrame:
    """Keep one full message per distinct payload and add `value_sha256`. Tombstones are dropped."""
    hashed_df = messages.where("msg_value IS NOT NULL").selectExpr(
        "*", "unhex(sha2(msg_value, 256)) AS _digest"
    )
    deduplicated_df = deduplicate_stream(hashed_df, "_digest")
    return deduplicated_df.selectExpr(
        "* EXCEPT (_digest)", "lower(hex(_digest)) AS value_sha256"
    )
