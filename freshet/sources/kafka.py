"""Read and write Apache Kafka topics. Requires Spark's Kafka connector package."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.time import EPOCH
from freshet.paths import HadoopPath
from freshet.sinks.spec import PART_COLUMN
from freshet.sources.subscription import Offsets, Subscription

SERIAL_HEADER = "serial"


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster client. `options`, such as credentials, are passed to the connector."""

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(
        self, subscription: Subscription, checkpoint: HadoopPath
    ) -> DataFrame:
        """Stream the subscribed topics. The connector checkpoints the starting offsets itself."""
        options = {
            "subscribe": ",".join(subscription.topics),
            "failOnDataLoss": str(subscription.fail_on_data_loss).lower(),
        }
        start = subscription.start
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(
                (start - EPOCH) // timedelta(milliseconds=1)
            )
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = (
                start if isinstance(start, str) else json.dumps(start)
            )
        if subscription.batch_cap is not None:
            options["maxOffsetsPerTrigger"] = str(subscription.batch_cap)
        return self._load(self.spark.readStream, options)

    def admit(
        self, batch_df: DataFrame, subscription: Subscription
    ) -> Iterator[DataFrame]:
        """Yield the batch unchanged: the connector limits its size and reads each offset once."""
        yield batch_df

    def admit_runs(
        self, batch_df: DataFrame, subscription: Subscription, run_length: int
    ) -> Iterator[tuple[DataFrame, range]]:
        """Yield the batch as a single-part run, since each trigger produces one batch."""
        yield batch_df.withColumn(PART_COLUMN, F.lit(0)), range(1)

    def read_topic(self, topic: str) -> DataFrame:
        """Read all messages retained in a topic."""
        return self._load(
            self.spark.read, {"subscribe": topic, "startingOffsets": "earliest"}
        )

    def read_from(self, offsets: Offsets) -> DataFrame:
        """Read the given partitions from `offsets` (inclusive) to the latest offset."""
        assignment = {
            topic: sorted(partitions) for topic, partitions in offsets.items()
        }
        options = {
            "assign": json.dumps(assignment),
            "startingOffsets": json.dumps(offsets),
        }
        return self._load(self.spark.read, options)

    def publish(self, topic: str, batches: Sequence[tuple[int, DataFrame]]) -> None:
        """Publish encoded messages with `acks=all` and at-least-once delivery.

        Tasks send in parallel, so messages with the same key may arrive out of order. Consumers
        can reorder them by `msg_serial`, which is sent as a header if the column is present.
        """
        for _, messages in sorted(batches, key=lambda batch: batch[0]):
            self._send(topic, messages)

    def _send(self, topic: str, messages: DataFrame) -> None:
        header_expr = (
            f"named_struct('key', '{SERIAL_HEADER}', "
            "'value', CAST(CAST(msg_serial AS STRING) AS BINARY))"
        )
        headers = (
            [f"array({header_expr}) AS headers"]
            if "msg_serial" in messages.columns
            else []
        )
        records = messages.selectExpr("msg_key AS key", "msg_value AS value", *headers)
        options = {
            "topic": topic,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }
        records.write.format("kafka").options(**self._options(options)).mode(
            "append"
        ).save()

    def _options(self, options: Mapping[str, str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **options,
            **self.options,
        }

    def _load(self, reader, options: Mapping[str, str]) -> DataFrame:
        options = self._options({"includeHeaders": "true", **options})
        serial_expr = (
            f"get(filter(headers, header -> header.key = '{SERIAL_HEADER}'), 0).value"
        )
        records = reader.format("kafka").options(**options).load()
        return records.selectExpr(
            "key AS msg_key",
            "value AS msg_value",
            "topic",
            "CAST(`partition` AS BIGINT) AS msg_partition",
            "`offset` AS msg_offset",
            "`timestamp` AS msg_time",
            f"try_cast(CAST({serial_expr} AS STRING) AS BIGINT) AS msg_serial",
        )
