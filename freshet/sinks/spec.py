"""Table specifications and the batch identifiers that make writes idempotent."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from freshet.functions.text import quoted
from freshet.operators.grouping import latest, latest_with_totals

# When several batches are read together, this column holds the `part` of each row's batch.
PART_COLUMN = "batch_part"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, partitioning and, for upserts, deduplication rules.

    For each key, the row that ranks highest by the `precedence` expressions is kept, with nulls
    ranked lowest. `counters` are summed instead of replaced. Rows are hashed into `buckets` by
    their keys, or by the subset in `bucket_by`; the bucket count is fixed at table creation.
    """

    schema: StructType
    partition_by: str | None = None
    keys: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    counters: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int | None = None

    def __post_init__(self):
        for name in ("keys", "precedence", "counters", "bucket_by"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        partition_cols = [self.partition_by] if self.partition_by else []
        require_columns(
            self.schema, [*partition_cols, *self.keys, *self.counters, *self.bucket_by]
        )
        if self.keys and not self.precedence:
            raise ValueError(
                "a table with keys needs a precedence to choose among their rows"
            )
        if self.keys and not set(self.bucket_by) <= set(self.keys):
            raise ValueError(
                "a key must stay in its bucket, so only keys can choose it"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast `df` to the table schema, filling missing non-key columns with null."""
        input_cols = set(df.columns)
        missing_keys = [key for key in self.keys if key not in input_cols]
        if missing_keys:
            raise ValueError(f"the rows lack the key columns {missing_keys}")
        if df.schema == self.schema:
            return df
        return df.selectExpr(
            *(quoted(name) for name in self.schema.fieldNames() if name in input_cols)
        ).to(self.schema)

    def reduce(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one row per key by precedence, summing any counters."""
        if self.counters:
            return latest_with_totals(df, self.keys, self.precedence, self.counters)
        return latest(df, self.keys, self.precedence)

    def to_json(self) -> dict:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, value: dict) -> TableSpec:
        return cls(**{**value, "schema": StructType.fromJson(value["schema"])})


@dataclass(frozen=True)
class Batch:
    """Identifies batch `number` of a `writer`. Tables apply each batch once, so retries are safe.

    `time` overrides the wall-clock commit time when history is replayed. A batch that exceeds its
    size limit is split into several `part`s, which tables treat as separate batches.
    """

    writer: str
    number: int
    time: datetime | None = None
    part: int = 0

    @property
    def position(self) -> list[int]:
        return [self.number, self.part]


def require_columns(schema: StructType, names: list[str]) -> None:
    """Raise ValueError if any of the named columns is missing from `schema`."""
    unknown_cols = [name for name in names if name not in schema.fieldNames()]
    if unknown_cols:
        raise ValueError(
            f"unknown columns {unknown_cols}; the schema has {schema.fieldNames()}"
        )
