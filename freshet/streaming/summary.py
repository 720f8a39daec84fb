"""Incrementally aggregate the latest version of every order by category."""

from pyspark.sql import DataFrame

from freshet.functions.orders import AMOUNT
from freshet.operators.changes import CHANGE_PRECEDENCE
from freshet.operators.grouping import summarize
from freshet.paths import HadoopPath
from freshet.runtime import cached
from freshet.schemas import DOUBLE, INT, LONG, MONEY, STRING, TIMESTAMP, build_schema
from freshet.sinks.spec import Batch, TableSpec
from freshet.sinks.table import Table, WriteRequest, apply_writes
from freshet.streaming.job import StreamJob

_CONTRIBUTIONS_SPEC = TableSpec(
    build_schema(
        order_id=STRING,
        updated_time=TIMESTAMP,
        change_id=LONG,
        category=STRING,
        quantity=INT,
        amount=DOUBLE,
    ),
    keys=("order_id",),
    precedence=CHANGE_PRECEDENCE,
)

# Revenue is a decimal so that retractions are exact. Amounts too large for it are summed separately
# to avoid precision loss in the others; that sum resets when the last one is retracted.
_TOTALS_SPEC = TableSpec(
    build_schema(
        category=STRING,
        orders=LONG,
        units=LONG,
        revenue=MONEY,
        outsized_orders=LONG,
        outsized_revenue=DOUBLE,
    )
)
_IS_OUTSIZED = "abs(amount) >= 1e15"


class CategorySummary:
    """Maintains order, unit and revenue totals per category in `folder` from a change stream.

    Each batch retracts its orders' previous contributions and adds their current ones, so it only
    reads the buckets containing those orders.
    """

    def __init__(self, changes: DataFrame, folder: HadoopPath):
        spark = changes.sparkSession
        self._totals = Table.ensure(spark, folder / "summary", _TOTALS_SPEC)
        self._contributions = Table.ensure(
            spark, folder / "contributions", _CONTRIBUTIONS_SPEC
        )
        updates = changes.where("order_id IS NOT NULL").selectExpr(
            "*", f"{AMOUNT} AS amount"
        )
        self.job = StreamJob.for_each_batch(
            _CONTRIBUTIONS_SPEC.conform(updates), self._handle, folder / "checkpoint"
        )

    def read(self) -> DataFrame:
        return self._totals.read().selectExpr(
            "category",
            "orders",
            "units",
            "CAST(revenue AS DOUBLE) + outsized_revenue AS revenue",
        )

    def _handle(self, changes: DataFrame, batch: Batch) -> None:
        updates = _CONTRIBUTIONS_SPEC.reduce(changes)
        with cached(updates) as row_count:
            if row_count == 0:
                return
            previous = self._contributions.lookup(updates)
            current = _CONTRIBUTIONS_SPEC.reduce(previous.unionByName(updates))
            deltas = _to_signed_deltas(current, +1).unionByName(
                _to_signed_deltas(previous, -1)
            )
            totals = summarize(
                deltas.unionByName(self._totals.read()),
                ["category"],
                *(
                    f"sum({name}) AS {name}"
                    for name in _TOTALS_SPEC.schema.fieldNames()[1:-1]
                ),
                "IF(sum(outsized_orders) = 0, 0D, sum(outsized_revenue)) AS outsized_revenue",
            )
            # Commit the totals first; a retried batch then skips them. If the contributions were
            # committed first, a retry would compute zero deltas and lose the update.
            apply_writes(
                [
                    WriteRequest(
                        self._totals, "replace", totals.where("orders > 0"), batch
                    ),
                    WriteRequest(
                        self._contributions, "upsert", updates, batch, unique=True
                    ),
                ]
            )


def _to_signed_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    in_range_amount = f"coalesce(IF({_IS_OUTSIZED}, NULL, {sign} * amount), 0D)"
    return contributions.selectExpr(
        "category",
        f"{sign}L AS orders",
        f"{sign}L * coalesce(quantity, 0) AS units",
        f"CAST({in_range_amount} AS {MONEY.simpleString()}) AS revenue",
        f"IF({_IS_OUTSIZED}, {sign}L, 0L) AS outsized_orders",
        f"IF({_IS_OUTSIZED}, {sign} * amount, 0D) AS outsized_revenue",
    )
