"""Incremental ledger aggregates that tolerate late, duplicate and out-of-order events.

Whether an add is active depends on every event in its transaction, and the number of events per
transaction id is unbounded, so events are persisted in a journal. Each batch replays only the affected
transactions and applies the delta to the stored aggregates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clerkwork.plans.ledger.events import (
    AMOUNT_TYPE,
    EVENT_ORDER,
    TRANSACTION_KEY,
    accepted_amount,
    mark_deleted,
)
from clerkwork.sources.journal import Journal
from clerkwork.sources.store import KeyedTable
from clerkwork.sources.workspace import stage

_POSTING_SCHEMA = f"""
    ledger_id bigint, txn_id bigint, event_time timestamp_ntz, event_id bigint, event_kind string, amount {AMOUNT_TYPE}"""


class LedgerStore:
    """An event journal for all ledgers and its aggregate table ``name``, both stored under ``path``.

    ``key`` and ``measure_schema`` are DDL schemas for the table's key and measure columns. ``replay``
    computes its rows from postings, which are events with their accepted ``amount`` and may contain duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        key: str,
        measure_schema: str,
        replay: Callable[[DataFrame], DataFrame],
    ):
        self.journal = Journal(
            spark,
            f"{path}/journal",
            _POSTING_SCHEMA,
            TRANSACTION_KEY,
            identity=["event_id"],
        )
        self.table = KeyedTable(
            spark,
            f"{path}/{name}",
            f"{key}, {measure_schema}",
            StructType.fromDDL(key).names,
        )
        self.sums = StructType.fromDDL(measure_schema)
        self.replay = replay

    def post(self, events: DataFrame) -> None:
        """Atomically apply the events that are not yet in the store."""
        batch_id = self.table.history.next_version()
        new_postings, prior_postings = self.journal.compare(
            batch_id, events.withColumn("amount", accepted_amount())
        )
        if not batch_id:
            self.table.upsert(0, self.replay(self.journal.append(0, new_postings)))
        elif not new_postings.isEmpty():
            self.table.upsert(
                batch_id,
                self._revised(
                    self.journal.append(batch_id, new_postings), stage(prior_postings)
                ),
            )

    def entries(self) -> DataFrame:
        """Return the active entries after applying all posted events."""
        return get_active_postings(self.journal.rows(self.table.history.next_version()))

    def _revised(self, new_postings: DataFrame, prior_postings: DataFrame) -> DataFrame:
        stored_totals = self.table.current().join(
            new_postings.select("ledger_id").distinct(), "ledger_id", "semi"
        )
        reversals = self.replay(prior_postings).withColumns(
            {name: -F.col(name) for name in self.sums.names}
        )
        return (
            stored_totals.unionByName(reversals)
            .unionByName(self.replay(prior_postings.unionByName(new_postings)))
            .groupBy(*self.table.key)
            .agg(
                *[
                    F.sum(field.name).cast(field.dataType).alias(field.name)
                    for field in self.sums
                ]
            )
        )


def get_active_postings(postings: DataFrame) -> DataFrame:
    """Return the deduplicated accepted adds that are not deleted by a remove in ``postings``."""
    adds = postings.filter("amount is not null").select(
        *TRANSACTION_KEY, *EVENT_ORDER, "amount"
    )
    return mark_deleted(adds, postings).filter("not deleted").drop("deleted").distinct()
