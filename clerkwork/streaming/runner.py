"""Run a streaming query over all available data, then stop.

Offsets and state are checkpointed in the job's output directory. Rerunning a job with the same
directory, on a schedule or after a failure, resumes exactly where it left off.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clerkwork.sources.store import KeyedTable
from clerkwork.sources.workspace import short_lived_stages

FILES_PER_BATCH = 1000


def run_available_now(writer: DataStreamWriter, output_path: str) -> None:
    """Start a streaming query with the ``availableNow`` trigger and wait for it to finish."""
    writer.option("checkpointLocation", f"{output_path}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def run_foreach_batch(
    stream_df: DataFrame,
    output_path: str,
    batch_handler: Callable[[int, DataFrame], None],
) -> None:
    """Call ``batch_handler`` with each micro-batch's ID and rows (only the updated rows for an aggregation).

    After a failure, the last batch is replayed with the same batch ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stages(batch_df.sparkSession):
            batch_handler(batch_id, batch_df)

    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        output_path,
    )


def upsert_stream_to_table(
    aggregated_df: DataFrame, output_path: str, table_name: str, key_columns: list[str]
) -> DataFrame:
    """Upsert each micro-batch of a streaming aggregation into a keyed table and return the table's current rows."""
    table = KeyedTable(
        aggregated_df.sparkSession,
        f"{output_path}/{table_name}",
        aggregated_df.schema,
        key_columns,
    )

    def upsert_batch(batch_id: int, updates_df: DataFrame) -> None:
        if table.has_version(batch_id):
            # This batch is already committed, but it must still be computed for the streaming state to advance.
            updates_df.write.save(format="noop", mode="append")
        else:
            table.upsert(batch_id, updates_df)

    run_foreach_batch(aggregated_df, output_path, upsert_batch)
    return table.current()
