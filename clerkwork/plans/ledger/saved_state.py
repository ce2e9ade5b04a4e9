"""Save and load ledgers in the tracker's native format: a JSON array of objects with id, text and amount."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.json import (
    parse_json_object_array,
    number_value,
    quote_json_string,
    string_value,
)
from clerkwork.operators.ordering import with_running_sums
from clerkwork.plans.ledger.events import (
    AMOUNT_TYPE,
    EVENT_ORDER,
    get_active_entries,
    total_aggregates,
)
from clerkwork.sources.share import filter_files_by_suffix, read_share
from clerkwork.sources.sinks import save_table, run_concurrently
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import materialize, resolve_output_folder

CHUNK_SIZE = 1000
_AMOUNT_LIMIT = 10**12


def serialize_state_chunks(
    events: DataFrame, piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """Serialize each ledger's active entries to JSON arrays of at most ``piece_size`` items, or '[]' if empty."""
    trimmed_amount = F.rtrim(
        F.rtrim(F.col("amount").cast("string"), F.lit("0")), F.lit(".")
    )
    entry_json = F.concat(
        F.lit('{"id":'),
        "txn_id",
        F.lit(',"text":'),
        quote_json_string("txn_text"),
        F.lit(',"amount":'),
        trimmed_amount,
        F.lit("}"),
    )
    # Add a placeholder row per ledger. It sorts first and ensures that even an empty ledger gets a chunk.
    entries = get_active_entries(events, "event_time", "txn_id", "txn_text", "amount")
    json_rows = entries.select("ledger_id", *EVENT_ORDER, entry_json.alias("json"))
    json_rows = json_rows.unionByName(
        events.select("ledger_id").distinct(), allowMissingColumns=True
    )
    joined_json = F.array_join(
        F.sort_array(F.collect_list(F.struct("entry_no", "json")))["json"], ","
    )
    return (
        with_running_sums(
            json_rows,
            ["ledger_id"],
            EVENT_ORDER,
            {"entry_no": F.expr("int(json is not null)")},
            like=events,
        )
        .groupBy(
            "ledger_id",
            F.expr(f"int(greatest(ceil(entry_no / {piece_size}), 1)) as piece_no"),
        )
        .agg(
            F.count("json").alias("entries"),
            F.concat(F.lit("["), joined_json, F.lit("]")).alias("state"),
        )
    )


def parse_saved_ledgers(share_entries: DataFrame) -> DataFrame:
    """Each ``.ledger.json`` file with its ``status`` (ok, absent or broken) and its array of ``items``."""
    items = F.transform(
        parse_json_object_array("body", "id: variant, text: variant, amount: variant"),
        _deserialize_entry,
    )
    status = (
        F.when(F.isnull("body"), "absent")
        .when(F.isnull("items"), "broken")
        .otherwise("ok")
    )
    ledgers = (
        filter_files_by_suffix(share_entries, ".ledger.json")
        .withColumn("items", items)
        .withColumn("status", status)
    )
    return ledgers.selectExpr(
        "full_path", "status", "items", "if(status = 'broken', body, null) as body"
    )


def compute_saved_totals(ledgers: DataFrame) -> DataFrame:
    """Compute each saved ledger's totals: zero if no state was saved, and null if the file is malformed."""
    entries = ledgers.select("full_path", "status", F.inline_outer("items"))
    totals = entries.groupBy("full_path", "status").agg(*total_aggregates())
    return totals.withColumns(
        {
            name: F.when(F.col("status") != "broken", F.col(name))
            for name in totals.columns[2:]
        }
    )


@job
def ledger_state_save(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Save every ledger's active entries as JSON state, chunked to support ledgers of any size."""
    chunks = serialize_state_chunks(
        read_table(spark, data_dir, "ledger_events"), piece_size
    )
    return save_table(
        chunks, f"{resolve_output_folder(spark, out_dir, 'ledger_state_save')}/state"
    )


@job
def ledger_state_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Restore saved ledgers to a table of entries, quarantine malformed files, and recompute the totals."""
    ledgers = materialize(parse_saved_ledgers(read_share(spark, data_dir, folder)))
    items = ledgers.select("full_path", F.posexplode("items"))
    restored_entries = items.selectExpr("full_path", "pos + 1 as entry_no", "col.*")
    output_path = resolve_output_folder(spark, out_dir, "ledger_state_load")
    run_concurrently(
        spark,
        lambda: save_table(restored_entries, f"{output_path}/entries"),
        lambda: save_table(
            ledgers.filter("status = 'broken'").select("full_path", "body"),
            f"{output_path}/quarantine",
        ),
    )
    return compute_saved_totals(ledgers)


def _deserialize_entry(item: Column) -> Column:
    """Deserialize an entry, rounding its amount to two decimals. Non-numeric or out-of-range amounts become 0."""
    in_range = F.abs(number_value(item["amount"], "decimal(38,18)")) < _AMOUNT_LIMIT
    amount = F.when(in_range, item["amount"].try_cast(AMOUNT_TYPE)).otherwise(0)
    return F.struct(
        number_value(item["id"], "bigint").alias("id"),
        string_value(item["text"]).alias("text"),
        amount.alias("amount"),
    )
