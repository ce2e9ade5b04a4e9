"""Analysis of ledger amounts, including entries that were later removed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.functions.dates import timestamp_ntz_literal, month_start
from clerkwork.functions.text import strip
from clerkwork.operators import decision_list
from clerkwork.operators.sequences import has_pair_summing_to
from clerkwork.plans.ledger.events import MONEY_TYPE, get_accepted_adds, accepted_amount
from clerkwork.sources.sinks import save_table
from clerkwork.sources.tables import read_table
from clerkwork.sources.workspace import resolve_output_folder

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most the number of amounts divided by this value.
_QUANTILE_ACCURACY = 1000


def estimate_amount_quantiles(events: DataFrame) -> DataFrame:
    """Compute entry counts and approximate quantiles of absolute amounts by month and side (income or expense)."""
    amounts = (
        get_accepted_adds(events)
        .select("event_id", month_start("event_time").alias("month"), "amount")
        .distinct()
    )
    side = F.when(F.col("amount") > 0, "income").when(F.col("amount") < 0, "expense")
    cents = (F.abs("amount") * 100).cast("bigint")
    estimates = F.percentile_approx(
        cents, list(QUANTILES.values()), _QUANTILE_ACCURACY
    ).cast("array<decimal(18,0)>")
    quantiles = [
        (estimates[index] / 100).cast(MONEY_TYPE).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    nonzero_amounts = amounts.filter("amount != 0")
    return nonzero_amounts.groupBy("month", side.alias("side")).agg(
        F.count("*").alias("entries"), *quantiles
    )


def get_labelled_entries(events: DataFrame) -> DataFrame:
    """Return distinct accepted add events with non-zero amounts, with ``is_expense`` and normalized ``wording``."""
    add_events = get_accepted_adds(events).filter("amount != 0")
    description = F.lower(strip("txn_text")).alias("wording")
    return add_events.select(
        "event_id", "event_time", F.expr("amount < 0 as is_expense"), description
    ).distinct()


def description_features() -> dict[str, Column]:
    """Return the first word and first two words as features, since descriptions tend to start with the entry type."""
    return {
        "first_word": F.substring_index("wording", " ", 1),
        "first_words": F.substring_index("wording", " ", 2),
    }


@job
def ledger_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income and expense quantiles per month, across all ledgers."""
    return estimate_amount_quantiles(read_table(spark, data_dir, "ledger_events"))


@job
def ledger_pair_sum(
    spark: SparkSession, data_dir: str, targets: Sequence[int] = (0, 100)
) -> DataFrame:
    """Check each ledger for two distinct amounts that sum to a target, such as an entry and its reversal."""
    amounts = read_table(spark, data_dir, "ledger_events").select(
        "ledger_id", accepted_amount().alias("amount")
    )
    return has_pair_summing_to(amounts, "ledger_id", "amount", targets)


@job
def ledger_sign_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: datetime | str = "2020-11-01",
) -> DataFrame:
    """Train on earlier descriptions to predict whether later entries are expenses, to detect sign errors.

    The prediction defaults to expense on a tie or when no rule applies.
    """
    entries = get_labelled_entries(read_table(spark, data_dir, "ledger_events"))
    is_training = F.col("event_time") < timestamp_ntz_literal(train_before)
    training_data = entries.filter(is_training).selectExpr(
        "wording", "not is_expense as is_income"
    )
    rules = decision_list.fit(training_data, description_features(), "is_income")
    rules = save_table(
        rules, f"{resolve_output_folder(spark, out_dir, 'ledger_sign_model')}/rules"
    )
    predictions = decision_list.predict(
        entries.filter(~is_training), rules, description_features(), "is_income"
    )
    return predictions.selectExpr(
        "event_id", "is_expense", "is_income is not true as predicted_expense"
    )
