"""A decision-list classifier (Yarowsky, 1994) trained and applied with DataFrame operations.

A feature is any column expression, such as a title or its last word. Training records the most
frequent label and its confidence for each value of each feature. Prediction uses the matching rule
with the highest confidence. The model may be of any size, since it is joined rather than collected.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.joins import lookup_join

_DEFAULT_FEATURE = "any_row"
_Z_SCORE = 1.0


def fit(df: DataFrame, features: Mapping[str, Column], label_col: str) -> DataFrame:
    """Learn rules with columns ``cue`` (the feature name), ``value``, ``label``, ``examples`` and ``confidence``.

    Ties go to the smallest label. Confidence is the Wilson lower bound of the label's proportion, so
    that a value seen twice does not outweigh one that was correct 900 times in 1,000.
    """
    features = {**features, _DEFAULT_FEATURE: F.lit("")}
    entries = [
        F.struct(F.lit(name).alias("cue"), value.alias("value"))
        for name, value in features.items()
    ]
    observations = df.select(
        F.col(label_col).alias("label"), F.inline(F.array(*entries))
    ).dropna()
    rules = (
        observations.groupBy("cue", "value", "label")
        .count()
        .groupBy("cue", "value")
        .agg(
            F.min_by("label", F.struct(F.negate("count"), "label")).alias("label"),
            F.sum("count").alias("examples"),
            F.max("count").cast("double").alias("right"),
        )
    )
    correct = F.col("right")
    examples = F.col("examples")
    margin = _Z_SCORE * F.sqrt(
        correct * (examples - correct) / examples + _Z_SCORE**2 / 4
    )
    return rules.withColumn(
        "confidence", (correct + _Z_SCORE**2 / 2 - margin) / (examples + _Z_SCORE**2)
    ).drop("right")


def predict(
    df: DataFrame, rules: DataFrame, features: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Add the predicted label as ``output_col``.

    A row with no known feature value gets the most frequent label, and null only if there are no rules.
    """
    prediction_cols = {feature: f"_verdict_{feature}" for feature in features}
    scored = df
    for feature, value in features.items():
        feature_rules = rules.filter(F.col("cue") == feature).select(
            F.col("value").alias("_value"),
            F.struct("confidence", "label").alias(prediction_cols[feature]),
        )
        feature_values = df.select(value.alias("_value"))
        scored = lookup_join(
            scored.withColumn("_value", value),
            feature_rules,
            ["_value"],
            like=feature_values,
        )
    best_label = F.array_max(F.array(*prediction_cols.values()))["label"]
    default_label = (
        rules.filter(F.col("cue") == _DEFAULT_FEATURE).select(F.min("label")).scalar()
    )
    return scored.withColumn(output_col, F.coalesce(best_label, default_label)).drop(
        "_value", *prediction_cols.values()
    )
