"""Impute missing campaigns from rows with a known campaign."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from adloom.functions.predicates import in_date_range
from adloom.operators.joins import join_summary
from adloom.sinks.datasets import store_snapshot
from adloom.sources.tables import read_input
from adloom.storage.workspace import Workspace


def predict_campaigns(facts: DataFrame, training: DataFrame) -> DataFrame:
    """Every row with ``predicted_campaign``, which is null only for a channel without training.

    A placement mostly serves one campaign, so the prediction is its most frequent one. For an
    unknown placement it is the channel's. Ties go to the least name.
    """

    def compute_campaign_mode(
        df: DataFrame, keys: list[str], output_column: str
    ) -> DataFrame:
        counts = df.groupBy(*keys, "campaign").count()
        mode = F.min(struct(-col("count"), "campaign"))["campaign"]
        return counts.groupBy(*keys).agg(mode.alias(output_column))

    placement_keys = ["channel", "placement"]
    placement_modes = compute_campaign_mode(
        training.filter(isnotnull("placement")), placement_keys, "of_placement"
    )
    channel_modes = compute_campaign_mode(training, ["channel"], "of_channel")
    with_placement_mode = join_summary(facts, placement_modes, placement_keys, "left")
    with_modes = join_summary(with_placement_mode, channel_modes, ["channel"], "left")
    prediction = coalesce("of_placement", "of_channel").alias("predicted_campaign")
    return with_modes.select(*facts.columns, prediction)


def fill_campaigns(facts: DataFrame, train_before: date, output_path: str) -> DataFrame:
    """Impute null campaigns and flag them in ``campaign_filled``, then write and return all rows."""
    predicted = predict_campaigns(facts, facts.filter(_is_training(train_before)))
    column_updates = {
        "campaign_filled": isnull("campaign") & isnotnull("predicted_campaign"),
        "campaign": coalesce("campaign", "predicted_campaign"),
    }
    return store_snapshot(predicted.withColumns(column_updates), output_path)


def _is_training(train_before: date) -> Column:
    is_before_cutoff = in_date_range(col("report_date"), None, train_before)
    return isnotnull("campaign") & isnotnull("report_date") & is_before_cutoff


def channel_campaign_fill(
    spark: SparkSession, data_dir: str, train_before: date = date(2021, 3, 1)
) -> DataFrame:
    """Write the imputed table and return predictions for rows outside the training set."""
    facts = read_input(spark, data_dir, "channel_facts")
    imputed = fill_campaigns(facts, train_before, Workspace(spark).path("repaired"))
    as_reported = imputed.withColumn(
        "campaign", when(~col("campaign_filled"), col("campaign"))
    )
    held_out = as_reported.filter(
        ~_is_training(train_before) & isnotnull("predicted_campaign")
    )
    return held_out.select(
        "row_id",
        "channel",
        "report_date",
        "placement",
        "campaign",
        "predicted_campaign",
    )
