"""Incrementally update table-level check metrics on each load, without rescanning earlier loads.

A load is the set of rows with the same channel and ``loaded_at``. State is stored in three datasets.
'loads' lists the applied loads. 'days' holds additive aggregates per channel and load date. 'ids'
holds the count of each id per load date, used to detect when a load duplicates a previously unique id.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, lit, to_date, when
from pyspark.sql.types import DecimalType

from adloom.functions.numbers import (
    checksum,
    mean_from_sums,
    power_sums,
    stddev_from_sums,
    sum_or_zero,
)
from adloom.operators.joins import join_summary, prefilter_by_keys
from adloom.schemas import (
    BIGINT,
    DATE,
    STRING,
    TIMESTAMP_NTZ,
    conform_to_schema,
    build_schema,
)
from adloom.sinks.loads import append_load, finish_loads
from adloom.sources.tables import read_dataset, read_input, union_frames
from adloom.storage.workspace import Workspace, cached, materialize

_LOAD_KEYS = ["channel", "loaded_at"]
_BIG_INTEGER_TYPE = DecimalType(38, 0)
_LOADS_SCHEMA = build_schema(
    channel=STRING, loaded_at=TIMESTAMP_NTZ, checksum=_BIG_INTEGER_TYPE
)
_ID_COUNTS_SCHEMA = build_schema(
    channel=STRING, row_id=BIGINT, load_date=DATE, copies=BIGINT
)
_DAILY_METRICS_SCHEMA = build_schema(
    channel=STRING,
    load_date=DATE,
    row_count=BIGINT,
    with_campaign=BIGINT,
    unique_change=BIGINT,
    spend_min=BIGINT,
    spend_max=BIGINT,
    n=BIGINT,
    total=_BIG_INTEGER_TYPE,
    squares=_BIG_INTEGER_TYPE,
    squares_high=_BIG_INTEGER_TYPE,
)


def apply_loads(facts: DataFrame, state_root: str) -> None:
    """Idempotently apply new loads to the state. Loads may arrive in any order.

    A load that is replayed with different rows raises ``ValueError``, because the state does not
    record which of its rows have already been counted.
    """
    spark = facts.sparkSession
    finish_loads(spark, state_root)
    applied_loads = read_dataset(
        spark, f"{state_root}/loads", _LOADS_SCHEMA
    ).withColumnRenamed("checksum", "applied")
    incoming_loads = facts.groupBy(*_LOAD_KEYS).agg(
        checksum("row_id", "campaign", "spend_cents").alias("checksum")
    )
    loads = materialize(incoming_loads.join(applied_loads, _LOAD_KEYS, "left"))
    mismatch_expr = F.max(
        when(col("checksum") != col("applied"), concat_ws(" at ", *_LOAD_KEYS))
    )
    load_count, applied_count, mismatched_load = loads.agg(
        count("*"), count("applied"), mismatch_expr
    ).first()
    if mismatched_load is not None:
        raise ValueError(
            f"the load of {mismatched_load} was applied before with other rows"
        )
    if applied_count == load_count:
        return

    new_loads = loads.filter(isnull("applied"))
    new_facts = (
        join_summary(facts, new_loads.select(*_LOAD_KEYS), _LOAD_KEYS, "left_semi")
        if applied_count
        else facts
    )
    new_facts = new_facts.withColumn("load_date", to_date("loaded_at"))
    daily_aggregates = new_facts.groupBy("channel", "load_date").agg(
        count("*").alias("row_count"),
        count("campaign").alias("with_campaign"),
        F.min("spend_cents").alias("spend_min"),
        F.max("spend_cents").alias("spend_max"),
        *power_sums(col("spend_cents"), lit(1)),
    )
    new_id_counts = new_facts.groupBy("channel", "row_id", "load_date").agg(
        count("*").alias("copies")
    )
    with cached(new_id_counts):
        stored_id_counts = read_dataset(spark, f"{state_root}/ids", _ID_COUNTS_SCHEMA)
        if not stored_id_counts.isEmpty():
            stored_id_counts = prefilter_by_keys(
                stored_id_counts,
                new_id_counts.select("channel", "row_id"),
                null_safe=True,
            )
        daily_metrics = union_frames(
            [
                daily_aggregates,
                _compute_unique_count_deltas(new_id_counts, stored_id_counts),
            ],
            _DAILY_METRICS_SCHEMA,
        )
        append_load(
            spark,
            state_root,
            {
                "days": daily_metrics,
                "ids": conform_to_schema(new_id_counts, _ID_COUNTS_SCHEMA),
                "loads": conform_to_schema(new_loads, _LOADS_SCHEMA),
            },
        )


def _compute_unique_count_deltas(
    new_id_counts: DataFrame, stored_id_counts: DataFrame
) -> DataFrame:
    """Compute how the new ids adjust the daily change in unique id count, per channel and load date.

    A late-arriving load also corrects later dates on which one of its ids had been counted as new.
    """
    combined_df = union_frames(
        [new_id_counts, stored_id_counts.withColumn("old", col("copies"))]
    )
    by_id_and_date = combined_df.repartition("channel", "row_id").groupBy(
        "channel", "row_id", "load_date"
    )
    counts = by_id_and_date.agg(
        F.sum("copies").alias("all"), sum_or_zero("old").alias("old")
    )

    def compute_unique_delta(count_column: str) -> Column:
        running_count = F.sum(count_column).over(
            Window.partitionBy("channel", "row_id").orderBy("load_date")
        )
        return (running_count == 1).cast("int") - (
            running_count - col(count_column) == 1
        ).cast("int")

    deltas = counts.withColumn(
        "change", compute_unique_delta("all") - compute_unique_delta("old")
    )
    return deltas.groupBy("channel", "load_date").agg(
        F.sum("change").alias("unique_change")
    )


def compute_running_metrics(spark: SparkSession, state_root: str) -> DataFrame:
    """Return each channel's cumulative metrics as of each load date."""
    cumulative_window = Window.partitionBy("channel").orderBy("load_date")
    row_count, campaign_count, unique_count, spend_count, spend_sum, *square_sums = (
        F.sum(name).over(cumulative_window)
        for name in (
            "row_count",
            "with_campaign",
            "unique_change",
            "n",
            "total",
            "squares",
            "squares_high",
        )
    )
    # Each date has several state rows. The range frame gives them identical values, which distinct() deduplicates.
    return (
        read_dataset(spark, f"{state_root}/days", _DAILY_METRICS_SCHEMA)
        .select(
            "channel",
            "load_date",
            row_count.alias("row_count"),
            (campaign_count / row_count).alias("campaign_completeness"),
            (unique_count / row_count).alias("id_uniqueness"),
            F.min("spend_min").over(cumulative_window).alias("spend_min"),
            F.max("spend_max").over(cumulative_window).alias("spend_max"),
            mean_from_sums(spend_count, spend_sum).alias("spend_mean"),
            stddev_from_sums(spend_count, spend_sum, *square_sums).alias(
                "spend_stddev"
            ),
        )
        .distinct()
    )


def channel_incremental_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all loads and return each channel's table-level metrics as of each load date."""
    state_root = Workspace(spark).root
    apply_loads(read_input(spark, data_dir, "channel_facts"), state_root)
    return compute_running_metrics(spark, state_root)
