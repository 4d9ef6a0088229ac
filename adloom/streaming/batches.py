"""Helpers for micro-batch processing and incremental daily reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from adloom.functions.predicates import in_allow_list
from adloom.operators.tasks import get_target_parallelism, session_setting
from adloom.sinks.loads import append_load
from adloom.sinks.tables import Table
from adloom.sources.tables import read_dataset
from adloom.storage.workspace import cached

Transform = Callable[[DataFrame], DataFrame]

_PARTITION_DISCOVERY_PARALLELISM_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def process_available_batches(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each currently available micro-batch and its batch ID."""
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    # By default, the file source launches one listing task per file in a batch.
    with session_setting(
        spark, _PARTITION_DISCOVERY_PARALLELISM_KEY, get_target_parallelism(spark)
    ):
        writer.trigger(availableNow=True).start().awaitTermination()


def maintain_daily_report(
    stream_df: DataFrame,
    root: str,
    report_table: Table,
    date_col: str,
    summarize_batch: Transform,
    merge_summaries: Transform,
) -> None:
    """Incrementally update ``report_table`` to reflect the merged summaries of all batches so far.

    ``summarize_batch`` reduces a batch to partial aggregates, which ``merge_summaries`` combines across
    batches. Both must preserve ``date_col``. Summaries are partitioned by week. A batch recomputes only
    the dates it contains, however old they are, so its cost does not grow with the history.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with cached(
            summarize_batch(batch_df).withColumn("week", trunc(date_col, "week"))
        ) as batch_summary_df:
            affected_dates = (
                batch_summary_df.select(date_col, "week").distinct().collect()
            )
            append_load(
                spark,
                root,
                {"summaries": batch_summary_df},
                {"summaries": ["week"]},
                batch_id,
            )
        is_affected_date = in_allow_list(
            col(date_col), {row[date_col] for row in affected_dates}
        )
        is_affected_week = in_allow_list(
            col("week"), {row.week for row in affected_dates}
        )
        summaries_df = read_dataset(spark, f"{root}/summaries", batch_summary_df.schema)
        recomputed_df = merge_summaries(
            summaries_df.filter(is_affected_week & is_affected_date)
        )
        report_table.replace(
            report_table.read(spark)
            .filter(~is_affected_date)
            .unionByName(recomputed_df)
        )

    process_available_batches(stream_df, f"{root}/checkpoint", process_batch)
