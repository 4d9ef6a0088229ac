"""Data quality gate that publishes or quarantines each export batch of actions as a whole."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval
from pyspark.sql.types import DecimalType

from adloom.functions.dates import epoch_microseconds
from adloom.functions.numbers import checksum
from adloom.functions.predicates import all_not_null
from adloom.operators.joins import join_summary
from adloom.operators.versions import get_max_row_per_key
from adloom.schemas import (
    ACTION_HISTORY_SCHEMA,
    BIGINT,
    BOOLEAN,
    TIMESTAMP_NTZ,
    build_schema,
)
from adloom.sinks.datasets import partition_folder, retire_partition, write_partitions
from adloom.sinks.loads import append_load, finish_loads
from adloom.sources.tables import read_dataset, read_input
from adloom.storage.folders import FileSystemClient
from adloom.storage.workspace import Workspace, materialize

VERDICT_SCHEMA = build_schema(
    exported_at=TIMESTAMP_NTZ,
    row_count=BIGINT,
    complete_rows=BIGINT,
    unique_rows=BIGINT,
    timely_rows=BIGINT,
    passed=BOOLEAN,
)
PUBLISHED, QUARANTINE = "published", "quarantine"

_STORED_VERDICT_SCHEMA = build_schema(VERDICT_SCHEMA, checksum=DecimalType(38, 0))


@dataclass(frozen=True)
class QualityThresholds:
    """Minimum percentages of a batch's rows that must be complete, unique and timely."""

    complete_percent: int = 99
    unique_percent: int = 95
    timely_percent: int = 99
    max_age_days: int = 60


def check_batches(
    history: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return one verdict per ``exported_at``. Percentage checks use integer arithmetic, so they are exact."""
    age = col("exported_at") - col("action_ts")
    is_timely = age.between(
        make_dt_interval(), make_dt_interval(lit(thresholds.max_age_days))
    )
    counts_by_id = history.groupBy("exported_at", "action_id").agg(
        count("*").alias("rows"),
        count_if(all_not_null("action_id", "action_ts")).alias("complete"),
        count_if(is_timely).alias("timely"),
    )
    batch_metrics = counts_by_id.groupBy("exported_at").agg(
        F.sum("rows").alias("row_count"),
        F.sum("complete").alias("complete_rows"),
        count_if(col("action_id").isNotNull() & (col("rows") == 1)).alias(
            "unique_rows"
        ),
        F.sum("timely").alias("timely_rows"),
    )
    row_count = col("row_count")
    return batch_metrics.withColumn(
        "passed",
        (col("complete_rows") * 100 >= row_count * thresholds.complete_percent)
        & (col("unique_rows") * 100 >= row_count * thresholds.unique_percent)
        & (col("timely_rows") * 100 >= row_count * thresholds.timely_percent),
    )


def gate_batches(
    history: DataFrame, root: str, thresholds: QualityThresholds = QualityThresholds()
) -> None:
    """Write each new batch in full to 'published' or 'quarantine', then append its verdict.

    A batch that has gained rows since its last verdict is rechecked and overwritten, so it may move
    between the two tables. A batch that is missing previously stored rows raises ``ValueError``, since
    overwriting it would lose them.
    """
    spark = history.sparkSession
    finish_loads(spark, root)
    checksums = history.groupBy("exported_at").agg(
        checksum(*ACTION_HISTORY_SCHEMA.names).alias("checksum")
    )
    previous_verdicts = _read_latest_verdicts(spark, root)
    pending_batches = checksums.join(
        previous_verdicts.select("exported_at", "checksum"),
        ["exported_at", "checksum"],
        "left_anti",
    )
    verdicts = materialize(
        check_batches(history, thresholds).join(pending_batches, "exported_at")
    )
    if verdicts.isEmpty():
        return
    routed_df = join_summary(
        history, verdicts.select("exported_at", "passed"), ["exported_at"], "inner"
    )
    routed_df = routed_df.withColumn("batch", _batch_id())
    passed_by_batch = dict(verdicts.select(_batch_id(), "passed").collect())
    existing_paths = {
        table: _find_batch_folders(spark, f"{root}/{table}", passed_by_batch)
        for table in (PUBLISHED, QUARANTINE)
    }
    for batch_paths in filter(None, existing_paths.values()):
        stored_df = spark.read.schema(ACTION_HISTORY_SCHEMA).parquet(
            *batch_paths.values()
        )
        if not stored_df.exceptAll(routed_df.select(*stored_df.columns)).isEmpty():
            raise ValueError(
                "a batch that was judged before has come again without some of its rows"
            )
    for table, passed in ((PUBLISHED, True), (QUARANTINE, False)):
        write_partitions(
            routed_df.filter(col("passed") == passed).drop("passed"),
            f"{root}/{table}",
            ["batch"],
        )
    for batch_id in existing_paths[PUBLISHED] | existing_paths[QUARANTINE]:
        retire_partition(
            spark,
            f"{root}/{QUARANTINE if passed_by_batch[batch_id] else PUBLISHED}",
            "batch",
            batch_id,
        )
    append_load(spark, root, {"verdicts": verdicts})


def read_gated_rows(
    spark: SparkSession, root: str, table: str = PUBLISHED
) -> DataFrame:
    """Read the published or quarantined rows."""
    return read_dataset(spark, f"{root}/{table}", ACTION_HISTORY_SCHEMA)


def build_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Return each batch's latest verdict with its row count in the published table."""
    counts = (
        read_gated_rows(spark, root)
        .groupBy("exported_at")
        .agg(count("*").alias("published_rows"))
    )
    verdicts = _read_latest_verdicts(spark, root).drop("checksum")
    return verdicts.join(counts, "exported_at", "left").fillna({"published_rows": 0})


def _batch_id() -> Column:
    """Return the batch's partition value: ``exported_at`` in microseconds since the Unix epoch."""
    return epoch_microseconds(col("exported_at")).alias("batch")


def _find_batch_folders(
    spark: SparkSession, table_path: str, batch_ids: Iterable[int]
) -> dict[int, str]:
    """Return the existing partition paths for ``batch_ids``, checking each directly to avoid a full listing."""
    fs = FileSystemClient(spark)
    if not fs.exists(table_path):
        return {}
    paths = {
        batch_id: f"{table_path}/{partition_folder('batch', batch_id)}"
        for batch_id in batch_ids
    }
    return {batch_id: path for batch_id, path in paths.items() if fs.exists(path)}


def _read_latest_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest verdict per batch. Batches only grow, so it is the one with the highest row count."""
    return get_max_row_per_key(
        read_dataset(spark, f"{root}/verdicts", _STORED_VERDICT_SCHEMA),
        ["exported_at"],
        ["row_count"],
    )


def action_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on every export in the vendor's history and return the per-batch report."""
    root = Workspace(spark).root
    gate_batches(read_input(spark, data_dir, "action_history"), root)
    return build_gate_report(spark, root)
