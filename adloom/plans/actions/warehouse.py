"""Publish actions to the warehouse's main table through a staging table."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    isnull,
    lit,
    to_date,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from adloom.functions.numbers import sum_or_zero
from adloom.functions.paths import is_hidden, relative_path, decode_source_path
from adloom.functions.predicates import in_date_range
from adloom.operators.promotion import promote
from adloom.operators.versions import get_latest_versions
from adloom.schemas import (
    ACTION_SCHEMA,
    ACTION_TABLE_SCHEMA,
    BIGINT,
    STRING,
    conform_to_schema,
    build_schema,
)
from adloom.sinks.daily_tables import DailyTable
from adloom.sinks.datasets import MirrorSummary, mirror_dataset, write_snapshot
from adloom.sinks.tables import StagingValidationError, Table, load_staging
from adloom.sinks.transfers import TransferVerificationError, transfer_files
from adloom.sources.tables import create_empty_df, read_input, scan_table, union_frames
from adloom.storage.folders import FileSystemClient
from adloom.storage.workspace import Workspace, materialize


@dataclass(frozen=True)
class Warehouse:
    """A main table and its staging table. ``root`` contains 'transfer', 'staging' and 'published'."""

    root: str
    staging_table: str
    main: Table

    @classmethod
    def scratch(cls, workspace: Workspace, main: Table) -> "Warehouse":
        return cls(workspace.path("warehouse"), workspace.table_name("staging"), main)

    @property
    def transfer(self) -> str:
        return f"{self.root}/transfer"

    @property
    def staging_folder(self) -> str:
        return f"{self.root}/staging"

    def stage(self, df: DataFrame) -> DataFrame:
        """Overwrite the staging table with ``df`` and return the table."""
        return load_staging(df, self.staging_table, self.staging_folder)


def to_action_table_schema(history: DataFrame) -> DataFrame:
    """Conform exported action rows to the schema used by the lake and the main table."""
    return conform_to_schema(
        history.withColumn("action_date", to_date("action_ts")), ACTION_TABLE_SCHEMA
    )


def publish_export(
    spark: SparkSession,
    export_path: str,
    warehouse: Warehouse,
    allow_empty: bool = False,
    keep_equal: bool = False,
) -> bool:
    """Overwrite the transfer directory, staging and main in order. Return whether the export was published.

    The export's Parquet files may have any names and be nested at any depth or in partition directories.
    Publishing is all-or-nothing: ``StagingValidationError`` is raised unless staging matches the row count
    in the Parquet footers and has every column of main. An empty export usually indicates an upstream
    failure, so it is skipped by default. The last step writes a 'published/<time>/_SUCCESS' marker.

    With ``keep_equal``, files that are unchanged since the previous publish are not transferred again.
    """
    lenient_reader = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=True
    )
    if (
        not allow_empty
        and lenient_reader.schema(warehouse.main.schema).parquet(export_path).isEmpty()
    ):
        return False
    mirror_summary = mirror_dataset(spark, export_path, warehouse.transfer, keep_equal)
    staging = warehouse.stage(_read_transferred_rows(spark, mirror_summary, warehouse))
    if (staged_count := staging.count()) != mirror_summary.rows:
        raise StagingValidationError(
            f"staging holds {staged_count} rows, but the export's files hold {mirror_summary.rows}"
        )
    promote(staging, warehouse.main, "replace", stored_at=warehouse.staging_folder)
    FileSystemClient(spark).touch(
        f"{warehouse.root}/published/{datetime.now(UTC):%Y-%m-%d/%H%M%S}/_SUCCESS"
    )
    return True


def _read_transferred_rows(
    spark: SparkSession, mirror_summary: MirrorSummary, warehouse: Warehouse
) -> DataFrame:
    """Read the transfer directory. The schema is inferred, but partition columns use the main table's types."""
    if mirror_summary.damaged_file:
        raise StagingValidationError(
            f"the export's file {mirror_summary.damaged_file} is damaged"
        )
    if not mirror_summary.layouts:
        raise StagingValidationError("the export holds no Parquet file")

    def create_reader() -> DataFrameReader:
        # Skip non-Parquet files such as notes and manifests. The row count check catches any skipped data.
        return spark.read.options(
            mergeSchema=True, ignoreCorruptFiles=mirror_summary.other_files > 0
        )

    df = create_reader().option("recursiveFileLookup", True).parquet(warehouse.transfer)
    partition_fields = [
        field
        for field in warehouse.main.schema
        if field.name in chain(*mirror_summary.layouts)
    ]
    if partition_fields and len(mirror_summary.layouts) > 1:
        raise StagingValidationError(
            f"the export's files are partitioned in different ways: {mirror_summary.layouts}"
        )
    if partition_fields:
        fields = {field.name: field for field in (*df.schema, *partition_fields)}
        df = (
            create_reader()
            .schema(StructType(list(fields.values())))
            .parquet(warehouse.transfer)
        )
    if missing_cols := [
        name for name in warehouse.main.schema.names if name not in df.columns
    ]:
        raise StagingValidationError(f"the export lacks the columns {missing_cols}")
    return df


def transfer_export(
    spark: SparkSession, source: str, prefix: str, destination: str
) -> DataFrame:
    """Copy an action export with ``transfer_files``, and report the row count and revenue per copied file.

    Files that Spark would not read as part of the export are reported with zero rows and revenue.
    """
    transfer_results = transfer_files(spark, source, prefix, destination)
    is_data_file = (col("row_count") > 0) & ~is_hidden(col("path"))
    totals = create_empty_df(
        spark, build_schema(path=STRING, scanned_rows=BIGINT, revenue_cents=BIGINT)
    )
    if FileSystemClient(spark).exists(destination):
        lenient_reader = spark.read.options(
            recursiveFileLookup=True, ignoreCorruptFiles=True
        )
        by_file = (
            lenient_reader.schema("revenue_cents bigint")
            .parquet(destination)
            .groupBy("_metadata.file_path")
        )
        file_totals = by_file.agg(count("*"), F.sum("revenue_cents")).toDF(
            *totals.columns
        )
        destination_prefix = f"{FileSystemClient(spark).qualify(destination)}/"
        totals = file_totals.withColumn(
            "path", relative_path(decode_source_path("path"), destination_prefix)
        )
    report = materialize(transfer_results.join(totals, "path", "left").fillna(0))
    if mismatch := report.filter(
        is_data_file & (col("scanned_rows") != col("row_count"))
    ).first():
        raise TransferVerificationError(
            f"only {mismatch.scanned_rows} of the rows in {mismatch.path} can be read"
        )
    scanned_rows = col("scanned_rows").alias("row_count")
    return report.select(
        "path", scanned_rows, "revenue_cents", "source_sha256", "target_sha256"
    )


def daily_total_aggregates() -> list[Column]:
    """Return the control total expressions used to reconcile two copies of a day's actions."""
    return [
        count("*").alias("row_count"),
        count_distinct("action_id").alias("action_ids"),
        sum_or_zero("revenue_cents").alias("revenue_cents"),
    ]


def compute_control_totals(
    spark: SparkSession, export_path: str, warehouse: Warehouse
) -> DataFrame:
    """Compute daily control totals for each stage. After a publish, all four stages match."""
    stages: Mapping[str, DataFrame] = {
        "export": spark.read.schema(ACTION_TABLE_SCHEMA).parquet(export_path),
        "transfer": spark.read.schema(ACTION_TABLE_SCHEMA).parquet(warehouse.transfer),
        "staging": scan_table(spark, warehouse.staging_table),
        "main": warehouse.main.read(spark),
    }
    combined_df = union_frames(
        df.withColumn("stage", lit(name)) for name, df in stages.items()
    )
    return combined_df.groupBy("stage", "action_date").agg(*daily_total_aggregates())


def upsert_history(
    history: DataFrame, warehouse: Warehouse, quarantine_path: str
) -> None:
    """Upsert the latest version of each action into main. Rows with a null ``action_id`` are quarantined."""
    write_snapshot(history.filter(col("action_id").isNull()), quarantine_path)
    staging = warehouse.stage(
        to_action_table_schema(get_latest_versions(history, "action_id"))
    )
    promote(staging, warehouse.main, "upsert", ["action_id"])


def append_history(history: DataFrame, warehouse: Warehouse) -> None:
    """Append ``history`` to main in one batch per export month.

    The append is idempotent: a fully loaded month is a no-op, and a partially loaded one is completed.
    Always pass whole months, since a batch that is missing previously appended rows is rejected.
    """
    months = history.select(trunc(to_date("exported_at"), "month")).distinct()
    month_starts = sorted(month_start for (month_start,) in months.collect())
    for month_start, next_month_start in pairwise([*month_starts, None]):
        batch = history.filter(
            in_date_range(col("exported_at"), month_start, next_month_start)
        )
        promote(
            warehouse.stage(to_action_table_schema(batch)),
            warehouse.main,
            "append",
            batch=f"{month_start:%Y-%m}",
        )


def diff_staging(
    staging: DataFrame, main: DataFrame, key: str, compare_cols: list[str]
) -> DataFrame:
    """Return the keys that replacing ``main`` with ``staging`` would add, remove or change.

    Changed keys list the columns that differ. Main is first aggregated to one row per key, so duplicate
    keys need no pairwise comparison. If a key's rows conflict in a column, that column counts as changed,
    since at least one of them must differ from the staged row.
    """

    def has_conflicting_values(name: str) -> Column:
        has_non_null = count(name) > 0
        return has_non_null & ((F.min(name) < F.max(name)) | (count(name) < count("*")))

    main_by_key = (
        main.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("main_rows"),
            *[F.min(name).alias(f"main_{name}") for name in compare_cols],
            *[
                has_conflicting_values(name).alias(f"mixed_{name}")
                for name in compare_cols
            ],
        )
    )
    diff_conditions = {
        c: col(f"mixed_{c}") | ~col(c).eqNullSafe(col(f"main_{c}"))
        for c in compare_cols
    }
    changed_columns = concat_ws(
        ",", *[when(condition, name) for name, condition in diff_conditions.items()]
    )
    change_type = (
        when(isnull("main_rows"), "added")
        .when(isnull("staged"), "removed")
        .otherwise("changed")
    )
    joined_df = staging.withColumn("staged", lit(True)).join(main_by_key, key, "full")
    report = joined_df.select(
        key,
        change_type.alias("change"),
        coalesce("main_rows", lit(0)).alias("main_rows"),
        when(change_type == "changed", changed_columns)
        .otherwise("")
        .alias("changed_columns"),
    )
    return report.filter((col("change") != "changed") | (col("changed_columns") != ""))


def action_promote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vendor's history into the published table and return the table."""
    workspace = Workspace(spark)
    warehouse = Warehouse.scratch(
        workspace, DailyTable.over_input(spark, data_dir, "action_main")
    )
    history = read_input(spark, data_dir, "action_history")
    upsert_history(history, warehouse, workspace.path("quarantine"))
    return warehouse.main.read(spark)


def action_staging_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes from replacing the published table with the vendor's latest versions."""
    staging = get_latest_versions(
        read_input(spark, data_dir, "action_history"), "action_id"
    )
    main = read_input(spark, data_dir, "action_main")
    return diff_staging(staging, main, "action_id", ACTION_SCHEMA.names[1:])
