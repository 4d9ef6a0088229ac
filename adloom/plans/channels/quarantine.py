"""Split channel rows into clean and quarantine tables using the suites' row-level rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    count,
    isnotnull,
    isnull,
    size,
    sort_array,
    when,
)

from adloom.operators.constraints import (
    Check,
    build_channel_filters,
    run_with_fault_isolation,
    plan_checks,
)
from adloom.operators.joins import join_summary
from adloom.plans.channels.checks import load_suites_and_facts
from adloom.schemas import STRING, build_schema
from adloom.sources.suites import explode_constraints
from adloom.sources.tables import read_dataset
from adloom.storage.workspace import Workspace

_ROW_LEVEL_KINDS = ("completeness", "compliance", "uniqueness")


def get_row_level_rules(suites: DataFrame) -> DataFrame:
    """Return the named constraints that every row must satisfy (minimum pass rate of 1)."""
    is_rule = (
        col("kind").isin(*_ROW_LEVEL_KINDS) & (col("min") == 1) & isnotnull("name")
    )
    return explode_constraints(suites).filter(is_rule)


def flag_rule_violations(facts: DataFrame, rules: list[Check]) -> DataFrame:
    """Add a ``broken`` column listing the rules each row violates, or null if there are none."""
    flagged, violation_conditions = facts, {}
    for index, (metric, channel_filter) in enumerate(
        build_channel_filters(rules).items()
    ):
        if metric.kind == "uniqueness":
            keys = list(dict.fromkeys(["channel", *metric.columns]))
            duplicate_flag = f"_repeated_{index}"
            key_flags = (
                facts.filter(channel_filter)
                .groupBy(*keys)
                .agg((count("*") > 1).alias(duplicate_flag))
            )
            flagged = join_summary(
                flagged, key_flags.filter(duplicate_flag), keys, "left", null_safe=True
            )
            violation_conditions[metric] = col(duplicate_flag)
        else:
            violation_conditions[metric] = ~metric.row_passes()
    rule_names = [
        when(
            (col("channel") == rule.constraint.channel)
            & violation_conditions[rule.metric],
            rule.constraint.name,
        )
        for rule in rules
        if rule.metric is not None
    ]
    violated_rules = sort_array(
        array_distinct(array_compact(array(*rule_names).cast("array<string>")))
    )
    annotated = flagged.select(*facts.columns, violated_rules.alias("broken"))
    return annotated.withColumn(
        "broken", when(size("broken") > 0, array_join("broken", ","))
    )


def quarantine_invalid_rows(
    facts: DataFrame, suites: DataFrame, root: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the clean and quarantine tables under ``root`` and return them in that order.

    A single write produces both tables, so together they always contain exactly the input rows.
    """

    def write_tables(rules: list[Check]) -> None:
        table = when(isnull("broken"), "clean").otherwise("quarantine")
        routed = flag_rule_violations(facts, rules).withColumn("table", table)
        writer = routed.write.partitionBy("table").option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(root)

    run_with_fault_isolation(
        facts, plan_checks(facts, get_row_level_rules(suites)), write_tables
    )
    spark = facts.sparkSession
    return (
        read_dataset(spark, f"{root}/table=clean", facts.schema),
        read_dataset(
            spark, f"{root}/table=quarantine", build_schema(facts.schema, broken=STRING)
        ),
    )


def channel_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows and return them with the names of the rules they violate."""
    suites, facts = load_suites_and_facts(spark, data_dir)
    _, quarantined = quarantine_invalid_rows(
        facts, suites, Workspace(spark).path("rows")
    )
    return quarantined.drop("device", "impressions", "clicks", "currency")
