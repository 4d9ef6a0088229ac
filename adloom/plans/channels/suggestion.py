"""Infer a check suite from a channel's historical rows and validate it on newer rows."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    format_string,
    inline,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from adloom.functions.numbers import sum_or_zero
from adloom.functions.predicates import is_on_or_after
from adloom.operators.joins import join_summary
from adloom.plans.channels.profile import MEASURES
from adloom.schemas import STRING
from adloom.sinks.datasets import store_snapshot
from adloom.sinks.files import write_files
from adloom.sources.suites import SUITE_SUFFIX
from adloom.sources.tables import read_input
from adloom.storage.workspace import Workspace, materialize

log = logging.getLogger(__name__)

MAX_KNOWN_VALUES = 10
SKIPPED_SUITES_PATH = "_skipped_suites"

_ID_COLUMN = "row_id"
_MAX_FILENAME_BYTES = 255
_EXCLUDED_COLUMNS = ("channel", "report_date", "loaded_at")


def suggest_rules(facts: DataFrame, test_from: date) -> DataFrame:
    """Infer rules from each channel's rows before ``test_from`` and evaluate them on later rows.

    The rules are 'not_null', 'not_negative' for measures, 'unique' for the ID, and 'known_values' for
    low-cardinality strings. ``filled_share`` is the lower of the training and test non-null ratios.
    """
    counts = _count_values(
        facts, [c for c in facts.columns if c not in _EXCLUDED_COLUMNS], test_from
    )
    column, value, train_count, test_count = (
        col(c) for c in ("column_name", "value", "training", "test")
    )
    is_null = value.isNull()
    is_negative = value == "true"
    train_cardinality = count_if(~is_null & (train_count > 0))

    def count_rows(condition: Column, frequency: Column) -> Column:
        return sum_or_zero(when(condition, frequency))

    def build_rule(name: str, applies: Column, violations: Column) -> Column:
        return struct(
            lit(name).alias("rule"),
            applies.alias("applies"),
            violations.alias("violations"),
        )

    rules = array(
        build_rule(
            "not_null",
            count_rows(is_null, train_count) == 0,
            count_rows(is_null, test_count),
        ),
        build_rule(
            "not_negative",
            column.isin(*MEASURES) & (count_rows(is_negative, train_count) == 0),
            count_rows(is_negative, test_count),
        ),
        build_rule(
            "unique",
            (column == _ID_COLUMN) & (count_if(~is_null & (train_count > 1)) == 0),
            count_rows(~is_null & (test_count > 1), test_count),
        ),
        build_rule(
            "known_values",
            column.isin(_get_string_columns(facts))
            & (train_cardinality <= MAX_KNOWN_VALUES),
            count_rows(~is_null & (train_count == 0), test_count),
        ),
    )
    non_null_ratios = [
        try_divide(count_rows(~is_null, count), F.sum(count))
        for count in (train_count, test_count)
    ]
    column_stats = counts.groupBy("channel", column).agg(
        F.sum(train_count).alias("training_rows"),
        F.sum(test_count).alias("test_rows"),
        least(*non_null_ratios).alias("filled_share"),
        when(train_cardinality > 0, rules).alias("rules"),
    )
    suggested = column_stats.select("*", inline("rules")).filter("applies")
    return suggested.select(
        "channel",
        "column_name",
        "rule",
        "training_rows",
        "test_rows",
        "violations",
        (col("violations") == 0).alias("holds"),
        "filled_share",
    )


def _get_string_columns(facts: DataFrame) -> list[str]:
    return [
        f.name
        for f in facts.schema
        if f.dataType == STRING and f.name not in _EXCLUDED_COLUMNS
    ]


def _cells(facts: DataFrame, columns: Sequence[str], test_from: date) -> DataFrame:
    """Unpivot rows with a report date. Measures become an is-negative flag, as only the sign matters."""
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            (col(name) < 0 if name in MEASURES else col(name))
            .cast(STRING)
            .alias("value"),
        )
        for name in columns
    ]
    is_test = is_on_or_after(col("report_date"), test_from).alias("is_test")
    dated = facts.filter(isnotnull("report_date"))
    return dated.select("channel", is_test, inline(array(*column_structs)))


def _count_values(
    facts: DataFrame, columns: Sequence[str], test_from: date
) -> DataFrame:
    return (
        _cells(facts, columns, test_from)
        .groupBy("channel", "column_name", "value")
        .agg(
            count_if(~col("is_test")).alias("training"),
            count_if("is_test").alias("test"),
        )
    )


def write_suites(
    facts: DataFrame, rules: DataFrame, test_from: date, suite_dir: str
) -> None:
    """Write the suggested rules that passed validation to one suite file per channel.

    Channel names that are too long or contain a dot, slash or NUL cannot be used as file names. They
    are logged, and their suites go to the ``SKIPPED_SUITES_PATH`` table in ``suite_dir`` instead.
    """
    join_keys = ["channel", "column_name"]
    column, rule = col("column_name"), col("rule")
    categorical_columns = rules.filter(col("holds") & (rule == "known_values")).select(
        *join_keys
    )
    train_values = _cells(facts, _get_string_columns(facts), test_from).filter(
        ~col("is_test")
    )
    escaped = regexp_replace("value", r"(['\\])", r"\\$1")
    literals = sort_array(collect_set(concat(lit("'"), escaped, lit("'"))))
    known_values = (
        join_summary(train_values, categorical_columns, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(array_join(literals, ", ").alias("literals"))
    )
    kind = (
        when(rule == "not_null", "completeness")
        .when(rule == "unique", "uniqueness")
        .otherwise("compliance")
    )
    predicate = when(
        rule == "not_negative", format_string("%1$s IS NULL OR %1$s >= 0", column)
    ).when(
        rule == "known_values",
        format_string("%1$s IS NULL OR %1$s IN (%2$s)", column, "literals"),
    )
    # Uniqueness checks treat null IDs as duplicates, so the threshold allows for the observed null rate.
    min_threshold = when(rule == "unique", col("filled_share")).otherwise(1.0)
    constraint = struct(
        concat_ws("_", column, rule).alias("name"),
        kind.alias("kind"),
        array(column).alias("columns"),
        predicate.alias("predicate"),
        min_threshold.alias("min"),
    )
    constraints = sort_array(collect_list(when(col("holds"), constraint))).alias(
        "constraints"
    )
    path = concat("channel", lit(SUITE_SUFFIX))
    suites = (
        rules.join(known_values, join_keys, "left").groupBy("channel").agg(constraints)
    )
    suite_json = to_json(struct("constraints"), {"pretty": "true"})
    files = materialize(suites.select("channel", suite_json.alias("suite")))
    is_valid_filename = ~col("channel").rlike(r"[./\x00]") & (
        octet_length(path) <= _MAX_FILENAME_BYTES
    )
    skipped = store_snapshot(
        files.filter(~is_valid_filename), f"{suite_dir}/{SKIPPED_SUITES_PATH}"
    )
    for (channel,) in skipped.select("channel").collect():
        log.warning(
            "no suite file can be named after the channel %r; see %s",
            channel,
            SKIPPED_SUITES_PATH,
        )
    content = col("suite").cast("binary").alias("content")
    write_files(
        files.filter(is_valid_filename).select(path.alias("path"), content), suite_dir
    )


def learn_suites(facts: DataFrame, test_from: date, suite_dir: str) -> DataFrame:
    """Suggest and validate rules, write those that pass to ``suite_dir``, and return all of them."""
    rules = materialize(suggest_rules(facts, test_from))
    write_suites(facts, rules, test_from, suite_dir)
    return rules.drop("filled_share")


def channel_suite_suggestion(
    spark: SparkSession, data_dir: str, test_from: date = date(2021, 3, 1)
) -> DataFrame:
    """Infer each channel's rules from rows before ``test_from`` and validate them on later rows."""
    facts = read_input(spark, data_dir, "channel_facts")
    return learn_suites(facts, test_from, Workspace(spark).path("suites"))
