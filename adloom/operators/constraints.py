"""Evaluate check suites, based on Schelter et al., "Automating Large-Scale Data Quality Verification".

A constraint sets inclusive bounds on a metric over one channel's rows. ``kind`` selects the metric:

- 'size': the row count; 'distinct_count': the number of distinct non-null values in the first column;
- 'completeness': the fraction of rows whose first column is not null;
- 'compliance': the fraction of rows for which ``predicate``, a SQL condition, is true;
- 'uniqueness': the fraction of rows that are unique on ``columns``, treating nulls as equal;
- 'min', 'max', 'mean', 'stddev': that statistic of the first column, which must be numeric.

All suites share two scans: one for metrics that aggregate rows directly, and one for metrics that
count keys. Suites are trusted configuration, so their predicates are executed as written.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from adloom.operators.faults import SPARK_ERRORS, is_cluster_fault
from adloom.schemas import DOUBLE, BOOLEAN, INT, STRING, build_schema
from adloom.sources.tables import create_local_df, create_empty_df, union_frames
from adloom.storage.workspace import materialize

SUCCESS, FAILURE = "Success", "Failure"

_STATISTICS = {"min": F.min, "max": F.max, "mean": avg, "stddev": stddev_pop}
_KEY_KINDS = ("uniqueness", "distinct_count")
_COUNT_KINDS = ("size", "distinct_count")
CONSTRAINT_KINDS = ("size", "completeness", "compliance", *_KEY_KINDS, *_STATISTICS)

_CHECKS_SCHEMA = build_schema(
    path=STRING,
    position=INT,
    channel=STRING,
    constraint_name=STRING,
    kind=STRING,
    min=DOUBLE,
    max=DOUBLE,
    metric_id=INT,
)

Outcome = TypeVar("Outcome")


@dataclass(frozen=True)
class Metric:
    """The quantity a constraint measures. A metric shared by several constraints is computed once."""

    kind: str
    columns: tuple[str, ...] = ()
    predicate: str | None = None

    def row_passes(self) -> Column:
        """Return the row-level condition of a 'completeness' or 'compliance' metric. It is never null."""
        if self.kind == "completeness":
            return col(self.columns[0]).isNotNull()
        return expr(self.predicate).eqNullSafe(True)


@dataclass(frozen=True)
class Check:
    """A configured constraint and its resolved metric, which is None if it cannot be evaluated."""

    constraint: Row
    metric: Metric | None


def plan_checks(facts: DataFrame, constraints_df: DataFrame) -> list[Check]:
    """Resolve each constraint against the schema of ``facts``, without scanning its data."""
    column_types = {field.name: field.dataType for field in facts.schema}

    @cache
    def is_valid_predicate(predicate: str) -> bool:
        try:
            facts.filter(expr(predicate))
            return [
                field.dataType for field in facts.select(expr(predicate)).schema
            ] == [BOOLEAN]
        except SPARK_ERRORS:
            return False

    def resolve_metric(row: Row) -> Metric | None:
        if row.kind == "size":
            return Metric("size")
        if row.kind == "compliance":
            is_valid = row.predicate is not None and is_valid_predicate(row.predicate)
            return Metric(row.kind, predicate=row.predicate) if is_valid else None
        unique_columns = tuple(dict.fromkeys(row.columns or ()))
        columns = unique_columns if row.kind == "uniqueness" else unique_columns[:1]
        if (
            row.kind not in CONSTRAINT_KINDS
            or not columns
            or not column_types.keys() >= set(columns)
        ):
            return None
        if row.kind in _STATISTICS and not isinstance(
            column_types[columns[0]], NumericType
        ):
            return None
        return Metric(row.kind, columns)

    return [Check(row, resolve_metric(row)) for row in constraints_df.collect()]


def run_with_fault_isolation(
    facts: DataFrame, checks: list[Check], run_checks: Callable[[list[Check]], Outcome]
) -> Outcome:
    """Run all checks together. If a predicate raises during planning or execution, retry without it.

    Storage and cluster faults are never attributed to a predicate, and are re-raised.
    """
    try:
        return run_checks(checks)
    except SPARK_ERRORS as error:
        predicate_checks = [
            check
            for check in checks
            if check.metric and check.metric.predicate is not None
        ]
        raising_checks = (
            []
            if is_cluster_fault(error)
            else _find_raising_checks(facts, predicate_checks)
        )
        if not raising_checks:
            raise
    return run_checks(
        [
            replace(check, metric=None) if check in raising_checks else check
            for check in checks
        ]
    )


def _find_raising_checks(facts: DataFrame, checks: list[Check]) -> list[Check]:
    """Bisect ``checks`` to find those whose predicate raises. An error-free half costs one scan."""
    if not checks:
        return []
    agg_exprs = [
        count_if(when(in_scope, m.row_passes()))
        for m, in_scope in build_channel_filters(checks).items()
    ]
    try:
        facts.agg(*agg_exprs).first()
        return []
    except SPARK_ERRORS as error:
        if is_cluster_fault(error):
            raise
    mid = len(checks) // 2
    return (
        _find_raising_checks(facts, checks[:mid])
        + _find_raising_checks(facts, checks[mid:])
        if mid
        else checks
    )


def build_channel_filters(checks: Iterable[Check]) -> dict[Metric, Column]:
    """Map each distinct metric to a filter that selects the channels that use it."""
    channels_by_metric = defaultdict(set)
    for check in checks:
        if check.metric is not None:
            channels_by_metric[check.metric].add(check.constraint.channel)
    return {
        metric: col("channel").isin(sorted(channels))
        for metric, channels in channels_by_metric.items()
    }


def verify_suite(
    facts: DataFrame, constraints_df: DataFrame, per: str | None = None
) -> DataFrame:
    """Compute ``metric`` and ``constraint_status`` for each constraint over the facts of its ``channel``.

    If ``per`` names a date column, each constraint is evaluated separately for every non-null date
    found in any channel. A metric that is undefined or cannot be evaluated is null, and its constraint fails.
    """
    if per is not None:
        facts = facts.filter(col(per).isNotNull())
    checks = plan_checks(facts, constraints_df)
    return run_with_fault_isolation(
        facts, checks, lambda to_run: materialize(_evaluate_checks(facts, to_run, per))
    )


def _evaluate_checks(
    facts: DataFrame, checks: list[Check], per: str | None
) -> DataFrame:
    channel_filters = build_channel_filters(checks)
    metric_ids = {metric: metric_id for metric_id, metric in enumerate(channel_filters)}
    check_rows = [
        {
            **c.constraint.asDict(),
            "constraint_name": c.constraint.name,
            "metric_id": metric_ids.get(c.metric),
        }
        for c in checks
    ]
    checks_df = create_local_df(facts.sparkSession, check_rows, _CHECKS_SCHEMA)
    period_columns = [] if per is None else [per]
    if per is not None:
        days = facts.agg(collect_set(per)).scalar()
        checks_df = checks_df.withColumn(per, days).withColumn(per, explode(per))

    groups = ["channel", *period_columns]
    scoped_df = facts.filter(
        col("channel").isin(sorted({c.constraint.channel for c in checks}))
    )
    metrics_schema = build_schema(
        facts.select(*groups).schema, metric_id=INT, metric=DOUBLE
    )
    metric_dfs = [create_empty_df(facts.sparkSession, metrics_schema)]
    for compute_metrics, by_key in (
        (_compute_row_metrics, False),
        (_compute_key_metrics, True),
    ):
        metrics = {
            metric_ids[m]: (m, in_scope)
            for m, in_scope in channel_filters.items()
            if (m.kind in _KEY_KINDS) == by_key
        }
        if metrics:
            metric_dfs.append(compute_metrics(scoped_df, groups, metrics))

    defaults_to_zero = col("metric_id").isNotNull() & col("kind").isin(*_COUNT_KINDS)
    metric = coalesce("metric", when(defaults_to_zero, 0.0))
    within_bounds = metric.between(coalesce("min", metric), coalesce("max", metric))
    return checks_df.join(
        union_frames(metric_dfs), [*groups, "metric_id"], "left"
    ).select(
        "path",
        "position",
        *period_columns,
        "channel",
        "constraint_name",
        "kind",
        "min",
        "max",
        metric.alias("metric"),
        when(within_bounds, SUCCESS).otherwise(FAILURE).alias("constraint_status"),
    )


def _compute_row_metrics(
    facts: DataFrame, groups: Sequence[str], metrics: dict[int, tuple[Metric, Column]]
) -> DataFrame:
    """Compute the metrics that aggregate rows directly. Each task pre-aggregates to one row per group."""
    input_cols, agg_exprs = [], []
    for metric_id, (metric, in_scope) in metrics.items():
        if metric.kind == "size":
            value, agg_func = lit(1), count
        elif metric.kind in _STATISTICS:
            value = col(metric.columns[0])
            agg_func = _STATISTICS[metric.kind]
        else:
            value = metric.row_passes().cast("int")
            agg_func = avg
        input_cols.append(when(in_scope, value).alias(f"input_{metric_id}"))
        result = agg_func(f"input_{metric_id}").cast("double")
        agg_exprs.append(
            struct(lit(metric_id).alias("metric_id"), result.alias("metric"))
        )
    agg_df = (
        facts.select(*groups, *input_cols)
        .groupBy(*groups)
        .agg(array(*agg_exprs).alias("metrics"))
    )
    return agg_df.select(*groups, inline("metrics"))


def _compute_key_metrics(
    facts: DataFrame, groups: Sequence[str], metrics: dict[int, tuple[Metric, Column]]
) -> DataFrame:
    """Compute the key-count metrics in one shuffle, exploding each row into one key per applicable metric."""
    key_columns = sorted(
        {name for metric, _ in metrics.values() for name in metric.columns}
    )
    aliases = {name: f"key_{index}" for index, name in enumerate(key_columns)}

    def build_key(metric_id: int, metric: Metric) -> Column:
        fields = [
            when(lit(name in metric.columns), col(name)).alias(aliases[name])
            for name in aliases
        ]
        return struct(lit(metric_id).alias("metric_id"), *fields)

    keys = array(
        *[
            when(in_scope, build_key(metric_id, m))
            for metric_id, (m, in_scope) in metrics.items()
        ]
    )
    counts_df = (
        facts.select(*groups, inline(keys))
        .filter(col("metric_id").isNotNull())
        .groupBy(*groups, "metric_id", *aliases.values())
        .count()
    )
    any_not_null = array_contains(
        array(*[isnotnull(alias) for alias in aliases.values()]), True
    )
    uniqueness_ids = [
        metric_id
        for metric_id, (metric, _) in metrics.items()
        if metric.kind == "uniqueness"
    ]
    unique_ratio = count_if(col("count") == 1) / F.sum("count")
    value = when(col("metric_id").isin(uniqueness_ids), unique_ratio).otherwise(
        count_if(any_not_null)
    )
    return counts_df.groupBy(*groups, "metric_id").agg(value.alias("metric"))
