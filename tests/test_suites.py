"""Tests of check suites against a pure-Python reference that evaluates one constraint at a time."""

import logging
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from adloom.operators.constraints import verify_suite
from adloom.operators.faults import is_cluster_fault
from adloom.operators.tasks import session_setting
from adloom.plans.channels import checks, quarantine, results, suggestion
from adloom.schemas import (
    CHANNEL_FACTS_SCHEMA,
    CHECK_RESULT_FILE_SCHEMA,
    SUITE_FILES_SCHEMA,
    STRING,
    build_schema,
)
from adloom.sinks.datasets import NULL_PARTITION
from adloom.sources.suites import explode_constraints, load_suites, parse_suites
from adloom.sources.tables import create_local_df, read_input
from tests.support import brute_force, made_up
from tests.support.compare import (
    assert_same_rows,
    files_below,
    read_input_records,
    records,
    collect_tuples,
)
from tests.support.costs import count_spark_jobs

CONSTRAINT_KINDS = {
    "size",
    "distinct_count",
    "completeness",
    "compliance",
    "uniqueness",
    "min",
    "max",
    "mean",
    "stddev",
}
HAS_ROWS_CONSTRAINT = {"name": "has_rows", "kind": "size", "min": 1}


@pytest.fixture
def facts(data_dir):
    return read_input_records(data_dir, "channel_facts")


@pytest.fixture
def suites(data_dir):
    return list(brute_force.suites(read_input_records(data_dir, "check_suites")))


def constraints(suites):
    for path, channel, suite_constraints in suites:
        for position, constraint in enumerate(suite_constraints or [], 1):
            yield path, position, channel, constraint


def make_facts_df(spark, *rows):
    return create_local_df(
        spark,
        [{"loaded_at": datetime(2021, 1, 1), **row} for row in rows],
        CHANNEL_FACTS_SCHEMA,
    )


def make_suites_df(spark, **json_by_channel):
    files = [
        {"path": f"{channel}.json", "content": suite_json}
        for channel, suite_json in json_by_channel.items()
    ]
    return parse_suites(create_local_df(spark, files, SUITE_FILES_SCHEMA))


def test_quality_run(spark, data_dir, facts, suites):
    expected = [
        (path, position, channel, c.get("name"), c.get("kind"))
        + brute_force.verdict(c, [row for row in facts if row["channel"] == channel])
        for path, position, channel, c in constraints(suites)
    ]
    assert_same_rows(checks.channel_quality_run(spark, data_dir), expected)


def test_daily_checks(spark, data_dir, facts, suites):
    expected = []
    for report_date in {row["report_date"] for row in facts} - {None}:
        daily_rows = [row for row in facts if row["report_date"] == report_date]
        for path, position, channel, c in constraints(suites):
            check_result = brute_force.verdict(
                c, [row for row in daily_rows if row["channel"] == channel]
            )
            expected.append(
                (path, position, report_date, channel, c.get("name"), *check_result)
            )
    assert_same_rows(checks.channel_daily_checks(spark, data_dir), expected)


def test_row_quarantine(spark, data_dir, facts, suites):
    violations = [set() for _ in facts]
    for _, _, channel, c in constraints(suites):
        indexes = [
            index for index, row in enumerate(facts) if row["channel"] == channel
        ]
        row_results = brute_force.evaluate_row_constraint(
            c, [facts[index] for index in indexes]
        )
        if "name" in c and c.get("min") == 1 and row_results:
            for index, passed in zip(indexes, row_results):
                violations[index] |= set() if passed else {c["name"]}
    output_columns = (
        "row_id",
        "channel",
        "report_date",
        "campaign",
        "placement",
        "spend_cents",
        "loaded_at",
    )
    expected = [
        (
            *[row[column] for column in output_columns],
            ",".join(sorted(constraint_names)),
        )
        for row, constraint_names in zip(facts, violations)
        if constraint_names
    ]
    assert_same_rows(quarantine.channel_row_quarantine(spark, data_dir), expected)


def test_lint(spark, data_dir, facts, suites):
    channels_with_data = {row["channel"] for row in facts}
    expected = [
        (path, 0, channel, None, None, "unparsable", channel in channels_with_data)
        for path, channel, suite_constraints in suites
        if suite_constraints is None
    ]
    seen = set()
    for path, position, channel, c in constraints(suites):
        kind = c.get("kind")
        name = c.get("name")
        columns = c.get("columns", [])
        problems = {
            "unknown_kind": kind not in CONSTRAINT_KINDS,
            "no_predicate": kind == "compliance" and "predicate" not in c,
            "no_columns": kind not in ("size", "compliance") and not columns,
            "unknown_column": not set(columns) <= set(CHANNEL_FACTS_SCHEMA.names),
            "no_bounds": "min" not in c and "max" not in c,
            "empty_range": "min" in c and "max" in c and c["min"] > c["max"],
            "repeated_name": name is not None and (path, name) in seen,
        }
        seen.add((path, name))
        problem = next(
            (problem for problem, applies in problems.items() if applies), None
        )
        expected.append(
            (
                path,
                position,
                channel,
                name,
                kind,
                problem,
                channel in channels_with_data,
            )
        )
    assert_same_rows(checks.check_suite_lint(spark, data_dir), expected)


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward_dir, root):
    suites_df, facts_df = checks.load_suites_and_facts(spark, awkward_dir)
    clean_df, quarantined_df = quarantine.quarantine_invalid_rows(
        facts_df, suites_df, root
    )
    assert_same_rows(
        collect_tuples(clean_df) + collect_tuples(quarantined_df.drop("broken")),
        collect_tuples(facts_df),
    )


def test_predicate_runtime_error_does_not_affect_other_constraints(spark, root):
    facts_df = make_facts_df(
        spark, {"channel": "a", "clicks": 0}, {"channel": "b", "clicks": 1}
    )
    division_rule = {
        "name": "divides",
        "kind": "compliance",
        "predicate": "1 / clicks > 0",
        "min": 1,
    }
    cast_rule = {
        "name": "casts",
        "kind": "compliance",
        "predicate": "int(channel) > 0",
        "min": 1,
    }
    not_null_rule = {
        "name": "filled",
        "kind": "completeness",
        "columns": ["device"],
        "min": 1,
    }
    suites_df = make_suites_df(
        spark,
        a=made_up.suite(division_rule, cast_rule, not_null_rule),
        b=made_up.suite(division_rule),
    )
    assert_same_rows(
        checks.run_suites(facts_df, suites_df, root).select(
            "channel", "constraint_name", "metric"
        ),
        [
            ("a", "divides", None),
            ("a", "casts", None),
            ("a", "filled", 0.0),
            ("b", "divides", 1.0),
        ],
    )
    _, quarantined_df = quarantine.quarantine_invalid_rows(
        facts_df, suites_df, f"{root}/rows"
    )
    assert_same_rows(quarantined_df.select("channel", "broken"), [("a", "filled")])


@pytest.mark.parametrize(
    "predicate",
    [
        "date_format(report_date, 'YYYY-MM-dd') >= '2021-01-01'",
        "campaign RLIKE '('",
        r"campaign LIKE 'a\\b%c'",
        "assert_true(clicks < 0) IS NULL",
        "campaign RLIKE campaign",
        "clicks >",
    ],
)
def test_invalid_predicate_fails_only_its_own_constraint(spark, root, predicate):
    facts_df = make_facts_df(
        spark,
        {"channel": "a", "clicks": 1, "campaign": "[", "report_date": date(2021, 1, 1)},
    )
    predicates = {"before": "clicks = 1", "bad": predicate, "after": "clicks = 2"}
    constraints = [
        {"name": n, "kind": "compliance", "predicate": p, "min": 1}
        for n, p in predicates.items()
    ]
    suites_df = make_suites_df(spark, a=made_up.suite(*constraints))
    expected = [
        ("before", 1.0, "Success"),
        ("bad", None, "Failure"),
        ("after", 0.0, "Failure"),
    ]
    for results_df in (
        checks.run_suites(facts_df, suites_df, root),
        checks.run_daily_checks(facts_df, suites_df, f"{root}/days"),
    ):
        assert_same_rows(
            results_df.select("constraint_name", "metric", "constraint_status"),
            expected,
        )
    assert collect_tuples(
        quarantine.quarantine_invalid_rows(facts_df, suites_df, f"{root}/rows")[
            1
        ].select("broken")
    ) == [("after",)]


@pytest.mark.parametrize(
    "predicate",
    [
        "CAST(campaign AS INT) > 0",
        "raise_error(campaign) IS NULL",
        "parse_json(campaign) IS NULL",
    ],
)
def test_error_text_in_data_is_not_classified_as_cluster_fault(spark, predicate):
    campaign = "java.io.IOException FAILED_READ_FILE ExecutorLostFailure"
    facts_df = make_facts_df(spark, {"channel": "a", "campaign": campaign}).repartition(
        2
    )
    failing_rule = {
        "name": "bad",
        "kind": "compliance",
        "predicate": predicate,
        "min": 1,
    }
    results_df = verify_suite(
        facts_df,
        explode_constraints(
            make_suites_df(spark, a=made_up.suite(failing_rule, HAS_ROWS_CONSTRAINT))
        ),
    )
    assert_same_rows(
        results_df.select("constraint_name", "metric"),
        [("bad", None), ("has_rows", 1.0)],
    )


@pytest.mark.parametrize(
    "cause, expected",
    [
        (None, True),
        ("java.net.SocketTimeoutException", True),
        ("java.lang.OutOfMemoryError", True),
        ("java.lang.StackOverflowError", False),
        ("java.lang.IllegalArgumentException", False),
    ],
)
def test_aborted_job_is_classified_by_cause_type(spark, cause, expected):
    spark_exception = spark._jvm.org.apache.spark.SparkException(
        "aborted", cause and getattr(spark._jvm, cause)()
    )
    assert is_cluster_fault(Py4JJavaError("made up", spark_exception)) == expected


def test_job_count_does_not_scale_with_channel_count(spark, root):
    def count_jobs(channels: list[str]) -> int:
        facts_df = make_facts_df(spark, *[{"channel": name} for name in channels[1:]])
        suites_df = make_suites_df(
            spark, **dict.fromkeys(channels, made_up.suite(HAS_ROWS_CONSTRAINT))
        )
        return count_spark_jobs(
            spark, lambda: checks.run_suites(facts_df, suites_df, root)
        )

    channel_names = [
        "a",
        "b",
        "with space",
        "50%",
        "é=1",
        *[f"channel{n}" for n in range(15)],
    ]
    assert count_jobs(channel_names) <= count_jobs(channel_names[:2]) + 1
    report_df = results.summarize_failures_by_channel(
        results.read_results(spark, root), channel_names
    )
    expected = [
        (name, 1, "failing" if name == "a" else "passing") for name in channel_names
    ]
    assert_same_rows(report_df.select("channel", "results", "verdict"), expected)


def test_read_failure_is_not_treated_as_predicate_error(spark, tmp_path, root):
    # Write a deliberately corrupt Parquet file.
    (tmp_path / "facts.parquet").write_bytes(b"PAR1 made up")
    facts_df = spark.read.schema(CHANNEL_FACTS_SCHEMA).parquet(
        str(tmp_path / "facts.parquet")
    )
    suite = made_up.suite(
        {"name": "any", "kind": "compliance", "predicate": "clicks > 0", "min": 1}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        checks.run_suites(facts_df, make_suites_df(spark, a=suite), root)


def test_run_from_suite_directory_overwrites_only_checked_channels(
    spark, tmp_path, root, caplog
):
    suites_dir = tmp_path / "suites"
    suites_dir.mkdir()
    for channel, suite_json in {
        "a": made_up.suite(HAS_ROWS_CONSTRAINT),
        "b": made_up.suite(HAS_ROWS_CONSTRAINT),
        "c": "",
    }.items():
        (suites_dir / f"{channel}.json").write_text(suite_json)
    with caplog.at_level(logging.WARNING):
        checks.check_channel_quality(
            make_facts_df(spark, {"channel": "a"}), str(suites_dir), root
        )
    assert "c.json" in caplog.text
    assert_same_rows(spark.read.parquet(f"{root}/unparsable_suites"), [("c.json", "c")])
    assert spark.read.parquet(f"{root}/alerts/a/failures").count() == 0
    assert (
        spark.read.parquet(f"{root}/alerts/b/failures").first().message
        == "0.0 is not within 1.0 and any"
    )

    files_before = files_below(f"{root}/outputs/a")
    checks.check_channel_quality(
        make_facts_df(spark, {"channel": "b"}), str(suites_dir), root, ["b"]
    )
    assert files_below(f"{root}/outputs/a") == files_before
    report_df = results.report_failures(
        load_suites(spark, str(suites_dir)), results.read_results(spark, root), root
    )
    assert_same_rows(
        report_df,
        [
            ("a", 1, 0, "", "passing"),
            ("b", 1, 0, "", "passing"),
            ("c", 0, 0, "", "no_results"),
        ],
    )


def test_daily_rerun_overwrites_only_its_date_partition(spark, root):
    first_day = date(2021, 1, 1)
    second_day = date(2021, 1, 2)
    rows = [{"channel": "a", "report_date": day} for day in (first_day, second_day)]
    suites_df = make_suites_df(spark, a=made_up.suite(HAS_ROWS_CONSTRAINT))
    checks.run_daily_checks(make_facts_df(spark, *rows), suites_df, root)
    checks.run_daily_checks(
        make_facts_df(spark, *rows, *rows), suites_df, root, start=second_day
    )
    assert_same_rows(
        spark.read.parquet(root).select("report_date", "metric"),
        [(first_day, 1.0), (second_day, 2.0)],
    )


def test_channels_sharing_a_partition_directory_are_all_written(spark, root):
    channel_names = ["", NULL_PARTITION, "a"]
    facts_df = make_facts_df(
        spark,
        *[{"channel": name, "report_date": date(2021, 1, 1)} for name in channel_names],
    )
    suites_df = make_suites_df(
        spark, **dict.fromkeys(channel_names, made_up.suite(HAS_ROWS_CONSTRAINT))
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", 1):
        results_df = checks.run_daily_checks(facts_df, suites_df, root)
    assert_same_rows(
        results_df.select("channel", "metric"), [(name, 1.0) for name in channel_names]
    )
    assert_same_rows(
        spark.read.parquet(root).select("path"),
        [(f"{name}.json",) for name in channel_names],
    )


def test_read_results_fills_missing_columns_and_skips_unrelated_files(spark, tmp_path):
    root = tmp_path / "checks a+b"
    failure = {"constraint_status": "Failure", "constraint_name": "new", "metric": 0.5}
    made_up.write_rows(
        root / "outputs/audio/d=1/checks/new.parquet",
        [failure],
        CHECK_RESULT_FILE_SCHEMA,
    )
    legacy_schema = build_schema(constraint_status=STRING, constraint_name=STRING)
    legacy_failure = {**failure, "constraint_name": "old"}
    made_up.write_rows(
        root / "outputs/audio/old checks.parquet", [legacy_failure], legacy_schema
    )
    made_up.write_rows(
        root / "outputs/audio/metrics/x.parquet",
        [{"metric": "text"}],
        build_schema(metric=STRING),
    )
    failures_df = results.failed_constraints(results.read_results(spark, str(root)))
    assert_same_rows(
        failures_df.select("channel", "path", "constraint_name", "metric"),
        [
            ("audio", "outputs/audio/d=1/checks/new.parquet", "new", 0.5),
            ("audio", "outputs/audio/old checks.parquet", "old", None),
        ],
    )
    assert results.read_results(spark, str(tmp_path / "nowhere")).count() == 0


@pytest.mark.parametrize("folder_fixture", ["sample_dir", "awkward_dir"])
def test_learned_suites_pass_on_holdout_data(spark, request, root, folder_fixture):
    facts_df = read_input(
        spark, request.getfixturevalue(folder_fixture), "channel_facts"
    )
    rules_df = suggestion.learn_suites(facts_df, date(2021, 3, 1), f"{root}/suites")
    passing_rules = [
        (r["channel"], f"{r['column_name']}_{r['rule']}")
        for r in records(rules_df)
        if r["holds"]
    ]
    holdout_df = facts_df.filter(col("report_date") >= "2021-03-01")
    results_df = checks.check_channel_quality(holdout_df, f"{root}/suites", root)
    assert passing_rules
    assert_same_rows(
        results_df.select("channel", "constraint_name", "constraint_status"),
        [(*rule, "Success") for rule in passing_rules],
    )


def test_suite_is_reported_as_skipped_when_channel_is_invalid_filename(
    spark, root, caplog
):
    channels = ["audio", "a.b", "a/b", "a\x00b", "x" * 300]
    rows = [
        {"channel": name, "row_id": 1, "report_date": date(2021, 1, 1)}
        for name in channels
    ]
    rules_df = suggestion.learn_suites(
        create_local_df(spark, rows, CHANNEL_FACTS_SCHEMA), date(2021, 3, 1), root
    )
    assert {row["channel"] for row in records(rules_df)} == set(channels)
    assert [name for name in files_below(root) if "/" not in name] == ["audio.json"]
    skipped_suites = dict(
        collect_tuples(spark.read.parquet(f"{root}/{suggestion.SKIPPED_SUITES_PATH}"))
    )
    assert (
        skipped_suites.keys() == set(channels[1:])
        and "row_id_unique" in skipped_suites["a.b"]
    )
    assert "'a/b'" in caplog.text
