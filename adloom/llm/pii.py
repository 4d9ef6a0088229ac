"""Weakly supervised PII detection and redaction using only built-in Spark functions.

Pattern matchers propose candidate spans. Regex, gazetteer and context labelers vote on each, or abstain.
Spark counts the vote patterns across the corpus; expectation-maximisation estimates each labeler's
reliability from those counts, and the resulting labels train the final span classifier. When all labelers
abstain, the classifier falls back on word and shape features learned from the spans they accept.

Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are *base*
spans, which are always kept. The classifier adds further spans of these kinds, national ids, credentials
and names. Offsets are in code points, with an exclusive end. Spans may overlap, but an added span
contained in another is dropped. A null or empty text has no spans. Text is never shuffled.
"""

import operator
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    exp,
    explode,
    flatten,
    get,
    getbit,
    greatest,
    left,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from adloom.llm.corpus import read_table, to_valid_utf8
from adloom.llm.pii_cues import max_cue_weight, extract_hashed_cues, learn_cues
from adloom.llm.pii_labelers import (
    BASE_KINDS,
    PATTERN_MATCHERS,
    KINDS,
    LABELING_RULES,
    SHAPE_FEATURES,
    Candidate,
    PatternMatcher,
    build_vote_matrix,
)
from adloom.llm.weak_labels import SpanModel, fit_span_model
from adloom.schemas import BIGINT
from adloom.storage.workspace import materialize

_CONTEXT_CHARS = 40
_SPAN_FIELDS = ("kind", "start", "end")


def train_span_model(docs: DataFrame, max_cues: int = 4096) -> SpanModel:
    """Fit the labeler reliabilities and the span classifier on all candidates in ``docs``.

    Only the counts per evidence mask and the ``max_cues`` best-supported cues are collected to the driver.
    Each kind has at most 2 ** (its rules + shape features) distinct masks, regardless of corpus size.
    """
    candidates_df = docs.select(
        explode(_find_candidates(to_valid_utf8())).alias("span")
    )
    cues = extract_hashed_cues(col("span")).alias("cues")
    distinct_df = materialize(
        candidates_df.groupBy("span.kind", "span.evidence", cues).count()
    )
    evidence_counts = distinct_df.groupBy("kind", "evidence").sum("count").collect()
    model = fit_span_model(
        sorted(map(tuple, evidence_counts)),
        build_vote_matrix(),
        len(SHAPE_FEATURES),
        len(KINDS),
    )
    is_accepted = _has_votes(col("evidence")) & (
        _candidate_log_odds(model, col("kind"), col("evidence")) > 0
    )
    return replace(
        model,
        cues=learn_cues(distinct_df.withColumn("accepted", is_accepted), max_cues),
    )


def detect_pii_spans(
    model: SpanModel, text: Column | str = "text", threshold: float = 0.5
) -> Column:
    """Return PII spans sorted by start: structs of ``kind``, ``start``, ``end``, ``base`` and ``probability``."""
    return transform(
        _find_accepted_spans(model, to_valid_utf8(text), threshold),
        lambda span: struct(
            lit(KINDS)[span["kind"]].alias("kind"),
            *[
                span[name].alias(name)
                for name in ("start", "end", "base", "probability")
            ],
        ),
    )


def redact_text(
    model: SpanModel, text: Column | str = "text", threshold: float = 0.5
) -> Column:
    """Replace PII spans with placeholders such as '[EMAIL]'. Text without spans is returned unchanged."""
    placeholders = lit([f"[{kind.upper()}]" for kind in KINDS])

    def replace_spans(spans: Column, data: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = _element_or_zero(max_ends, i - 1)
            prefix = substring(data, prev_end + 1, span["first_byte"] - prev_end).cast(
                "string"
            )
            return when(
                span["end_byte"] > prev_end, concat(prefix, placeholders[span["kind"]])
            )

        suffix = substr(data, element_at(max_ends, -1) + 1).cast("string")
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    def redact(spans: Column) -> Column:
        data = to_valid_utf8(text).cast("binary")
        max_ends = _prefix_scan(spans["end_byte"], greatest)
        redacted = _bind_once(
            data,
            lambda data: _bind_once(
                max_ends, lambda ends: replace_spans(spans, data, ends)
            ),
        )
        return when(size(spans) > 0, redacted).otherwise(
            col(text) if isinstance(text, str) else text
        )

    return _bind_once(
        _find_accepted_spans(model, to_valid_utf8(text), threshold), redact
    )


def detect_pii(docs: DataFrame, model: SpanModel, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for every row."""
    return docs.select(
        "doc_id", detect_pii_spans(model, "text", threshold).alias("spans")
    )


def redact_documents(
    docs: DataFrame,
    model: SpanModel,
    threshold: float = 0.5,
    length_column: str | None = None,
) -> DataFrame:
    """Redact the ``text`` column, keeping all rows and columns. A null text stays null.

    If ``length_column`` exists, it is updated to the new character count wherever the text changed.
    """
    redacted_df = docs.select(
        struct("*").alias("row"), redact_text(model, "text", threshold).alias("text")
    )
    row = col("row").withField("text", col("text"))
    if length_column in docs.columns:
        length = when(col("text") != col("row.text"), F.length("text"))
        length = length.otherwise(col("row")[length_column]).cast(
            docs.schema[length_column].dataType
        )
        row = row.withField(length_column, length)
    return redacted_df.select(row.alias("row")).select("row.*")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts and digest, plus all its spans serialized as a string."""
    docs = read_table(spark, data_dir, "documents")
    detected_df = detect_pii(docs, train_span_model(docs))
    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["base"])

    def filter_by_kind(span_array: Column, kind: str) -> Column:
        return F.filter(span_array, lambda span: span["kind"] == kind)

    def serialize_spans(span_array: Column) -> Column:
        ordered = concat(*[filter_by_kind(span_array, kind) for kind in KINDS])
        formatted = transform(
            ordered, lambda span: concat_ws(":", *[span[name] for name in _SPAN_FIELDS])
        )
        return array_join(formatted, ",")

    counts = [
        size(filter_by_kind(base_spans, kind)).cast(BIGINT).alias(f"n_{kind}")
        for kind in BASE_KINDS
    ]
    digest = sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return detected_df.select(
        "doc_id", *counts, digest, serialize_spans(spans).alias("spans")
    )


def _candidate_log_odds(model: SpanModel, kind: Column, evidence: Column) -> Column:
    """Compute a candidate's log-odds from its votes and shape features."""
    weights = lit([float(weight) for weight in model.weights])
    terms = transform(weights, lambda weight, bit: weight * getbit(evidence, bit))
    bias = lit([float(bias) for bias in model.biases])[kind]
    return aggregate(terms, bias, lambda acc, term: acc + term)


def _has_votes(evidence: Column) -> Column:
    return evidence.bitwiseAND((1 << len(LABELING_RULES)) - 1) != 0


def _find_accepted_spans(model: SpanModel, text: Column, threshold: float) -> Column:
    """Return the base spans and the candidates accepted by the classifier, sorted by start."""

    def score_span(span: Column) -> Column:
        cue_weight = when(
            ~_has_votes(span["evidence"]), max_cue_weight(model.cues, span)
        )
        log_odds = greatest(
            _candidate_log_odds(model, span["kind"], span["evidence"]), cue_weight
        )
        sort_keys = {
            "start": span["start"],
            "longest": -span["end"],
            "added": ~span["base"],
        }
        fields = {
            name: span[name]
            for name in ("kind", "end", "base", "first_byte", "end_byte")
        }
        return _named_struct(
            **sort_keys, **fields, probability=1 / (1 + exp(-log_odds))
        )

    def is_accepted(span: Column) -> Column:
        return span["base"] | (span["probability"] > threshold)

    def drop_nested(spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span["base"]
                | (span["end"] > _element_or_zero(max_ends, i - 1)),
            )

        return _bind_once(_prefix_scan(spans["end"], greatest), filter_by_end)

    return _bind_once(
        sort_array(
            F.filter(transform(_find_candidates(text), score_span), is_accepted)
        ),
        drop_nested,
    )


def _find_candidates(text: Column) -> Column:
    """Return the plausible matches of all matchers, with one ``evidence`` bit per rule and shape feature."""

    def find(text: Column, has_digit: Column, matcher: PatternMatcher) -> Column:
        matches = regexp_extract_all(text, lit(matcher.pattern), 0)
        may_match = has_digit if matcher.needs is None else matcher.needs(text)
        return when(
            may_match,
            _bind_once(
                matches, lambda matches: _locate_matches(text, matcher, matches)
            ),
        )

    def find_all(text: Column, has_digit: Column) -> Column:
        return flatten(
            array_compact(
                array(*[find(text, has_digit, matcher) for matcher in PATTERN_MATCHERS])
            )
        )

    return _bind_once(
        text,
        lambda text: _bind_once(
            text.rlike("[0-9]"), lambda has_digit: find_all(text, has_digit)
        ),
    )


def _locate_matches(text: Column, matcher: PatternMatcher, matches: Column) -> Column:
    """Build candidate spans, deriving offsets from gap lengths because Spark returns no match positions."""

    def compute_ends(gaps: Column, length_fn: Callable[[Column], Column]) -> Column:
        lengths = transform(
            matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
        )
        return _prefix_scan(lengths, operator.add)

    def build_spans(gaps: Column, char_ends: Column, byte_ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            context_chars = lit(_CONTEXT_CHARS)
            candidate = Candidate(
                match, right(gaps[i], context_chars), left(gaps[i + 1], context_chars)
            )
            span = _named_struct(
                kind=lit(KINDS.index(matcher.kind)),
                start=char_ends[i] - F.length(match),
                end=char_ends[i],
                first_byte=byte_ends[i] - octet_length(match),
                end_byte=byte_ends[i],
                base=matcher.is_base(match) if matcher.is_base else lit(False),
                evidence=_build_evidence_mask(matcher.kind, candidate),
                **vars(candidate),
            )
            return when(matcher.is_plausible(match), span)

        return array_compact(transform(matches, build_span))

    spans = _bind_once(
        split(text, matcher.pattern),
        lambda gaps: _bind_once(
            compute_ends(gaps, F.length),
            lambda ends: _bind_once(
                compute_ends(gaps, octet_length),
                lambda byte_ends: build_spans(gaps, ends, byte_ends),
            ),
        ),
    )
    return when(exists(matches, matcher.is_plausible), spans)


def _build_evidence_mask(kind: str, candidate: Candidate) -> Column:
    checks = [
        rule.fires if rule.kind == kind else None for rule in LABELING_RULES
    ] + list(SHAPE_FEATURES)
    bits = [
        when(check(candidate), 1 << bit).otherwise(0).cast(BIGINT)
        for bit, check in enumerate(checks)
        if check
    ]
    return sum(bits[1:], bits[0])


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers in O(log n) passes."""
    passes = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda value, i: combine(value, _element_or_zero(acc, i - stride))
        )

    return aggregate(passes, values, scan_step)


def _element_or_zero(values: Column, index: Column) -> Column:
    """Return the array element at ``index``, or 0 if the index is negative."""
    return coalesce(get(values, index), lit(0))


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]
