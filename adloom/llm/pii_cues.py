"""Hashed word and shape features (cues) that let the span classifier generalize beyond its labelers.

A cue is the hash of a word before, in or after a candidate, or of its shape. Cues significantly associated
with accepted spans score the candidates on which all labelers abstain. The strongest cue decides, as in a
decision list (Collins and Singer, 1999). Only built-in Spark functions are used.
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    desc,
    explode,
    from_json,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    sqrt,
    transform,
    xxhash64,
)

# Candidate field and regex for each word cue: the one and two preceding words, the first and last word
# of the match, and the following word.
_CUE_PATTERNS = (
    ("before", r"(?<!\S)\S++\s*+\z"),
    ("before", r"(?<!\S)\S++\s++\S++\s*+\z"),
    ("match", r"\A\S*+"),
    ("match", r"(?<!\S)\S*+\z"),
    ("after", r"\A\s*+\S*+"),
)
_SHAPE_CLASSES = {r"\p{Lu}++": "A", r"\p{Ll}++": "a", "[0-9]++": "0"}

# The minimum support is low because labelers miss most names, so a predictive cue may have few accepted spans.
_MIN_ACCEPTED = 5
_MIN_ACCEPTED_SHARE = 0.15
_MIN_ODDS_RATIO = 2
_STANDARD_ERRORS = 3
_NUM_BUCKETS = 256


def extract_hashed_cues(span: Column) -> Column:
    """Return the cue hashes for a struct with ``kind``, ``match``, ``before`` and ``after`` fields."""
    shape = span["match"]
    for pattern, replacement in _SHAPE_CLASSES.items():
        shape = regexp_replace(shape, pattern, replacement)
    words = [
        lower(regexp_extract(span[field], pattern, 0))
        for field, pattern in _CUE_PATTERNS
    ]
    return array(
        *[xxhash64(span["kind"], lit(i), cue) for i, cue in enumerate([*words, shape])]
    )


def learn_cues(candidates: DataFrame, max_cues: int) -> dict[int, float]:
    """Learn the cues that, with high confidence, at least double the odds of ``accepted`` within a ``kind``.

    A cue's weight is the margin by which the lower confidence bound of its log odds ratio exceeds that
    threshold. Deduplicate the candidates first, so that copies of one text do not inflate the counts.
    """
    count_exprs = count_if("accepted").alias("yes"), count_if(~col("accepted")).alias(
        "no"
    )
    kind_totals_df = (
        candidates.groupBy("kind").agg(*count_exprs).toDF("kind", "all_yes", "all_no")
    )
    by_cue = candidates.select(
        "kind", "accepted", explode("cues").alias("cue")
    ).groupBy("kind", "cue")
    pos, neg = col("yes"), col("no")
    supported_df = by_cue.agg(*count_exprs).filter(
        (pos >= _MIN_ACCEPTED) & (pos >= _MIN_ACCEPTED_SHARE * (pos + neg))
    )

    cells = [
        count + 0.5 for count in (pos, neg, col("all_yes") - pos, col("all_no") - neg)
    ]
    log_ratio = log(cells[0] / cells[1] * cells[3] / cells[2])
    std_error = sqrt(sum(1 / cell for cell in cells))
    weight = log_ratio - _STANDARD_ERRORS * std_error - math.log(_MIN_ODDS_RATIO)
    weighted_df = supported_df.join(kind_totals_df, "kind").withColumn("weight", weight)
    ranked_df = weighted_df.filter(col("weight") > 0).orderBy(desc("yes"), "cue")
    return dict(ranked_df.select("cue", "weight").take(max_cues))


def max_cue_weight(weights: Mapping[int, float], span: Column) -> Column:
    """Return the weight of a candidate's strongest cue, or null if it has none."""
    if not weights:
        return lit(None).cast("double")
    # Spark map lookups are linear scans, so the cues are bucketed into many small maps.
    buckets = [{} for _ in range(_NUM_BUCKETS)]
    for cue, weight in weights.items():
        buckets[cue % _NUM_BUCKETS][cue] = weight
    lookup = from_json(lit(json.dumps(buckets)), "array<map<string, double>>")
    scores = transform(
        extract_hashed_cues(span),
        lambda cue: lookup[pmod(cue, _NUM_BUCKETS)][cue.cast("string")],
    )
    return array_max(scores)
