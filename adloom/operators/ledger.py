"""Match feed rows against the ledger of previously sent records.

Keys are compared exactly, and null keys never match. The ledger is append-only and is joined on its key
alone, so it is neither pruned by date nor given a broadcast hint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from adloom.functions.predicates import all_not_null, is_unmatched
from adloom.operators.bloom import bloom_prefilter
from adloom.operators.joins import hot_keys, join_many_to_many, join_skewed, sample_keys
from adloom.sources.tables import union_frames

ORDER_KEY = ("order_id",)


def get_sent_keys(ledger_df: DataFrame, keys: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Return the distinct non-null keys in the ledger."""
    return ledger_df.filter(all_not_null(*keys)).select(*keys).distinct()


def exclude_sent(
    feed_df: DataFrame, ledger_df: DataFrame, keys: Sequence[str] = ORDER_KEY
) -> DataFrame:
    """Return the feed rows whose key is not in the ledger. Duplicate feed rows are preserved.

    A Bloom filter on the feed's keys drops nearly all unmatched entries during the ledger scan, so the
    shuffle for the exact join scales with the feed rather than with years of ledger history.
    """
    hot_hashes, estimated_rows = sample_keys(feed_df, keys)
    sent_keys_df = get_sent_keys(
        bloom_prefilter(ledger_df, feed_df, keys, estimated_rows), keys
    )
    return join_skewed(feed_df, sent_keys_df, keys, "left_anti", hot=hot_hashes)


def flag_sent(
    feed_df: DataFrame, ledger_df: DataFrame, keys: Sequence[str] = ORDER_KEY
) -> DataFrame:
    """Add a ``was_sent`` flag to each feed row, without changing the row count."""
    sent_keys_df = get_sent_keys(ledger_df, keys).withColumn("was_sent", lit(True))
    joined_df = join_skewed(feed_df, sent_keys_df, keys, "left")
    return joined_df.withColumn("was_sent", ~is_unmatched(col("was_sent")))


def match_ledger(
    feed_df: DataFrame, ledger_df: DataFrame, keys: Sequence[str] = ORDER_KEY
) -> DataFrame:
    """Left join the feed to the ledger, adding ``was_sent`` and ``ledger_``-prefixed columns.

    Matched and unmatched rows are computed separately, because an outer join cannot split a key that
    is hot on the ledger side.
    """
    ledger_aliases = {
        name: f"ledger_{name}" for name in ledger_df.columns if name not in keys
    }
    entries_df = ledger_df.filter(all_not_null(*keys)).withColumnsRenamed(
        ledger_aliases
    )
    hot_hashes = hot_keys(feed_df, keys)
    matched_df = join_many_to_many(
        feed_df.filter(all_not_null(*keys)), entries_df, keys, hot_hashes
    )
    unmatched_df = join_skewed(
        feed_df, get_sent_keys(ledger_df, keys), keys, "left_anti", hot=hot_hashes
    )
    combined_df = union_frames(
        [
            matched_df.withColumn("was_sent", lit(True)),
            unmatched_df.withColumn("was_sent", lit(False)),
        ]
    )
    return combined_df.select(*feed_df.columns, "was_sent", *ledger_aliases.values())
