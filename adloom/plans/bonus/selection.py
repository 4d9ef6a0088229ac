"""Select payable bonus rows and project them to the partner's export schema."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, to_date, when
from pyspark.sql.types import StructType

from adloom.functions.dates import (
    US_DATE,
    format_date,
    matches_date_pattern,
    parse_date,
)
from adloom.functions.predicates import (
    in_allow_list,
    is_on_or_after,
    in_lookback_window,
)
from adloom.operators.ledger import exclude_sent
from adloom.schemas import BONUS_EXPORT_SCHEMA, conform_to_schema
from adloom.sources.tables import read_input

AMOUNT_COLUMN = "commission_usd_amt"
# Feed columns included in reports.
TRACE_COLUMNS = ("order_id", "publisher_cid", "posting_date", AMOUNT_COLUMN)


@dataclass(frozen=True)
class PartnerConfig:
    """Export settings agreed with the affiliate network."""

    publishers: tuple[int, ...] = (101, 103)
    first_day: date = date(2021, 1, 27)
    lookback_days: int = 4
    account_id: int = 1000
    sub_id: int = 20
    file_suffix: str = "_bonus.csv"

    @property
    def preamble(self) -> tuple[str, ...]:
        """Metadata lines written at the start of each file."""
        return f"&CID={self.account_id}", f"&SUBID={self.sub_id}", "&DATEFMT=MM/DD/YYYY"

    def covers_publisher(self) -> Column:
        return in_allow_list(col("publisher_cid"), self.publishers)

    def covers_days(self, start: date, end: date) -> Column:
        """Return a predicate for posting dates in ``[start - lookback_days, end)``."""
        return in_lookback_window(col("posting_date"), start, end, self.lookback_days)


def parse_posting_date() -> Column:
    """Parse ``posting_date``, returning null unless it is a valid date in strict yyyy-MM-dd format."""
    return parse_date(col("posting_date"))


def days_late() -> Column:
    """Return the days from posting date to load date, negative for rows that arrived early."""
    return datediff(to_date("loaded_at"), parse_posting_date())


def filter_eligible(feed: DataFrame, partner: PartnerConfig) -> DataFrame:
    """Keep the rows covered by the partner agreement, whether or not they have been sent."""
    in_agreement_period = is_on_or_after(col("posting_date"), partner.first_day)
    return feed.filter(
        partner.covers_publisher()
        & in_agreement_period
        & parse_posting_date().isNotNull()
    )


def project_feed(df: DataFrame, schema: StructType = BONUS_EXPORT_SCHEMA) -> DataFrame:
    """Project feed rows to the partner's schema. Amounts are monetary, so an overflow raises an error."""
    return conform_to_schema(
        df.withColumn("paid_order_ts", format_date(parse_posting_date(), US_DATE)),
        schema,
    )


def unsent_rows(
    feed: DataFrame,
    ledger: DataFrame,
    start: date,
    end: date,
    partner: PartnerConfig = PartnerConfig(),
) -> DataFrame:
    """Return the rows that an export for ``[start, end)`` must send.

    The window includes a lookback to pick up late-arriving rows. Deduplicating against the ledger
    prevents the overlap from being sent twice.
    """
    in_window_df = filter_eligible(feed, partner).filter(
        partner.covers_days(start, end)
    )
    return exclude_sent(project_feed(in_window_df), ledger)


def find_undated_rows(feed: DataFrame) -> DataFrame:
    """Return rows that cannot be exported due to a missing or invalid posting date, with a ``reason``."""
    raw_date = col("posting_date")
    reason = (
        when(raw_date.isNull() | (raw_date == ""), "missing")
        .when(matches_date_pattern(raw_date), "no_such_date")
        .otherwise("bad_format")
    )
    return feed.filter(parse_posting_date().isNull()).withColumn("reason", reason)


def load_feed_and_ledger(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the bonus feed and the ledger from ``data_dir``."""
    feed = read_input(spark, data_dir, "bonus_feed")
    return feed, read_input(spark, data_dir, "bonus_transmitted")
