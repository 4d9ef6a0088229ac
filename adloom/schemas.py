"""Schemas of the tables that the jobs read and write. All timestamps are in UTC."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
COMMISSION_TYPE = DecimalType(4, 1)
COMMISSION_TOTAL_TYPE = DecimalType(20, 1)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` in order, followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])


_BONUS_BASE_SCHEMA = build_schema(
    ad_id=STRING,
    website_id=STRING,
    cid=INT,
    commission_usd_amt=COMMISSION_TYPE,
    action_id=STRING,
    sid=STRING,
)
BONUS_FEED_SCHEMA = build_schema(
    _BONUS_BASE_SCHEMA,
    posting_date=STRING,
    order_id=STRING,
    publisher_cid=INT,
    loaded_at=TIMESTAMP_NTZ,
)
BONUS_EXPORT_SCHEMA = build_schema(
    _BONUS_BASE_SCHEMA, paid_order_ts=STRING, order_id=STRING
)
LEDGER_SCHEMA = build_schema(order_id=STRING, posting_date=STRING)

FILE_LISTING_SCHEMA = build_schema(
    path=STRING, size_bytes=BIGINT, modified_at=TIMESTAMP_NTZ
)
OBJECT_LISTING_SCHEMA = build_schema(FILE_LISTING_SCHEMA, etag=STRING)
FILES_SCHEMA = build_schema(path=STRING, modified_at=TIMESTAMP_NTZ, content=BINARY)

ACTION_SCHEMA = build_schema(
    action_id=BIGINT,
    action_ts=TIMESTAMP_NTZ,
    user_id=BIGINT,
    action_type=STRING,
    market=STRING,
    spot_id=BIGINT,
    revenue_cents=BIGINT,
    page_url=STRING,
)
ACTION_HISTORY_SCHEMA = build_schema(ACTION_SCHEMA, exported_at=TIMESTAMP_NTZ)
ACTION_TABLE_SCHEMA = build_schema(ACTION_SCHEMA, action_date=DATE)

_SPOT_BASE_SCHEMA = build_schema(
    spot_id=BIGINT,
    aired_at=TIMESTAMP_NTZ,
    network=STRING,
    market=STRING,
    creative=STRING,
    length_s=INT,
    audience=BIGINT,
)
SPOT_HISTORY_SCHEMA = build_schema(
    _SPOT_BASE_SCHEMA, cost_usd=STRING, exported_at=TIMESTAMP_NTZ
)
SPOT_TABLE_SCHEMA = build_schema(
    _SPOT_BASE_SCHEMA, cost_cents=BIGINT, exported_at=TIMESTAMP_NTZ, spot_date=DATE
)

CHANNEL_FACTS_SCHEMA = build_schema(
    row_id=BIGINT,
    channel=STRING,
    report_date=DATE,
    campaign=STRING,
    placement=STRING,
    device=STRING,
    impressions=BIGINT,
    clicks=BIGINT,
    spend_cents=BIGINT,
    currency=STRING,
    loaded_at=TIMESTAMP_NTZ,
)
SUITE_FILES_SCHEMA = build_schema(path=STRING, content=STRING)
CHECK_RESULT_FILE_SCHEMA = build_schema(
    checked_at=TIMESTAMP_NTZ,
    dataset=STRING,
    constraint_name=STRING,
    metric=DOUBLE,
    constraint_status=STRING,
    message=STRING,
)
CHECK_RESULTS_SCHEMA = build_schema(build_schema(path=STRING), CHECK_RESULT_FILE_SCHEMA)

INPUT_TABLE_SCHEMAS = {
    "action_history": ACTION_HISTORY_SCHEMA,
    "action_main": ACTION_TABLE_SCHEMA,
    "bonus_feed": BONUS_FEED_SCHEMA,
    "bonus_transmitted": LEDGER_SCHEMA,
    "channel_facts": CHANNEL_FACTS_SCHEMA,
    "check_results": CHECK_RESULTS_SCHEMA,
    "check_suites": SUITE_FILES_SCHEMA,
    "inbox_files": FILES_SCHEMA,
    "object_listing": OBJECT_LISTING_SCHEMA,
    "spot_history": SPOT_HISTORY_SCHEMA,
}
