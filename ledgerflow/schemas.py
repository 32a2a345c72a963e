"""Column layouts of the raw feed, the clean rows, the fact table and the dimensions."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw landing feed: every column nullable, dates and times kept as text so that bad values
# survive the read and are judged by the cleaning rules instead of the parser.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("transaction_timestamp", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("is_fraudulent", T.BooleanType()),
        T.StructField("processing_time_ms", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Columns a generated feed carries (no landing file yet).
GENERATED_COLUMNS = FEED_COLUMNS[:-1]

MONEY = T.DecimalType(15, 2)

CLEAN_COLUMNS = FEED_COLUMNS

# Derived columns the enrichment appends, in table order.
ENRICHED_COLUMNS = [
    "year",
    "month",
    "day",
    "day_of_week",
    "hour",
    "amount_category",
    "time_of_day",
    "daily_transaction_count",
    "daily_cumulative_amount",
    "is_high_risk",
    "etl_processed_timestamp",
    "etl_job_id",
]
FACT_COLUMNS = CLEAN_COLUMNS + ENRICHED_COLUMNS

# The warehouse transaction table: the fact without source_file.
WAREHOUSE_FACT_COLUMNS = [c for c in FACT_COLUMNS if c != "source_file"]

CUSTOMER_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("account_created", T.DateType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

CUSTOMER_DIM_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("account_created", T.DateType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("risk_score", T.DecimalType(5, 2)),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

MERCHANT_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("mcc_code", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

MERCHANT_DIM_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("mcc_code", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TXN_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("risk_level", T.StringType()),
    ]
)


def _field(name: str, dtype) -> T.StructField:
    return T.StructField(name, dtype)


# The fact table as stored: clean columns with typed dates, money and lineage.
FACT_SCHEMA = T.StructType(
    [
        _field("transaction_id", T.StringType()),
        _field("transaction_date", T.DateType()),
        _field("transaction_timestamp", T.TimestampType()),
        _field("customer_id", T.StringType()),
        _field("transaction_type", T.StringType()),
        _field("amount", MONEY),
        _field("currency", T.StringType()),
        _field("status", T.StringType()),
        _field("merchant_id", T.StringType()),
        _field("merchant_name", T.StringType()),
        _field("merchant_category", T.StringType()),
        _field("country", T.StringType()),
        _field("channel", T.StringType()),
        _field("card_type", T.StringType()),
        _field("is_fraudulent", T.BooleanType()),
        _field("processing_time_ms", T.IntegerType()),
        _field("source_file", T.StringType()),
        _field("year", T.IntegerType()),
        _field("month", T.IntegerType()),
        _field("day", T.IntegerType()),
        _field("day_of_week", T.IntegerType()),
        _field("hour", T.IntegerType()),
        _field("amount_category", T.StringType()),
        _field("time_of_day", T.StringType()),
        _field("daily_transaction_count", T.LongType()),
        _field("daily_cumulative_amount", T.DecimalType(25, 2)),
        _field("is_high_risk", T.BooleanType()),
        _field("etl_processed_timestamp", T.TimestampType()),
        _field("etl_job_id", T.StringType()),
    ]
)
