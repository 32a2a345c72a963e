"""Generation of load-test transaction feeds as distributed Spark jobs.

Every random draw is a hash of (seed, row key, field name), so the output does not depend
on how rows are partitioned and a rerun with the same seed gives the same rows. Rows are
numbered by one range spread over many tasks; customers and merchants are picked through a
dense index built from per-bucket row numbers and a small table of bucket offsets, then
joined on that index, so no step funnels a whole table through one task.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.schemas import GENERATED_COLUMNS

# Value sets and rates of generated transactions: types, statuses with their shares, channels and cash amounts.
TRANSACTION_TYPES = ["PAYMENT", "TRANSFER", "WITHDRAWAL", "DEPOSIT", "MOBILE_PAYMENT", "DIRECT_DEBIT", "CHECK",
                     "ONLINE_PURCHASE"]
STATUSES = [("COMPLETED", 0.95), ("PENDING", 0.02), ("FAILED", 0.02), ("CANCELLED", 0.01)]
CHANNELS = ["ONLINE", "POS", "ATM", "MOBILE", "BRANCH"]
WITHDRAWAL_AMOUNTS = [20, 50, 100, 200, 500]
MERCHANT_TYPES = ("PAYMENT", "ONLINE_PURCHASE")
FRAUD_RATE = 0.001
WEEKEND_SHARE = 0.6
CHUNK_ROWS = 100_000
# The thirteen merchant categories.
MERCHANT_CATEGORIES = ["Supermarket", "Restaurant", "Gas Station", "Online Shop", "Pharmacy", "Hotel", "Airline",
                       "Electronics", "Clothing", "Entertainment", "Utilities", "Insurance", "Healthcare"]
ACCOUNT_TYPES = ["STANDARD", "PREMIUM", "BUSINESS"]
ACCOUNT_AGE_DAYS = 5 * 365
# Invented word lists for names and places of load-test rows; any values would do.
FIRST_NAMES = ["Camille", "Léa", "Hugo", "Chloé", "Louis", "Inès", "Jules", "Zoé", "Noé", "Anaïs", "Théo", "Maëlle"]
LAST_NAMES = ["Martin", "Bernard", "Dubois", "Lefèvre", "Moreau", "Girard", "Roux", "Fournier", "Mercier", "Bonnet"]
CITIES = ["Lyon", "Nantes", "Lille", "Rennes", "Dijon", "Nîmes", "Brest", "Metz", "Tours", "Annecy"]
COUNTRIES = ["FR", "DE", "ES", "IT", "BE", "NL", "PT", "AT", "IE", "LU"]
COMPANY_WORDS = ["Atelier", "Maison", "Comptoir", "Groupe", "Société", "Galerie", "Marché", "Studio"]
COMPANY_FORMS = ["SA", "SARL", "SAS", "et Fils", "& Cie"]
INDEX_BUCKETS = 256

_UNIT = float(2**53)


def uniform(seed: int, key: Column, field: str) -> Column:
    """A uniform draw in [0, 1) for one row and field."""
    bits = F.xxhash64(F.lit(seed), key, F.lit(field))
    return F.shiftrightunsigned(bits, 11).cast("double") / F.lit(_UNIT)


def _pick(values: list, u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def _mix64(x: Column) -> Column:
    """A bijection on 64-bit integers (xorshift steps), used to spread sequential row ids."""
    x = x.bitwiseXOR(F.shiftleft(x, 13))
    x = x.bitwiseXOR(F.shiftrightunsigned(x, 7))
    return x.bitwiseXOR(F.shiftleft(x, 17))


def dense_index(df: DataFrame, key: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Number the distinct rows of ``df`` 0..n-1 by ``key`` without a global sort.

    Rows are hashed into buckets, numbered within each bucket, and shifted by the sizes of
    the earlier buckets (a table of ``buckets`` rows).
    """
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    within = b.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
    )
    return within.join(F.broadcast(offsets), "_bucket").select((F.col("_offset") + F.col("_rn")).alias("_idx"), *df.columns)


def first_versions(export: DataFrame, key: str) -> DataFrame:
    """The earliest version of each entity in an export (ties broken by the other columns)."""
    rest = [c for c in export.columns if c not in (key, "updated_at")]
    first = export.groupBy(key).agg(F.min(F.struct("updated_at", *rest)).alias("_v"))
    return first.select(key, *[F.col(f"_v.{c}").alias(c) for c in rest])


def generate_customers(spark: SparkSession, n: int = 10_000, seed: int = 0, as_of=None,
                       partitions: int | None = None) -> DataFrame:
    """``n`` customers with ids CUST00000001 upwards, in the customer export's shape.

    Contact fields are built from invented word lists, the account opened within five years
    before ``as_of`` (default today), the account type is uniform over three and the risk
    score uniform in 0-100 with two decimals. ``updated_at`` is midnight of ``as_of``.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else (as_of or dt.date.today())
    ids = spark.range(1, n + 1, numPartitions=partitions or max(1, n // CHUNK_ROWS + 1))
    key = F.col("id")

    def u(field: str) -> Column:
        return uniform(seed, key, field)

    first = _pick(FIRST_NAMES, u("first_name"))
    last = _pick(LAST_NAMES, u("last_name"))
    email = F.concat(F.lower(F.translate(first, "éèëïîôçâà", "eeeiiocaa")), F.lit("."),
                     F.lower(F.translate(last, "éèëïîôçâà", "eeeiiocaa")), key.cast("string"), F.lit("@example.com"))
    phone = F.format_string("+33 %d %02d %02d %02d %02d", F.floor(u("phone0") * 9 + 1).cast("int"),
                            *[F.floor(u(f"phone{k}") * 100).cast("int") for k in range(1, 5)])
    return ids.select(
        F.format_string("CUST%08d", key).alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        email.alias("email"),
        phone.alias("phone"),
        _pick(COUNTRIES, u("country")).alias("country"),
        _pick(CITIES, u("city")).alias("city"),
        F.date_sub(F.lit(as_of), F.floor(u("opened") * (ACCOUNT_AGE_DAYS + 1)).cast("int")).alias("account_created"),
        _pick(ACCOUNT_TYPES, u("account_type")).alias("account_type"),
        F.round(u("risk") * 100, 2).alias("risk_score"),
        F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp").alias("updated_at"),
    )


def generate_merchants(spark: SparkSession, n: int = 5_000, seed: int = 0, as_of=None,
                       partitions: int | None = None) -> DataFrame:
    """``n`` merchants with ids MERCH00000001 upwards, in the merchant export's shape.

    Names are invented company names (not unique), the category one of the thirteen, the
    merchant category code uniform in 1000-9999.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else (as_of or dt.date.today())
    ids = spark.range(1, n + 1, numPartitions=partitions or max(1, n // CHUNK_ROWS + 1))
    key = F.col("id")

    def u(field: str) -> Column:
        return uniform(seed, key, field)

    name = F.concat_ws(" ", _pick(COMPANY_WORDS, u("word")), _pick(LAST_NAMES, u("family")), _pick(COMPANY_FORMS, u("form")))
    return ids.select(
        F.format_string("MERCH%08d", key).alias("merchant_id"),
        name.alias("merchant_name"),
        _pick(MERCHANT_CATEGORIES, u("category")).alias("category"),
        _pick(COUNTRIES, u("country")).alias("country"),
        (F.lit(1000) + F.floor(u("mcc") * 9000)).cast("int").alias("mcc_code"),
        F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp").alias("updated_at"),
    )


def _day_rows(spark: SparkSession, start: dt.date, end: dt.date, per_day: int, chunk: int) -> DataFrame:
    """The number ``i`` of every row of each ``day``, about ``chunk`` rows in one task.

    They come from one range of numbers, so that Spark knows how many there are when it plans joins with them.
    """
    total = max((end - start).days + 1, 0) * per_day
    numbers = spark.range(0, total, numPartitions=max(1, math.ceil(total / chunk)))
    rows = numbers.select(F.date_add(F.lit(start), F.floor(F.col("id") / per_day).cast("int")).alias("day"), (F.col("id") % per_day).alias("i"))
    weekend = F.dayofweek("day").isin(1, 7)
    return rows.where(~weekend | (F.col("i") < math.floor(WEEKEND_SHARE * per_day)))


def generate_transactions(customers: DataFrame, merchants: DataFrame, start, end, per_day: int = 1_000_000,
                          seed: int = 0, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Raw transactions for every date from ``start`` to ``end`` inclusive.

    ``customers`` needs customer_id and country; ``merchants`` merchant_id, merchant_name
    and category (the earliest version of each is used). Saturdays and Sundays get
    floor(0.6 * per_day) rows, other dates ``per_day``.
    """
    spark = customers.sparkSession
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    key = F.concat_ws(":", F.col("day").cast("string"), F.col("i").cast("string"))

    def u(field: str) -> Column:
        return uniform(seed, F.col("_key"), field)

    cust = dense_index(
        customers.groupBy("customer_id").agg(F.min("country").alias("country")), "customer_id"
    )
    merch = dense_index(first_versions(merchants.select("merchant_id", "merchant_name", "category", "updated_at"),
                                       "merchant_id"), "merchant_id")
    n_cust = cust.count()
    n_merch = merch.count()

    ttype = _pick(TRANSACTION_TYPES, u("type"))
    # Every draw can be repeated from the row's day and number, so only these are shuffled to the masters.
    # Rows without a merchant get numbers that no merchant has, which spreads them over the join's tasks.
    picked = _day_rows(spark, start, end, per_day, chunk_rows).withColumn("_key", key).select(
        "day",
        "i",
        F.floor(u("customer") * n_cust).cast("long").alias("_cidx"),
        F.when(ttype.isin(*MERCHANT_TYPES), F.floor(u("merchant") * n_merch).cast("long")).otherwise(-1 - F.col("i")).alias("_midx"),
    )
    with_merchant = picked.join(
        merch.select(F.col("_idx").alias("_midx"), "merchant_id", "merchant_name",
                     F.col("category").alias("merchant_category")),
        "_midx",
        "left",
    ).drop("_midx")
    rows = with_merchant.join(cust.withColumnRenamed("_idx", "_cidx"), "_cidx").withColumn("_key", key)

    # Hour: floor of a triangular draw between 6 and 23 with its mode at 12.
    a, b, c = 6.0, 23.0, 12.0
    tu = u("hour")
    tri = F.when(tu < (c - a) / (b - a), a + F.sqrt(tu * (b - a) * (c - a))).otherwise(
        b - F.sqrt((1 - tu) * (b - a) * (b - c))
    )
    hour = F.least(F.floor(tri), F.lit(22))
    ts = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), hour.cast("int"),
                              F.floor(u("minute") * 60).cast("int"), F.floor(u("second") * 60).cast("decimal(8,6)"))
    z = F.sqrt(-2 * F.log(1 - u("z1"))) * F.cos(2 * math.pi * u("z2"))
    amount = (
        F.when(ttype == "WITHDRAWAL", _pick(WITHDRAWAL_AMOUNTS, u("amount")).cast("double"))
        .when(ttype == "TRANSFER", 100 + u("amount") * 9900)
        .when(ttype == "DEPOSIT", 500 + u("amount") * 4500)
        .otherwise(F.exp(3 + 1.5 * z))
    )
    su = u("status")
    status = F.when(su < 0.95, "COMPLETED").when(su < 0.97, "PENDING").when(su < 0.99, "FAILED").otherwise("CANCELLED")
    latency = F.when(status == "COMPLETED", 50 + F.floor(u("latency") * 451)).otherwise(1000 + F.floor(u("latency") * 4001))
    row_number = F.unix_date("day").cast("long") * F.lit(per_day) + F.col("i")
    tid = F.concat(F.lit("TXN"), F.upper(F.lpad(F.hex(_mix64(row_number.bitwiseXOR(F.lit(seed).cast("long")))), 16, "0")))
    out = rows.select(
        tid.alias("transaction_id"),
        F.date_format("day", "yyyy-MM-dd").alias("transaction_date"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("transaction_timestamp"),
        "customer_id",
        ttype.alias("transaction_type"),
        F.round(amount, 2).alias("amount"),
        F.lit("EUR").alias("currency"),
        status.alias("status"),
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "country",
        _pick(CHANNELS, u("channel")).alias("channel"),
        F.when(u("card") < 1 / 3, "DEBIT").when(u("card") < 2 / 3, "CREDIT").alias("card_type"),
        (u("fraud") < FRAUD_RATE).alias("is_fraudulent"),
        latency.cast("int").alias("processing_time_ms"),
    )
    return out.select(*GENERATED_COLUMNS)


def inject_defects(df: DataFrame, duplicate_rate: float = 0.0001, missing_rate: float = 0.001, seed: int = 0) -> DataFrame:
    """Every row once, about ``missing_rate`` of them with merchant_id blanked, plus one exact
    extra copy of about ``duplicate_rate`` of the resulting rows. No marker column."""
    key = F.xxhash64(*[F.col(c) for c in df.columns])
    blanked = df.withColumn(
        "merchant_id", F.when(uniform(seed, key, "missing") < missing_rate, F.lit(None).cast("string")).otherwise(F.col("merchant_id"))
    )
    out_key = F.xxhash64(*[F.col(c) for c in blanked.columns])
    copies = blanked.filter(uniform(seed, out_key, "duplicate") < duplicate_rate)
    return blanked.unionByName(copies)

