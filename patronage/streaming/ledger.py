"""Ingest a purchase stream into a deduplicated ledger and compute daily profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.dates import is_late_arriving
from patronage.functions.money import money_sum
from patronage.operators.metrics import is_known_customer
from patronage.schema import LEDGER_SCHEMA, PURCHASE_SCHEMA
from patronage.sources.stored import KeyedTable
from patronage.streaming.runner import start_appends, start_upserts, table_folder
from patronage.streaming.sightings import deduplicate_stream


def start_clean_ledger(
    purchases: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct purchase row to a ledger once, regardless of how late its duplicates arrive."""
    # State keys are compared as bytes, so normalize signed zeros and NaNs to make equal amounts bitwise identical.
    normalized_amount = F.nanvl(F.col("order_value") + 0.0, F.lit(float("nan")))
    normalized_df = purchases.select(
        *PURCHASE_SCHEMA.names, normalized_amount.alias("amount")
    )
    deduplicated_df = deduplicate_stream(
        normalized_df, ["customer_id", "order_id", "purchase_date", "amount"]
    )
    return start_appends(deduplicated_df.drop("amount"), output, every)


def read_clean_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read the ledger written by `start_clean_ledger`."""
    return spark.read.schema(PURCHASE_SCHEMA).parquet(table_folder(output))


def start_daily_profile(
    ledger: DataFrame, output: str, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain the row count, exact distinct customer count, revenue and late row count per purchase day.

    A second query quarantines rows with no purchase date.
    """
    dated_df = ledger.filter(F.col("purchase_date").isNotNull()).withColumn(
        "purchase_day", F.to_date("purchase_date")
    )
    customers_df = deduplicate_stream(
        dated_df.filter(is_known_customer()).select("purchase_day", "customer_id")
    )
    purchases_df = dated_df.select(
        "purchase_day", "purchase_date", "order_value", is_late_arriving().alias("late")
    )
    by_day = purchases_df.unionByName(customers_df, allowMissingColumns=True).groupBy(
        "purchase_day"
    )
    profile_df = by_day.agg(
        F.count("purchase_date").alias("transactions"),
        F.count("customer_id").alias("customers"),
        money_sum("order_value", 2).alias("revenue"),
        F.count_if("late").alias("late_rows"),
    )
    return [
        start_upserts(profile_df, output, ["purchase_day"], every),
        start_appends(
            ledger.filter(F.col("purchase_date").isNull()), f"{output}/undated", every
        ),
    ]


def read_daily_profile(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily aggregates written by `start_daily_profile`."""
    return KeyedTable(spark, table_folder(output), ["purchase_day"]).read()


def read_undated_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read the undated rows quarantined by `start_daily_profile`."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(table_folder(f"{output}/undated"))
