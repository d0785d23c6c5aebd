"""Read tables from a data folder or the session catalog."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.schema import PURCHASE_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Return the path of the table `name` in a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(table_path(folder, name))


def register_table(spark: SparkSession, folder: str, name: str) -> str:
    """Register a table from a data folder as a temporary view of the same name, and return that name."""
    load_table(spark, folder, name).createOrReplaceTempView(name)
    return name


def scan_transactions(
    spark: SparkSession, table_name: str, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Read purchases from a table or view. `column_map` maps purchase columns to source column names."""
    return select_purchase_columns(
        spark.table(table_name), column_map, source=f"table {table_name}"
    )


def select_purchase_columns(
    df: DataFrame,
    column_map: Mapping[str, str] | None = None,
    source: str = "the input",
) -> DataFrame:
    """Select and rename the four purchase columns. IDs keep their type, so integer keys sort numerically."""
    require_columns(PURCHASE_SCHEMA.names, column_map or {}, "a purchase")
    source_columns = {
        name: (column_map or {}).get(name, name) for name in PURCHASE_SCHEMA.names
    }
    require_columns(
        map(str.lower, df.columns), map(str.lower, source_columns.values()), source
    )
    purchases_df = df.select(
        *[
            F.col(f"`{source_name}`").alias(name)
            for name, source_name in source_columns.items()
        ]
    )
    if dict(purchases_df.dtypes)["order_value"] == "string":
        purchases_df = purchases_df.withColumn(
            "order_value", F.col("order_value").cast("double")
        )
    return purchases_df.withColumn(
        "purchase_date", F.col("purchase_date").cast("timestamp_ntz")
    )


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a ValueError listing the missing columns if any required column is absent."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source} has no column {', '.join(missing)}")
