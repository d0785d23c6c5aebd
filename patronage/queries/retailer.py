"""Table readers and reporting dates for the retailer dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.clustering.features import Scaling
from patronage.clustering.model import Centroid, ClusterModel, centroids_from_table
from patronage.functions.spellings import ParseOptions
from patronage.schema import PURCHASE_SCHEMA
from patronage.sources.csv_files import write_csv
from patronage.sources.file_streams import replay_files
from patronage.sources.tables import select_purchase_columns, load_table, table_path
from patronage.support.scratch import scratch_path

AS_OF = date(2026, 2, 26)
QUARTER_AGO = date(2025, 11, 28)
YEAR_AGO = date(2025, 2, 26)
BASELINE_DAY = date(2025, 8, 30)
YEAR_END = date(2025, 12, 31)
SNAPSHOT_MONTHS = (date(2025, 2, 1), date(2026, 1, 1))

# The day after the latest record in the orders table and the event log, respectively.
ORDERS_AS_OF = date(2001, 8, 2)
EVENTS_AS_OF = date(2024, 1, 31)

# Date formats and null markers used in shop exports.
SHOP_SPELLINGS = ParseOptions(
    ("MM/dd/yyyy", "dd/MM/yyyy"), ("NA", "N/A", "n/a", "NaN", "nan", "null", "NULL")
)

ORDER_COLUMNS = {
    "customer_id": "o_custkey",
    "order_id": "o_orderkey",
    "purchase_date": "o_orderdate",
    "order_value": "o_totalprice",
}
EVENT_COLUMNS = {
    "customer_id": "user_id",
    "order_id": "event_id",
    "purchase_date": "ts",
    "order_value": "value",
}


def ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the purchase ledger, which has one row per order line or refund."""
    return load_table(spark, sf_dir, "customer_transactions")


def read_purchase_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all ledger purchases as a stream of micro-batches, with no ordering guarantee."""
    return replay_files(
        spark, table_path(sf_dir, "customer_transactions"), PURCHASE_SCHEMA
    )


def stored_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the metrics and scores from a legacy system, one row per customer."""
    return load_table(spark, sf_dir, "stored_scores")


def read_segment_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the head office's manually maintained segment list. All columns are strings."""
    return load_table(spark, sf_dir, "segment_rows")


def read_action_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the lookup table of recommended actions per segment."""
    return load_table(spark, sf_dir, "segment_actions")


def read_order_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the orders table mapped to the purchase columns: one row per order, with integer keys."""
    return select_purchase_columns(load_table(spark, sf_dir, "orders"), ORDER_COLUMNS)


def saved_centroids(spark: SparkSession, sf_dir: str) -> list[Centroid]:
    """Load the centroids of the saved cluster model."""
    return centroids_from_table(
        load_table(spark, sf_dir, "saved_centroids"), "cluster_id"
    )


def load_saved_model(
    spark: SparkSession, sf_dir: str, scores: DataFrame
) -> ClusterModel:
    """Build a cluster model from the saved centroids, with feature scaling fitted on `scores`."""
    return ClusterModel(Scaling.fit(scores), saved_centroids(spark, sf_dir))


def export_to_csv(df: DataFrame) -> str:
    """Write a DataFrame unchanged to CSV as input for the file-based jobs, and return the path."""
    path = scratch_path(df.sparkSession, "export")
    write_csv(df, path)
    return path
