"""Convert small tables, such as rules, centroids and summaries, between DataFrames and rows on the driver."""

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 1_000


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_ROWS
) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise ValueError rather than truncate if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from Python tuples via Arrow, so the query planner knows its exact size."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def log_table(logger: logging.Logger, title: str, summary_df: DataFrame) -> list[Row]:
    """Log a summary DataFrame as aligned columns and return its rows."""
    rows = collect_small(summary_df, f"rows of {title}")
    lines = [summary_df.columns, *[[str(value) for value in row] for row in rows]]
    widths = [max(map(len, column)) for column in zip(*lines)]
    logger.info(
        "%s\n%s",
        title,
        "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines),
    )
    return rows
