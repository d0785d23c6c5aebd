"""Column names, schemas and segment labels shared by all jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

METRIC_COLUMNS = ("recency", "frequency", "monetary")
SCORE_COLUMNS = ("r_score", "f_score", "m_score")
FEATURE_COLUMNS = ("r_z", "f_z", "m_z")

# Labels for five clusters, ranked from best to worst. Reports list segments in the same order.
RANKED_LABELS = ("Champions", "Loyal", "At Risk", "Potential", "Lost")

PURCHASE_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("order_id", StringType()),
        StructField("purchase_date", TimestampNTZType()),
        StructField("order_value", DoubleType()),
    ]
)

LEDGER_SCHEMA = StructType(
    [*PURCHASE_SCHEMA, StructField("loaded_at", TimestampNTZType())]
)

SCORE_TABLE_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("recency", LongType()),
        StructField("frequency", LongType()),
        StructField("monetary", DoubleType()),
        *[StructField(score, IntegerType()) for score in SCORE_COLUMNS],
    ]
)

SCORE_FILE_SCHEMA = StructType(
    [
        *SCORE_TABLE_SCHEMA,
        StructField("rfm_score", IntegerType()),
        StructField("rf_score", StringType()),
    ]
)

SEGMENT_FILE_SCHEMA = StructType(
    [
        *SCORE_FILE_SCHEMA,
        StructField("cluster", IntegerType()),
        StructField("segment", StringType()),
        StructField("action_en", StringType()),
        StructField("action_es", StringType()),
    ]
)

# Files submitted by shops and branches, one row per file.
DELIVERY_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("csv_text", StringType()),
    ]
)

REPORT_INPUT_COLUMNS = ("segment", *METRIC_COLUMNS)
