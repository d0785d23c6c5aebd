"""Incremental updates to stored tables: customer metrics, the corrected ledger and the score table.

Each update is a single commit, so an interrupted job leaves the previous table version readable and
can safely be rerun.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import timestamp_literal, month_start
from patronage.functions.money import merge_totals
from patronage.operators.ledger import is_supported_change, get_latest_changes
from patronage.operators.metrics import additive_totals, as_calendar_metrics, order_keys
from patronage.schema import PURCHASE_SCHEMA, SCORE_TABLE_SCHEMA
from patronage.sources.key_sets import read_keys, unknown_keys, write_keys
from patronage.sources.stored import KeyedTable, validate_tag
from patronage.support.scratch import materialize
from patronage.support.small import log_table

_MERGES = {
    "last_purchase": F.max,
    "frequency": F.sum,
    "spend": merge_totals,
    "last_loaded_at": F.max,
}
# Commit tag of a monthly refresh: the load-time watermark and that month's row count up to the watermark.
_LOADS_TAG = "loads-through-{}-{}"
_TAG_TIME = "%Y%m%dT%H%M%S.%f"

log = logging.getLogger(__name__)


def run_metrics_refresh(batch: DataFrame, output: str, batch_id: str) -> bool:
    """Merge a batch of ledger rows into the customer totals at `output`, unless it was already applied.

    Order keys are stored too, so an order that spans batches is counted once. The keys are bucketed,
    so the join shuffles only the batch, and they are compacted along with the totals.
    Returns whether the batch was applied.
    """
    table = KeyedTable(batch.sparkSession, output, ["customer_id"])
    if table.latest(validate_tag(batch_id)):
        log.info("The batch %s is already in %s", batch_id, output)
        return False
    _merge_batch(batch, table, batch_id, from_scratch=not table.latest())
    return True


def run_monthly_refreshes(ledger: DataFrame, output: str, first_month: date) -> None:
    """Apply the rows loaded since the last run: those before `first_month` as one batch, then month by month.

    Each batch records a watermark, so a partial month can be passed in again as it grows. If that month has
    late-arriving rows with a load time at or before the watermark, the totals are rebuilt from the whole `ledger`.
    """
    table = KeyedTable(ledger.sparkSession, output, ["customer_id"])
    loaded_at = F.col("loaded_at")
    watermark = None
    month_counts = {}
    from_scratch = not table.latest()
    if last_commit := table.latest(_LOADS_TAG.format("*", "*")):
        *_, timestamp, row_count = last_commit.tag.split("-")
        watermark = datetime.strptime(timestamp, _TAG_TIME)
        month_counts = {watermark.date().replace(day=1): int(row_count)}
        if ledger.filter(
            loaded_at.between(
                timestamp_literal(*month_counts), timestamp_literal(watermark)
            )
        ).count() > int(row_count):
            log.warning(
                "Rows have appeared among the loads that %s holds already; rebuilding it",
                output,
            )
            watermark = None
            month_counts = {}
            from_scratch = True

    def filter_loaded_after(timestamp: datetime | None) -> DataFrame:
        return ledger.filter(
            loaded_at > timestamp_literal(timestamp)
            if timestamp
            else loaded_at.isNotNull()
        )

    months = sorted(
        filter_loaded_after(watermark)
        .groupBy(month_start("loaded_at"))
        .agg(F.max(loaded_at), F.count("*"))
        .collect()
    )
    num_earlier_months = sum(
        month < first_month.replace(day=1) for month, _, _ in months
    )
    for month, batch_end, row_count in months[max(num_earlier_months - 1, 0) :]:
        tag = _LOADS_TAG.format(
            batch_end.strftime(_TAG_TIME), month_counts.get(month, 0) + row_count
        )
        _merge_batch(
            filter_loaded_after(watermark).filter(
                loaded_at <= timestamp_literal(batch_end)
            ),
            table,
            tag,
            from_scratch,
        )
        watermark, from_scratch = batch_end, False
    if from_scratch:
        _merge_batch(ledger.limit(0), table, "no-loads", from_scratch)


def _merge_batch(
    batch: DataFrame, table: KeyedTable, tag: str, from_scratch: bool
) -> None:
    key_paths = (
        []
        if from_scratch
        else [f"{commit.folder}/order_keys" for commit in table.live()]
    )
    batch_orders = (
        order_keys(batch)
        .distinct()
        .withColumn("key", F.to_json(F.struct("customer_id", "order_id")))
    )
    with unknown_keys(batch_orders, key_paths) as new_orders:
        orders = materialize(new_orders)
    totals, keys = additive_totals(
        batch, orders.drop("key"), last_loaded_at=F.max("loaded_at")
    ), orders.select("key")

    def merge_with_stored(stored: DataFrame) -> DataFrame:
        aggregations = [
            agg_func(name).alias(name) for name, agg_func in _MERGES.items()
        ]
        return totals.unionByName(stored).groupBy("customer_id").agg(*aggregations)

    if from_scratch:
        table.replace(totals, tag, order_keys=partial(write_keys, keys))
    elif len(key_paths) < table.compact_after:
        totals = materialize(totals)
        write_matching_buckets = partial(write_keys, keys, like=key_paths[0])
        table.upsert(
            merge_with_stored(table.read(only=totals)),
            tag,
            order_keys=write_matching_buckets,
        )
    else:
        keys = keys.union(read_keys(table.spark, key_paths))
        table.replace(
            merge_with_stored(table.read()), tag, order_keys=partial(write_keys, keys)
        )


def read_stored_metrics(spark: SparkSession, path: str, as_of: date) -> DataFrame:
    """Return calendar metrics as of the given date from the customer totals stored at `path`."""
    return as_calendar_metrics(KeyedTable(spark, path, ["customer_id"]).read(), as_of)


def run_order_corrections(
    ledger: DataFrame, corrections: DataFrame, output: str
) -> DataFrame:
    """Merge corrections into the copy of the ledger at `output`, and return the corrected purchases.

    The copy is initialised from `ledger` on the first run; later runs write only changed orders.
    Each order's latest change is stored, so a duplicate change, or one older than a change already
    applied, has no effect. Unsupported change kinds go to the store's `quarantine` table.
    """
    table = KeyedTable(ledger.sparkSession, output, ["order_id"])
    if not table.latest():
        table.replace(ledger.select(*PURCHASE_SCHEMA.names), "ledger")
    latest_changes = get_latest_changes(corrections)
    unsupported = corrections.filter(~is_supported_change()).dropDuplicates(
        ["change_id"]
    )
    if table.latest("corrections"):
        applied = table.read_part("winners")
        overlapping = applied.join(
            corrections.select("order_id").distinct(), "order_id", "left_semi"
        )
        latest_changes = get_latest_changes(
            latest_changes.unionByName(overlapping)
        ).join(applied, "change_id", "left_anti")
        unsupported = unsupported.join(
            table.read_part("quarantine"), "change_id", "left_anti"
        )

    latest_changes = materialize(latest_changes)
    if not (latest_changes.isEmpty() and unsupported.isEmpty()):
        replacements = latest_changes.filter(F.col("change_kind") == "replace").select(
            *PURCHASE_SCHEMA.names
        )
        cancelled = latest_changes.filter(F.col("change_kind") == "cancel").select(
            "order_id"
        )
        table.upsert(
            replacements,
            "corrections",
            removed=cancelled,
            winners=latest_changes,
            quarantine=unsupported,
        )
    return table.read()


@dataclass(frozen=True)
class ScoreUpsertResult:
    """The merged score table with each customer's `outcome`, and the number of customers per outcome."""

    scores: DataFrame
    outcomes: dict[str, int]


def run_score_upsert(
    stored: DataFrame, incoming: DataFrame, output: str
) -> ScoreUpsertResult:
    """Upsert incoming scores into the score table at `output`, which is initialised from `stored`.

    Each outcome (inserted, updated, unchanged, or kept if there are no incoming scores) is relative to `stored`,
    so reruns give the same outcomes. Only new or changed rows are written, no rows are deleted,
    and the returned scores are read back from the table.
    """
    table = KeyedTable(stored.sparkSession, output, ["customer_id"])
    if not table.latest():
        table.replace(stored.select(*SCORE_TABLE_SCHEMA.names), "stored")

    def pack_as_struct(scores: DataFrame, name: str) -> DataFrame:
        return scores.select(
            "customer_id", F.struct(*SCORE_TABLE_SCHEMA.names[1:]).alias(name)
        )

    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    comparison = materialize(
        pack_as_struct(incoming, "new")
        .join(pack_as_struct(stored, "old"), "customer_id", "left")
        .join(pack_as_struct(table.read(), "current"), "customer_id", "left")
        .select(
            "customer_id",
            "new.*",
            outcome.alias("outcome"),
            new.eqNullSafe(F.col("current")).alias("is_stored"),
        )
    )
    changes = comparison.filter(~F.col("is_stored")).select(*SCORE_TABLE_SCHEMA.names)
    if not changes.isEmpty():
        table.upsert(changes, "fresh")
    merged = table.read().join(
        comparison.select("customer_id", "outcome"), "customer_id", "left"
    )
    merged = merged.fillna({"outcome": "kept"})
    return ScoreUpsertResult(
        merged,
        dict(
            log_table(
                log, f"Scores merged into {output}", merged.groupBy("outcome").count()
            )
        ),
    )
