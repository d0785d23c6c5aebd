"""Product recommendations: the most popular products in a customer's segment that they have not purchased."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.ranking import with_running_totals
from patronage.support.joins import lookup
from patronage.support.scratch import materialize

_WORD_BITS = 64


def recommend_products(
    segments_df: DataFrame, purchases_df: DataFrame, count: int = 5
) -> DataFrame:
    """Recommend up to `count` products per known customer, by `segment_buyers` descending, then by `product_id`.

    `purchases_df` has one (customer_id, product_id) row per purchase; the pairs are deduplicated. Products are ranked
    once per segment, and each customer's purchases are encoded as a bitmap of ranks whose lowest unset bits are the
    recommendations. This avoids a customer-product cross join, and the largest account needs one bit per product.
    """
    customers_df = materialize(
        segments_df.select("customer_id", "segment").dropna(subset="customer_id")
    )
    customer_products_df = (
        purchases_df.select("customer_id", "product_id").dropna().distinct()
    )
    segment_purchases_df = materialize(
        lookup(customer_products_df, customers_df, ["customer_id"])
    )
    buyer_counts_df = segment_purchases_df.groupBy("segment", "product_id").agg(
        F.count("*").alias("segment_buyers")
    )
    ranked_df = with_running_totals(
        buyer_counts_df,
        [F.desc("segment_buyers"), "product_id"],
        {"rank": F.lit(1)},
        by=["segment"],
    )
    ranked_df = materialize(
        ranked_df.select(*buyer_counts_df.columns, (F.col("rank") - 1).alias("rank"))
    )

    bitmap_words_df = (
        lookup(segment_purchases_df, ranked_df, ["segment", "product_id"])
        .groupBy("customer_id", F.expr(f"rank div {_WORD_BITS}").alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int(rank % {_WORD_BITS})))").alias("bits"))
    )
    bitmaps_df = bitmap_words_df.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("bitmap")
    )
    unpurchased_ranks = F.posexplode(
        _first_unset_bits(F.coalesce("bitmap", F.array()), count)
    ).alias("place", "rank")
    recommendations_df = customers_df.join(bitmaps_df, "customer_id", "left").select(
        "customer_id", "segment", unpurchased_ranks
    )
    return lookup(recommendations_df, ranked_df, ["segment", "rank"]).select(
        "customer_id",
        (F.col("place") + 1).alias("sort_position"),
        "segment",
        "product_id",
        "segment_buyers",
    )


def _first_unset_bits(bitmap: Column, count: int) -> Column:
    """Return the lowest `count` unset bit positions in a sorted array of (word, bits) that omits all-zero words.

    Only the first `count` words that are not fully set need to be scanned.
    """
    full_words = F.filter(bitmap, lambda entry: entry["bits"] == -1)["word"]
    candidate_words = F.slice(
        F.array_except(
            F.sequence(F.lit(0).cast("long"), F.size(full_words) + count), full_words
        ),
        1,
        count,
    )

    def get_unset_positions(word_index: Column, bits: Column) -> Column:
        ranks = F.sequence(word_index * _WORD_BITS, (word_index + 1) * _WORD_BITS - 1)
        unset_ranks = F.filter(
            ranks, lambda rank: F.bit_get(bits, (rank % _WORD_BITS).cast("int")) == 0
        )
        return F.when(bits.isNull(), ranks).otherwise(unset_ranks)

    candidate_entries = F.transform(
        candidate_words,
        lambda word_index: F.get(
            F.filter(bitmap, lambda entry: entry["word"] == word_index), 0
        ),
    )
    return F.slice(
        F.flatten(
            F.zip_with(candidate_words, candidate_entries["bits"], get_unset_positions)
        ),
        1,
        count,
    )
