"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Texts are converted to templates with typed placeholders. Sliding windows over the templates are joined on
their hash, and a match counts only if the placeholders are filled consistently. Everything runs in
Spark SQL, with no Python UDFs.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.corpus import exclude_ids
from patronage.support.joins import lookup
from patronage.support.scratch import materialize

# Matches words, numbers, and symbols adjacent to a number. Other punctuation and whitespace are ignored.
TOKEN_PATTERN = r"[a-z\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,6}|[$€£¥](?= ?[0-9])|[-+*/=^×÷%°](?<=[0-9] ?.)"
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Units of length, mass, volume, time, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros yen
    % percent ° degree degrees
""".split()

_NUMBER, _NAME, _UNIT = 1, 2, 3
# A window with fewer fixed (non-placeholder) words than this is too generic as a template. It must match
# verbatim, or as a template extended with enough context to contain this many.
_MIN_FIXED_WORDS = 3
# Maximum rows in the broadcast Bloom filter, 16 bytes each, regardless of benchmark size.
_FILTER_WORDS = 1 << 21
# A window shared by more items than this, such as a common instruction, is split across several index rows.
ENTRIES_PER_ROW = 256


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching windows of `window` tokens with the same offset between document and item form an alignment.
    An alignment is consistent if the item's placeholder values map one-to-one to the document's for at
    least `min_consistency` of the pairs. In an inconsistent alignment, only verbatim matches count.
    An item has leaked if one alignment covers `min_tokens` tokens, or all alignments together cover
    `min_coverage` of the item.

    An item shorter than a window must match in full. One shorter than `min_item_tokens` is indistinguishable
    from ordinary prose and never matches. Substituted values are detected in any shared span with three
    fixed words, however far apart. With fewer, as in a list of numbers, only the values identify an item.
    """

    window: int = 6
    min_tokens: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.8
    min_item_tokens: int = 4


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and leaked item of `benchmark` (item_id, text).

    Columns: doc_id, item_id, matched_tokens, coverage (the fraction of the item matched) and changed_slots
    (the number of matched placeholders whose value differs from the item's; 0 for a verbatim copy).

    Texts are searched in full, and only matching windows are shuffled. Null and empty texts match nothing.
    Rows with the same `doc_id`, including null, count as one document, and duplicate items count once.
    Other columns of either table are ignored.
    """
    token = F.col("token")
    token_pairs = _find_matching_windows(docs, benchmark, rule).select(
        "doc_id",
        "item",
        (F.col("start") - F.col("item_start")).alias("shift"),
        (F.col("expected") == F.col("found")).alias("verbatim"),
        F.explode(F.arrays_zip("position", "is_slot", "expected", "found")).alias(
            "token"
        ),
    )
    slots = F.filter("tokens", lambda t: t["is_slot"])

    def count_distinct_slots(*fields: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(
                    slots, lambda slot: F.concat_ws(" ", *map(slot.getField, fields))
                )
            )
        )

    min_cardinality = F.least(
        count_distinct_slots("expected"), count_distinct_slots("found")
    )
    is_consistent = min_cardinality >= rule.min_consistency * count_distinct_slots(
        "expected", "found"
    )
    alignments = (
        token_pairs.groupBy("doc_id", "item", "shift")
        .agg(
            F.collect_set(token).alias("tokens"),
            F.collect_set(F.when(F.col("verbatim"), token)).alias("copied"),
        )
        .select(
            "doc_id",
            "item",
            F.when(is_consistent, F.col("tokens"))
            .otherwise(F.col("copied"))
            .alias("tokens"),
        )
        .filter(F.size("tokens") > 0)
    )
    positions = F.array_sort(F.array_distinct("tokens.position"))
    num_changed = F.size(
        F.filter(slots, lambda slot: slot["expected"] != slot["found"])
    )
    matches = alignments.groupBy("doc_id", "item").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(positions)))).alias(
            "matched_tokens"
        ),
        F.max(
            F.struct(
                F.size(positions).alias("tokens"), (-num_changed).alias("unchanged")
            )
        ).alias("best"),
    )
    coverage = F.col("matched_tokens") / F.col("item.tokens")
    return matches.filter(
        (F.col("best.tokens") >= rule.min_tokens) | (coverage >= rule.min_coverage)
    ).select(
        "doc_id",
        F.col("item.id").alias("item_id"),
        "matched_tokens",
        coverage.alias("coverage"),
        (-F.col("best.unchanged")).alias("changed_slots"),
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return a contamination summary with one row per `doc_id`.

    Columns: contaminated, n_items, and the item_id, coverage and changed_slots of the highest-coverage leak.
    Ties go to the smaller item id. Clean documents get a null item_id and zeros. See `find_leaks` for
    how nulls and duplicates are handled.
    """
    ranked_leak = F.struct(
        (-F.col("coverage")).alias("rank"), "item_id", "coverage", "changed_slots"
    )
    by_document = find_leaks(docs, benchmark, rule).groupBy("doc_id")
    leaks = by_document.agg(F.count("*").alias("n"), F.min(ranked_leak).alias("leak"))
    return lookup(docs.select("doc_id").distinct(), leaks, ["doc_id"], "left").select(
        "doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        "leak.item_id",
        F.coalesce("leak.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("leak.changed_slots", F.lit(0)).alias("changed_slots"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks` and return the remaining rows unchanged."""
    return exclude_ids(
        docs, find_leaks(docs, benchmark, rule).select("doc_id").distinct()
    )


def _tokens() -> Column:
    return F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"({TOKEN_PATTERN}) ?"), 1
    )


def _lowercase_tokens(tokens: Column | str) -> Column:
    return F.transform(tokens, lambda token: F.lower(token))


def _encode_template(tokens: Column | str) -> Column:
    """Encode each token as a placeholder or the hash of its lowercase form. Capitalised words count as names.

    Case conversion is slow, so it is skipped for the many words that start with a-z.
    """

    def encode_number_or_unit(word: Column, default: Column) -> Column:
        placeholder = F.when(word.isin(UNITS), _UNIT).otherwise(_NUMBER)
        return F.when(word.isin(NUMBER_WORDS + UNITS), placeholder).otherwise(default)

    def encode_token(token: Column) -> Column:
        lower = F.lower(token)
        name_or_word = F.when(
            (token != lower) & (token != F.upper(token)), _NAME
        ).otherwise(F.xxhash64(lower))
        return (
            F.when(
                (token >= "a") & (token < "{"),
                encode_number_or_unit(token, F.xxhash64(token)),
            )
            .when((token >= "0") & (token < ":"), _NUMBER)
            .otherwise(encode_number_or_unit(lower, name_or_word))
        )

    return F.transform(tokens, encode_token)


def _is_placeholder(code: Column) -> Column:
    return code.between(_NUMBER, _UNIT)


def _window_starts(width: int) -> Column:
    last_start = F.size("template") - width
    return F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))


def _verbatim_key(width: int) -> Column:
    return F.xxhash64(
        *[F.lower(F.get("tokens", F.col("start") + offset)) for offset in range(width)]
    )


def _keyed_windows(
    texts: DataFrame, template_col: str, width: int, max_margin: Column
) -> DataFrame:
    """Return one row per window (`start`) and join `key`.

    `margin` is the number of context tokens the key includes on its longer side. A window with too few
    fixed words gets its verbatim key, plus one key for each way to take the missing words from the
    `max_margin` tokens on either side.
    """
    start, missing, left, before, after = map(
        F.col, ("start", "missing", "left", "before", "after")
    )
    codes = [F.get(template_col, start + offset) for offset in range(width)]
    num_fixed_words = width - sum(_is_placeholder(code).cast("int") for code in codes)
    # The mask is cast to binary below: unlike a string, it can then be sliced without scanning from the start.
    mask = F.array_join(
        F.transform(
            template_col, lambda code: F.when(_is_placeholder(code), "_").otherwise("w")
        ),
        "",
    )
    head = F.substring(
        "marks",
        F.greatest(start - max_margin, F.lit(0)) + 1,
        F.least(start, max_margin),
    ).cast("string")
    tail = F.substring("marks", start + width + 1, max_margin).cast("string")

    def count_context_tokens(context: Column, num_words: Column) -> Column:
        """Count the tokens spanning `num_words` fixed words, from the end if negative; null if there are too few."""
        skipped = F.octet_length(
            F.call_function("substring_index", context, F.lit("w"), num_words)
        )
        return F.when(num_words == 0, 0).when(
            skipped < F.octet_length(context), skipped + 1
        )

    uses_context = left.isNotNull()
    key = (
        F.when(missing <= 0, F.xxhash64(*codes))
        .when(
            uses_context,
            F.xxhash64(
                before,
                F.slice(template_col, start - before + 1, before + width + after),
            ),
        )
        .otherwise(_verbatim_key(width))
    )
    left_counts = F.when(
        missing > 0,
        F.array_append(F.sequence(F.lit(0), missing), F.lit(None).cast("int")),
    )
    return (
        texts.withColumn("marks", mask.cast("binary"))
        .withColumn("start", _window_starts(width))
        .withColumn("missing", _MIN_FIXED_WORDS - num_fixed_words)
        .withColumn("left", F.explode_outer(left_counts))
        .withColumn(
            "before",
            F.when(uses_context, count_context_tokens(head, -left)).otherwise(0),
        )
        .withColumn(
            "after",
            F.when(uses_context, count_context_tokens(tail, missing - left)).otherwise(
                0
            ),
        )
        .filter(before.isNotNull() & after.isNotNull())
        .withColumns({"key": key, "margin": F.greatest(before, after)})
    )


def _item_windows(items: DataFrame, width: int) -> DataFrame:
    """Return the item windows, keyed to match copies in the original case, a uniform case or any other case."""
    start = F.col("start")
    keys = F.array("key", _verbatim_key(width))
    entry = F.struct(
        "item",
        start.alias("item_start"),
        F.sequence(start, start + width - 1).alias("position"),
        F.transform(F.slice("template", start + 1, width), _is_placeholder).alias(
            "is_slot"
        ),
        _lowercase_tokens(F.slice("tokens", start + 1, width)).alias("expected"),
    )
    case_variant = F.explode(F.array_distinct(F.array("template", "caseless")))
    item_variants = items.filter(F.col("width") == width).withColumn(
        "spelling", case_variant
    )
    windows = _keyed_windows(
        item_variants, "spelling", width, F.size("tokens")
    ).withColumn("entry", entry)
    keyed = windows.select(
        F.explode(F.array_distinct(keys)).alias("key"), "entry", "margin"
    )
    return keyed.groupBy("key", "entry").agg(F.max("margin").alias("margin"))


def _build_inverted_index(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """Salt each key's item windows into `parts` posting lists of at most roughly `ENTRIES_PER_ROW` entries."""
    salt = F.pmod(F.xxhash64("entry.item", "entry.item_start"), "parts").alias("part")
    return (
        lookup(entries, keys, ["key"])
        .groupBy("key", salt)
        .agg(F.collect_list("entry").alias("entries"))
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Join each document window (doc_id, start, found) to every item window with the same key.

    A single-hash Bloom filter of bounded size discards nearly all windows map-side, so only candidate
    matches are shuffled, even when the benchmark is too large to broadcast.
    """
    num_tokens = F.size("tokens")
    item = F.struct(
        F.col("item_id").alias("id"),
        num_tokens.alias("tokens"),
        F.xxhash64("tokens").alias("text"),
    )
    items = materialize(
        benchmark.select("item_id", _tokens().alias("tokens"))
        .distinct()
        .filter(num_tokens >= rule.min_item_tokens)
        .select(
            item.alias("item"),
            "tokens",
            _encode_template("tokens").alias("template"),
            _encode_template(_lowercase_tokens("tokens")).alias("caseless"),
            F.least(num_tokens, F.lit(rule.window)).alias("width"),
        )
    )
    widths = items.agg(F.array_sort(F.collect_set("width"))).first()[0] or [rule.window]
    entries = materialize(
        reduce(DataFrame.unionByName, [_item_windows(items, width) for width in widths])
    )
    keys = materialize(
        entries.groupBy("key").agg(
            F.ceil(F.count("*") / ENTRIES_PER_ROW).alias("parts")
        )
    )
    # Context wider than the largest margin in the benchmark can never match.
    max_margin = F.lit(entries.agg(F.max("margin")).first()[0] or 0)

    bucket = F.pmod(F.shiftright("key", 6), F.lit(_FILTER_WORDS))
    bit = F.expr("shiftleft(1L, int(key & 63))")
    bloom_filter = keys.groupBy(bucket.alias("word")).agg(F.bit_or(bit).alias("bits"))
    texts = docs.select("doc_id", _tokens().alias("tokens")).withColumn(
        "template", _encode_template("tokens")
    )
    candidates = [
        _keyed_windows(texts, "template", width, max_margin)
        .join(
            F.broadcast(bloom_filter),
            (bucket == F.col("word")) & (bit.bitwiseAND(F.col("bits")) != 0),
            "left_semi",
        )
        .select(
            "doc_id",
            "key",
            "start",
            F.slice("tokens", F.col("start") + 1, width).alias("found"),
        )
        for width in widths
    ]
    confirmed = lookup(
        materialize(reduce(DataFrame.unionByName, candidates)), keys, ["key"]
    )
    probes = confirmed.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    matches = lookup(probes, _build_inverted_index(entries, keys), ["key", "part"])
    return matches.select(
        "doc_id",
        "start",
        _lowercase_tokens("found").alias("found"),
        F.inline("entries"),
    )
