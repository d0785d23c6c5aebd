"""Extract the main text of web pages using per-host wrapper induction."""

import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.articles import extract_article_blocks, iter_article_blocks
from patronage.llm.blocks import text_bytes
from patronage.llm.markup import tokenize
from patronage.support.joins import lookup

# Cohorts whose tokens exceed this size stay compressed and are parsed page by page. Affects memory, not results.
MAX_COHORT_BYTES = 8 * 1024 * 1024
_BATCH_CHARACTERS = 8 * 1024 * 1024
_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"


def extract_articles(pages: DataFrame, pages_per_wrapper: int = 100) -> DataFrame:
    """Return (page_id, url, text, n_chars) for each row of `pages` (page_id, url, html).

    `text` is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts
    and reader comments. Whitespace is collapsed within each block, and blocks are separated by a blank line.

    Pages are tokenized map-side, and only their compressed tokens are shuffled. Each host's pages are
    hashed into cohorts of about `pages_per_wrapper` to avoid skew from very large hosts. A cohort's wrapper
    is inferred from all of its pages, so every page matches it.

    Null or empty html and pages without an article produce empty text. Pages without a url are treated as
    one host. Long pages are not truncated, duplicate rows are kept, and other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), _HOST, 1))
    with_host = pages.select(
        "page_id", "url", host.alias("host"), text_bytes("html").alias("html")
    )
    cohort_counts = with_host.groupBy("host").agg(
        F.ceil(F.count("*") / pages_per_wrapper).alias("cohorts")
    )
    tokenized = with_host.withColumn(
        "html", F.arrow_udf(_tokenize_and_compress, "binary")("html")
    )
    with_counts = lookup(
        tokenized, cohort_counts.filter(F.col("cohorts") > 1), ["host"], "left"
    )
    # Hash the tokens too when the id is null; otherwise those pages could all land in one cohort.
    page_hash = F.xxhash64(
        "page_id", "url", F.when(F.col("page_id").isNull(), F.col("html"))
    )
    cohort_key = F.xxhash64("host", F.pmod(page_hash, F.coalesce("cohorts", F.lit(1))))
    articles = (
        with_counts.select(
            "page_id", "url", F.col("html").alias("tokens"), cohort_key.alias("cohort")
        )
        .repartition("cohort")
        .sortWithinPartitions("cohort", "page_id", "url", "tokens")
        .mapInArrow(
            _extract_partition,
            with_host.select("page_id", "url", F.lit("").alias("text")).schema,
        )
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def _tokenize_and_compress(pages: pa.Array) -> pa.Array:
    token_streams = (
        tokenize(page.as_py().decode("utf-8-sig", "replace")) for page in pages
    )
    return pa.array(
        [
            zlib.compress(json.dumps(s, ensure_ascii=False).encode(), 1)
            for s in token_streams
        ],
        pa.binary(),
    )


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["cohort"].to_pylist(), *batch.columns[:3])
    )
    for _, cohort_rows in groupby(rows, lambda row: row[0]):
        _, ids, urls, compressed_pages = zip(*cohort_rows)
        articles, batch_chars = [], 0
        for page_id, url, blocks in zip(
            ids, urls, _extract_group_blocks(compressed_pages)
        ):
            if batch_chars > _BATCH_CHARACTERS:
                yield _build_article_batch(articles)
                articles, batch_chars = [], 0
            articles.append((page_id, url, text := "\n\n".join(blocks)))
            batch_chars += len(text) + 100
        yield _build_article_batch(articles)


def _extract_group_blocks(
    compressed_pages: tuple[pa.BinaryScalar, ...],
) -> Iterable[list[str]]:
    """Extract each page's article blocks using one wrapper for the whole cohort."""

    def decompress_pages() -> Iterator[bytes]:
        return (zlib.decompress(page.as_buffer()) for page in compressed_pages)

    buffered, total_bytes = [], 0
    for tokens in decompress_pages():
        total_bytes += len(tokens) + 100
        if total_bytes > MAX_COHORT_BYTES:
            return iter_article_blocks(lambda: map(json.loads, decompress_pages()))
        buffered.append(tokens)
    return extract_article_blocks([json.loads(tokens) for tokens in buffered])


def _build_article_batch(articles: list[tuple]) -> pa.RecordBatch:
    ids, urls, texts = zip(*articles)
    return pa.record_batch(
        {
            "page_id": pa.array(ids, ids[0].type),
            "url": pa.array(urls, urls[0].type),
            "text": texts,
        }
    )
