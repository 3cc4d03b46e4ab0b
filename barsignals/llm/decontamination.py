"""Benchmark items inside documents, by size-partitioned MinHash containment.

Items are short and documents long, so a similarity of whole texts says little.
Instead each item keeps only its smallest shingle hashes, and a document that
holds one of them is a candidate.  Items are partitioned by size, and the size
class sets how many hashes are kept: one more than a matching document may
lack, so that no match is lost.  Candidates are then checked by the exact share
of an item's shingles that the document contains.  An item shorter than a
shingle, such as a sentence in a script without blanks, is one run of its own
length, and documents are searched for runs of the lengths that occur.

Everything runs on DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barsignals.llm.common import broadcast_if_small, materialise, read_table, text_or_empty

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def _hashed_runs(text: Column, lengths: Callable[[Column], list[Column]]) -> Column:
    """Hashes of all runs of words of the given lengths; case and punctuation do not count."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))

    def runs(words: Column, length: Column) -> Column:
        return F.when((length > 0) & (F.size(words) >= length), F.transform(
            F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.xxhash64(F.slice(words, i, length)))).otherwise(
            F.array().cast("array<bigint>"))

    # An array column of one element lets the words be computed once and used several times.
    return F.transform(F.array(found), lambda words: F.concat(*[runs(words, n) for n in lengths(words)]))[0]


def item_shingles(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Runs of ``words`` words, or the whole text as one run if it has fewer."""
    return _hashed_runs(text, lambda found: [F.least(F.lit(words), F.size(found))])


def document_shingles(text: Column, lengths: Sequence[int] = (SHINGLE_WORDS,)) -> Column:
    """Runs of each of the given lengths."""
    return _hashed_runs(text, lambda found: [F.lit(n) for n in lengths])


def run_lengths(items: DataFrame) -> list[int]:
    """The lengths of run that the items need: SHINGLE_WORDS, and those of shorter items."""
    n_words = F.regexp_count(text_or_empty(), F.lit(r"[\p{L}\p{N}]+"))
    short = items.select(n_words.alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct()
    return [SHINGLE_WORDS, *sorted(r.n for r in short.collect())]  # at most four


def item_sketches(items: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """All shingles ``(item_id, shingle, n_item)`` and the smallest ones per item."""
    shingles = (items.select("item_id", F.explode(item_shingles(text_or_empty())).alias("shingle")).distinct()
                .withColumn("n_item", F.count("*").over(W.partitionBy("item_id"))))
    # Size classes end at powers of two; hashes are mixed again so that the smallest are a fair draw.
    class_end = F.pow(F.lit(2), F.ceil(F.log2("n_item")))
    kept = class_end - F.ceil(class_end * threshold) + 1
    place = F.row_number().over(W.partitionBy("item_id").orderBy(F.xxhash64(F.col("shingle"), F.lit(1)), "shingle"))
    sketches = shingles.withColumn("place", place).where(F.col("place") <= kept).select("item_id", "shingle")
    return shingles, sketches


def find_items(documents: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, item_id, n_shared, n_item, containment)`` for contained items.

    An item counts as contained if at least ``threshold`` of its distinct
    shingles occur in the document; one below five words, if the document contains
    it as a whole.  Null texts and texts without words match nothing.  Rows that repeat a doc_id or item_id count
    as one text together; rows without an id take no part.
    """
    items = items.where(F.col("item_id").isNotNull())
    shingles, sketches = item_sketches(items, threshold)
    document_runs = document_shingles(F.col("text"), run_lengths(items))
    shingles, sketches = materialise(shingles), materialise(sketches)
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", text_or_empty().alias("text"))
    candidates = materialise(
        texts.select("doc_id", F.explode(document_runs).alias("shingle"))
        .join(broadcast_if_small(sketches), "shingle").select("doc_id", "item_id").distinct())
    chosen = texts.join(broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    shared = (chosen.select("doc_id", F.explode(F.array_distinct(document_runs)).alias("shingle"))
              .join(broadcast_if_small(shingles), "shingle")
              .groupBy("doc_id", "item_id", "n_item").agg(F.countDistinct("shingle").alias("n_shared")))
    return (shared.withColumn("containment", F.col("n_shared") / F.col("n_item"))
            .where(F.col("n_shared") >= F.ceil(F.col("n_item") * threshold))
            .select("doc_id", "item_id", "n_shared", "n_item", "containment"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, over all documents."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
