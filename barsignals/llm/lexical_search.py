"""Ranked keyword search that skips blocks of similar documents by exact bounds.

The documents are indexed in shards, each from consecutive rows of one
partition, so a word that most documents hold is spread over all tasks.  In a
shard, every word's posting list is clustered by document similarity and cut
into blocks.  A block's summary has, for each word, the greatest part it adds to
the score of any of the block's documents.  A query adds up the summary over its
words: if that cannot reach its fiftieth-best score so far, no document of the
block can, and the block is skipped.

Scores: a word in ``df`` of ``N`` documents weighs ``w = floor(1000 ln((2N+2)/(2df+1)))``.
A document with ``n`` words, ``tf`` of them this one, gets ``w`` times
``10^9 tf div (1000 tf + 20 m)``, where ``m = 50 + 50 n N div L`` and ``L`` counts
all words of all documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.llm.arrays import pack, unpack
from barsignals.llm.common import materialise, read_table, text_or_empty

BEST = 50
ROWS_PER_SHARD = 2_000
SHARDS_PER_TASK = 8
ROWS_PER_BLOCK = 32
ITEMS_AT_ONCE = 1_000
SKETCH_WIDTH = 16
# ASCII letters and digits, and every byte of other characters.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str) -> list[bytes]:
    """The words of a text, A-Z in lower case."""
    return WORD.findall(text.encode("utf-8", "replace").lower())


def _index_shards(vocabulary: dict[bytes, int]):
    """Count the vocabulary's words in each document; one packed row per shard."""
    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), ROWS_PER_SHARD):
                part = frame.iloc[at:at + ROWS_PER_SHARD]
                sizes, hits, bounds = [], [], [0]
                for text in part["text"]:
                    words = words_of(text)
                    sizes.append(len(words))
                    hits += [vocabulary[w] for w in words if w in vocabulary]
                    bounds.append(len(hits))
                doc = np.repeat(np.arange(len(part)), np.diff(bounds))
                found, tf = np.unique(doc * len(vocabulary) + np.array(hits, np.int64), return_counts=True)
                doc, word = np.divmod(found, max(len(vocabulary), 1))
                arrays = {"doc_ids": part["doc_id"].to_numpy(np.int64), "sizes": np.array(sizes, np.int64),
                          "docs": doc.astype(np.int32), "words": word.astype(np.int32), "tfs": tf.astype(np.int32)}
                yield pd.DataFrame({name: [pack(values)] for name, values in arrays.items()})

    return index


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per vocabulary word; at -1 documents with words, at -2 all words."""
    totals = np.zeros(2, np.int64)
    for frame in frames:
        for sizes, words in zip(frame["sizes"], frame["words"]):
            n, df = unpack(sizes, np.int64), np.bincount(unpack(words, np.int32))
            totals = np.pad(totals, (0, max(0, len(df) + 2 - len(totals))))
            totals[:2] += (n > 0).sum(), n.sum()
            totals[2:len(df) + 2] += df
    yield pd.DataFrame({"word": np.append([-1, -2], np.arange(len(totals) - 2)), "n": totals})


class Shard:
    """Documents as rows of score parts per word, with blocked posting lists built when first needed."""

    def __init__(self, sizes: np.ndarray, docs: np.ndarray, words: np.ndarray, tfs: np.ndarray,
                 vocabulary: int, n_docs: int, n_words: int):
        m = 50 + 50 * sizes * n_docs // max(n_words, 1)
        tf = tfs.astype(np.int64)
        parts = 10 ** 9 * tf // (1000 * tf + 20 * m[docs])
        self.parts = np.zeros((len(sizes), vocabulary), np.int32)   # parts are at most a million
        self.parts[docs, words] = parts
        self.greatest = self.parts.max(axis=0, initial=0).astype(np.int64)
        by_word = np.argsort(words, kind="stable")
        self.lists = np.split(docs[by_word], np.searchsorted(words[by_word], np.arange(1, vocabulary)))
        # Documents with similar words have similar sketches: their parts, added up under random signs.
        signs = np.random.default_rng(7).choice([-1.0, 1.0], (vocabulary, SKETCH_WIDTH))
        sketch = np.stack([np.bincount(docs, parts * signs[words, i], len(sizes)) for i in range(SKETCH_WIDTH)], axis=1)
        self.sketches = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
        self.blocked: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, word: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A posting list in block order, the block of each entry, and the blocks' summaries."""
        if word not in self.blocked:
            docs = self.lists[word]
            nearest = np.argmax(self.sketches[docs] @ self.sketches[docs[::ROWS_PER_BLOCK]].T, axis=1)
            docs = docs[np.argsort(nearest, kind="stable")]
            starts = np.arange(0, len(docs), ROWS_PER_BLOCK)
            self.blocked[word] = (docs, np.arange(len(docs)) // ROWS_PER_BLOCK,
                                  np.maximum.reduceat(self.parts[docs], starts, axis=0))
        return self.blocked[word]

    def search(self, words: np.ndarray, weights: np.ndarray, doc_ids: np.ndarray,
               best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores, doc_ids; highest first) with this shard's documents taken in."""
        bounds = weights * self.greatest[words]
        order = np.argsort(-bounds, kind="stable")
        # What a document without any of the words before can still reach.
        reach = np.cumsum(bounds[order][::-1])[::-1]
        done = np.zeros(len(doc_ids), bool)
        for word, most in zip(words[order], reach):
            floor = max(1, best[0][-1] if len(best[0]) == BEST else 1)
            if most < floor:
                break
            docs, block, summaries = self.blocks(word)
            docs = docs[(summaries[:, words] @ weights >= floor)[block]]
            docs = docs[~done[docs]]
            done[docs] = True
            scores = self.parts[docs[:, None], words] @ weights
            high = scores >= floor
            if high.any():
                scores, ids = np.append(best[0], scores[high]), np.append(best[1], doc_ids[docs[high]])
                top = np.lexsort((ids, -scores))[:BEST]
                best = scores[top], ids[top]
        return best


def _search_shards(queries: list[tuple[int, np.ndarray, np.ndarray]], vocabulary: int, n_docs: int, n_words: int):
    """Each task's best documents per query; the bar that a task's shards must pass only rises."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = np.empty(0, np.int64)
        best = {item: (nothing, nothing) for item, _, _ in queries}
        for frame in frames:
            for row in frame.itertuples():
                shard = Shard(unpack(row.sizes, np.int64), unpack(row.docs, np.int32), unpack(row.words, np.int32),
                              unpack(row.tfs, np.int32), vocabulary, n_docs, n_words)
                doc_ids = unpack(row.doc_ids, np.int64)
                for item, words, weights in queries:
                    best[item] = shard.search(words, weights, doc_ids, best[item])
        for item, (scores, ids) in best.items():
            yield pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores})

    return search


def _search(documents: DataFrame, items: dict[int, set[bytes]]) -> DataFrame:
    """The best documents of each task for a bounded number of items."""
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*items.values())))}
    binary = ", ".join(f"{name} binary" for name in ("doc_ids", "sizes", "docs", "words", "tfs"))
    shards = materialise(documents.mapInPandas(_index_shards(vocabulary), binary))
    counted = shards.select("sizes", "words").mapInPandas(_count_words, "word int, n long").groupBy("word").agg(F.sum("n").alias("n"))
    df = {r["word"]: r["n"] for r in counted.collect()}   # one row per word of the items
    n_docs, n_words = df.get(-1, 0), df.get(-2, 0)
    queries = []
    for item, words in items.items():
        ids = np.array(sorted(vocabulary[w] for w in words if df.get(vocabulary[w])), np.int64)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[i] + 1))) for i in ids.tolist()], np.int64)
        if len(ids):
            queries.append((item, ids, weights))
    # Packed shards are small but costly to search, so their number sets that of the tasks.
    spread = shards.repartition(max(1, shards.count() // SHARDS_PER_TASK))
    return spread.mapInPandas(_search_shards(queries, len(vocabulary), n_docs, n_words), "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: each item's 50 best documents with a score above 0, ties by doc_id.

    Items are searched a thousand at a time, so the words a task must know are
    bounded.  Rows with the same item_id are one item with the words of all.
    Null and empty texts have no words and neither find nor are found.  Each
    row of ``documents`` ranks for itself, also if its id repeats; rows without
    an id are left out.
    """
    docs = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text"))
    parts = -(-items.count() // ITEMS_AT_ONCE)
    found = docs.select(F.lit(0).cast("long").alias("item_id"), "doc_id", F.lit(0).cast("long").alias("score")).limit(0)
    for part in range(parts):
        words: dict[int, set[bytes]] = {}
        for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            words.setdefault(r["item_id"], set()).update(words_of(r["text"]))
        found = found.unionByName(_search(docs, words))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
