"""Word bigram language model with deleted interpolation.

The probability of a word mixes its share after the word before, its share of
all words and an equal share for any word.  How much each counts depends on how
often the context was seen: contexts fall into buckets by the logarithm of their
count, and expectation-maximisation sets each bucket's weights on held-out
counts, taken by leaving every training event out of its own estimate.

Texts are packed into blocks of words.  A block asks for the counts of its
distinct words and pairs once, key ranges of the corpus add up what all blocks
send, and the totals return in the order asked.  So only distinct keys travel,
a frequent word sends one entry per block, and no task holds the whole model.
A larger corpus has more blocks and more ranges, so what a block sends to one
range gets short; a block therefore writes all its messages as one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.arrays import pack, unpack
from barsignals.llm.common import materialise, read_table, text_or_empty
from barsignals.llm.words import BASE, mix, word_hashes

BLOCK_TOKENS = 500_000
KEYS_PER_RANGE = 1_500_000
END = np.uint64(0x5EED)
BUCKETS = 24
STEP = 4  # cells of the held-out histogram per factor of two
CELLS = 40 * STEP

BLOCK = "block long, n_tokens long, n_words long, docs binary, sizes binary, held_out binary, words binary, vocabulary binary"


def token_blocks(documents: DataFrame, held_out: Column) -> DataFrame:
    """Texts as blocks of word numbers, each text closed by one end token."""
    rows = documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"),
                            F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            # About seven bytes a word.
            length = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64))
            cuts = np.flatnonzero(np.diff(length // (7 * BLOCK_TOKENS))) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if b == a:
                    continue
                part = batch.slice(a, b - a)
                words = word_hashes(part.column(1))
                sizes = np.diff(words.bounds) + 1
                tokens = np.insert(words.hashes, words.bounds[1:], END)
                vocabulary, numbers = np.unique(tokens, return_inverse=True)
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "block": [number], "n_tokens": [len(tokens)], "n_words": [len(vocabulary)],
                    "docs": [pack(part.column(0).fill_null(-1).to_numpy())], "sizes": [pack(sizes.astype(np.int64))],
                    "held_out": [pack(part.column(2).to_numpy(zero_copy_only=False))],
                    "words": [pack(numbers.astype(np.uint32))],
                    "vocabulary": [pack(np.diff(vocabulary, prepend=np.uint64(0)))]}),
                    preserve_index=False)
                number += 1

    return rows.mapInArrow(build, BLOCK)


class Block:
    """One block's tokens with its distinct words and pairs."""

    def __init__(self, row):
        self.docs, self.sizes = unpack(row.docs, np.int64), unpack(row.sizes, np.int64)
        self.held_out = unpack(row.held_out, bool)
        self.vocabulary = np.cumsum(unpack(row.vocabulary, np.uint64), dtype=np.uint64)
        self.words = unpack(row.words, np.uint32).astype(np.int64)
        self.learns = np.repeat(~self.held_out, self.sizes)
        # The word before the first one is the end token, as if texts followed each other.
        end = int(np.searchsorted(self.vocabulary, END))
        self.contexts = np.append(end, self.words[:-1])
        self.contexts[np.cumsum(self.sizes)[:-1]] = end
        pairs = mix(self.vocabulary[self.contexts] * BASE + self.vocabulary[self.words])
        self.pair_keys, self.pairs = np.unique(pairs, return_inverse=True)

    def counts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct words (order 1) or pairs (2) in ascending order, with their training counts."""
        keys, at = (self.vocabulary, self.words) if order == 1 else (self.pair_keys, self.pairs)
        return keys, np.bincount(at[self.learns], minlength=len(keys))


def range_bits(keys: int) -> int:
    """How many leading bits deal this many keys to ranges that a task can hold."""
    return max(3, int(np.ceil(np.log2(max(2 * keys / KEYS_PER_RANGE, 1)))))


def messages(block: int, order: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> pd.DataFrame:
    """One row for each range in which a block has keys; keys ascend and travel as differences."""
    cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    parts = np.flatnonzero(np.diff(cuts))
    steps, counts = np.diff(keys, prepend=np.uint64(0)), counts.astype(np.uint32)
    steps[cuts[parts]] = keys[cuts[parts]]
    ends = list(zip(cuts[parts], cuts[parts + 1]))
    return pd.DataFrame({"block": block, "order": order, "part": parts, "keys": [pack(steps[a:b]) for a, b in ends],
                         "counts": [pack(counts[a:b]) for a, b in ends]})


def corpus_counts(blocks: DataFrame, words: int, tokens: int) -> DataFrame:
    """``(block, order, part, totals, n_distinct)``: the counts that each block asked for.

    ``words`` and ``tokens`` are the most single words and pairs that all blocks
    ask for; they set the number of ranges.
    """
    bits = {1: range_bits(words), 2: range_bits(tokens)}

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                block = Block(row)
                for order in (1, 2):
                    yield messages(row.block, order, *block.counts(order), bits[order])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in frame["keys"]]
        counts = np.concatenate([unpack(c, np.uint32) for c in frame["counts"]])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
        answers = np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])
        known = np.zeros(len(frame), np.int64)
        known[0] = (totals > 0).sum()
        return pd.DataFrame({"block": frame["block"], "order": frame["order"], "part": frame["part"],
                             "totals": [pack(a) for a in answers], "n_distinct": known})

    return (blocks.mapInPandas(ask, "block long, order int, part int, keys binary, counts binary")
            .groupBy("order", "part")
            .applyInPandas(add, "block long, order int, part int, totals binary, n_distinct long"))


class Events:
    """What the model needs of every token of a block."""

    def __init__(self, row):
        self.block = Block(row)
        words, pairs = np.split(np.concatenate([unpack(a, np.int64) for a in row.answers]), [len(self.block.vocabulary)])
        self.pair, self.word = pairs[self.block.pairs], words[self.block.words]
        self.context = words[self.block.contexts]

    def bucket(self, context: np.ndarray) -> np.ndarray:
        return np.minimum(np.frexp(context.astype(float))[1], BUCKETS - 1)


def _share(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    return np.where(part > 0, part / np.maximum(whole, 1), 0.0)


def _cell(share: np.ndarray) -> np.ndarray:
    """Histogram cell of a probability; 0 for none."""
    return np.where(share > 0, np.clip(CELLS - 1 + np.round(STEP * np.log2(np.maximum(share, 1e-300))), 1, CELLS - 1), 0)


def fit_weights(joined: DataFrame, train_tokens: int, distinct: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, any) per context bucket.

    All training events add to a histogram of fixed size, over which the driver
    runs expectation-maximisation.  Buckets without events trust single words.
    """
    def held_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                e = Events(row)
                own = e.block.learns
                context, pair, word = e.context[own] - 1, e.pair[own] - 1, e.word[own] - 1
                cells = (e.bucket(context) * CELLS + _cell(_share(pair, context))) * CELLS \
                    + _cell(_share(word, train_tokens - 1))
                found, n = np.unique(cells.astype(np.int64), return_counts=True)
                yield pd.DataFrame({"cell": found, "n": n})

    cells = joined.mapInPandas(held_out, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cell, n = cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(float)
    bucket = cell // CELLS ** 2

    def value(c: np.ndarray) -> np.ndarray:
        return np.where(c > 0, 2.0 ** ((c - CELLS + 1) / STEP), 0.0)

    shares = np.column_stack([value(cell // CELLS % CELLS), value(cell % CELLS), np.full(len(cell), 1 / (distinct + 1))])
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        credit = weights[bucket] * shares
        credit *= (n / credit.sum(1))[:, None]
        total = np.column_stack([np.bincount(bucket, credit[:, i], BUCKETS) for i in range(3)])
        # A little of every share remains, so that no text is impossible.
        total = total + [0.01, 0.1, 0.1]
        weights = total / total.sum(1, keepdims=True)
    return weights


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of those not held out.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score)`` per row; base_score is that of single words with one added to each
    count.  Null and empty texts are one end token; repeated rows count each.
    """
    blocks = materialise(token_blocks(documents, held_out))
    words, tokens = blocks.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_words", "n_tokens")]).first()
    answers = materialise(corpus_counts(blocks, words, tokens))
    distinct = answers.where("order = 1").agg(F.coalesce(F.sum("n_distinct"), F.lit(0))).first()[0]
    in_order = F.sort_array(F.collect_list(F.struct("order", "part", "totals")))
    by_block = answers.groupBy("block").agg(in_order.alias("answers")).select("block", F.col("answers.totals").alias("answers"))
    joined = materialise(blocks.join(by_block, "block"))

    def training(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                yield pd.DataFrame({"n": [unpack(row.sizes, np.int64)[~unpack(row.held_out, bool)].sum()]})

    train = (blocks.select("sizes", "held_out").mapInPandas(training, "n long")
             .agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    weights = fit_weights(joined, train, distinct)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                e = Events(row)
                mixed = weights[e.bucket(e.context)]
                likely = (mixed[:, 0] * _share(e.pair, e.context) + mixed[:, 1] * _share(e.word, train)
                          + mixed[:, 2] / (distinct + 1))
                starts = np.append(0, np.cumsum(e.block.sizes)[:-1])
                yield pd.DataFrame({
                    "doc_id": e.block.docs, "held_out": e.block.held_out, "n_tokens": e.block.sizes,
                    "n_known": np.add.reduceat((e.word > 0).astype(np.int64), starts), "train_tokens": train,
                    "base_score": np.add.reduceat(np.log10((e.word + 1) / (train + distinct + 1)), starts),
                    "score": np.add.reduceat(np.log10(likely), starts)})

    return joined.mapInPandas(score, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                     "train_tokens long, base_score double, score double")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability, learnt from six sevenths of the ids."""
    return score_texts(read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
