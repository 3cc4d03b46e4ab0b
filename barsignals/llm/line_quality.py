"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's evidence is a handful of surface shares
(capitals, digits, symbols, repeated words and the like) of the line and its two
neighbours, and the chain prefers neighbours to agree.  Forward-backward
marginals, weighted by line length, add up to a share of good text, which a
logistic curve turns into the probability of a good document.

Training labels exist per document only.  The lines of a good document count as
good; those of a bad one start as bad, and after a first fit keep that label
only where the model agrees, as bad documents also hold ordinary lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.common import read_table, text_or_empty

ROWS_AT_ONCE = 1000
STEPS = 200
# Bytes whose share of a line is evidence.
SIGNS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"#$%&*@^~_=<>{}[]\\/+`", b"!?", b".,;:")


def _share_tables() -> np.ndarray:
    tables = np.zeros((len(SIGNS) + 1, 256), np.uint8)
    for table, signs in zip(tables, SIGNS):
        table[list(signs)] = 1
    tables[-1, 128:] = 1
    return tables


SHARES = _share_tables()
WORD_VALUES = np.random.default_rng(7).integers(1, 1 << 32, 256, dtype=np.uint32)


@dataclass
class Lines:
    """Evidence of all lines of some documents; empty documents have no line."""
    evidence: np.ndarray  # lines x features
    weight: np.ndarray    # bytes of each line
    document: np.ndarray  # position of its document
    first: np.ndarray     # whether it opens its document


def line_evidence(texts: pa.Array) -> Lines:
    """Split texts into lines and measure each line and its neighbours."""
    raw = texts.cast(pa.large_binary())
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    full = np.flatnonzero(np.diff(ends))
    if not len(full):
        return Lines(np.zeros((0, 1 + 3 * (len(SHARES) + 3))), np.zeros(0), np.zeros(0, int), np.zeros(0, bool))
    starts = np.union1d(ends[full], np.flatnonzero(data[:-1] == 10) + 1)
    document = np.searchsorted(ends, starts, side="right") - 1
    weight = np.diff(np.append(starts, len(data))).astype(float)
    # One capital or full stop says little about a short line, so shares count some more bytes.
    columns = [10 * np.add.reduceat(table[data], starts, dtype=np.int64) / (weight + 20) for table in SHARES]

    # Words and whether each repeats the one before it on the same line.
    inside = data > 32
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[starts] = inside[starts]
    words = np.flatnonzero(opens)
    line_of_word = np.searchsorted(starts, words, side="right") - 1
    n_words = np.bincount(line_of_word, minlength=len(starts))
    repeats = np.zeros(len(starts))
    if len(words):
        value = np.add.reduceat(np.where(inside, WORD_VALUES[data], 0), words, dtype=np.uint64)
        same = (value[1:] == value[:-1]) & (line_of_word[1:] == line_of_word[:-1])
        repeats = np.bincount(line_of_word[1:][same], minlength=len(starts))
    columns += [5 * repeats / (n_words + 4), np.log1p(weight) / 8,
                np.minimum(weight / np.maximum(n_words, 1) / 10, 3)]

    own = np.column_stack(columns)
    first = np.append(True, document[1:] != document[:-1])
    before = np.vstack([np.zeros_like(own[:1]), own[:-1]]) * ~first[:, None]
    after = np.vstack([own[1:], np.zeros_like(own[:1])]) * ~np.append(first[1:], True)[:, None]
    return Lines(np.hstack([np.ones((len(own), 1)), own, before, after]), weight, document, first)


@dataclass
class LineModel:
    """Evidence weights, the reward for agreeing neighbours and the final curve."""
    weights: np.ndarray
    agree: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and of agreeing with the line before it."""
        logit = np.clip(lines.evidence @ self.weights, -30, 30)
        starts = np.flatnonzero(lines.first)
        sizes = np.diff(np.append(starts, len(logit)))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        emit = np.column_stack([1 / (1 + np.exp(logit)), 1 / (1 + np.exp(-logit))])
        reward = np.exp(self.agree)
        move = np.array([[reward, 1.0], [1.0, reward]])
        forward, backward = emit.copy(), np.ones_like(emit)
        longest = int(sizes[0]) if len(sizes) else 0
        alive = np.searchsorted(-sizes, -np.arange(1, longest + 1), side="right")
        # All documents advance together, one line at a time.
        for step in range(longest):
            at = starts[:alive[step]] + step
            if step:
                forward[at] *= forward[at - 1] @ move
            forward[at] /= forward[at].sum(1, keepdims=True)
        for step in range(longest - 2, -1, -1):
            at = starts[:alive[step + 1]] + step
            backward[at] = (backward[at + 1] * emit[at + 1]) @ move
            backward[at] /= backward[at].sum(1, keepdims=True)
        good = forward * backward
        good = good[:, 1] / good.sum(1)
        pair = forward[:-1, :, None] * move * (emit * backward)[1:, None, :]
        agrees = np.append(0.0, (pair[:, 0, 0] + pair[:, 1, 1]) / pair.sum((1, 2)))
        return good, np.where(lines.first, 0.0, agrees)

    def share_good(self, lines: Lines, n: int) -> np.ndarray:
        """The length-weighted share of good text of n documents; empty ones have a half."""
        good, _ = self.marginals(lines)
        total = np.bincount(lines.document, lines.weight, n)
        return np.where(total > 0, np.bincount(lines.document, lines.weight * good, n) / np.maximum(total, 1), 0.5)

    def score(self, lines: Lines, n: int) -> np.ndarray:
        share = self.share_good(lines, n)
        return 1 / (1 + np.exp(-np.clip(self.slope * share + self.offset, -30, 30)))


def _ascend(value: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    """Gradient ascent with per-coordinate step sizes."""
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        g = gradient(value)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        value = value + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return value


def fit_line_model(texts: pa.Array, quality: np.ndarray) -> LineModel:
    """Fit the field by maximum likelihood, then the curve on the documents' shares.

    With one class only, or no text at all, every document gets that class's
    share (a half without any document).
    """
    lines = line_evidence(texts)
    prior = (quality.sum() + 0.5) / (len(quality) + 1)
    if not len(lines.weight) or len(set(quality)) < 2:
        return LineModel(np.zeros(lines.evidence.shape[1]), 0.0, 0.0, float(np.log(prior / (1 - prior))))
    labels = quality[lines.document].astype(float)
    inner = ~lines.first
    packed = np.zeros(lines.evidence.shape[1] + 1)
    for _ in range(2):
        together = inner & (labels == np.append(labels[:1], labels[:-1]))

        def gradient(value: np.ndarray) -> np.ndarray:
            good, agrees = LineModel(value[:-1], value[-1]).marginals(lines)
            slopes = np.append((labels - good) @ lines.evidence, (together - agrees).sum()) / len(labels)
            return slopes - 1e-4 * value

        packed = _ascend(packed, gradient, STEPS, 0.1)
        model = LineModel(packed[:-1], float(packed[-1]))
        # Ordinary lines inside bad documents change sides.
        good, _ = model.marginals(lines)
        labels = np.where(quality[lines.document] == 1, 1.0, (good > 0.5).astype(float))
    share = model.share_good(lines, len(quality))
    curve = np.column_stack([share, np.ones_like(share)])
    balance = np.where(quality == 1, 0.5 / quality.mean(), 0.5 / (1 - quality.mean()))
    slope, offset = _ascend(np.zeros(2), lambda v: (balance * (quality - 1 / (1 + np.exp(-curve @ v)))) @ curve
                            / len(share) - 1e-5 * v, 3000, 0.1)
    return LineModel(model.weights, model.agree, float(slope), float(offset))


def train_line_model(documents: DataFrame, labels: DataFrame, may_learn: Column,
                     sample: int = 4000, longest: int = 50_000) -> LineModel:
    """Fit on at most ``sample`` labelled documents of up to ``longest`` characters.

    The sample is drawn by a hash of the id, among labels for which
    ``may_learn`` (an expression over doc_id) holds; it bounds what reaches the
    driver whatever the size of the tables.
    """
    chosen = (labels.where(may_learn & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = (documents.select("doc_id", text_or_empty().alias("line_text")).where(F.length("line_text") <= longest)
             .join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "line_text").limit(sample)
             .select("line_text", "label").toArrow())
    return fit_line_model(texts["line_text"].combine_chunks(), texts["label"].to_numpy().astype(float))


def score_documents(documents: DataFrame, model: LineModel) -> DataFrame:
    """``documents`` with ``quality_score``, the probability of good text.

    Only the text is read.  Null texts count as empty; empty ones are scored as
    half good.  Every row is kept, repeated rows included; a column that already
    has the name quality_score is replaced.
    """
    rows = documents.drop("quality_score").withColumn("quality_score", F.lit(None).cast("double"))
    at = rows.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                scores = model.score(line_evidence(part.column(at).fill_null("")), part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(scores, pa.float64())],
                                                 names=part.schema.names)

    return rows.mapInArrow(score, rows.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and class, learnt from two thirds of the labelled ids."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_line_model(documents, read_table(spark, data_dir, "labels"), ~held_out)
    return score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
