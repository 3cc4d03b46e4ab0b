"""Removal of repeated passages with sorted suffix buckets.

A byte goes if a string of ``length`` bytes around it also starts earlier in the
corpus.  Three steps find those strings without sorting every suffix:

1. Each string is assigned to the smallest hash among its short substrings.
   Neighbouring strings share that anchor, so a text becomes a few runs.  A run
   whose bytes occurred before is repeated as a whole, and a run whose anchor
   occurs nowhere else holds no repeated string.
2. What is left goes to suffix buckets, by the bytes that all strings of a piece
   have in common.
3. A bucket's suffixes are sorted by their first bytes.  Long ties are resolved
   by the ranks of a difference-cover sample: for any two suffixes some shift
   below the period brings both onto sampled positions, whose ranks were
   computed once, so memory does not grow with the length that is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.arrays import pack, unpack, whole_keys
from barsignals.llm.common import materialise, read_table, text_or_empty
from barsignals.llm.words import BASE, INVERSE, mix, powers, text_bytes

BLOCK_BYTES = 4_000_000
RUNS_PER_RANGE = 500_000
PIECE = 16  # strings that travel as one piece
# Every difference modulo 7 is that of two members.
PERIOD, COVER = 7, (0, 1, 3)
SHIFT = {(a, b): next(k for k in range(1, PERIOD + 1) if (a + k) % PERIOD in COVER and (b + k) % PERIOD in COVER)
         for a in range(PERIOD) for b in range(PERIOD)}
VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)

BLOCK = "block long, n_bytes long, docs binary, ends binary, data binary"


def text_blocks(documents: DataFrame) -> DataFrame:
    """Texts as blocks of a few megabytes; a longer text is a block of its own."""
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                            text_or_empty().alias("text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            length = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64))
            cuts = np.flatnonzero(np.diff(length // BLOCK_BYTES)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if b == a:
                    continue
                data, ends = text_bytes(batch.column(1).slice(a, b - a))
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "block": [number], "n_bytes": [len(data)], "docs": [pack(batch.column(0).slice(a, b - a).to_numpy())],
                    "ends": [pack(ends)], "data": [pack(data)]}), preserve_index=False)
                number += 1

    return rows.mapInArrow(build, BLOCK)


class Runs:
    """A block's strings of ``length`` bytes, in runs that share an anchor.

    ``first`` and ``last`` are the starts of a run's outer strings.  Runs are in
    the order of ``anchor_hash``.
    """

    def __init__(self, row, length: int):
        self.docs, self.ends, self.data = unpack(row.docs, np.int64), unpack(row.ends, np.int64), unpack(row.data, np.uint8)
        n, short = len(self.data), length // 5
        self.sums = np.append(np.uint64(0), np.cumsum(VALUES[self.data] * powers(BASE, n), dtype=np.uint64))
        self.inverse = powers(INVERSE, n + 1)
        starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(self.ends[:-1], self.ends[1:])
                                 if b - a >= length] or [np.empty(0, np.int64)])
        if not len(starts):
            self.first = self.last = self.anchor = starts
            self.anchor_hash = np.empty(0, np.uint64)
            return
        # The leftmost smallest hash of each string: positions sit below the hash bits.
        at = np.arange(n - short + 1, dtype=np.int64)
        low = (self.hash(at, at + short) >> np.uint64(28) << np.uint64(28)) | at.astype(np.uint64)
        width, reach = length - short + 1, 1
        while 2 * reach <= width:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        if width > reach:
            low = np.minimum(low[:reach - width], low[width - reach:])
        anchor = (low[starts] & np.uint64((1 << 28) - 1)).astype(np.int64)
        opens = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)))
        first, last, anchor = starts[opens], starts[np.append(opens[1:], len(starts)) - 1], anchor[opens]
        # Anchors are the smallest hashes; mixed once more they spread evenly over key ranges.
        hashes = mix(self.hash(anchor, anchor + short))
        order = np.argsort(hashes, kind="stable")
        self.first, self.last, self.anchor, self.anchor_hash = first[order], last[order], anchor[order], hashes[order]

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte strings [start, end)."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def doc_of(self, at: np.ndarray) -> np.ndarray:
        return self.docs[np.searchsorted(self.ends, at, side="right") - 1]


def classify_runs(blocks: DataFrame, length: int, total_bytes: int) -> DataFrame:
    """``(block, part, kinds)``: per run 0 for unique, 1 for repeated as a whole, 2 for undecided."""
    runs = total_bytes * 2.5 / (length - length // 5)
    bits = max(3, int(np.ceil(np.log2(max(runs / RUNS_PER_RANGE, 1)))))

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                r = Runs(row, length)
                whole = r.hash(r.first, r.last + length) >> np.uint64(16)
                docs = r.doc_of(r.first)
                ends = np.searchsorted(r.anchor_hash >> np.uint64(64 - bits), np.arange(1 << bits, dtype=np.uint64), "right")
                for part, (a, b) in enumerate(zip([0, *ends[:-1]], ends)):
                    if b > a:
                        yield pd.DataFrame({
                            "block": [row.block], "part": [part], "docs": [pack(docs[a:b])], "whole": [pack(whole[a:b])],
                            "anchors": [pack(np.diff(r.anchor_hash[a:b], prepend=np.uint64(0)))],
                            "firsts": [pack(r.first[a:b].astype(np.uint32))]})

    def decide(frame: pd.DataFrame) -> pd.DataFrame:
        anchors = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in frame["anchors"]]
        sizes = [len(a) for a in anchors]
        anchor = np.concatenate(anchors)
        whole, doc, first = (np.concatenate([unpack(x, kind) for x in frame[c]])
                             for c, kind in (("whole", np.uint64), ("docs", np.int64), ("firsts", np.uint32)))
        order = np.lexsort((first, np.repeat(frame["block"].to_numpy(), sizes), doc, whole, anchor))
        a, w = anchor[order], whole[order]
        new_anchor = np.append(True, a[1:] != a[:-1])
        new_run = new_anchor | np.append(True, w[1:] != w[:-1])
        variants = np.add.reduceat(new_run.astype(np.int64), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
        kind = np.empty(len(order), np.uint8)
        kind[order] = np.where(~new_run, 1, np.where(variants > 1, 2, 0))
        return pd.DataFrame({"block": frame["block"], "part": frame["part"],
                             "kinds": [pack(k) for k in np.split(kind, np.cumsum(sizes)[:-1])]})

    return (blocks.mapInPandas(ask, "block long, part int, docs binary, whole binary, anchors binary, firsts binary")
            .groupBy("part").applyInPandas(decide, "block long, part int, kinds binary"))


def _kinds(row) -> np.ndarray:
    """How the block's runs were classified; a block without runs has no answer."""
    answers = [] if row.answers is None else row.answers
    return np.concatenate([np.empty(0, np.uint8), *(unpack(a["kinds"], np.uint8) for a in answers)])


def undecided_pieces(joined: DataFrame, length: int) -> DataFrame:
    """``(bucket, doc_id, block, start, text)``: neighbouring undecided strings, a few in each piece."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                r, open_runs = Runs(row, length), np.flatnonzero(_kinds(row) == 2)
                first, last, anchor = r.first[open_runs], r.last[open_runs], r.anchor[open_runs]
                # Pieces end at fixed distances from the anchor, so equal strings fall into like pieces.
                near, far = (anchor - last) // PIECE, (anchor - first) // PIECE
                n = far - near + 1
                run = np.repeat(np.arange(len(n)), n)
                step = near[run] + np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
                top = anchor[run] - PIECE * step
                low, high = np.maximum(first[run], top - PIECE + 1), np.minimum(last[run], top)
                bucket = r.hash(top, top + length - PIECE + 1).view(np.int64)
                data = r.data.tobytes()
                yield pd.DataFrame({"bucket": bucket, "doc_id": r.doc_of(low), "block": row.block, "start": low,
                                    "text": [data[a:b] for a, b in zip(low.tolist(), (high + length).tolist())]})

    return joined.mapInPandas(cut, "bucket long, doc_id long, block long, start long, text binary")


def _packed(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The PERIOD bytes from each position as one number of the same order."""
    value = np.zeros(len(at), np.uint64)
    for i in range(PERIOD):
        value = (value << np.uint64(8)) | data[np.minimum(at + i, len(data) - 1)]
    return value


def _cover_ranks(data: np.ndarray, reach: int) -> np.ndarray:
    """Ranks of the ``reach`` bytes from each sampled position, by doubling; -1 elsewhere.

    Steps are multiples of the period, so they lead from sample to sample.
    """
    at = np.flatnonzero(np.isin(np.arange(len(data)) % PERIOD, COVER))
    rank = np.full(len(data) + reach, -1, np.int64)
    rank[at] = np.unique(_packed(data, at), return_inverse=True)[1]
    known = PERIOD
    while known < reach:
        step = min(known, reach - known)
        rank[at] = np.unique(rank[at] * (len(data) + 1) + rank[at + step] + 1, return_inverse=True)[1]
        known += step
    return rank


def repeated_in_bucket(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the string at each start equals one listed before it.

    ``length`` is at least 3 * PERIOD.  Two strings are equal if their first
    PERIOD bytes, the sample ranks at their common shift and their last bytes are.
    """
    reach = (length - PERIOD) // PERIOD * PERIOD
    head = _packed(data, starts)
    # Only strings that share their first bytes need more than this sort.
    _, group, size = np.unique(head, return_inverse=True, return_counts=True)
    tied = np.flatnonzero(size[group] > 1)
    rank = _cover_ranks(data, reach)
    tails = [_packed(data, starts + length - PERIOD), _packed(data, starts + length - 2 * PERIOD)]
    repeated = np.zeros(len(starts), bool)
    phase = starts % PERIOD
    members = [tied[phase[tied] == c] for c in range(PERIOD)]
    for a in range(PERIOD):
        for b in range(a, PERIOD):
            both = np.sort(np.concatenate([members[a], members[b]])) if b > a else members[a]
            keys = (tails[0][both], tails[1][both], rank[starts[both] + SHIFT[a, b]], group[both])
            order = np.lexsort(keys)
            same = np.logical_and.reduce([k[order][1:] == k[order][:-1] for k in keys])
            repeated[both[order[1:][same]]] = True
    return repeated


def repeated_strings(pieces: DataFrame, length: int) -> DataFrame:
    """``(block, starts)`` of undecided strings that occurred before, bucket after bucket."""
    def strings(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Block, start and place in the joined texts of every string of some pieces, in their order."""
        size = frame["text"].str.len().to_numpy(np.int64)
        n = size - length + 1
        piece = np.repeat(np.arange(len(frame)), n)
        inner = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
        return (frame["block"].to_numpy()[piece], frame["start"].to_numpy()[piece] + inner,
                (np.cumsum(size) - size)[piece] + inner)

    def resolve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_keys(frames, "bucket"):
            frame = frame[frame["bucket"].duplicated(keep=False)].sort_values(["doc_id", "block", "start"])
            # A piece that repeats an earlier one goes as a whole; only different ones need sorting.
            copy = frame.duplicated(["bucket", "text"])
            differ = frame[~copy]
            differ = differ[differ["bucket"].duplicated(keep=False)]
            block, start, _ = strings(frame[copy])
            found = [pd.DataFrame({"block": block, "start": start})]
            if len(differ):
                block, start, offset = strings(differ)
                again = repeated_in_bucket(np.frombuffer(b"".join(differ["text"]), np.uint8), offset, length)
                found.append(pd.DataFrame({"block": block[again], "start": start[again]}))
            found = pd.concat(found).groupby("block")["start"]
            yield pd.DataFrame([(b, pack(np.sort(s.to_numpy()))) for b, s in found], columns=["block", "starts"])

    return (pieces.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(resolve, "block long, starts binary"))


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` per row; kept holds the remaining bytes.

    Texts count as UTF-8 bytes, null ones as empty.  "Earlier" means a smaller
    doc_id, or an earlier start in the same text; rows that repeat a doc_id
    follow each other in the order in which they were read, and those without
    one come first, with -1.  Texts below ``length`` bytes stay as they are.
    """
    blocks = materialise(text_blocks(documents))
    total = blocks.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    kinds = materialise(classify_runs(blocks, length, total)).groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("part", "kinds"))).alias("answers"))
    again = materialise(repeated_strings(undecided_pieces(blocks.join(kinds, "block"), length), length))
    starts = again.groupBy("block").agg(F.collect_list("starts").alias("starts"))

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                r, kind = Runs(row, length), _kinds(row)
                n = len(r.data)
                more = [unpack(one, np.int64) for one in (row.starts if row.starts is not None else [])]
                # Strings that go open at their start and close after their end.
                opened = np.concatenate([r.first[kind == 1], *more])
                closed = np.concatenate([r.last[kind == 1], *more]) + length
                change = np.bincount(opened, minlength=n + 1) - np.bincount(closed, minlength=n + 1)
                gone = np.cumsum(change)[:n] > 0
                opens = gone & ~np.append(False, gone[:-1])
                opens[r.ends[:-1][r.ends[:-1] < n]] = gone[r.ends[:-1][r.ends[:-1] < n]]
                removed, spans = (np.append(0, np.cumsum(x))[r.ends] for x in (gone, opens))
                kept = [r.data[a:b][~gone[a:b]].tobytes() for a, b in zip(r.ends[:-1], r.ends[1:])]
                yield pd.DataFrame({"doc_id": r.docs, "n_bytes": np.diff(r.ends), "n_removed": np.diff(removed),
                                    "n_spans": np.diff(spans), "kept": kept})

    return (blocks.join(kinds, "block", "left").join(starts, "block", "left")
            .mapInPandas(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated 100-byte strings."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
