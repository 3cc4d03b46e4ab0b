"""Groups of texts whose word-run sets are nearly equal, by a size-aware join.

Texts with equal sets fold into one.  Small sets, where a match can lack a
single element only, are enumerated: each set offers its own hash and those of
its subsets with one element less.  Large sets are looked up in inverted lists
of the few elements of which a match must share one, rare elements first.  The
boundary is where a subset enumeration costs more than scanning lists.

Members of a list are compared by parity bitmaps, which bound how far two sets
differ.  Short bitmaps say little about long texts, so the clusters found are
split by bitmaps as long as the sets, and what remains is compared by exact sets.
Sets meet only others of like size, block against block, and only spanning links
leave a task, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.arrays import whole_keys
from barsignals.llm.common import materialise, read_table, text_or_empty
from barsignals.llm.components import component_labels, local_labels
from barsignals.llm.words import bounded_slices, mix, run_sets

BITMAP_WORDS = 8
SAMPLE_TEXTS = 4000
COMMON_SHARE = 0.001
BLOCK_SHINGLES = 1_000_000
TEXT_WEIGHT = 500
NEIGHBOURS = 8


def most_missing(size: np.ndarray, percent: int) -> np.ndarray:
    """How many elements a set may have that a match lacks."""
    return size - (size * percent + 99) // 100


def enumerable_size(percent: int) -> int:
    """The largest size up to which matches differ by at most one element."""
    size = 1
    while 100 * size < percent * (size + 2) and 100 * (size - 1) < percent * (size + 1):
        size += 1
    return size - 1


def _common_runs(texts: DataFrame, words: int) -> tuple[np.ndarray, float]:
    """Runs frequent in a bounded sample of texts, and the length of list an element meets on average.

    They steer the order in which elements are indexed and the boundary between
    small and large sets; results do not depend on them.
    """
    share = min(1.0, 2 * SAMPLE_TEXTS / max(texts.count(), 1))
    sample = (texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
              .select(F.substring("text", 1, 20_000).alias("text")).limit(SAMPLE_TEXTS).toArrow())
    if not sample.num_rows:
        return np.empty(0, np.uint64), 1.0
    runs = run_sets(sample["text"].combine_chunks(), words)
    found, counts = np.unique(runs.hashes, return_counts=True)
    met = float((counts.astype(float) ** 2).sum() / max(counts.sum(), 1)) / share
    return found[counts >= max(3, COMMON_SHARE * sample.num_rows)], met


def _bitmaps(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per set, a bitmap of the parity of its elements in each of its bits."""
    bits = 64 * BITMAP_WORDS
    cell = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * bits + (hashes % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(cell, minlength=(len(bounds) - 1) * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(-1, bits), axis=1)


def _outlines(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Per set, a parity bitmap with as many bits as elements or more, a power of two."""
    sizes = np.diff(bounds)
    bits = 1 << np.ceil(np.log2(np.maximum(sizes, 64 * BITMAP_WORDS))).astype(np.int64)
    starts = np.append(0, np.cumsum(bits))
    cell = np.repeat(starts[:-1], sizes) + (hashes % np.repeat(bits, sizes).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(cell, minlength=starts[-1]) & 1).astype(np.uint8)).tobytes()
    return [packed[a // 8:b // 8] for a, b in zip(starts[:-1], starts[1:])]


def _folded(outline: bytes, length: int) -> np.ndarray:
    """The parity bitmap of fewer bits that a longer one implies."""
    return np.bitwise_xor.reduce(np.frombuffer(outline, np.uint64).reshape(-1, length // 8), axis=0)


def text_sets(texts: DataFrame, words: int, percent: int, common: np.ndarray, light: int) -> DataFrame:
    """``(doc_id, n_shingles, set_hash, bitmap, outline, keys)``: what the join needs of each text."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in bounded_slices(batch.column(1)):
                part = batch.slice(at, rows)
                sets = run_sets(part.column(1), words)
                sizes = np.diff(sets.bounds)
                spread = mix(sets.hashes)
                sums = np.append(np.uint64(0), np.cumsum(spread, dtype=np.uint64))
                whole = sums[sets.bounds[1:]] - sums[sets.bounds[:-1]]
                text = np.repeat(np.arange(len(sizes)), sizes)
                # Rare elements come first; any order that all texts share is right.
                usual = shared.value[np.minimum(np.searchsorted(shared.value, sets.hashes), max(len(shared.value) - 1, 0))] \
                    == sets.hashes if len(shared.value) else np.zeros(len(text), bool)
                order = np.lexsort((spread, usual, text))
                place = np.arange(len(text)) - sets.bounds[text]
                listed = (place <= most_missing(sizes, percent)[text]) & (sizes[text] * 100 >= percent * (light + 1))
                small = sizes[text] <= light
                owner = np.concatenate([text[listed], text[small], np.flatnonzero((sizes > 0) & (sizes <= light))])
                keys = np.concatenate([spread[order][listed], whole[text[small]] - spread[small],
                                       whole[(sizes > 0) & (sizes <= light)]])
                by_text = np.argsort(owner, kind="stable")
                ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(sizes))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(whole.view(np.int64)),
                     pa.array([b.tobytes() for b in _bitmaps(spread, sets.bounds)], pa.binary()),
                     pa.array(_outlines(spread, sets.bounds), pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[by_text].view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_hash", "bitmap", "outline", "keys"])

    return texts.mapInArrow(
        describe, "doc_id long, n_shingles long, set_hash long, bitmap binary, outline binary, keys array<long>")


def _may_match(size_a, size_b, bits_a, bits_b, percent: int) -> np.ndarray:
    """Whether sizes and bitmaps leave room for a match: the sets differ in as many elements as bits, or more."""
    differ = np.bitwise_count(bits_a ^ bits_b).sum(1)
    return (100 + percent) * differ.astype(np.int64) <= (100 - percent) * (size_a + size_b)


def _list_links(percent: int):
    """Spanning links among the members of each inverted list that may match.

    Members are first compared with their next few neighbours by size, which joins
    most of a group of near copies.  In a longer list, only members outside its
    largest group then meet all others, so a group never costs all of its pairs.
    """
    def neighbours(key: np.ndarray, size: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        froms, tos = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        left = np.arange(len(key))
        for shift in range(1, NEIGHBOURS + 1):
            left = left[left + shift < len(key)]
            # Sizes ascend within a list, so the first partner that is too large ends the search.
            left = left[(key[left] == key[left + shift]) & (100 * size[left] >= percent * size[left + shift])]
            fits = left[_may_match(size[left], size[left + shift], bits[left], bits[left + shift], percent)]
            froms.append(fits)
            tos.append(fits + shift)
        return np.concatenate(froms), np.concatenate(tos)

    def strangers(label: np.ndarray, size: np.ndarray, bits: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links of one list that join its groups; ``label`` is brought up to date."""
        groups, members = np.unique(label, return_counts=True)
        for i in np.flatnonzero(label != groups[members.argmax()]):
            low = np.searchsorted(100 * size, percent * size[i])
            high = np.searchsorted(percent * size, 100 * size[i], "right")
            near = low + np.flatnonzero(label[low:high] != label[i])
            near = near[_may_match(size[near], size[i], bits[near], bits[i], percent)]
            met, at = np.unique(label[near], return_index=True)
            if len(met):
                yield from ((i, j) for j in near[at])
                label[np.isin(label, met)] = label[i]

    def link(key: np.ndarray, doc: np.ndarray, size: np.ndarray, bits: np.ndarray) -> pd.DataFrame:
        found, at = np.unique(doc, return_inverse=True)
        a, b = neighbours(key, size, bits)
        label = local_labels(at[a], at[b], len(found))
        bounds = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
        more = [(first + i, first + j)
                for first, last in zip(bounds[:-1], bounds[1:]) if last - first > NEIGHBOURS + 1
                for i, j in strangers(label[at[first:last]], size[first:last], bits[first:last])]
        if more:
            c, d = np.array(more).T
            label = local_labels(np.append(at[a], at[c]), np.append(at[b], at[d]), len(found))
        linked = label != np.arange(len(found))
        return pd.DataFrame({"a": found[linked], "b": found[label[linked]]})

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_keys(frames, "key"):
            bits = np.frombuffer(b"".join(frame["bitmap"]), np.uint64).reshape(len(frame), -1)
            yield link(frame["key"].to_numpy(), frame["doc_id"].to_numpy(), frame["n_shingles"].to_numpy(), bits)

    return scan


def _outline_links(percent: int):
    """Spanning links among the sets of one block pair whose outlines leave room for a match."""
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["n_shingles", "doc_id"]).drop_duplicates("doc_id")
        doc, size = frame["doc_id"].to_numpy(), frame["n_shingles"].to_numpy()
        length = min(map(len, frame["outline"]))
        bits = np.stack([_folded(outline, length) for outline in frame["outline"]])
        label = np.arange(len(doc))
        first = np.searchsorted(100 * size, percent * size)
        for i, at in enumerate(first):
            near = at + np.flatnonzero(_may_match(size[at:i], size[i], bits[at:i], bits[i], percent))
            met = np.unique(label[near])
            if len(met):
                label[i] = met[0]
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
        linked = label != np.arange(len(doc))
        return pd.DataFrame({"a": doc[linked], "b": doc[label[linked]]})

    return compare


def _exact_links(words: int, percent: int):
    """Spanning links among the texts of one block pair whose exact sets match."""
    def verify(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id")
        doc = frame["doc_id"].to_numpy()
        sets = run_sets(pa.array(frame["text"], pa.large_string()), words)
        bounds, size = sets.bounds, np.diff(sets.bounds)
        bits = _bitmaps(mix(sets.hashes), bounds).view(np.uint64)
        label = np.arange(len(doc))
        for i in range(1, len(doc)):
            near = np.flatnonzero(_may_match(size[:i], size[i], bits[:i], bits[i], percent))
            own = sets.hashes[bounds[i]:bounds[i + 1]]
            while len(near):
                j = near[0]
                shared = len(np.intersect1d(own, sets.hashes[bounds[j]:bounds[j + 1]], assume_unique=True))
                if 100 * shared >= percent * (size[i] + size[j] - shared):
                    # One link to a group is enough.
                    low, high = sorted((label[i], label[j]))
                    label[label == high] = low
                    near = near[label[near] != low]
                else:
                    near = near[1:]
        linked = label != np.arange(len(doc))
        return pd.DataFrame({"a": doc[linked], "b": doc[label[linked]]})

    return verify


def _meetings(clusters: DataFrame, folded: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, label, level, x, y)``: the block pairs in which the sets of a cluster meet.

    Sizes of one level differ by less than a match allows, so a match lies in a
    set's own level or the next.  A block has a bounded number of runs and texts.
    """
    step = 1.001 * math.log(100 / min(percent, 99))
    placed = (clusters.join(folded.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
              .withColumn("own", F.floor(F.log("n_shingles") / step))
              .withColumn("level", F.explode(F.array("own", F.col("own") + 1))))
    blocks = (placed.groupBy("label", "level")
              .agg(F.ceil(F.sum(F.col("n_shingles") + TEXT_WEIGHT) / BLOCK_SHINGLES).alias("blocks"),
                   F.max("own").alias("largest"), F.count("*").alias("n"))
              .where("largest = level and n > 1").select("label", "level", "blocks"))
    return (placed.join(blocks, ["label", "level"])
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select(F.col("node").alias("doc_id"), "label", "level", F.least("block", "other").alias("x"),
                    F.greatest("block", "other").alias("y")))


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row.

    Two texts link if their sets of ``words``-word runs share at least ``percent``
    percent of their union.  A text with fewer words is one run as a whole; null
    texts and those without words have an empty set and link with nothing.
    component_id is the smallest doc_id reachable over links.  doc_id is a unique
    integer; rows without one are left out, and of rows that repeat one the
    sets of either may link.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    common, met = _common_runs(texts, words)
    light = enumerable_size(percent)
    while light and light + 1 > (1 + int(most_missing(np.int64(light), percent))) * met:
        light -= 1
    sets = materialise(text_sets(texts, words, percent, common, light))
    # Equal sets fold into their smallest id.
    folded = sets.where("n_shingles > 0").groupBy("n_shingles", "set_hash").agg(
        F.min(F.struct("doc_id", "bitmap", "outline", "keys")).alias("kept"))
    folded = materialise(folded.select("n_shingles", "set_hash", "kept.*"))
    keys = folded.select(F.explode("keys").alias("key"), "doc_id")
    shared_keys = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    entries = (keys.join(shared_keys, "key").join(folded.select("doc_id", "n_shingles", "bitmap"), "doc_id")
               .repartition("key").sortWithinPartitions("key", "n_shingles", "doc_id"))
    clusters = component_labels(entries.mapInPandas(_list_links(percent), "a long, b long"))
    outlines = folded.select("doc_id", "n_shingles", "outline").join(_meetings(clusters, folded, percent), "doc_id")
    clusters = component_labels(outlines.groupBy("label", "level", "x", "y")
                                .applyInPandas(_outline_links(percent), "a long, b long"))
    links = (texts.join(_meetings(clusters, folded, percent), "doc_id").groupBy("label", "level", "x", "y")
             .applyInPandas(_exact_links(words, percent), "a long, b long"))
    groups = component_labels(links).select(F.col("node").alias("kept_id"), "label")
    kept = (folded.select("n_shingles", "set_hash", F.col("doc_id").alias("kept_id")).join(groups, "kept_id", "left")
            .select("n_shingles", "set_hash", F.coalesce("label", "kept_id").alias("component_id")))
    return (sets.select("doc_id", "n_shingles", "set_hash").join(kept, ["n_shingles", "set_hash"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)
