"""How two tokenizers cut the same texts, and which of their tokens go together.

Equal texts are first brought together by a shuffle on the text itself, so each
is encoded and aligned once, and its token pairs count as often as it occurs.
A is a byte-level BPE given as ranks, B a SentencePiece model.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.llm.common import broadcast_if_small, materialise, read_table, text_or_empty
from barsignals.llm.hot_groups import join_groups

ROWS_AT_ONCE = 200
# Pairs of token ids travel as one number: A's id, then 20 bits for B's.
B_BITS = 20
# How the byte-level vocabulary splits a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _with_ending(ids: int, ending: str) -> np.ndarray:
    return np.array([f"{i}{ending}" for i in range(ids)], dtype=object)


class Aligner:
    """Encodes a text with both tokenizers and cuts it where tokens of both end."""

    def __init__(self, ranks: bytes, model: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = sorted(tokens, key=tokens.__getitem__)
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.a_inner, self.a_last = (_with_ending(len(self.a_bytes), end) for end in ",|")
        self.b_inner, self.b_last = (_with_ending(len(self.b_bytes), end) for end in ",;")

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Token counts, the number and digest of the groups, and the linked id pairs with their counts.

        Tokens link where they end at the same byte, which closes a group.  A text
        that either tokenizer changes has no tokens.
        """
        whole = (" " + text).encode()
        ids_a, ids_b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        if (not text or b"".join([self.a_bytes[i] for i in ids_a]) != whole
                or b"".join([self.b_bytes[i] for i in ids_b]) != whole):
            return 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        a, b = np.array(ids_a), np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        at = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[at] == ends_a)
        last_b = at[last_a]
        pairs, times = np.unique((a[last_a] << B_BITS) | b[last_b], return_counts=True)
        return len(a), len(b), len(last_a), self._digest(a, b, last_a, last_b), pairs, times

    def _digest(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """Of ``a1,a2|b1;a3|b2,b3``: each group's ids of A, then those of B."""
        shown_a, shown_b = self.a_inner[a], self.b_inner[b]
        shown_a[last_a], shown_b[last_b] = self.a_last[a[last_a]], self.b_last[b[last_b]]
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        shown = np.empty(len(a) + len(b), object)
        shown[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = shown_a
        shown[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = shown_b
        return hashlib.sha256("".join(shown.tolist())[:-1].encode()).hexdigest()


_LOADED: dict[str, Aligner] = {}


def _aligner(key: str, ranks: bytes, model: bytes) -> Aligner:
    """The aligner of this Python worker, built once."""
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Aligner(ranks, model)
    return _LOADED[key]


def tokenizer_files(folder: str | None = None, ranks: str = "byte_bpe_50k.tiktoken",
                    model: str = "piece_bpe_32k.model") -> tuple[bytes, bytes]:
    """Both tokenizers' files, from ``folder`` or the folder in TOKENIZER_DIR."""
    found = []
    for name in (ranks, model):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            found.append(f.read())
    return found[0], found[1]


def _aligned_texts(texts: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """Per distinct text (``text, copies``): its digest, measures and linked pairs."""
    key = hashlib.sha256(b"".join(files)).hexdigest()
    shared = texts.sparkSession.sparkContext.broadcast(files)
    schema = ("digest binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, "
              "pairs array<long>, times array<long>")
    names = ["digest", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]

    def lists(parts: tuple[np.ndarray, ...]) -> pa.Array:
        bounds = np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, np.concatenate(parts).astype(np.int64))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(key, *shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                n_a, n_b, groups, digests, pairs, times = zip(*map(aligner.align, part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("digest"), part.column("copies"), *(pa.array(n, pa.int64()) for n in (n_a, n_b, groups)),
                     pa.array(digests, pa.string()), lists(pairs), lists(times)], names=names)

    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    return texts.select("text", digest.alias("digest"), F.col("copies").cast("long").alias("copies")).mapInArrow(align, schema)


def align_tokens(documents: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """Per row: token counts of both tokenizers, groups, links, and how common its links are.

    ``n_best`` counts the links whose pair is the most frequent one of its B
    token in all documents, ties included; ``count_sum`` adds up the pairs'
    counts over the row's links.  Null and empty texts, and texts that a
    tokenizer changes, have zeros and an empty digest.  Repeated rows count each.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    aligned = materialise(_aligned_texts(docs.groupBy("text").agg(F.count("*").alias("copies")), files))
    links = aligned.select("digest", "copies", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("digest", "copies", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = links.groupBy("pair").agg(F.sum(F.col("times") * F.col("copies")).alias("count"), F.count("*").alias("texts"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << B_BITS) - 1)))
    counts = materialise(counts.withColumn("best", (F.col("count") == F.max("count").over(of_b)).cast("long")))
    small = broadcast_if_small(counts, 1_000_000)
    common = (links.join(small, "pair") if small is not counts
              else join_groups(links, counts, "pair", "texts", counts.agg(F.sum("texts")).first()[0]))
    found = common.groupBy("digest").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                         F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    measures = materialise(aligned.drop("pairs", "times").join(found, "digest", "left").fillna(0, ["n_best", "count_sum"]))
    rows = materialise(docs.select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")))
    return join_groups(rows, measures, "digest", "copies", rows.count()).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment measures of every document."""
    return align_tokens(read_table(spark, data_dir, "documents"), tokenizer_files())
