"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments where pre-tokens are certain to end, and a tree
keeps the characters and tokens below each node.  An edit finds its segments by
descending the tree, encodes only those again (with a neighbour where the edit
removed a certain cut) and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsignals.llm.common import text_or_empty

# How a byte-level BPE vocabulary of this kind splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A blank between a visible sign and a plain letter always starts a pre-token, whatever surrounds it.
CERTAIN_CUT = re.compile(r"(?<=[!-~\xa1-\u024f])(?= [A-Za-z])")
SEGMENT_CHARS = 400

EDITS = "array<struct<start:int,end:int,text:string>>"


class SegmentTree:
    """Characters and tokens of a text's segments, summed up a binary tree."""

    def __init__(self, text: str, count: Callable[[list[str]], list[int]]):
        self.count = count
        self.segments = self._cut(text)
        self.leaves = 1 << (len(self.segments) - 1).bit_length()
        self.chars = [0] * (2 * self.leaves)
        self.tokens = [0] * (2 * self.leaves)
        self.encoded_chars = 0
        end = self.leaves + len(self.segments)
        self.chars[self.leaves:end] = map(len, self.segments)
        self.tokens[self.leaves:end] = count(self.segments)
        for node in range(self.leaves - 1, 0, -1):
            self._sum(node)

    @staticmethod
    def _cut(text: str) -> list[str]:
        cuts, start = [0], 0
        while cut := CERTAIN_CUT.search(text, start + SEGMENT_CHARS):
            start = cut.start()
            cuts.append(start)
        return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, offset: int) -> tuple[int, int]:
        """The segment that holds a character offset, and the offset inside it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if offset >= self.chars[node] and self.chars[node + 1]:
                offset -= self.chars[node]
                node += 1
        return node - self.leaves, offset

    def _neighbour(self, at: int, step: int) -> int | None:
        """The next segment that has text, in one direction."""
        at += step
        while 0 <= at < len(self.segments):
            if self.segments[at]:
                return at
            at += step
        return None

    def edit(self, start: int, end: int, text: str) -> None:
        """Replace the characters [start, end) by ``text``; offsets beyond the text mean its end."""
        total = self.chars[1]
        start = min(max(start, 0), total)
        end = min(max(end, start), total)
        first, head = self._find(start)
        last, tail = self._find(end)
        merged = self.segments[first][:head] + text + self.segments[last][tail:]
        low, high = first, last
        # Where the edit touched a certain cut, the neighbour is context that must join.
        while (left := self._neighbour(low, -1)) is not None and not self._certain(self.segments[left], merged):
            merged, low = self.segments[left] + merged, left
        while (right := self._neighbour(high, 1)) is not None and not self._certain(merged, self.segments[right]):
            merged, high = merged + self.segments[right], right
        self.segments[low:high + 1] = [merged] + [""] * (high - low)
        self.encoded_chars += len(merged)
        for at in range(low, high + 1):
            self.chars[self.leaves + at] = len(self.segments[at])
            self.tokens[self.leaves + at] = 0
        self.tokens[self.leaves + low] = self.count([merged])[0]
        a, b = (self.leaves + low) // 2, (self.leaves + high) // 2
        while a:
            for node in range(a, b + 1):
                self._sum(node)
            a, b = a // 2, b // 2

    @staticmethod
    def _certain(left: str, right: str) -> bool:
        """Whether a cut between two neighbouring texts is certain."""
        return bool(CERTAIN_CUT.match(left[-1:] + right[:2], 1))

    @property
    def text(self) -> str:
        return "".join(self.segments)


def read_ranks(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A rank file's bytes, from ``folder`` or the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


_LOADED: dict[int, tiktoken.Encoding] = {}


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of this Python process for a rank file, built once."""
    key = hash(ranks)
    if key not in _LOADED:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _LOADED[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return _LOADED[key]


def count_tokens_after_edits(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, n_tokens_before, n_tokens, n_chars, n_encoded_chars)`` per row.

    ``documents`` has ``doc_id``, ``text`` and ``edits`` (see EDITS), applied in
    order, each with offsets into the text as the edit before it left it.  Null
    texts count as empty, null edits as none; offsets are clipped to the text.
    ``n_encoded_chars`` counts characters encoded again for the edits.
    """
    rows = documents.select("doc_id", text_or_empty().alias("text"), F.col("edits").cast(EDITS).alias("edits"))
    shared = rows.sparkSession.sparkContext.broadcast(ranks)
    counts = ["n_tokens_before", "n_tokens", "n_chars", "n_encoded_chars"]
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in counts)])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value)

        def count(segments: list[str]) -> list[int]:
            return [len(encoder.encode_ordinary(segment)) for segment in segments]

        for batch in batches:
            found = []
            for text, edits in zip(batch.column(1), batch.column(2)):
                tree = SegmentTree(text.as_py(), count)
                before = tree.tokens[1]
                for one in edits.as_py() or []:
                    if one is not None:
                        tree.edit(one["start"] or 0, one["end"] or 0, one["text"] or "")
                found.append((before, tree.tokens[1], tree.chars[1], tree.encoded_chars))
            columns = [pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *counts])

    return rows.mapInArrow(apply, schema)
