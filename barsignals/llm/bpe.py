"""BPE encoding and decoding with forced boundaries.

A token that spans two neighbouring bytes is itself in the vocabulary, so a
byte pair that occurs inside no vocabulary token always ends one token and
starts the next.  Words are cut at such pairs, the fragments are encoded on
their own (each once per task while it stays in a bounded cache) and the ids
are put together again.  The ids equal those of merging the whole word.

Works with tokenizer files of the word-end kind: text is composed (NFC), lower
cased, split into words, each word's bytes are merged, and the last piece of a
word carries the word-end suffix.  Special tokens in a text are recognised.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from barsignals.llm.common import read_table, text_or_empty

CACHED_WORDS = 250_000
ROWS_AT_ONCE = 500
LATIN_END = 0x24F


def _code_points(unicode_class: str) -> list[tuple[int, int]]:
    """The ranges of characters in a class such as ``\\p{L}``.

    Read from the tokenizers library's own regular expressions, since Unicode
    versions differ in which characters are letters.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    runs = pre_tokenizers.Split(Regex(f"[^{unicode_class}]+"), "removed").pre_tokenize_str(every)
    return [(ord(run[0]), ord(run[-1])) for run, _ in runs]


@functools.cache
def word_patterns() -> tuple[str, str]:
    """Contractions, letter runs, single digits and runs of other signs.

    The first pattern serves texts below U+0250 only, with short and fast
    bracket expressions; the second serves every text.
    """
    letters, digits = _code_points(r"\p{L}"), _code_points(r"\p{N}")
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

    def pattern(end: int) -> str:
        letter, digit = ("".join(f"\\U{a:08x}-\\U{min(b, end):08x}" for a, b in ranges if a <= end)
                         for ranges in (letters, digits))
        return rf"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{digit}]|[^{space}{letter}{digit}]+"

    return pattern(LATIN_END), pattern(0x10FFFF)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    stand_in = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [stand_in[b] for b in range(256)]


class ForcedBoundaryBpe:
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    def __init__(self, tokenizer_json: str, words: tuple[str, str], cached_words: int = CACHED_WORDS):
        self.cached_words = cached_words
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        suffix, vocab = model["end_of_word_suffix"], model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.latin_words, self.all_words = map(re.compile, words)
        self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.beyond_latin = re.compile(f"[^\0-{chr(LATIN_END)}]")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        self.bytes = dict(enumerate(_byte_characters()))
        # Byte pairs inside tokens; those that close a word are kept apart.
        self.inside, self.closing = set(), set()
        for token in vocab:
            body = token.removesuffix(suffix) or token
            pairs = [body[i:i + 2] for i in range(len(body) - 1)]
            if body != token and pairs:
                self.closing.add(pairs.pop())
            self.inside.update(pairs)
        self.merge_inner = Tokenizer(models.BPE(vocab, merges))
        self.merge_last = Tokenizer(models.BPE(vocab, merges, end_of_word_suffix=suffix))
        # No word can look like a special token, since words never mix signs and letters.
        self.always = {t: (i.to_bytes(4, "little"), t) for t, i in self.special.items()}
        self.cache: dict[str, tuple[bytes, str]] = dict(self.always)

    def fragments(self, word: str) -> list[str]:
        """A word's bytes, cut at every pair that no vocabulary token contains."""
        body = word.encode("utf-8", "replace").decode("latin-1").translate(self.bytes)
        last = len(body) - 1
        cuts = [i for i in range(1, last + 1)
                if body[i - 1:i + 1] not in (self.closing if i == last else self.inside)]
        return [body[i:j] for i, j in zip([0, *cuts], [*cuts, last + 1])]

    def _merged(self, tokenizer: Tokenizer, fragments: list[str]) -> dict[str, list[int]]:
        """Token ids of each fragment, every fragment merged on its own."""
        distinct = list(dict.fromkeys(fragments))
        found: dict[str, list[int]] = {f: [] for f in distinct}
        if distinct:
            merged = tokenizer.encode(distinct, is_pretokenized=True, add_special_tokens=False)
            for token, at in zip(merged.ids, merged.word_ids):
                found[distinct[at]].append(token)
        return found

    def learn(self, words: set[str]) -> None:
        """Encode words that the cache lacks."""
        new = {w: self.fragments(w) for w in words if w not in self.cache}
        if len(self.cache) + len(new) > self.cached_words:
            self.cache = dict(self.always)
            new = {w: self.fragments(w) for w in words if w not in self.cache}
        inner = self._merged(self.merge_inner, [f for parts in new.values() for f in parts[:-1]])
        last = self._merged(self.merge_last, [parts[-1] for parts in new.values()])
        for word, parts in new.items():
            ids = [i for f in parts[:-1] for i in inner[f]] + last[parts[-1]]
            self.cache[word] = (struct.pack(f"<{len(ids)}I", *ids), " ".join([self.tokens[i] for i in ids]))

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Per text, its ids (four little-endian bytes each) and what they decode to."""
        split = []
        for text in texts:
            words: list[str] = []
            for part in self.marks.split(text):
                if part in self.special:
                    words.append(part)
                    continue
                # Unicode versions differ in which characters have a lower case, though not in the Latin ones.
                part = self.normalizer.normalize_str(part) if self.beyond_latin.search(part) else part.lower()
                pattern = self.all_words if self.beyond_latin.search(part) else self.latin_words
                words += pattern.findall(part)
            split.append(words)
        self.learn(set().union(*split))
        found = [tuple(zip(*map(self.cache.__getitem__, words))) or ((), ()) for words in split]
        return [(b"".join(ids), " ".join(tokens)) for ids, tokens in found]

    def decode(self, ids: bytes) -> str:
        """Tokens of packed ids, joined by blanks."""
        return " ".join([self.tokens[i] for i, in struct.iter_unpack("<I", ids)])


_LOADED: dict[tuple[int, int], ForcedBoundaryBpe] = {}


def _codec(tokenizer_json: str, words: tuple[str, str], cached_words: int) -> ForcedBoundaryBpe:
    """The codec of this Python worker, built once."""
    key = hash(tokenizer_json), cached_words
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ForcedBoundaryBpe(tokenizer_json, words, cached_words)
    return _LOADED[key]


def tokenizer_text(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file's text, from ``folder`` or the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_documents(documents: DataFrame, tokenizer_json: str, cached_words: int = CACHED_WORDS) -> DataFrame:
    """``(doc_id, ids, decoded)``: packed ids and what they decode to, per row.

    Null and empty texts have no ids and decode to an empty text.  Repeated
    rows are encoded each; columns other than doc_id and text are ignored.
    Each task remembers up to ``cached_words`` words; fewer take less memory
    and more time.
    """
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer_json, word_patterns(), cached_words))
    rows = documents.select("doc_id", text_or_empty().alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.BinaryType()),
                           T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids, decoded = zip(*codec.encode(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return rows.mapInArrow(encode, schema)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer_text())
    return encoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
