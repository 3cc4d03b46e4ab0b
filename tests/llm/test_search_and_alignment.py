"""Exact duplicates, keyword ranking and token alignment against plain versions.

All texts are made up, odd ones included: nulls, empty and repeated rows, ties,
very long texts, many copies of one text, and extra columns.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsignals.llm import exact_dedup, lexical_search, token_alignment

WORDS = "the of Straße naïve market 東京 data don't 42 re-run tree x signal wörld bar token stream late week".split()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(8)
    made = [" ".join(rng.choices(WORDS, range(len(WORDS), 0, -1), k=rng.randint(1, 60))) for _ in range(150)]
    return made + made[:9] * 3 + ["same text again"] * 200 + [
        None, "", " ", "a  b", "a\tb", "a b", "a b ", "A b", "\x00 \x7f", "é <|endoftext|> <s> ▁ \n\n  x", "na " * 20_000, "ab" * 30_000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, score int").repartition(5).cache()


def test_duplicates_within_and_across_batches(spark, tmp_path, texts, documents):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=3)

    def report(part: range, batch: str) -> dict:
        rows = exact_dedup.DigestIndex(spark, str(tmp_path / "index")).add(documents.where(F.col("doc_id").between(part[0], part[-1])), batch)
        return {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in rows.collect()}

    def expected(part: range) -> dict:
        sizes = Counter(plain[i] for i in part)
        return {i: (plain.index(plain[i]), sizes[plain[i]], plain.index(plain[i]) == i, hashlib.sha256(plain[i].encode()).hexdigest())
                for i in part}

    first, second = range(160), range(160, len(texts))
    assert report(first, "one") == expected(first)
    assert report(second, "two") == expected(second)
    assert report(second, "two") == expected(second)     # again, as after a failure
    assert index.buckets == 3 and exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=9).buckets == 3
    spark.catalog.refreshTable(index.table)
    assert index.read().count() == len(set(plain))


def test_the_index_is_not_shuffled(spark, tmp_path, documents):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=8)
    index.add(documents)
    new = documents.select(exact_dedup.text_digest().alias("digest")).groupBy("digest").count()
    plan = new.join(index.read().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    below_scan = plan[plan.index("SortMergeJoin"):].split("FileScan")[0].splitlines()
    assert "Bucketed: true" in plan and "Exchange" not in "".join(below_scan[-4:])


def test_duplicates_among_rows_without_or_with_repeated_ids(spark, tmp_path):
    rows = spark.createDataFrame([(None, "a"), (7, "a"), (7, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = exact_dedup.DigestIndex(spark, str(tmp_path / "i")).add(rows)
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got.collect()) == [
        (0, 2, False), (0, 2, True), (7, 3, False), (7, 3, False), (7, 3, True)]
    assert exact_dedup.DigestIndex(spark, str(tmp_path / "i")).add(rows.limit(0)).count() == 0


def plain_ranking(texts, items, best=50):
    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    docs = {i: Counter(terms(t)) for i, t in enumerate(texts)}
    sizes = {i: c.total() for i, c in docs.items()}
    n_docs, n_words = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(w for c in docs.values() for w in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in docs.items():
            m = 50 + 50 * sizes[i] * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in set(terms(text)) if c[w])
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)}
    return found


@pytest.mark.parametrize("shard,block", [(2000, 32), (40, 3)])
def test_ranking_equals_brute_force(spark, texts, documents, monkeypatch, shard, block):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 4)
    items = [(1, "Market data, late!"), (2, "the of"), (3, "STRASSE Straße 東京"), (4, None), (5, "nothing-here"), (6, "same text"),
             (7, "the the THE signal token"), (8, "na ab x 42 b a")]
    monkeypatch.setattr(lexical_search, "ROWS_PER_SHARD", shard)
    monkeypatch.setattr(lexical_search, "ROWS_PER_BLOCK", block)
    got = lexical_search.rank_documents(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in got.collect()} == plain_ranking(texts, items)


def test_blocks_are_skipped_without_loss(monkeypatch):
    import numpy as np
    rng = np.random.default_rng(5)
    monkeypatch.setattr(lexical_search, "BEST", 5)
    docs, words = np.divmod(np.flatnonzero(rng.random(2000 * 40) < np.tile(np.linspace(0.02, 0.6, 40), 2000)), 40)
    tfs = rng.integers(1, 9, len(docs))
    shard = lexical_search.Shard(rng.integers(40, 90, 2000), docs, words, tfs, 40, 2000, 120_000)
    query, weights = np.arange(0, 40, 3), np.linspace(4000, 500, 14).astype(int)
    nothing = np.empty(0, np.int64)
    best = shard.search(query, weights, np.arange(2000), (nothing, nothing))
    scores = shard.parts[:, query].astype(np.int64) @ weights
    order = np.lexsort((np.arange(2000), -scores))[:5]
    assert best[0].tolist() == scores[order].tolist() and best[1].tolist() == order.tolist()
    assert len(shard.blocked) < len(query)


def test_search_of_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.rank_documents(documents.limit(0), items).count() == 0
    assert lexical_search.rank_documents(documents, items.limit(0)).count() == 0


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}

    def b_token(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    def ends(ids, token):
        at, found = 0, []
        for i in ids:
            at += len(token(i))
            found.append(at)
        return found

    rows, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        a_token = lambda i: bytes(byte_of[c] for c in a.id_to_token(i))
        if not text or b"".join(map(a_token, ids_a)) != whole or b"".join(map(b_token, ids_b)) != whole:
            rows.append(None)
            continue
        ends_a, ends_b = ends(ids_a, a_token), ends(ids_b, b_token)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            p, q = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(",".join(map(str, ids_a[i:p])) + "|" + ",".join(map(str, ids_b[j:q])))
            links.append((ids_a[p - 1], ids_b[q - 1]))
            i, j = p, q
        counts.update(links)
        rows.append((len(ids_a), len(ids_b), groups, links))
    highest = defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return {i: (0,) * 6 + ("",) if r is None else
            (r[0], r[1], len(r[2]), len(r[3]), sum(counts[x] == highest[x[1]] for x in r[3]), sum(counts[x] for x in r[3]),
             hashlib.sha256(";".join(r[2]).encode()).hexdigest()) for i, r in enumerate(rows)}


@pytest.mark.parametrize("broadcast", [True, False])
def test_alignment_equals_a_plain_version(texts, documents, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(token_alignment, "broadcast_if_small", lambda df, most: df)
    got = token_alignment.align_tokens(documents, token_alignment.tokenizer_files())
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == plain_alignment(texts)
    assert token_alignment.align_tokens(documents.limit(0), token_alignment.tokenizer_files()).count() == 0
