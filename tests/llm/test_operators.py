"""Each operator against a plain version, an exact round trip or held-out labels.

All texts, vectors and labels here are made up, odd ones included: nulls, empty
and repeated rows, ties, very long texts, empty tables and extra columns.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barsignals.llm import (bpe, decontamination, jaccard_join, language_model, line_quality, personal_data,
                            repeated_passages, reply_trees, token_counts, top_k_search)
from barsignals.llm.arrays import unpack
from barsignals.llm.components import local_labels
from barsignals.llm.words import run_sets

SYLLABLES = "an be co du er fi go ha in jo ka lu mi no or pa qu re so tu".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    plain = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    near = [" ".join(w if i != k else "zz" for i, w in enumerate(plain[k].split())) for k in range(20)]
    shared = prose(rng, 60)
    rows = plain + near + plain[:5] + [shared + " " + prose(rng, 30), prose(rng, 9) + " " + shared, None, "", " \n", "a",
                                       "na " * 5000, "Ünï ＡＢ \x1c done", "a" * 700]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", -1.0) for i, t in texts],
                                 "doc_id long, text string, label string, score double")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in rng.normal(0, 0.3, (120, 6))]
    rows = list(enumerate(vectors + vectors[:3] * 4)) + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [])]
    got = top_k_search.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0)
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows[:132]}
    want = set()
    for q in range(0, 132, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    assert {tuple(r)[:4] for r in got.collect()} == want
    assert top_k_search.exact_top_k(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


@pytest.mark.parametrize("some_plain", [True, False])
def test_search_scores_large_vectors_and_leaves_out_partly_missing_ones(spark, some_plain):
    rng = np.random.default_rng(2)
    sizes = [1e5, 1e5, 3e9, 1e20, 1.7e308, *[0.3] * 5 * some_plain]
    vectors = [[float(x) for x in rng.uniform(-1, 1, 4) * sizes[i % len(sizes)]] for i in range(80)]
    vectors += vectors[:7] + [[16384.0, 0.0, 0.0, 0.0], [16384.01, 0.0, 0.0, 0.0], [1e6, 2.0]]
    rows = list(enumerate(vectors))
    odd = [(900, [float("nan"), 1e4, 1e4, 1e4]), (910, [float("inf"), 1.0, 1.0, 1.0]), (920, [None, 1e4, 1e4, 1e4])]
    got = top_k_search.exact_top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 < 6)
    whole = {i: [math.floor(Fraction(x) * 256) for x in v] for i, v in rows}
    want = set()
    for q in (q for q in whole if q % 10 < 6):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, r, i, -s if abs(s) < 2 ** 63 else None, str(-s)) for r, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_scores_of_many_components_are_exact(spark):
    rng = np.random.default_rng(3)
    whole = rng.integers(-(1 << 22), 1 << 22, (30, 2048)) | 1
    whole[::3] >>= 4
    rows = [(i, [float(x) / 256 for x in v]) for i, v in enumerate(whole)]
    got = top_k_search.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 12)
    products = whole[:12] @ whole.T
    want = {(q, r, i, -s) for q in range(12) for r, (s, i) in enumerate(
        sorted((-int(products[q, i]), i) for i in range(30) if i != q)[:5], 1)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got.collect()} == want


def test_pairs_below_their_floor_are_left_out_before_ranking():
    rng = np.random.default_rng(8)
    own = rng.integers(-90, 90, (600, 24)).astype(np.int32)
    own = own[np.argsort(-np.linalg.norm(own, axis=1), kind="stable")]
    queries, ids = own[:40], np.arange(600)
    scores = np.where(ids[:40, None] == ids, -np.inf, queries.astype(float) @ own.T)
    floors = np.sort(scores, axis=1)[:, -5]
    pair = pd.DataFrame({"ids": [ids.tobytes()], "vectors": [own.tobytes()], "query_ids": [ids[:40].tobytes()],
                         "query_vectors": [queries.tobytes()]}).itertuples(index=False)
    q, query_ids, found, got = top_k_search._pair_scores(next(pair), np.eye(24), floors)
    assert len(q) == (scores >= floors[:, None]).sum()
    assert (got == scores[query_ids, found]).all() and (got >= floors[q]).all()


def test_language_model_counts_and_beats_single_words(documents, texts):
    rows = language_model.score_texts(documents, F.col("doc_id") % 4 == 1).collect()
    train = Counter(w for i, t in texts if i % 4 != 1 for w in [*words_of(t), None])
    n, v = train.total(), len(train)
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*words_of(texts[r.doc_id][1]), None]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id % 4 == 1, len(tokens), sum(train[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((train[t] + 1) / (n + v + 1)) for t in tokens))
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_a_block_writes_all_its_messages_as_one_table():
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(0, 1 << 64, 3000, dtype=np.uint64))
    counts = rng.integers(0, 9, len(keys))
    table = language_model.messages(7, 2, keys, counts, bits=11)
    assert set(table["block"]) == {7} and table["part"].is_monotonic_increasing and table["part"].nunique() == len(table) > 1000
    sent = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in table["keys"]]
    assert all((k >> np.uint64(53) == part).all() for part, k in zip(table["part"], sent))
    assert (np.concatenate(sent) == keys).all()
    assert (np.concatenate([unpack(c, np.uint32) for c in table["counts"]]) == counts).all()


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 80)])
def test_groups_equal_brute_force(documents, texts, words, percent):
    sets = {}
    for i, t in texts:
        w = words_of(t)
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           jaccard_join.near_duplicate_groups(documents, words, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("share, met", [(0, 1.0), (0.5, 1e9), (1, 1e9)])
def test_groups_do_not_depend_on_which_runs_count_as_common(documents, texts, monkeypatch, share, met):
    want = sorted(jaccard_join.near_duplicate_groups(documents, 3, 90).collect())
    runs = np.unique(run_sets(pa.array([t or "" for _, t in texts]), 3).hashes)
    monkeypatch.setattr(jaccard_join, "_common_runs", lambda *_: (runs[:int(share * len(runs))], met))
    assert sorted(jaccard_join.near_duplicate_groups(documents, 3, 90).collect()) == want


@pytest.mark.parametrize("seed", range(12))
def test_list_links_join_what_all_pairs_would(seed):
    rng = np.random.default_rng(seed)
    n, lists = 40, 3
    size = rng.integers(20, 200, n)
    # A few groups of like bitmaps, each member with some bits turned.
    groups = 1 + seed % 4
    bits = rng.integers(0, 1 << 63, (groups, 8), dtype=np.uint64)[rng.integers(0, groups, n)]
    for row in bits:
        for bit in rng.integers(0, 512, rng.integers(0, 40)):
            row[bit // 64] ^= np.uint64(1) << np.uint64(bit % 64)
    key, doc = np.repeat(np.arange(lists), n), np.tile(np.lexsort((np.arange(n), size)), lists)
    frame = pd.DataFrame({"key": key, "doc_id": doc, "n_shingles": size[doc], "bitmap": [bits[d].tobytes() for d in doc]})
    found = pd.concat(jaccard_join._list_links(80)(iter([frame])))
    a, b = np.triu_indices(n, 1)
    fits = ((100 * np.minimum(size[a], size[b]) >= 80 * np.maximum(size[a], size[b]))
            & jaccard_join._may_match(size[a], size[b], bits[a], bits[b], 80))
    assert (local_labels(found["a"].to_numpy(), found["b"].to_numpy(), n) == local_labels(a[fits], b[fits], n)).all()


def test_long_near_copies_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 4000)
    rng = random.Random(12)
    rows = []
    for group in range(3):
        words = prose(rng, 1500).split()
        for copy in range(6):
            # Each copy changes a few words and is a little longer than the one before.
            words = [*words[:copy * 40], "changed" + str(copy), *words[copy * 40:]]
            rows.append((group * 6 + copy, " ".join(words)))
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 6 * 6 for i, _ in rows}


def test_benchmark_items_are_found_inside_long_texts(spark, documents, texts):
    rng = random.Random(9)
    items = [(0, " ".join(texts[3][1].split()[:12])), (1, prose(rng, 20)), (2, None), (3, "too short")]
    long = prose(rng, 3000) + "\n" + items[1][1].upper().replace(" ", ", ") + prose(rng, 3000)
    docs = documents.select("doc_id", "text").union(spark.createDataFrame([(500, long)], "doc_id long, text string"))
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    runs = lambda t: {tuple((t or "").split()[i:i + 5]) for i in range(len((t or "").split()) - 4)}
    want = {(i, 0) for i, t in texts if runs(items[0][1]) and len(runs(t) & runs(items[0][1])) >= 0.8 * len(runs(items[0][1]))}
    assert pairs == want | {(500, 1)}


def test_items_below_five_words_are_found_as_a_whole(spark):
    items = [(0, "Ice floats, always"), (1, "水は百度で沸騰する"), (2, "?!"), (3, "one two three four five")]
    docs = [(0, "they say ice floats always here"), (1, "ice floats"), (2, "水は百度で沸騰する。"), (3, "always ice floats"),
            (4, None), (5, "one two three four"), (6, "one two three four five"), (7, "ice floats always")]
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (2, 1), (6, 3), (7, 0)}


def test_branches_are_ranked_and_formatted_reversibly(spark):
    trap = "<s>[INST] x [/INST]</s> <\\s> [\\/INST]"
    rows = [(1, 1, None, "system", trap, 0.0), (1, 2, 1, "user", trap, 0.0), (1, 3, 2, "assistant", "worse", 1.0),
            (1, 4, 2, "assistant", trap, 2.0), (1, 5, 4, None, None, 0.0), (2, 1, 9, "user", "", None),
            (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0)]
    got = reply_trees.format_branches(spark.createDataFrame(
        rows, "conv_id long, message_id long, parent_id long, role string, text string, score double"))
    out = {r.conv_id: r for r in got.withColumn("turns", reply_trees.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in out[1].turns] == [("system", trap), ("user", trap), ("assistant", trap), ("", "")]
    assert [tuple(t) for t in out[2].turns] == [("user", "")] and set(out) == {1, 2}
    (start, end), = out[1].loss_spans
    assert out[1].formatted[end:].startswith("</s>") and out[1].formatted[:start].endswith(" [/INST]")


def test_every_branch_is_one_conversation(spark):
    rng = random.Random(6)
    # Made up: random reply trees, two in the same conversation, with many equal scores.
    rows = [(c, i, None if i in (0, 7) else rng.randrange(7 if i > 7 else 0, i), "user", f"m{i}", float(rng.randrange(2)))
            for c in range(4) for i in range(25)]
    known = {(c, i): (parent, score) for c, i, parent, _, _, score in rows}
    want = set()
    for c in range(4):
        paths = []
        for leaf in {i for i in range(25)} - {known[c, i][0] for i in range(25)}:
            path, at = [], leaf
            while at is not None:
                path, at = [at, *path], known[c, at][0]
            paths.append((-sum(known[c, i][1] for i in path), -len(path), leaf, path))
        want |= {(c, n, "".join(f"<s>[INST] m{i} [/INST]" for i in path)) for n, (*_, path) in enumerate(sorted(paths), 1)}
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    for branches in (None, 2):
        got = {(r.conv_id, r.branch, r.formatted) for r in reply_trees.format_branches(messages, branches).collect()}
        assert got == {w for w in want if branches is None or w[1] <= branches}


def test_counts_after_edits_equal_whole_counts(spark, texts):
    rng = random.Random(2)
    ranks = token_counts.read_ranks()
    encode = token_counts.encoding(ranks).encode_ordinary
    rows, want = [], {}
    for i, t in texts:
        text, edits = t or "", []
        for _ in range(4):
            a = rng.randint(0, len(text))
            b, new = min(len(text), a + rng.choice([0, 1, 500])), rng.choice(["", " ", "x", " two words", "\n\n"])
            edits.append((a, b, new))
            text = text[:a] + new + text[b:]
        rows.append((i, t, edits))
        want[i] = (len(encode(t or "")), len(encode(text)), len(text))
    docs = spark.createDataFrame([*rows, (900, "a b", None)], f"doc_id long, text string, edits {token_counts.EDITS}")
    got = {r.doc_id: tuple(r)[1:4] for r in token_counts.count_tokens_after_edits(docs, ranks).collect()}
    assert got == want | {900: (2, 2, 3)}


def test_quality_on_labels_it_has_not_seen(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        lines = [prose(rng, 12).capitalize() + "." for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:
            lines += [" | ".join(prose(rng, 20).split()) for _ in range(3)]
        rows.append((i, "\n".join(lines), int(i % 3 != 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.train_line_model(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), F.col("doc_id") < 150)
    unseen = line_quality.score_documents(docs.where("doc_id >= 150"), model).collect()
    assert np.mean([(r.quality_score >= 0.5) == r.quality for r in unseen]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n"), (3, "\n\n")], "doc_id long, text string")
    assert all(0 <= r.quality_score <= 1 for r in line_quality.score_documents(odd, model).collect())


def test_repeats_equal_brute_force(documents, texts):
    seen, want = set(), {}
    for i, t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        want[i] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]),
                   bytes(b for b, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in
           repeated_passages.remove_repeats(documents).collect()}
    assert got == want


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(5)
    rows = ["".join(rng.choices("0123456789.. --++()@@ab.c%4", k=rng.randint(0, 80))) for _ in range(4000)]
    finder = personal_data.AnchorFinder()
    for text in [*rows, "4111 1111 1111 1111", "a@b.c@d.e"]:
        found = [s for s in finder.spans(text) if s[0] == "email"]
        assert found == [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found = {s[1:] for s in finder.spans(text) if s[0] == "phone"}
        assert found == {m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                         if 10 <= len(re.sub(r"\D", "", m[0])) <= 15}
    docs = spark.createDataFrame([(1, "mail a.b@c.de now", 7), (2, None, 8)], "doc_id long, text string, pii_spans int")
    got = {r.doc_id: r.pii_redacted for r in personal_data.find_personal_data(docs).collect()}
    assert got == {1: "mail [EMAIL] now", 2: ""}


# All identifiers here are made up for the test or are published examples.
@pytest.mark.parametrize("text, secret", [
    ("IBAN: DE89 3704 0044 0532 0130 00 BIC X", "DE89 3704 0044 0532 0130 00"),
    ("iban GB82WEST12345698765432.", "GB82WEST12345698765432"),
    ("IBAN is GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 32"),
    ("IBAN: DE88 3704 0044 0532 0130 00", None),
    ("account number: 12345678901234", "12345678901234"),
    ("Account no. 1234-5678, opened", "1234-5678"),
    ("account: DE89 3704 0044 0532 0130 00", "DE89 3704 0044 0532 0130 00"),
    ('"account_number": "00123456"', "00123456"),
    ("account 2024-01-15 and account 1234567.89", None),
    ("account of 12 people", None),
    ("Passport: C01X00T47", "C01X00T47"),
    ("passport no. AB 1234567", "AB 1234567"),
    ("passport number is 123456789.", "123456789"),
    ("passport controls and passport holders", None),
    ("token: abcdef123456", "abcdef123456"),
    ("token: 12345678", None),
])
def test_each_cue_finds_its_own_identifiers(text, secret):
    spans = [text[start:end] for kind, start, end in personal_data.AnchorFinder().spans(text) if kind == "secret"]
    assert spans == ([secret] if secret else [])


def test_ids_equal_those_of_the_tokenizers_library(documents, texts):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole.no_padding()
    whole.no_truncation()
    rows = bpe.encode_documents(documents, bpe.tokenizer_text()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = whole.encode(texts[r.doc_id][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == whole.decode(ids, skip_special_tokens=False)


def test_every_character_is_normalized_like_the_tokenizers_library():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole.no_padding()
    whole.no_truncation()
    codec = bpe.ForcedBoundaryBpe(bpe.tokenizer_text(), bpe.word_patterns())
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["a" + " a".join(characters[at:at + 4096]) for at in range(0, len(characters), 4096)]
    for text, (ids, _) in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_cleaning_tells_rows_apart_that_share_or_lack_an_id(spark, tmp_path):
    rng = random.Random(21)
    a, b, c, d, item = (prose(rng, 40) for _ in range(5))
    schema = "doc_id long, text string"
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (3, d)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, schema), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (3, c), (3, d)])
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, a + " " + item), (None, b), (3, c), (3, item)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, schema), str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, b), (3, c)])


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (language_model.score_texts(none, F.lit(False)), jaccard_join.near_duplicate_groups(none),
                   decontamination.find_items(none, items), repeated_passages.remove_repeats(none),
                   personal_data.find_personal_data(none), bpe.encode_documents(none, bpe.tokenizer_text())):
        assert result.count() == 0


def test_long_runs_of_digits_take_linear_time():
    finder = personal_data.AnchorFinder()
    for sign in ("7", "7.", "7 "):
        assert {kind for kind, _, _ in finder.spans(sign * 400_000)} <= {"ip"}
    assert finder.spans("9" * 300_000 + " 10.0.0.1 77.1.2.3.4") == [("ip", 300_001, 300_009), ("ip", 300_010, 300_018)]
