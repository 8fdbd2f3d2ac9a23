"""Importance resampling, the filter audit and online packing against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm import audit, resampling, windows
from keelson.llm.tokens import WordEncoder

WORD_ENDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [" ".join(pair) for pair in zip(words, words[1:])]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def test_scores_match_a_plain_count(spark, docs, texts):
    target = spark.createDataFrame([(texts[2],), (texts[7],), (None,)], "text string")
    corpus = Counter(bucket(f) for t in texts for f in features(t))
    wanted = Counter(bucket(f) for t in (texts[2], texts[7]) for f in features(t))
    s_all, t_all = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
    want = {}
    for i, text in enumerate(texts):
        own = features(text)
        weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-score, i) for i, (n, _, score) in want.items() if n >= 39)
    ranks = {i: k for k, (_, i) in enumerate(able[:25 * len(able) // 100], 1)}
    got = {r.doc_id: r for r in resampling.importance_scores(docs, target).collect()}
    assert {i: (r.n_features, r.weight, r.score) for i, r in got.items()} == want
    assert {i: r.rank for i, r in got.items() if r.rank} == ranks


def test_drawn_documents_resemble_the_target(spark):
    # Made-up texts: a fifth speak of ships, the target does so too.
    ships, farms = [f"ship{k}" for k in range(50)], [f"farm{k}" for k in range(50)]
    rows = [(i, " ".join((ships if i % 5 == 0 else farms)[(i * 7 + k) % 50] for k in range(30)), "x") for i in range(500)]
    target = spark.createDataFrame([(" ".join(ships),)], "text string")
    drawn = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string, rank string"), target, percent=10)
    assert drawn.columns == ["doc_id", "text", "rank"]
    found = drawn.collect()
    # A blind draw would hold ten of them.
    assert len(found) == 50 and sum(r.text.startswith("ship") for r in found) > 30


def test_repeated_rows_and_empty_tables_are_scored(spark, docs, empty):
    none = spark.createDataFrame([], "text string")
    assert resampling.importance_scores(empty, docs.select("text")).count() == 0
    twice = resampling.importance_scores(docs.union(docs), none)
    assert twice.count() == 2 * docs.count()
    ranks = [r["rank"] for r in twice.where("rank is not null").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def failures(rows):
    """Mask of failed filters by row, counted plainly."""
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, part in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        failed = (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search("[#$%&*|]", text)), i > first[text],
        )
        yield i, part or "", "".join(f for f, bad in zip("ABCDE", failed) if bad)


def test_audit_matches_filters_applied_in_turn(spark, docs, texts):
    rows = [(i, t, ("en", "fr", None)[i % 3]) for i, t in enumerate(texts)] + [(900 + k, texts[-1], "en") for k in range(30)]
    more = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 920, 3)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    want, removals = {}, Counter()
    masks = list(failures(rows))
    for part in ("en", "fr", ""):
        own = {i: m for i, p, m in masks if p == part}
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in own[i]}
                redundant = sum(f in m for i, m in own.items() if i not in left)
                left -= gone
                removals[part, f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(m == f for m in own.values()),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone),
                ]
    got = audit.filter_audit(more, table).collect()
    assert len(got) == len(want) == 3 * 600
    for r in got:
        assert list(r[3:9]) == want[r.part, r.filter_order, r.step], r
        assert r.shapley == removals[r.part, r.filter_order[r.step - 1]]


def test_sketch_never_clears_a_repeated_text(spark):
    rng = np.random.default_rng(4)
    hashes = rng.integers(-(1 << 63), (1 << 63) - 1, 30_000)
    hashes[:2000] = hashes[2000:4000]
    hashes[-3000:] = hashes[0]
    frame = spark.createDataFrame([(int(h),) for h in hashes], "hash long").repartition(5)
    cells = 1 << 19
    sketch = spark.sparkContext.broadcast(audit.repeat_sketch(frame, cells))
    possible = {r.hash for r in frame.where(audit.maybe_repeated(sketch, cells, F.col("hash"))).collect()}
    values, counts = np.unique(hashes, return_counts=True)
    assert set(values[counts > 1].tolist()) <= possible
    assert len(possible) < (counts > 1).sum() + 0.05 * len(values)


def test_audit_of_odd_tables(spark, docs, empty):
    labels = spark.createDataFrame([(None, None, None), (1, 1, None), (1, 0, 1)], "doc_id long, quality int, toxic int")
    assert audit.filter_audit(empty, labels).count() == 0
    rows = spark.createDataFrame([(1, "a", None), (1, "a", None), (None, "a", None), (2, None, None), (3, "", None)], "doc_id long, text string, lang string")
    masks = sorted((r.doc_id or 0, r.mask) for r in audit.filter_failures(rows).collect())
    assert masks == [(0, 1), (1, 1), (1, 1), (2, 1), (3, 17)]


def check_windows(rows, texts, capacity):
    """Every id in exactly one place, no gap, and no sequence that needs padding."""
    tokenizer = Tokenizer.from_file(WORD_ENDS)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        own = sorted(pieces.pop(i), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == ids
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids) // 4}
    assert not pieces
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
    fills = [sum(r.length for r in own) for own in sequences.values()]
    assert all(n & (n - 1) == 0 and n <= capacity for n in fills)
    assert sum(n < capacity for n in fills) < capacity.bit_length()


def test_windows_hold_every_token_without_padding(docs, texts, monkeypatch):
    check_windows(windows.pack_online(docs, WORD_ENDS).collect(), texts, 2048)
    # Small windows, and open ones merged over several rounds.
    monkeypatch.setattr(windows, "MERGED", 2)
    check_windows(windows.pack_online(docs.repartition(7), WORD_ENDS, capacity=64, keep=3).collect(), texts, 64)


def test_windows_of_odd_tables(spark, empty):
    assert windows.pack_online(empty, WORD_ENDS).count() == 0
    rows = spark.createDataFrame([(None, None), (5, "ab"), (5, "ab")], "doc_id long, text string")
    packed = windows.pack_online(rows, WORD_ENDS).collect()
    # Five tokens make sequences of four and one.
    assert sum(r.length for r in packed if r.doc_id == 5) == 4 and len({r.sequence_id for r in packed}) == 2


def test_best_fit_keeps_documents_whole():
    packer = windows.OpenWindows(capacity=8, keep=2)
    for doc_id, size in enumerate((5, 6, 2, 3, 4)):
        packer.add((doc_id, 0, bytes(4 * size), size))
    assert [[p[0] for p in w] for w in packer.full] == [[1, 2], [0, 3]]
    assert packer.room == [4]


def test_word_encoder_equals_the_library(texts):
    rng = random.Random(3)
    alphabet = ["a", "B", "é", "É", "Σ", "İ", "1", "½", "²", "世", "'s", "'", ".", ",", "$", "<|endoftext|>", "<|", "|>", "-", "e\u0301", "\u0338", "=", " ", "\n", "\x1c", "\x85", "\u3000", "ǅ"]
    odd = ["".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(20_000)]
    whole = [t or "" for t in texts] + odd
    library = Tokenizer.from_file(WORD_ENDS).encode_batch(whole, add_special_tokens=False)
    got = WordEncoder(WORD_ENDS).encode(whole)
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in got] == [e.ids for e in library]
