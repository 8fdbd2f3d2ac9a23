"""Corpus operators against brute-force versions, exact round trips and held-out labels."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm import bpe, fingerprints, language, licenses, minhash, packing, pages, quality, queries, repeats, shards
from keelson.llm.scratch import scratch_path

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_ENDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORD = re.compile("[^\x20\x09-\x0D]+")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, width):
    words = WORD.findall(folded(text))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def library_ids(path, text):
    return np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, dtype="<u4")


def test_quality_counts_match_a_plain_count(docs, texts):
    got = by_id(quality.document_quality(docs))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, text
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        assert row.base_failed == failed and not (failed and row.kept)


def test_quality_measures_each_text_once(docs, monkeypatch):
    calls, measure = [], quality.text_measures
    monkeypatch.setattr(quality, "text_measures", lambda *args: calls.append(args) or measure(*args))
    good = {r["doc_id"] for r in quality.document_quality(docs).where("kept").collect()}
    calls.clear()
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == good
    assert len(calls) == 1


def test_quality_limits_follow_their_group(spark):
    # Made-up texts: in source "code" every text is full of symbols, so symbols are no fault there.
    words = [f"w{k}" for k in range(40)]
    rows = [(i, ("% " if i % 2 else " ").join(words[i % 7:]), "en", "code" if i % 2 else "news", 0) for i in range(600)]
    rows.append((1000, "% ".join(words), "en", "news", 0))
    got = by_id(quality.document_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")))
    assert not got[1000].kept
    assert all(r.kept for i, r in got.items() if i != 1000)


def test_keep_good_returns_the_rows_unchanged(docs, empty):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert kept.exceptAll(docs).isEmpty()
    assert quality.keep_good(empty).isEmpty()


def test_token_files_round_trip_and_single_reads(spark, docs, texts, empty):
    path = scratch_path(spark, "token-test")
    shards.write_token_shards(docs, BYTE_LEVEL, path)
    start = 0
    got = by_id(shards.read_token_shards(spark, path))
    for i, text in enumerate(texts):
        want = np.append(library_ids(BYTE_LEVEL, text), 0).astype("<u4").tobytes()
        assert (got[i].start, got[i].n_tokens, bytes(got[i].ids)) == (start, len(want) // 4, want)
        start += len(want) // 4
    assert set(by_id(shards.read_token_shards(spark, path, [2, 7]))) == {2, 7}
    assert shards.token_file_digests(empty, BYTE_LEVEL).isEmpty()


def test_token_ids_are_read_back_without_a_shuffle(spark, docs):
    path = scratch_path(spark, "token-plan")
    shards.write_token_shards(docs, BYTE_LEVEL, path)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        plan = shards.read_token_shards(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan


def test_a_damaged_frame_is_noticed():
    data = bytearray(shards.build_shard([(1, b"abcd" * 9), (2, b"efgh" * 9)]))
    assert [x[0] for x in shards.read_shard(bytes(data))] == [1, 2]
    data[int(shards.seek_table(bytes(data))["packed"][0]) - 1] ^= 1
    with pytest.raises(Exception):
        list(shards.read_shard(bytes(data)))


def test_minimum_cut_is_least_of_all_labellings():
    rng = random.Random(3)
    for _ in range(40):
        n = rng.randint(1, 7)
        gains = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(keep, gains=gains, edges=edges):
            return sum(abs(g) for g, k in zip(gains, keep) if (g > 0) != k) + sum(w for a, b, w in edges if keep[a] != keep[b])

        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert cost(pages.minimum_cut(gains, edges)) == pytest.approx(best)


def test_main_text_of_a_page(spark):
    # A made-up page with the usual furniture, unclosed tags and character references.
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Site</a> Daily news</header>"
        "<div id='cookie-notice'><p>We use cookies to make this long notice even longer than it has to be.</p></div>"
        "<div class=content><h1>Title</h1><p>A first   paragraph that is long enough, with a <a href=x>link</a>.<p>Caf&eacute; &lt;b&gt;"
        "<form>Sign up<input></form><script>var t='</p>';</script><aside>Related: one, two</aside><p>Last</div>"
        "<section class='comments'><p>What a great article, I enjoyed reading it from start to end.</p></section><footer>&copy; us</footer>"
    )
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", html)]
    got = {r.page_id: r for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "Title\nA first paragraph that is long enough, with a link.\nCafé <b>\nLast" == got[5].text
    assert [got[k].text for k in (2, 3, 4)] == ["", "", ""] and got[1].n_chars == len(got[1].text)


@pytest.mark.parametrize("wrapper", ["<body class='has-sidebar'>", "<body class='no-comments'><div id=page class='with-sidebar social'>"])
def test_boilerplate_names_on_page_wrappers_do_not_hide_the_article(wrapper):
    # A made-up page whose comments are longer than its article.
    story = "The boat left the harbour at dawn and came back with a full set of soundings."
    comment = "I have been reading this site for many years and I always enjoy the reports."
    html = (
        f"<html>{wrapper}<p>Skip to content</p><nav><a href=/>Home</a></nav><article><h1>Survey</h1><p>{story}<p>{story}</article>"
        f"<div class=sidebar><p>{comment}</div><div class=comments>{f'<p>{comment}' * 5}</div><footer>The owners of this site</footer>"
    )
    text = pages.main_text(html)
    assert f"Survey\n{story}\n{story}" in text and comment not in text and "owners" not in text


def test_bpe_equals_the_library(docs, texts, empty):
    library = Tokenizer.from_file(WORD_ENDS)
    got = by_id(bpe.encoding_digests(docs, WORD_ENDS))
    for i, text in enumerate(texts):
        ids = library_ids(WORD_ENDS, text)
        decoded = library.decode(ids.tolist(), skip_special_tokens=False).encode()
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (
            len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()
        )
    assert bpe.encoding_digests(empty, WORD_ENDS).isEmpty()


def test_bpe_on_random_strings():
    rng, codec, library = random.Random(1), bpe.BpeCodec(WORD_ENDS), Tokenizer.from_file(WORD_ENDS)
    parts = ["a", "aaa", " ", "\n", "\x1c", "\x85", "<|endoftext|>", "'s", "Don't", "12", "É", "é", "!?", "世", "ΑΣ", "İ", "nownow"]
    batch = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    assert [x.tolist() for x in codec.encode(batch)] == [e.ids for e in library.encode_batch(batch, add_special_tokens=False)]


@pytest.mark.parametrize("length", [40, 41, 400])
def test_repeats_match_every_window_compared(docs, texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    got = by_id(repeats.repeat_digests(docs, length))
    for i, text in enumerate(data):
        gone = {k for s in range(len(text) - length + 1) if count[text[s:s + length]] > 1 for k in range(s, s + length)}
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        runs = sum(k - 1 not in gone for k in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(text), len(gone), runs)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_a_core_shared_by_many_is_counted_with_the_same_result(spark):
    # Made-up texts that share a footer shorter than the passage length; some of them share more.
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    footer, before, after = noise(90), noise(30), noise(30)
    rows = [(i, noise(60) + (before[i % 30:] if i % 3 else "") + footer + (after[:i % 31] if i % 2 else "") + noise(60)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc long, text string")
    count = Counter(t[i:i + 100] for _, t in rows for i in range(len(t) - 99))
    want = {i: w for i, t in rows if (w := {k for k in range(len(t) - 99) if count[t[k:k + 100]] > 1})}
    for collection in (5, 40_000):
        spans = {r.doc: r.spans for r in repeats.repeated_spans(docs, 100, collection).collect()}
        assert {i: {k for s in own for k in range(s.start, s.start + s.n)} for i, own in spans.items()} == want
    assert 0 < len(want) < len(rows)


def test_cut_texts_keep_rows_and_columns(docs, empty):
    out = repeats.without_repeats(docs, 40)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert repeats.without_repeats(empty).isEmpty()


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    sets = [shingles(t, 5) for t in texts]
    lowest = list(range(len(sets)))
    for _ in sets:
        for a, b in itertools.combinations(range(len(sets)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = by_id(minhash.near_duplicate_classes(docs))
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(lowest))
    assert all(r.n_shingles == len(sets[i]) and r.kept == (lowest[i] == i) for i, r in got.items())
    assert len(set(lowest)) < len(lowest)
    assert minhash.keep_first(docs).columns == docs.columns and minhash.keep_first(empty).isEmpty()


def test_signatures_of_small_sets_pass_at_the_threshold(spark):
    hashes = np.random.default_rng(6).integers(0, 1 << 63, 1500, dtype=np.uint64)
    whole = minhash._packed_bits(minhash._minima(hashes, np.arange(0, 1500, 5), minhash.LONG)).view(np.int64)
    part = minhash._packed_bits(minhash._minima(np.delete(hashes, np.s_[::5]), np.arange(0, 1200, 4), minhash.LONG)).view(np.int64)
    pairs = spark.createDataFrame(list(zip(whole.tolist(), part.tolist())), "a array<long>, b array<long>")
    assert pairs.where(~minhash.may_reach(80, F.col("a"), F.col("b"), minhash.LONG)).isEmpty()


def test_keep_first_tells_rows_with_one_id_apart(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(30)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, a), (None, "only here"), (None, "only here")]
    kept = minhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in kept) == [(0, "only here"), (1, a), (2, b), (3, c)]


def test_a_large_group_of_variants_stays_one_component(spark):
    # Made-up copies that each change other words, so few of them resemble the first one most.
    rng = random.Random(2)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for i in range(150):
        own = list(words)
        for k in rng.sample(range(400), 6):
            own[k] = f"x{i}y{k}"
        rows.append((i, " ".join(own)))
    got = by_id(minhash.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    sets = [shingles(t, 5) for _, t in rows]
    lowest = list(range(len(sets)))
    for _ in range(6):
        for a, b in itertools.combinations(range(len(sets)), 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert [got[i].component_id for i in range(150)] == lowest


def test_language_on_held_out_documents(spark, small_dir, docs, empty):
    stored = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    held_out = language.held_out(F.col("doc_id"))
    predicted = by_id(language.identify_language(stored, stored.where(~held_out)))
    truth = by_id(stored.where(held_out & F.col("lang").isNotNull()).select("doc_id", "lang"))
    right = sum(predicted[i].lang_pred == r.lang for i, r in truth.items())
    assert right >= 0.95 * len(truth)
    odd = by_id(language.identify_language(docs, stored))
    assert all(odd[r.doc_id].lang_pred == "und" for r in docs.where("text is null or not text rlike '[a-z]'").collect())
    assert language.identify_language(docs, empty).where("lang_pred != 'und'").isEmpty()
    assert language.keep_identified(docs).columns == docs.columns and language.keep_identified(empty).isEmpty()


def test_license_phrases_and_notices(spark, docs, empty):
    rows = [
        (1, "Text. Licensed under CC-BY 4.0, all  rights\nreserved; cc by."), (2, "Released under the MIT License."), (3, None),
        (4, "The general public may license nothing, version 3."), (5, "GNU General Public License, version 3."), (5, "no licence here"),
    ]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", F.desc("n_base")).collect()
    assert [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got] == [
        (1, 12, 3, 3, 10, "cc-by,reserved", "cc-by,cc-by-4.0,reserved"), (2, 5, 0, None, None, "", "mit"), (3, 0, 0, None, None, "", ""),
        (4, 8, 0, None, None, "", ""), (5, 6, 1, 1, 1, "gpl", "gpl,gpl-3.0"), (5, 3, 0, None, None, "", ""),
    ]
    assert licenses.scan_licenses(docs).count() == docs.count() and licenses.scan_licenses(empty).isEmpty()


def test_a_rare_licence_word_does_not_hide_a_common_notice(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [(i, notice) for i in range(400)] + [(400, notice + " Some Affero code is linked."), (401, "Nothing here.")]
    got = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].labels for i in (0, 400, 401)] == ["apache-2.0", "apache-2.0", ""]


def test_fingerprints_of_edits(docs, texts, empty):
    got = by_id(fingerprints.fingerprint_neighbours(docs))
    assert len(got) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        half, following = len(text) // 2, texts[i - 1] or ""
        edited = text[:len(text) - half] + following[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, got[i].near_edited), (following, got[i].near_next)):
            a, b = shingles(text, 5), shingles(other, 5)
            assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.16 if len(a | b) > 128 else 1e-9)
    assert bytes(got[0].fingerprint) == bytes(got[40].fingerprint)
    assert fingerprints.fingerprint_neighbours(empty).isEmpty()


def test_stored_fingerprints_are_hex_text(spark, small_dir):
    row = queries.fingerprints_of_edits(spark, small_dir).where("doc_id = 1").first()
    text = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).where("doc_id = 1").first().text
    assert row.fingerprint == fingerprints.sketches([text or ""])[0].tobytes().hex()
    assert isinstance(row.edited_fingerprint, str)


def test_sketches_merge_and_estimate(texts):
    long = max((t or "" for t in texts), key=len).split()
    whole, head, tail = fingerprints.sketches([" ".join(x) for x in (long, long[:2004], long[2000:])])
    assert (fingerprints.merge(head, tail) == whole).all()
    assert fingerprints.distinct(whole) == pytest.approx(len(long), rel=0.3)
    assert fingerprints.containment(head, whole) > 0.75 and fingerprints.resemblance(head, whole) == pytest.approx(0.5, abs=0.15)


def test_packing_is_complete_gapless_and_tight(docs, texts, empty):
    rows = packing.pack_documents(docs, BYTE_LEVEL, capacity=128).collect()
    ids = {i: np.append(library_ids(BYTE_LEVEL, t), 0).astype("<u4") for i, t in enumerate(texts)}
    pieces, bins = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        bins.setdefault(r.sequence_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
    for i, own in pieces.items():
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids[i]) and all(r.length == 128 for r in own[1:])
    for own in bins.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 128
    assert set(pieces) == set(ids) and len(bins) <= 1.05 * sum(map(len, ids.values())) / 128 + 1
    assert packing.pack_documents(empty, BYTE_LEVEL).isEmpty()


def test_crossover_never_loses_an_item():
    sizes = np.random.default_rng(4).integers(1, 100, 300)
    labels = packing.evolve(sizes, [], seed=1, capacity=128, children=30)
    fills = np.bincount(labels, weights=sizes)
    assert fills.max() <= 128 and (fills > 0).all() and len(fills) <= 1.03 * sizes.sum() / 128 + 1


def test_rows_with_any_column_names_pass_the_filters(spark, texts):
    names = ["row", "node", "shared", "later", "_node", "_shared", "_later", "_row", "max_symbol_share", "lettered"]
    rows = [(i, t, "en", "a", *range(len(names))) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` long" for n in names))
    for keep in (quality.keep_good, language.keep_identified, minhash.keep_first):
        kept = keep(docs)
        assert kept.columns == docs.columns
        assert all(list(r)[4:] == list(range(len(names))) for r in kept.collect())


def test_quotes_outside_values_do_not_swallow_the_page():
    good = "A long paragraph of the article that goes on for a while, with several words and a full stop."
    page = f"<html><body><article><p title=it's class=x>{good}</p><p data-x = 'a > b' don't>{good}</p></article><nav><a href='/'>Home</a></nav></body></html>"
    assert pages.main_text(page) == f"{good}\n{good}"


def test_very_long_pages_take_time_in_proportion():
    good = "A long paragraph of the article that goes on for a while, with several words and a full stop."
    page = "<body><article>" + f"<p>{good}</p><p>Short</p>" * 25_000 + "</article></body>"
    start = time.process_time()
    assert pages.main_text(page).count(good) == 25_000
    assert time.process_time() - start < 30
