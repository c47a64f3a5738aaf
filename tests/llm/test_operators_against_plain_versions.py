"""Corpus operators against plain versions of what they compute, on small rows made up for the tests.

Words are drawn from small vocabularies, so that copies, shared passages and ties are common.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from helpers import plan_text
from localpulse.llm import decontamination, licenses, line_dedup, near_duplicates, packing, quality, sharding, toxicity, warc
from localpulse.llm.fingerprints import EMPTY, fingerprint, likeness, version_fingerprints, with_fingerprint

SCHEMA = "doc_id long, text string, source string, n_chars long"


def _documents(spark, texts, extra=()):
    rows = [(i, t, f"site{i % 12}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + list(extra), SCHEMA)


def _prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def _words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 40)  # so that the large group needs several blocks
    rng = random.Random(3)
    texts = [None, "", " \t", "One two", "one TWO", "é", "É"]
    for size in (1, 2, 5, 90):
        base = _prose(rng, 120, 5000).split()
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(10)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            texts += [" ".join(copy)] * rng.choice([1, 1, 3])
    texts.append(_prose(rng, 30_000, 9000))
    documents = _documents(spark, texts, [(3, "One two", "site1", 7), (None, "One two", "site1", 7)])
    found = near_duplicates.near_duplicates(documents, words=4)
    got = {r.doc_id: r for r in found.collect()}

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert found.count() == len(texts) + 2 and got[None].kept and got[None].component_id is None
    kept = near_duplicates.drop_near_duplicates(documents, words=4)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group))


def test_near_duplicate_chains_over_many_blocks(spark, monkeypatch):
    """Texts that overlap with their neighbours only: most are linked to the smallest document by way of others."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 15)
    starts = [8 * i for i in range(90)] + [8 * i + 40 for i in range(90, 150)]  # 87 % alike, but 44 % at the gap
    ids = np.random.default_rng(5).permutation(len(starts)).tolist()
    rows = [(i, " ".join(f"w{n}" for n in range(start, start + 120))) for i, start in zip(ids, starts)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = {i: min(ids[:90]) for i in ids[:90]} | {i: min(ids[90:]) for i in ids[90:]}
    assert {r.doc_id: r.component_id for r in found.collect()} == expected


def test_near_duplicates_made_of_common_passages_share_a_cluster(spark, monkeypatch):
    """With a single table key, every two near-duplicates that have it are connected, whatever else has it."""
    monkeypatch.setattr(near_duplicates, "HALF_KEYS", 1)
    rng = random.Random(11)
    passages = [[f"p{p}w{i}" for i in range(40)] for p in range(16)]
    texts = []
    for _ in range(500):
        words = sum(rng.sample(passages, 3), [])
        edited = list(words)
        edited[rng.randrange(10, 110)] = f"x{rng.randrange(9999)}"
        texts += [" ".join(words), " ".join(edited)]
    ids = rng.sample(range(10_000), len(texts))
    signed = near_duplicates.signatures(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string"), 5)
    clusters = near_duplicates.connected_components(near_duplicates._cluster_links(signed), "id", "leader")
    cluster = {r.node: r.component for r in clusters.collect()}
    key = {r.id: tuple(r.half_keys[:2]) for r in signed.collect()}
    pairs = [(a, b) for a, b in zip(ids[::2], ids[1::2]) if key[a] == key[b]]
    assert len(pairs) > 250 and [p for p in pairs if cluster.get(p[0], p[0]) != cluster.get(p[1], p[1])] == []


def test_benchmark_passages_match_a_search_of_every_window(spark):
    rng = random.Random(5)
    items = [_prose(rng, n) for n in (30, 25, 10, 9, 6, 3, 1)] + [None, "", "...", _prose(rng, 12, 3)]
    items.append(items[0])
    texts = [None, "", "?!"]
    for _ in range(120):
        item = rng.choice(items) or ""
        words = item.split()
        start = rng.randrange(max(1, len(words)))
        texts.append(" ".join([_prose(rng, rng.randrange(20)), *words[start : start + rng.randrange(25)], _prose(rng, 5, 3)]).upper())
    texts.append(_prose(rng, 30_000) + " " + items[1])
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id long, text string, n_words int")
    got = {r.doc_id: r for r in decontamination.find_benchmark_passages(_documents(spark, texts), benchmark).collect()}
    windows = collections.defaultdict(set)
    for i, words in enumerate(map(_words, items)):
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[at : at + size])].add(str(i))
    for i, words in enumerate(map(_words, texts)):
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[at : at + size])):
                    found |= ids
                    hit |= set(range(at, at + size))
        assert (got[i].n_words, got[i].n_hit, got[i].items, got[i].contaminated) == (len(words), len(hit), sorted(found), bool(hit))
    empty = decontamination.find_benchmark_passages(_documents(spark, texts), benchmark.limit(0))
    assert empty.where("contaminated").count() == 0 and empty.count() == len(texts)


def test_licence_names_match_a_word_search(spark):
    rng = random.Random(7)
    vocabulary = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "MIT License", "CC-BY", "x", "Apache License"]
    texts = [None, "", "mit", "License. MIT"] + [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(150)]
    notice = "Foo. Licensed under the Apache License, Version 2.0 today"
    got = {r.doc_id: r for r in licenses.scan_licenses(_documents(spark, [*texts, notice])).collect()}
    for i, words in enumerate(map(_words, texts)):
        places = [
            (at, label) for name, label in licenses.NAMES.items() for at in range(len(words))
            if words[at : at + len(name.split())] == name.split()
        ]
        assert [tuple(p) for p in got[i].names] == sorted(places) and got[i].n_words == len(words)
    assert [n.label for n in got[len(texts)].notices] == ["apache-2.0"] and got[len(texts)].notices[0].match == pytest.approx(1)


def test_pieces_hold_what_the_tokenizer_gives(spark):
    """Every script, special tokens and very long runs; needs the folder of public tokenizers that TOKENIZER_DIR names."""
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    rng = random.Random(8)
    scripts = ["abcdefgh .,'", "ABC def 0123", "éßñ øå", "漢字かな。", "приве т", "😀🏽\u200d ", "\t\n\r \u00a0\u3000", "<|endoftext|>"]
    texts = ["".join(rng.choices(rng.choice(scripts) + rng.choice(scripts), k=rng.randrange(400))) for _ in range(300)]
    texts += ["a<|endoftext|>b", None, "", "a" + " " * 2_000_000 + "b", "\n" * 1_100_000 + "<|endoftext|>z", "x" * 300_000]
    reader = tokenizers.Tokenizer.from_file(f"{path}.json")
    got = collections.defaultdict(dict)
    for row in packing.token_pieces(_documents(spark, texts), f"{path}.tiktoken").collect():
        assert row.length == len(row.ids) // 4 <= 1024 and (row.length == 1024 or row.piece == 0)
        got[row.doc_id][row.start] = np.frombuffer(row.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        expected = reader.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert sum((got[i][start] for start in sorted(got[i])), []) == expected


def test_packing_keeps_columns_with_any_name(spark):
    rows = spark.createDataFrame([(7, 3, 1, 2, 9)] * 3, "length int, size int, task int, piece int, sequence_id int")
    got = packing.pack(rows, 10).collect()
    assert [(r.length, r.size, r.task, r.piece, r.sequence_id, r.offset) for r in sorted(got)] == [(7, 3, 1, 2, i, 0) for i in range(3)]


def test_rows_are_judged_by_their_own_text(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = [(1, passage, "a", 1), (1, "clean", "a", 1), (None, f"so {passage}", "a", 1), (None, "clean too", "a", 1), (2, None, "a", 1), (3, "", "a", 1)]
    kept = decontamination.drop_contaminated(spark.createDataFrame(rows, SCHEMA), benchmark)
    assert {r.text for r in kept.collect()} == {"clean", "clean too", None, ""} and kept.count() == 4


def test_packing_is_gapless_and_as_tight_as_plain_best_fit(spark):
    rng = random.Random(9)
    lengths = [rng.choice([rng.randrange(1, 101), 100, 33, 50, 7]) for _ in range(700)]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate([*lengths, None, 0, 101])], "id int, length long").repartition(5)
    got = packing.pack(rows, 100).collect()
    sequences = collections.defaultdict(list)
    for row in got:
        if row.length is None or not 1 <= row.length <= 100:
            assert row.sequence_id is None and row.offset is None
        else:
            sequences[row.sequence_id].append((row.offset, row.length))
    free = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in free if r >= n]
        if fitting:
            free.remove(min(fitting))
        free.append((min(fitting) if fitting else 100) - n)
    assert len(got) == 703 and len(sequences) == len(free)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert packing.pack(rows.limit(0), 100).count() == 0


def test_warc_round_trip_with_records_inside_payloads(spark, scratch):
    trap = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up to look like a record
    html = ["<p>a</p>", "", None, "é\r\n\r\n", trap, "x" + trap * 3 + "WARC/1.1\r\n", "<p>a</p>", trap, "b" * 300_000, "\r\n"]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nx", h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, size int")
    warc.write_warc(pages.repartition(3), f"{scratch}/archive")
    got = {r.record_id: r for r in warc.read_warc(spark, f"{scratch}/archive").collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        row = got[f"<urn:page:{i}>"]
        last = max(j for j, other in enumerate(html) if (other or "") == (text or ""))
        assert row.record_type == ("response" if last == i else "revisit")
        assert row.refers_to == (None if last == i else f"<urn:page:{last}>")
        assert bytes(row.payload) == (b"" if last != i else (text or "").encode())
        assert len(row.payload_digest) == 32


def test_archives_of_the_older_version(spark, scratch):
    record = "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{}>\r\nContent-Length: {}\r\n\r\nX: y\r\n\r\n{}\r\n\r\n"
    with open(f"{scratch}/old.warc", "w", newline="") as archive:  # made up, in the older form
        archive.writelines(record.format(i, 8 + len(text), text) for i, text in enumerate(["one", "WARC/1.0\r\n", ""]))
    got = warc.read_warc(spark, f"{scratch}/old.warc", "1.0").orderBy("record_id").collect()
    assert [(r.record_id, bytes(r.payload)) for r in got] == [("<urn:0>", b"one"), ("<urn:1>", b"WARC/1.0\r\n"), ("<urn:2>", b"")]
    with pytest.raises(PythonException, match="does not start with a record"):
        warc.read_warc(spark, f"{scratch}/old.warc")


def test_shards_stay_within_the_limit_and_split_no_further_than_needed(spark):
    texts = ["x" * (i % 97) for i in range(600)] + ["y" * 5000, None]
    got = sharding.assign_shards(_documents(spark, texts, [(1, "z" * 90, "s", 1)] * 200), limit=2000).collect()
    sizes = collections.Counter()
    for row in got:
        sizes[row.shard] += row.text_bytes
    assert len(got) == 802 and all(sizes[r.shard] == r.shard_bytes and len(r.shard) == r.shard_bits for r in got)
    members = collections.Counter(r.shard for r in got)
    assert all(size <= 2000 or members[shard] == 1 for shard, size in sizes.items())
    for shard in sizes:
        parent = sum(n for other, n in sizes.items() if other.startswith(shard[:-1]))
        assert not shard or parent > 2000
    assert sharding.assign_shards(_documents(spark, ["a"]).limit(0)).count() == 0


def test_boilerplate_goes_from_all_but_its_first_document(spark):
    texts = [f"own text number {i} is long enough to count\nShared  line\nmore of {i} which is also kept here" for i in range(24)]
    texts += ["Shared  line", None, "", "\n\n"]
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(_documents(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[24].text == "Shared  line" and got[25].text is None and got[26].text == ""
    assert all(got[i].text == texts[i].replace("Shared  line\n", "") and got[i].removed_lines == 1 for i in range(1, 24))
    few = line_dedup.remove_boilerplate(_documents(spark, texts), least_sites=13)
    assert few.where("removed_lines > 0").count() == 0


def test_boilerplate_goes_from_pages_with_little_text_of_their_own(spark):
    shared = ["A notice that is much longer than the page", "Another notice of that kind, and longer still"]
    texts = ["\n".join([shared[0], f"page {i}", " ", shared[1]]) for i in range(24)] + ["\n".join([*shared, " "])]
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(_documents(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[0].removed_lines == 0
    assert all(got[i].text == f"page {i}\n " and got[i].removed_lines == 2 for i in range(1, 24))
    assert got[24].text == texts[24] and got[24].removed_lines == 0  # nothing but repeated lines


def test_long_passages_need_few_sites(spark):
    passages = {n: " ".join(f"passage{n}word{i}" for i in range(51)) for n in range(2, 10)}  # by number of sites
    short = " ".join(f"somewhat-shorter-passage{i}" for i in range(49))
    rows = [
        (100 * n + site, f"Page {n} {site}\n{passage}\n{n} {short}", f"site{site}", 0)
        for n, passage in passages.items() for site in range(n)
    ]
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, _, _ in rows:
        n, site = divmod(doc_id, 100)
        repeated = n >= 3 and site > 0
        assert got[doc_id].text == (text.replace(passages[n] + "\n", "") if repeated else text)
        assert got[doc_id].removed_lines == repeated


def test_fingerprints_recognise_edits(spark):
    rng = random.Random(1)
    one, two = _prose(rng, 600, 3000), _prose(rng, 600, 3000)
    rows = spark.createDataFrame([(one, one[:2400] + two[:1200]), (None, ""), (one, two)], "text string, other string")
    marked = with_fingerprint(rows, "text", "a")
    got = [r.near for r in with_fingerprint(marked, "other", "b", {"near": ("a", "b")}).collect()]
    # Unrelated texts still share short phrases, such as "w1".
    assert 0.3 < got[0] < 0.9 and got[1] == 1.0 and got[2] < got[0] - 0.2
    assert fingerprint(one) == fingerprint(one) != fingerprint(two) and fingerprint(None) == fingerprint("") == EMPTY


def test_fingerprints_recognise_edits_of_texts_without_blanks():
    rng = random.Random(4)
    words = ["".join(chr(rng.randrange(0x4E00, 0x5200)) for _ in range(rng.randrange(1, 4))) for _ in range(300)]
    one, two = ("".join(rng.choices(words, k=800)) for _ in range(2))
    near, far = likeness(pd.Series([fingerprint(one)] * 2), pd.Series([fingerprint(one[:1000] + two[:500]), fingerprint(two)]))
    assert near > 0.3 and near > far + 0.15


def test_fingerprint_likeness_matches_plain_phrase_sets():
    """Against sets of the phrases themselves; the fingerprints estimate their overlap."""

    def phrases(text):
        seen, phrase = set(), ""
        for character in text:
            phrase += character.lower() if character.isascii() else character
            if phrase not in seen:
                seen.add(phrase)
                phrase = ""
        return seen

    rng = random.Random(6)
    errors = []
    for n in (1, 5, 200, 900, 30_000):
        for alphabet in ("ab", "abc dE", "wordsé 漢字😀"):
            one = "".join(rng.choices(alphabet, k=n))
            two = one[: n - n // 3] + "".join(rng.choices(alphabet, k=n // 3))
            kept = len(one) - len(one) // 3
            assert version_fingerprints(one[:kept], [one[kept:], two[kept:]]) == [fingerprint(one), fingerprint(two)]
            a, b = phrases(one), phrases(two)
            near = likeness(pd.Series([fingerprint(one)]), pd.Series([fingerprint(two)]))[0]
            errors.append(abs(near - len(a & b) / len(a | b)))
    assert max(errors) < 0.2 and np.mean(errors) < 0.05


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_classifiers_on_held_out_texts(spark, kind):
    # Made-up stand-ins: "zork" with various endings marks a bad text, as a misspelt insult or junk would.
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(900):
        words = _prose(rng, 40, 3000).split()
        bad = i % 3 == 0
        if bad and kind == "toxicity":
            words[rng.randrange(40)] = "zork" + "".join(rng.choices("abcdefgh", k=3))
        elif bad:
            words = [w.upper() + "%%" for w in words]
        texts.append(" ".join(words))
        labels.append(int(bad) if kind == "toxicity" else int(not bad))
    documents = _documents(spark, [*texts, None, ""])
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels) if i < 600] + [(None, 1), (3, None), (99999, 1)], "doc_id long, label int")
    module, score = (toxicity, toxicity.score_toxicity) if kind == "toxicity" else (quality, quality.score_quality)
    scored = {r.doc_id: r.score for r in score(documents, module.train(documents, known), "score").collect()}
    right = np.mean([(scored[i] >= 0.7) == labels[i] for i in range(600, 900)])
    assert right > 0.93 and all(0 <= s <= 1 for s in scored.values()) and len(scored) == 902
    blank = module.train(documents, known.limit(0))
    assert score(documents, blank, "score").where("score >= 0.7").count() == 0


def test_fitting_toxicity_does_not_hold_the_words_of_all_texts():
    # Made-up words; "vile" stands for an insult.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(5000)]
    texts = [" ".join(rng.sample(words, 400)) + " vile" * (i % 2) for i in range(1500)]
    sample = pd.DataFrame({"text": texts, "label": [i % 2 for i in range(len(texts))]})
    tracemalloc.start()
    try:
        toxicity.fit(sample)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 10 * sum(map(len, texts))


def test_digest_is_base32(spark):
    import base64

    row = spark.range(1).select(warc.base32_sha1(F.lit("abc"))).first()
    assert row[0] == base64.b32encode(hashlib.sha1(b"abc").digest()).decode()


def _alike(rng, n, shared):
    """Sketches that agree on about ``shared`` of their ranges."""
    base = rng.integers(1, 255, near_duplicates.SKETCH_BINS)
    own = rng.integers(1, 255, (n, len(base)))
    return np.where(rng.random(own.shape) < shared**0.5, base, own).astype(np.uint8)


def test_pools_give_a_link_for_each_document_at_most():
    rng = np.random.default_rng(7)
    sketches = np.vstack([_alike(rng, 400, 0.55), _alike(rng, 300, 0.9), _alike(rng, 50, 0.1)])
    sketches = sketches[rng.permutation(len(sketches))]
    links = near_duplicates.pool_links(sketches, np.arange(len(sketches)))
    group = list(range(len(sketches)))
    likeness_ = [near_duplicates._likeness(sketches, s) for s in sketches]

    def component(edges):
        near = collections.defaultdict(list)
        for a, b in edges:
            near[a].append(b)
            near[b].append(a)
        found = dict()
        for root in group:
            waiting = [root] if root not in found else []
            while waiting:
                node = waiting.pop()
                if node not in found:
                    found[node] = root
                    waiting.extend(near[node])
        return found

    every = [(i, j) for i in group for j in range(i) if likeness_[i][j] >= near_duplicates.CLUSTER_LIKENESS]
    assert len(every) > 10_000 and len(links) < len(sketches)
    assert component(links) == component(every)
    assert near_duplicates.pool_links(sketches, np.zeros(len(sketches), int)) == []


def test_large_pools_are_divided_and_near_duplicates_stay_together(spark, monkeypatch):
    """A few common passages give most documents the same keys; pools of 50 hold them all the same."""
    monkeypatch.setattr(near_duplicates, "POOL_DOCUMENTS", 50)
    rng = random.Random(13)
    passages = [[f"p{p}w{i}" for i in range(60)] for p in range(6)]
    texts = []
    for i in range(300):
        words = rng.choice(passages) + [f"own{i}w{n}" for n in range(60)]
        edited = list(words)
        edited[rng.randrange(10, 110)] = "x"
        texts += [" ".join(words), " ".join(edited)]
    found = near_duplicates.near_duplicates(_documents(spark, texts))
    components = {r.doc_id: r.component_id for r in found.collect()}
    assert [components[i] for i in range(len(texts))] == [i // 2 * 2 for i in range(len(texts))]


def test_texts_are_picked_by_id_without_python_workers(spark):
    rows = spark.range(3000).selectExpr("cast(id as string) id", "concat('text ', id) text").union(spark.sql("select null, 'alone'"))
    wanted = spark.range(0, 3000, 50).selectExpr("cast(id as string) id")
    picked = near_duplicates._of_ids(rows, wanted)
    assert "Python" not in plan_text(picked)
    found = [r.id for r in picked.collect()]
    assert len(found) == len(set(found)) < 100 and {str(i) for i in range(0, 3000, 50)} <= set(found)
