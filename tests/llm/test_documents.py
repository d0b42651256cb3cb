"""Operators on documents, against plain Python versions on small made-up corpora."""

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from equistat.llm import mixing, near_duplicates, packing, personal_data, quality, repeated_passages, token_files, toxicity, vector_search, web_archive

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rnd, n):
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(write_documents, odd_texts):
    """Prose, near and exact copies, and shared passages, after the odd texts."""
    rnd = random.Random(1)
    texts = list(odd_texts)
    for _ in range(25):
        base = prose(rnd, rnd.choice([8, 30, 200, 400])).split()
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 3, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = prose(rnd, 1)
            texts.append(" ".join(copy))
    passage = prose(rnd, 110)
    texts += [f"{prose(rnd, 20)} {passage} {prose(rnd, 30)}" for _ in range(12)]
    return texts, write_documents(texts)


def docs_of(spark, corpus):
    return spark.read.parquet(f"{corpus[1]}/documents.parquet")


def test_groups_are_the_components_of_all_similar_pairs(spark, corpus):
    texts = corpus[0]
    sets = []
    for t in texts:
        w, seen, out = WORD.findall(t or ""), collections.Counter(), set()
        for i in range(max(1, len(w) - 4) if w else 0):
            gram = tuple(w[i : i + 5])
            out.add((gram, seen[gram]))
            seen[gram] += 1
        sets.append(out)
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_groups(docs_of(spark, corpus)).collect()}
    assert got == dict(enumerate(group))
    kept = near_duplicates.one_of_each(docs_of(spark, corpus))
    assert kept.columns == docs_of(spark, corpus).columns
    # texts without words are no one's copies, but equal rows of one id would be
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_quality_counts_match_a_plain_count(spark, corpus):
    labels = spark.createDataFrame([(i, int(i % 2)) for i in range(60)], "doc_id long, quality int")
    docs = docs_of(spark, corpus)
    model = quality.fit(docs, labels)
    rows = quality.score(docs, model).collect()
    assert len(rows) == len(corpus[0])
    for r in rows:
        t = corpus[0][r.doc_id] or ""
        w, seen, dup = WORD.findall(t), set(), 0
        for line in t.split("\n"):
            if WORD.search(line):
                dup += line in seen
                seen.add(line)
        windows = collections.Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        twice = {k for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for k in range(i, i + 8)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), dup, len(twice))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 20 or 100 * len(twice) > 30 * len(w)) and not (r.base_failed and r.kept)
    kept = {r.doc_id for r in quality.keep_good(docs, model).collect()}
    assert kept == {r.doc_id for r in rows if r.kept}


@pytest.mark.parametrize("letters,length,size", [("ab", 12, 300), ("abc", 20, 2000), ("abcdefgh", 40, 6000)])
def test_transform_finds_all_repeated_strings(letters, length, size):
    rnd = random.Random(size)
    base, text = "".join(rnd.choice(letters) for _ in range(size // 4)), ""
    while len(text) < size:
        i = rnd.randrange(len(base))
        text += base[i : i + rnd.randint(5, 80)] + rnd.choice(letters + "\xff")
    data = text.encode("latin1") + b"\xfe"
    around = data + data
    count = collections.Counter(around[i : i + length] for i in range(len(data)))
    want = [count[around[i : i + length]] > 1 for i in range(len(data))]
    assert repeated_passages.repeated_starts(np.frombuffer(data, np.uint8), length).tolist() == want


def test_repeated_bytes_are_removed_exactly(spark, corpus):
    data = [(t or "").encode() for t in corpus[0]]
    count = collections.Counter(b[i : i + 400] for b in data if len(b) < 20_000 for i in range(len(b) - 399))
    rows = {r.doc_id: r for r in repeated_passages.remove_repeats(docs_of(spark, corpus)).collect()}
    for i, b in enumerate(data):
        if len(b) < 20_000:
            cover = np.zeros(len(b) + 1, int)
            for k in range(len(b) - 399):
                if count[b[k : k + 400]] > 1:
                    cover[k] += 1
                    cover[k + 400] -= 1
            gone = np.cumsum(cover)[:-1] > 0
            rest = bytes(x for x, g in zip(b, gone) if not g)
            runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        else:  # one letter or two words over and over
            rest, runs = b"", 1
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == (len(b), len(b) - len(rest), runs, rest)


def test_token_files_round_trip(spark, corpus, tokenizers, tmp_path):
    path = tokenizers("word_bpe_49k")
    files = token_files.write_token_files(docs_of(spark, corpus), str(tmp_path / "out"), path)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    whole, start = Tokenizer.from_file(path), 0
    assert [r.id for r in rows] == list(range(len(corpus[0])))
    for r in rows:
        want = whole.encode(corpus[0][r.id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    one = files.first()
    import pyarrow.parquet as pq

    index = pq.read_table(re.sub("^file:", "", one.path) + ".index").to_pylist()
    picked = [index[-1], index[0]]
    got = token_files.fetch(one.path, [p["offset"] for p in picked], one.width)
    assert [len(x) for x in got] == [p["n_tokens"] for p in picked]


def test_packing_places_every_token_once(spark, corpus, tokenizers):
    path = tokenizers("byte_bpe_50k")
    rows = packing.pack_documents(docs_of(spark, corpus), path).collect()
    whole, by_doc, by_sequence = Tokenizer.from_file(path), collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, t in enumerate(corpus[0]):
        want, got = whole.encode(t or "", add_special_tokens=False).ids + [1], []
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert r.start == len(got) and r.length == len(r.ids) // 4 and r.doc_tokens == len(want)
            got += np.frombuffer(r.ids, "<u4").tolist()
        assert got == want
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048 and end & (end - 1) == 0  # full, or a power of two


def test_personal_data_matches_the_plain_patterns(spark, write_documents):
    # made-up addresses and numbers
    texts = [
        None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "256.1.1.1 0255.1.2.3", "é😀 a.b@c.de 1.2.3.4", "1 " * 20_000, "a." * 20_000 + "@",
        "a@" + "b." * 20_000 + "c", "+12345678", "4111111111111111", "+1 (269) 555-3296 4524132264652876 and", "+1-2+1-2+123456789",
    ]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind, hit):
        digits = [int(c) for c in hit if c.isdecimal()][::-1]
        luhn = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        checks = {"ip": lambda: all(int(p) <= 255 for p in hit.split(".")), "card": lambda: 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": lambda: 9 <= len(digits) <= 15}
        return checks.get(kind, lambda: True)()

    rows = personal_data.corpus_personal_data(spark, write_documents(texts)).collect()
    for r in rows:
        t = texts[r.doc_id] or ""
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, t) if passes(k, m[0])]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(r.spans.split(",") if r.spans else [])
    clean = personal_data.redact(spark.createDataFrame([("mail a@b.cd now", 1), (None, 2)], "text string, kind int")).collect()
    assert [(r.text, r.kind) for r in clean] == [("mail <EMAIL> now", 1), (None, 2)]


def test_sequences_keep_the_written_order(spark, tokenizers, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizers("byte_bpe_50k")))
    rnd = random.Random(3)
    # later files are larger, which Spark reads first
    rows = [(i, i // 300, prose(rnd, rnd.randint(20, 150) * (1 + i // 300))) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, part int, text string").repartitionByRange(4, "part").sortWithinPartitions("doc_id")
    docs.write.parquet(f"{tmp_path}/docs")
    with monkeypatch.context() as m:
        m.setattr(packing, "STRETCH_TOKENS", 20_000, raising=False)
        packed = corpus_pipeline.packed_sequences(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    first = {}
    for r in packed:
        first[r.sequence_id] = min(first.get(r.sequence_id, r.doc_id), r.doc_id)
    places = [first[s] for s in sorted(first)]
    assert places == sorted(places) and {r.doc_id for r in packed} == set(range(1200))
    near = [r.doc_id - first[r.sequence_id] for r in packed]
    assert max(near) < 300


def test_clean_texts_keep_what_only_looks_like_personal_data(spark):
    # made-up texts, addresses and numbers
    clean = ["look (at) this. Then go", "We met [at] noon. It rained", "see (012) 345-6789 there", "order (212) 555-3296 shipped", "invoice 20240117 4111111111111111 paid"]
    found = {
        "write anna.b (at) example (dot) org today": "write <EMAIL> today", "or joe[at]example.com now": "or <EMAIL> now",
        "call (212) 555-3296 today": "call <PHONE> today", "so 1234 4111111111111111 it is": "so 1234 <CARD> it is",
    }
    strict = [f"a{i}@b.cd and 4111111111111111 or +1 (269) 555-3296 at 1.2.3.4" for i in range(50)]
    texts = [*clean, *found, *strict]
    rows = personal_data.redact(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()
    got = {texts[r.id]: r.text for r in rows}
    assert {t: got[t] for t in [*clean, *found]} == {t: t for t in clean} | found


def test_personal_data_in_a_text_full_of_it(spark):
    # made-up addresses, more than are looked at together
    hits = [f"10.{i % 200}.{i % 7}.{i % 250}" if i % 3 else f"me{i}@some.org" for i in range(1_000)]
    docs = spark.createDataFrame([(1, "é " + " x ".join(hits) + " end"), (2, "10.1.1.1me@some.org,10.1.1.2 ")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    at, expected = 2, []
    for hit in hits:
        expected.append((at, at + len(hit)))
        at += len(hit) + 3
    assert sorted((s.low, s.high) for s in found[1].base) == expected and not found[1].added
    texts = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert texts[1] == "é " + " x ".join("<IP>" if i % 3 else "<EMAIL>" for i in range(1_000)) + " end"
    assert texts[2] == "<IP>,<IP> "


def test_mixing_stays_within_a_block_of_the_shares(spark, corpus):
    parts = {"a": 5, "b": 3, "c": 2, "d": 1}
    seen = collections.Counter()
    for t, s in enumerate(mixing.period_order(parts), 1):
        seen[s] += 1
        assert all(abs(seen[k] - t * n / 11) < 1 for k, n in parts.items())
    blocks = {"a": 5000, "b": 30, "c": 1}
    slots = sorted(x for _, _, at in mixing.timetable(blocks, {"a": 1, "b": 1, "c": 2}) for x in at)
    assert slots == list(range(sum(blocks.values())))
    docs = docs_of(spark, corpus)
    order = mixing.mixing_order(docs, block_docs=2).collect()
    assert sorted(r.doc_id for r in order) == list(range(len(corpus[0]))) and len({r.position for r in order}) == len(order)
    mixed = mixing.mixed(docs, block_docs=2)
    assert mixed.columns == docs.columns
    assert [r.doc_id for r in mixed.collect()] == [r.doc_id for r in sorted(order, key=lambda r: r.position)]


def test_mixing_keeps_shares_below_a_thousandth(spark):
    weights = {"a": 0.70035, "b": 0.29955, "c": 0.0001}
    rows = [(i, s) for i, s in enumerate("a" * 35_100 + "b" * 15_100 + "c" * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    order = mixing.mixing_order(docs, weights=weights, block_docs=1).collect()
    assert sorted(r.slot for r in order) == list(range(len(rows)))
    seen = collections.Counter()
    for t, r in enumerate(sorted(order, key=lambda r: r.slot)[:50_000], 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - t * w) < 1.001 for s, w in weights.items())


def test_toxic_stems_are_learned_under_new_endings(spark, write_documents):
    rnd = random.Random(4)
    # "zugg" stands for an insult's stem in this made-up language
    texts = [prose(rnd, 60) + (f" zugg{prose(rnd, 1)} " + prose(rnd, 5)) * 3 * (i % 2) for i in range(400)] + [None, ""]
    docs = spark.read.parquet(f"{write_documents(texts)}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    right = sum((scores[i] >= 0.5) == (i % 2 == 1) for i in range(300, 400))
    assert right >= 95 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 402


def test_toxic_expressions_count_from_every_labelled_text(spark, write_documents):
    rnd = random.Random(8)
    # made-up harmless words and insults, each in a few texts only, so that a small sample misses most of them
    words = ["".join(rnd.choice("qvwxyz") for _ in range(8)) for _ in range(80)]
    texts = [prose(rnd, 40) + f" {words[i % 80]} {prose(rnd, 3)}" * 3 for i in range(880)]
    docs = spark.read.parquet(f"{write_documents(texts)}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2) for i in range(800)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels, sample_rows=20)).collect()}
    assert sum((scores[i] >= 0.5) == (i % 2 == 1) for i in range(800, 880)) >= 76


def test_archives_round_trip(spark, tmp_path):
    html = [None, "", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\n", "<p>é</p>", "x" * 3_000_000]
    pages = spark.createDataFrame([(i, f"http://e.x/{i}\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = str(tmp_path)
    rows = web_archive.read_archives(web_archive.normalise(web_archive.write_archives(pages, folder), folder)).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(html)))
    for r in rows:
        payload = (html[r.page_id] or "").encode()
        last = max(i for i, h in enumerate(html) if (h or "") == (html[r.page_id] or ""))
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), sha1)
        assert (r.record_type, r.refers_to) == (("response", None) if last == r.page_id else ("revisit", last))
        assert r.record_type == "revisit" or bytes(r.payload) == payload


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.integers(-9, 9, (600, 6)), np.ones((200, 6), int)]).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5050, [1.0, None]), (5100, [float("nan")] * 6)]
    got = vector_search.nearest(spark.createDataFrame(rows, "id long, v array<double>"), "id % 50 = 0", 5).collect()
    want = set()
    for q in range(0, len(x), 50):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:5]
        want |= {(q, n + 1, int(i), scores[i]) for n, i in enumerate(best)}
    assert {tuple(r) for r in got} == want


def test_empty_tables(spark, write_documents, tokenizers):
    docs = spark.read.parquet(f"{write_documents(['a'])}/documents.parquet").where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    word = tokenizers("byte_bpe_50k")
    for df in (
        near_duplicates.near_duplicate_groups(docs), near_duplicates.one_of_each(docs), quality.score(docs, quality.fit(docs, labels)),
        toxicity.score(docs, toxicity.fit(docs, labels)), repeated_passages.remove_repeats(docs), packing.pack_documents(docs, word),
        mixing.mixed(docs), personal_data.redact(docs), personal_data.find_personal_data(docs),
    ):
        assert df.count() == 0


def test_record_checksums_catch_damage():
    import io

    data = token_files.frame(b"abcd")
    assert token_files.read_record(io.BytesIO(data)) == b"abcd" and zlib.crc32(b"abcd") != token_files.masked_crc(b"abcd")
    with pytest.raises(ValueError):
        token_files.read_record(io.BytesIO(data[:13] + b"x" + data[14:]))
