import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from equistat.llm import toxicity
from equistat.llm.text_arrays import TextBlock


def plain_ratio(toxic, ordinary, everything):
    """Kneser-Ney over words and their first four bytes, one word at a time."""
    words = lambda text: set(re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()))
    every = Counter(w for t in everything for w in words(t))
    every_stem = Counter()
    for w, n in every.items():
        every_stem[w[:4]] += n

    def share(counts, key, lower):
        total = sum(counts.values())
        left = sum(min(n, toxicity.DISCOUNT) for n in counts.values()) / total
        return max(counts[key] - toxicity.DISCOUNT, 0) / total + left * lower

    def likelihood(texts, word):
        seen = Counter(w for t in texts for w in words(t))
        stem = share(Counter(w[:4] for w in seen), word[:4], every_stem[word[:4]] / sum(every.values()))
        return share(seen, word, stem * every[word] / every_stem[word[:4]])

    return lambda word: math.log(likelihood(toxic, word) / likelihood(ordinary, word))


def test_word_ratios_match_a_plain_count(spark):
    rnd = random.Random(2)
    made_up = [rnd.choice("ab") + "".join(rnd.choice("abé") for _ in range(rnd.randint(0, 6))) for _ in range(60)]
    texts = [" ".join(rnd.choices(made_up[(m > 2) * 20 :], k=12)).title() + "." for m in (i % 8 - 1 for i in range(160))]
    marks = [i % 8 - 1 for i in range(160)]  # -1 is unlabelled, 0 to 2 ordinary, 3 to 5 toxic
    marks = [m if m < 6 else -1 for m in marks]
    docs = spark.createDataFrame(list(zip(texts, marks, strict=True)), "text string, mark int").repartition(3)
    model = toxicity.learn(toxicity.count_words(docs))
    for column in (0, toxicity.FOLDS):
        of = lambda kind: [t for t, m in zip(texts, marks, strict=True) if m >= 0 and m // 3 == kind and m % 3 != column]
        expected = plain_ratio(of(1), of(0), texts)
        found = model.of(TextBlock(pa.array([" ".join(made_up)])), column)
        assert found == pytest.approx([expected(w.encode()) for w in made_up], abs=1e-4)


def test_evidence_takes_the_strongest_words_of_each_text():
    block = TextBlock(pa.array(["", "aa bb aa cc dd", "bb", None, "zz"]))
    words = ["aa", "bb", "cc", "dd"]
    keys = TextBlock(pa.array([" ".join(words)])).word_hashes
    order = np.argsort(keys)
    ratios = np.repeat(np.array([3.0, 1.0, -2.0, 2.0], np.float32)[order, None], toxicity.FOLDS + 1, axis=1)
    nothing = np.zeros(toxicity.FOLDS + 1)
    found = toxicity.evidence(toxicity.Words(keys[order], ratios, nothing, nothing - 1), block)
    assert found[:, 0] == pytest.approx([0, 7 / 5, 1, 0, -1])
    assert found[:, 1] == pytest.approx([0, 5 / 2, 1 / 2, 0, -1 / 2])
    assert found[:, 2] == pytest.approx([0, -1 / 2, 1 / 2, 0, -1 / 2])


def test_corpus_scores_hold_out_one_label_in_five(spark, write_documents):
    rnd = random.Random(6)
    # "grubbel" stands for an insult in this made-up language
    texts = [" ".join(rnd.choices(["lo", "mi", "ta", "re"], k=20)) + str(i) + " grubbel" * (i % 3 == 0) for i in range(300)]
    held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(300)]
    folder = write_documents([*texts, None])

    def scores(labels):
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{folder}/labels.parquet")
        return {r.doc_id: r for r in toxicity.corpus_toxicity(spark, folder).collect()}

    found = scores([(i, 1, int(i % 3 == 0)) for i in range(300)])
    assert [found[i].held_out for i in range(300)] == held_out
    assert all(found[i].predicted == (i % 3 == 0) for i in range(300)) and found[300].predicted == 0
    # held-out labels turned round change nothing
    turned = scores([(i, 1, int((i % 3 == 0) != held_out[i])) for i in range(300)])
    assert all(turned[i].score == pytest.approx(found[i].score) for i in range(301))
