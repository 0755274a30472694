"""Spelling variants, collocations and packing against brute-force readings.

All texts are made up for these tests.
"""

from __future__ import annotations

import collections
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import collocations, packing, spelling
from cohortlens.llm.tables import stored

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def texts():
    """(text, lang, n) with typing errors, punctuation, white space of all kinds, nulls, repeated rows and a long text."""
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abeiÉéß×", k=rnd.randint(1, 7))) for _ in range(150)]
    words += [w[:2] + rnd.choice("ab") + w[2 + rnd.randint(0, 1):] for w in words]
    out = [(None, "en", 1), ("", "en", 1), (None, None, 1), (" \t\n;;", "de", 1), ("a" * 300_000, "en", 1),
           ("the same row", "en", 2), ("the same row", "en", 2)]
    for _ in range(60):
        picked = rnd.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=rnd.randint(1, 200))
        text = "".join(w.upper() if rnd.random() < 0.1 else w for p in picked
                       for w in (p, rnd.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", " 漢 ", "\xa0"])))
        out.append((text, rnd.choice(["en", "en", "de", None]), 1))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # ``word`` and ``phrase`` clash with names inside the operators.
    return stored(spark.createDataFrame([(t, l, n, "x", "y") for t, l, n in texts],
                                        "text string, lang string, n long, word string, phrase string"), "tests")


def _one_error_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_spelling_variants_equal_a_comparison_of_all_pairs(docs, texts):
    n = collections.Counter(w.translate(LOWER) for t, _, _ in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= spelling.MIN_LENGTH and k >= spelling.MIN_COUNT}
    near = {w: [v for v in n if _one_error_apart(v, w)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    expected = {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    found = [tuple(r) for r in spelling.spelling_variants(spelling.count_words(docs)).collect()]
    assert len(form) > 20 and len(found) == len(expected) and set(found) == expected


def test_chains_of_forms_lead_to_the_last(spark):
    chain = ["abcdefgh"[:k] + "zzzzzzzz"[k:] for k in range(9)]
    words = spark.createDataFrame([(w, 3 * 2 ** k) for k, w in enumerate(chain)] + [("other", 3)], "word string, n long")
    found = {r.word: r for r in spelling.spelling_variants(words).collect()}
    assert {found[w].root for w in chain} == {"abcdefgh"}
    assert [found[w].form for w in chain] == chain[1:] + [None]
    assert tuple(found["other"]) == ("other", None, "other", 3, 0, None)


def _collocations(texts, support, top):
    f, n = collections.Counter(), collections.Counter()
    for text, lang, _ in texts:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            f.update((lang or "und", tuple(w[i:i + k])) for k in range(1, 6) for i in range(len(w) - k + 1))
    frequent = {k: a for k, a in f.items() if a >= support and len(k[1]) > 1}
    inside = {(lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and a >= f[lang, p[i:j]]}
    rows = collections.defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            score, k = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            rows[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return {(lang, rank, p.decode(), -a, left, right, n[lang], -score) for lang, found in rows.items()
            for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 25])
def test_collocations_equal_counts_of_all_phrases(docs, texts, shard_bytes):
    expected = _collocations(texts, 4, 100)
    found = [tuple(r) for r in collocations.collocations(
        stored(collocations.frequent_phrases(docs.repartition(5), 4, shard_bytes), "tests"), 100).collect()]
    assert len(expected) > 100 and any(" " in p[p.find(" ") + 1:] for _, _, p, *_ in expected)
    assert len(found) == len(expected) and set(found) == expected


def test_rare_phrases_in_many_tasks_are_not_passed_on(spark, monkeypatch):
    # Each text has 50 words of its own and one phrase in common with all others.
    texts = [" ".join(f"w{k}x{j}" for j in range(50)) + " new york city" for k in range(40)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").repartition(20)
    made, plain = [], type(docs).mapInArrow

    def recorded(self, *args, **more):
        made.append(plain(self, *args, **more))
        return made[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", recorded)
    found = {r.phrase: r.n for r in collocations.frequent_phrases(docs, 10, 100).collect()}
    assert found == {"": 40 * 53, **dict.fromkeys(["new", "york", "city", "new york", "york city", "new york city"], 40)}
    assert sum(df.count() for df in made) < 1.2 * 40 * 53


def test_scores_beyond_64_bits_are_exact(spark):
    n = 10 ** 14 + 7
    frequent = spark.createDataFrame([("en", "", n), ("en", "a", 10 ** 12 + 1), ("en", "b", 10 ** 12 + 3),
                                      ("en", "a b", 10 ** 12 - 1)], "lang string, phrase string, n long")
    assert collocations.collocations(frequent).first().score == (
        1000 * (10 ** 12 - 1) * n // ((10 ** 12 + 1) * (10 ** 12 + 3)))


def test_packing_cuts_only_long_texts_and_leaves_no_gaps(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for text, _, n in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = [0, *range(len(ids) % 128 or 128, len(ids) + 1, 128)] if len(ids) > 128 else [0, len(ids)]
        expected += [(n, p, a, b - a, zlib.crc32(ids[a:b])) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
    room = packing.Room(128, 5, 2 * 128 ** 2 // 3 + 128 ** 2)
    found = packing.pack(stored(packing.pieces(docs.repartition(3), path, 128, "n"), "tests"), room).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 128 and len(held) <= 5 and sum(n * n for _, n in held) <= room.cost


def _best_fit(lengths, room):
    """Pieces one by one, each into the sequence left with the smallest residual norm."""
    limits = np.array([room.tokens, room.documents, room.cost], float)
    weights, bins = np.array(room.weights) / limits, []
    for n in sorted(lengths, reverse=True):
        need = np.array([n, 1, n * n], float)
        fits = [b for b in bins if (b >= need).all()]
        if not fits:
            bins.append(limits.copy())
            fits = bins[-1:]
        best = min(fits, key=lambda b: (((b - need) * weights) ** 2).sum())
        best -= need
    return sorted(tuple(b) for b in bins)


def test_the_plan_equals_placing_pieces_one_by_one():
    rnd = random.Random(1)
    for trial in range(30):
        room = packing.Room(64, rnd.choice([3, 64]), rnd.choice([64 ** 2, 64 ** 2 // 2 * 3]), (1.0, 0.3, 0.2))
        lengths = [min(64, int(rnd.expovariate(0.08)) + 1) for _ in range(rnd.randint(1, 300))]
        left = collections.defaultdict(lambda: np.array([room.tokens, room.documents, room.cost], float))
        for length, _, count, each, sequence, offset in packing.plan(collections.Counter(lengths), room).tolist():
            for k in range(count):
                assert left[sequence + k // each][0] == 64 - offset - k % each * length
                left[sequence + k // each] -= [length, 1, length * length]
        assert sorted(tuple(b) for b in left.values()) == _best_fit(lengths, room)
    with pytest.raises(ValueError):
        packing.plan({65: 1}, packing.Room(64))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert spelling.spelling_variants(spelling.count_words(none)).count() == 0
    assert collocations.collocations(collocations.frequent_phrases(none)).count() == 0
    assert packing.pack(stored(packing.pieces(none, path, 128, "n"), "tests")).count() == 0


def test_counting_phrases_takes_little_memory_for_each_word():
    words = np.random.default_rng(1).integers(0, 5000, 2_000_000)
    texts = [" ".join(f"w{k}" for k in part.tolist()) for part in np.split(words, 100)]
    batch = pa.record_batch([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    nothing = np.zeros(1 << collocations.FILTER_BITS - 3, np.uint8)
    tracemalloc.start()
    try:
        found = [b.to_pylist() for b in collocations._count(["en"], nothing, 1 << 30)(iter([batch]))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [[{"lang": "en", "phrase": "", "n": len(words)}]]
    assert peak < 52 * len(words)


def test_counting_known_words_takes_little_memory_for_each_word():
    names = [f"w{k}" for k in range(5000)]
    words = np.random.default_rng(1).integers(0, 5000, 2_000_000)
    texts = [" ".join(f"w{k}" for k in part.tolist()) for part in np.split(words, 100)]
    batch = pa.record_batch([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    known = collocations._known(pa.table({"lang": ["en"] * len(names), "phrase": names}), ["en"])
    tracemalloc.start()
    try:
        pairs = sum(pa.compute.sum(b["n"]).as_py() for b in collocations._count(["en"], None, 1 << 30, known)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pairs == len(words) - len(texts)
    assert peak < 52 * len(words), peak / len(words)


def test_a_task_with_much_text_counts_it_in_small_shards():
    names = [f"w{k}" for k in range(5000)]
    words = np.random.default_rng(1).integers(0, 5000, 1_000_000)
    texts = [" ".join(f"w{k}" for k in part.tolist()) for part in np.split(words, 100)]
    batch = pa.record_batch([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    known = collocations._known(pa.table({"lang": ["en"] * len(names), "phrase": names}), ["en"])
    count = collocations._count(["en"], None, collocations.SHARD_BYTES, known)
    tracemalloc.start()
    try:
        pairs = sum(pa.compute.sum(b["n"]).as_py() for b in count(iter([batch] * 8)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pairs == 8 * (len(words) - len(texts))
    assert peak < 80 << 20, peak >> 20
