"""The corpus operators against brute-force readings, exact round trips and held-out labels.

All texts are made up for these tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import (benchmark_overlap, class_model, components, exact_copies, language, licences, mixing,
                            near_copies, token_files, toxicity, web_archive, words)
from cohortlens.llm.tables import stored
from cohortlens.sources import storage

DOCS = "doc_id long, text string, source string, bucket string, row int"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


@pytest.fixture(scope="module")
def texts():
    """Odd texts and groups of exact and near copies; columns ``bucket`` and ``row`` clash with names inside operators."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 7))) for _ in range(300)]
    out = [None, "", " \n", "One", "one", "two words", "a  b\tc", "a b c", "½ x² ٣ <|endoftext|>\x1c.", "é" * 9000]
    for _ in range(12):
        base = rnd.choices(vocabulary, k=rnd.randint(40, 200))
        out.append(" ".join(base))
        for _ in range(rnd.randint(0, 6)):
            copy = list(base)
            for _ in range(rnd.randint(0, 4)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            out.append(" ".join(copy).upper() if rnd.random() < 0.2 else "\n".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", i) for i, t in enumerate(texts)]
    return stored(spark.createDataFrame(rows, DOCS), "tests")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_word_hashes_tell_words_apart(texts):
    hashes, bounds = words.hash_words(pa.array(texts))
    seen = {}
    for i, text in enumerate(texts):
        mine = hashes[bounds[i]:bounds[i + 1]]
        assert len(mine) == len(_words(text))
        for word, code in zip(_words(text), mine.tolist()):
            assert seen.setdefault(word, code) == code
    assert len(set(seen.values())) == len(seen)


def test_exact_copies(docs, none, texts):
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_copies.exact_copies(docs).collect()} == expected
    assert exact_copies.exact_copies(none).count() == 0


@pytest.mark.parametrize("group_docs", [near_copies.GROUP_DOCS, 1])
def test_near_copies(docs, none, texts, monkeypatch, group_docs):
    monkeypatch.setattr(near_copies, "GROUP_DOCS", group_docs)
    sets = []
    for t in texts:
        w = _words(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = [new if c == old else c for c in component]
    found = near_copies.near_copies(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, len(sets[i]), c, i == c) for i, c in enumerate(component)]
    assert len(set(component)) < len(texts)
    assert near_copies.near_copies(none).count() == 0


def test_links_join_what_all_pairs_join():
    rnd = np.random.default_rng(3)
    base = np.arange(200, dtype=np.uint64)
    sets = [np.unique(np.where(rnd.random(200) < rnd.choice([0.02, 0.06, 0.12]), rnd.integers(1000, 9000, 200), base)
                      .astype(np.uint64)) for _ in range(60)]

    def parts(links):
        of = list(range(len(sets)))
        for a, b in links:
            of = [of[a] if c == of[b] else c for c in of]
        return {frozenset(i for i, c in enumerate(of) if c == k) for k in of}

    every = [(a, b) for a, b in itertools.combinations(range(60), 2)
             if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))]
    links = near_copies.linking_pairs(list(range(60)), sets, 85)
    assert parts(links) == parts(every)
    assert len(links) < len(sets)


def test_components_of_a_long_path_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 100), (101, 100), (7, 7), (None, 3), (200, 200)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("seed", range(4))
def test_one_very_long_document_doesnt_keep_a_source_from_its_target(spark, seed):
    # ``target`` clashes with a column of the result.
    rows = [(100 * k + i, name, 6000 if i == 0 else 100, "x") for k, name in enumerate("abc") for i in range(80)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    taken, target = collections.Counter(), {}
    for r in mixing.mix_sources(sizes, mixing.repeating_weights(sizes), 1.3, seed=seed).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.copies <= 2
    assert all(abs(taken[s] - target[s]) <= 100 for s in target)


def test_source_mix_meets_targets(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.choice(["a", "a", "a", "b", "c", None]), rnd.choice([0, 5, 30, 400])) for i in range(900)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = mixing.repeating_weights(sizes)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5, "b": 2, "c": 1, None: 5}
    found = mixing.mix_sources(sizes, weights, 1.5).collect()
    again = mixing.mix_sources(sizes, weights, 1.5).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in found} and len(found) == len(rows)
    words_of = collections.Counter()
    for _, source, size in rows:
        words_of[source] += size
    weight, target, left = {"a": 5, "b": 2, "c": 1, None: 5}, {}, 1.5 * sum(words_of.values())
    while True:  # clamp and share the rest again
        open_ = [s for s in words_of if s not in target]
        level = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * level > 2 * words_of[s]]
        if not full:
            target.update({s: weight[s] * level for s in open_})
            break
        for s in full:
            target[s] = 2 * words_of[s]
            left -= target[s]
    taken = collections.Counter()
    for r in found:
        assert r.target == pytest.approx(target[r.source]) and r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    nothing = spark.createDataFrame([], sizes.schema)
    assert mixing.mix_sources(nothing, mixing.repeating_weights(nothing), 1.5).count() == 0


def test_token_files_round_trip(spark, docs, none, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, folder = Tokenizer.from_file(path), storage.run_dir(spark, "tokens")
    index = token_files.write_tokens(docs, path, folder, length=64)
    expected, start = [], 0
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_files.read_tokens(index, folder).orderBy("doc_id").collect()] == expected
    first = index.orderBy("part", "offset").first()
    ids, mask = token_files.SequenceReader(f"{folder}/{first.file}").sequence(0)
    assert len(ids) == len(mask) == 64 and mask[0]
    empty = storage.run_dir(spark, "tokens")
    assert token_files.read_tokens(token_files.write_tokens(none, path, empty), empty).count() == 0


def test_added_tokens_keep_their_own_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(path), token_files.Encoder(path)
    for text in ("a <|endoftext|> b", "<|endoftext|>", "a <|endoftext| > b"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.code).tolist() == ids
        assert (50256 in ids) == ("<|endoftext|>" in text)


def test_archives_round_trip_and_revisit(spark):
    big = "<p>é" * 400
    pages = [(1, "http://a.example/x y", big), (2, None, big), (3, "http://b.example", "small"), (4, "u", "small"),
             (5, "u", None), (6, "u", big + "!"), (7, "u", big)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    folder = storage.run_dir(spark, "archive")
    found = web_archive.read_archives(web_archive.write_archives(table, folder), folder).orderBy("page_id").collect()
    for r, (page, _, html) in zip(found, pages, strict=True):
        payload = (html or "").encode()
        revisit = page in (1, 2)
        assert (r.page_id, r.payload_bytes, r.payload_digest) == (page, len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert r.html == (None if revisit else html or "")
    assert web_archive.read_archives(web_archive.write_archives(table.limit(0), folder), folder).count() == 0


def test_overlap_finds_reordered_passages(spark):
    item = [f"w{i}" for i in range(40)]
    moved = ["start"] + item[20:] + ["between"] * 3 + item[:20]
    rows = [(1, " ".join(moved)), (2, " ".join(item[:12])), (3, None), (4, ""), (5, " ".join(item).upper()), (6, "w1 w2 w3")]
    items = spark.createDataFrame([(9, " ".join(item)), (8, "too short"), (7, None)], "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in benchmark_overlap.benchmark_overlap(table, items).collect()}
    assert set(found) == {1, 5} and found[1].coverage == found[5].coverage == 1
    assert sorted(tuple(t) for t in found[1].tiles) == [(0, 24, 20), (20, 1, 20)]
    assert benchmark_overlap.benchmark_overlap(table, items.limit(0)).count() == 0
    assert benchmark_overlap.benchmark_overlap(table.limit(0), items).count() == 0


def test_factorization_machine_learns_a_pair(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(3000):
        have = [w for w in ("scold", "group") if rnd.random() < 0.5]
        rows.append((i, " ".join(rnd.choices("lorem ipsum dolor sit".split(), k=5) + have), int(len(have) == 2)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(table.filter("doc_id < 2000"))
    scores = {r.doc_id: r.score for r in toxicity.score(table.filter("doc_id >= 2000"), model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(y) for i, _, y in rows[2000:]]) > 0.98
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())
    unlearned = toxicity.fit(table.limit(0))
    assert {r.score for r in toxicity.score(odd, unlearned).collect()} == {0.5}


def test_languages_on_held_out_texts(spark):
    rnd = random.Random(4)
    syllables = {"de": "sch ein ung ver keit", "en": "the ing was tion ver", "es": "cion los que ado la", "fr": "eau les que oux la"}
    rows = [(i, " ".join("".join(rnd.choices(syllables[k].split(), k=2)) for _ in range(30)), k)
            for i, k in enumerate(sorted(syllables) * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(table, F.col("doc_id") < 160)
    found = {r.doc_id: r for r in language.predict(table, model).collect()}
    assert np.mean([found[i].lang_pred == k for i, _, k in rows[160:]]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ...")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.predict(odd, model).collect()} == {("und", 0.0)}
    assert {r.lang_pred for r in language.predict(table, language.learn(table.limit(0))).collect()} == {"und"}


def test_class_model_scores(spark, docs, texts):
    model = class_model.train(docs.filter("doc_id % 3 != 0"))
    counts = collections.Counter()
    for i, t in enumerate(texts):
        if i % 3:
            counts.update([*_words(t), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for r in class_model.score(docs, model).collect():
        tokens = [*_words(texts[r.doc_id]), "\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
        assert r.score < 0
    assert class_model.score(docs, class_model.train(docs.limit(0))).count() == len(texts)


def test_exchange_separates_words_that_alternate():
    pairs = np.zeros((9, 9), np.float32)
    for a, b in itertools.product(range(4), range(4, 8)):
        pairs[a, b] = pairs[b, a] = 50 + 9 * a * a + b  # exchange needs some word to lean one way
    of = class_model.exchange(pairs, classes=3)
    assert len(set(of[:4])) == len(set(of[4:8])) == 1 and of[0] != of[4] and of[8] == 2


def test_licences_come_from_the_nearest_folder(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/LICENSE.txt", "x\nLicensed under the Apache License, Version 2.0."),
            ("a/b/c.py", None), ("top.py", "no notice"), ("d/e.py", "Licensed under CC BY-NC 4.0."), (None, "x"),
            ("a/LICENSES/readme", "our licence is a secret")]
    found = {r.path: (r.licence, r.found_in) for r in licences.tree_licences(
        spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"LICENSE": ("MIT", "LICENSE"), "a/LICENSE.txt": ("Apache-2.0", "a/LICENSE.txt"),
                     "a/b/c.py": ("Apache-2.0", "a/LICENSE.txt"), "top.py": ("MIT", "LICENSE"),
                     "d/e.py": ("CC-BY-NC-4.0", "d/e.py"), None: (None, None),
                     "a/LICENSES/readme": ("Apache-2.0", "a/LICENSE.txt")}
    assert licences.tree_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licences_by_full_text_header_tag_and_inside_long_lines():
    templates = licences.standard_templates()
    matcher = licences.Matcher(templates)
    full = {name: texts[-1] for name, texts in templates.items() if len(texts[-1]) > 500}
    assert len(full) == 12 and {name: matcher.best(text)[0] for name, text in full.items()} == {n: n for n in full}
    for name, text in full.items():
        assert matcher.best(" ".join(text.split()))[0] == name
    untitled = full["MIT"][full["MIT"].index("Permission"):]
    wrapped = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
    filler = "one of many other words " * 20
    for text, name in [(untitled, "MIT"), (wrapped, "GPL-2.0"), (wrapped.replace("n 2", "n 3"), "GPL-3.0"),
                       ("// SPDX-License-Identifier: MIT", "MIT"), ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
                       ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"), ("SPDX-License-Identifier: Zlib", None),
                       (f"{filler}Released under the MIT License. {filler}", "MIT"), (filler + "a licence to fish", None),
                       (filler + "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), (filler + "Licensed under CC BY-ND 4.0.", None),
                       ("Licensed under the Educational Community License, Version 2.0", None),
                       ("Licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"),
                       ("Not licensed under the MIT License.", None)]:
        assert matcher.best(text)[0] == name, text


def test_close_licences_and_licences_within_longer_files():
    templates = licences.standard_templates()
    matcher = licences.Matcher(templates)
    full = {name: texts[-1] for name, texts in templates.items() if len(texts[-1]) > 500}
    # Made up for this test: the licence differs from its model by its name, as the real one nearly does.
    affero = full["GPL-3.0"].replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC").replace(
        "29 June", "19 November").replace("GNU General Public", "GNU Affero General Public")
    assert matcher.best(affero)[0] == "AGPL-3.0"
    untitled = full["Apache-2.0"][full["Apache-2.0"].index("TERMS AND CONDITIONS"):]
    other = "each of these words has nothing to do with the rest " * 400
    for before, after in [("", other), (other, ""), (other, other)]:
        assert matcher.best(before + untitled + after)[0] == "Apache-2.0"
        for name in ("LGPL-2.1", "BSD-2-Clause", "ISC", "CC0-1.0", "GPL-2.0"):
            assert matcher.best(before + full[name] + after)[0] == name


def test_exchange_ends_where_no_move_helps():
    rnd = np.random.default_rng(6)
    pairs = rnd.poisson(rnd.gamma(0.3, 30, (12, 12))).astype(np.float32)

    def likelihood(of):
        table = np.zeros((4, 4))
        np.add.at(table, (of[:, None], of[None]), pairs)
        plogp = lambda x: np.sum(x * np.log(np.maximum(x, 1)))
        return plogp(table) - plogp(table.sum(0)) - plogp(table.sum(1))

    of = class_model.exchange(pairs, sweeps=50, classes=4)
    for unit, new in itertools.product(range(11), range(3)):
        moved = of.copy()
        moved[unit] = new
        assert likelihood(moved) <= likelihood(of) + 1e-6


def test_training_draws_keep_the_smallest_hashes(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_ROWS", 50)
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 50)
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "sv").when(
        F.col("id") % 500 == 1, "da").when(F.col("id") % 7 > 0, "en").alias("lang"), (F.col("id") % 2).alias("label"))
    rows = rows.withColumns({"a": F.xxhash64("doc_id"), "b": F.xxhash64("doc_id", F.lit(0))})
    table = rows.toPandas()
    expected = table.dropna(subset="lang").sort_values("a").groupby("lang").head(50)
    found = {(r.id, r.lang) for r in language.training_ids(rows).collect()}
    assert found == set(zip(expected["doc_id"], expected["lang"]))
    assert {r.id for r in toxicity.training_labels(rows).collect()} == set(table.sort_values("b").head(50)["doc_id"])


def test_toxicity_learns_pairs_of_words_that_tell_nothing_alone(spark):
    rnd = random.Random(1)

    def text(k):
        left, right = rnd.randint(0, 1), rnd.randint(0, 1)
        words_ = [f"w{rnd.randint(0, 300)}" for _ in range(8)] + [f"left{left}", f"right{right}"]
        rnd.shuffle(words_)
        return k, " ".join(words_), int(left == right)

    table = spark.createDataFrame([text(k) for k in range(1500)], "doc_id long, text string, label int")
    model = toxicity.fit(table.filter("doc_id < 1000"))
    scores = {r.doc_id: r.score for r in toxicity.score(table.filter("doc_id >= 1000"), model).collect()}
    labels = {r.doc_id: r.label for r in table.collect()}
    assert sum((p > 0.5) == labels[k] for k, p in scores.items()) >= 0.95 * len(scores)


def test_archives_hold_one_record_per_row_whatever_its_id(spark, tmp_path):
    long = "<p>" + "made up " * 200
    rows = [(1, "http://a.example/", long)] * 3 + [(2, None, long), (None, None, long), (None, "http://b.example/", "x"), (3, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path)), str(tmp_path)).collect()
    assert collections.Counter((r.page_id, r.record_type, r.refers_to) for r in found) == {
        (1, "revisit", 2): 3, (2, "response", None): 1, (None, "response", None): 2, (3, "response", None): 1}


def test_every_training_word_has_a_learned_class_and_scores_follow_from_it(spark):
    rnd = random.Random(2)
    kinds = {k: [f"{k}{i}x{i % 7}" for i in range(1200)] for k in "abc"}
    made = [" ".join(rnd.choice(kinds["abc"[i % 3]]) for i in range(rnd.randint(0, 60))) for _ in range(600)]
    table = stored(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), "tests")
    model = class_model.train(table.filter("doc_id < 500"))
    n = collections.Counter(w for t in made[:500] for w in t.split())

    def classes(names):
        hashes, _, endings = class_model._words(pa.array(names))
        return model.classes.find(hashes, endings), class_model._place(hashes)

    (unit, of), place = classes(list(n))
    assert len(n) > 2500 and (model.classes.places[place[unit >= class_model.FREQUENT]] < class_model.CLASSES).all()
    mass = np.log10(1 + np.bincount(of, np.array(list(n.values())) + 1.0, class_model.CLASSES))
    for r in class_model.score(table, model).collect():
        names = made[r.doc_id].split()
        row = [class_model.CLASSES - 1, *(classes(names)[0][1] if names else []), class_model.CLASSES - 1]
        expected = sum(model.transitions[a, b] for a, b in zip(row[:-1], row[1:])) + sum(
            math.log10(n[w] + 1) - mass[c] for w, c in zip(names, row[1:]))
        assert r.score == pytest.approx(expected)
