"""Benchmark overlap, language model, toxicity and licence notices on small built rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS, prose
from wharf.llm import contamination, language_model, licenses, toxicity


def test_benchmark_overlap_equals_a_plain_search(spark, documents, monkeypatch):
    words = prose(1, 60).split()
    texts = dict(enumerate(ODD_TEXTS)) | {20: prose(2, 100) + " " + " ".join(words[10:40]).upper(), 21: " ".join(words[:12]), 22: "so, Short item? yes"}
    items = [("a", " ".join(words)), ("b", " ".join(words[5:30])), ("c", "short, ITEM"), ("d", None), (None, "..."), ("c", "short, ITEM")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for i, text in texts.items():
        own, hit, found = split(text), set(), set()
        for name, item in items:
            other = split(item)
            size = min(len(other), 13)
            windows = {tuple(other[k : k + size]) for k in range(len(other) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(name)
        expected[i] = (len(own), sorted(hit), sorted(found))
    for group_bytes in (contamination.GROUP_BYTES, 200):  # at once, and in several passes
        monkeypatch.setattr(contamination, "GROUP_BYTES", group_bytes)
        rows = contamination.find_overlap(documents(texts.items()), benchmark).collect()
        assert {r.doc.doc_id: (r.n_words, sorted(r.hit_words), sorted(r["items"])) for r in rows} == expected
    kept = contamination.drop_contaminated(documents(texts.items()), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(texts) - {20, 22}
    assert contamination.drop_contaminated(documents(texts.items()), benchmark.limit(0)).count() == len(texts)


def test_language_model_counts_exactly_and_prefers_seen_text(documents, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 500)  # so that words are counted in many buckets
    train = {i: t for i, t in enumerate([*ODD_TEXTS, prose(1, 200), prose(2, 200)])}
    docs = train | {50: prose(1, 200), 51: prose(3, 200)}
    split = lambda t: [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [None]
    counts = Counter(w for t in train.values() for w in split(t))
    total = counts.total()
    scores = {}
    for row in language_model.score(documents(docs.items()), documents(train.items())).collect():
        tokens = split(docs[row.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0
        scores[row.doc_id] = row.score
    shuffled = documents([(1, " ".join(sorted(prose(1, 200).split())))])
    assert language_model.score(shuffled, documents(train.items())).first().score < scores[50]
    assert language_model.score(documents([(1, "a b")]), documents([])).first().n_known == 0


def test_every_count_comes_back_from_the_filter(spark):
    for n_keys in (1000, 1001):
        keys, counts = np.random.default_rng(n_keys).integers(0, 1 << 63, n_keys, np.uint64), np.ones(n_keys, np.int64)
        filters = spark.createDataFrame([(0, bytearray(language_model._filter_of(keys, counts)))], "bucket int, bits binary")
        assert (language_model.CountFilter(filters, 1).levels(keys) >= 1).all()


def test_gibberish_scores_below_held_out_text(documents):
    vocabulary = prose(1, 400).split()
    text = lambda seed: " ".join(random.Random(seed).choices(vocabulary, k=100))
    gibberish = " ".join(f"zq{i}" for i in range(100))  # made up: no word of it is in the training texts
    docs = documents([(1, text(900)), (2, gibberish)])
    scores = {r.doc_id: r.score for r in language_model.score(docs, documents((i, text(i)) for i in range(20))).collect()}
    assert scores[2] < scores[1]


def test_two_words_of_history_tell_the_next(documents):
    # Made-up rule: the third word of a line follows from the first two together, from neither alone.
    line = lambda a, b, right: f"a{a} b{b} c{(a + b + (not right)) % 2}"
    text = lambda seed, right: "\n".join(line(*random.Random(seed * 100 + k).choices((0, 1), k=2), right) for k in range(60))
    scores = language_model.score(documents([(1, text(900, True)), (2, text(900, False))]), documents((i, text(i, True)) for i in range(20)))
    scores = {r.doc_id: r.score for r in scores.collect()}
    assert scores[1] > scores[2] + 60  # a tenth as likely for each line


def test_priors_are_chosen_on_every_training_text(documents):
    # Made-up words: thousands of tiny texts without order, and three long ones that share their phrases.
    rng = random.Random(5)
    phrases = [" ".join(f"p{k}x{j}" for j in range(4)) for k in range(400)]
    train = {i: " ".join(f"w{rng.randrange(6000)}" for _ in range(2)) for i in range(4000)}
    train |= {5000 + i: " ".join(rng.sample(phrases, 400)) for i in range(3)}
    asked = " ".join(rng.sample(phrases, 20))

    def runs(text):
        padded = ("", *text.split(), "")
        return [padded[max(k - 2, 0) : k + 1] for k in range(1, len(padded))]

    def tails(text):
        return Counter(run[-n:] for run in runs(text) for n in (1, 2, 3) if len(run) >= n)

    counts = Counter(run for text in train.values() for run in tails(text).elements())
    total, vocabulary = sum(n for run, n in counts.items() if len(run) == 1), sum(len(run) == 1 for run in counts)

    def evidence(text, own):
        """Per token: its count, then that of each longer run that ends with it and of the run's history."""
        seen = lambda run: counts[run] - own[run]
        return [[seen(r[-1:]), seen(r[-2:]), seen(r[-2:-1]), *((seen(r), seen(r[:-1])) if len(r) == 3 else (0, 0))] for r in runs(text)]

    def plain(rows, one, two):
        own, pair, before, triple, before_two = np.array(rows).T
        chance = (pair + one * (own + 0.5) / (total + 0.5 * (vocabulary + 1))) / (before + one)
        return np.log10((triple + two * chance) / (before_two + two)).sum()

    priors = [(one, two) for one in language_model.PRIORS for two in language_model.PRIORS]
    left_out = [row for text in train.values() for row in evidence(text, tails(text))]
    best = max(priors, key=lambda p: plain(left_out, *p))
    score = language_model.score(documents([(1, asked)]), documents(train.items())).first().score
    assert score == pytest.approx(plain(evidence(asked, Counter()), *best), rel=0.002)


def test_no_part_of_the_model_passes_through_the_driver(spark, documents, monkeypatch):
    def refused(*_):
        raise AssertionError("the model was sent to the driver or from it")

    docs = documents((i, prose(i, 50)) for i in range(20))
    monkeypatch.setattr(type(docs), "toArrow", refused)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", refused)
    assert language_model.score(docs, docs).count() == 20


def test_toxicity_on_held_out_rows(spark, documents):
    # Made-up insults, spread over ordinary text, mark half of the rows.
    texts = [(i, prose(i, 40) + (f" {('blorf', 'snarkle')[i % 4 // 2]}{'xyz'[i % 3]} you" if i % 2 else "")) for i in range(400)]
    docs = documents([*texts, (500, None), (501, "")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(500, None)], "doc_id long, toxic int")
    model = toxicity.train(docs.join(labels, "doc_id").where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[500] == scores[501]
    assert sum((scores[i] >= 0.3) == bool(i % 2) for i in range(300, 400)) >= 95
    untrained = toxicity.train(docs.join(labels, "doc_id").limit(0))
    assert toxicity.score(docs, untrained).first().score == 0.5


def test_toxicity_of_two_words_that_are_neutral_alone(spark, documents):
    rng, rows = random.Random(5), []
    for i in range(1600):
        # Made-up labels: both words or neither make a text toxic, so each word alone says nothing.
        one, other = i % 2, i // 2 % 2
        words = [f"w{rng.randrange(60)}q" for _ in range(12)] + ["harbour"] * one + ["violet"] * other
        rows.append((i, " ".join(rng.sample(words, len(words))), int(one == other)))
    docs = documents((i, text) for i, text, _ in rows)
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs.join(labels, "doc_id").where("doc_id < 1200"))).collect()}
    assert sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[1200:]) >= 380


def test_licence_notices(documents):
    texts = [(i, prose(i, 60)) for i in range(40)]
    notices = {100: ("mit", "Released under the MIT License."), 101: ("apache", "Licensed under the Apache License, Version 2.0."), 102: ("cc-by-nc", "Licensed under CC BY-NC 4.0.")}
    docs = documents([*texts, *((i, f"{prose(i, 30)}\n{notice}") for i, (_, notice) in notices.items()), (200, None), (201, "")])
    found = licenses.find_notices(docs).collect()
    assert {(r.doc_id, r.family) for r in found} == {(i, family) for i, (family, _) in notices.items()}
    assert licenses.find_notices(documents([])).count() == 0


def test_licence_notices_inside_longer_lines(documents):
    lines = {
        "reserved": "Copyright (c) 2020 Jane Doe. All rights reserved.",  # a made-up holder
        "mit": "This project is licensed under the MIT License - see the LICENSE file for details.",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    }
    permission = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"
    )
    notices = [*lines.items(), ("mit", permission)]
    assert not {line for _, line in notices} & {n for known in licenses.NOTICES.values() for n in known}
    docs = documents([*((i, prose(i, 60)) for i in range(40)), *((100 + i, f"{prose(i, 30)}\n{line}") for i, (_, line) in enumerate(notices))])
    found = {(r.doc_id, r.family) for r in licenses.find_notices(docs).collect()}
    assert found == {(100 + i, family) for i, (family, _) in enumerate(notices)}


def test_repeated_paragraphs_count_once_in_the_sample(spark):
    lines = spark.createDataFrame([(f"line {i % 10}",) for i in range(200)], "paragraph string")
    assert sum(r.n for r in licenses._ordinary(licenses._with_terms(lines)).collect()) == 10


def test_every_ordinary_paragraph_trains_the_licence_classifier(spark, documents, monkeypatch):
    train, learned = licenses.train, []

    def counted(ordinary):
        learned.append(sum(r.n for r in ordinary.collect()))
        return train(ordinary)

    monkeypatch.setattr(licenses, "train", counted)
    docs = documents([(i, "\n".join(f"line {i} {k} of the text" for k in range(100))) for i in range(70)] + [(99, "All rights reserved.")])
    assert [(r.doc_id, r.family) for r in licenses.find_notices(docs).collect()] == [(99, "reserved")]
    assert learned == [7000]
