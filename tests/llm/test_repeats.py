"""Removed bytes against a plain search for repeated 400-byte strings."""

from collections import Counter

import numpy as np

from tests.llm.conftest import ODD_TEXTS, prose
from wharf.llm import repeats

SIZE = repeats.MATCH_BYTES


def left(texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + SIZE] for b in data.values() for k in range(len(b) - SIZE + 1))
    out = {}
    for i, b in data.items():
        gone = set()
        for k in range(len(b) - SIZE + 1):
            if seen[b[k : k + SIZE]] > 1:
                gone.update(range(k, k + SIZE))
        spans = sum(k - 1 not in gone for k in gone)
        out[i] = (bytes(c for k, c in enumerate(b) if k not in gone), len(b), len(gone), spans)
    return out


def test_every_repeated_string_goes(documents):
    shared = prose(9, 120)
    texts = dict(enumerate(ODD_TEXTS)) | {
        20: prose(1, 90) + shared + prose(2, 40),
        21: shared + prose(3, 90) + shared[:SIZE],
        22: "é" + shared[5 : 5 + SIZE] + "è",
        23: shared[: SIZE - 1],
        24: prose(4, 100),
        25: prose(4, 100),
        26: shared[30:300] + prose(5, 20) + shared[300:],
    }
    found = repeats.remove_repeats(documents(texts.items())).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found} == left(texts)


def test_repeated_words_go_though_shorter(documents):
    words = prose(9, 60).split()
    passage, short = " ".join(words[:50]), " ".join(words[:49])
    assert len(passage) < SIZE
    long = prose(8, 60).replace(" ", "").replace("\n", "") + prose(7, 60)
    texts = {
        1: f"{prose(1, 90)} {passage} {prose(2, 40)}",
        2: f"{passage} {prose(3, 90)}",
        3: f"{short} {prose(4, 90)}",
        4: f"{prose(5, 90)}{long}",
        5: f"{long}{prose(6, 90)}",
        6: "a " * 50 + prose(10, 20),
        7: prose(11, 20) + " b" + " a" * 50,
    }
    cut = {r.doc_id: r.text for r in repeats.without_repeats(documents(texts.items())).collect()}
    assert cut == {
        1: f"{prose(1, 90)}  {prose(2, 40)}",
        2: f" {prose(3, 90)}",
        3: texts[3],
        4: prose(5, 90),
        5: prose(6, 90),
        6: " " + prose(10, 20),
        7: prose(11, 20) + " b ",
    }


def test_filler_is_reduced_before_the_shuffle(documents, monkeypatch):
    sizes = documents([]).sparkSession.sparkContext.accumulator(0)
    merged = repeats._merged

    def measured(group):
        sizes.add(sum(len(x.as_py()) for x in group["keys"]))
        return merged(group)

    monkeypatch.setattr(repeats, "_merged", measured)
    texts = {1: "-" * 50_000, 2: prose(1, 100), 3: "=" * (SIZE + 1), 4: "ab" * 300}
    found = repeats.remove_repeats(documents(texts.items())).collect()
    assert {r.doc_id: r.n_removed for r in found} == {1: 50_000, 2: 0, 3: SIZE + 1, 4: 600}
    assert sizes.value < 10_000


def test_rows_keep_their_other_columns(documents):
    docs = documents([(1, prose(1, 100)), (None, prose(1, 100)), (2, None), (3, "short")])
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text, r.n_words) for r in cut.collect()) == [(0, "", "a"), (1, "", "a"), (2, "", "a"), (3, "short", "a")]


def test_empty_table(documents):
    assert repeats.remove_repeats(documents([])).count() == 0


def test_cut_texts_go_through_python_once(documents):
    plan = repeats.without_repeats(documents([(1, prose(1, 100)), (2, "short")]))._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "MapInArrow" not in plan.split("Union")[0]


def test_sorted_keys_take_little_room():
    # The keys of one text block in one of 200 buckets.
    keys = np.sort(np.random.default_rng(1).integers(7 << 56, (7 << 56) + (1 << 64) // 200, 1000, np.uint64))
    assert (repeats._keys(repeats._planes(keys)) == keys).all()
    assert len(repeats._planes(keys)) < 6.5 * len(keys)
    assert len(repeats._keys(repeats._planes(keys[:0]))) == 0
