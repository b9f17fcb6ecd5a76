"""Periodic runs against a search of every period at every word."""

import random
import re

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS
from wharf.llm import periodic


def runs_by_search(words):
    """(start, length, period) of all runs, found by trying every period."""
    numbers = {word: k for k, word in enumerate(dict.fromkeys(words))}
    words = np.array([numbers[w] for w in words])
    found = []
    for period in range(1, len(words) // 4 + 1):
        equal = np.diff(np.concatenate([[0], words[:-period] == words[period:], [0]]).astype(int))
        for start, end in zip(np.flatnonzero(equal == 1).tolist(), np.flatnonzero(equal == -1).tolist()):
            run = words[start : end + period]
            if len(run) >= max(6, 4 * period) and not any((run[:-p] == run[p:]).all() for p in range(1, period)):
                found.append((start, len(run), period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def looping_texts():
    """Made-up texts of few different words that repeat phrases, some of them inside each other."""
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(150)]
    for _ in range(100):
        unit = "".join(rng.choices("abc", k=rng.randrange(1, 9))) * rng.randrange(2, 7)
        texts.append(("x" + unit + rng.choice("xyz")) * rng.randrange(1, 6))
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("texts", [looping_texts(), [*ODD_TEXTS, "so so so so so so", "so so so so so so"]], ids=["loops", "odd"])
def test_runs_and_collapsed_text(documents, texts):
    rows = periodic.find_runs(documents(enumerate(texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        expected = runs_by_search(words)
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == collapsed(words, expected)


def test_long_text(documents):
    """A text of several megabytes, longer than the pieces it is read in."""
    phrase = " ".join(f"word{i}" for i in range(1000))
    row = periodic.find_runs(documents([(1, "start " + " ".join([phrase] * 400) + " end")])).first()
    assert [tuple(r) for r in row.runs] == [(1, 400_000, 1000)]
    assert row.collapsed == f"start {phrase} end"


def test_report_names_the_strongest_run(documents):
    report = periodic.run_report(documents([(1, "a a a a a a b c b c b c b c b c b c b"), (2, "no loops here"), (3, None)]))
    rows = {r.doc_id: r for r in report.collect()}
    assert rows[1][1:6] == (2, 6, 13, 2, 6500)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
    assert periodic.run_report(documents([])).count() == 0


def test_runs_stay_within_their_text():
    names = np.array([5, 5, 5, 5, 5, 5, 5, 5], np.uint64)
    assert [x.tolist() for x in periodic.runs_of(names, np.array([0, 0, 5, 8]))] == [[], [], []]
