"""Near-duplicate groups against all pairs compared in Python."""

import re

from tests.llm.conftest import ODD_TEXTS, prose
from wharf.llm import near


def shingles(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts):
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_groups_equal_all_pairs(documents):
    texts = dict(enumerate([*ODD_TEXTS, prose(1, 100), prose(1, 100), prose(1, 100).upper(), "ONE"]))
    words = prose(4, 200).split()
    for k in range(12):  # a chain: each differs a little from the one before
        words[16 * k] = f"new{k}"
        texts[100 + k] = " ".join(words)
    texts[200] = " ".join(words[:150] + prose(5, 60).split())
    found = near.near_duplicates(documents(texts.items())).collect()
    expected = groups(texts)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(texts[r.doc_id])) for r in found)


def test_one_of_each_group_stays_with_all_columns(documents):
    docs = documents([(3, prose(1, 80)), (2, prose(1, 80)), (None, "no id"), (7, prose(2, 80)), (7, prose(2, 80))])
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 7, 7]


def test_empty_table(documents):
    assert near.near_duplicates(documents([])).count() == 0
