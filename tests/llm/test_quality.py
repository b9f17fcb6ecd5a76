"""Quality figures against a plain count, and the verdicts of each line rule."""

import re
from collections import Counter

from tests.llm.conftest import ODD_TEXTS, prose
from wharf.llm import quality


def figures(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_figures_equal_a_plain_count(documents):
    texts = [*ODD_TEXTS, "a b c a b c", "a b a b a", "x\nx\n\nx", "# | <b> &", prose(1, 80), prose(1, 80)]
    rows = quality.judge(documents(enumerate(texts))).collect()
    for row in rows:
        got = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words
        assert got == figures(row.doc.text), row.doc.doc_id


def test_failing_lines_go_and_poor_documents_are_rejected(documents):
    good = prose(2, 120)
    menu = "Home | News | Sport | Travel | Contact"
    shouting = "\n".join("WIN!! NOW!! BIG!! PRIZE!!" for _ in range(30))
    docs = documents([(1, good), (2, f"{menu}\n{good}\nAll rights reserved."), (3, f"{prose(3, 60)}\n{shouting}"), (4, None), (5, "short")])
    kept = {row.doc_id: row.text for row in quality.keep_good(docs).collect()}
    assert kept == {1: good, 2: good}
    assert quality.keep_good(docs).columns == docs.columns


def test_short_sentences_stay(documents):
    spoken = ["Yes, he did.", '"I know," she said.', "\"No,\" he said, \"I don't.\"", "Oh, well, so be it!", "(So he did.)", "Wait -- what is it?"]
    text = "\n".join([*spoken, *(f'"Oh, {w}," said {w[::-1]}.' for w in set(prose(4, 60).replace(".", "").split()))])
    symbols = "=-=-= *** =-=-= ***\n1.) -> {a} [b] ;; (c)\n. . . , , , . . ."
    kept = {row.doc_id: row.text for row in quality.keep_good(documents([(1, text), (2, f"{text}\n{symbols}")])).collect()}
    assert kept == {1: text, 2: text}


def test_empty_table(documents):
    assert quality.keep_good(documents([])).count() == 0
