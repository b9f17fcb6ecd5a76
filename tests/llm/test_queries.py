"""The ready-to-run jobs and the cleaning pipeline over a small data folder. All texts are made up for these tests."""

import math
import os
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import prose
from wharf.llm import bpe, queries

PASSAGE = prose(9, 120)
TEXTS = {
    10: prose(1, 300), 11: prose(1, 300), 12: f"{prose(2, 300)}\n{PASSAGE}", 13: f"{prose(3, 300)}\n{PASSAGE}",
    14: f"{prose(4, 60)}\n{prose(5, 60)}", 15: None, 16: "", 17: "too short", 18: prose(8, 300),
}


def digest(text):
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, text, "en", None, len(text or "")) for i, text in TEXTS.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    items = [("b2", prose(5, 60)), ("b1", prose(5, 60).upper()), ("b3", prose(6, 60)), ("b4", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in TEXTS], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_of_the_pipeline(spark, folder, tokenizer_file, monkeypatch):
    results, write = {}, corpus_pipeline.written

    def recorded(frame, name):
        results[name] = write(frame, name)
        return results[name]

    monkeypatch.setattr(corpus_pipeline, "written", recorded)
    decoded = {r.doc_id: r.text for r in bpe.decode(corpus_pipeline.run(spark, folder), tokenizer_file).collect()}
    assert list(results) == [name for name, _ in corpus_pipeline.STAGES]
    *cleaned, _ = results.values()
    rows = [stage.collect() for stage in cleaned]
    assert [{r.doc_id for r in stage} for stage in rows] == [{10, 11, 12, 13, 14, 18}, {10, 12, 13, 14, 18}, {10, 12, 13, 14, 18}, {10, 12, 13, 18}]
    for stage, found in zip(cleaned, rows, strict=True):
        assert stage.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert all(r.n_chars == len(r.text) for r in found)
    shared = len(os.path.commonprefix([TEXTS[12][::-1], TEXTS[13][::-1]]))
    assert decoded == {10: TEXTS[10], 12: TEXTS[12][:-shared], 13: TEXTS[13][:-shared], 18: TEXTS[18]}


def test_digests_of_token_ids(spark, folder, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for row in queries.bpe_round_trip(spark, folder).collect():
        text = TEXTS[row.doc_id] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert tuple(row)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(text))


def test_digests_without_repeated_passages(spark, folder):
    texts = {i: (text or "").encode() for i, text in TEXTS.items()}
    seen = Counter(text[k : k + 400] for text in texts.values() for k in range(len(text) - 399))
    for row in queries.repeated_passages(spark, folder).collect():
        text = texts[row.doc_id]
        cut = {k + j for k in range(len(text) - 399) if seen[text[k : k + 400]] > 1 for j in range(400)}
        spans = sum(k - 1 not in cut for k in cut)
        assert tuple(row)[1:] == (len(text), len(cut), spans, digest(bytes(b for k, b in enumerate(text) if k not in cut)))


def test_digests_of_benchmark_items(spark, folder):
    found = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_overlap(spark, folder).collect()}
    assert found[14] == (120, 60, 2, digest("b1,b2"), True)
    assert found[15] == found[16] == (0, 0, 0, digest(""), False)
    assert [i for i, row in found.items() if row[-1]] == [14]


def test_folds_of_the_trained_models(spark, folder):
    scores = queries.toxicity_scores(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in scores} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in TEXTS}
    assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in scores)

    tokens = {i: [*(text or "").lower().split(), None] for i, text in TEXTS.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in TEXTS}
    counts = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    total = counts.total()
    for row in queries.language_model_scores(spark, folder).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert tuple(row)[1:5] == (held_out[row.doc_id], len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0
