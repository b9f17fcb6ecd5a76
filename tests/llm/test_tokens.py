"""Encoding, lengths and packed files against the tokenizer used directly, and exact round trips."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS, prose
from wharf.llm import bpe, lengths, packed_ids

TEXTS = [*ODD_TEXTS, "don't 'S  \n x", "日本 語  テ　 x", prose(1, 300), prose(1, 300)]


@pytest.fixture(scope="module")
def expected(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_ids_and_round_trip(documents, tokenizer_file, expected):
    encoded = bpe.encode(documents(enumerate(TEXTS)), tokenizer_file)
    for row in bpe.decode(encoded, tokenizer_file).collect():
        assert (row.ids, row.text) == (expected[row.doc_id], TEXTS[row.doc_id] or "")


def test_round_trip_in_one_pass(documents, tokenizer_file, expected, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_FRAGMENTS", 20)
    for row in bpe.round_trip(documents(enumerate(TEXTS)), tokenizer_file).collect():
        assert (row.ids, row.text) == (expected[row.doc_id], TEXTS[row.doc_id] or "")


def test_fragments_are_forgotten(tokenizer_file, monkeypatch):
    """Texts of many different words, more than are remembered."""
    monkeypatch.setattr(bpe, "MAX_FRAGMENTS", 50)
    with open(tokenizer_file, encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for seed in range(8):
        text = prose(seed, 200)
        ids, _ = codec.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture
def codec(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        return bpe.Codec(file.read())


def encoded(codec, texts):
    data = [t.encode() for t in texts]
    ids, firsts = codec.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    return [ids[a:b].tolist() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]


def test_a_word_is_encoded_once_whatever_mark_follows(codec):
    words, marks = prose(1, 40).replace(".", "").split(), ",.;:!?)"
    text = "".join(f" {word}{mark}" for word in words for mark in marks)
    assert encoded(codec, [text]) == [codec.tokenizer.encode(text, add_special_tokens=False).ids]
    assert len(codec.keys) == len(set(words)) + len(marks)


def test_marks_between_words(codec):
    """Made-up strings of letters, digits, marks and spaces in any order."""
    rng = np.random.default_rng(5)
    parts = [*"aZst19 \n\t'.,|<>(_-\"", "é", "\u0301", "…", "²", "\u00a0", "'s", "'ll", " the", "<|endoftext|>", "  "]
    texts = ["".join(rng.choice(parts, rng.integers(0, 30))) for _ in range(2000)]
    assert encoded(codec, texts) == [codec.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_that_are_added_tokens(codec):
    """Letters that the vocabulary alone would put together differently."""
    codec.tokenizer.add_tokens(["abc", "the"])
    text = prose(3, 300) + " abcabc the other"
    ids = codec.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoded(bpe.Codec(codec.tokenizer.to_str()), [text]) == [ids]


def test_length_histogram(documents, tokenizer_file, expected):
    sizes = [len(x) for x in expected]
    table = lengths.length_histogram(documents(enumerate(TEXTS)), tokenizer_file).cache()
    for row in table.collect():
        assert row.n_docs == sizes.count(row.n_tokens)
        assert row.tokens_cut == sum(min(n, row.n_tokens) for n in sizes)
    cut = {r.context_limit: r.tokens for r in lengths.tokens_at_limits(table, [3, 100, 10**6]).collect()}
    assert cut == {limit: sum(min(n, limit) for n in sizes) for limit in cut}
    middle = lengths.length_quantiles(table, [0.5]).first().n_tokens
    assert middle == sorted(sizes)[-(-len(sizes) // 2) - 1]
    assert lengths.length_histogram(documents([]), tokenizer_file).count() == 0


def test_packed_files(spark, documents, tokenizer_file, expected, scratch):
    packed_ids.write_packed(documents(enumerate(TEXTS)), tokenizer_file, f"{scratch}/ids")
    start = 0
    for row in packed_ids.read_packed(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = np.array([*expected[row.doc_id], packed_ids.END_ID], "<u4")
        assert tuple(row) == (row.doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    packed_ids.write_packed(documents([]), tokenizer_file, f"{scratch}/none")
    assert packed_ids.read_packed(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("n_symbols", [1, 2, 3, 400, 50_000])
def test_huffman_codes_fit_and_decode(n_symbols):
    rng = np.random.default_rng(n_symbols)
    counts = (rng.pareto(0.4, n_symbols) * 2 + 1).astype(np.int64)
    sizes = packed_ids.code_lengths(counts)
    assert sizes.max() <= packed_ids.MAX_BITS
    ids = rng.integers(0, n_symbols, 1000)
    bits, checkpoints = packed_ids.pack(ids, packed_ids.canonical_codes(sizes)[0], sizes)
    assert (packed_ids.unpack(bits, checkpoints, len(ids), sizes) == ids).all()
