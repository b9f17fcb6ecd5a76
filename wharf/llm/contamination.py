"""Benchmark decontamination with a broadcast set of benchmark word windows.

Words are runs of ASCII letters, digits and all characters beyond ASCII, A to Z
compared without case. Every run of WINDOW_WORDS words of a benchmark item is a
window; an item with fewer words is one window. The windows of a group of items
are sent to the workers, which scan each document's own windows against them
and compare every distinct hit word for word.

Null and wordless documents have no words and no hits; null and wordless items
have no windows. Items that repeat an id count once. Rows that repeat a
document are judged alike. With an empty benchmark nothing is hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.spans import SEPARATORS, Fingerprints, chunks, lists, mix, release_memory, spread, text_bytes, words
from wharf.llm.storage import written

WINDOW_WORDS = 13
CLEAN_SHARE = 20
"""A document is contaminated when at least one word in this many is hit."""

GROUP_BYTES = 32 << 20
"""Benchmark text sent to the workers at a time; a larger benchmark is scanned for in several passes."""


class Windows(NamedTuple):
    """Windows in order of length and key: their keys and items, and where their words stand in the items' own text."""

    lengths: np.ndarray
    keys: np.ndarray
    items: np.ndarray
    first_words: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    names: list[str]


def _keys(hashes: np.ndarray, length: int) -> np.ndarray:
    """Keys of every run of that many words, also those that run over the end of a text."""
    out = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for k in range(length):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(out)])
    return out


def _item_windows(texts: pa.ChunkedArray, names: list[str]) -> Windows:
    data, offsets = text_bytes(texts)
    starts, ends, firsts = words(data, offsets, SEPARATORS)
    hashes = np.concatenate(
        [np.zeros(0, np.uint64)]
        + [
            Fingerprints(data[offsets[a] : offsets[b]], fold=True).of(
                starts[firsts[a] : firsts[b]] - offsets[a], ends[firsts[a] : firsts[b]] - offsets[a]
            )
            for a, b in chunks(offsets)
        ]
    )
    counts = np.diff(firsts)
    parts = []
    for length in np.unique(np.minimum(counts[counts > 0], WINDOW_WORDS)).tolist():
        of = np.flatnonzero(counts >= length if length == WINDOW_WORDS else counts == length)
        runs = counts[of] - length + 1
        at = spread(firsts[of], runs)
        parts.append((np.full(len(at), length), _keys(hashes, length)[at], np.repeat(of, runs), at))
    lengths, keys, items, at = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 4
    order = np.lexsort((keys, lengths))
    return Windows(lengths[order], keys[order].astype(np.uint64), items[order], at[order], data, starts, ends, names)


def _same_words(found: Windows, window: int, length: int, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bool:
    """Whether the words from starts[0] on are those of the window."""
    at = found.first_words[window]
    own = [data[a:b].tobytes().lower() for a, b in zip(starts[:length], ends[:length], strict=True)]
    other = zip(found.starts[at : at + length], found.ends[at : at + length], strict=True)
    return own == [found.text[a:b].tobytes().lower() for a, b in other]


def _scan(found: Windows, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of each text's first word; the words hit, as a mask; and the (text, item) pairs that occur, as rows."""
    starts, ends, firsts = words(data, offsets, SEPARATORS)
    hashes, text = Fingerprints(data, fold=True).of(starts, ends), np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    edges, pairs = np.zeros(len(starts) + 1, np.int64), [np.zeros((0, 2), np.int64)]
    for length in np.unique(found.lengths).tolist():
        low, high = np.searchsorted(found.lengths, [length, length + 1])
        known, keys = found.keys[low:high], _keys(hashes, length)
        at = np.searchsorted(known, keys)
        hit = np.flatnonzero((known[np.minimum(at, len(known) - 1)] == keys) & (text[: len(keys)] == text[length - 1 :]))
        distinct, where, which = np.unique(keys[hit], return_index=True, return_inverse=True)
        left, right = np.searchsorted(known, distinct), np.searchsorted(known, distinct, "right")
        same = [_same_words(found, low + w, length, data, starts[hit[k] :], ends[hit[k] :]) for w, k in zip(left, where, strict=True)]
        sure = np.array(same, dtype=bool)[which]
        hit, which = hit[sure], which[sure]
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + length, -1)
        texts, windows = np.unique(np.stack([text[hit], which]), axis=1)
        counts = right[windows] - left[windows]
        pairs.append(np.stack([np.repeat(texts, counts), found.items[low + spread(left[windows], counts)]], axis=1))
    return firsts, np.cumsum(edges[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """All other columns of docs as the struct ``doc``, and the text, with n_words, n_hit, hit_words, items and contaminated.

    ``hit_words`` are the numbers, from 0, of the words inside benchmark windows; ``items`` are the ids, as
    text, of the items with a window in the document.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_groups = total // GROUP_BYTES + 1
    empty = F.lit(None)
    frame = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("doc"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
        empty.cast("array<int>").alias("hit_words"), empty.cast("array<string>").alias("items"),
    )
    for group in range(n_groups):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_groups)) == group).toArrow()
        sent = docs.sparkSession.sparkContext.broadcast(_item_windows(part["text"], part["item"].to_pylist()))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = text_bytes(batch.column("text"))
                for a, b in chunks(offsets):
                    rows = batch.slice(a, b - a)
                    firsts, mask, pairs = _scan(sent.value, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                    hit = np.flatnonzero(mask)
                    ends = np.searchsorted(hit, firsts)
                    own = (hit - np.repeat(firsts[:-1], np.diff(ends))).astype(np.int32)
                    names = pa.array([sent.value.names[i] for i in pairs[:, 1]], pa.string())
                    found = pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], np.arange(b - a + 1)).astype(np.int32)), names)
                    columns = {"n_words": pa.array(np.diff(firsts)), "new_hits": lists(own, ends), "new_items": found}
                    yield pa.RecordBatch.from_arrays([*rows.columns, *columns.values()], [*rows.schema.names, *columns])
            release_memory()

        before = frame.drop("n_words")
        kinds = ", ".join(f"{name} {kind}" for name, kind in before.dtypes)
        frame = before.mapInArrow(run, f"{kinds}, n_words long, new_hits array<int>, new_items array<string>")
        frame = frame.select(
            "doc", "text", "n_words",
            F.array_union(F.coalesce("hit_words", F.array().cast("array<int>")), "new_hits").alias("hit_words"),
            F.array_union(F.coalesce("items", F.array().cast("array<string>")), "new_items").alias("items"),
        )
        if group + 1 < n_groups:
            frame = written(frame, "benchmark-hits")
    n_hit = F.size("hit_words").cast("long")
    return frame.select(
        "doc", "text", "n_words", n_hit.alias("n_hit"), "hit_words", F.array_compact(F.array_distinct("items")).alias("items"),
        ((n_hit > 0) & (CLEAN_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all columns of docs."""
    clean = find_overlap(docs, benchmark).where("not contaminated")
    return clean.select(*("text" if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
