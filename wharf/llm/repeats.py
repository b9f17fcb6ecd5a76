"""Removal of long passages that occur more than once, byte for byte.

A byte goes when some string of MATCH_BYTES over it also starts anywhere else,
in the same text or another. If a number of words is given, that many words in
a row are such a string too, however short they are. Matches are judged on the
texts as they come in, never across two texts.

Where long matches can be is found with a logarithmic family of suffix arrays.
Of every window, a string that may repeat, the array samples one suffix, chosen
by content, so equal windows sample the same one. Suffixes are ordered by a
fingerprint of their first PREFIX_BYTES, or fewer if windows can be shorter. Each new batch of texts gets its own array, is
merge-scanned against the arrays there are, and arrays of equal size are merged
into one of twice the size. Only windows around repeated suffixes are then
compared at full length.

Null texts count as empty, and are empty afterwards. Rows that repeat a text of
MATCH_BYTES or more lose all of it. Shorter texts stay whole. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.spans import SPACE, Fingerprints, map_texts, release_memory, spread, words
from wharf.llm.storage import KeyFilter, written

MATCH_BYTES = 400
PREFIX_BYTES = 256
PASSAGE_WORDS = 50
"""Words in a row that make a passage of prose; in most languages they take fewer than MATCH_BYTES."""
BATCHES = 4
"""Batches that a whole corpus is added in."""
BUCKET_KEYS = 1_000_000
"""Keys that one task sorts at a time, on average."""


def _planes(keys: np.ndarray) -> bytes:
    """Sorted keys as steps from each to the next, compressed by byte position: the upper bytes take no room."""
    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return len(keys).to_bytes(4, "little") + pa.compress(steps.T.tobytes(), "zstd", asbytes=True) if len(keys) else b""


def _keys(planes: bytes) -> np.ndarray:
    if not planes:
        return np.zeros(0, np.uint64)
    steps = pa.decompress(planes[4:], 8 * int.from_bytes(planes[:4], "little"), "zstd")
    return np.cumsum(np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _by_bucket(keys: np.ndarray, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of the sorted keys; a bucket is a range of keys, so it holds a stretch of the suffix order."""
    borders = np.array([(b << 64) // n_buckets for b in range(1, n_buckets)], np.uint64)
    for bucket, part in enumerate(np.split(keys, np.searchsorted(keys, borders))):
        if len(part):
            yield bucket, part


def _lowest(values: np.ndarray, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The lowest of the values from each start on, over its width: two overlapping stretches of a power of two hold it."""
    out = np.zeros(len(starts), np.uint64)
    levels = np.frexp(widths)[1] - 1
    for level in range(int(levels.max(initial=-1)) + 1):
        here, half = np.flatnonzero(levels == level), 1 << level
        out[here] = np.minimum(values[starts[here]], values[starts[here] + widths[here] - half])
        values = np.minimum(values[:-half], values[half:])
    return out


def _windows(data: np.ndarray, offsets: np.ndarray, n_words: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and sizes of all windows inside a text, the sampled suffix of each, and the fingerprint of every prefix.

    Those of MATCH_BYTES come first, then those of n_words words that are shorter.
    """
    starts = spread(offsets[:-1], np.maximum(np.diff(offsets) - MATCH_BYTES + 1, 0))
    sizes, prefix = np.full(len(starts), MATCH_BYTES), PREFIX_BYTES
    if n_words:
        begins, ends, firsts = words(data, offsets, SPACE)
        at = spread(firsts[:-1], np.maximum(np.diff(firsts) - n_words + 1, 0))
        lengths = ends[at + n_words - 1] - begins[at]
        short = lengths < MATCH_BYTES
        starts, sizes = np.concatenate([starts, begins[at][short]]), np.concatenate([sizes, lengths[short]])
        # Words of one byte each, with one byte between them.
        prefix = min(prefix, 2 * n_words - 1)
    prefixes = Fingerprints(data).windows(prefix)
    place = np.uint64((1 << len(prefixes).bit_length()) - 1)
    ranked = (prefixes & ~place) | np.arange(len(prefixes), dtype=np.uint64)
    return starts, sizes, (_lowest(ranked, starts, sizes - prefix + 1) & place).astype(np.int64), prefixes


def _distinct(sampled: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """The sampled suffixes, each once."""
    used = np.zeros(len(prefixes), dtype=bool)
    used[sampled] = True
    return np.flatnonzero(used)


def _merged(group: pa.Table) -> pa.Table:
    """Merge one bucket's arrays of distinct keys into one, and tell the keys that are in several or came as repeated."""
    keys = np.sort(np.concatenate([_keys(x.as_py()) for x in group["keys"]]))
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    again = np.unique(np.concatenate([keys[~new], *(_keys(x.as_py()) for x in group["repeated"])]))
    columns = [group["bucket"].slice(0, 1), pa.array([_planes(keys[new])], pa.binary()), pa.array([_planes(again)], pa.binary())]
    return pa.table(columns, ["bucket", "keys", "repeated"])


def _merge(rows: DataFrame) -> DataFrame:
    return written(rows.groupBy("bucket").applyInArrow(_merged, "bucket int, keys binary, repeated binary"), "suffix-array")


class SuffixIndex:
    """The suffix arrays of all texts added so far, each twice as large as the next or more."""

    def __init__(self, n_buckets: int, n_words: int | None = None) -> None:
        self.n_buckets = n_buckets
        self.n_words = n_words
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, docs: DataFrame, text_col: str = "text") -> list[DataFrame]:
        """Add a batch of texts; tables with the packed column ``repeated`` of suffixes in it that are now there twice."""
        n_buckets, n_words = self.n_buckets, self.n_words

        def work(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
            *_, sampled, prefixes = _windows(data, offsets, n_words)
            # A run of one character has an equal suffix at every byte: each key leaves once, however often it is here.
            keys, counts = np.unique(prefixes[_distinct(sampled, prefixes)], return_counts=True)
            rows, again = list(_by_bucket(keys, n_buckets)), dict(_by_bucket(keys[counts > 1], n_buckets))
            columns = [
                pa.array([b for b, _ in rows], pa.int32()),
                pa.array([_planes(k) for _, k in rows], pa.binary()),
                pa.array([_planes(again.get(b, keys[:0])) for b, _ in rows], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "keys", "repeated"])

        size, new = 1, _merge(map_texts(docs, work, "bucket int, keys binary, repeated binary", text_col, text_col))
        found = [new]
        for other_size, other in reversed(self.levels):
            # What was repeated within either is told already.
            merged = _merge(new.union(other).withColumn("repeated", F.lit(b"")))
            found.append(merged)
            if other_size == size:
                self.levels.pop()
                size, new = 2 * size, merged
        self.levels.append((size, new))
        return found


def _repeated_suffixes(docs: DataFrame, text_col: str, n_buckets: int, n_words: int | None) -> KeyFilter:
    """Add all texts to an index, batch by batch; a filter of the suffixes that occur more than once."""
    index, found = SuffixIndex(n_buckets, n_words), []
    for batch in range(BATCHES):
        found += index.add(docs.where(F.pmod(F.xxhash64(text_col, F.lit(1)), F.lit(BATCHES)) == batch), text_col)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for planes in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(_keys(planes.as_py()).view(np.int64))], ["key"])

    repeated = found[0].select("repeated")
    for table in found[1:]:
        repeated = repeated.union(table.select("repeated"))
    return KeyFilter(repeated.mapInArrow(unpack, "key long"))


def _marked(data: np.ndarray, offsets: np.ndarray, repeated: KeyFilter, n_words: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and sizes of the windows around repeated suffixes, and the texts that have any."""
    starts, sizes, sampled, prefixes = _windows(data, offsets, n_words)
    suffixes = _distinct(sampled, prefixes)
    again = np.zeros(len(prefixes), dtype=bool)
    again[suffixes] = repeated.may_hold(prefixes[suffixes])
    marked = again[sampled]
    starts = starts[marked]
    return starts, sizes[marked], np.unique(np.searchsorted(offsets, starts, "right") - 1)


def _unpacked(runs: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the windows that runs of neighbouring ones of equal size stand for."""
    firsts, counts, sizes = (runs[name].values.to_numpy() for name in ("firsts", "counts", "sizes"))
    return spread(firsts, counts), np.repeat(sizes, counts)


def _decoded(kept: list[bytes]) -> pa.Array:
    """What is left, as text; a character cut in two goes as well."""
    return pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False, n_words: int | None = None) -> DataFrame:
    """Per row of docs: the id column, ``kept`` (the bytes left, or the text they make), n_bytes, n_removed and n_spans (removed stretches).

    Strings of MATCH_BYTES that repeat are removed, and with n_words those of that many words too.
    """
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    repeated = _repeated_suffixes(docs, text_col, total // (BUCKET_KEYS * (MATCH_BYTES - PREFIX_BYTES) // 2) + 1, n_words)
    kind = docs.schema[id_col].dataType.simpleString()

    def untouched(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        rest = np.setdiff1d(np.arange(len(ids)), _marked(data, offsets, repeated, n_words)[2])
        texts = left([data[offsets[i] : offsets[i + 1]].tobytes() for i in rest])
        sizes, none = np.diff(offsets)[rest], np.zeros(len(rest), np.int64)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(rest)), texts, pa.array(sizes), pa.array(none), pa.array(none)], names)

    def packed(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts, lengths, texts = _marked(data, offsets, repeated, n_words)
        if len(texts):
            sizes = np.diff(offsets)[texts]
            moved = np.zeros(len(ids), np.int64)
            moved[texts] = offsets[texts] - (np.cumsum(sizes) - sizes)
            starts = starts - moved[np.searchsorted(offsets, starts, "right") - 1]
            breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(lengths) != 0))
            begins = np.concatenate([[0], breaks + 1])
            runs = {"firsts": starts[begins], "counts": np.diff(np.append(begins, len(starts))), "sizes": lengths[begins]}
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), ids.take(pa.array(texts))),
                    pa.array([sizes], pa.list_(pa.int64())),
                    pa.array([data[spread(offsets[texts], sizes)].tobytes()], pa.binary()),
                    pa.StructArray.from_arrays([pa.array([x], pa.list_(pa.int64())) for x in runs.values()], list(runs)),
                ],
                ["ids", "sizes", "data", "runs"],
            )

    names = [id_col, "kept", "n_bytes", "n_removed", "n_spans"]
    left = _decoded if as_text else partial(pa.array, type=pa.binary())
    schema = f"`{id_col}` {kind}, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long"
    runs = "runs struct<firsts: array<long>, counts: array<long>, sizes: array<long>>"
    blocks = map_texts(docs, packed, f"ids array<{kind}>, sizes array<long>, data binary, {runs}", id_col, text_col)
    blocks = written(blocks.withColumn("block", F.monotonically_increasing_id()), "marked-texts", "zstd")
    n_windows = blocks.agg(F.coalesce(F.sum(F.aggregate("runs.counts", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()[0]
    n_buckets = n_windows // BUCKET_KEYS + 1

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data = np.frombuffer(batch.column(1)[k].as_buffer(), np.uint8)
                starts, lengths = _unpacked(batch.column(2)[k])
                keys = np.unique(Fingerprints(data).of(starts, starts + lengths))
                rows = list(_by_bucket(keys, n_buckets))
                columns = [
                    pa.array([b for b, _ in rows], pa.int32()),
                    pa.array([batch.column(0)[k].as_py()] * len(rows), pa.int64()),
                    pa.array([_planes(part) for _, part in rows], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "block", "keys"])
        release_memory()

    def answered(group: pa.Table) -> pa.Table:
        parts = [_keys(x.as_py()) for x in group["keys"]]
        keys = np.sort(np.concatenate(parts))
        twice = keys[1:][keys[1:] == keys[:-1]]
        # The search costs as much as the part is long, however many parts a bucket has.
        answers = [np.packbits(np.searchsorted(twice, part, "right") > np.searchsorted(twice, part)).tobytes() for part in parts]
        sizes = pa.array([len(part) for part in parts], pa.int64())
        return pa.table([group["block"], group["bucket"], sizes, pa.array(answers, pa.binary())], ["block", "bucket", "n", "bits"])

    windows = blocks.select("block", "data", "runs").mapInArrow(keyed, "bucket int, block long, keys binary")
    answers = windows.groupBy("bucket").applyInArrow(answered, "block long, bucket int, n long, bits binary")
    answers = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "bits"))).alias("answers"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, sizes = batch.column(0)[k].values, batch.column(1)[k].values.to_numpy()
                data = np.frombuffer(batch.column(2)[k].as_buffer(), np.uint8)
                starts, lengths = _unpacked(batch.column(3)[k])
                bits = [np.unpackbits(np.frombuffer(x["bits"], np.uint8))[: x["n"]] for x in batch.column(4)[k].as_py()]
                keys, which, counts = np.unique(Fingerprints(data).of(starts, starts + lengths), return_inverse=True, return_counts=True)
                twice = ((np.concatenate(bits) > 0) | (counts > 1))[which]
                starts, stops = starts[twice], (starts + lengths)[twice]
                edges = np.bincount(starts, minlength=len(data) + 1) - np.bincount(stops, minlength=len(data) + 1)
                gone = np.cumsum(edges[:-1]) > 0
                ends = np.cumsum(sizes)
                rows = [(a, b, gone[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                kept = left([data[a:b][~mask].tobytes() for a, b, mask in rows])
                removed = pa.array([int(mask.sum()) for _, _, mask in rows], pa.int64())
                spans = pa.array([int(mask[:1].sum() + (mask[1:] & ~mask[:-1]).sum()) for _, _, mask in rows], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, kept, pa.array(sizes), removed, spans], names)
        release_memory()

    changed = blocks.join(answers, "block").select("ids", "sizes", "data", "runs", "answers").mapInArrow(cut, schema)
    return map_texts(docs, untouched, schema, id_col, text_col).union(changed)


def without_repeats(docs: DataFrame, text_col: str = "text", n_words: int | None = PASSAGE_WORDS) -> DataFrame:
    """The rows of docs with repeated passages, of n_words or of MATCH_BYTES, cut out of their texts; a character cut in two goes as well."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col))
    cut = remove_repeats(docs.select(others.alias("doc"), F.col(text_col).alias("text")), "doc", as_text=True, n_words=n_words)
    return cut.select(*(F.col("kept").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))
