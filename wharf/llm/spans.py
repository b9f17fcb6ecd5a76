"""Vectorised text helpers over the UTF-8 bytes of an Arrow string column.

A batch of texts is one byte array with document offsets. Words and fixed
windows are spans of that array; each gets a 64-bit fingerprint from one running
polynomial sum, so a task never loops over words in Python. Equal spans always
have equal fingerprints; different ones collide with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES_LOWER = _BYTE_CODES[_LOWER]

CHUNK_BYTES = 1 << 19
"""Texts are worked on in chunks of about this size, so arrays of eight bytes per character stay small."""

BATCH_ROWS = 1000
"""Texts sent to a Python worker at once. Spark's own default of 10,000 takes tens of megabytes a task, several times over."""

SPACE = np.zeros(256, dtype=bool)
"""Bytes that separate words: space and the ASCII controls 0x09 to 0x0D."""
SPACE[[0x20, *range(0x09, 0x0E)]] = True

SEPARATORS = np.zeros(256, dtype=bool)
"""Bytes that separate alphanumeric words: every ASCII character that is not a digit or letter."""
SEPARATORS[:128] = True
SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offset of each text's first byte, then the end; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about chunk_bytes each; a longer text has a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        yield first, min(last, n)
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection, so it adds no collisions."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Powers:
    """Powers of the polynomial base and of its inverse. Those for a usual chunk are kept, longer ones are made when needed."""

    def __init__(self) -> None:
        self.kept: tuple[np.ndarray, np.ndarray] | None = None

    @staticmethod
    def _make(n: int) -> tuple[np.ndarray, np.ndarray]:
        out = []
        for base in (_BASE, _INVERSE):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            out.append(np.multiply.accumulate(steps, out=steps))
        return out[0], out[1]

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        usual = CHUNK_BYTES + (1 << 17)
        if n > usual:
            return self._make(n)
        self.kept = self.kept or self._make(usual)
        return self.kept


_POWERS = Powers()


class Fingerprints:
    """Fingerprints of any span of one chunk of bytes; ASCII letters compare without case if fold."""

    def __init__(self, data: np.ndarray, fold: bool = False) -> None:
        up, self.down = _POWERS.get(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_CODES_LOWER if fold else _BYTE_CODES)[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Of every window of the length, by its start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n]) if n > 0 else np.zeros(0, np.uint64)


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word, then the end.

    Words never run over the border of two texts.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    edges = inside[1:] != inside[:-1]
    borders = offsets[1:-1]
    touching = np.unique(borders[inside[borders] & inside[borders + 1]]) if len(data) else borders[:0]
    starts = np.flatnonzero(edges & inside[1:])
    ends = np.flatnonzero(edges & inside[:-1])
    if len(touching):
        starts, ends = np.sort(np.concatenate([starts, touching])), np.sort(np.concatenate([ends, touching]))
    return starts, ends, np.searchsorted(starts, offsets)


def sequences(hashes: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each run of length words within a text, and the index of each text's first run.

    A text with fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    n = int(begins[-1])
    at = np.arange(n) + np.repeat(firsts[:-1] - begins[:-1], runs)
    ends = np.minimum(at + length, np.repeat(firsts[1:], runs))
    out = np.zeros(n, np.uint64)
    for k in range(length):
        there = at + k < ends
        step = hashes[np.minimum(at + k, len(hashes) - 1)] if n else hashes[:0]
        out = np.where(there, mix(out * np.uint64(_BASE) + step), out)
    return out, begins


def release_memory() -> None:
    """Return what a task has freed to the system; its Python worker stays for later tasks and would keep it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(docs: DataFrame, work: Callable, schema: str, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Apply work(ids, data, offsets) to every chunk of texts; it yields Arrow batches of the schema.

    The schema's ``{id}`` stands for the type of the id column. Other columns of docs are not read.
    The session's Arrow batches are limited to BATCH_ROWS rows from here on.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(docs.sparkSession.conf.get(setting)) <= BATCH_ROWS:
        docs.sparkSession.conf.set(setting, BATCH_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in chunks(offsets, chunk_bytes):
                yield from work(batch.column(0).slice(a, b - a), data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        release_memory()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, schema.replace("{id}", kind))


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column of the values between successive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every run, one run after the other."""
    begins = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - begins, counts)
