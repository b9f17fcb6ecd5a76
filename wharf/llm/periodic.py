"""Periodic runs of words: stretches that repeat one phrase four times or more.

Texts that loop, as broken pages and failed generations do, hold few words worth
learning. A run is a longest stretch of words in which words ``period`` apart are
equal, at least four periods and six words long.

Runs are found with a dictionary of basic factors: every stretch of 1, 2, 4, ...
words gets a name, built from the names of its two halves. Where a stretch
occurs again so soon that both occurrences lie within twice its length, their
distance may be a period. In a run, neighbouring places share that distance: they
form one progression, which extends to the whole run. Each period is looked for
at the shortest stretch that holds it, so no run is found twice.

Null and empty texts have no runs and collapse to an empty text. Repeated rows
are treated alike, an empty table gives an empty result, and further columns are
not read. A very long text is worked on in one task, with a few numbers per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.spans import CHUNK_BYTES, SPACE, Fingerprints, map_texts, mix, words

MIN_WORDS = 6
MIN_PERIODS = 4

_JOIN = np.uint64(0xD1342543DE82EF95)


def _word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for each word, made piece by piece so that long texts need little memory."""
    names = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, base + CHUNK_BYTES)))
        piece = Fingerprints(data[base : ends[last - 1]])
        names[first:last] = piece.of(starts[first:last] - base, ends[first:last] - base)
        first = last
    return names


def runs_of(names: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, by first word, then period.

    ``names`` are those of the words of several texts, ``firsts`` the index of each
    text's first word, then the end. Runs never cross two texts.
    """
    counts = np.diff(firsts)
    text_end = np.repeat(firsts[1:], counts)
    places, size = np.arange(len(names)), 1
    found = [np.zeros((3, 0), np.int64)]
    while len(places) and 2 * size < counts.max():
        order = places[np.argsort(names[places], kind="stable")]
        here, after = order[:-1], order[1:]
        again = (names[here] == names[after]) & (after < text_end[here])
        here, after = here[again], after[again]
        near = (after - here <= size) & (2 * (after - here) > size)
        at = here[near]
        by_place = np.argsort(at)
        at, period = at[by_place], (after - here)[near][by_place]
        begins = np.ones(len(at), dtype=bool)
        begins[1:] = (at[1:] != at[:-1] + 1) | (period[1:] != period[:-1])
        begins = np.flatnonzero(begins)
        lasts = np.append(begins[1:], len(at))[: len(begins)] - 1
        start, period = at[begins], period[begins]
        length = at[lasts] - start + period + size
        long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append(np.stack([start, length, period])[:, long])
        # A longer stretch can only occur again where its first half does.
        places = np.union1d(here, after)
        places = places[places + 2 * size <= text_end[places]]
        names = mix(names[:-size] * _JOIN + names[size:])
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def _collapse(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, kept: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the kept words, joined by single spaces, and the offset of each text, then the end."""
    before = np.concatenate([[0], np.cumsum(kept)])
    led = kept & (before[:-1] > np.repeat(before[firsts[:-1]], np.diff(firsts)))
    out = data.copy()
    out[starts[led] - 1] = 0x20
    edges = np.zeros(len(data) + 1, np.int8)
    edges[(starts - led)[kept]] += 1
    edges[ends[kept]] -= 1
    sizes = np.where(kept, ends - starts + led, 0)
    return out[np.cumsum(edges[:-1], dtype=np.int8) > 0], np.concatenate([[0], np.cumsum(sizes)])[firsts]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``runs`` (start word, length and period in words) and ``collapsed``.

    ``collapsed`` is the text without the repetitions: of each run only the first period stays, and
    words are joined by single spaces.
    """

    def work(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts, ends, firsts = words(data, offsets, SPACE)
        start, length, period = runs_of(_word_names(data, starts, ends), firsts)
        cover = np.zeros(len(starts) + 1, np.int64)
        np.add.at(cover, start + period, 1)
        np.add.at(cover, start + length, -1)
        text, borders = _collapse(data, starts, ends, firsts, np.cumsum(cover[:-1]) == 0)
        # The text of a word: the last one that begins at or before it, past empty texts.
        owner = np.searchsorted(firsts, start, "right") - 1
        fields = [pa.array(x) for x in (start - firsts[owner], length, period)]
        runs = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(start, firsts).astype(np.int32)),
            pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
        )
        collapsed = pa.StringArray.from_buffers(
            len(ids), pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(text))
        )
        yield pa.RecordBatch.from_arrays([ids, runs, collapsed], [id_col, "runs", "collapsed"])

    schema = f"`{id_col}` {{id}}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_texts(docs, work, schema, id_col, text_col)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most repetitions, and digests of all runs and of the collapsed text.

    Of runs that repeat equally often, the first is reported, then the one with the shorter period.
    Documents without a run have nulls there.
    """
    found = find_runs(docs)
    strongest = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                (r.length / r.period).alias("exponent"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")
            ),
        )
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("top", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        "top.length",
        (-F.col("top.period")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
