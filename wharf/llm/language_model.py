"""Language-model scores from a log-frequency Bloom filter.

The model holds the counts of single tokens, and those of runs of two and three
tokens in a Bloom filter. A run's count is rounded down to a level, and the run is
inserted once for every level up to its own; asking for level after level until one
is missing gives the count back. A token's probability starts from its own share, to
which half an occurrence is added. The tokens seen after the one before it, then after
the two before it, correct that share, the more the oftener those were seen; after
a history never seen the shorter one's probability stands. How much evidence a
correction needs is what gives all training texts together the highest score, each
scored without its own counts.

Tokens are the words between white space, letters A to Z compared without case,
and one end of text. A null, empty or blank text is its end alone. A token never
seen in training counts as half an occurrence, so it is less likely than any seen one. Rows that
repeat an id are scored as one document: their figures are sums. With no
training text every token is unseen.

The model is never in one place. Blocks of texts send the keys of their tokens and
runs, each once, to buckets of keys; a bucket adds up the counts, builds its filter and
answers every block from it. Tasks hold one bucket or one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.spans import SPACE, Fingerprints, chunks, map_texts, mix, words
from wharf.llm.storage import written

PRIORS = (0.3, 1.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0)
"""What the shorter history's probability may count for, in occurrences of the longer one."""
CHOICES = [(one, two) for one in PRIORS for two in PRIORS]
"""Priors of one and of two tokens of history."""

LEVELS = np.unique(np.ceil(1.2 ** np.arange(230)).astype(np.int64))
"""Counts are rounded down to one of these: exact up to 7, then within a fifth."""
LEAST, MOST = np.concatenate([[0], LEVELS]), np.concatenate([[0], LEVELS[1:] - 1, LEVELS[-1:]])
"""The lowest and the highest count of each level."""

BITS_PER_ENTRY, PROBES = 12, 8
"""A run never seen is taken for one seen once with a chance of about 0.3 %."""

BLOCK_BYTES = 1 << 22
"""Texts are looked up in blocks of at most about this size."""
BUCKET_BYTES = 12_000_000
"""Bytes of text per bucket of keys, which one task counts: some three million keys."""
FILTER_KEYS = 1 << 18
"""A bucket's runs are held in filters of so many keys."""
STEP_TOKENS = 1 << 15
"""Tokens scored at a time."""

END = np.array([0x2545F4914F6CDD1D], np.uint64)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token keys of all texts, each text closed by its end, and the text that each token is of."""
    starts, ends, firsts = words(data, offsets, SPACE)
    keys = np.insert(Fingerprints(data, fold=True).of(starts, ends), firsts[1:], END[0])
    n = len(offsets) - 1
    return keys, np.repeat(np.arange(n), np.diff(firsts) + 1)


def _ngrams(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each token with the one before it and with the two before it, and which tokens have two before them.

    A text's first token follows an end, and nothing before that.
    """
    before = np.concatenate([END, tokens[:-1]])[: len(tokens)]
    pairs = mix(before * np.uint64(3) + tokens)
    return pairs, mix(np.concatenate([END, pairs[:-1]])[: len(tokens)] * np.uint64(3) + tokens), before != END[0]


def _run_keys(pairs: np.ndarray, triples: np.ndarray, inside: np.ndarray, n_buckets: int) -> np.ndarray:
    """The keys of all runs of two tokens, then of three: the bucket in the upper half, four bytes of the fingerprint in the lower.

    Within a bucket, two runs share those four bytes far less often than the filter errs.
    """
    keys = np.concatenate([pairs, triples[inside]])
    return ((keys >> np.uint64(40)) * np.uint64(n_buckets) >> np.uint64(24) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def _tally(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each is learned."""
    keys, which = np.unique(keys, return_inverse=True)
    return keys, np.bincount(which[learned], minlength=len(keys))


def _packed(*columns: np.ndarray) -> bytes:
    """Numbers by byte position, compressed: the upper bytes of sorted keys and of counts take little room."""
    return pa.compress(b"".join(x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes() for x in columns), "zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, *columns: tuple[int, type]) -> list[np.ndarray]:
    """The columns again, given the length and type of each."""
    sizes = [n * np.dtype(kind).itemsize for n, kind in columns]
    planes = np.split(np.frombuffer(pa.decompress(packed.as_buffer(), sum(sizes), "zstd"), np.uint8), np.cumsum(sizes)[:-1])
    return [np.ascontiguousarray(x.reshape(-1, n).T).view(kind).ravel() if n else np.zeros(0, kind) for x, (n, kind) in zip(planes, columns, strict=True)]


class CountFilter:
    """The filters of some buckets: rows of (bucket, bits), as a table in memory or one small enough to be read into it."""

    def __init__(self, filters: DataFrame | pa.Table, n_buckets: int) -> None:
        rows = filters if isinstance(filters, pa.Table) else filters.toArrow()
        found = dict(zip(rows["bucket"].to_pylist(), rows["bits"], strict=True))
        bits = [np.frombuffer(found[b].as_buffer(), np.uint8) if b in found else np.zeros(8, np.uint8) for b in range(n_buckets)]
        self.n_buckets, self.bits, self.starts = n_buckets, np.concatenate(bits), np.cumsum([0, *map(len, bits)])

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """How many levels each key is held at; 0 if it was never counted."""
        found, bucket = np.zeros(len(keys), np.int64), (keys % np.uint64(self.n_buckets)).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            own = bucket[left]
            starts, there = self.starts[own], np.arange(len(left))
            for slot in _masked_slots(keys[left], found[left], 8 * (self.starts[own + 1] - starts)):
                at = slot(there)
                there = there[self.bits[starts[there] + (at >> 3)] >> (at & 7).astype(np.uint8) & 1 > 0]
            left = left[there]
            found[left] += 1
        return found


def _slots(keys: np.ndarray, level: int | np.ndarray, n_bits: int | np.ndarray) -> Iterator[np.ndarray]:
    """The bits that stand for each key at a level."""
    one = mix(keys + np.asarray(level).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    step = mix(one) | np.uint64(1)
    for _ in range(PROBES):
        yield ((one >> np.uint64(32)) * np.uint64(n_bits) >> np.uint64(32)).astype(np.int64)
        one = one + step


def _filter_of(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bytes of one bucket's filter, holding every key at each level up to its count's."""
    levels = np.searchsorted(LEVELS, counts, "right")
    # Whole bytes: a lookup takes the number of bits from the length in bytes.
    bits = np.zeros(8 * max(-(-int(levels.sum()) * BITS_PER_ENTRY // 8), 8), dtype=bool)
    for level in range(int(levels.max(initial=0))):
        keys, levels = keys[levels > level], levels[levels > level]
        for slot in _slots(keys, level, len(bits)):
            bits[slot] = True
    return np.packbits(bits, bitorder="little")


def _masked_slots(keys: np.ndarray, levels: np.ndarray, sizes: np.ndarray) -> Iterator:
    """As _slots, but worked out only for the keys that all earlier bits were set for."""
    one = mix(keys + levels.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    step, sizes = mix(one) | np.uint64(1), sizes.astype(np.uint64)
    for k in range(PROBES):
        yield lambda at, k=k: ((one[at] + np.uint64(k) * step[at] >> np.uint64(32)) * sizes[at] >> np.uint64(32)).astype(np.int64)


def _added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sum of each one's counts, and which of them every key is."""
    keys, which = np.unique(keys, return_inverse=True)
    return keys, np.bincount(which, counts, len(keys)).astype(np.int64), which


def _levels(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Put the counts of some runs in a filter, and ask it for all of them."""
    bits = pa.array([_filter_of(keys[counts > 0], counts[counts > 0]).tobytes()], pa.binary())
    return CountFilter(pa.table({"bucket": [0], "bits": bits}), 1).levels(keys).astype(np.uint8)


def _answered(group: pa.Table) -> pa.Table:
    """Add up one bucket's counts, build its filters, and answer each block: its tokens' counts and its runs' levels.

    The bucket's first row also tells how many tokens it learned, and how many different ones.
    """
    n_tokens, n_runs = group["n_tokens"].to_numpy(), group["n_runs"].to_numpy()
    parts = [
        _unpacked(x, (n, np.uint64), (n, np.uint32), (m, np.uint32), (m, np.uint32)) for x, n, m in zip(group["keys"], n_tokens, n_runs, strict=True)
    ]
    tokens, token_counts, runs, run_counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    del parts
    _, seen, which = _added_up(tokens, token_counts)
    seen_by_block = np.split(seen[which], np.cumsum(n_tokens)[:-1])
    keys, counts, which = _added_up(runs, run_counts)
    steps = range(0, len(keys), FILTER_KEYS)
    levels = [_levels(keys[k : k + FILTER_KEYS].astype(np.uint64), counts[k : k + FILTER_KEYS]) for k in steps]
    levels_by_block = np.split(np.concatenate([np.zeros(0, np.uint8), *levels])[which], np.cumsum(n_runs)[:-1])
    rest = [0] * (len(n_tokens) - 1)
    return pa.table(
        {
            "block": group["block"],
            "bucket": group["bucket"],
            "n_tokens": group["n_tokens"],
            "n_runs": group["n_runs"],
            "found": pa.array([_packed(a, b) for a, b in zip(seen_by_block, levels_by_block, strict=True)], pa.binary()),
            "total": pa.array([int(seen.sum()), *rest], pa.int64()),
            "vocabulary": pa.array([int((seen > 0).sum()), *rest], pa.int64()),
        }
    )


def _times_in_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each key occurs in its own text."""
    _, which, times = np.unique(mix(keys + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    return times[which]


class Evidence:
    """What the model saw of one block's tokens: counts of tokens, levels of runs."""

    def __init__(self, tokens: np.ndarray, text: np.ndarray, seen: np.ndarray, levels: np.ndarray, n_buckets: int) -> None:
        self.tokens, self.text = tokens, text
        self.pairs, self.triples, self.inside = _ngrams(tokens)
        keys, which = np.unique(tokens, return_inverse=True)
        self.seen, self.ends = seen[which], int(seen[np.searchsorted(keys, END[0])])
        which = np.unique(_run_keys(self.pairs, self.triples, self.inside, n_buckets), return_inverse=True)[1]
        self.two, self.three = levels[which[: len(tokens)]], np.zeros(len(tokens), np.uint8)
        self.three[self.inside] = levels[which[len(tokens) :]]

    def counts(self, leave_out: bool = False) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Each token's own count; then how often it was seen after one and after two tokens of its history, and how often that history was.

        With leave_out, each text's own occurrences are taken off.
        """
        off = [_times_in_text(keys, self.text) if leave_out else 0 for keys in (self.tokens, self.pairs, self.triples)]
        one = np.maximum(self.seen - off[0], 0)
        two, most_two = (np.maximum(bound[self.two] - off[1], 0) for bound in (LEAST, MOST))
        three = np.maximum(LEAST[self.three] - off[2], 0) * self.inside
        after_one = np.where(self.inside, np.roll(one, 1), max(self.ends - leave_out, 0))
        after_two = np.roll(most_two, 1) * self.inside
        return one, [(np.minimum(two, after_one), after_one), (np.minimum(three, after_two), after_two)]

    def scores(self, total: int, vocabulary: int, leave_out: bool = False) -> np.ndarray:
        """For each of the CHOICES, a row with the log10 probability of every text."""
        one, longer = self.counts(leave_out)
        firsts = np.append(np.flatnonzero(np.diff(self.text, prepend=-1)), len(self.text))
        out = np.empty((len(CHOICES), len(firsts) - 1))
        for a, b in chunks(firsts, STEP_TOKENS):
            here = slice(firsts[a], firsts[b])
            chance = (one[here] + 0.5) / (total + 0.5 * (vocabulary + 1))
            (two, after_one), (three, after_two) = ((x[here], y[here]) for x, y in longer)
            shares = [1 / (after_two + prior) for prior in PRIORS]
            for k, first in enumerate(PRIORS):
                shorter = (two + first * chance) / (after_one + first)
                for j, prior in enumerate(PRIORS):
                    out[k * len(PRIORS) + j, a:b] = np.add.reduceat(np.log10((three + prior * shorter) * shares[j]), firsts[a:b] - firsts[a])
        return out


def score(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per id of docs, a model of training's texts gives: n_tokens; n_known, those seen in training; train_tokens;
    base_score, from add-half counts of single tokens; and score, the model's log10 probability of the text."""
    none = F.lit(None).cast(docs.schema[id_col].dataType).alias(id_col)
    asked = docs.select(id_col, F.col(text_col).alias("text"), F.lit(True).alias("asked"), F.lit(False).alias("learned"))
    return _scored(asked.union(training.select(none, text_col, F.lit(False), F.lit(True))), id_col)


def score_with_own(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As score, by a model of those rows of docs for which learned is true. Each text is then sent only once."""
    return _scored(
        docs.select(id_col, F.col(text_col).alias("text"), F.lit(True).alias("asked"), F.coalesce(learned, F.lit(False)).alias("learned")), id_col
    )


def _block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of a packed block, the text that each is of, and which texts are learned."""
    sizes = row["sizes"].values.to_numpy()
    data = pa.decompress(row["data"].as_buffer(), int(sizes.sum()), codec="zstd")
    data, offsets = np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(sizes)])
    parts = [(a, *_tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])) for a, b in chunks(offsets)]
    tokens, text = np.concatenate([x for _, x, _ in parts]), np.concatenate([a + x for a, _, x in parts])
    return tokens, text, row["learned"].values.to_numpy(zero_copy_only=False)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch.column(name)[k] for name in batch.schema.names}


def _blocks(texts: DataFrame, id_col: str) -> DataFrame:
    """Texts packed in blocks: (ids, asked, learned, sizes, data, block)."""

    def packed(rows: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        ends = pa.array([0, len(rows)], pa.int32())
        columns = [pa.ListArray.from_arrays(ends, values) for values in (*rows.flatten(), pa.array(np.diff(offsets)))]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)], pa.binary())], ["ids", "asked", "learned", "sizes", "data"]
        )

    rows = texts.select(F.struct(F.col(id_col).alias("id"), "asked", "learned").alias("row"), "text")
    kind = texts.schema[id_col].dataType.simpleString()
    schema = f"ids array<{kind}>, asked array<boolean>, learned array<boolean>, sizes array<long>, data binary"
    return written(map_texts(rows, packed, schema, "row", "text", BLOCK_BYTES).withColumn("block", F.monotonically_increasing_id()), "text-blocks")


def _scored(texts: DataFrame, id_col: str) -> DataFrame:
    """Score the texts that are asked by a model of those that are learned."""
    blocks = _blocks(texts, id_col)
    n_bytes = blocks.agg(F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()[0]
    n_buckets = n_bytes // BUCKET_BYTES + 1

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.arange(1, n_buckets)
        for row in _rows(batches):
            tokens, text, learned = _block(row)
            pairs, triples, inside = _ngrams(tokens)
            own = learned[text]
            keys, counts = _tally(tokens, own)
            cuts = np.searchsorted(keys, np.array([(int(b) << 64) // n_buckets for b in borders], np.uint64))
            columns = [np.split(keys, cuts), np.split(counts.astype(np.uint32), cuts)]
            keys, counts = _tally(_run_keys(pairs, triples, inside, n_buckets), np.concatenate([own, own[inside]]))
            cuts = np.searchsorted(keys, borders.astype(np.uint64) << np.uint64(32))
            columns += [np.split(keys.astype(np.uint32), cuts), np.split(counts.astype(np.uint32), cuts)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(n_buckets), pa.int32()),
                    pa.array([row["block"].as_py()] * n_buckets, pa.int64()),
                    pa.array(map(len, columns[0]), pa.int64()),
                    pa.array(map(len, columns[2]), pa.int64()),
                    pa.array([_packed(*parts) for parts in zip(*columns, strict=True)], pa.binary()),
                ],
                ["bucket", "block", "n_tokens", "n_runs", "keys"],
            )

    questions = blocks.select("block", "learned", "sizes", "data").mapInArrow(keyed, "bucket int, block long, n_tokens long, n_runs long, keys binary")
    answers = questions.groupBy("bucket").applyInArrow(
        _answered, "block long, bucket int, n_tokens long, n_runs long, found binary, total long, vocabulary long"
    )
    answers = written(answers, "counts")
    total, vocabulary = answers.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("vocabulary"), F.lit(0))).first()

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            tokens, text, learned = _block(row)
            answers = row["answers"].values
            sizes = zip(answers.field("found"), answers.field("n_tokens").to_pylist(), answers.field("n_runs").to_pylist(), strict=True)
            found = [_unpacked(x, (n, np.int64), (m, np.uint8)) for x, n, m in sizes]
            evidence = Evidence(tokens, text, *(np.concatenate(x) for x in zip(*found, strict=True)), n_buckets)
            asked, n = row["asked"].values.to_numpy(zero_copy_only=False), len(learned)
            trials = evidence.scores(total, vocabulary, leave_out=True)[:, learned].sum(axis=1) if learned.any() else np.zeros(len(CHOICES))
            scores = evidence.scores(total, vocabulary).T[asked] if asked.any() else np.zeros((0, len(CHOICES)))
            base = np.log10((evidence.seen + 0.5) / (total + 0.5 * (vocabulary + 1)))
            figures = [np.bincount(text, minlength=n), np.bincount(text, evidence.seen > 0, n).astype(np.int64), np.bincount(text, base, n)]
            m = len(scores)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([False] + [True] * m),
                    pa.concat_arrays([pa.nulls(1, row["ids"].type.value_type), row["ids"].values.filter(pa.array(asked))]),
                    *(pa.array(np.concatenate([[0], x[asked]]).astype(x.dtype)) for x in figures),
                    pa.ListArray.from_arrays(pa.array(np.arange(m + 2, dtype=np.int32) * len(CHOICES)), pa.array(np.concatenate([trials, scores.ravel()]))),
                ],
                ["asked", id_col, "n_tokens", "n_known", "base_score", "scores"],
            )

    answers = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "n_tokens", "n_runs", "found"))).alias("answers"))
    kind = texts.schema[id_col].dataType.simpleString()
    schema = f"asked boolean, `{id_col}` {kind}, n_tokens long, n_known long, base_score double, scores array<double>"
    rows = written(blocks.join(answers, "block").mapInArrow(judged, schema), "text-scores")
    trials = rows.where(~F.col("asked")).agg(*(F.round(F.sum(F.get("scores", F.lit(k))), 3) for k in range(len(CHOICES)))).first()
    best = int(np.argmax([x or 0.0 for x in trials]))
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    scored = rows.where("asked").withColumn("score", F.get("scores", F.lit(best))).groupBy(id_col).agg(*sums)
    return scored.select(id_col, "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
