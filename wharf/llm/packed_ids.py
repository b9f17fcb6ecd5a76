"""Token ids in files, coded by one canonical Huffman code for the whole corpus.

The counts of all ids give each a code of at most MAX_BITS bits; canonical codes
follow from their lengths alone. Documents lie in ascending id order, in blocks
of about BLOCK_TOKENS. A block holds its documents' ids and sizes, the bits, and
the bit offset of every CHECKPOINT_TOKENS-th token, so blocks are decoded apart
from each other and the stretches of a block side by side, by table look-up.

``<folder>/code`` holds each token's code length and ``<folder>/blocks`` the
blocks, both as Parquet. Every document ends with END_ID. Null and empty texts
are that id alone. Documents that repeat an id lie side by side, in order of
their text. An empty table gives an empty folder of blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wharf.llm.bpe import sent_codec
from wharf.llm.spans import chunks, map_texts
from wharf.llm.storage import written

END_ID = 0
MAX_BITS = 16
BLOCK_TOKENS = 1 << 20
CHECKPOINT_TOKENS = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The best code lengths of at most max_bits, by package-merge; 0 for ids that do not occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    single, row = [np.ones(len(weights), dtype=bool)], weights
    for _ in range(max_bits - 1):
        packages = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        row = both[order]
        single.append(order < len(weights))
    take = 2 * len(weights) - 2
    for is_single in reversed(single):
        n = int(is_single[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id's code, and the ids in order of their codes, as every decoder derives them from the lengths."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.left_shift(1, MAX_BITS - lengths[order])
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (MAX_BITS - lengths[order])
    return codes, order


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of the ids, and the bit offset of every CHECKPOINT_TOKENS-th one."""
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    offsets = ends - sizes
    total = int(ends[-1]) if len(ids) else 0
    # Words of 32 bits, in the upper half of 64: what runs over a word's end falls into the lower half, for the next word.
    word = offsets >> 5
    firsts = np.flatnonzero(np.diff(word, prepend=-1))
    sums = np.add.reduceat(codes[ids] << (63 - sizes - (offsets & 31)), firsts) if len(ids) else codes[:0]
    out = np.zeros(total // 32 + 3, np.int64)
    out[: len(sums)] = sums >> 31
    out[1 : len(sums) + 1] += (sums & 0x7FFFFFFF) << 1
    return out.astype(">u4").tobytes()[: total // 8 + 4], offsets[::CHECKPOINT_TOKENS].astype(np.int32)


def unpack(bits: bytes, checkpoints: np.ndarray, n_ids: int, lengths: np.ndarray) -> np.ndarray:
    """The ids of a block; all its stretches between checkpoints advance together, one id at a time."""
    order = canonical_codes(lengths)[1]
    table = np.repeat(order, np.left_shift(1, MAX_BITS - lengths[order]))
    data, at = np.frombuffer(bits, np.uint8).astype(np.int64), checkpoints.astype(np.int64)
    table = np.append(table, np.zeros((1 << MAX_BITS) - len(table), np.int64))
    ids = np.zeros((len(at), CHECKPOINT_TOKENS), np.int32)
    for k in range(min(CHECKPOINT_TOKENS, n_ids)):
        if k == (n_ids - 1) % CHECKPOINT_TOKENS + 1:
            at = at[:-1]  # the last stretch has ended
        byte = at >> 3
        three = data[byte] << 16 | data[byte + 1] << 8 | data[byte + 2]
        found = table[three >> (8 - (at & 7)) & 0xFFFF]
        ids[: len(at), k] = found
        at = at + lengths[found]
    return ids.ravel()[:n_ids]


def write_packed(docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to the folder, which must not exist yet.

    The folders ``part=0``, ``part=1``, ... under ``blocks`` follow the order of the ids.
    """
    spark, codec = docs.sparkSession, sent_codec(docs, tokenizer_file)

    def encoded(keys: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, firsts = codec().encode(data, offsets)
        raw = np.insert(ids, firsts[1:], END_ID).astype("<u4")
        firsts = 4 * (firsts + np.arange(len(firsts)))
        # One plane per byte of the ids: the upper ones compress to almost nothing.
        values = [raw.view(np.uint8)[a:b].reshape(-1, 4).T.tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([keys, pa.array(values, pa.binary())], [id_col, "ids"])

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    ids = map_texts(ordered, encoded, f"`{id_col}` {{id}}, ids binary", id_col, text_col)
    ids = written(ids.withColumn("part", F.spark_partition_id()), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.bincount(_joined_ids(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["id", "n"])

    counts = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(int(max(counts["id"].to_pylist(), default=0)) + 1, np.int64)
    totals[counts["id"].to_numpy()] = counts["n"].to_numpy()
    lengths = code_lengths(totals)
    spark.createDataFrame(list(enumerate(lengths.tolist())), "id int, bits int").coalesce(1).write.parquet(f"{folder}/code")
    sent = spark.sparkContext.broadcast((canonical_codes(lengths)[0], lengths))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) // 4 for x in batch.column(1).cast(pa.large_binary()).to_pylist()], np.int64)
            part = batch.column(2).to_numpy()
            for low, high in zip(*_runs(part), strict=True):
                for a, b in chunks(np.concatenate([[0], np.cumsum(sizes[low:high])]), BLOCK_TOKENS):
                    rows = batch.slice(low + a, b - a)
                    bits, checkpoints = pack(_joined_ids(rows.column(1)), *sent.value)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([int(part[low])], pa.int32()),
                            pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), rows.column(0)),
                            pa.array([sizes[low + a : low + b]], pa.list_(pa.int64())),
                            pa.array([bits], pa.binary()),
                            pa.array([checkpoints], pa.list_(pa.int32())),
                        ],
                        ["part", "docs", "sizes", "bits", "checkpoints"],
                    )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"part int, docs array<{kind}>, sizes array<long>, bits binary, checkpoints array<int>"
    ids.select(id_col, "ids", "part").mapInArrow(blocks, schema).write.partitionBy("part").parquet(f"{folder}/blocks")


def _joined_ids(column: pa.Array) -> np.ndarray:
    """The ids of all rows, from their byte planes."""
    rows = [np.frombuffer(x, np.uint8).reshape(4, -1) for x in column.to_pylist()]
    planes = np.concatenate([np.zeros((4, 0), np.uint8), *rows], axis=1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts and ends."""
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else np.zeros(1, np.int64)
    return edges[:-1], edges[1:]


def read_packed(spark: SparkSession, folder: str, id_col: str = "doc_id", id_type: str = "long") -> DataFrame:
    """Decode the folder: per document its id, start (the ids of all documents before it), n_tokens and ids_crc32."""
    code = spark.read.parquet(f"{folder}/code").toArrow()
    lengths = np.zeros(code.num_rows, np.int64)
    lengths[code["id"].to_numpy()] = code["bits"].to_numpy()
    sent = spark.sparkContext.broadcast(lengths)
    columns = f"part int, docs array<{id_type}>, sizes array<long>, bits binary, checkpoints array<int>"
    blocks = spark.read.schema(columns).parquet(f"{folder}/blocks")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    heads = blocks.select("part", F.col("docs")[0].alias("first"), F.xxhash64("bits", "sizes", "docs").alias("block"), size.alias("n"))
    parts = heads.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    own = W.partitionBy("part").orderBy("first", "block")
    starts = heads.select("part", "block", (F.sum("n").over(own.rowsBetween(W.unboundedPreceding, 0)) - F.col("n")).alias("within"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("before") + F.col("within")).alias("start"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, docs, sizes = batch.column(0)[k].as_py(), batch.column(1)[k].values, batch.column(2)[k].values.to_numpy()
                checkpoints = batch.column(4)[k].values.to_numpy()
                ids = unpack(batch.column(3)[k].as_py(), checkpoints, int(sizes.sum()), sent.value).astype("<u4")
                ends = np.cumsum(sizes)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([docs, pa.array(start + ends - sizes), pa.array(sizes), pa.array(crcs, pa.int64())], names)

    names = [id_col, "start", "n_tokens", "ids_crc32"]
    located = blocks.withColumn("block", F.xxhash64("bits", "sizes", "docs")).join(starts, ["part", "block"])
    return located.select("start", "docs", "sizes", "bits", "checkpoints").mapInArrow(
        decoded, f"`{id_col}` {id_type}, start long, n_tokens long, ids_crc32 long"
    )
