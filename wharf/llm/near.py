"""Near-duplicate documents by circulant MinHash.

A document is its set of five-word shingles, letters A to Z compared without
case. Two permutations make the whole signature: the first scatters the
shingles over a ring, the second gives every place of the ring a rank, and
coordinate k is the lowest rank k places on. Documents that agree on a band of
coordinates are compared on their full sets, and links at or above the
similarity join them into groups.

A document with fewer than five words has one shingle, all its words. Null,
empty and blank texts have none and are linked with nothing. Documents with
equal sets are handled as one, however many there are. Rows that repeat an id
count as documents of their own; all of them are kept or dropped alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wharf.llm.components import components
from wharf.llm.spans import SPACE, Fingerprints, lists, map_texts, mix, sequences, words
from wharf.llm.storage import KeyFilter, written

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

BANDS, BAND_ROWS = 32, 4
"""At a similarity of 0.75 two documents share no band with a chance of 5 in a million."""
COORDINATES = BANDS * BAND_ROWS
RING = 1 << 22

SKETCH_AGREEMENT = 192
"""Of the 256 sketch bits (two of each coordinate); a pair at similarity 0.75 agrees on 224, give or take 6."""

HOLDER_LANES = 4
"""A shingle held by up to twice as many documents may count as rare. Any number gives the same groups."""


def _ranks() -> np.ndarray:
    """The second permutation's ranks, seen from every place of the ring: row i holds places i, i + 1, ..."""
    ranks = np.random.default_rng(7).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: COORDINATES - 1]]), COORDINATES)


_RING: list[np.ndarray] = []


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles, where they start and end, and one key for each whole set."""
    starts, ends, firsts = words(data, offsets, SPACE)
    shingles, begins = sequences(Fingerprints(data, fold=True).of(starts, ends), firsts, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(begins))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    shingles, begins = shingles[new], np.searchsorted(text[new], np.arange(len(offsets)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    return shingles, begins, mix(sums[begins[1:]] - sums[begins[:-1]] + np.diff(begins).astype(np.uint64)).view(np.int64)


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: n_shingles, the key of its set, its band keys, and a sketch of its signature."""

    def work(keys: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not _RING:
            _RING.append(_ranks())
        shingles, begins, sets = shingle_sets(data, offsets)
        place = (mix(shingles ^ np.uint64(0x5BD1E995)) % np.uint64(RING)).astype(np.int64)
        lowest = np.full((len(keys), COORDINATES), RING, np.uint32)
        for row in np.flatnonzero(np.diff(begins)):
            for first in range(begins[row], begins[row + 1], 4096):
                part = _RING[0][place[first : min(first + 4096, begins[row + 1])]]
                np.minimum(lowest[row], part.min(axis=0), out=lowest[row])
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(keys), 1))
        for k in range(BAND_ROWS):
            bands = mix(bands * np.uint64(31) + lowest[:, k::BAND_ROWS])
        bits = np.packbits(np.stack([lowest & 1, lowest >> 1 & 1], axis=-1).astype(np.uint8).reshape(len(keys), -1), axis=1)
        row = np.arange(len(keys) + 1)
        yield pa.RecordBatch.from_arrays(
            [keys, pa.array(np.diff(begins)), pa.array(sets), lists(bands.view(np.int64).ravel(), row * BANDS), lists(bits.view(np.int64).ravel(), row * 4)],
            [id_col, "n_shingles", "node", "bands", "sketch"],
        )

    return map_texts(docs, work, f"`{id_col}` {{id}}, n_shingles long, node long, bands array<long>, sketch array<long>", id_col, text_col)


def _full_sets(docs: DataFrame, members: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(node, shingles) of the member nodes; a shingle is kept as 32 bits of its fingerprint."""
    wanted = KeyFilter(members.select("node"))

    def work(keys: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        shingles, begins, sets = shingle_sets(data, offsets)
        one = np.unique(sets, return_index=True)[1]
        one = one[wanted.may_hold(sets[one]) & (begins[one + 1] > begins[one])]
        values = [shingles[begins[i] : begins[i + 1]].astype(np.uint32).view(np.int32) for i in one]
        if values:
            ends = np.concatenate([[0], np.cumsum([len(v) for v in values])])
            yield pa.RecordBatch.from_arrays([pa.array(sets[one]), lists(np.concatenate(values), ends)], ["node", "shingles"])

    return map_texts(docs, work, "node long, shingles array<int>", id_col, text_col).dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    compared = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b"
    )
    common = F.size(F.array_intersect("one", "other"))
    return (
        compared.select("a", "b", common.alias("common"), (F.size("one") + F.size("other")).alias("total"))
        .where(100 * F.col("common") >= SIMILARITY_PERCENT * (F.col("total") - F.col("common")))
        .select("a", "b")
    )


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(holders): for every shingle that few of the sets hold, the nodes that hold it.

    Nodes are dealt into HOLDER_LANES lanes, and the lowest and the highest node of each lane are kept. Where these
    are all that were counted, the list is whole. So no shingle's holders are gathered, however common it is.
    """
    lane = F.pmod(F.xxhash64("node"), F.lit(HOLDER_LANES))
    ends = [end(F.when(lane == k, F.col("node"))) for k in range(HOLDER_LANES) for end in (F.min, F.max)]
    found = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), *[e.alias(f"end{i}") for i, e in enumerate(ends)])
    holders = F.array_sort(F.array_distinct(F.array_compact(F.array(*[f"end{i}" for i in range(len(ends))]))))
    return found.select("n", holders.alias("holders")).where(F.size("holders") == F.col("n")).select("holders")


def _frequent(sets: DataFrame, rare: DataFrame) -> DataFrame:
    """(node, size, frequent): a set's size, and how many of its shingles are not rare."""
    own = rare.select(F.explode("holders").alias("node")).groupBy("node").agg(F.count("*").alias("rare"))
    size = F.size("shingles")
    return sets.join(own, "node", "left").select("node", size.alias("size"), (size - F.coalesce("rare", F.lit(0))).alias("frequent"))


def _rare_in_common(rare: DataFrame) -> DataFrame:
    """(a, b, shared): how many rare shingles two nodes share, for all that share any."""
    pairs = F.transform("holders", lambda one, i: F.transform(F.slice("holders", i + 2, 2 * HOLDER_LANES), lambda other: F.struct(one.alias("a"), other.alias("b"))))
    return rare.where(F.size("holders") > 1).select(F.explode(F.flatten(pairs)).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count("*").alias("shared"))


def _open_pairs(members: DataFrame, nodes: DataFrame, rare: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes in different groups that may still reach the similarity.

    Two sets have in common the rare shingles they share, and at most as many others as the smaller of their frequent
    parts. So either both frequent parts are large enough by themselves, which is asked within bands and leaves out
    documents with much text of their own, or the pair shares rare shingles and is found by these.
    """
    x, y = nodes.alias("x"), nodes.alias("y")
    agreement = sum((64 - F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(4)), F.lit(0))
    common = F.least("x.frequent", "y.frequent")
    total = F.col("x.size") + F.col("y.size")

    def reaches(most: Column) -> Column:
        return (100 * most >= SIMILARITY_PERCENT * (total - most)) & (agreement >= SKETCH_AGREEMENT)

    by_rare = (
        _rare_in_common(rare).join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node"))
        .where((F.col("x.group") != F.col("y.group")) & reaches(common + F.col("shared")))
        .select("a", "b")
    )
    # Only sets that are frequent to SIMILARITY_PERCENT can have a partner here, whatever its size.
    rich = members.select("band", "node").join(nodes.where(100 * F.col("frequent") >= SIMILARITY_PERCENT * F.col("size")), "node")
    several = rich.groupBy("band").agg((F.min("group") < F.max("group")).alias("several")).where("several").select("band")
    rich = written(rich.join(several, "band"), "open-bands")
    rich = rich.join(rich.groupBy("node").agg(F.collect_set("band").alias("bands")), "node")
    once = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")  # a pair is sent from its first band only
    by_band = (
        rich.alias("x").join(rich.alias("y"), (F.col("x.band") == F.col("y.band")) & (F.col("x.group") < F.col("y.group")) & reaches(common) & once)
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    )
    return by_rare.union(by_band).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: n_shingles, component_id (the smallest id of its group) and kept (whether that is its own).

    Within a band's documents, each is first compared with one random other and with the most typical one, the one with
    the least text of its own. That joins true groups with few comparisons, however large they are. Then the pairs in
    different groups that neither their sketches nor their rare shingles rule out are compared, so no link between
    groups is missed.
    """
    signed = written(signatures(docs, id_col, text_col), "signatures")
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.min(id_col).alias("first_id"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch"))
    band = W.partitionBy("band").orderBy(F.xxhash64("node", "band"), "node")
    members = (
        nodes.select("node", "sketch", F.explode("bands").alias("band"))
        .withColumns({"before": F.lag("node").over(band), "after": F.lead("node").over(band)})
        .where("before is not null or after is not null")
        .drop("after")
    )
    members = written(members, "band-members")
    sets = written(_full_sets(docs, members, id_col, text_col), "shingle-sets")
    rare = written(_rare_shingles(sets), "rare-shingles")
    frequent = written(_frequent(sets, rare), "frequent-parts")
    typical = members.join(frequent, "node").groupBy("band").agg(F.max(F.struct(F.col("frequent") / F.col("size"), "node"))["node"].alias("typical"))
    first = members.where("before is not null").select("node", F.col("before").alias("other")).union(members.join(typical, "band").where("node <> typical").select("node", "typical"))
    links = written(_confirmed(first.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct(), sets), "links")
    grouped = frequent.join(members.groupBy("node").agg(F.any_value("sketch").alias("sketch")), "node").join(components(links), "node", "left")
    grouped = written(grouped.select("node", "size", "frequent", "sketch", F.coalesce("root", "node").alias("group")), "first-groups")
    rest = written(_open_pairs(members, grouped, rare), "open-pairs")
    groups = components(written(links.union(_confirmed(rest, sets)), "all-links"))
    ids = nodes.select("node", "first_id").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = ids.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = ids.join(lowest, "root").select("node", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(id_col))
    return (
        signed.select(id_col, "n_shingles", "node")
        .join(ids, "node", "left")
        .select(id_col, "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with one document of each group. Rows without an id stay; rows that share one stay if any of them is kept."""
    judged = near_duplicates(docs, id_col, text_col).groupBy(id_col).agg(F.max("kept").alias("kept"))
    dropped = judged.where("not kept").select(F.col(id_col).alias("dropped_id"))
    return docs.join(dropped, docs[id_col] == F.col("dropped_id"), "left_anti")
