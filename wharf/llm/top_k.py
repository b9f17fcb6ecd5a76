"""Exact search for the rows with the highest inner products, term at a time.

Vectors are sparse: only non-zero components count, and each position of a vector
is a term with a posting list of (row, weight). For a block of queries and a
block of rows, every term adds its weighted postings to a dense array of scores.
A term that most rows of the block hold keeps a full column instead of a list, and
all such columns are added in one matrix product. The k best of each block are
then selected by partition, and the blocks' selections are merged.

Queries and rows meet block by block in tasks of a fixed size, however many there
are; nothing is broadcast. The number of block pairs grows with queries times
rows, as an exact search of everything must.

Vectors that are null, or hold a null, NaN or infinite component, take no part, nor
do rows without an id. Vectors of unequal length are compared over their common part.
All rows that share a query's id count as its own and are not returned. Every query
row is answered, repeated ones as well. Of equal scores the smaller id comes first.
Whole-numbered components give exact scores up to 2**53.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wharf.llm.spans import spread
from wharf.llm.storage import written

BLOCK_ROWS = 16_384
"""Rows, and queries, that meet in one task."""

QUERIES_AT_ONCE = 128
"""Queries scored together; their score arrays take about 16 MB."""


class Postings:
    """The non-zero components of a block of vectors, by term."""

    def __init__(self, vectors: pa.Array) -> None:
        sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        row, term = np.repeat(np.arange(len(sizes)), sizes), spread(np.zeros(len(sizes), np.int64), sizes)
        order = np.argsort(term, kind="stable")
        order = order[values[order] != 0]
        self.n = len(sizes)
        self.rows, self.weights = row[order], values[order]
        self.terms, begins = np.unique(term[order], return_index=True)
        self.begins = np.append(begins, len(order))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows that hold a term, and their weights."""
        at = int(np.searchsorted(self.terms, term))
        if at == len(self.terms) or self.terms[at] != term:
            return self.rows[:0], self.weights[:0]
        part = slice(self.begins[at], self.begins[at + 1])
        return self.rows[part], self.weights[part]

    def columns(self, terms: np.ndarray) -> np.ndarray:
        """The weights of some terms for all rows, absent ones as zero."""
        out = np.zeros((len(terms), self.n))
        for k, term in enumerate(terms):
            rows, weights = self.of(term)
            out[k, rows] = weights
        return out


class Scorer:
    """Scores queries against one block of rows."""

    def __init__(self, vectors: pa.Array) -> None:
        self.postings = Postings(vectors)
        common = np.diff(self.postings.begins) * 2 > self.postings.n
        self.common, self.rare = self.postings.terms[common], self.postings.terms[~common]
        self.columns = self.postings.columns(self.common)

    def scores(self, queries: Postings) -> np.ndarray:
        out = queries.columns(self.common).T @ self.columns
        for term in np.intersect1d(self.rare, queries.terms):
            rows, weights = self.postings.of(term)
            asking, wanted = queries.of(term)
            out[np.ix_(asking, rows)] += np.outer(wanted, weights)
        return out


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest scores of each row, of equal ones those further left; never minus infinity."""
    k = min(k, scores.shape[1])
    limit = np.partition(scores, -k, axis=1)[:, -k, None]
    above, tied = scores > limit, scores == limit
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero((above | (tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= room))) & (scores > -np.inf))


def _in_blocks(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """The usable vectors as (row, id, vector, block), and the number of blocks. Rows are dealt by number, so no id weighs on one block."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    table = written(usable.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), vector.alias("vector")), "vectors")
    blocks = max(1, math.ceil(table.count() / BLOCK_ROWS))
    return table.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")), blocks


def top_k(queries: DataFrame, rows: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, the id column, score): for each query the k rows with the highest inner product."""
    asked, query_blocks = _in_blocks(queries, id_col, vector_col)
    listed, row_blocks = _in_blocks(rows, id_col, vector_col)

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asked = asked.withColumnRenamed("block", "query_block").withColumn("row_block", every(row_blocks))
    listed = listed.withColumnRenamed("block", "row_block").withColumn("query_block", every(query_blocks))

    def search(asking: pa.Table, block: pa.Table) -> pa.Table:
        parts = []
        if asking.num_rows and block.num_rows:
            block = block.sort_by("id").combine_chunks()
            asking = asking.combine_chunks()
            ids = block["id"].combine_chunks()
            scorer = Scorer(block["vector"].combine_chunks())
            own = pc.index_in(ids, pc.unique(ids)).to_numpy()
            for first in range(0, asking.num_rows, QUERIES_AT_ONCE):
                part = asking.slice(first, QUERIES_AT_ONCE)
                scores = scorer.scores(Postings(part["vector"].combine_chunks()))
                same = pc.fill_null(pc.index_in(part["id"].combine_chunks(), pc.unique(ids)), -1).to_numpy()
                scores[same[:, None] == own] = -np.inf
                at, column = best_columns(scores, k)
                parts.append(
                    pa.table(
                        {
                            "query": part["row"].take(pa.array(at)),
                            "query_id": part["id"].take(pa.array(at)),
                            "id": ids.take(pa.array(column)),
                            "score": pa.array(scores[at, column]),
                        }
                    )
                )
        if parts:
            return pa.concat_tables(parts)
        return pa.table({"query": asking["row"][:0], "query_id": asking["id"][:0], "id": block["id"][:0], "score": pa.array([], pa.float64())})

    pair = ("query_block", "row_block")
    query_id, row_id = (x.schema[id_col].dataType.simpleString() for x in (queries, rows))
    found = asked.groupBy(*pair).cogroup(listed.groupBy(*pair)).applyInArrow(search, f"query long, query_id {query_id}, id {row_id}, score double")
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
