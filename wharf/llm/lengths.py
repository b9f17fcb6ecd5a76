"""Exact token totals for any context length, from a histogram of encoded lengths.

Documents are counted by their number of tokens. Sums over each length and all
longer ones then give, without another look at the texts, how many tokens are
left when documents are cut at a limit, and any quantile of the lengths.

Null and empty texts have length 0. Repeated rows count each time. An empty
table gives an empty histogram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wharf.llm.bpe import sent_codec
from wharf.llm.spans import map_texts
from wharf.llm.storage import written

STEP_LENGTHS = 1024
"""Lengths are summed within steps of this size, then over steps, so no task sorts all lengths."""


def length_histogram(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """One row per encoded length: n_tokens, n_docs, and over this and all longer lengths docs_from and tokens_from;
    also tokens_cut, the tokens of the whole table when every text is cut to n_tokens, and share_up_to, the
    share of documents no longer than n_tokens."""
    codec = sent_codec(docs, tokenizer_file)

    def work(keys: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        found, counts = np.unique(np.diff(codec().encode(data, offsets)[1]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["n_tokens", "n_docs"])

    counted = map_texts(docs, work, "n_tokens long, n_docs long", text_col, text_col)
    table = written(counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")), "length-counts")
    table = table.withColumns({"tokens": F.col("n_tokens") * F.col("n_docs"), "step": F.floor(F.col("n_tokens") / STEP_LENGTHS)})
    within = W.partitionBy("step").orderBy(F.desc("n_tokens"))
    longer = W.orderBy(F.desc("step")).rowsBetween(W.unboundedPreceding, -1)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    steps = table.groupBy("step").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("in_step"))
    steps = steps.select(
        "step",
        F.coalesce(F.sum("docs").over(longer), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("in_step").over(longer), F.lit(0)).alias("tokens_after"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("in_step").over(everything).alias("all_tokens"),
    )
    sums = table.join(steps, "step").select(
        "n_tokens",
        "n_docs",
        (F.sum("n_docs").over(within) + F.col("docs_after")).alias("docs_from"),
        (F.sum("tokens").over(within) + F.col("tokens_after")).alias("tokens_from"),
        "all_docs",
        "all_tokens",
    )
    cut = F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from")
    share = (F.col("all_docs") - F.col("docs_from") + F.col("n_docs")) / F.col("all_docs")
    return sums.select("n_tokens", "n_docs", "docs_from", "tokens_from", cut.alias("tokens_cut"), share.alias("share_up_to"))


def tokens_at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """(context_limit, tokens): the tokens left when every text is cut to each limit."""
    left = [F.sum(F.least("n_tokens", F.lit(n)) * F.col("n_docs")).alias(str(n)) for n in limits]
    sums = histogram.agg(*left)
    rows = F.array(*(F.struct(F.lit(n).alias("context_limit"), F.coalesce(F.col(f"`{n}`"), F.lit(0)).alias("tokens")) for n in limits))
    return sums.select(F.inline(rows))


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """(share, n_tokens): the smallest length that at least that share of documents does not exceed."""
    least = [F.min(F.when(F.col("share_up_to") >= s, F.col("n_tokens"))).alias(f"q{k}") for k, s in enumerate(shares)]
    rows = F.array(*(F.struct(F.lit(float(s)).alias("share"), F.col(f"q{k}").alias("n_tokens")) for k, s in enumerate(shares)))
    return histogram.agg(*least).select(F.inline(rows))
