"""Intermediate tables in the cluster's shared checkpoint folder, and filters of a fixed size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.session import run_folder

FILTER_BITS = 1 << 25
"""Bits of a key filter, four megabytes whatever the number of keys."""


def written(frame: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write frame under the checkpoint folder and read it again; it is then not computed twice, also after a lost executor."""
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class KeyFilter:
    """Tells which 64-bit keys may be in a set; it never misses one that is."""

    def __init__(self, keys: DataFrame) -> None:
        """keys has one column of longs. Its rows are reduced to the words of the bit array before they leave the executors."""
        key = F.col(keys.columns[0])
        bit = F.pmod(key, F.lit(FILTER_BITS))
        words = (
            keys.select(F.floor(bit / 32).cast("int").alias("word"), F.pow(F.lit(2.0), bit % 32).cast("long").alias("mask"))
            .groupBy("word")
            .agg(F.bit_or("mask").alias("mask"))
            .toArrow()
        )
        bits = np.zeros(FILTER_BITS // 32, np.uint32)
        bits[words["word"].to_numpy()] = words["mask"].to_numpy().astype(np.uint32)
        self.sent = keys.sparkSession.sparkContext.broadcast(bits)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        bit = keys.view(np.uint64) % np.uint64(FILTER_BITS)
        return (self.sent.value[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0
