"""From raw documents to token ids, stage by stage.

Each stage takes (spark, docs, data_dir) and works on what the one before it
kept, written as Parquet and read again. All but the last return the columns of
``documents``; ``n_chars`` follows the text where a stage changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm import bpe, contamination, near, quality, repeats
from wharf.llm.queries import tokenizer_file
from wharf.llm.storage import written
from wharf.sources.tables import read_table


def _counted(docs: DataFrame) -> DataFrame:
    """Bring n_chars, if there, up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject poor documents and remove failing lines from the others."""
    return _counted(quality.keep_good(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove long passages that occur more than once."""
    return _counted(repeats.without_repeats(docs))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def to_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids): the token ids of what is left."""
    return bpe.encode(docs, tokenizer_file())


STAGES = [
    ("quality_rules", clean_lines),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("benchmark_decontamination", drop_benchmark_text),
    ("bpe_encoding", to_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
