"""Ready-to-run jobs over the ``documents`` of a data folder.

Each function takes (spark, data_dir) and works on whole tables and whole
texts. The tokenizer file is found in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm import (
    bpe,
    contamination,
    language_model,
    lengths,
    licenses,
    near,
    packed_ids,
    quality,
    repeats,
    top_k,
    toxicity,
)
from wharf.session import run_folder
from wharf.sources.tables import read_table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", ["doc_id", "text"])


def _fold(n_folds: int) -> Column:
    """Which of n_folds parts a document belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them, beside a count-based baseline."""
    scored = language_model.score_with_own(_texts(spark, data_dir), _fold(5) != 1)
    return scored.select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of the line-first quality rules for every document."""
    return quality.judge(_texts(spark, data_dir)).select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_failed_lines",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in a document, with its family."""
    return licenses.find_notices(_texts(spark, data_dir))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by encoded length, with the sums that answer totals at any context length."""
    return lengths.length_histogram(_texts(spark, data_dir), tokenizer_file())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = _texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where(_fold(4) != 2)
    model = toxicity.train(docs.join(labels, "doc_id"))
    scored = toxicity.score(docs, model)
    return scored.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    return near.near_duplicates(_texts(spark, data_dir))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token ids, read the files back, and give each document's place and checksum."""
    folder = run_folder(spark, "packed-token-ids")
    packed_ids.write_packed(_texts(spark, data_dir), tokenizer_file(), folder)
    return packed_ids.read_packed(spark, folder)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which."""
    found = contamination.find_overlap(_texts(spark, data_dir), read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    items = F.array_join(F.array_sort("items"), ",")
    return found.select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), "contaminated",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    decoded = bpe.round_trip(_texts(spark, data_dir), tokenizer_file())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in long passages that occur more than once, and a digest of the rest."""
    return repeats.remove_repeats(_texts(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth one, in steps of 1/64 so that scores are exact."""
    embeddings = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])

    def step(x: Column) -> Column:
        return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(64 * x).cast("double"))

    vectors = embeddings.select("vec_id", F.transform("embedding", step).alias("embedding"))
    found = top_k.top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
