"""Line-first quality rules, written with SQL functions only.

Each line of a text is judged on its own: lines made of punctuation, of
navigation links or of boilerplate are removed. A document is rejected when it
fails the whole-text limits, or when its failing lines held too much of it.

Null, empty and blank texts have no words and are rejected. Lines without a
word are neither judged nor counted, and stay where they are. Rows are judged
one by one, so repeated rows get equal verdicts, and an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
"""A text fails with more than this share of its words inside repeated three-word windows."""

MAX_PUNCTUATION_SHARE = 0.15
"""Of a line's characters that are not white space. Marks as sentences have them do not count."""
MIN_PUNCTUATION = 3
"""Fewer marks never fail a line, however short."""

MAX_LINK_SHARE = 0.2
"""Of a line's words that are link separators, such as the bars between menu entries."""
LINK_SEPARATORS = "|»›•·>"

BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms (of use|and conditions)|privacy policy|cookie (policy|settings)|"
    r"accept (all )?cookies|click here|read more|sign up|log ?in|subscribe (now|to our)|share (this|on)|"
    r"back to top|skip to content|enable javascript)\b"
)
"""Phrases of page furniture; they fail a line of at most BOILERPLATE_WORDS words."""
BOILERPLATE_WORDS = 12

MIN_KEPT_SHARE = 0.7
"""Of a document's word characters that must be left after failing lines are removed."""


_PROSE = r"""[^!#-&(-/:-@\[-`{-~]+(?:(?<=\S)[.,;:!?](?=["')]*(?:\s|$)))?"""
"""Runs of anything but ASCII punctuation marks and symbols, with quotation marks and the one mark that may close a word."""


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def _passes(line: Column) -> Column:
    """Whether a line, given as the struct of its text and figures, passes all rules."""
    n_words, n_marks, links = line["gaps"] + 1, line["marks"], line["links"]
    return ~(
        ((n_words >= 3) & (n_marks >= MIN_PUNCTUATION) & (n_marks > MAX_PUNCTUATION_SHARE * line["chars"]))
        | ((links >= 2) & (links > MAX_LINK_SHARE * n_words))
        | ((n_words <= BOILERPLATE_WORDS) & line["text"].rlike(BOILERPLATE))
    )


def _line_figures(text: Column) -> Column:
    """Each line's text with its counts of punctuation marks outside sentences, link separators, other characters than spaces, and spaces."""

    def figures(line: Column) -> Column:
        chars = F.length(F.replace(line, F.lit(" "), F.lit("")))
        return F.struct(
            line.alias("text"),
            F.length(F.regexp_replace(line, _PROSE, "")).alias("marks"),
            (F.length(line) - F.length(F.translate(line, LINK_SEPARATORS, ""))).alias("links"),
            chars.alias("chars"),
            (F.length(line) - chars).alias("gaps"),
        )

    return F.transform(F.split(text, "\n"), figures)


def _repeated_window_words(frame: DataFrame) -> DataFrame:
    """Add n_repeat_words: how many words lie in a three-word window that occurs twice or more in the text.

    Each window becomes one number: the upper bits of its hash, then its position. Sorting these puts equal
    windows side by side, so no text is exploded into rows and nothing is shuffled. Neighbours count as equal
    when their full 64-bit hashes are.
    """

    def key(at: Column) -> Column:
        return F.xxhash64(F.get("hashes", at), F.get("hashes", at + 1), F.get("hashes", at + 2))

    def place(window: Column) -> Column:
        return window.bitwiseAND(F.col("below")).cast("int")

    def beside(one: Column, other: Column) -> Column:
        return F.when(one.bitwiseXOR(other).between(F.lit(0), F.col("below")), F.array(place(one), place(other)))

    packed = F.transform(
        F.sequence(F.lit(0), F.size("hashes") - 3),
        lambda i: key(i).bitwiseAND(F.bitwise_not(F.col("below"))).bitwiseOR(i.cast("long")),
    )
    pairs = F.zip_with("windows", F.slice("windows", F.lit(2), F.size("windows")), beside)
    equal = F.filter("pairs", lambda x: x.isNotNull() & (key(x[0]) == key(x[1])))
    covered = F.transform(F.flatten("equal"), lambda at: F.array(at, at + 1, at + 2))
    return (
        frame.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("below", F.pow(F.lit(2.0), F.ceil(F.log2(F.size("words") + 1))).cast("long") - 1)
        .withColumn("windows", F.when(F.size("words") >= 3, F.sort_array(packed)).otherwise(F.array().cast("array<bigint>")))
        .withColumn("pairs", pairs)
        .withColumn("equal", equal)
        .withColumn("n_repeat_words", F.size(F.array_distinct(F.flatten(covered))).cast("long"))
        .drop("hashes", "below", "windows", "pairs", "equal")
    )


def judge(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row of docs as the struct ``doc``, with its figures, cleaned text and verdict.

    Further columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_failed_lines (long),
    cleaned_text (null for a null text), base_failed and kept (boolean).
    """
    frame = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("raw"), F.coalesce(text_col, F.lit("")).alias("text"))
    frame = (
        _repeated_window_words(frame.withColumn("words", _words(F.col("text"))))
        .withColumn("lines", _line_figures(F.col("text")))
        .withColumn("worded", F.filter("lines", lambda x: (x["chars"] > 0) & x["text"].rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("left", F.filter("lines", lambda x: (x["chars"] == 0) | _passes(x)))
        .withColumn("cleaned", F.array_join(F.transform("left", lambda x: x["text"]), "\n"))
    )
    n_words, word_chars = F.size("words").cast("long"), F.length(F.array_join("words", "")).cast("long")
    base_failed = (n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words)
    left_chars = F.aggregate("left", F.lit(0), lambda total, x: total + x["chars"])
    all_chars = F.aggregate("lines", F.lit(0), lambda total, x: total + x["chars"])
    n_distinct = F.size(F.array_distinct(F.transform("worded", lambda x: x["text"])))
    return frame.select(
        "doc",
        n_words.alias("n_words"),
        word_chars.alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("worded") - n_distinct).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        (F.size("lines") - F.size("left")).cast("long").alias("n_failed_lines"),
        F.when(F.col("raw").isNotNull(), F.col("cleaned")).alias("cleaned_text"),
        base_failed.alias("base_failed"),
        (~base_failed & (left_chars >= MIN_KEPT_SHARE * all_chars)).alias("kept"),
    )


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with their failing lines removed and all columns of docs."""
    # The partition number keeps the optimizer from copying the whole verdict into the filter, many times over.
    judged = judge(docs, text_col).withColumn("partition", F.spark_partition_id()).where("kept and partition >= 0")
    return judged.select(
        *(F.col("cleaned_text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns)
    )
