import os
from pathlib import Path

import pytest

# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, n_words string, kept string, ids string"


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Make documents of (id, text) pairs, with further columns named like some results."""

    def make(rows):
        return spark.createDataFrame([(i, text, "a", None, "b") for i, text in rows], SCHEMA)

    return make


def prose(seed: int, n_words: int) -> str:
    """Made-up words, few of them frequent, in lines of ten."""
    import random

    rng = random.Random(seed)
    words = ["the" if rng.random() < 0.2 else "".join(rng.choices("abcdefgh", k=5)) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + 10]) + "." for i in range(0, n_words, 10))


ODD_TEXTS = [None, "", "  \n\t ", "one", "One  TWO three\r\nfour", "é" * 900, "x " * 3000, "a\n\nB  c   d\x0b e", "<|endoftext|> x"]
