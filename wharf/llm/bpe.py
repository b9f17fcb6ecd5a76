"""Byte-pair encoding and decoding by forced-boundary splitting.

A pair of neighbouring bytes that occurs inside no vocabulary token can never
be merged over, so a text may be cut there. Each fragment between such cuts is
encoded on its own and the ids are put together again. Texts repeat their
fragments, so a task encodes each distinct one once.

Only two kinds of pairs are used: a visible character before white space, and
an ASCII letter or digit before a punctuation mark other than the apostrophe.
There the tokenizer's own splitting into words ends a word as well, whatever
follows.

Null and empty texts have no ids. Repeated rows are encoded alike, and an empty
table gives an empty result. The tokenizer file is read on the machine that
starts the job and sent to the tasks; its size is that of the vocabulary.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from wharf.llm.spans import SEPARATORS, SPACE, Fingerprints, lists, map_texts, spread

MAX_FRAGMENTS = 1_000_000
"""Distinct fragments a task remembers; beyond that it forgets the half that it met in the fewest chunks of text."""

JOINED = 64
"""New fragments that are encoded as one string."""

ALPHANUMERIC = ~SEPARATORS
"""ASCII letters and digits."""
ALPHANUMERIC[128:] = False

MARKS = np.zeros(256, dtype=bool)
"""ASCII punctuation that no word goes on with; an apostrophe may begin a contraction."""
MARKS[0x21:0x7F] = SEPARATORS[0x21:0x7F]
MARKS[ord("'")] = False


def _byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Codec:
    """A byte-level tokenizer whose encoder works on distinct fragments."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        characters = _byte_characters()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = added[i].encode() if i in added else bytes(characters[c] for c in token)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.cuts = self._certain_cuts(tokens)
        # A space and ASCII letters are one word, so the same model can take them without looking for words first.
        self.letters = np.zeros(256, dtype=bool)
        if self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
            self.letters[[b for b in range(128) if chr(b).isalpha()]] = not any(t.replace(" ", "a").isalpha() for t in added.values())
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begins, self.counts, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)

    @staticmethod
    def _certain_cuts(tokens: list[bytes]) -> np.ndarray:
        """For each pair of bytes, whether a text is certain to be cut between them."""
        cuts = np.outer(~SPACE, SPACE) | np.outer(ALPHANUMERIC, MARKS)
        for token in tokens:
            pair = np.frombuffer(token, np.uint8)
            cuts[pair[:-1], pair[1:]] = False
        return cuts

    def _forget(self) -> None:
        """Keep the fragments met most often, half as many as may be remembered."""
        n = MAX_FRAGMENTS // 2
        kept = np.sort(np.argpartition(self.uses, -n)[-n:])
        begins, counts = self.begins[kept], self.counts[kept]
        self.ids = self.ids[spread(begins, counts)]
        self.keys, self.counts, self.begins = self.keys[kept], counts, np.cumsum(counts) - counts
        self.uses = self.uses[kept] // 2

    def _ids(self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all fragments, one after the other, and how many each has."""
        # Most fragments are cut from each other also when they stand together: first a space and letters, then
        # others that end in a letter or digit, then those from white space to any visible character.
        begin, end = data[starts], data[ends - 1]
        letters = np.concatenate([[0], np.cumsum(self.letters[data])])
        simple = (begin == ord(" ")) & (ends - starts > 1) & (letters[ends] - letters[starts] == ends - starts - 1)
        wordy = self.cuts[ALPHANUMERIC].all(axis=0)[begin] & ALPHANUMERIC[end] & ~simple
        plain = self.cuts[~SPACE].all(axis=0)[begin] & ~SPACE[end] & ~simple & ~wordy
        groups = [np.flatnonzero(x) for x in (simple, wordy, plain, ~(simple | wordy | plain))]
        order, n_simple = np.concatenate(groups), len(groups[0])
        sizes, n_plain = (ends - starts)[order], len(order) - len(groups[3])
        text = data[spread(starts[order], sizes)].tobytes()
        borders = np.concatenate([[0], np.cumsum(sizes)])
        breaks = [np.arange(0, n_simple, JOINED), np.arange(n_simple, n_plain, JOINED), np.arange(n_plain, len(order) + 1)]
        cuts = borders[np.concatenate(breaks)].tolist()
        parts = [text[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        n = len(breaks[0])
        # Byte-level vocabularies write a space as U+0120.
        found = self.words.encode_batch_fast([x.replace(" ", " \u0120") for x in parts[:n]], add_special_tokens=False)
        found += self.tokenizer.encode_batch_fast(parts[n:], add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.int32) for x in found])
        firsts = np.searchsorted(np.cumsum(self.token_sizes[ids]), borders, "right")
        counts = np.empty(len(order), np.int64)
        counts[order] = np.diff(firsts)
        begins = np.empty(len(order), np.int64)
        begins[order] = firsts[:-1]
        return ids[spread(begins, counts)], counts

    def _learn(self, keys: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> None:
        """Encode the fragments of these new keys, which are sorted and belong at these places, and remember their ids."""
        ids, counts = self._ids(starts, ends, data)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at, counts)
        self.uses = np.insert(self.uses, at, 0)
        self.keys = np.insert(self.keys, at, keys)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the index of each text's first id, then the end."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        first = np.zeros(len(data), dtype=bool)
        first[1:] = self.cuts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        keys, which = np.unique(Fingerprints(data).of(starts, ends), return_inverse=True)
        if len(self.keys) > MAX_FRAGMENTS:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            where = np.empty(len(keys), np.int64)
            where[which] = np.arange(len(which))
            self._learn(keys[new], at[new], starts[where[new]], ends[where[new]], data)
        place = at + np.cumsum(new) - new
        self.uses[place] += 1
        begins, counts = self.begins[place][which], self.counts[place][which]
        total = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[spread(begins, counts)], total[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of all texts, and the offset of each text's first byte, then the end."""
        sizes = self.token_sizes[ids]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.token_bytes[spread(self.token_starts[ids], sizes)], total[firsts]


_CODECS: dict[str, Codec] = {}


def sent_codec(docs: DataFrame, tokenizer_file: str) -> Callable[[], Codec]:
    """Send the tokenizer to the tasks; the result gives a task its Codec, built once per worker process."""
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    name, sent = hashlib.sha256(text.encode()).hexdigest(), docs.sparkSession.sparkContext.broadcast(text)

    def codec() -> Codec:
        if name not in _CODECS:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core; more threads only take memory.
            _CODECS[name] = Codec(sent.value)
        return _CODECS[name]

    return codec


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``ids``, the token ids of each text."""
    codec = sent_codec(docs, tokenizer_file)

    def work(keys: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([keys, lists(*codec().encode(data, offsets))], [id_col, "ids"])

    return map_texts(docs, work, f"`{id_col}` {{id}}, ids array<int>", id_col, text_col)


def _decoded(codec: Codec, ids: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """The text of each stretch of ids; bytes that are not UTF-8 become U+FFFD."""
    data, offsets = codec.decode(ids, firsts)
    text = data.tobytes()
    return pa.array([text[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.string())


def round_trip(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``ids`` and the ``text`` decoded from them, to check a tokenizer on a corpus in one pass."""
    codec = sent_codec(docs, tokenizer_file)

    def work(keys: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, firsts = codec().encode(data, offsets)
        yield pa.RecordBatch.from_arrays([keys, lists(ids, firsts), _decoded(codec(), ids, firsts)], [id_col, "ids", "text"])

    return map_texts(docs, work, f"`{id_col}` {{id}}, ids array<int>, text string", id_col, text_col)


def decode(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id") -> DataFrame:
    """The id column, ``ids`` and the ``text`` decoded from them; bytes that are not UTF-8 become U+FFFD."""
    codec = sent_codec(encoded, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                ids = part.column(1)
                firsts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
                texts = _decoded(codec(), ids.flatten().to_numpy(), firsts)
                yield pa.RecordBatch.from_arrays([part.column(0), ids, texts], [id_col, "ids", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, text string")
