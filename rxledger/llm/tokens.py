"""Token counts of whole texts under a byte-level BPE tokenizer.

Most of a corpus is made of few pre-tokens, so their token counts are looked up
instead of encoded. A first pass counts pre-tokens inside each task and returns
each task's most frequent ones; the most frequent overall form a hash table of
fixed size, fingerprint to token count, that is broadcast. The second pass adds
up the counts of each text's pre-tokens: from that table, else from the worker's
own bounded cache, else by encoding. No text and no pre-token of a text is
shuffled.

A pre-token here reaches from one space to the next. The tokenizer always cuts
there, except around a space between two other white space characters; texts
with one, and texts that hold a special token's string, are encoded whole.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.llm.frames import with_text_columns
from rxledger.llm.words import Words, slices, split_words

FREQUENT_PRE_TOKENS = 200_000
TASK_PRE_TOKENS = 50_000
CACHED_PRE_TOKENS = 400_000
COUNTED_AT_ONCE = 400_000

_wide_space = re.compile(r"\s (?:\s|\Z)")
# the split pattern of byte-level BPE, applied to Latin text only, whose
# character classes are the same in every Unicode version
_split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_after_latin = "\u0250"
# byte-level BPE writes each byte as a letter: printable Latin-1 as itself, the
# others as the letters from U+0100 on
_printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_byte_letters = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _printable)}


def pre_tokens(text: str) -> list[str]:
    """Pieces of ``text`` that the tokenizer encodes on their own, in order."""
    first, *rest = text.split(" ")
    return [first, *[" " + piece for piece in rest]]


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's most frequent pre-tokens. Those seen rarely in a few megabytes, and
    the rarest whenever the counter is full, are left out: this bounds memory,
    and only affects which counts are looked up and which encoded."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column(0), b" ")
            _, where, times = np.unique(words.hashes(), return_index=True, return_counts=True)
            for i, n in zip(where[times > 3].tolist(), times[times > 3].tolist(), strict=True):
                counts[" " + words.data[words.starts[i] : words.ends[i]].tobytes().decode()] += n
            if len(counts) > COUNTED_AT_ONCE:
                counts = Counter(dict(heapq.nlargest(COUNTED_AT_ONCE // 4, counts.items(), key=lambda x: x[1])))
    top = heapq.nlargest(TASK_PRE_TOKENS, counts.items(), key=lambda x: x[1])
    yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in top], pa.string()), pa.array([v for _, v in top], pa.int64())], names=["piece", "times"])


def frequent_pre_tokens(texts: DataFrame, most: int = FREQUENT_PRE_TOKENS) -> list[str]:
    """The most frequent pre-tokens of all texts, at most ``most``."""
    found = texts.mapInArrow(_frequent, "piece string, times long").groupBy("piece").agg(F.sum("times").alias("times"))
    return [r.piece for r in found.orderBy(F.desc("times"), "piece").limit(most).collect()]


class Lengths(dict):
    """Token counts of pre-tokens outside the frequent ones: a bounded cache
    that encodes what it lacks."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0])

    def merged(self, piece: str) -> int:
        """Tokens of a piece that the split pattern leaves whole: only the
        tokenizer's merges apply to it."""
        return len(self.model.tokenize(piece.encode().decode("latin-1").translate(_byte_letters)))

    def __missing__(self, piece: str) -> int:
        if piece and max(piece) < _after_latin:
            parts = _split.findall(piece)
            length = self.merged(piece) if len(parts) == 1 else sum(map(self.__getitem__, parts))
        else:
            length = self.encoded(piece)
        if len(self) >= CACHED_PRE_TOKENS:
            self.clear()
        self[piece] = length
        return length


def load_tokenizer(definition: str):
    """A tokenizer that neither cuts nor pads texts."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def has_odd_space(words: Words) -> np.ndarray:
    """Which texts may have a space between two white space characters: those
    with a space beside one or at an edge, or with one outside ASCII."""
    data, n_texts = words.data, len(words.first) - 1
    if not len(data):
        return np.zeros(n_texts, dtype=bool)
    blank = np.isin(data, np.frombuffer(b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0", np.uint8))
    after = np.append(blank[1:], True)
    beside = (data == 0x20) & (after | np.append(True, blank[:-1]))
    leads = np.isin(data, np.frombuffer(b"\xe1\xe2\xe3", np.uint8))
    places = np.flatnonzero(beside | leads)
    odd = np.zeros(n_texts, dtype=bool)
    odd[np.searchsorted(words.offsets, places, side="right") - 1] = True
    ends = words.offsets[1:][np.diff(words.offsets) > 0] - 1
    odd[np.searchsorted(words.offsets, ends[data[ends] == 0x20], side="right") - 1] = True
    return odd


class TokenCounter:
    """Counts tokens in a task; a worker keeps its tokenizer and cache between tasks."""

    in_worker: tuple[str, Lengths] | None = None

    def __init__(self, shared: Broadcast, special: list[str]):
        self.shared, self.special, self.job = shared, special, uuid.uuid4().hex

    def alone(self, text: str, lengths: Lengths) -> int:
        """Tokens of one text, looked at on its own."""
        if _wide_space.search(text) or any(s in text for s in self.special):
            return lengths.encoded(text)
        return sum(map(lengths.__getitem__, pre_tokens(text)))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        definition, known, sizes = self.shared.value
        if TokenCounter.in_worker is None or TokenCounter.in_worker[0] != self.job:
            TokenCounter.in_worker = self.job, Lengths(load_tokenizer(definition))
        lengths = TokenCounter.in_worker[1]
        words = split_words(texts, b" ")
        hashes = words.hashes()
        place = np.searchsorted(known, hashes)
        found = known[np.minimum(place, len(known) - 1)] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
        opens = words.first[:-1][words.counts() > 0]  # a text's first word has no space before it
        found[opens] = False
        tokens = np.zeros(len(hashes), dtype=np.int64)
        tokens[found] = sizes[place[found]]
        hashes[opens] = ~hashes[opens]
        _, where, back = np.unique(hashes[~found], return_index=True, return_inverse=True)
        missing = np.flatnonzero(~found)[where]
        first = set(opens.tolist())
        pieces = [("" if i in first else " ") + words.data[s:e].tobytes().decode() for i, s, e in zip(missing.tolist(), words.starts[missing].tolist(), words.ends[missing].tolist(), strict=True)]
        tokens[~found] = np.array([lengths[p] for p in pieces], dtype=np.int64)[back]
        total = np.append(0, np.cumsum(tokens))
        total = total[words.first[1:]] - total[words.first[:-1]]
        alone = has_odd_space(words)
        held = words.data.tobytes()
        if any(s.encode() in held for s in self.special):
            alone[:] = True
        for i in np.flatnonzero(alone):
            total[i] = self.alone(texts[int(i)].as_py() or "", lengths) if texts[int(i)].as_py() else 0
        return [pa.array(total, pa.int64())]


def with_token_counts(docs: DataFrame, text: str, tokenizer_file: str, name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text.

    ``tokenizer_file`` is a ``tokenizers`` JSON file with a byte-level BPE model
    that starts words with their space; the driver reads it and tasks get its
    content. No begin, end or other special token is added; a special token's
    string inside a text counts as that token. Null and empty texts have 0
    tokens. ``name`` must be free in ``docs``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    tokenizer = load_tokenizer(definition)
    strings = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
    frequent = frequent_pre_tokens(docs.select(F.col(text).alias("text")))
    known = split_words(pa.array([p[1:] for p in frequent], pa.string()), b"").hashes()
    sizes = np.array([len(e) for e in tokenizer.encode_batch_fast(frequent, add_special_tokens=False)], dtype=np.int32)
    order = np.argsort(known)
    shared = docs.sparkSession.sparkContext.broadcast((definition, known[order], sizes[order]))
    return with_text_columns(docs, text, T.StructType([T.StructField(name, T.LongType())]), TokenCounter(shared, strings))
