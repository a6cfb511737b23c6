"""Secrets inside texts: fixed patterns, plus random-looking strings found by
comparing character models.

The fixed patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. Their values are labelled samples of random strings; the
words of all texts, without those matches, are samples of ordinary identifiers.
A first pass counts adjacent characters of both over the whole corpus, and the
counts give two character Markov models. The matches may all be hexadecimal, so
keys drawn evenly from the base64 alphabet, which nearly fits base62 and base36
too, have a random model of their own. A string of at least 16 key characters
outside the fixed matches is a secret too when the mean log-likelihood ratio per
character favours either random model clearly. A name joined to a key by ``=`` or
``_`` doesn't count towards the key's mean.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.llm.frames import with_text_columns
from rxledger.llm.words import slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_LENGTH = 16
JOINED = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]+=*")  # what follows a name and "=" is a candidate of its own
NAMES = ("password", "passwd", "secret", "token", "api")

KINDS = ("assign", "access", "hex", "random")
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType())]))
_arrow_spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

# states of the character models: 26 letters without case, 10 digits, one for
# all other characters of a string, and one for what lies between strings
OTHER, EDGE, STATES = 36, 37, 38
_state_of = np.full(256, OTHER)
_state_of[[c for c in range(128) if not re.match(r"[A-Za-z0-9+/_=-]", chr(c))]] = EDGE
_state_of[ord("a") : ord("z") + 1] = _state_of[ord("A") : ord("Z") + 1] = np.arange(26)
_state_of[ord("0") : ord("9") + 1] = np.arange(26, 36)
# how often each state follows any other in keys drawn evenly from the base64 alphabet
BASE64 = np.bincount(_state_of[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")], minlength=STATES) / 64

MARGIN = 0.5
SMOOTHING = 50.0


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the fixed patterns as (start, end, kind), ordered by start and
    kind; places count code points. Matches of one kind don't overlap."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found)]


def _states(text: str) -> np.ndarray:
    return _state_of[np.frombuffer(text.encode(), np.uint8)]


def _pairs(texts: list[str]) -> np.ndarray:
    """Counts of adjacent states over the strings of all texts."""
    states = _states("\n".join(["", *texts, ""]))
    counts = np.bincount(states[:-1] * STATES + states[1:], minlength=STATES * STATES)
    counts[EDGE * STATES + EDGE] = 0
    return counts


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    random = ordinary = np.zeros(STATES * STATES, dtype=np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            values, others = [], []
            for text in filter(None, part.column(0).to_pylist()):
                at = 0
                for start, end, _ in fixed_spans(text):
                    values.append(_before_value.sub("", text[start:end]))
                    others.append(text[at:start])
                    at = max(at, end)
                others.append(text[at:])
            random, ordinary = random + _pairs(values), ordinary + _pairs(others)
    places = np.flatnonzero(random + ordinary)
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(random[places]), pa.array(ordinary[places])], names=["place", "random", "ordinary"])


_before_value = re.compile(r"""^[^:=]*[:=]\x20*["']?""")


def likelihood_ratios(texts: DataFrame) -> np.ndarray:
    """For each pair of adjacent characters, the log of how much likelier the
    second is after the first in random strings than in ordinary identifiers:
    first for strings like the fixed patterns' matches, then for base64 keys.
    Pairs that are rarely seen lean on how frequent their second character is;
    a model without samples is uniform."""
    counts = np.zeros((2, STATES * STATES))
    summed = texts.mapInArrow(_count_pairs, "place long, random long, ordinary long").groupBy("place").agg(F.sum("random").alias("random"), F.sum("ordinary").alias("ordinary"))
    for row in summed.collect():
        counts[:, row.place] += row.random, row.ordinary
    models = counts.reshape(2, STATES, STATES)
    single = models.sum(axis=1, keepdims=True) + 1
    models = models + SMOOTHING * single / single.sum(axis=2, keepdims=True)
    models = np.log(models / models.sum(axis=2, keepdims=True))
    return np.stack([models[0], np.broadcast_to(np.log(np.maximum(BASE64, 1e-9)), models[0].shape)]) - models[1]


class SecretFinder:
    """Finds all spans of each text under the given character models."""

    def __init__(self, ratios: np.ndarray, margin: float):
        self.ratios, self.margin = ratios, margin

    def random_from(self, string: str) -> int | None:
        """Where the longest random-looking end of a candidate starts: at its
        start or after a ``_``."""
        states = _states(string)
        starts = np.array([0, *(m.end() for m in re.finditer("_", string))])
        starts = starts[starts <= len(string) - LEAST_LENGTH]
        sums = self.ratios[:, states[:-1], states[1:]][:, ::-1].cumsum(axis=1)[:, ::-1]
        found = starts[(sums[:, starts] / (len(string) - 1 - starts) >= self.margin).any(axis=0)]
        return int(found[0]) if len(found) else None

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        if not text:
            return []
        found = fixed_spans(text)
        for m in (m for run in JOINED.finditer(text) for m in CANDIDATE.finditer(text, run.start(), run.end())):
            if m.end() - m.start() < LEAST_LENGTH or any(s < m.end() and m.start() < e for s, e, _ in found):
                continue
            start = self.random_from(m[0])
            if start is not None:
                found.append((m.start() + start, m.end(), KINDS[3]))
        return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[{"start": s, "end": e, "kind": k} for s, e, k in self.spans(t)] for t in texts.to_pylist()], _arrow_spans)]


def with_secrets(docs: DataFrame, text: str, name: str = "secrets", margin: float = MARGIN) -> DataFrame:
    """``docs`` with every secret of each whole text as an array of (start, end,
    kind), ordered by start and then by kind: ``assign``, ``access``, ``hex``,
    ``random``. Places count code points, ends excluded. Null and empty texts
    have none. ``name`` must be free in ``docs``."""
    finder = SecretFinder(likelihood_ratios(docs.select(F.col(text).alias("text"))), margin)
    return with_text_columns(docs, text, T.StructType([T.StructField(name, SPANS)]), finder)
