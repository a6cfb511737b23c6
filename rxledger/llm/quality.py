"""Quality scores of whole texts.

Words get vectors by random indexing: every word has a sparse random index
vector made from its fingerprint, and a frequent word's vector adds up the index
vectors of the words around it. A word that is not frequent takes the vector of
its shape (case, and the signs it starts and ends with). A text is the mean and
the spread of its words' vectors, from which a two-layer network predicts the
probability of good quality; a temperature fitted on rows kept from the training
calibrates it.

Word vectors come from all texts of the corpus; the network is fitted on at most
``SAMPLE_ROWS`` labelled ones. Every text is scored as a whole.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.llm.frames import bounded_sample, saved, with_text_columns
from rxledger.llm.words import Words, mixed, slices, split_words

SAMPLE_ROWS = 20_000
SAMPLE_PARTS = 12
VOCABULARY = 8_000
DIMENSIONS = 64
MARKS = 4  # non-zero places of an index vector
HIDDEN = 32
EPOCHS = 40
NEIGHBOURS = 2


def shapes(words: Words) -> np.ndarray:
    """Fingerprint of each word's shape: case of its first two characters, and
    the sign, if any, at its start and end."""
    kind = np.arange(256)
    for first, last, value in ((0x30, 0x3A, 1), (0x41, 0x5B, 2), (0x61, 0x7B, 3), (0x80, 0x100, 3)):
        kind[first:last] = value
    start, end = words.data[words.starts], words.data[words.ends - 1]
    second = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    return mixed((kind[start] << 16 | kind[second] << 8 | kind[end]).astype(np.uint64) + np.uint64(1 << 40))


def marks(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sparse random vector of each fingerprint: ``MARKS`` times a place and
    the 1 or -1 to add there."""
    for k in range(MARKS):
        bits = (hashes >> np.uint64(k * 12)).astype(np.int64)
        yield bits % DIMENSIONS, 1 - 2.0 * ((bits >> 10) & 1)


def index_vectors(hashes: np.ndarray) -> np.ndarray:
    """The random vectors of fingerprints, one a row."""
    vectors = np.zeros((len(hashes), DIMENSIONS), dtype=np.float32)
    for places, signs in marks(hashes):
        vectors[np.arange(len(hashes)), places] += signs
    return vectors


def units(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in the sorted vocabulary, or of its shape, and whether
    either is in it."""
    place, known = np.zeros(len(words.starts), dtype=np.int64), np.zeros(len(words.starts), dtype=bool)
    if len(vocabulary):
        for hashes in (shapes(words), words.hashes()):
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            hit = vocabulary[at] == hashes
            place[hit], known = at[hit], known | hit
    return place, known


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and each shape occurs, once per slice of text."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"))
            found, times = np.unique(np.concatenate([words.hashes(), shapes(words)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))], names=["word", "times"])


SUMS = [f"d{d}" for d in range(DIMENSIONS)]


@dataclass
class ContextSums:
    """In a task, adds up the index vectors around each word of the vocabulary:
    one row for each word found, with its place in the vocabulary."""

    vocabulary: np.ndarray

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(self.vocabulary) * DIMENSIONS)
        for batch in batches:
            for part in slices(batch, "text"):
                self.add(split_words(part.column("text")), sums)
        rows = sums.astype(np.int64).reshape(-1, DIMENSIONS)
        found = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, rows[found].T.copy())], names=["place", *SUMS])

    def add(self, words: Words, sums: np.ndarray) -> None:
        place, known = units(words, self.vocabulary)
        text = words.text_of()
        for places, signs in marks(words.hashes()):
            for k in range(1, NEIGHBOURS + 1):
                same = text[k:] == text[:-k]
                for word, near in ((slice(k, None), slice(None, -k)), (slice(None, -k), slice(k, None))):
                    use = same & known[word]
                    sums += np.bincount(place[word][use] * DIMENSIONS + places[near][use], signs[near][use], len(sums))


@dataclass
class WordVectors:
    vocabulary: np.ndarray
    vectors: np.ndarray

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Mean and spread of the word vectors of each text; zeros without words."""
        words = split_words(texts)
        place, known = units(words, self.vocabulary)
        n_texts, size = len(texts), len(self.vocabulary) + 1
        # few distinct words make up a text: count them first
        keys, times = np.unique(words.text_of() * size + np.where(known, place, size - 1), return_counts=True)
        text, unit = keys // size, keys % size
        pooled = np.zeros((n_texts, 2 * DIMENSIONS))
        if len(keys):
            first = np.flatnonzero(np.diff(text, prepend=-1))
            values = np.vstack([self.vectors, np.zeros((1, DIMENSIONS), np.float32)])[unit]
            total = np.add.reduceat(times, first)[:, None]
            mean = np.add.reduceat(values * times[:, None], first, axis=0) / total
            square = np.add.reduceat(values**2 * times[:, None], first, axis=0) / total
            pooled[text[first]] = np.hstack([mean, np.sqrt(np.maximum(square - mean**2, 0))])
        return pooled


def fit_vectors(texts: DataFrame) -> WordVectors:
    """Word vectors from all ``texts`` (column ``text``): for the ``VOCABULARY``
    most frequent words and shapes. Each task sends one row of sums per word."""
    counted = texts.mapInArrow(_count_words, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    top = counted.orderBy(F.desc("times"), "word").limit(VOCABULARY).select("word").toArrow()
    vocabulary = np.sort(top["word"].to_numpy().view(np.uint64))
    around = texts.mapInArrow(ContextSums(vocabulary), ", ".join(["place long", *(f"{d} long" for d in SUMS)]))
    added = around.groupBy("place").agg(*[F.sum(d).alias(d) for d in SUMS]).toArrow()
    sums = np.zeros((len(vocabulary), DIMENSIONS))
    sums[added["place"].to_numpy()] = np.column_stack([added[d].to_numpy() for d in SUMS])
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    own = index_vectors(vocabulary) / np.sqrt(MARKS)
    return WordVectors(vocabulary, (sums + own).astype(np.float32))


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


@dataclass
class Network:
    """Two layers over standardised features, with a calibrating temperature."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((features - self.centre) / self.scale @ a + b, 0) @ c + d[0]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return probability(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 7) -> Network:
    """Train with Adam on four fifths of the rows and fit the temperature on the
    rest. Without rows, or with a single class, scores are near that class's share."""
    random = np.random.default_rng(seed)
    n = features.shape[1]
    if not len(labels):
        return Network(np.zeros(n), np.ones(n), [np.zeros((n, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    order = random.permutation(len(labels))
    train, kept = order[len(order) // 5 :], order[: len(order) // 5]
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights = [random.normal(0, np.sqrt(2 / n), (n, HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.1, HIDDEN), np.array([np.log(share / (1 - share))])]
    net = Network(features[train].mean(axis=0), features[train].std(axis=0) + 1e-3, weights)
    x, y = (features - net.centre) / net.scale, labels.astype(float)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        random.shuffle(train)
        for rows in np.array_split(train, max(1, len(train) // 128)):
            a, b, c, d = weights
            hidden = np.maximum(x[rows] @ a + b, 0)
            error = (probability(hidden @ c + d[0]) - y[rows]) / len(rows)
            back = np.outer(error, c) * (hidden > 0)
            step += 1
            for w, (m, v), g in zip(weights, moments, [x[rows].T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ error + 1e-4 * c, np.array([error.sum()])], strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(kept):
        logits, truth = net.logits(features[kept]), y[kept]

        def loss(t: float) -> float:
            p = np.clip(probability(logits / t), 1e-9, 1 - 1e-9)
            return -float(np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p)))

        net.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return net


@dataclass
class QualityModel:
    """Scores texts in a task; give it to ``with_text_columns``."""

    words: WordVectors
    network: Network

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        return [pa.array(self.network.scores(self.words.pooled(texts)), pa.float64())]


@dataclass
class PooledTexts:
    words: WordVectors

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        return [pa.array([row.tobytes() for row in self.words.pooled(texts).astype(np.float32)], pa.binary())]


def _train(table: pa.Table) -> pa.Table:
    """The network for pooled texts and their labels, as one row."""
    table = table.sort_by([("order", "ascending"), ("label", "ascending")])
    features = np.frombuffer(b"".join(table["pooled"].to_pylist()), np.float32).reshape(table.num_rows, 2 * DIMENSIONS)
    network = fit_network(features, table["label"].to_numpy().astype(float))
    return pa.table({"network": pa.array([pickle.dumps(network)], pa.binary())})


def labelled_texts(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, most: int = SAMPLE_ROWS) -> DataFrame:
    """(text, label) of at most about ``most`` labelled documents. Rows with a
    null id or label are left out, and so are ids labelled both ways."""
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("id"))
    known = known.agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other").select("id", "label")
    picked = saved(bounded_sample(known, F.col("id"), most))
    own = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return own.join(F.broadcast(picked), "id").select("text", "label")


def fit(labelled: DataFrame, corpus: DataFrame) -> QualityModel:
    """The model of a bounded set of labelled texts, columns ``text`` and ``label``
    (1 good, 0 bad), with word vectors from the column ``text`` of ``corpus``."""
    sample = saved(labelled.repartition(SAMPLE_PARTS))
    words = fit_vectors(corpus.select("text"))
    rows = with_text_columns(sample, "text", T.StructType([T.StructField("pooled", T.BinaryType())]), PooledTexts(words))
    rows = rows.select("pooled", "label", F.xxhash64("text").alias("order"))
    trained = rows.groupBy().applyInArrow(lambda t: _train(t), "network binary").first()
    network = pickle.loads(trained.network) if trained else fit_network(np.zeros((0, 2 * DIMENSIONS)), np.zeros(0))
    return QualityModel(words, network)


def with_quality(docs: DataFrame, text: str, model: QualityModel, name: str = "quality_score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is of
    good quality. Null and empty texts are scored as texts without words.
    ``name`` must be free in ``docs``."""
    return with_text_columns(docs, text, T.StructType([T.StructField(name, T.DoubleType())]), model)
