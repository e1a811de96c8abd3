"""Score texts for toxicity with a small convolutional network written in numpy.

A word is the sum of learned vectors for its hash and the hashes of its first
few bytes, so inflected and unseen forms of a stem are recognised. Filters
over one, two and three words slide over the whole text; the largest response
of each filter decides. The network is trained on the driver from a bounded
sample of labelled texts. Thresholds are set for each language, which is
guessed from the words; scores are then stretched so that every language's
threshold becomes the same score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muckshift.llm.common import read_table, then_release
from muckshift.llm.words import WordTable, chunks

#: Labelled texts used for training, at most about so many of each class, none longer than so many bytes.
SAMPLE_PER_CLASS = 3_000
SAMPLE_BYTES = 40_000
#: A text is called toxic from this score on.
THRESHOLD = 0.3

BUCKETS = 1 << 16
PREFIXES = (3, 4, 5, 7)
WIDTHS = (1, 2, 3)
DROPPED_WORDS, DROPPED_PARTS = 0.4, 0.2
_VECTOR, _FILTERS = 16, 16


def word_features(table: WordTable) -> np.ndarray:
    """The rows of the embedding table that make up each word: its hash and those of its beginnings."""
    found = [table.hashes(), *table.prefixes(PREFIXES)]
    return np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) for h in found], axis=1)


@dataclass
class ToxicityModel:
    """The trained network, the language guesser and the thresholds."""

    vectors: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    languages: np.ndarray
    thresholds: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Scores from 0 to 1, with ``THRESHOLD`` at the threshold of the text's language."""
        raw, language = self.raw(texts)
        limit = self.thresholds[language]
        return np.where(raw < limit, raw / limit * THRESHOLD,
                        THRESHOLD + (raw - limit) / np.maximum(1 - limit, 1e-9) * (1 - THRESHOLD)).clip(0, 1)

    def raw(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The network's probabilities and the numbers of the guessed languages."""
        table = WordTable(texts)
        features = word_features(table)
        # Empty words behind each text keep the filters from reaching into the next.
        gap = max(WIDTHS)
        starts = table.bounds[:-1] + gap * np.arange(len(texts))
        row = np.arange(len(features)) + gap * np.repeat(np.arange(len(texts)), np.diff(table.bounds))
        words = np.zeros((len(features) + gap * len(texts), _VECTOR), np.float32)
        words[row] = sum(self.vectors[features[:, i]] for i in range(features.shape[1]))
        found = []
        for width in WIDTHS:
            response = words @ self.filters[width][0]
            for i in range(1, width):
                response[:-i] += words[i:] @ self.filters[width][i]
            found.append(np.maximum.reduceat(response, starts, axis=0))
        pooled = np.maximum(np.concatenate(found, axis=1) + self.bias, 0)
        likely = np.zeros((len(words), self.languages.shape[1]), np.float32)
        likely[row] = self.languages[features[:, 0]]
        language = np.add.reduceat(likely, starts, axis=0).argmax(axis=1)
        return 1 / (1 + np.exp(-(pooled @ self.weights + self.offset).astype(float))), language


class _Adam:
    """Adam steps for one array, also for a few of its rows at a time."""

    def __init__(self, values: np.ndarray, rate: float) -> None:
        self.values, self.rate = values, rate
        self.mean, self.square = np.zeros_like(values), np.zeros_like(values)

    def step(self, slope: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        mean = self.mean[rows] = 0.9 * self.mean[rows] + 0.1 * slope
        square = self.square[rows] = 0.99 * self.square[rows] + 0.01 * slope ** 2
        self.values[rows] -= self.rate * mean / (np.sqrt(square) + 1e-6)


def _batches(features: list[np.ndarray], order: np.random.Generator, words: int = 40_000) -> list[np.ndarray]:
    """Texts of similar length together, up to so many words with their padding."""
    by_length = np.argsort([len(f) + order.random() * 0.2 * len(f) for f in features])
    found, batch = [], []
    for i in by_length:
        if batch and (len(batch) + 1) * (len(features[i]) + max(WIDTHS)) > words or len(batch) == 64:
            found.append(np.array(batch))
            batch = []
        batch.append(i)
    found.append(np.array(batch))
    return [found[i] for i in order.permutation(len(found))]


def train(texts: Sequence[bytes], labels: Sequence[int], languages: Sequence[str | None], steps: int = 600,
          seed: int = 1) -> ToxicityModel:
    """Train the network; every fifth text is held out to set the thresholds.

    Works with any number of texts: without both classes every text gets the
    same score, on the side of the one class there is.
    """
    order = np.random.default_rng(seed)
    features = []
    for _, run in chunks(texts):
        table = WordTable(run)
        rows = word_features(table)
        features += [rows[a:b] for a, b in zip(table.bounds[:-1], table.bounds[1:], strict=True)]
    toxic = np.array(labels, np.float32)
    names = sorted({name for name in languages if name is not None}) or [""]
    counts = np.full((BUCKETS, len(names)), 0.1)
    for rows, name in zip(features, languages, strict=True):
        if name is not None:
            np.add.at(counts[:, names.index(name)], rows[:, 0], 1)
    total = len(WIDTHS) * _FILTERS
    model = ToxicityModel(
        order.normal(0, 0.05, (BUCKETS + 1, _VECTOR)).astype(np.float32),
        {w: order.normal(0, (w * _VECTOR) ** -0.5, (w, _VECTOR, _FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(total, np.float32), order.normal(0, 0.1, total).astype(np.float32), 0.0,
        np.log(counts / counts.sum(axis=0)).astype(np.float32), np.full(len(names), 0.5))
    model.vectors[BUCKETS] = 0
    if not 0 < toxic.mean() < 1 if len(toxic) else True:
        model.weights[:], model.offset = 0, 6.0 if len(toxic) and toxic[0] else -6.0
        return model
    held = np.arange(len(toxic)) % 5 == 4
    fitted = [i for i in range(len(toxic)) if not held[i]]
    _fit(model, [features[i] for i in fitted], toxic[fitted], steps, order)
    _set_thresholds(model, [t for t, h in zip(texts, held, strict=True) if h], toxic[held])
    return model


def _fit(model: ToxicityModel, features: list[np.ndarray], toxic: np.ndarray, least_steps: int,
         order: np.random.Generator) -> None:
    offset = np.zeros(1, np.float32)
    steps = {"vectors": _Adam(model.vectors, 0.02), "bias": _Adam(model.bias, 0.01),
             "weights": _Adam(model.weights, 0.01), "offset": _Adam(offset, 0.01)}
    filter_steps = {w: _Adam(model.filters[w], 0.01) for w in WIDTHS}
    done = 0
    while done < least_steps:
        for batch in _batches(features, order):
            done += 1
            length = max(len(features[i]) for i in batch) + max(WIDTHS)
            rows = np.full((len(batch), length, len(PREFIXES) + 1), BUCKETS, np.int32)
            for k, i in enumerate(batch):
                rows[k, :len(features[i])] = features[i]
            # Without some of the words, and some parts of the others, the network can't rest on a few of them.
            rows[order.random(rows.shape[:2]) < DROPPED_WORDS] = BUCKETS
            rows[order.random(rows.shape) < DROPPED_PARTS] = BUCKETS
            words = sum(model.vectors[rows[:, :, i]] for i in range(rows.shape[2]))
            pooled, best = [], []
            for width in WIDTHS:
                response = words @ model.filters[width][0]
                for i in range(1, width):
                    response[:, :-i] += words[:, i:] @ model.filters[width][i]
                best.append(response[:, :length - width + 1].argmax(axis=1))
                pooled.append(np.take_along_axis(response, best[-1][:, None], axis=1)[:, 0])
            active = np.concatenate(pooled, axis=1) + model.bias
            hidden = np.maximum(active, 0)
            error = (1 / (1 + np.exp(-(hidden @ model.weights + offset[0]))) - toxic[batch]) / len(batch)
            back = error[:, None] * model.weights * (active > 0)
            steps["weights"].step(hidden.T @ error + 1e-5 * model.weights)
            steps["offset"].step(error.sum(keepdims=True))
            steps["bias"].step(back.sum(axis=0))
            touched, slopes = [], []
            for k, width in enumerate(WIDTHS):
                part = back[:, k * _FILTERS:(k + 1) * _FILTERS]
                slope = np.zeros_like(model.filters[width])
                for i in range(width):
                    at = best[k] + i
                    seen = np.take_along_axis(words, at[:, :, None], axis=1)
                    slope[i] = np.einsum("bfv,bf->vf", seen, part)
                    touched.append(np.take_along_axis(rows, at[:, :, None], axis=1).reshape(-1, rows.shape[2]))
                    slopes.append((part[:, :, None] * model.filters[width][i].T).reshape(-1, _VECTOR))
                filter_steps[width].step(slope)
            slope, each = np.concatenate(slopes), np.concatenate(touched)
            moved, place = np.unique(each, return_inverse=True)
            sums = np.zeros((len(moved), _VECTOR), np.float32)
            for i in range(each.shape[1]):
                np.add.at(sums, place.reshape(each.shape)[:, i], slope)
            steps["vectors"].step(sums, moved)
            model.vectors[BUCKETS] = 0
    model.offset = float(offset[0])


def _set_thresholds(model: ToxicityModel, texts: list[bytes], toxic: np.ndarray) -> None:
    """Each language's threshold: where most of its held-out texts are called right, both classes counting alike."""
    raw, language = model.raw(texts)

    def best(of: np.ndarray) -> float:
        steps = np.linspace(0.05, 0.95, 91)
        called = raw[of, None] >= steps
        right = called[toxic[of] == 1].mean(axis=0) - called[toxic[of] == 0].mean(axis=0)
        return float(np.median(steps[right >= right.max() - 1e-9]))

    both = lambda of: 0 < toxic[of].sum() < of.sum()
    every = np.ones(len(raw), bool)
    general = best(every) if both(every) else 0.5
    model.thresholds = np.array([(best(language == i) + general) / 2 if both(language == i) and (language == i).sum() >= 50 else general
                                 for i in range(model.languages.shape[1])])


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = SAMPLE_PER_CLASS) -> list:
    """Up to about ``per_class`` texts of each class, chosen by a hash of their ids.

    The ids are chosen from the labels alone. They are few, so they are
    broadcast, and the texts are read in one pass.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & usable).select(F.col("doc_id").alias("_id"), "toxic")
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for toxic, count in counts.items():
        share = F.when(F.col("toxic") == toxic, per_class / count).otherwise(share)
    place = F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.where(place < share)
    return (docs.where(F.octet_length("text") <= SAMPLE_BYTES)
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .select("doc_id", F.col("text").cast("binary"), "toxic", "lang").orderBy("doc_id", "text").collect())


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the score of each whole text; NULL counts as empty, which gets a score like any other."""
    def scores(batch: pa.Array) -> pa.Array:
        # Only one run of texts at a time is copied out of the batch.
        found = [model.score(run) for _, run in chunks(t.as_py() for t in batch)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from then_release(map(scores, texts))

    return docs.withColumn(name, score(F.col(text_col).cast("binary")))


def held_out(id_col: Column) -> Column:
    """Whether a document is kept apart for tests: its labels are never learned."""
    return F.crc32(id_col.cast("string")) % 4 == 2


def trained_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labels of documents that are not held out."""
    rows = labelled_sample(docs, labels, ~held_out(F.col("doc_id")))
    return train([bytes(r["text"]) for r in rows], [r["toxic"] for r in rows], [r["lang"] for r in rows])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score and the decision."""
    docs = read_table(spark, folder, "documents")
    model = trained_model(docs, read_table(spark, folder, "labels"))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents whose text is not toxic, columns as they were."""
    whole = docs.select(F.struct(*docs.columns).alias("_doc"))
    return score_texts(whole, model, "_doc.text").where(F.col("score") < THRESHOLD).select("_doc.*")
