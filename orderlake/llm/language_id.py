"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed character n-grams, and a linear
layer turns the average into a probability for each language.  The model is trained in
one task by stochastic gradient descent over a bounded sample of labelled documents, and
only its weights reach the driver.  Held-back sample documents calibrate the
probabilities.  Models that each lack some of the languages show how texts in an unlearned
language score, which sets the score below which a prediction is rejected.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 13
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def subword_counts(text: str) -> np.ndarray:
    """How often a text has the n-grams of each bucket: those of one to four characters,
    word edges included."""
    letters = _NOT_LETTERS.sub(" ", f" {text.lower()} ")
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32)
    grams, counts = np.zeros(len(codes), np.uint32), np.zeros(BUCKETS, np.int64)
    for n in range(1, min(4, len(codes)) + 1):
        grams = grams[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
        buckets = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n) >> np.uint32(19)
        counts += np.bincount(buckets, minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """``weights`` gives each n-gram bucket's share of each language's logit."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def probabilities(self, averages: np.ndarray) -> np.ndarray:
        """Probabilities of the languages for rows of averaged weights."""
        logits = (averages + self.bias) * self.sharpness
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its probability and whether that is enough to accept it.

        Null texts and texts without a letter are ``und`` with score 0 and not accepted.  A
        model trained on nothing accepts every text that has a letter.
        """
        if not text or not has_letter(text):
            return UNDETERMINED, 0.0, False
        if not self.languages:
            return UNDETERMINED, 0.0, True
        counts = subword_counts(text)
        chances = self.probabilities((counts @ self.weights / counts.sum())[None, :])[0]
        best = int(chances.argmax())
        score = float(min(1.0, chances[best]))
        return self.languages[best], score, score >= self.least_score


def _shares(rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A row of n-gram shares for each pair of n-gram buckets and their counts."""
    shares = np.zeros((len(rows), BUCKETS), np.float32)
    for row, (buckets, counts) in zip(shares, rows):
        row[buckets] = counts / counts.sum()
    return shares


def fit(texts: list[tuple[np.ndarray, np.ndarray]], languages: list[str], folds: int = 4) -> LanguageModel:
    """Train on texts given as the n-gram buckets they use and the counts of those; every
    fifth text is held back for calibration.

    The languages are dealt over at most ``folds`` parts, each left out of one more model, so
    the number of models doesn't grow with that of languages.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    target = np.array([names.index(x) for x in languages])
    held = np.arange(len(target)) % 5 == 4
    model = _descend(texts, target, np.flatnonzero(~held), names)
    if held.any():
        known = _averages(model, texts, np.flatnonzero(held))
        _sharpen(model, known, target[held])
        foreign = []
        for fold in range(folds if len(names) > 2 else 0):  # one language alone has no doubtful scores
            left_out = target % folds == fold
            if (held & left_out).any():
                kept = [k for k in range(len(names)) if k % folds != fold]
                other = _descend(texts, np.searchsorted(kept, target), np.flatnonzero(~held & ~left_out),
                                 [names[k] for k in kept])
                other.sharpness = model.sharpness
                foreign.append(other.probabilities(_averages(other, texts, np.flatnonzero(held & left_out))).max(axis=1))
        chances = model.probabilities(known)
        right = chances.max(axis=1)[chances.argmax(axis=1) == target[held]]
        if len(right):
            model.least_score = _least_score(right, np.concatenate([*foreign, np.zeros(0)]))
    return model


def _averages(model: LanguageModel, texts: list[tuple[np.ndarray, np.ndarray]], rows: np.ndarray) -> np.ndarray:
    return np.concatenate([_shares([texts[row]]) @ model.weights for row in rows])


def _descend(texts: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, rows: np.ndarray, names: list[str],
             dimensions: int = 16, passes: int = 12, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Stochastic gradient descent over ``rows`` of the texts."""
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    output = random.normal(0, 0.1, (dimensions, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    for turn in range(passes):
        random.shuffle(rows)
        for at in range(0, len(rows), 32):
            batch = rows[at:at + 32]
            shares = _shares([texts[row] for row in batch])
            averaged = shares @ embeddings
            logits = 10 * (averaged @ output) + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), target[batch]] -= 1
            error *= 10 * rate * (1 - turn / passes) / len(batch)
            used = np.flatnonzero(shares.any(axis=0))
            back = shares[:, used].T @ (error @ output.T)
            output -= averaged.T @ error
            embeddings[used] -= 10 * back
            bias -= error.sum(axis=0) / 10
    return LanguageModel(names, 10 * (embeddings @ output), bias)


def _sharpen(model: LanguageModel, averages: np.ndarray, target: np.ndarray) -> None:
    """Scale the logits to the likeliest sharpness."""
    own = np.arange(len(target))

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return -np.log(np.maximum(model.probabilities(averages)[own, target], 1e-12)).mean()

    model.sharpness = min((2.0 ** k for k in np.arange(-3, 3.1, 0.5)), key=loss)


def _least_score(right: np.ndarray, foreign: np.ndarray) -> float:
    """The score that best separates right predictions from texts in unlearned languages,
    but never one that rejects more than a hundredth of the right predictions."""
    most = float(np.quantile(right, 0.01))
    if not len(foreign):
        return most
    scores = np.unique(np.concatenate([right, foreign]))
    lost = np.searchsorted(np.sort(right), scores) / len(right)
    stopped = np.searchsorted(np.sort(foreign), scores) / len(foreign)
    return min(most, float(scores[(stopped - lost).argmax()]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the third that is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Train on at most ``per_language`` documents of each language (doc_id, text, lang),
    never on the held-out third.  Each gives its whole text and one short passage, so that
    short documents are judged well too."""
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(256))  # so no task ranks a whole language
    chosen = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "lang")
    for keys in (["lang", part], ["lang"]):
        chosen = (chosen.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
                  .where(F.col("_n") <= per_language).drop("_n"))
    chosen = chosen.select("doc_id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, lang, text in zip(batch["doc_id"], batch["lang"], batch["text"]):
                middle = len(text) // 2
                for part, piece in enumerate((text, text[middle:middle + 60])):
                    if has_letter(piece):
                        counts = subword_counts(piece)
                        used = np.flatnonzero(counts)
                        rows.append((doc_id, part, lang, used.astype(np.int32), counts[used].astype(np.int32)))
            yield pd.DataFrame(rows, columns=["doc_id", "part", "lang", "buckets", "counts"])

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, languages = [], []
        for batch in batches:
            texts += zip(batch["buckets"], batch["counts"])
            languages += batch["lang"].tolist()
        yield pd.DataFrame({"model": [pickle.dumps(fit(texts, languages))]})

    sample = (docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .join(F.broadcast(chosen), "doc_id", "left_semi")
              .mapInPandas(features, "doc_id long, part int, lang string, buckets array<int>, counts array<int>"))
    # one task, because the sample has at most 2 * per_language rows of each language
    learned = (sample.repartition(1).sortWithinPartitions("doc_id", "part", "lang", "buckets", "counts")
               .mapInPandas(learn, "model binary").first())
    return pickle.loads(learned["model"]) if learned else fit([], [])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict from text alone: doc_id, lang_pred, score (0 to 1), accepted (see
    :meth:`LanguageModel.predict`)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            guesses = [shared.value.predict(text) for text in batch["text"]]
            found = pd.DataFrame(guesses, columns=["lang_pred", "score", "accepted"])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    return docs.select("doc_id", "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double, accepted boolean")


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language is accepted, with all their columns and without
    a shuffle: only texts go to Python."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def accepted(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.predict(text)[2] for text in texts], dtype=bool)

    return docs.where(accepted(docs["text"]))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, from a model trained on two thirds of them."""
    docs = read_table(spark, folder, "documents")
    return identify(docs, train(docs)).select("doc_id", held_out().alias("held_out"),
                                              "lang_pred", "score", "accepted")
