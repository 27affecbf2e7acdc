"""Language identification by a linear-chain conditional random field.

Every word gets a label, so text that switches between languages is followed word
by word. A word's features are the character sequences of two to four letters in it
(those at its ends are its affixes) and, for frequent words of the training texts,
the word itself. Learned transitions say how likely the next word changes
language. The forward-backward algorithm gives each word's probability of each
language; a document's language is the one with the highest mean probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.llm.shingles import mix, seeds
from wordloom.sources.tables import read_table

UNKNOWN = "und"
# Labelled documents that the model is fitted on, for each language: a bounded sample, chosen by hash.
TRAINING_DOCUMENTS = 150
# A word seen this often in them is a feature of its own.
LEXICON_COUNT = 5
_WEIGHTS = 1 << 17
_LENGTH, _EPOCHS, _RATE = 64, 3, 0.3
# Characters of the texts that are labelled at once.
_BATCH_CHARS = 1 << 21
# Words whose scores a task remembers: bounds its memory, results don't depend on it.
_REMEMBERED_WORDS = 1 << 17
_WORD = re.compile(r"[^\W\d_]+")


class _Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return len(self) - 1


def _features(words: list[str], lexicon: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word, feature`` index pairs of ``words``, and a hash of each word."""
    letters = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    letters = letters.astype(np.uint64)
    owners, features, rolling = [], [], letters
    for n in (2, 3, 4):
        rolling = mix(rolling[:-1] * np.uint64(31) + letters[n - 1 :])
        inside = owner[: len(rolling)] == owner[n - 1 :]
        owners.append(owner[: len(rolling)][inside])
        features.append(rolling[inside] % np.uint64(_WEIGHTS))
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = np.add.reduceat(mix(letters + (place.astype(np.uint64) << np.uint64(32))), np.cumsum(lengths) - lengths)
    if lexicon is not None:
        known = np.flatnonzero(np.isin(whole, lexicon))
        owners.append(known)
        features.append(mix(whole[known]) % np.uint64(_WEIGHTS))
    return np.concatenate(owners), np.concatenate(features).astype(np.int64), whole


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # feature, label
    transitions: np.ndarray  # log potentials: label before, label after
    lexicon: np.ndarray

    def potentials(self, words: list[str]) -> np.ndarray:
        """Positive scores of each word and label, at most 1."""
        owner, feature, _ = _features(words, self.lexicon)
        score = np.stack([np.bincount(owner, w[feature], len(words)) for w in self.weights.T], axis=1)
        return np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -60))

    def marginals(self, potentials: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each label for each word of consecutive sequences of ``lengths`` > 0."""
        return forward_backward(potentials, lengths, np.exp(self.transitions))[0]


def forward_backward(potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal probabilities of each word's label, and expected counts of each transition."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    # How many sequences have more than t words: they come first.
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    forward, backward = np.empty_like(potentials), np.ones_like(potentials)
    first = potentials[starts]
    forward[starts] = first / first.sum(axis=1, keepdims=True)
    for t in range(1, lengths[0]):
        at = starts[: running[t]] + t
        now = (forward[at - 1] @ transitions) * potentials[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros_like(transitions)
    for t in range(lengths[0] - 1, 0, -1):
        at = starts[: running[t]] + t
        after = potentials[at] * backward[at]
        before = after @ transitions.T
        scale = 1 / before.sum(axis=1, keepdims=True)
        backward[at - 1] = before * scale
        both = forward[at - 1] / (forward[at - 1] * before).sum(axis=1, keepdims=True)
        expected += both.T @ after * transitions
    found = forward * backward
    return found / found.sum(axis=1, keepdims=True), expected


def fit(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """Fit the model on texts of one language each, by stochastic gradient ascent.

    Runs of 4 to 32 words from texts of all languages are strung together, so that
    the model learns changes of language as well.
    """
    random = np.random.default_rng(seed)
    names = sorted(set(labels))
    numbers, runs = _Numbers(), []
    counts: Counter[int] = Counter()
    for text, label in zip(texts, labels):
        words = np.fromiter(map(numbers.__getitem__, _WORD.findall(text.lower())), np.int64)
        counts.update(words.tolist())
        cuts = np.cumsum(random.integers(4, 33, len(words) // 4 + 1))
        runs += [(part, names.index(label)) for part in np.split(words, cuts[cuts < len(words)]) if len(part)]
    model = LanguageModel(names, np.zeros((_WEIGHTS, len(names))), np.zeros((len(names), len(names))), np.empty(0, np.uint64))
    if len(names) < 2 or not runs:
        return model
    vocabulary = list(numbers)
    frequent = [w for w, count in counts.items() if count >= LEXICON_COUNT]
    model.lexicon = np.sort(_features(vocabulary, None)[2][frequent])
    owner, feature, _ = _features(vocabulary, model.lexicon)
    feature = feature[np.argsort(owner, kind="stable")]
    sizes = np.bincount(owner, minlength=len(vocabulary))
    begins = np.cumsum(sizes) - sizes
    squares, moved = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    for _ in range(_EPOCHS):
        order = random.permutation(len(runs))
        words = np.concatenate([runs[i][0] for i in order])
        truth = np.concatenate([np.full(len(runs[i][0]), runs[i][1]) for i in order])
        for at in range(0, len(words), _LENGTH * 64):
            batch, label = words[at : at + _LENGTH * 64], truth[at : at + _LENGTH * 64]
            lengths = np.diff(np.append(np.arange(0, len(batch), _LENGTH), len(batch)))
            size = sizes[batch]
            token = np.repeat(np.arange(len(batch)), size)
            own = feature[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begins[batch], size)]
            score = np.stack([np.bincount(token, w[own], len(batch)) for w in model.weights.T], axis=1)
            found, expected = forward_backward(
                np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -60)), lengths, np.exp(model.transitions)
            )
            missing = np.eye(len(names))[label] - found
            step = np.stack([np.bincount(own, m[token], _WEIGHTS) for m in missing.T], axis=1)
            squares += step**2
            model.weights += _RATE * step / np.sqrt(squares)
            inside = np.flatnonzero(np.arange(1, len(batch)) % _LENGTH)
            turn = -expected
            np.add.at(turn, (label[inside], label[inside + 1]), 1)
            moved += turn**2
            model.transitions += _RATE * turn / np.sqrt(moved)
    return model


def fit_on(labelled: DataFrame) -> LanguageModel:
    """Fit on a sample of ``labelled`` (``doc_id, text, lang``): ``TRAINING_DOCUMENTS`` of each language.

    Rows with a NULL text, language or ``doc_id`` teach nothing.
    """
    usable = labelled.where("doc_id is not null and text is not null and lang is not null")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang", place.alias("place")).where(F.col("place") <= TRAINING_DOCUMENTS)
    ids = [row.doc_id for row in chosen.collect()]
    rows = sorted((r.doc_id, r.text, r.lang) for r in
                  usable.where(F.col("doc_id").isin(ids)).select("doc_id", "text", "lang").collect())
    return fit([r[1] for r in rows], [r[2] for r in rows])


class _Labeller:
    """Labels texts with a model, and remembers the scores of words from one call to the next."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._forget()

    def _forget(self) -> None:
        self._numbers, self._potentials = _Numbers(), np.empty((0, len(self._model.labels)))

    def label(self, texts: list[str]) -> tuple[list[str], list[float], list[float]]:
        """``lang_pred``, ``score`` and ``known`` of each text."""
        if len(self._numbers) > _REMEMBERED_WORDS:
            self._forget()
        # Other signs that count as part of a word, such as fractions, don't make a text on their own.
        words = [
            np.fromiter(map(self._numbers.__getitem__, _WORD.findall(t.lower()) if any(map(str.isalpha, t)) else ()), np.int64)
            for t in texts
        ]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        names, scores, known = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
        some = np.flatnonzero(lengths)
        if len(some) and self._model.labels:
            if new := list(islice(self._numbers, len(self._potentials), None)):
                self._potentials = np.concatenate([self._potentials, self._model.potentials(new)])
            lengths = lengths[some]
            found = self._model.marginals(self._potentials[np.concatenate(words)], lengths)
            starts = np.cumsum(lengths) - lengths
            mean = np.add.reduceat(found, starts) / lengths[:, None]
            names[some] = np.array(self._model.labels, object)[mean.argmax(axis=1)]
            scores[some] = np.clip(mean.max(axis=1), 0, 1)
            known[some] = np.clip(np.add.reduceat(found.max(axis=1), starts) / lengths, 0, 1)
        return names.tolist(), scores.tolist(), known.tolist()


def add_languages(docs: DataFrame, model: LanguageModel, column: str) -> DataFrame:
    """``docs`` with ``column``, a struct of ``lang_pred, score, known`` for every whole ``text``.

    ``score`` is the mean probability of ``lang_pred`` over the words, and ``known``
    that of each word's own likeliest language, high also for texts in several. A text that is
    NULL or has no letter, and every text if the model knows no language, is ``und``
    with ``score`` and ``known`` 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = _Labeller(shared.value).label
        for batch in batches:
            # What earlier work left unused in this Python worker counts against the executor.
            pa.default_memory_pool().release_unused()
            names, scores, known, waiting, chars = [], [], [], [], 0
            for row, text in enumerate(batch["text"], 1):
                waiting.append(text.as_py() or "")
                chars += len(waiting[-1])
                if chars >= _BATCH_CHARS or row == batch.num_rows:
                    found = label(waiting)
                    names += found[0]
                    scores += found[1]
                    known += found[2]
                    waiting, chars = [], 0
            found = pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(known, pa.float64())], ["lang_pred", "score", "known"]
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, column])

    found = T.StructType().add("lang_pred", "string").add("score", "double").add("known", "double")
    return docs.mapInArrow(predict, T.StructType([*docs.schema.fields, T.StructField(column, found)]))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, known`` of every whole text; see :func:`add_languages`."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return add_languages(texts, model, "found").select("doc_id", "found.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in three is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of table ``documents``, learned from the labels of those not held out."""
    docs = read_table(spark, root, "documents")
    found = identify(docs, fit_on(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
