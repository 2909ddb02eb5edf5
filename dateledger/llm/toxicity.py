"""Toxicity scores from a support vector machine on a subsequence string kernel.

The kernel compares words by their character subsequences of length three,
gaps allowed and discounted, so an insult with characters put between its
letters stays close to the plain one.  Signs inside a word are left out before.
A word joined from others by signs, or longer than ``LETTERS``, is also read in
parts, and its worst part counts for it.  Nyström landmarks, words that mark
labelled toxic texts and some ordinary ones, turn the kernel into a short
vector.  The vector of a sentence is the sum over its words.  A linear support
vector machine is trained on labelled sentences: of a toxic text the sentence
that looks worst counts as toxic, and it is chosen anew after each round.  The
worst sentences of a text give its score.

Because the machine is linear, every word has a fixed share in the result, which
each worker computes once and keeps in a bounded cache.

Training reads a bounded sample in one task, so the driver only gets the model.

Defined results: null and empty texts get the score of a text without any
suspicious sentence.  If the labels hold one class only, or no labelled text has a
word, the share of toxic ones is the score.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Training stops at this many labelled texts, and at this many characters.
TRAINING_ROWS = 3_000
TRAINING_CHARS = 20_000_000
LANDMARKS = 224
FEATURES = 1 << 12
LETTERS = 12
CACHED_WORDS = 1_000_000

#: Offsets of the second and third character of a subsequence; the discount is per skipped character.
GAPS = [(1, 2), (1, 3), (2, 3), (2, 4)]
DISCOUNT = 0.6
SHARPNESS = 4

#: Length and step of the overlapping parts of a long word; short ones show short insults undiluted.
PARTS = [(LETTERS, 4), (6, 2)]

SENTENCE = re.compile(r"[.!?]+[\"'”’»)\]]*(?=\s|$)|\n+")
WORD = re.compile(r"[^\W_]+(?:(?:[^\w\s]|_)+[^\W_]+)*")
LETTER_RUN = re.compile(r"[^\W_]+")
SPACED = re.compile(r"\b\w(?: \w\b){2,}")


def sentences(text: str | None) -> list[list[str]]:
    """The words of each sentence, in lower case; letters spelled out one by one make one word."""
    text = (text or "").lower()
    text = SPACED.sub(lambda m: m[0].replace(" ", ""), text)
    return [w for s in SENTENCE.split(text) if (w := WORD.findall(s))]


def parts(word: str) -> list[str]:
    """What the kernel reads of a word: its letters, those of each word joined in it, long ones in pieces."""
    if len(word) <= LETTERS and word.isalnum():
        return [word]
    runs = LETTER_RUN.findall(word)
    out = []
    for w in ["".join(runs), *(r for r in runs if 2 < len(r) and len(runs) > 1)]:
        if len(w) <= LETTERS:
            out.append(w)
        else:
            out += [w[min(at, len(w) - n):][:n] for n, step in PARTS for at in range(0, len(w) - n + step, step)]
    return list(dict.fromkeys(out))


class Parts:
    """The parts of many words, each distinct one once."""

    def __init__(self, words: list[str]):
        each = [parts(w) for w in words]
        self.row: dict[str, int] = {}
        self.flat = np.array([self.row.setdefault(p, len(self.row)) for ps in each for p in ps], int)
        lengths = np.array([len(ps) for ps in each], int)
        self.owner = np.repeat(np.arange(len(each)), lengths)
        self.starts = np.cumsum(lengths) - lengths

    def worst(self, value: np.ndarray) -> np.ndarray:
        """For each word the row of its part with the highest value."""
        return self.flat[np.lexsort((-value[self.flat], self.owner))[self.starts]]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed gapped subsequences of each word of up to ``LETTERS`` letters, and their weights, scaled to length one."""
    chars = np.zeros((len(words), LETTERS + 4), np.int64)
    for i, w in enumerate(words):
        codes = [ord(c) for c in w]
        chars[i, :len(codes)] = codes
    ids, weights = [], []
    for second, third in GAPS:
        a, b, c = (chars[:, o:LETTERS + o] for o in (0, second, third))
        ids.append((a * 1_000_003 + b * 8_191 + c * 131) % FEATURES)
        weights.append((c > 0) * DISCOUNT ** (third - 2))
    ids, weights = np.hstack(ids), np.hstack(weights).astype(np.float32)
    norm = np.sqrt((weights ** 2).sum(axis=1, keepdims=True))
    return ids, weights / np.maximum(norm, 1e-9)


@dataclass
class Model:
    """Landmark features, the linear machine in kernel space, and the final scale."""

    table: np.ndarray
    share: np.ndarray
    bias: float = 0.0
    scale: np.ndarray = field(default_factory=lambda: np.zeros(3))
    seen: dict[str, float] = field(default_factory=dict)

    def kernel(self, words: list[str]) -> np.ndarray:
        """Kernel values of words (rows) and landmarks."""
        out = []
        for at in range(0, len(words), 4096):
            ids, weights = subsequences(words[at:at + 4096])
            sums = np.zeros((len(ids), self.table.shape[1]), np.float32)
            for i, w in zip(ids.T, weights.T):
                if (used := np.flatnonzero(w)).size:
                    sums[used] += self.table[i[used]] * w[used, None]
            out.append(np.minimum(sums, 1) ** SHARPNESS)
        return np.concatenate(out) if out else np.zeros((0, self.table.shape[1]), np.float32)

    def learn_words(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.seen]
        if len(self.seen) + len(new) > CACHED_WORDS:
            self.seen.clear()
            new = list(words)
        read = Parts(new)
        value = self.kernel(list(read.row)) @ self.share
        self.seen.update(zip(new, value[read.worst(value)].tolist()))

    def worst(self, texts: list[list[list[str]]]) -> np.ndarray:
        """The two highest sentence values of each text."""
        self.learn_words({w for t in texts for s in t for w in s})
        value = self.seen.__getitem__
        out = np.full((len(texts), 2), self.bias)
        for i, t in enumerate(texts):
            top = sorted((sum(map(value, s)) + self.bias for s in t), reverse=True)[:2]
            out[i, :len(top)] = top
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        top = np.clip(self.worst([sentences(t) for t in texts]), -5, 5)
        return 1 / (1 + np.exp(-(top @ self.scale[:2] + self.scale[2])))


def _fit_linear(x: np.ndarray, y: np.ndarray, hinge: bool, ridge: float, rounds: int = 400) -> np.ndarray:
    """Weights (last: bias) of a squared-hinge or logistic model, classes balanced, by accelerated descent."""
    x = np.hstack([x, np.ones((len(x), 1))])
    cost = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    step = 1 / (2 * np.linalg.norm(x * np.sqrt(cost)[:, None], 2) ** 2 + ridge)
    w = last = np.zeros(x.shape[1])
    for t in range(rounds):
        ahead = w + t / (t + 3) * (w - last)
        margin = y * (x @ ahead)
        slope = -2 * np.maximum(0, 1 - margin) if hinge else -1 / (1 + np.exp(np.clip(margin, -30, 30)))
        last, w = w, ahead - step * (x.T @ (cost * y * slope) + ridge * ahead)
    return w


def fit(texts: list[str | None], toxic: list[int]) -> Model:
    """Train on labelled texts held in memory."""
    y = np.where(np.array(toxic) == 1, 1.0, -1.0)
    split = [sentences(t) for t in texts]
    if len(set(y)) < 2 or not any(split):
        share = float((y > 0).mean()) if len(y) else 0.5
        odds = np.log((share + 1e-3) / (1 - share + 1e-3))
        return Model(np.zeros((FEATURES, 1), np.float32), np.zeros(1), scale=np.array([0, 0, odds]))
    held: dict[str, list[int]] = {}
    for t, label in zip(split, y):
        for w in {parts(w)[0] for s in t for w in s}:
            held.setdefault(w, [0, 0])[int(label > 0)] += 1
    n_bad, n_good = (y > 0).sum(), (y < 0).sum()
    odds = {w: np.log((b + 0.1) / (n_bad + 1)) - np.log((g + 0.5) / (n_good + 1)) for w, (g, b) in held.items()}
    marked = sorted((w for w in held if held[w][1] > 2), key=lambda w: (-odds[w] * held[w][1], w))[:LANDMARKS * 4 // 5]
    common = sorted((w for w in held if odds[w] < 1 and len(w) > 3), key=lambda w: (-held[w][0], w))
    words = list(dict.fromkeys(marked + common[:LANDMARKS - len(marked)]))

    ids, weights = subsequences(words)
    table = np.zeros((FEATURES, len(words)), np.float32)
    for i in range(len(words)):
        np.add.at(table[:, i], ids[i], weights[i])
    model = Model(table, np.zeros(len(words)))
    values, vectors = np.linalg.eigh(model.kernel(words).astype(np.float64))
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-2))) @ vectors.T

    every_word = list(dict.fromkeys(w for t in split for s in t for w in s))
    number, read, strong = {w: i for i, w in enumerate(every_word)}, Parts(every_word), set(marked)
    every, narrow = list(read.row), root.astype(np.float32)
    vectors = np.empty((len(every), len(words)), np.float32)
    for i in range(0, len(every), 4096):
        vectors[i:i + 4096] = model.kernel(every[i:i + 4096]) @ narrow
    value = np.array([max(odds[w], 0) if w in strong else 0.0 for w in every])
    split_rows = [[np.array([number[w] for w in s]) for s in t] or [np.array([], int)] for t in split]
    for _ in range(3):
        worst = read.worst(value)
        of_word = value[worst]
        x = np.array([vectors[worst[max(t, key=lambda s: of_word[s].sum())]].sum(axis=0) for t in split_rows])
        w = _fit_linear(x, y, hinge=True, ridge=1e-3)
        value = vectors @ w[:-1]
    model.share, model.bias, model.seen = root @ w[:-1], w[-1], dict(zip(every_word, value[read.worst(value)].tolist()))
    model.scale = _fit_linear(np.clip(model.worst(split), -5, 5), y, hinge=False, ridge=1e-4, rounds=2000)
    model.seen = {}
    return model


def train(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS,
          max_chars: int = TRAINING_CHARS) -> Model:
    """Fit a model on labelled documents in the order of a hash of their ids, up to the given bounds."""
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    some = labels.select("doc_id", "toxic").filter("toxic is not null").orderBy(*by_hash).limit(max_rows)
    rows = (documents.select("doc_id", "text").join(F.broadcast(some), "doc_id")
            .repartition(1).sortWithinPartitions(*by_hash).select("text", "toxic"))

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic, chars = [], [], 0
        for b in batches:
            for text, label in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                chars += len(text or "")
                if chars <= max_chars:
                    texts.append(text)
                    toxic.append(label)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(texts, toxic))])], ["model"])

    fitted = rows.mapInArrow(fit_all, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit([], [])


def toxicity(text: Column, model: Model, df: DataFrame) -> Column:
    """Score from 0 to 1 of each text."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        parts = [shared.value.score(rows[i:i + 500]) for i in range(0, len(rows), 500)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return score(text)


def toxicity_report(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """``doc_id, held_out, score, predicted``; labels of held-out documents are not used."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    model = train(documents, labels.filter(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             toxicity(F.col("text"), model, documents).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
