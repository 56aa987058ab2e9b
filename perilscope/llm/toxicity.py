"""Toxic spans and document scores by a linear-chain conditional random field.

A sentence is a chain of words with two states, toxic or not.  Every word has a weight for
the toxic state, and every pair of neighbouring states has one.  Forward-backward marginals
give the probability of each word to be toxic; together they make the document's score, and
they say which characters offend.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from perilscope.sources.inputs import read_input

WORD = re.compile(r"\w[\w'-]*")
SENTENCE = re.compile(r"[^.!?\n]+")
#: Toxic documents that the model learns from, at most; of harmless ones it takes up to three times as many.
SAMPLE = 1500
#: Words of a chain that it learns from, at most; longer sentences make several chains.
CHAIN = 200
#: Chains without a toxic word that it learns from, at most.
PLAIN_SENTENCES = 20_000

VERDICT = StructType([
    StructField("score", DoubleType()),
    StructField("spans", ArrayType(StructType([
        StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("probability", DoubleType()),
    ]))),
])


def marginals(emission: np.ndarray, steps: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state at each word, and the expected count of each state pair.

    ``emission`` holds a sentence a row, filled up to the longest; ``steps`` the weights of
    state pairs.  Forward and backward values are scaled to sum to one at each word.
    """
    rows, width = emission.shape
    word = np.exp(np.stack([np.zeros_like(emission), np.clip(emission, -30, 30)], axis=2))
    move = np.exp(steps)
    ahead, behind = np.empty((rows, width, 2)), np.full((rows, width, 2), 0.5)
    ahead[:, 0] = word[:, 0] * move[0]  # a sentence starts as if after a harmless word
    ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, width):
        ahead[:, t] = ahead[:, t - 1] @ move * word[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(width - 2, -1, -1):
        inside = lengths > t + 1
        value = (behind[inside, t + 1] * word[inside, t + 1]) @ move.T
        behind[inside, t] = value / value.sum(axis=1, keepdims=True)
    both = ahead * behind
    toxic = both[:, :, 1] / both.sum(axis=2)
    pairs = ahead[:, :-1, :, None] * move * (word * behind)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    inside = np.arange(1, width) < lengths[:, None]
    return toxic, (pairs * inside[:, :, None, None]).sum(axis=(0, 1))


@dataclass(frozen=True)
class ToxicSpans:
    """Word weights, weights of state pairs, and the score of a text without any weighted word."""

    words: dict[str, float]
    background: float
    steps: tuple[tuple[float, float], ...]
    floor: float

    def spans(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and probability of the words that are more likely toxic than not.

        A sentence without a weighted word has none, so it isn't looked at closer.
        """
        lower, found = text.lower(), []
        if self.words.keys().isdisjoint(WORD.findall(lower)):
            return found
        if len(lower) != len(text):  # a few letters change their length; offsets are those of the text
            lower = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
        for sentence in SENTENCE.finditer(lower):
            words = list(WORD.finditer(lower, *sentence.span()))
            weights = [self.words.get(w[0], 0.0) for w in words]
            if any(weights):
                chain = np.array([weights]) + self.background
                toxic, _ = marginals(chain, np.array(self.steps), np.array([len(words)]))
                found += [(w.start(), w.end(), float(p)) for w, p in zip(words, toxic[0]) if p >= 0.5]
        return found

    def score(self, spans: list[tuple[int, int, float]]) -> float:
        """Probability that some word offends, no less than the floor."""
        return float(1 - (1 - self.floor) * np.prod([1 - p for _, _, p in spans]))


def toxic_words(documents: list[tuple[str, int]], chance: float = 0.01) -> set[str]:
    """Words tied to toxic documents; these label the tokens.

    A word counts if chance alone would hardly put so many of its documents among the toxic
    ones: the bound on that, taken over all words together, is ``chance``.  Copies and near
    copies of one toxic document would tie all its words, so a word must pass again with only
    those documents that hold it where neither neighbour has stood beside it before.
    """
    counts, sizes = (Counter(), Counter()), Counter(label for _, label in documents)
    for text, label in documents:
        counts[label].update(set(WORD.findall(text.lower())))
    share = sizes[1] / max(1, len(documents))
    limit = math.log(max(1, len(counts[1])) / chance)
    found = _tied(*counts, share, limit)
    anew, before, after = (Counter(), Counter()), set(), set()
    for text, label in documents:
        words = ["", *WORD.findall(text.lower()), ""]
        places = [place for place in zip(words, words[1:], words[2:]) if place[1] in found]
        anew[label].update({w for a, w, b in places if (a, w) not in before and (w, b) not in after})
        before.update((a, w) for a, w, _ in places)
        after.update((w, b) for _, w, b in places)
    return _tied(*anew, share, limit)


def _tied(harmless: Counter, toxic: Counter, share: float, limit: float) -> set[str]:
    """Words of which far more than ``share`` are toxic; ``limit`` is how surprising that must be."""
    found = set()
    for word, n in toxic.items():
        every = n + harmless[word]
        part = n / every
        if part > max(share, 0.8):
            surprise = n * math.log(part / share)
            if part < 1:
                surprise += (every - n) * math.log((1 - part) / (1 - share))
            if surprise > limit:
                found.add(word)
    return found


def fit(documents: list[tuple[str, int]], toxic_share: float, passes: int = 60) -> ToxicSpans:
    """Learns the field from texts and their labels (1 is toxic).

    ``toxic_share`` is the share of toxic documents where the sample comes from.
    """
    lexicon = toxic_words(documents)
    marked, plain = [], []
    for text, _ in documents:
        for sentence in SENTENCE.findall(text.lower()):
            words = WORD.findall(sentence)
            for k in range(0, len(words), CHAIN):
                chain = words[k : k + CHAIN]
                (plain if lexicon.isdisjoint(chain) else marked).append(chain)
    sentences = sorted(marked + plain[:: max(1, len(plain) // PLAIN_SENTENCES)], key=len)
    seen = Counter(w for words in sentences for w in words)
    ids = {w: i + 1 for i, w in enumerate(w for w, n in seen.items() if n >= 4)}
    groups = []
    for k in range(0, len(sentences), 1000):
        part = sentences[k : k + 1000]
        lengths = np.array(list(map(len, part)))
        at = np.zeros((len(part), lengths.max()), np.int64)
        labels = np.zeros(at.shape)
        for row, words in enumerate(part):
            at[row, : len(words)] = [ids.get(w, 0) for w in words]
            labels[row, : len(words)] = [w in lexicon for w in words]
        states = labels.astype(int)
        inside = np.arange(at.shape[1]) < lengths[:, None]
        pairs = np.zeros((2, 2))
        np.add.at(pairs, (states[:, :-1][inside[:, 1:]], states[:, 1:][inside[:, 1:]]), 1)
        groups.append((at, labels, lengths, inside, pairs))
    # Ascent on the likelihood with a step size of its own for each weight; the first is the background.
    weights, steps = np.zeros(len(ids) + 1), np.zeros((2, 2))
    speed, step_speed = np.full(weights.shape, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(passes if lexicon else 0):
        slope, step_slope = -0.01 * weights, -0.01 * steps
        for at, labels, lengths, inside, pairs in groups:
            toxic, expected = marginals(np.where(at > 0, weights[at], 0.0) + weights[0], steps, lengths)
            missed = np.where(inside, labels - toxic, 0.0)
            slope += np.bincount(at.ravel(), missed.ravel(), len(weights))
            slope[0] += missed.sum() - missed[at == 0].sum()
            step_slope += pairs - expected
        speed, step_speed = speed + slope**2, step_speed + step_slope**2
        weights, steps = weights + slope / np.sqrt(speed), steps + step_slope / np.sqrt(step_speed)
    kept = {w: float(weights[i]) for w, i in ids.items() if weights[i] > 1.0}
    model = ToxicSpans(kept, float(weights[0]), tuple(map(tuple, steps.tolist())), 0.0)
    quiet = Counter(label for text, label in documents if not model.spans(text))
    sizes = Counter(label for _, label in documents)
    missed = toxic_share * (quiet[1] + 0.5) / (sizes[1] + 1)
    harmless = (1 - toxic_share) * (quiet[0] + 0.5) / (sizes[0] + 1)
    return ToxicSpans(kept, model.background, model.steps, min(0.45, missed / max(missed + harmless, 1e-9)))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicSpans:
    """Fits the field on up to ``sample`` toxic documents and three times as many others, spread by a hash of the id."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").selectExpr("doc_id", "cast(toxic as int) toxic")
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = known.where("toxic = 1").orderBy(*order).limit(sample).unionAll(
        known.where("toxic = 0").orderBy(*order).limit(3 * sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    rows = sorted((r["doc_id"], r["text"], r["toxic"]) for r in texts.collect())
    return fit([(text, label) for _, text, label in rows], totals.get(1, 0) / max(1, sum(totals.values())))


def toxicity(model: ToxicSpans):
    """Column function: ``score`` of a text and its offending ``spans`` (character offsets).

    A null or empty text has the score of a text without any toxic word.
    """

    @F.pandas_udf(VERDICT)
    def judge(text: pd.Series) -> pd.DataFrame:
        spans = [model.spans(t or "") for t in text]
        return pd.DataFrame({
            "score": [model.score(s) for s in spans],
            "spans": [[{"start": a, "end": b, "probability": p} for a, b, p in s] for s in spans],
        })

    return judge


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.  A fifth of them, by checksum of the id, is never learned from."""
    docs, labels = (read_input(spark, folder, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    judge = toxicity(learn(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), judge("text")["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
