"""Toxic passages as maximum-scoring segments of word log-odds.

Word stems get the log-odds of standing in toxic rather than clean text, with
each stem's Dirichlet prior taken from the next shorter stem. A linear scan
finds every segment of a text that no longer or shorter one beats. Segment
scores are measured against the best score that clean text of the same length
reaches by chance, which follows an extreme-value law, and their excess gives
the probability of a toxic text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderyard.llm.storage import stored
from orderyard.sources.inputs import read_table

#: Labelled documents of each class that the model is fitted on, at most; half give the odds, half the calibration.
SAMPLE_PER_CLASS = 6_000
STEM_LENGTHS = range(3, 13)
#: Documents that a shorter stem's odds count for.
PRIOR_WEIGHT = 1.0
#: Log-odds nearer to zero count as none.
MIN_ODDS = 1.0
#: Stems in fewer documents are left out; they can't lean clearly to either class.
MIN_DOCS = 4
#: What a word without signal takes off a segment.
WORD_COST = 0.05
THRESHOLD = 0.7
KEPT_WORDS = 500_000
_WORD = re.compile(r"[^\W\d_]+")


def maximal_segments(positions: list[int], scores: list[float], cost: float = WORD_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score), in linear time.

    positions and scores name the words that carry signal; every word takes off
    the cost. A segment is maximal if no part and no extension of it scores more.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before it, sum at its end
    carried = 0.0
    for position, score in zip(positions, scores):
        before = carried - cost * position
        carried += score
        after = carried - cost * (position + 1)
        if after <= before:
            continue
        first, low = position, before
        # Join with earlier segments while the one that starts lower also ends lower.
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= after:
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
        found.append((first, position, low, after))
    return [(a, b, after - low) for a, b, low, after in found]


@dataclass
class ToxicityModel:
    stems: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0
    words: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": {}}

    def word_score(self, word: str) -> float:
        """The log-odds of the word's longest known stem, else 0."""
        for n in range(min(len(word), STEM_LENGTHS[-1]), STEM_LENGTHS[0] - 1, -1):
            if (score := self.stems.get(word[:n])) is not None:
                return score
        return 0.0

    def signals(self, text: str) -> tuple[int, list[int], list[float]]:
        """The number of words, and the places and log-odds of those that carry signal."""
        words, known = _WORD.findall(text.lower()), self.words
        if len(known) > KEPT_WORDS:
            known.clear()
        for word in [w for w in words if w not in known]:
            known[word] = self.word_score(word)
        places = [i for i, w in enumerate(words) if known[w]]
        return len(words), places, [known[words[i]] for i in places]

    def excess(self, words: int, segments: list[float]) -> float:
        """How far segment scores exceed, together, the best score expected of clean text with so many words."""
        expected = np.log(max(self.scale * words, 1.0))
        return float(sum(max(0.0, self.decay * score - expected) for score in segments))

    def passages(self, text: str) -> list[tuple[int, int, float]]:
        """Significant toxic passages: first word, last word, score."""
        words, places, scores = self.signals(text)
        return [x for x in maximal_segments(places, scores) if self.excess(words, [x[2]]) > 0]

    def probability(self, text: str) -> float:
        words, places, scores = self.signals(text)
        excess = self.excess(words, [score for _, _, score in maximal_segments(places, scores)])
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.slope * excess, -30, 30))))


def stem_odds(counts: pd.DataFrame, toxic_words: int, clean_words: int) -> dict[str, float]:
    """Log-odds of the stems that clearly lean to one class. counts: stem, toxic, clean (documents)."""
    least = min(toxic_words, clean_words)
    toxic = dict(zip(counts["stem"], counts["toxic"] * (least / max(toxic_words, 1))))
    clean = dict(zip(counts["stem"], counts["clean"] * (least / max(clean_words, 1))))
    odds, kept = {"": 0.0}, {}
    chance = 2 * np.log(len(toxic) + 1)  # the highest deviance among so many stems without any leaning
    for stem in sorted(toxic, key=len):
        prior = np.clip(1 / (1 + np.exp(-odds.get(stem[:-1], 0.0))), 0.05, 0.95)
        a, b = toxic[stem] + PRIOR_WEIGHT * prior, clean[stem] + PRIOR_WEIGHT * (1 - prior)
        odds[stem] = float(np.log(a / b))
        seen = np.array([toxic[stem], clean[stem]])
        deviance = 2 * np.sum(seen * np.log(np.maximum(seen, 1e-9) * 2 / seen.sum()))
        if abs(odds[stem]) > MIN_ODDS and deviance > chance:
            kept[stem] = odds[stem]
    return kept


def _decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of mean(exp(decay * score)) = 1, which rules how fast high segment scores get rare."""
    low, high = 1e-3, 1.0  # log-odds that fit have 1
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if np.sum(shares * np.exp(np.clip(middle * scores, -50, 50))) < 1 else (low, middle)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton steps with a little shrinkage."""
    design, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        beta += np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * beta)
    return float(beta[0]), float(max(beta[1], 0.0))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on rows (text, toxic, half): half 0 gives the stems' odds, half 1 the calibration.

    Without rows of both classes the model has no stems and gives every text one low probability.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(_WORD.findall((text or "").lower()))
                counts["", toxic] += len(words)
                counts.update((stem, toxic) for stem in {w[:k] for w in words for k in STEM_LENGTHS if k <= len(w)})
            yield pd.DataFrame([(s, t, n) for (s, t), n in counts.items()], columns=["stem", "toxic", "n"])

    sums = labelled.where("half = 0").select("text", "toxic").mapInPandas(count, "stem string, toxic int, n long").groupBy("stem").agg(
        F.coalesce(F.sum(F.when(F.col("toxic") == 1, F.col("n"))), F.lit(0)).alias("toxic"),
        F.coalesce(F.sum(F.when(F.col("toxic") == 0, F.col("n"))), F.lit(0)).alias("clean"))
    counts = sums.where(f"toxic + clean >= {MIN_DOCS}").toPandas()
    total = counts[counts["stem"] == ""]
    if total.empty or not total["toxic"].iloc[0] or not total["clean"].iloc[0]:
        return ToxicityModel({}, intercept=-3.0)
    model = ToxicityModel(stem_odds(counts[counts["stem"] != ""], int(total["toxic"].iloc[0]), int(total["clean"].iloc[0])))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words, places, scores = model.signals(text or "")
                rows.append((toxic, words, scores, [s for _, _, s in maximal_segments(places, scores)]))
            yield pd.DataFrame(rows, columns=["toxic", "words", "scores", "segments"])

    seen = labelled.where("half = 1").select("text", "toxic").mapInPandas(
        measure, "toxic int, words long, scores array<double>, segments array<double>").toPandas()
    clean = seen[(seen["toxic"] == 0) & (seen["words"] > 0)]
    if clean.empty or not (seen["toxic"] == 1).any():
        return model
    signals = np.concatenate([np.asarray(x, float) for x in clean["scores"]])
    words = float(clean["words"].sum())
    model.decay = _decay(np.append(signals, 0.0) - WORD_COST,
                         np.append(np.full(len(signals), 1 / words), 1 - len(signals) / words))
    # The mean of a standard extreme-value variable is Euler's constant.
    best = np.array([max(x, default=0.0) for x in clean["segments"]])
    model.scale = float(np.exp(np.mean(model.decay * best - np.log(clean["words"])) - np.euler_gamma))
    excess = np.array([model.excess(n, x) for n, x in zip(seen["words"], seen["segments"])])
    model.intercept, model.slope = _logistic(excess, seen["toxic"].to_numpy(float))
    return model


def held_out(key: Column) -> Column:
    """Documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Texts with labels, up to per_class of each class, drawn by a hash of the document's id."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id").alias("draw")
    classes = [usable.where(F.col("toxic") == c).select("doc_id", "toxic", order).orderBy("draw", "doc_id").limit(per_class)
               for c in (0, 1)]
    drawn = classes[0].unionByName(classes[1])
    # 2 * per_class rows at most; of equal texts one is enough, and the least draw decides its half in every run.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy("text", "toxic").agg(
        F.min("draw").alias("draw"))
    return stored(sample.select("text", F.col("toxic").cast("int").alias("toxic"),
                                (F.col("draw") % 2 != 0).cast("int").alias("half")), "labelled-sample")


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: model.probability(x or "")).astype("float64")

    return score(F.coalesce(text, F.lit("")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a model fitted on labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(labelled_sample(docs, read_table(spark, folder, "labels")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score")
                       ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
