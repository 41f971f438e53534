"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal: every feature has its own learning rate,
and features that do not earn their keep stay at exactly zero.  What is left is
a short list of hashes and weights that goes to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.sampling import sample_per_class
from shoplake.llm.words import mixed, utf8, word_hashes

TRAINING_DOCUMENTS_PER_CLASS = 4000
THRESHOLD = 0.7
_SPACES = bytes(32 if chr(i) in "!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~" else i for i in range(256))


def features(text: bytes) -> np.ndarray:
    """32-bit hashes of the distinct words, word pairs, and pairs with one word between them."""
    words = word_hashes(text.lower().translate(_SPACES).split())
    if not len(words):
        return np.empty(0, np.uint32)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    skipping = words[:-2] * np.uint64(5) + words[2:]
    return (mixed(np.concatenate([words, pairs, skipping])) >> np.uint64(32)).astype(np.uint32)


@dataclass
class ToxicityModel:
    """Hashes in ascending order with their weights, and the intercept."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def __post_init__(self):
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.hashes & 0xFFFF] = True

    def score(self, text: bytes) -> float:
        """The chance that a text is toxic; each feature counts once, however often it occurs."""
        found = features(text)
        found = np.unique(found[self.likely[found & 0xFFFF]])
        if len(found) and len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            total = self.weights[at[self.hashes[at] == found]].sum() + self.intercept
        else:
            total = self.intercept
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_ftrl(texts: list[bytes], labels: list[int], passes: int = 6, alpha: float = 2.0, beta: float = 1.0,
             l1: float = 3.0, l2: float = 0.0, seed: int = 0) -> ToxicityModel:
    """Fit by FTRL-proximal, one document at a time; features of a single document are left out."""
    found = [np.unique(features(text)) for text in texts]
    hashes, counts = np.unique(np.concatenate([*found, np.empty(0, np.uint32)]), return_counts=True)
    hashes = hashes[counts > 1]
    rows = []
    for row in found:
        at = np.minimum(np.searchsorted(hashes, row), max(len(hashes) - 1, 0))
        rows.append(at[hashes[at] == row] if len(hashes) else at[:0])
    z, n = np.zeros(len(hashes)), np.zeros(len(hashes))
    intercept, rate = 0.0, 1.0
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(rows)).tolist():
            at = rows[i]
            own_z, own_n = z[at], n[at]
            root = np.sqrt(own_n)
            w = np.where(np.abs(own_z) <= l1, 0, (np.sign(own_z) * l1 - own_z) / ((beta + root) / alpha + l2))
            error = 1 / (1 + np.exp(-np.clip(w.sum() + intercept, -30, 30))) - labels[i]
            z[at] = own_z + error - (np.sqrt(own_n + error * error) - root) / alpha * w
            n[at] = own_n + error * error
            rate += error * error
            intercept -= 0.1 * error / np.sqrt(rate)
    w = np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    return ToxicityModel(hashes[w != 0], w[w != 0], float(intercept))


def calibrated(model: ToxicityModel, texts: list[bytes], labels: list[int], shares: dict[int, float],
               folds: int = 4) -> ToxicityModel:
    """``model`` with weights scaled and the intercept set so that scores are right where ``shares`` of the classes were sampled.

    Scale and intercept are fitted (by Newton's method, after Platt) to
    scores of documents by models that have not seen them.
    """
    truth = np.array(labels)
    fold = np.random.default_rng(0).permutation(len(texts)) % folds
    scores = np.empty(len(texts))
    for own in range(folds):
        seen = np.flatnonzero(fold != own).tolist()
        part = fit_ftrl([texts[i] for i in seen], [labels[i] for i in seen])
        for i in np.flatnonzero(fold == own).tolist():
            scores[i] = part.score(texts[i])
    inputs = np.stack([np.log(scores / (1 - scores)), np.ones(len(texts))], axis=1)
    toxic = truth.sum()
    target = np.where(truth == 1, (toxic + 1) / (toxic + 2), 1 / (len(texts) - toxic + 2))
    stands_for = np.where(truth == 1, 1 / shares[1], 1 / shares[0])
    fit = np.array([1.0, np.log(shares[0] / shares[1])])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        slope = inputs.T @ (stands_for * (target - chance)) - 1e-3 * fit
        bend = (inputs * (stands_for * chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        fit += np.clip(np.linalg.solve(bend, slope), -1, 1)
    return ToxicityModel(model.hashes, model.weights * fit[0], float(model.intercept * fit[0] + fit[1]))


def fit_toxicity(documents: DataFrame, labels: DataFrame,
                 documents_per_class: int = TRAINING_DOCUMENTS_PER_CLASS) -> ToxicityModel:
    """Fit on about ``documents_per_class`` labelled documents of each class, which go to the driver.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0, 1 or null, which is ignored).  Scores are fitted to the shares
    of both classes among all labels, however thinly they were sampled.  With
    labels of one class only, all scores say that class; with none, 0.
    """
    sample, shares = sample_per_class(labels.where("toxic in (0, 1)"), "toxic", documents_per_class)
    # Of the sample's size, which is bounded above.
    rows = documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id")
    rows = rows.select("text", "toxic").orderBy(F.xxhash64("text"), "toxic").toArrow()
    texts, targets = utf8(rows["text"].combine_chunks()) if len(rows) else [], rows["toxic"].to_pylist()
    if len(set(targets)) < 2:
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), 30.0 if 1 in targets else -30.0)
    return calibrated(fit_ftrl(texts, targets), texts, targets, shares)


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score``, from 0 to 1, and ``predicted``, 1 from ``threshold`` on; empty texts too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text) for text in utf8(texts)], pa.float64())

    return documents.withColumn("score", score("text")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
