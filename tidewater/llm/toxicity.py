"""Toxicity scores from weak supervision.

Many weak voters look at a text: words of a lexicon, word beginnings that the
labelled rows tie to toxicity, and patterns.  A generative label model
estimates how accurate each voter is and which voters repeat each other, and
turns votes into posterior labels.  A linear classifier learns those labels
and scores every text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import begin, land

# Labelled rows that voters and classifier are fitted on, at most.
SAMPLE = 12_000
# Features that become voters, and that the classifier weighs, at most.
VOTERS = 200
VOCABULARY = 2_000
# Evidence (in nats) that a feature goes with toxicity more than by chance.
EVIDENCE = 12.0
# Common English insults.
LEXICON = ("idiot moron stupid dumb loser pathetic worthless disgusting scum trash garbage clown fool imbecile "
           "retard ugly hate bastard bitch asshole fuck fucking shit slut whore vermin filth jerk creep coward").split()
PATTERNS = {
    "<threat>": re.compile(r"\b(?:kill|hurt|beat|hunt) (?:you|them|him|her)\b"),
    "<dismissal>": re.compile(r"\b(?:shut up|go to hell|drop dead|nobody likes you)\b"),
}
_WORD = re.compile(r"[^\W\d_]+")
# Lengths of the word beginnings that count as features.
STEMS = (4, 5, 6)


def features(text: str | None) -> set[str]:
    """Words, word beginnings (with a closing ``*``) and patterns of a text."""
    text = (text or "").lower()
    words = set(_WORD.findall(text))
    found = set(words)
    for size in STEMS:
        found.update([w[:size] + "*" for w in words if len(w) > size])
    found.update(name for name, pattern in PATTERNS.items() if pattern.search(text))
    return found


def label_model(votes: np.ndarray, prior: float, known: np.ndarray | None = None, rounds: int = 25) -> np.ndarray:
    """Posterior probability of toxicity from a 0/1 matrix of votes.

    Expectation-maximisation over how often each voter speaks up in toxic and
    in clean texts.  Voters that agree beyond what the class explains share
    one vote where they speak up together.  ``known`` labels (0 or 1) anchor
    the accuracies, which votes alone leave open when few voters overlap.
    """
    posterior = np.where(votes.any(axis=1), 0.9, prior / 4)
    for _ in range(rounds):
        belief = posterior if known is None else (posterior + known) / 2
        hit = (belief @ votes + 0.1) / (belief.sum() + 1)
        slip = np.minimum(((1 - belief) @ votes + 0.01) / ((1 - belief).sum() + 1), hit / 2)
        rest = votes - np.outer(belief, hit) - np.outer(1 - belief, slip)
        spread = np.sqrt((rest * rest).mean(axis=0)) + 1e-9
        together = np.maximum(rest.T @ rest / len(votes) / np.outer(spread, spread), 0)
        np.fill_diagonal(together, 1)
        echoes = np.maximum(votes @ together, 1)
        # A silent voter abstains: most of them know only some kinds of toxicity.
        odds = np.log(prior / (1 - prior)) + (votes / echoes) @ np.log(hit / slip)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def linear_classifier(present: np.ndarray, labels: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression with a small penalty, for 0/1 features and soft labels."""
    weights, bias = np.zeros(present.shape[1]), -1.0
    speed = np.zeros(len(weights) + 1)
    # Rare features take longer steps.
    step = 1 / np.sqrt(present.mean(axis=0) + 1e-3)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(present @ weights + bias, -30, 30))) - labels
        slope = np.append((error @ present / len(labels) + 1e-5 * weights) * step, error.mean())
        speed = 0.9 * speed - 0.5 * slope
        weights, bias = weights + speed[:-1], bias + speed[-1]
    return weights, float(bias)


def fit(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Feature weights and bias from ``labels`` (``id, toxic``) and the texts of
    ``docs`` (``id, text``).  Without usable labels the lexicon alone decides."""
    chosen = labels.where("toxic IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(SAMPLE)

    def found(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array([sorted(features(t)) for t in batch[2].to_pylist()], pa.list_(pa.string()))],
                ["id", "toxic", "features"])

    rows = land(docs.join(F.broadcast(chosen), "id").dropDuplicates(["text"]).select("id", F.col("toxic").cast("int"), "text")
                .mapInArrow(found, "id long, toxic int, features array<string>"), "toxicity")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return dict.fromkeys([*LEXICON, *PATTERNS], 6.0), -3.0
    share = (F.col("toxic") + toxic / total) / (F.col("n") + 1)
    tied = (rows.select("toxic", F.explode("features").alias("feature"))
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
            .select("feature", share.alias("share"), (F.col("toxic") * F.log(share * total / toxic)).alias("gain"))
            .where((F.col("gain") >= EVIDENCE) & (F.col("share") >= 0.5))
            .orderBy(F.desc("gain"), "feature").limit(VOCABULARY).collect())
    # A word beginning that owes its evidence to one word says less than the word.
    best: dict[str, float] = {}
    for r in tied:
        for size in STEMS if not r.feature.endswith("*") else ():
            best[r.feature[:size] + "*"] = max(best.get(r.feature[:size] + "*", 0.0), r.gain)
    tied = [r for r in tied if best.get(r.feature, 0.0) < 0.8 * r.gain]
    names = [r.feature for r in tied]
    names += [w for w in [*LEXICON, *PATTERNS] if w not in set(names)]
    place = {name: i for i, name in enumerate(names)}

    def places(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [[place[f] for f in own if f in place] for own in batch[0].to_pylist()], pa.list_(pa.int32())),
                batch[1]], ["at", "toxic"])

    present, known = np.zeros((total, len(names))), np.zeros(total)
    for row, own in enumerate(rows.select("features", "toxic").mapInArrow(places, "at array<int>, toxic int").toLocalIterator()):
        present[row, own.at], known[row] = 1, own.toxic
    sure = [i for i, r in enumerate(tied) if r.share >= 0.8][:VOTERS] + list(range(len(tied), len(names)))
    posterior = label_model(present[:, sure], toxic / total, known)
    weights, bias = linear_classifier(present, posterior)
    return {n: w for n, w in zip(names, weights.tolist()) if w}, bias


def score(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Score every text of ``docs``: ``doc_id, score`` from 0 to 1.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1); rows with other values are
    left out, and ``learn_from`` restricts it further.  Null and empty texts
    score like a text without any sign of toxicity.  Empty tables give an
    empty result; other columns are ignored.
    """
    begin(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    if learn_from is not None:
        labels = labels.where(learn_from)
    weights, bias = fit(docs, labels.select(F.col(id_col).cast("long").alias("id"), "toxic"))

    def run(batches):
        for batch in batches:
            odds = np.array([sum(weights[f] for f in features(t) & weights.keys()) for t in batch[1].to_pylist()]) + bias
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))],
                                             ["doc_id", "score"])

    return docs.mapInArrow(run, "doc_id long, score double")
