"""Toxic documents by weak supervision.

Many simple voters look for words or word beginnings that labelled toxic
documents use far more often than others. A generative model learns from how the
voters fire how reliable each is and which of them repeat each other, and gives
every sample document a probability of being toxic. A linear classifier learns
these probabilities and scores all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.decontaminate import words_of
from fleetlens.llm.frames import map_arrow, materialize, pick, text_bytes, typed
from fleetlens.llm.labels import labelled_sample

#: Labelled documents to learn from, at most.
SAMPLE = 20_000
#: Words and word beginnings the classifier knows, at most.
TERMS = 1024
VOTERS = 48
#: Lengths in bytes.
_BEGINNINGS = (4, 5, 6, 7)


def terms(text: bytes) -> set[bytes]:
    """The distinct words of a text and the beginnings of its longer words, marked
    apart where two or more different words share them."""
    words = set(words_of(text))
    out = set(words)
    for n in _BEGINNINGS:
        starts = [w[:n] for w in words if len(w) > n]
        once = set(starts)
        out.update(s + b"*" for s in once)
        if len(once) < len(starts):
            starts.sort()
            out.update(a + b"**" for a, b in zip(starts, starts[1:]) if a == b)
    return out


def telling_terms(sample: DataFrame, most: int = TERMS) -> list[tuple[bytes, float]]:
    """Terms that tell toxic from other documents, strongest first, with the
    logarithm of how much more often toxic documents use them."""
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return []
    listed = map_arrow(sample, _list_terms, "label int, term binary")
    counts = listed.groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    odds = F.log(((F.col("toxic") + 0.5) / (sizes[1] + 1))
                 / ((F.col("n") - F.col("toxic") + 0.5) / (sizes[0] + 1)))
    strength = F.abs("odds") * F.sqrt("n")
    rows = (counts.filter("n >= 4").withColumn("odds", odds)
            .orderBy(strength.desc(), "term").limit(most).collect())
    return [(bytes(r.term), r.odds) for r in rows]


def _list_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [sorted(terms(t)) for t in text_bytes(batch["text"])]
    labels = np.repeat(batch["label"].to_numpy(), [len(f) for f in found])
    return pa.record_batch([pa.array(labels, pa.int32()),
                            pa.array([t for f in found for t in f], pa.binary())],
                           names=["label", "term"])


def label_model(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Probability of the positive class for every row of ``votes`` (does each
    voter fire?), from the votes alone and the share of positive rows.

    The voters' firing rates in both classes and the rows' classes are estimated
    in turns. Voters that fire together more than the classes explain share
    their weight.
    """
    votes = votes.astype(float)
    fired = votes.sum(axis=1)
    chance = np.where(fired > 0, 0.9, prior / 10)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        yes = (chance @ votes + 1e-2) / (chance.sum() + 2e-2)
        no = ((1 - chance) @ votes + 1e-2) / ((1 - chance).sum() + 2e-2)
        rest = votes - np.outer(chance, yes) - np.outer(1 - chance, no)
        spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        together = np.abs(rest.T @ rest / np.outer(spread, spread))
        weight = 1 / np.where(together > 0.2, together, 0).sum(axis=0).clip(1)
        on, off = np.log(yes / no) * weight, np.log((1 - yes) / (1 - no)) * weight
        logit = np.log(prior / (1 - prior)) + votes @ (on - off) + off.sum()
        chance = 1 / (1 + np.exp(-logit.clip(-30, 30)))
    return chance


def fit_linear(features: np.ndarray, target: np.ndarray, shared: np.ndarray,
               rounds: int = 300) -> np.ndarray:
    """Logistic regression on probabilities; the last weight is the constant.

    Features marked in ``shared`` also have one weight in common, so that rare
    ones lean on the others. Features are scaled by how often they occur.
    """
    x = np.hstack([features, features[:, shared].sum(axis=1, keepdims=True),
                   np.ones((len(features), 1), np.float32)]).astype(np.float32)
    scale = np.sqrt((x ** 2).mean(axis=0) + 1e-3)
    x /= scale
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    guess = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the steepest curvature bounds the step
        guess = x.T @ (x @ guess) / len(x)
        curvature = float(np.linalg.norm(guess))
        guess /= max(curvature, 1e-9)
    for i in range(rounds):  # accelerated gradient steps
        ahead = weights + i / (i + 3) * speed
        error = 1 / (1 + np.exp(-(x @ ahead).clip(-30, 30))) - target
        new = ahead - 3 / max(curvature, 1e-9) * (x.T @ error.astype(np.float32) / len(x) + 1e-4 * ahead)
        weights, speed = new, new - weights
    weights /= scale
    weights[:-2][shared] += weights[-2]
    return np.delete(weights, -2)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "toxic",
                   most: int = SAMPLE, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns named in ``keep``, and ``score`` (0 to 1, higher: toxic
    likelier) of every document.

    Learns from at most ``most`` labelled documents outside ``held_out``. NULL and
    empty texts use no words and score accordingly low. Without labelled examples
    of both classes every score is 0. Repeated rows stay.
    """
    sample = materialize(labelled_sample(docs, labels, label, held_out, most), "labelled")
    known = telling_terms(sample)
    place = {t: i for i, (t, _) in enumerate(known)}
    weights = _learn(sample, known, place) if known else None
    sent = docs.sparkSession.sparkContext.broadcast((place, weights))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        place, weights = sent.value
        values = np.zeros(batch.num_rows)
        if weights is not None:
            for i, text in enumerate(text_bytes(batch["text"])):
                values[i] = weights[_present(text, place)].sum() + weights[-1]
            values = 1 / (1 + np.exp(-values.clip(-30, 30)))
        return pa.record_batch([batch["doc_id"], *(batch[f"kept_{c}"] for c in keep), pa.array(values)],
                               names=["doc_id", *keep, "score"])

    scored = pick(docs, "doc_id", "text", *keep).toDF("doc_id", "text", *(f"kept_{c}" for c in keep))
    return map_arrow(scored, score, f"doc_id long, {typed(pick(docs, *keep), keep) if keep else ''}score double")


def _present(text: bytes, place: dict[bytes, int]) -> list[int]:
    return [place[t] for t in terms(text) & place.keys()]


def _learn(sample: DataFrame, known: list[tuple[bytes, float]], place: dict[bytes, int]) -> np.ndarray:
    rows = map_arrow(sample, lambda b: pa.record_batch(
        [b["label"], pa.array([_present(t, place) for t in text_bytes(b["text"])],
                              pa.list_(pa.int32()))], names=["label", "present"]),
        "label int, present array<int>").collect()
    features = np.zeros((len(rows), len(known)), np.float32)
    for i, r in enumerate(rows):
        features[i, r.present] = 1
    toxic = [i for i, (_, odds) in enumerate(known) if odds > 2]
    if not toxic:
        return fit_linear(features, np.array([r.label for r in rows], float), toxic)
    voters = np.stack([features[:, toxic[v::VOTERS]].any(axis=1)
                       for v in range(min(VOTERS, len(toxic)))], axis=1)
    prior = float(np.mean([r.label for r in rows]))
    return fit_linear(features, label_model(voters, min(max(prior, 1e-3), 0.999)), toxic)
