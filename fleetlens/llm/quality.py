"""Text quality by a vote of the most similar labelled documents.

A text is described by how often pairs of neighbouring character kinds occur and
how often a word repeats the one before it. These counts are reduced to a short
latent-semantic vector, fitted on a bounded sample of labelled documents. Every
document is compared with all labelled vectors, and the nearest ones vote with
their cosine similarity as weight.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fleetlens.llm.frames import map_arrow, pick, text_bytes
from fleetlens.llm.labels import labelled_sample

#: Labelled documents that vote, at most; with their vectors, about 1 MB is sent to tasks.
VOTERS = 4096
DIMENSIONS = 64
NEIGHBOURS = 25
#: Bytes by kind: letters by themselves in lower case, capitals, digits and
#: non-ASCII bytes as one kind each, white space and punctuation by themselves.
_KIND = np.array([b - 96 if 97 <= b <= 122 else 27 if 65 <= b <= 90 else 28 if 48 <= b <= 57
                  else 29 if b >= 128 else 30 if b == 10 else 31 if b <= 32 or b == 127
                  else 32 + (b * 7) % 32 for b in range(256)], np.uint16)
_TERMS = 64 * 64 + 1


def terms(text: bytes) -> np.ndarray:
    """Dampened counts of kind pairs; last, as large as all others together if every
    word is repeated at once, the share of such words beyond what prose has."""
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    counts = np.bincount(kinds[:-1] * 64 + kinds[1:], minlength=_TERMS).astype(np.float32)
    counts = np.log1p(counts)
    words = text.split()
    repeated = sum(map(eq, words, words[1:])) / max(len(words), 1)
    counts[-1] = max(0.0, repeated - 0.1) * np.linalg.norm(counts)
    return counts


class Space:
    """A latent-semantic space: term weights and the leading directions."""

    def __init__(self, counts: np.ndarray, dimensions: int = DIMENSIONS):
        self.weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
        weighted = self._weigh(counts)
        start = np.random.default_rng(0).standard_normal((len(weighted), dimensions + 16))
        basis = np.linalg.qr(weighted.T @ start.astype(np.float32))[0]
        for _ in range(3):
            basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
        _, _, inner = np.linalg.svd(weighted @ basis, full_matrices=False)
        self.axes = (basis @ inner.T[:, :dimensions]).astype(np.float32)

    def _weigh(self, counts: np.ndarray) -> np.ndarray:
        weighted = counts * self.weights
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of documents; a text without terms has the zero vector."""
        out = self._weigh(counts) @ self.axes
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality",
                  voters: int = VOTERS, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) of every document.

    At most ``voters`` labelled documents outside ``held_out`` vote. NULL, empty
    and one-character texts resemble none of them and get the voters' mean label;
    without any labels every score is 0.5. Repeated rows stay.
    """
    sample = labelled_sample(docs, labels, label, held_out, voters)
    rows = map_arrow(sample, lambda b: pa.record_batch(
        [b["label"], pa.array([terms(t).astype("<f2").tobytes() for t in text_bytes(b["text"])],
                              pa.binary())], names=["label", "terms"]),
        "label int, terms binary").collect()
    model = None
    if rows:
        counts = np.stack([np.frombuffer(r.terms, "<f2") for r in rows]).astype(np.float32)
        space = Space(counts)
        model = (space, space.vectors(counts).T.copy(), np.array([r.label for r in rows], np.float32))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        if sent.value is None or not batch.num_rows:
            values = np.full(batch.num_rows, 0.5)
        else:
            values = _vote(text_bytes(batch["text"]), *sent.value, neighbours)
        return pa.record_batch([batch["doc_id"], pa.array(values.astype(float))],
                               names=["doc_id", "score"])

    return map_arrow(pick(docs, "doc_id", "text"), score, "doc_id long, score double")


def _vote(texts: list[bytes], space: Space, known: np.ndarray, labels: np.ndarray,
          neighbours: int) -> np.ndarray:
    near = space.vectors(np.stack([terms(t) for t in texts])) @ known
    k = min(neighbours, near.shape[1])
    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
    # far neighbours count little: similarities of texts of one language are all high
    weight = np.maximum(np.take_along_axis(near, top, axis=1), 0) ** 8
    total = weight.sum(axis=1)
    voted = (weight * labels[top]).sum(axis=1) / np.maximum(total, 1e-12)
    return np.clip(np.where(total > 1e-12, voted, labels.mean()), 0, 1)
