"""Language of texts, by a small convolutional network over their bytes.

A text is cut into windows of fixed length. Filters of several widths slide over the
bytes of a window; the strongest answer of each filter in the window goes to a softmax
over the languages. The network is trained in numpy on windows of a bounded sample of
labelled documents; whole documents are then scored by the mean of all their windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.dedup import top_per_key
from fleetlens.functions.joins import sized_broadcast
from fleetlens.llm.frames import map_arrow, pick

#: Documents a language is learned from, at most, and windows taken from each.
DOCUMENTS_PER_LANGUAGE = 1000
WINDOWS_PER_DOCUMENT = 3
WINDOW = 256
#: Bytes a filter reads; there are 16 filters of each width.
WIDTHS = (2, 3, 4)
UNDETERMINED = "und"

_FILTERS = 16
_BYTE_SIZE = 8
_WIDEST = max(WIDTHS)
#: Windows start this far apart, so that a filter meets every place of a text once.
_STEP = WINDOW - _WIDEST
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 or b == 39 else 32 for b in range(256))
_WINDOWS_AT_ONCE = 64


def letters(text: str) -> bytes:
    """The text in lower case as UTF-8, all that is no letter reduced to single spaces."""
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def windows(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The windows of all texts, and how many each text has. Ends are filled up with spaces."""
    parts, counts = [], []
    for text in texts:
        n = max(1, -(-len(text) // _STEP))
        padded = np.full(n * _STEP + _WIDEST, 32, np.uint8)
        padded[:len(text)] = np.frombuffer(text, np.uint8)
        parts.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::_STEP])
        counts.append(n)
    return (np.concatenate(parts) if parts else np.zeros((0, WINDOW), np.uint8)), np.array(counts, np.int64)


class Network:
    """Byte vectors, filters of several widths, max pooling and a softmax."""

    def __init__(self, classes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.standard_normal(shape).astype(np.float32)
        width = np.repeat(WIDTHS, _FILTERS)
        # a narrow filter has no weights for the last bytes of the widest run
        self.used = np.repeat(np.arange(_WIDEST)[:, None] < width, _BYTE_SIZE, axis=0)
        self.weights = {"bytes": draw(256, _BYTE_SIZE) / 2,
                        "filters": draw(*self.used.shape) * self.used / np.sqrt(width * _BYTE_SIZE, dtype=np.float32),
                        "bias": np.zeros(len(width), np.float32),
                        "out": draw(len(width), classes) * 0.1,
                        "out_bias": np.zeros(classes, np.float32)}

    def _answers(self, data: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Byte vectors, and the filters' answers at places 0, 4, 8 ..., at 1, 5, 9 ... and so
        on: these runs lie side by side in memory, so that nothing is copied."""
        vectors = self.weights["bytes"][data].reshape(-1, _BYTE_SIZE)
        n, each = len(data), WINDOW // _WIDEST
        out = []
        for start in range(_WIDEST):
            runs = vectors[start:len(vectors) - (_WIDEST - start) % _WIDEST]
            found = np.empty((n * each, self.used.shape[1]), np.float32)
            runs = runs[:len(runs) // _WIDEST * _WIDEST].reshape(-1, _WIDEST * _BYTE_SIZE)
            np.matmul(runs, self.weights["filters"], out=found[:len(runs)])
            out.append(found.reshape(n, each, -1)[:, :each - 1])
        return vectors, out

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """One row of class probabilities for every window of ``data``."""
        out = [self._softmax(self._pooled(data[i:i + _WINDOWS_AT_ONCE]))
               for i in range(0, len(data), _WINDOWS_AT_ONCE)]
        return np.concatenate(out) if out else np.zeros((0, len(self.weights["out_bias"])), np.float32)

    def _pooled(self, data: np.ndarray) -> np.ndarray:
        first, *others = self._answers(data)[1]
        for other in others:
            np.maximum(first, other, out=first)
        while first.shape[1] > 1:
            half = (first.shape[1] + 1) // 2
            first = np.maximum(first[:, :half], first[:, -half:])
        return first[:, 0] + self.weights["bias"]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.weights["out"] + self.weights["out_bias"]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def gradients(self, data: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross entropy; only each filter's strongest place has a part."""
        rows = np.arange(len(data))[:, None]
        vectors, answers = self._answers(data)
        places = np.stack([a.argmax(axis=1) for a in answers])
        strongest = np.stack([np.take_along_axis(a, p[:, None], 1)[:, 0] for a, p in zip(answers, places)])
        start = strongest.argmax(axis=0)
        place = np.take_along_axis(places, start[None], 0)[0] * _WIDEST + start
        pooled = strongest.max(axis=0) + self.weights["bias"]
        error = self._softmax(pooled)
        error[rows[:, 0], truth] -= 1
        error /= len(data)
        slope = (error @ self.weights["out"].T) * (pooled > 0)
        at = (rows * WINDOW + place)[:, :, None] + np.arange(_WIDEST)
        runs = vectors[at].reshape(*place.shape, -1)
        to_bytes = (slope[:, :, None] * self.weights["filters"].T).reshape(-1, _BYTE_SIZE)
        read = data.reshape(-1)[at].reshape(-1)
        return {"out": np.maximum(pooled, 0).T @ error, "out_bias": error.sum(axis=0),
                "filters": np.einsum("nf,nfk->kf", slope, runs) * self.used, "bias": slope.sum(axis=0),
                "bytes": np.stack([np.bincount(read, column, 256) for column in to_bytes.T],
                                  axis=1).astype(np.float32)}


def train(data: np.ndarray, truth: np.ndarray, classes: int, passes: int = 3,
          batch: int = 64, rate: float = 0.01) -> Network:
    """A network fitted to labelled windows by Adam steps of falling size."""
    net, rng = Network(classes), np.random.default_rng(1)
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    steps, t = passes * -(-len(data) // batch), 0
    for _ in range(passes):
        for chosen in np.array_split(rng.permutation(len(data)), -(-len(data) // batch)):
            t += 1
            speed = rate * (1 - (t - 1) / steps)
            for k, g in net.gradients(data[chosen], truth[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                net.weights[k] -= speed * (mean[k] / (1 - 0.9 ** t)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** t)) + 1e-8)
    return net


def _sample(docs: DataFrame, held_out: Column) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, windows spread over their documents, and each window's language."""
    known = pick(docs, "doc_id", "text", "lang").filter(~held_out & F.col("lang").isNotNull())
    # twice as many as needed, by hash, so that one common language does not fill a task
    share = known.groupBy("lang").agg((2 * DOCUMENTS_PER_LANGUAGE / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(1 << 30)
    known = known.join(sized_broadcast(share), "lang").filter(place < F.col("share"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, langs, found = [], [], []
        for i, text, lang in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "lang"))):
            data = letters(text or "")
            if data:
                all_windows = windows([data])[0]
                spread = np.linspace(0, len(all_windows) - 1, WINDOWS_PER_DOCUMENT).astype(int)
                ids.append(i)
                langs.append(lang)
                found.append(all_windows[np.unique(spread)].tobytes())
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(langs, pa.string()),
                                pa.array(found, pa.binary())], names=["doc_id", "lang", "data"])

    found = map_arrow(known, cut, "doc_id long, lang string, data binary")
    rows = top_per_key(found, ["lang"], [F.xxhash64("doc_id"), F.col("doc_id"), F.col("data")],
                       DOCUMENTS_PER_LANGUAGE).collect()
    rows.sort(key=lambda r: (r.lang, r._rank))
    names = sorted({r.lang for r in rows})
    parts = [np.frombuffer(r.data, np.uint8).reshape(-1, WINDOW) for r in rows]
    data = np.concatenate(parts) if parts else np.zeros((0, WINDOW), np.uint8)
    truth = np.repeat([names.index(r.lang) for r in rows], [len(p) for p in parts]).astype(np.int64)
    return names, data, truth


def detect_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the language's probability) of every
    document, learned from ``text`` and ``lang`` of documents outside ``held_out``.

    At most ``DOCUMENTS_PER_LANGUAGE`` documents are learned from per language. Texts that are
    NULL or without any letter are ``und`` with score 0, as are all without any labelled
    text. Every window of a text counts, however long it is. Repeated rows stay.
    """
    names, data, truth = _sample(docs, held_out)
    model = (names, train(data, truth, len(names))) if names else None
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        places = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if sent.value and places:
            names, net = sent.value
            for i, chances in zip(places, _means(net, (letters(texts[i]) for i in places))):
                langs[i], scores[i] = names[int(chances.argmax())], chances.max()
        return pa.record_batch([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores)],
                               names=["doc_id", "lang_pred", "score"])

    return map_arrow(pick(docs, "doc_id", "text"), score, "doc_id long, lang_pred string, score double")


def _means(net: Network, texts: Iterator[bytes]) -> Iterator[np.ndarray]:
    """Each text's mean probabilities over its windows."""
    for text in _groups(texts):
        data, counts = windows(text)
        starts = np.cumsum(counts) - counts
        sums = np.add.reduceat(net.probabilities(data), starts, axis=0)
        yield from np.clip(sums / counts[:, None], 0, 1)


def _groups(texts: Iterator[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Texts in lists of about a megabyte."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group
