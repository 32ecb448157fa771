"""Find and remove passages of benchmark items in training documents.

All items form one suffix automaton over words. A document is read once, word by
word; the automaton always knows the longest run of words up to here that some
item contains, so every shared window is found without comparing items.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.frames import map_arrow, materialize, pick, text_bytes, typed

#: Bytes of benchmark text in one automaton; larger benchmarks are matched in turns.
AUTOMATON_BYTES = 16_000_000

_SEPARATE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                  for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_SEPARATE).split()


class Automaton:
    """Generalised suffix automaton of the items' words, with the items behind
    every window of ``window`` words; a shorter item is one window."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: dict[int, set[int]] = {}  # by the state of the window
        self.short: dict[int, set[int]] = {}  # by the state of a whole short item
        for item, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.step[state][word]
                if i >= window:
                    self.items.setdefault(self._up(state), set()).add(item)
            if 0 < len(words) < window:
                self.short.setdefault(state, set()).add(item)

    def _extend(self, last: int, word: bytes) -> int:
        step, link, length = self.step, self.link, self.length
        known = step[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        new = -1
        if known is None:
            new = self._state({}, length[last] + 1)
        at = last
        while at >= 0 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        target = 0
        if at >= 0:
            target = step[at][word]
            if length[target] != length[at] + 1:
                copy = self._state(dict(step[target]), length[at] + 1)
                link[copy] = link[target]
                link[target] = copy
                while at >= 0 and step[at].get(word) == target:
                    step[at][word] = copy
                    at = link[at]
                target = copy
        if new < 0:
            return target
        link[new] = target
        return new

    def _state(self, step: dict[bytes, int], length: int) -> int:
        self.step.append(step)
        self.link.append(-1)
        self.length.append(length)
        return len(self.step) - 1

    def _up(self, state: int) -> int:
        """The state of the last ``window`` words."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word ranges inside windows, joined where they touch, and their items."""
        step, link, length, window = self.step, self.link, self.length, self.window
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        state = run = 0
        for i, word in enumerate(words, 1):
            while (after := step[state].get(word)) is None and state:
                state = link[state]
                run = length[state]
            if after is None:
                continue
            state = after
            run += 1
            begin = i
            if run >= window:
                found |= self.items[self._up(state)]
                begin = i - window
            if self.short:
                at = state if run == length[state] else link[state]
                while at > 0:
                    if at in self.short:
                        found |= self.short[at]
                        begin = min(begin, i - length[at])
                    at = link[at]
            if begin < i:
                while spans and begin <= spans[-1][1]:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, i))
        return spans, found


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents with the passages they share with ``benchmark`` (``item_id``,
    ``text``): ``doc_id``, ``text``, ``n_words``, ``spans`` (word ranges, start
    included, end not) and ``items`` (ids of the items behind them), after the columns named in ``keep``.

    NULL, empty and wordless texts share nothing. Repeated items count once,
    items without id mark passages but are not listed, repeated documents stay.
    Only the benchmark is sent to every task, in parts of bounded size.
    """
    items = pick(benchmark, "item_id", "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = size // AUTOMATON_BYTES + 1
    found = pick(docs, *keep, "doc_id", "text").select(
        "*", F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"),
        F.expr("cast(array() as array<bigint>)").alias("items"))
    for turn in range(turns):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(turns)) == turn) if turns > 1 else items
        rows = [(r.item_id, words_of(r.text.encode())) for r in part.collect()]
        found = _match(found if turn == 0 else materialize(found, "passages"), rows, window)
    return found


def _match(docs: DataFrame, items: list[tuple[int, list[bytes]]], window: int) -> DataFrame:
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(items)
    built: dict[str, Automaton] = {}
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not built:
            built["automaton"] = Automaton(sent.value, window)
        match = built["automaton"].match
        counts, spans, ids = [], [], []
        for text, old, known in zip(text_bytes(batch["text"]), batch["spans"].to_pylist(),
                                    batch["items"].to_pylist()):
            words = words_of(text)
            ranges, found = match(words)
            counts.append(len(words))
            spans.append(_join(ranges, [(s["start"], s["end"]) for s in old]))
            ids.append(sorted(found.union(known) - {None}))
        return pa.record_batch([*batch.columns[:-3], pa.array(counts, pa.int64()),
                                pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], span),
                                pa.array(ids, pa.list_(pa.int64()))], names=batch.schema.names)

    return map_arrow(docs, rows, typed(docs, docs.columns[:-3]) + "n_words long, "
                     "spans array<struct<start: int, end: int>>, items array<bigint>")


def _join(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted([*a, *b]):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def hit_words(spans: str = "spans"):
    """Column: words inside the ranges of ``spans``."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def remove_passages(found: DataFrame, max_words: int = 0, max_share: float = 0.5) -> DataFrame:
    """Clean the result of :func:`find_passages`: ``doc_id``, ``text`` and kept columns.

    Documents of which more than ``max_share`` of the words are shared are
    dropped; of the others every passage of more than ``max_words`` words goes.
    Documents without such passages keep their text unchanged, NULL included.
    """
    kept_names = [*(c for c in found.columns if c not in ("text", "n_words", "spans", "items")), "text"]

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        for i, spans in enumerate(batch["spans"].to_pylist()):
            long = [s for s in spans if s["end"] - s["start"] > max_words]
            if not long:
                continue
            data = texts[i].encode()
            places = [m.span() for m in _WORD.finditer(data)]
            parts, at = [], 0
            for s in long:
                parts.append(data[at:places[s["start"]][0]])
                at = places[s["end"] - 1][1]
            texts[i] = b"".join([*parts, data[at:]]).decode()
        return pa.record_batch([*batch.columns[:-2], pa.array(texts, pa.string())], names=kept_names)

    mostly_own = found.filter(hit_words() <= F.lit(max_share) * F.col("n_words"))
    # stored first: a task that both finds and removes passages keeps two Python workers busy,
    # and executors hold on to the memory of all workers they ever needed at a time
    stored = materialize(mostly_own.select(*kept_names, "spans"), "passages")
    return map_arrow(stored, rows,
                     typed(found, kept_names).removesuffix(", "))
