"""Remove byte strings that an earlier document already holds.

Two equal strings of ``LENGTH`` bytes hold the same anchor: the position whose next
``GRAM`` bytes have the least hash. So only suffixes that begin at anchors are
sorted, and of these only such whose first bytes a second document may hold. Each
task sends its suffixes as sorted runs in which a suffix is stored as the number of
bytes it shares with the one before and the rest. The runs are merged by a loser
tree that remembers shared prefixes and never compares them again. Suffixes with
the same anchor then lie together, and the strings around it are compared exactly.

An anchor inside a text that very many documents hold, such as a licence note, would
bring all of them to one task. Such anchors stay out of the runs: the bytes around
them are grouped and joined as plain columns, which Spark spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.frames import map_arrow, materialize, pick, portions, small_batches, text_bytes
from fleetlens.llm.lines import filter_places, repeated_filter, test_filter
from fleetlens.session import ship_package

LENGTH = 50
GRAM = 16
_REACH = LENGTH - GRAM  # how far before an anchor a string that holds it can begin
#: Bits of the filter of anchors that two documents hold; a fuller filter lets more
#: suffixes be exchanged but changes no result.
FILTER_BITS = 1 << 29
#: Text bytes per group of runs that are merged together.
BUCKET_BYTES = 16_000_000
#: Anchors with about this many suffixes or more are not merged by a single task.
GROUP_ROWS = 50_000
#: Share of the documents in which such anchors are looked for. An anchor that is
#: missed is merged like others, with the same result.
SAMPLED = 1 / 64
_RUN_ROWS = 200_000
_BITS = 7  # a range of bytes is its start, shifted by these bits, and its length
_UNNAMED = 2 ** 63 - 1


def anchors(text: bytes) -> list[tuple[int, int, int]]:
    """Anchors with the first and the last start of the strings they stand for.

    Every string of ``LENGTH`` bytes has one anchor inside it, whose ``GRAM`` bytes
    are chosen by the string alone. Where these bytes recur within the string, as in
    text with a short period, one anchor stands for as many strings as it can.
    """
    return [*zip(*(found.tolist() for found in _anchors_of([text])[1:4]))]


def _anchors_of(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts as one, what :func:`anchors` finds in each of them as places in that, and
    where each text ends."""
    joined, ends = b"".join(texts), np.cumsum([*map(len, texts)])
    left = np.repeat(ends, [*map(len, texts)]) - np.arange(len(joined))
    starts = np.flatnonzero(left >= LENGTH)
    if not len(starts):
        return joined, starts, starts, starts, ends
    n = len(joined) - GRAM + 1
    words = np.ndarray((n + 8,), "<u8", joined, 0, (1,))
    code = words[:n] * np.uint64(0x9E3779B97F4A7C15) + words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    code = (code ^ code >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    ranked = code >> np.uint64(32) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    chosen = (_sliding(ranked, np.minimum, _REACH + 1)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    last = np.append(np.flatnonzero(np.diff(chosen)), len(chosen) - 1)
    places, end = chosen[last], starts[last]
    begin = starts[np.append(0, last[:-1] + 1)]
    stays = np.ones(len(places), bool)
    for i in (np.flatnonzero(code[places[1:]] == code[places[:-1]]) + 1).tolist():
        at, before = places[i], places[i - 1]
        if at - begin[i - 1] <= _REACH and joined[at:at + GRAM] == joined[before:before + GRAM]:
            begin[i], stays[i - 1] = begin[i - 1], False
    return joined, places[stays], begin[stays], end[stays], ends


def _grams_at(text: bytes, places: np.ndarray) -> list[bytes]:
    return np.ndarray((max(len(text) - GRAM + 1, 0),), f"V{GRAM}", text, 0, (1,))[places].tolist()


def _gram_keys(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The first bytes of every text's suffixes."""
    for _, part in portions(texts):
        joined, places, _, _, ends = _anchors_of(part)
        grams, cuts = _grams_at(joined, places), np.searchsorted(places, ends).tolist()
        yield from (grams[a:b] for a, b in zip([0, *cuts], cuts))


def least_places(code: np.ndarray, width: int, counts: np.ndarray) -> np.ndarray:
    """Places whose code is the least of some ``width`` neighbours in a row. Only rows of
    neighbours count that begin where ``counts`` is true."""
    least = np.where(counts, _sliding(code, np.minimum, width), np.uint64(0))
    pad = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([pad, least, pad]), np.maximum, width) == code)


def _sliding(values: np.ndarray, best, width: int) -> np.ndarray:
    """``best`` over every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = best(values[:-step], values[step:])
        have += step
    return values


def front_code(suffixes: list[bytes]) -> tuple[bytes, list[bytes]]:
    """For each sorted suffix the bytes shared with the one before, and the rest."""
    shared, rest, before = bytearray(), [], b""
    for s in suffixes:
        n = _common(before, s, 0)
        shared.append(n)
        rest.append(s[n:])
        before = s
    return bytes(shared), rest


def _common(a: bytes, b: bytes, start: int) -> int:
    """The length of the common prefix, of which ``start`` bytes are known."""
    end = min(len(a), len(b))
    if a[start:end] == b[start:end]:
        return end
    while a[start] == b[start]:
        start += 1
    return start


def merge_runs(runs: list[tuple[bytes, list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """All suffixes of front-coded runs in order: run, place in it, suffix, and the
    bytes shared with the suffix before.

    Every contender knows how many bytes it shares with the last winner. The one
    that shares more is smaller; only on a tie are bytes compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    place = [0] * len(runs)
    head: list[bytes | None] = [run[1][0] if run[1] else None for run in runs]
    head += [None] * (size - len(runs))
    shared = [0] * size

    def smaller(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then shares with the winner what is noted."""
        x, y = head[a], head[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = _common(x, y, shared[a])
        first, second = (a, b) if x[n:n + 1] <= y[n:n + 1] else (b, a)
        shared[second] = n
        return first, second

    losers = [0] * size
    winners = [0] * size + [*range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = smaller(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if size > 1 else 0
    while (suffix := head[winner]) is not None:
        yield winner, place[winner], suffix, shared[winner]
        place[winner] += 1
        counts, rest = runs[winner]
        if place[winner] < len(rest):
            n = counts[place[winner]]
            head[winner] = suffix[:n] + rest[place[winner]]
            shared[winner] = n
        else:
            head[winner] = None
        node = (winner + size) // 2
        while node:
            winner, losers[node] = smaller(winner, losers[node])
            node //= 2


def _earlier(group: list[tuple[bytes, bytes, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Id, text hash and packed range of the bytes in strings that a document with a
    smaller id also holds, for rows (suffix, bytes before it, id, text hash, position)
    with one anchor.

    Rows with equal bytes around the anchor are answered together: all but those with
    the smallest id lose everything there.
    """
    least: dict[tuple[bytes, bytes], int] = {}
    for suffix, left, doc, _, _ in group:
        if least.get((suffix, left), doc) >= doc:
            least[suffix, left] = doc
    spans: dict[tuple[bytes, bytes], list[tuple[int, int]]] = {}
    if len(least) > 1 and len({*least.values()}) > 1:
        first: dict[bytes, int] = {}
        for (suffix, left), doc in least.items():
            text = left + suffix
            for i in range(len(text) - LENGTH + 1):
                if first.setdefault(text[i:i + LENGTH], doc) > doc:
                    first[text[i:i + LENGTH]] = doc
        for (suffix, left), doc in least.items():
            text, found = left + suffix, []
            for i in range(len(text) - LENGTH + 1):
                if first[text[i:i + LENGTH]] < doc:
                    if found and found[-1][1] == i + LENGTH - 1:
                        found[-1] = found[-1][0], i + LENGTH
                    else:
                        found.append((i, i + LENGTH))
            spans[suffix, left] = found
    for suffix, left, doc, code, at in group:
        start = at - len(left)
        if doc > least[suffix, left]:
            yield doc, code, start << _BITS | len(left) + len(suffix)
        else:
            for i, end in spans.get((suffix, left), ()):
                yield doc, code, start + i << _BITS | end - i


def common_anchors(docs: DataFrame) -> set[bytes]:
    """The first ``GRAM`` bytes of suffixes of which there are about ``GROUP_ROWS`` or more."""
    def grams(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [g for grams in _gram_keys(text_bytes(batch["text"])) for g in grams]
        return pa.record_batch([pa.array(found, pa.binary())], names=["gram"])

    sample = docs.select("text").filter(F.rand(7) < SAMPLED)
    counts = map_arrow(sample, grams, "gram binary").groupBy("gram").count()
    return {bytes(r.gram) for r in counts.filter(F.col("count") >= GROUP_ROWS * SAMPLED).collect()}


def _common_ranges(places: DataFrame) -> DataFrame:
    """What :func:`_earlier` finds, for ``places`` (``suffix``, ``before``, ``id``,
    ``hash``, ``at``) of anchors with any number of suffixes.

    Places with equal bytes around them are answered together: all strings there are
    in the document with the smallest id, so later ones lose them all. Only for that
    document are the strings compared one by one with those of other surroundings.
    """
    around = ["suffix", "before"]
    places = materialize(places.filter(f"length(suffix) + length(before) >= {LENGTH}"), "common")
    contexts = materialize(places.groupBy(*around).agg(F.min("id").alias("least")), "contexts")
    strings = (contexts.withColumn("back", F.explode(F.expr(f"sequence({LENGTH} - length(suffix), length(before))")))
               .withColumn("string", F.expr("concat(substring(before, length(before) - back + 1, back), "
                                            f"substring(suffix, 1, {LENGTH} - back))")))
    firsts = materialize(strings.groupBy("string").agg(F.min("least").alias("first"), F.max("least").alias("last"))
                         .filter("first < last").select("string", "first"), "strings")
    own = (strings.join(firsts, "string").filter("first < least")
           .groupBy(*around).agg(F.collect_set("back").alias("backs")))
    answers = materialize(contexts.join(own, around, "left"), "answers")
    ranges = F.expr(f"""if(id > least,
        array(shiftleft(at - length(before), {_BITS}) + length(before) + length(suffix)),
        transform(backs, b -> shiftleft(at - b, {_BITS}) + {LENGTH}))""")
    return places.join(answers, around).select("id", "hash", F.explode(ranges).alias("range"))


def _ranges(docs: DataFrame, bits: int) -> DataFrame:
    """For rows (``id``, ``hash``, ``text``) the sorted ``ranges`` of bytes to remove,
    packed as numbers, of every ``id`` and ``hash`` that has any."""
    sent = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, bits, _gram_keys))
    common = common_anchors(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    columns = ["bucket", "shared", "rest", "left", "id", "hash", "at"]

    def send(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        by_bucket: dict[int, list[tuple]] = {}
        for row in rows:
            by_bucket.setdefault(row[5] % buckets, []).append(row)
        for bucket, part in by_bucket.items():
            part.sort()
            suffixes, left, ids, codes, at, _ = zip(*part)
            shared, rest = front_code([*suffixes])
            values = (bucket, shared, rest, left, ids, codes, at)
            types = (pa.int64(), pa.binary(), *[pa.list_(pa.binary())] * 2, pa.list_(pa.int64()),
                     pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names=columns)

    def runs(batches):
        held, rows = np.frombuffer(sent.value, np.uint8), []
        for batch in small_batches(batches, 50):
            ids, codes = batch["id"].to_pylist(), batch["hash"].to_pylist()
            for first, texts in portions(text_bytes(batch["text"])):
                joined, *every, ends = _anchors_of(texts)
                text_starts = [0, *ends.tolist()]
                for i in range(0, len(every[0]), _RUN_ROWS):
                    places, begins, lasts = (x[i:i + _RUN_ROWS] for x in every)
                    grams = _grams_at(joined, places)
                    known = filter_places(grams, bits)
                    hits = np.flatnonzero(test_filter(held, known))
                    of = np.searchsorted(ends, places[hits], "right")
                    for hit, text, p, start, end, spot in zip(*(x.tolist() for x in (
                            hits, of, places[hits], begins[hits], lasts[hits], known[hits, 0]))):
                        if grams[hit] not in common:
                            rows.append((joined[p:end + LENGTH], joined[start:p], ids[first + text],
                                         codes[first + text], p - text_starts[text], spot))
                    if len(rows) >= _RUN_ROWS:
                        yield from send(rows)
                        rows = []
        yield from send(rows)

    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(text[p:end + LENGTH], text[start:p], doc, code, p)
                for doc, code, text in zip(batch["id"].to_pylist(), batch["hash"].to_pylist(),
                                           text_bytes(batch["text"]))
                for p, start, end in anchors(text) if text[p:p + GRAM] in common]
        columns = zip(*rows) if rows else ((),) * 5
        types = (pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                               names=["suffix", "before", "id", "hash", "at"])

    def merge(table: pa.Table) -> pa.Table:
        parts = [[*row.values()] for row in table.select(columns[1:]).to_pylist()]
        out: list[tuple] = []
        group: list[tuple] = []
        for run, place, suffix, shared in merge_runs([(p[0], p[1]) for p in parts]):
            if shared < GRAM:
                if len(group) > 1:
                    out += _earlier(group)
                group = []
            _, _, left, ids, codes, at = parts[run]
            group.append((suffix, left[place], ids[place], codes[place], at[place]))
        out += _earlier(group)
        found = zip(*out) if out else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int32(), pa.int64()))],
                        names=["id", "hash", "range"])

    sorted_runs = docs.mapInArrow(
        runs, "bucket long, shared binary, rest array<binary>, left array<binary>, id array<long>, "
              "hash array<int>, at array<long>")
    found = sorted_runs.groupBy("bucket").applyInArrow(merge, "id long, hash int, range long")
    if common:
        found = found.unionByName(_common_ranges(map_arrow(
            docs, spread, "suffix binary, before binary, id long, hash int, at long")))
    return found.groupBy("id", "hash").agg(F.sort_array(F.collect_set("range")).alias("ranges"))


def remove_repeats(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Every document without the bytes in strings of ``LENGTH`` bytes that also begin
    in a document with a smaller ``doc_id``: ``doc_id``, ``kept`` (bytes),
    ``n_bytes`` before, ``n_removed`` and ``n_spans`` (removed stretches).

    Strings are judged on the input, may overlap and never cross documents. NULL is
    empty. Rows without ``doc_id`` come after all others. Repeated rows do not
    remove each other. Rows with one ``doc_id`` are told apart by 32 bits of a hash
    of their text.
    """
    docs = pick(docs, "doc_id", "text")
    ship_package(docs.sparkSession)
    row_id = [F.coalesce("doc_id", F.lit(_UNNAMED)).alias("id"),
              F.expr("int(xxhash64(text) >> 32)").alias("hash")]
    # stored before the texts are sent, so that the suffixes need not be kept meanwhile
    ranges = materialize(_ranges(docs.select(*row_id, "text"), bits), "repeats")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, before, removed, spans = [], [], [], []
        for text, ranges in zip(text_bytes(batch["text"]), batch["ranges"].to_pylist()):
            parts, at, n = [], 0, 0
            for r in ranges or ():
                start = r >> _BITS
                if start > at or not n:
                    parts.append(text[at:start])
                    n += 1
                at = max(at, start + r % (1 << _BITS))
            parts.append(text[at:])
            kept.append(b"".join(parts))
            before.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            spans.append(n)
        return pa.record_batch([batch["doc_id"], pa.array(kept, pa.binary()), pa.array(before, pa.int64()),
                                pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                               names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = docs.select("*", *row_id).join(ranges, ["id", "hash"], "left")
    return map_arrow(joined.select("doc_id", "text", "ranges"), cut,
                     "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
