"""Near-duplicate paragraphs across documents, by banded MinHash signatures.

A paragraph is a line of at least ``min_words`` words. Equal paragraphs are
joined first. Of the others, those whose signatures agree in a band are compared
exactly: first with the most central one of the band's bucket, then, if nothing
connects them with it, with those of the bucket that a short sketch of their words does
not rule out. Similar paragraphs form groups over any
number of steps, and only the first paragraph of a group is kept.

Documents can share a passage though no two of their lines are alike: inside longer
lines, over a line break, or in lines too short to count as paragraphs. All words of a
document are therefore also read as one sequence. Short passages of it, which begin where
the words themselves tell, show where two documents may share text; there, every stretch
of ``SHARED_WORDS`` words is compared, so that repeats are found in their full length.
Stretches are compared in blocks first, since most repeats are longer than one; only those
of different blocks are then compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.frames import map_arrow, materialize, pick, portions, text_bytes
from fleetlens.llm.graph import components
from fleetlens.llm.lines import filter_places, repeated_filter, test_filter
from fleetlens.llm.suffixes import least_places

SHINGLE = 5
_ROWS = 3  # signature values per band
#: Two documents that share this many words in a row share a passage.
SHARED_WORDS = 50
PASSAGE_WORDS = 20
#: Bits of the filter of passages that two documents hold; a fuller filter lets more
#: stretches be compared but changes no result.
FILTER_BITS = 1 << 28
_FACTOR = 0x9E3779B97F4A7C15
_LETTERS = 1 << 17  # bytes whose words are hashed together
_IN_WORD = bytes(not bytes([b]).isspace() for b in range(256))


def bands_for(similarity: float, recall: float = 0.998, rows: int = _ROWS) -> int:
    """The fewest bands in which paragraphs of this similarity meet with
    probability ``recall``."""
    return 1 if similarity >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def _lines(text: bytes) -> list[list[bytes]]:
    return [line.split() for line in text.lower().split(b"\n")]


def _paragraphs(lines: list[list[bytes]], min_words: int) -> list[tuple[int, list[bytes]]]:
    return [(i, words) for i, words in enumerate(lines) if len(words) >= min_words]


def _shingles(words: list[bytes]) -> list[bytes]:
    return [*map(b" ".join, zip(*(words[i:] for i in range(SHINGLE))))]


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a factor, and those of its inverse."""
    return tuple(np.cumprod(np.full(n, f, np.uint64)) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


def stretches(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the codes from each start to before its end, wherever they stand."""
    powers, inverse = _powers(1 << len(codes).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[:len(codes)])])
    return (sums[ends] - sums[starts]) * inverse[starts]


def _codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, and for each text where its words end."""
    joined = b"\n".join(texts).lower()
    inside = np.frombuffer(joined.translate(_IN_WORD), np.uint8)
    starts, ends = np.flatnonzero(np.diff(inside, prepend=0, append=0)).reshape(-1, 2).T
    letters, codes, i = np.frombuffer(joined, np.uint8), np.empty(len(starts), np.uint64), 0
    while i < len(starts):  # a long text by parts, since letters take eight bytes each here
        begin = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, begin + _LETTERS)))
        part = letters[begin:ends[j - 1]].astype(np.uint64) + np.uint64(1)
        codes[i:j] = stretches(part, starts[i:j] - begin, ends[i:j] - begin)
        i = j
    codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return codes ^ codes >> np.uint64(29), np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))


def _whole(ends: np.ndarray) -> np.ndarray:
    """At which words of texts, which end at ``ends``, a stretch begins that does not leave its text."""
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(ends[-1])
    return left >= SHARED_WORDS


def passages(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Where the passages of texts begin, and their keys: at the least hash of three words
    among all places from which a shared stretch could hold a whole passage."""
    if len(codes) < SHARED_WORDS:
        return np.empty(0, np.int64), []
    near = (codes[:-2] * np.uint64(3) + codes[1:-1]) * np.uint64(5) + codes[2:]
    near = (near ^ near >> np.uint64(31)) * np.uint64(_FACTOR)
    starts = least_places(near[:len(codes) - PASSAGE_WORDS + 1], SHARED_WORDS - PASSAGE_WORDS + 1,
                          _whole(ends)[:len(codes) - SHARED_WORDS + 1])
    data = stretches(codes, starts, starts + PASSAGE_WORDS).tobytes()
    return starts, [data[i:i + 8] for i in range(0, len(data), 8)]


def _passage_keys(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The keys of every text's passages."""
    for _, part in portions(texts):
        codes, ends = _codes(part)
        starts, keys = passages(codes, ends)
        cuts = np.searchsorted(starts, ends).tolist()
        yield from (keys[a:b] for a, b in zip([0, *cuts], cuts))


def shared_passages(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Stretches of ``SHARED_WORDS`` or more words that also stand earlier: ``doc_id``,
    ``start`` and ``end`` (numbers of the first word and of the one after the last),
    ``first_doc`` and ``first_start`` (the first place that holds their beginning).

    Stretches with different first documents may overlap. Equal rows count once.
    """
    docs = pick(docs, "doc_id", "text")
    sent = docs.sparkSession.sparkContext.broadcast(
        repeated_filter(docs, bits, _passage_keys))

    def suspects(batch: pa.RecordBatch) -> pa.RecordBatch:
        held = np.frombuffer(sent.value, np.uint8)
        rows, places, parts = [], [], []
        for first, texts in portions(text_bytes(batch["text"])):
            codes, ends = _codes(texts)
            starts, found = passages(codes, ends)
            if not found:
                continue
            again = test_filter(held, filter_places(found, bits)) | _several(np.frombuffer(b"".join(found), np.uint64))
            near = _stretches_around(starts[again], ends)
            keys = stretches(codes, near, near + SHARED_WORDS)
            begin = block_starts(near, keys)
            data, cuts = keys.tobytes(), (8 * begin).tolist()
            parts += [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)])]
            row = np.searchsorted(ends, near[begin], "right")
            places.append(near[begin] - np.append(0, ends)[row])
            rows.append(first + row)
        rows, places = (np.concatenate([np.empty(0, np.int64), *x]) for x in (rows, places))
        rows = pa.array(rows)
        blocks = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, parts)), np.int64)
        return pa.record_batch([batch["doc_id"].take(rows), batch["hash"].take(rows), pa.array(places, pa.int32()),
                                pa.array(blocks), pa.array(parts, pa.binary())],
                               names=["doc_id", "hash", "at", "block", "text"])

    found = materialize(map_arrow(docs.withColumn("hash", F.xxhash64("text")), suspects,
                                  "doc_id long, hash long, at int, block long, text binary"), "blocks")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "at")
    # equal blocks hold equal stretches, so one of each is enough to find where these stand first
    distinct = materialize(found.groupBy("block").agg(F.min(place).alias("first"), F.count("*").alias("n"),
                                                      F.first("text").alias("text")), "distinct-blocks")
    elsewhere = _first_elsewhere(distinct, bits)
    sized = distinct.select("block", "first", "n", F.expr("int(octet_length(text) div 8)").alias("size"))
    firsts = materialize(map_arrow(
        sized.join(elsewhere, "block", "left").filter("n > 1 or others is not null")
        .select("block", "first", "size", "others"), _first_ranges, "block long, ranges array<struct<"
        "skip: int, size: int, first_doc: long, first_at: int>>"), "first-places")
    later = (found.select("doc_id", "hash", "at", "block").join(firsts, "block")
             .select("doc_id", "hash", "at", F.inline("ranges"))
             .withColumn("at", F.col("at") + F.col("skip"))
             .filter(~(F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("at") == F.col("first_at")))))
    by_text = later.groupBy("doc_id", "hash").agg(
        F.collect_set(F.struct("first_doc", "at", "first_at", "size")).alias("places"))
    return map_arrow(by_text.select("doc_id", "places"), _join_up,
                     "doc_id long, start int, end int, first_doc long, first_start int")


def _stretches_around(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the stretches begin that hold a passage from ``starts``, in texts whose words end at ``ends``."""
    change = np.zeros(ends[-1] + 1, np.int32)
    begins = np.append(0, ends)[np.searchsorted(ends, starts, "right")]
    np.add.at(change, np.maximum(starts - (SHARED_WORDS - PASSAGE_WORDS), begins), 1)
    np.add.at(change, starts + 1, -1)
    return np.flatnonzero((np.cumsum(change)[:-1] > 0) & _whole(ends))


def _several(keys: np.ndarray) -> np.ndarray:
    """Which keys are there more than once."""
    _, kind, often = np.unique(keys, return_inverse=True, return_counts=True)
    return often[kind] > 1


def block_starts(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where to cut a document's stretches into blocks: at gaps, and where the words
    themselves tell, so that copies of a text are cut alike."""
    cut = (keys ^ keys >> np.uint64(32)) * np.uint64(_FACTOR) >> np.uint64(60) == 0
    cut[1:] |= np.diff(places) > 1
    cut[:1] = True
    return np.flatnonzero(cut)


def _repeated_parts(rows: DataFrame, bits: int, kept: str) -> DataFrame:
    """The 8-byte parts of ``text`` that may stand in it or in other rows again: the first
    column (``kept`` is its name and type), ``skip`` (parts before this one) and ``part``.
    Parts that stand nowhere else are mostly left out, so that few have to be exchanged."""
    split = lambda text: [text[i:i + 8] for i in range(0, len(text), 8)]
    sent = rows.sparkSession.sparkContext.broadcast(repeated_filter(rows, bits, partial(map, split)))
    name = kept.split()[0]

    def repeated(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_bytes(batch["text"])
        keys = [k for t in texts for k in split(t)]
        sizes = np.array([len(t) // 8 for t in texts], np.int64)
        row = np.repeat(np.arange(len(texts)), sizes)
        skip = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
        parts = np.frombuffer(b"".join(texts), np.int64)
        if keys:
            held = np.frombuffer(sent.value, np.uint8)
            again = np.flatnonzero(test_filter(held, filter_places(keys, bits)) | _several(parts))
        else:
            again = row
        return pa.record_batch([batch[name].take(pa.array(row[again])), pa.array(skip[again], pa.int32()),
                                pa.array(parts[again])],
                               names=[name, "skip", "part"])

    return map_arrow(rows.select(name, "text"), repeated, f"{kept}, skip int, part long")


def _first_elsewhere(distinct: DataFrame, bits: int) -> DataFrame:
    """Per ``block``, those of its stretches that several blocks or places of one hold
    (``others``), with their first place."""
    named = distinct.select(F.struct("block", "first").alias("of"), "text")
    kept = "of struct<block: long, first: struct<unnamed: boolean, doc_id: long, at: int>>"
    found = materialize(_repeated_parts(named, bits, kept).select("of.*", "skip", F.col("part").alias("stretch")),
                        "stretches")
    place = F.struct("first.unnamed", "first.doc_id", (F.col("first.at") + F.col("skip")).alias("at"))
    firsts = materialize(found.groupBy("stretch").agg(F.min(place).alias("least"), F.count("*").alias("n"))
                         .filter("n > 1").select("stretch", "least"), "first-stretches")
    return (found.join(firsts, "stretch").filter(place != F.col("least")).groupBy("block")
            .agg(F.collect_list(F.struct("skip", "least.doc_id", "least.at")).alias("others")))


def _first_ranges(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per block, ranges of stretches whose first places follow each other too."""
    size = batch["size"].to_numpy()
    ends = np.cumsum(size)
    row = np.repeat(np.arange(len(size)), size)
    skip = np.arange(len(row)) - (ends - size)[row]
    _, doc, at = batch["first"].flatten()
    unnamed = doc.is_null().to_numpy(zero_copy_only=False)[row]
    doc, at = doc.fill_null(0).to_numpy()[row], at.to_numpy()[row] + skip
    others = pc.list_flatten(batch["others"])
    if len(others):
        other_skip, other_doc, other_at = others.flatten()
        moved = (ends - size)[pc.list_parent_indices(batch["others"]).to_numpy()] + other_skip.to_numpy()
        unnamed[moved] = other_doc.is_null().to_numpy(zero_copy_only=False)
        doc[moved], at[moved] = other_doc.fill_null(0).to_numpy(), other_at.to_numpy()
    new = np.zeros(len(row), bool)
    new[:1] = True
    for values in (row, doc, unnamed, at - skip):
        new[1:] |= np.diff(values) != 0
    begin = np.flatnonzero(new)
    ranges = pa.StructArray.from_arrays(
        [pa.array(skip[begin], pa.int32()), pa.array(np.diff(np.append(begin, len(row))), pa.int32()),
         pa.array(doc[begin], pa.int64(), mask=unnamed[begin]), pa.array(at[begin], pa.int32())],
        names=["skip", "size", "first_doc", "first_at"])
    offsets = np.searchsorted(row[begin], np.arange(len(size) + 1))
    return pa.record_batch([batch["block"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ranges)],
                           names=["block", "ranges"])


def _join_up(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Ranges of one document that meet and have the same first document, as one."""
    row = pc.list_parent_indices(batch["places"]).to_numpy()
    first_doc, at, first_at, size = pc.list_flatten(batch["places"]).flatten()
    at, source = at.to_numpy(), first_doc.fill_null(-1 << 63).to_numpy()
    after = at + size.to_numpy()
    unnamed = first_doc.is_null().to_numpy(zero_copy_only=False)
    order = np.lexsort((at, source, unnamed, row))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for values in (row, source, unnamed):
        new[1:] |= np.diff(values[order]) != 0
    new[1:] |= at[order][1:] > after[order][:-1]
    begin = np.flatnonzero(new)
    end = after[order[np.append(begin[1:], len(order)) - 1]] + SHARED_WORDS - 1
    begin = order[begin]
    return pa.record_batch([batch["doc_id"].take(pa.array(row[begin])), pa.array(at[begin]),
                            pa.array(end.astype(np.int32)), first_doc.take(pa.array(begin)),
                            first_at.take(pa.array(begin))],
                           names=["doc_id", "start", "end", "first_doc", "first_start"])


def _signatures(paragraphs: list[list[bytes]], bands: int) -> np.ndarray:
    """One hash per band for every paragraph."""
    parts = [_shingles(words) for words in paragraphs]
    hashes = np.array([*map(xxhash.xxh64_intdigest, (s for p in parts for s in p))], np.uint64)
    starts = np.cumsum([0, *map(len, parts[:-1])])
    odd = np.random.default_rng(7).integers(1, 2 ** 63, (2, bands * _ROWS), dtype=np.uint64)
    out = np.zeros((bands, len(parts)), np.uint64)
    for i in range(bands * _ROWS):
        mixed = hashes * (odd[0, i] | np.uint64(1)) + odd[1, i]
        least = np.minimum.reduceat(mixed ^ mixed >> np.uint64(32), starts)
        out[i // _ROWS] = (out[i // _ROWS] ^ least) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)
    return out.T


def near_paragraphs(docs: DataFrame, similarity: float = 0.8, min_words: int = 20,
                    bits: int = FILTER_BITS) -> DataFrame:
    """Every paragraph with its group: ``doc_id``, ``line`` (its number in the text),
    ``group_id``, ``first_doc`` and ``first_line`` (the kept paragraph). Rows with
    ``start`` and ``end`` are passages instead, which may run over line breaks; see
    :func:`shared_passages`.

    Words are runs without ASCII white space, A-Z in lower case; similarity is the
    Jaccard coefficient of their five-word shingles. Every document has a row with
    NULL ``line`` besides, also if its text is NULL or empty. Paragraphs of rows
    without ``doc_id`` are kept only if no other row has them. Repeated rows
    repeat their results.
    """
    if min_words < SHINGLE:
        raise ValueError(f"a paragraph needs at least {SHINGLE} words")
    docs, bands = pick(docs, "doc_id", "text"), bands_for(similarity)

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [*map(_lines, text_bytes(batch["text"]))]
        found = [(i, *p) for i, lines in enumerate(texts) for p in _paragraphs(lines, min_words)]
        ids, n = batch["doc_id"].to_pylist(), batch.num_rows
        keys = [_key(words) for _, _, words in found]
        marks = [m.tobytes() for m in _signatures([w for _, _, w in found], bands)] if found else []
        return pa.record_batch(
            [pa.array([*ids, *(ids[i] for i, *_ in found)], pa.int64()),
             pa.array([*repeat(None, n), *(r[1] for r in found)], pa.int32()),
             pa.array([*repeat(None, n), *keys], pa.int64()),
             pa.array([*repeat(None, n), *marks], pa.binary())],
            names=["doc_id", "line", "para", "bands"])

    places = materialize(map_arrow(docs, sign, "doc_id long, line int, para long, bands binary"),
                         "paragraphs")
    distinct = materialize(places.filter("bands is not null").groupBy("para").agg(F.first("bands").alias("text")),
                           "distinct-paragraphs")
    members = materialize(_repeated_parts(distinct, bits, "para long").toDF("para", "band", "mark"), "members")
    met = _with_leaders(members)

    texts = _shingle_sets(docs, met.select("para").distinct(), min_words)
    pairs = met.filter("para != leader").select(F.col("para").alias("a"), F.col("leader").alias("b"))
    led = materialize(_similar(pairs, texts, similarity), "similar")
    # Members of the leader's component need no more links to each other; only those
    # outside it are compared with the rest of the bucket.
    known = components(led)
    rooted = materialize(
        met.join(known.toDF("para", "root"), "para", "left")
        .join(known.toDF("leader", "leader_root"), "leader", "left")
        .join(texts.select("para", *_SKETCH), "para")
        .select("band", "mark", "para", F.coalesce("root", "para").alias("root"), "leader",
                F.coalesce("leader_root", "leader").alias("leader_root"), *_SKETCH), "rooted")
    apart = rooted.filter("root != leader_root").select(
        "band", "mark", *(F.col(c).alias(f"a_{c}") for c in ("para", "root", *_SKETCH)))
    rest = (apart.join(rooted.filter("para != leader"), ["band", "mark"])
            .filter((F.col("root") != F.col("a_root")) & _may_be_similar(similarity)
                    # two that are both apart meet twice
                    & ((F.col("root") == F.col("leader_root")) | (F.col("para") < F.col("a_para"))))
            .select(F.greatest("a_para", "para").alias("a"), F.least("a_para", "para").alias("b")))
    roots = components(known.toDF("a", "b").unionByName(_similar(rest, texts, similarity)))

    grouped = (places.drop("bands").join(roots.withColumnRenamed("node", "para"), "para", "left")
               .withColumn("group_id", F.coalesce("root", "para")))
    # stored first, so that Spark knows its size and can spread a large group over tasks
    first = materialize(grouped.filter("para is not null").groupBy("group_id")
                        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "line"))
                             .alias("first"), F.count("*").alias("n"))
                        .filter("n > 1").select("group_id", "first"), "first-paragraphs")
    own = F.col("first").isNull()
    whole = grouped.join(first, "group_id", "left").select(
        "doc_id", "line", "group_id", F.when(own & F.col("line").isNotNull(), F.col("doc_id"))
        .otherwise(F.col("first.doc_id")).alias("first_doc"),
        F.when(own, F.col("line")).otherwise(F.col("first.line")).alias("first_line"))
    return whole.unionByName(shared_passages(docs, bits), allowMissingColumns=True)


def _with_leaders(members: DataFrame) -> DataFrame:
    """Members of buckets of several paragraphs, each with its bucket's ``leader``: the one
    that meets most others in all of its bands. Edited copies of a text are more like the
    text than like each other, so it leaves the fewest to be compared with one another."""
    bucket = ["band", "mark"]
    met = materialize(members.join(members.groupBy(bucket).agg(F.count("*").alias("n")).filter("n > 1"), bucket),
                      "met")
    company = met.groupBy("para").agg(F.sum("n").alias("company"))
    leaders = met.join(company, "para").groupBy(bucket).agg(
        F.max(F.struct("company", "para")).alias("most")).select(*bucket, F.col("most.para").alias("leader"))
    return materialize(met.drop("n").join(leaders, bucket), "buckets")


def _key(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - 2 ** 63


def _shingle_sets(docs: DataFrame, wanted: DataFrame, min_words: int) -> DataFrame:
    """The distinct shingle hashes of the ``wanted`` paragraphs."""
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = {_key(w): b" ".join(w) for text in text_bytes(batch["text"])
                 for _, w in _paragraphs(_lines(text), min_words)}
        return pa.record_batch([pa.array([*found], pa.int64()), pa.array([*found.values()], pa.binary())],
                               names=["para", "words"])

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [np.unique(np.array([*map(xxhash.xxh64_intdigest, _shingles(w.split(b" ")))], np.uint64))
                for w in batch["words"].to_pylist()]
        return pa.record_batch([batch["para"], pa.array([s.view(np.int64) for s in sets],
                                                        pa.list_(pa.int64())),
                                pa.array([*map(len, sets)], pa.int32()), *map(pa.array, zip(*map(_odd_bits, sets)))],
                               names=["para", "shingles", *_SKETCH])

    texts = map_arrow(docs, rows, "para long, words binary").join(wanted, "para", "left_semi")
    texts = texts.groupBy("para").agg(F.first("words").alias("words"))
    return materialize(map_arrow(texts, split, "para long, shingles array<long>, size int, low long, high long"),
                       "shingles")


#: What is known of a shingle set without the set: its size and which of 128 bits an odd
#: number of its shingles have.
_SKETCH = ("size", "low", "high")


def _odd_bits(shingles: np.ndarray) -> tuple[int, int]:
    bits = np.uint64(1) << (shingles & np.uint64(63))
    upper = (shingles & np.uint64(64)) > 0
    return tuple(int(np.bitwise_xor.reduce(bits[part], initial=np.uint64(0)).view(np.int64))
                 for part in (~upper, upper))


def _may_be_similar(similarity: float) -> Column:
    """Whether sketches leave room for this similarity. Every bit in which they differ
    stands for a shingle that only one of the sets has, and similar sets have few such."""
    differ = F.bit_count(F.col("low").bitwiseXOR(F.col("a_low"))) + F.bit_count(
        F.col("high").bitwiseXOR(F.col("a_high")))
    most = (F.col("size") + F.col("a_size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    return (differ <= most) & (F.abs(F.col("size") - F.col("a_size")) <= most)


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingle sets are similar enough."""
    side = lambda name: texts.select(F.col("para").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .filter(common >= similarity * (F.size("a_set") + F.size("b_set") - common))
            .select("a", "b"))


def repeats_by_document(found: DataFrame) -> DataFrame:
    """Result of :func:`near_paragraphs` per document: ``doc_id``, ``n_paragraphs``
    (whole lines), ``n_repeated`` (those that are not the first of their group),
    ``lines`` (their numbers), ``passages`` (word ranges that stand earlier, joined where
    they meet), ``n_passages`` (their number) and ``first_docs`` (documents that hold the
    first ones of either)."""
    passage = F.col("start").isNotNull()
    repeated = F.col("line").isNotNull() & ~(F.col("doc_id").eqNullSafe(F.col("first_doc"))
                                            & (F.col("line") == F.col("first_line")))
    return found.groupBy("doc_id").agg(
        F.count("line").alias("n_paragraphs"),
        F.count(F.when(repeated, 1)).alias("n_repeated"),
        F.array_sort(F.collect_set(F.when(repeated, F.col("line")))).alias("lines"),
        _joined(F.array_sort(F.collect_set(F.when(passage, F.struct("start", "end"))))).alias("passages"),
        F.array_sort(F.collect_set(F.when(repeated | passage, F.col("first_doc")))).alias("first_docs"),
    ).withColumn("n_passages", F.size("passages").cast("long"))


def _joined(ranges: Column) -> Column:
    """Sorted ranges, joined where they overlap or touch."""
    def add(done: Column, new: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], new["end"]).alias("end"))
        return F.when(last["end"] >= new["start"],
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
                      ).otherwise(F.concat(done, F.array(new)))
    return F.aggregate(ranges, F.array().cast("array<struct<start:int,end:int>>"), add)
