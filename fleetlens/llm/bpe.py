"""Byte-pair tokenization of whole documents, and decoding back to bytes.

The vocabulary is read on the Spark driver from a rank file (one base64 token
and its rank per line) or a tokenizer JSON file and travels with the tasks, so
executors need no copy of it. Each task encodes its Arrow batches with the
``tokenizers`` library. A document is first cut where white space begins, which
is always a token boundary; each distinct piece is encoded once and its ids are
reused, because words repeat far more often than documents do.

Token ids are stored packed: four bytes per id, little-endian and unsigned.
"""

from __future__ import annotations

import base64
import gc
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.frames import map_arrow, pick

#: Splits text into the units that are merged separately; belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pieces whose ids one worker keeps, some hundred bytes each.
CACHED_PIECES = 300_000
_CHARACTERS_AT_ONCE = 1_000_000

_ENCODED = "doc_id long, token_ids binary, n_tokens long"
_DECODED = f"{_ENCODED}, decoded binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where Latin-1 prints it, else the next code point
    from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def rank_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A byte-level tokenizer that merges the adjacent pair whose joined bytes
    have the lowest rank, whichever two tokens make it up."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    chars = byte_characters()
    name = {token: "".join(map(chars.__getitem__, token)) for token in ranks}
    merges = [(name[token[:i]], name[token[i:]])
              for token in sorted(ranks, key=ranks.__getitem__)
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges,
                                     ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


class PieceEncoder:
    """Encodes texts piece by piece with a bounded memory of earlier pieces.

    ``whole`` tells pieces that the tokenizer takes as one unit, unchanged: they
    go straight to its merge step, as the characters that stand for their bytes.
    """

    def __init__(self, tokenizer, pieces: Callable[[str], list[str]],
                 whole: Callable[[str], bool]):
        from tokenizers import Tokenizer
        # a task has one core: the library's own threads would double its time and memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.merges = tokenizer, Tokenizer(tokenizer.model)
        self.pieces, self.whole, self.known = pieces, whole, {}
        self.characters = dict(enumerate(byte_characters()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of every text. New pieces are learned for many texts at once."""
        # nothing here refers back to itself, yet the collector would walk all pieces each time
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            gc.enable()

    def _encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        at = 0
        while at < len(texts):
            parts, held = [], 0
            while at < len(texts) and held < _CHARACTERS_AT_ONCE:
                parts.append(self.pieces(texts[at]))
                held += len(texts[at])
                at += 1
            if len(self.known) > CACHED_PIECES:  # frequent pieces were met first
                self.known = dict(islice(self.known.items(), CACHED_PIECES // 2))
            self._learn(set(chain.from_iterable(parts)).difference(self.known))
            out += [b"".join(map(self.known.__getitem__, p)) for p in parts]
        return out

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces. Units end between a letter and a full stop or
        comma, so a word's ids serve it with and without them."""
        stems = {p: s for p in pieces if (s := p.rstrip(".,")) != p and s[-1:].isalpha()}
        parts = (pieces - stems.keys()).union(stems.values(), (p[len(s):] for p, s in stems.items()))
        todo = {p for p in parts if p not in self.known}
        plain = [p for p in todo if self.whole(p)]
        self._store(plain, self.merges, [
            p if p.isalpha() and p.isascii()
            else p.encode().decode("latin-1").translate(self.characters) for p in plain])
        rest = list(todo.difference(plain))
        self._store(rest, self.tokenizer, rest)
        for piece, stem in stems.items():
            self.known[piece] = self.known[stem] + self.known[piece[len(stem):]]

    def _store(self, pieces: list[str], tokenizer, inputs: list[str]) -> None:
        found = [e.ids for e in tokenizer.encode_batch_fast(inputs, add_special_tokens=False)]
        packed = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = (4 * np.cumsum([*map(len, found)])).tolist()
        self.known.update(zip(pieces, (packed[a:b] for a, b in zip([0, *ends], ends))))


@lru_cache(maxsize=1)  # kept by the worker process, so its tasks share one encoder
def rank_encoder(tokens: tuple[bytes, ...], pattern: str = SPLIT_PATTERN) -> PieceEncoder:
    """Encoder of byte-level ids that keeps white space."""
    return PieceEncoder(rank_tokenizer({t: r for r, t in enumerate(tokens)}, pattern),
                        re.compile(r"\s*\S+|\s+").findall,
                        lambda p: (p[1:] if p[:1] == " " else p).isalpha())


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> PieceEncoder:
    """Encoder of a tokenizer that ignores case and white space."""
    from tokenizers import Tokenizer

    def pieces(text: str) -> list[str]:
        # A capital sigma's lower case depends on its place, which the tokenizer ignores. Of
        # the other capitals only the dotted I matters here: its lower case ends in a mark.
        lower = text.replace("\u0130", "i\u0307") if "\u03a3" in text else text.lower()
        return lower.replace("\n", " ").split(" ")

    return PieceEncoder(Tokenizer.from_str(definition), pieces,
                        lambda p: p.isalpha() and p.islower() and (p.isascii() or is_normalized("NFC", p)))


def _encode(batch: pa.RecordBatch, encoder: PieceEncoder, end: bytes = b"") -> pa.RecordBatch:
    ids = [i + end for i in encoder.encode([t or "" for t in batch["text"].to_pylist()])]
    return pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary()),
                            pa.array([len(i) // 4 for i in ids], pa.int64())],
                           names=["doc_id", "token_ids", "n_tokens"])


def _decode(batch: pa.RecordBatch, tokens: tuple[bytes, ...]) -> pa.RecordBatch:
    texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
             for ids in batch["token_ids"].to_pylist()]
    return pa.record_batch([*batch.columns, pa.array(texts, pa.binary())],
                           names=[*batch.schema.names, "decoded"])


def ordered_tokens(ranks: dict[bytes, int]) -> tuple[bytes, ...]:
    """Tokens by rank; ranks must run from 0 without gaps."""
    tokens = tuple(sorted(ranks, key=ranks.__getitem__))
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("token ranks must run from 0 without gaps")
    return tokens


def encode_bytes(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Packed byte-level token ids of every document: ``doc_id``, ``token_ids``,
    ``n_tokens``. Special tokens have no meaning here; their names are plain text.
    NULL and empty texts give no ids. Repeated rows give repeated results."""
    tokens = ordered_tokens(read_ranks(ranks_path))
    return map_arrow(pick(docs, "doc_id", "text"),
                     lambda b: _encode(b, rank_encoder(tokens, pattern)), _ENCODED)


def encode_words(docs: DataFrame, tokenizer_path: str, end_id: int | None = None) -> DataFrame:
    """Packed ids of every document by a tokenizer JSON file whose vocabulary
    drops white space, with ``end_id`` after each document if given. Columns and
    edge cases as in :func:`encode_bytes`."""
    return map_arrow(pick(docs, "doc_id", "text"), word_rows(tokenizer_path, end_id), _ENCODED)


def word_rows(tokenizer_path: str, end_id: int | None = None) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """What :func:`encode_words` does to one batch of ``doc_id`` and ``text`` inside a task."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    return lambda batch: _encode(batch, word_encoder(definition), end)


def decode_bytes(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes its ids stand for. Tokens may end
    inside a character, so bytes are joined before anyone reads them as text.
    NULL ids decode to no bytes; an id outside the vocabulary is an error."""
    tokens = ordered_tokens(read_ranks(ranks_path))
    kept = encoded.select("doc_id", "token_ids", "n_tokens")
    return map_arrow(kept, lambda b: _decode(b, tokens), _DECODED)


def encode_and_decode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """:func:`encode_bytes` followed by :func:`decode_bytes`, with one Python
    worker for both, so that the ids reach Python once and memory stays low."""
    tokens = ordered_tokens(read_ranks(ranks_path))
    return map_arrow(pick(docs, "doc_id", "text"),
                     lambda b: _decode(_encode(b, rank_encoder(tokens, pattern)), tokens), _DECODED)


def token_spans(token_ids: bytes, tokens: tuple[bytes, ...]) -> list[tuple[int, int]]:
    """Where each token lies in the text, in characters: from the character that
    holds its first byte to the one after that of its last byte. Tokens that
    share a split character overlap there."""
    parts = [tokens[i] for i in np.frombuffer(token_ids, "<u4").tolist()]
    data = np.frombuffer(b"".join(parts), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum([len(p) for p in parts])
    return [(int(character[e - len(p)]), int(character[e - 1]) + 1) for p, e in zip(parts, ends)]
