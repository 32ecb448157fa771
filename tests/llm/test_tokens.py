import os
import zlib

import numpy as np
import pytest

from fleetlens.llm import bpe, token_store
from fleetlens.llm.frames import pick
from tests.llm.helpers import ODD_TEXTS, by_id, documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows():
    return [*enumerate(ODD_TEXTS), (3, "repeated id"), (None, "no id"), (None, "no id")]


def test_byte_ids_equal_a_second_library(spark, rows):
    import tiktoken
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(RANKS),
                            special_tokens={})
    decoded = bpe.decode_bytes(bpe.encode_bytes(documents(spark, rows), RANKS), RANKS)
    expected = []
    for i, text in rows:
        ids = own.encode_ordinary(text or "")
        expected.append((i, np.array(ids, "<u4").tobytes(), len(ids), (text or "").encode()))
    got = by_id(decoded, "token_ids", "n_tokens", "decoded")
    at_once = bpe.encode_and_decode(documents(spark, rows), RANKS)
    assert by_id(at_once, "token_ids", "n_tokens", "decoded") == got
    assert [(a, bytes(b), c, bytes(d)) for a, b, c, d in got] == sorted(
        expected, key=lambda r: (r[0] is not None, r[0] or 0, str(tuple(map(_plain, r[1:])))))


def test_word_ids_equal_the_library_for_rare_capitals():
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(WORDS)
    with open(WORDS, encoding="utf-8") as f:
        encoder = bpe.word_encoder(f.read())
    texts = ["Σ İ.", "İ.", "ΑΣ, İIİ,", "Ǆ. Σ", "É. e\u0301. Σ É.", "K. \u212b, Σ K."]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def _plain(v):
    return bytearray(v) if isinstance(v, bytes) else v


def test_token_spans_cover_split_characters():
    ranks = bpe.read_ranks(RANKS)
    tokens = bpe.ordered_tokens(ranks)
    text = "a 😀 é"
    ids = bpe.rank_encoder(tokens).encode([text])[0]
    spans = bpe.token_spans(ids, tokens)
    assert spans[0] == (0, 1) and spans[-1][1] == len(text)
    assert all(a < b for a, b in spans) and {i for a, b in spans for i in range(a, b)} == set(range(5))


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [1, 7, 8, 1000])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint64).astype("<u4")
    planes = token_store.to_planes(ids, bits)
    assert len(planes) == (32 if bits else 4)
    assert (token_store.from_planes(planes, n) == ids).all()


def test_store_returns_documents_in_order(spark, rows, scratch):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(WORDS)
    docs = pick(documents(spark, rows), "doc_id", "text")
    ordered = docs.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    token_store.write_tokens(bpe.encode_words(ordered, WORDS, 2), f"{scratch}/store")
    got = token_store.read_tokens(spark, f"{scratch}/store").collect()
    ids = sorted((i is not None, i or 0, zlib.crc32(np.array(
        [*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()))
        for i, t in rows)
    assert ids == sorted((r.doc_id is not None, r.doc_id or 0, zlib.crc32(r.token_ids)) for r in got)
    position = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == position and len(r.token_ids) == 4 * r.n_tokens
        position += r.n_tokens
    in_order = [(r.doc_id is not None, r.doc_id or 0) for r in sorted(got, key=lambda r: r.start)]
    assert in_order == sorted(in_order)


def test_empty_table(spark, scratch):
    none = documents(spark, [], 1)
    assert bpe.decode_bytes(bpe.encode_bytes(none, RANKS), RANKS).count() == 0
    token_store.write_tokens(bpe.encode_words(none, WORDS, 2), f"{scratch}/store")
    assert token_store.read_tokens(spark, f"{scratch}/store").count() == 0
