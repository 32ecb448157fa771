"""Every corpus job on small tables, compared column by column with plain Python. All
texts, labels and vectors are made up for the tests."""

import hashlib
import math
import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import bpe, jobs
from tests.llm import test_decontaminate, test_lines, test_search, test_simhash, test_suffixes, test_topk
from tests.llm.helpers import ODD_TEXTS

VOCABULARIES = os.environ["TOKENIZER_DIR"]


def sha(data):
    return hashlib.sha256(data if isinstance(data, (bytes, bytearray)) else data.encode()).hexdigest()


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices(["ka", "to", "é", "mi", "7", "Re"], k=3))
    words = [word() for _ in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([0, 4, 14])))) for i in range(12)]
    texts = []
    for i in range(90):
        lines = [" ".join(rng.choices(words, k=rng.randint(0, 20))) for _ in range(rng.randint(1, 4))]
        lines += ["Terms of use "] if i % 4 == 0 else []
        lines += [rng.choice(items)[1]] if i % 5 == 0 else []
        texts.append("\n".join(lines))
    texts += [texts[3], texts[3] + " end", *ODD_TEXTS[:11]]
    return [*enumerate(texts)], items


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(12)
    rows = [(i, v) for i, v in enumerate((rng.standard_normal((150, 6)) * [3, 2, 1, .5, .3, .1]).tolist())]
    return [*rows, (200, None), (220, [math.nan] * 6), (240, [None] * 6)]


@pytest.fixture(scope="module")
def tables(spark, corpus, vectors):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs, items = corpus
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).repartition(3).write.parquet(
        f"{folder}/{name}.parquet")
    write([(i, t, "aa" if i % 3 else "bb", "web", len(t or "")) for i, t in docs],
          "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write(items, "item_id long, text string", "benchmark")
    write([(i, int(i % 2), int(i % 5 == 0)) for i, _ in docs], "doc_id long, quality int, toxic int", "labels")
    write(vectors, "vec_id long, embedding array<float>", "embeddings")
    return folder


def result(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_near_duplicates(spark, tables, corpus):
    codes = [(i, test_simhash.slow_fingerprint(t)) for i, t in corpus[0]]
    groups = test_simhash.slow_components(codes, 2)
    got = result(jobs.near_duplicate_documents(spark, tables), "doc_id", "fingerprint", "component_id")
    assert got == [(i, f"{code:016x}", groups[i]) for i, code in codes]


def test_benchmark_leaks(spark, tables, corpus):
    docs, items = corpus
    expected = []
    for i, text in docs:
        n, hit, found = test_decontaminate.slow_hits(text, items, 10)
        expected.append((i, n, len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit)))
    got = result(jobs.benchmark_leaks(spark, tables), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == expected and any(r[-1] for r in got)


def test_repeated_lines(spark, tables, corpus):
    got = result(jobs.repeated_lines(spark, tables), "doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert got == [(i, n, gone, sha(text or "")) for i, text, n, gone in test_lines.expected(corpus[0], 10, False)]
    assert any(r[2] for r in got)


def test_repeated_strings(spark, tables, corpus):
    got = result(jobs.repeated_strings(spark, tables), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == [(i, n, gone, spans, sha(kept)) for i, kept, n, gone, spans in test_suffixes.slow(corpus[0])]


def test_byte_tokens(spark, tables, corpus):
    import tiktoken
    ranks = bpe.read_ranks(os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = [(i, own.encode_ordinary(t or ""), t or "") for i, t in corpus[0]]
    got = result(jobs.tokenize_bytes(spark, tables), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert got == [(i, len(x), sha(np.array(x, "<u4").tobytes()), sha(t)) for i, x, t in ids]


def test_stored_tokens(spark, tables, corpus):
    from tokenizers import Tokenizer
    library, start, expected = Tokenizer.from_file(os.path.join(VOCABULARIES, "word_bpe_49k.json")), 0, []
    for i, text in corpus[0]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert result(jobs.store_tokens(spark, tables), "doc_id", "start", "n_tokens", "ids_crc32") == expected


@pytest.mark.parametrize("job, folds, held, least", [(jobs.quality_scores, 5, 0, 0.3), (jobs.toxicity_scores, 3, 1, 0.7)])
def test_scores(spark, tables, corpus, job, folds, held, least):
    rows = job(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, _ in corpus[0]]
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)
        assert r.held_out == (fold(r.doc_id, folds) == held)


def test_languages(spark, tables, corpus):
    texts = dict(corpus[0])
    rows = jobs.document_languages(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        assert r.lang_pred in (("aa", "bb") if any(map(str.isalpha, texts[r.doc_id] or "")) else ("und",))


def test_benchmark_search(spark, tables, corpus):
    docs, items = corpus
    got = result(jobs.benchmark_search(spark, tables), "item_id", "rank", "doc_id", "score")
    assert got == sorted(test_search.brute_force(docs, [(*item, "") for item in items], 10))


def test_nearest_vectors(spark, tables, vectors):
    stored = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in vectors]
    got = result(jobs.nearest_vectors(spark, tables), "query_id", "rank", "vec_id", "score")
    assert got == sorted(test_topk.slow(stored, 20))


def test_whitened_vectors(spark, tables, vectors):
    kept = {i: [math.floor(64 * float(np.float32(x))) + 1_000_000 for x in v] for i, v in vectors if i < 200}
    x, n = np.array([*kept.values()]), len(kept)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    sums = [sum(map(int, column)) for column in x.T]
    rows = jobs.whitened_vectors(spark, tables).collect()
    assert Counter(r.vec_id for r in rows) == {i: 6 for i in kept}
    for r in rows:
        assert r.n == n and r.identity_error < 1e-4
        assert r.deviation == sum((n * a - s) ** 2 for a, s in zip(kept[r.vec_id], sums))
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-6)
    length = {i: sum(r.whitened ** 2 * values[r.component - 1] for r in rows if r.vec_id == i) for i in kept}
    assert all(math.isclose(v, ((np.array(kept[i]) - x.mean(axis=0)) ** 2).sum(), rel_tol=1e-6) for i, v in length.items())
