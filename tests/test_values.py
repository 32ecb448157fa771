"""Chart-value and manifest jobs against plain-Python recomputation."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
import yaml

from fleetlens.operators import values
from fleetlens.plans import values_jobs
from tests.helpers import assert_same_rows, data_dir


def _leaves(doc, prefix=""):
    if isinstance(doc, dict):
        out = []
        for k, v in doc.items():
            out += _leaves(v, prefix + "/" + str(k).replace("~", "~0").replace("/", "~1"))
        return out
    if isinstance(doc, list):
        out = []
        for i, v in enumerate(doc):
            out += _leaves(v, f"{prefix}/{i}")
        return out
    if isinstance(doc, bool):
        return [(prefix, "true" if doc else "false")]
    return [(prefix, None if doc is None else (doc.isoformat() if hasattr(doc, "isoformat") else str(doc)))]


def _apps(tables):
    return pq.read_table(f"{tables}/applications.parquet").to_pylist()


def _expected_leaves(tables):
    seen, rows = set(), []
    for a in _apps(tables):
        if a["helm_values"] is None:
            continue
        key = (a["cluster_id"], a["name"].strip().lower(), a["observed_at"], a["helm_values"])
        if key in seen:
            continue
        seen.add(key)
        try:
            leaves = _leaves(yaml.safe_load(a["helm_values"]))
            rows += [(*key[:3], p, v, None) for p, v in leaves]
        except yaml.YAMLError:
            rows.append((*key[:3], None, None, "error"))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_values(spark, scale):
    tables = data_dir(scale)
    got = [(*r[:5], None if r[5] is None else "error")
           for r in values_jobs.flatten_values(spark, tables).collect()]
    assert_same_rows(got, _expected_leaves(tables), "flatten_values")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_redact_secrets(spark, scale):
    tables = data_dir(scale)
    words = ["password", "secret", "salt", "token", "encryptionkey"]
    exp = set()
    for c, app, obs, path, _, err in _expected_leaves(tables):
        if path is None:
            continue
        segs = [s.replace("~1", "/").replace("~0", "~") for s in path.split("/")[1:]]
        if any(w in s.lower().replace("-", "").replace("_", "") for s in segs for w in words):
            exp.add((c, app, obs, path, "name_match"))
    assert_same_rows(values_jobs.redact_secrets(spark, tables).collect(), list(exp), "redact")


def test_masking_is_idempotent(spark):
    leaves = values_jobs.flatten_values(spark, data_dir("sf0.01")).filter("path IS NOT NULL")
    once = values.mask_values(leaves)
    twice = values.mask_values(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.filter("value = '***'").count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_diff_values(spark, scale):
    tables = data_dir(scale)
    docs = {}
    for a in _apps(tables):
        if a["helm_values"] is None:
            continue
        k = (a["cluster_id"], a["name"].strip().lower())
        docs.setdefault(k, {})
        prev = docs[k].get(a["observed_at"])
        docs[k][a["observed_at"]] = min(prev, a["helm_values"]) if prev else a["helm_values"]
    exp = []
    for (c, app), by_time in docs.items():
        times = sorted(by_time)
        parsed = []
        for t in times:
            try:
                parsed.append(dict(_leaves(yaml.safe_load(by_time[t]))))
            except yaml.YAMLError:
                parsed.append({})
        for i in range(1, len(times)):
            old, new = parsed[i - 1], parsed[i]
            for p in set(old) | set(new):
                if p in new and p not in old:
                    exp.append((c, app, times[i], p, "added", None, new[p]))
                elif p in old and p not in new:
                    exp.append((c, app, times[i], p, "removed", old[p], None))
                elif old[p] != new[p]:
                    exp.append((c, app, times[i], p, "changed", old[p], new[p]))
    assert_same_rows(values_jobs.diff_values(spark, tables).collect(), exp, "diff_values")


def _documents(content):
    docs, cur = [], []
    for line in content.split("\n"):
        if line == "---":
            docs.append("\n".join(cur))
            cur = []
        else:
            cur.append(line)
    docs.append("\n".join(cur))
    return [d for d in docs if d.strip()]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_manifest_ingest(spark, scale):
    tables = data_dir(scale)
    exp = []
    for f in pq.read_table(f"{tables}/manifest_files.parquet").to_pylist():
        for i, d in enumerate(_documents(f["content"])):
            try:
                doc = yaml.safe_load(d)
            except yaml.YAMLError:
                doc = None
            if isinstance(doc, dict) and doc.get("kind") is not None:
                meta = doc.get("metadata") if isinstance(doc.get("metadata"), dict) else {}
                exp.append((f["file_id"], i, str(doc["kind"]), meta.get("namespace"), meta.get("name"),
                            True, json.dumps(doc, sort_keys=True, default=str)))
            else:
                exp.append((f["file_id"], i, None, None, None, False, None))
    got = values_jobs.manifest_ingest(spark, tables).collect()
    bad = [r for r in got if not r.ok]
    assert all(r.error for r in bad)
    norm = [(r.file_id, r.doc_index, r.kind, r.namespace, r.name, r.ok,
             None if r.body is None else json.dumps(json.loads(r.body), sort_keys=True, default=str))
            for r in got]
    exp = [(*e[:6], None if e[6] is None else json.dumps(json.loads(e[6]), sort_keys=True)) for e in exp]
    assert_same_rows(norm, exp, "manifest_ingest")
    if scale == "sf0.1":
        assert bad, "the corpus holds malformed or kind-less documents"


def test_manifest_split_keeps_bad_documents(spark):
    content = ("---\nkind: Deployment\nmetadata:\n  name: a\n---\n   \n---\nkind: [unclosed\n"
               "---\nmetadata:\n  name: no-kind\n---\n- a\n- list\n---\nkind: Service\n"
               "metadata:\n  name: b\n  namespace: \"Prod \"\n")
    df = spark.createDataFrame([(1, "r", "p", 1, None, content)],
                               "file_id bigint, repo string, path string, revision bigint, "
                               "committed_at timestamp, content string")
    rows = sorted(values.manifest_documents(df).collect(), key=lambda r: r.doc_index)
    assert [(r.doc_index, r.kind, r.name, r.ok) for r in rows] == [
        (0, "Deployment", "a", True), (1, None, None, False), (2, None, None, False),
        (3, None, None, False), (4, "Service", "b", True)]
    assert rows[4].namespace == "Prod "
    assert all(r.error for r in rows if not r.ok)


def test_resource_footprint_totals(spark):
    tables = data_dir("sf0.01")
    out = values_jobs.resource_footprint(spark, tables).collect()
    app_rows = [r for r in out if r.level == "app"]
    total = [r for r in out if r.level == "total"]
    assert len(total) == 1
    for col in ("req_cpu_m", "req_mem_bytes", "lim_cpu_m", "lim_mem_bytes"):
        assert sum(getattr(r, col) for r in app_rows) == getattr(total[0], col)
    repos = {r.repo for r in app_rows}
    assert {r.repo for r in out if r.level == "repo"} == repos


def _cpu(q):
    if q is None:
        return 0
    s = str(q).strip()
    m = re.fullmatch(r"(\d+(?:\.\d*)?|\.\d+)(m?)", s)
    if not m:
        return 0
    return int(Decimal(m.group(1)) * (1 if m.group(2) else 1000))


def _mem(q):
    if q is None:
        return 0
    s = str(q).strip()
    m = re.fullmatch(r"(\d+(?:\.\d*)?|\.\d+)(Ki|Mi|Gi|Ti|K|M|G|T)?", s)
    if not m:
        return 0
    unit = {"": 1, "K": 10**3, "M": 10**6, "G": 10**9, "T": 10**12,
            "Ki": 2**10, "Mi": 2**20, "Gi": 2**30, "Ti": 2**40}[m.group(2) or ""]
    return int(Decimal(m.group(1)) * unit)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_resource_footprint_brute_force(spark, scale):
    tables = data_dir(scale)
    best = {}
    for f in pq.read_table(f"{tables}/manifest_files.parquet").to_pylist():
        for i, d in enumerate(_documents(f["content"])):
            try:
                doc = yaml.safe_load(d)
            except yaml.YAMLError:
                continue
            if not isinstance(doc, dict) or doc.get("kind") != "Deployment":
                continue
            meta = doc.get("metadata") if isinstance(doc.get("metadata"), dict) else {}
            key = (f["repo"], meta.get("namespace"), meta.get("name"))
            rank = (f["revision"], f["file_id"], i)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, doc)
    per_app = {}
    for (repo, ns, name), (_, doc) in best.items():
        spec = doc.get("spec") or {}
        reps = spec.get("replicas")
        reps = reps if isinstance(reps, int) and not isinstance(reps, bool) else 1
        cs = (((spec.get("template") or {}).get("spec") or {}).get("containers")) or []
        tot = [0, 0, 0, 0]
        for c in cs:
            res = (c or {}).get("resources") or {}
            req, lim = res.get("requests") or {}, res.get("limits") or {}
            tot[0] += _cpu(req.get("cpu"))
            tot[1] += _mem(req.get("memory"))
            tot[2] += _cpu(lim.get("cpu"))
            tot[3] += _mem(lim.get("memory"))
        per_app[(repo, ns, name)] = [reps * t for t in tot]
    exp = []
    for (repo, ns, name), t in per_app.items():
        exp.append(("app", repo, ns, name, *t))

    def roll(keyf, level):
        acc = {}
        for k, t in per_app.items():
            kk = keyf(k)
            acc[kk] = [a + b for a, b in zip(acc.get(kk, [0, 0, 0, 0]), t)]
        return [(level, *kk, *v) for kk, v in acc.items()]
    exp += roll(lambda k: (k[0], k[1], None), "namespace")
    exp += roll(lambda k: (k[0], None, None), "repo")
    exp += roll(lambda k: (None, None, None), "total")
    got = values_jobs.resource_footprint(spark, tables).collect()
    assert_same_rows(got, exp, "resource_footprint")


def test_read_manifests_round_trip(spark, scratch):
    import os
    tables = data_dir("sf0.1")
    files = pq.read_table(f"{tables}/manifest_files.parquet").to_pylist()[:40]
    root = os.path.join(scratch, "checkout")
    for f in files:
        folder = os.path.join(root, str(f["file_id"]))
        os.makedirs(folder)
        with open(os.path.join(folder, "manifest.yaml"), "w") as fh:
            fh.write(f["content"])
    got = values.read_manifests(spark, root).collect()
    by_file = {}
    for r in got:
        fid = int(r.path.rstrip("/").split("/")[-2])
        by_file.setdefault(fid, []).append((r.doc_index, r.kind, r.namespace, r.name, r.ok))
    df = spark.createDataFrame(files, "file_id bigint, repo string, path string, revision bigint, "
                                      "committed_at timestamp, content string")
    want = {}
    for r in values.manifest_documents(df).collect():
        want.setdefault(r.file_id, []).append((r.doc_index, r.kind, r.namespace, r.name, r.ok))
    assert {k: sorted(v, key=str) for k, v in by_file.items()} == \
        {k: sorted(v, key=str) for k, v in want.items()}


def test_masking_honours_sensitive_flags(spark):
    # made-up chart values for the test
    leaves = spark.createDataFrame(
        [("r", "/db/host", "db.internal", False), ("r", "/db/dsn", "user:pw@db", True),
         ("r", "/auth/apiToken", "abc", None), ("r", "/replicas", "2", None)],
        "release string, path string, value string, sensitive boolean")
    got = {r.path: r.value for r in values.mask_values(leaves).collect()}
    assert got == {"/db/host": "db.internal", "/db/dsn": "***", "/auth/apiToken": "***",
                   "/replicas": "2"}


def test_odd_yaml_gives_rows_instead_of_failing():
    from fleetlens.sources import yaml_docs
    for text in ("d: 2024-02-30", "a: {[1, 2]: 3}", "a: b: c"):  # made up to be invalid
        assert yaml_docs.parse_manifest("kind: X\n" + text)["error"]
    assert dict(yaml_docs.leaves(yaml_docs.parse("on: 1\n7: {yes: a}"))) == {"/on": "1", "/7/yes": "a"}
    assert yaml_docs.parse_manifest("kind: X\non: 1\n3: 4")["ok"]


def test_documented_values_drift(spark):
    from fleetlens.operators.values import documented_values_drift
    rows = [(1, "a", "web", "x: 1\ny: 2\ntoken: made-up", 1), (2, "b", "web", "x: 1\ny: 3\nz: 4", 2),
            (2, "c", "web", "x: 1\ny: 2\ntoken: made-up", 3), (3, "d", "web", "a: b: c", 0),
            (3, "e", "", "q: 1", 0)]
    apps = spark.createDataFrame(rows, "cluster_id long, name string, helm_chart string, "
                                 "helm_values string, at int").selectExpr("*", "timestamp_seconds(at) observed_at")
    got = {(r.app, r.path, r.finding, r.documented, r.deployed)
           for r in documented_values_drift(apps).collect()}
    assert got == {("b", "/y", "different", "2", "3"), ("b", "/z", "undocumented", None, "4"),
                   ("b", "/token", "not_deployed", None, None)}
