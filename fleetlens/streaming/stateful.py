"""Per-group state machines for ``applyInPandasWithState``.

Each group (a probe series, an hour of an application) keeps only the rows the watermark
has not yet passed, plus a small summary of what came before. Rows the
watermark has passed can no longer be joined by earlier late rows, so their
results are final and emitted once. The rest yields a provisional snapshot of
the group's results, re-emitted whole whenever the group changes and marked
by one marker row, so the newest snapshot is always the current answer.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

STATE_SCHEMA = "blob string"


def to_us(series: pd.Series) -> np.ndarray:
    return pd.to_datetime(series).astype("datetime64[us]").astype("int64").to_numpy()


def _ts(us) -> pd.Series:
    return pd.to_datetime(pd.Series(us, dtype="float64"), unit="us")


def _watermark_us(state) -> int:
    wm = state.getCurrentWatermarkMs()
    return int(wm) * 1000 if wm and wm > 0 else -(1 << 62)


def _load(state, default: dict) -> dict:
    return json.loads(state.get[0]) if state.exists else default


def _save(state, st: dict, pending_us: list[int]) -> None:
    state.update((json.dumps(st),))
    if pending_us:
        wm = state.getCurrentWatermarkMs() or 0
        state.setTimeoutTimestamp(max(int(min(pending_us) // 1000) + 1, int(wm) + 1))


PROBE_ALERT_SCHEMA = ("pod_id bigint, started_at timestamp, probe string, event string, "
                      "event_ts timestamp, start_ts timestamp")


def _probe_step(run: dict, t: int, ok: bool, threshold: int, out: list) -> None:
    if ok:
        if run["tripped"]:
            out.append(("recovered", t, run["start"]))
        run.update(fails=0, start=None, tripped=False)
        return
    if run["fails"] == 0:
        run["start"] = t
    run["fails"] += 1
    if run["fails"] == threshold:
        run["tripped"] = True
        out.append(("down", t, run["start"]))


def probe_alerts(key, pdfs, state, threshold: int = 3):
    """Down at the ``threshold``-th consecutive failure, recovered at the next
    ok probe, in event-time order of one probe series."""
    pod_id, started_at, probe = key
    st = _load(state, {"fails": 0, "start": None, "tripped": False, "buf": []})
    if not state.hasTimedOut:
        for pdf in pdfs:
            st["buf"] += [[int(t), int(i), bool(o)]
                          for t, i, o in zip(to_us(pdf["ts"]), pdf["probe_id"], pdf["ok"])]
    st["buf"].sort()
    wm = _watermark_us(state)
    run = {k: st[k] for k in ("fails", "start", "tripped")}
    final, keep = [], []
    for t, i, ok in st["buf"]:
        if t < wm:
            _probe_step(run, t, ok, threshold, final)
        else:
            keep.append([t, i, ok])
    provisional, ahead = [], dict(run)
    for t, _, ok in keep:
        _probe_step(ahead, t, ok, threshold, provisional)
    st.update(run)
    st["buf"] = keep
    if keep or run["fails"] or run["tripped"]:
        _save(state, st, [t for t, _, _ in keep])
    else:
        state.remove()
    rows = ([(e, t, s, True, False) for e, t, s in final]
            + [(e, t, s, False, False) for e, t, s in provisional] + [(None, None, None, False, True)])
    yield pd.DataFrame({
        "pod_id": [pod_id] * len(rows), "started_at": [started_at] * len(rows),
        "probe": [probe] * len(rows), "event": [r[0] for r in rows],
        "event_ts": _ts([r[1] for r in rows]), "start_ts": _ts([r[2] for r in rows]),
        "_group": [f"{pod_id}|{started_at}|{probe}"] * len(rows),
        "_final": [r[3] for r in rows], "_marker": [r[4] for r in rows]})


BURST_SCHEMA = ("call_id bigint, cluster_id bigint, app string, ts timestamp, window_calls bigint, "
                "window_failures bigint")


def error_bursts(key, pdfs, state, span_us: int, min_calls: int, max_rate: float):
    """For streams that hold their own state per span, instead of the windows of
    :func:`judge_windows`: calls of one span of an application whose trailing window [ts - span, ts] holds at
    least ``min_calls`` calls with a failure share above ``max_rate``. Calls that are not
    ``judged`` come from the span before and only fill the windows."""
    cluster_id, app, span = key
    st = _load(state, {"c": []})
    calls = st["c"]
    if not state.hasTimedOut:
        for pdf in pdfs:
            calls += [[int(t), int(i), bool(f), not j] for t, i, f, j in
                      zip(to_us(pdf["ts"]), pdf["call_id"], pdf["failed"], pdf["judged"])]
    calls.sort()
    wm = _watermark_us(state)
    t = np.array([c[0] for c in calls], dtype="int64")
    f = np.cumsum([0] + [1 if c[2] else 0 for c in calls])
    final, provisional = [], []
    for idx, c in enumerate(calls):
        if c[3]:
            continue
        lo = int(np.searchsorted(t, c[0] - span_us, "left"))
        hi = int(np.searchsorted(t, c[0], "right"))
        n, bad = hi - lo, int(f[hi] - f[lo])
        hit = n >= min_calls and bad > max_rate * n
        if c[0] < wm:
            c[3] = True
            if hit:
                final.append((c[1], c[0], n, bad))
        elif hit:
            provisional.append((c[1], c[0], n, bad))
    end = (int(span) + 1) * span_us
    if wm < end:
        _save(state, st, [c[0] for c in calls if not c[3]] + [end])
    else:
        state.remove()
    rows = [(r, True, False) for r in final] + [(r, False, False) for r in provisional] + [(None, False, True)]
    yield pd.DataFrame({
        "call_id": pd.array([r[0][0] if r[0] else None for r in rows], dtype="Int64"),
        "cluster_id": [cluster_id] * len(rows), "app": [app] * len(rows),
        "ts": _ts([r[0][1] if r[0] else None for r in rows]),
        "window_calls": pd.array([r[0][2] if r[0] else None for r in rows], dtype="Int64"),
        "window_failures": pd.array([r[0][3] if r[0] else None for r in rows], dtype="Int64"),
        "_group": [f"{cluster_id}|{app}|{span}"] * len(rows),
        "_final": [r[1] for r in rows], "_marker": [r[2] for r in rows]})


def judge_windows(batch: pa.RecordBatch, span_us: int, min_calls: int, max_rate: float) -> pa.RecordBatch:
    """The bursts of many windows at once. A window holds the ``calls`` of two spans of an
    application from ``window_start`` on; those of the second span are judged, each by
    the calls of the span that ends with it."""
    calls = batch["calls"]
    row = pc.list_parent_indices(calls).to_numpy()
    at, call_id, failed = (part.to_numpy(zero_copy_only=False) for part in pc.list_flatten(calls).flatten())
    since = at - batch["window_start"].cast(pa.int64()).to_numpy()[row]
    # windows stand behind one another on one time line, too far apart to reach each other
    place = row * (4 * span_us) + since
    order = np.argsort(place, kind="stable")
    place, failures = place[order], np.cumsum([0, *failed[order]])
    first, end = np.searchsorted(place, place - span_us, "left"), np.searchsorted(place, place, "right")
    n, bad = end - first, failures[end] - failures[first]
    hit = np.flatnonzero((since[order] >= span_us) & (n >= min_calls) & (bad > max_rate * n))
    found = order[hit]
    bursts = pa.StructArray.from_arrays(
        [*map(pa.array, (at[found], call_id[found], n[hit], bad[hit]))],
        names=["at", "call_id", "window_calls", "window_failures"])
    offsets = np.searchsorted(row[found], np.arange(batch.num_rows + 1)).astype(np.int32)
    return pa.record_batch([batch["cluster_id"], batch["app"], batch["window_start"],
                            pa.ListArray.from_arrays(pa.array(offsets), bursts)],
                           names=["cluster_id", "app", "window_start", "bursts"])
