"""YAML parsing that runs inside tasks, one document per row.

``mapInPandas`` hands each task Arrow batches of rows; every document is
parsed once with PyYAML's safe loader where its row lives, and the results
go back to Spark as ordinary rows. Nothing is gathered on the driver.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
import yaml


class TextKeyLoader(yaml.SafeLoader):
    """Reads mapping keys as the text they are written as: ``on`` is no boolean."""

    def construct_object(self, node, deep=False):
        if isinstance(node, yaml.MappingNode):
            self.flatten_mapping(node)
            for key, _ in node.value:
                if isinstance(key, yaml.ScalarNode):
                    key.tag = "tag:yaml.org,2002:str"
        return super().construct_object(node, deep)


#: What a text that is no valid YAML document raises: besides syntax errors,
#: impossible dates and numbers, keys that are collections, and endless nesting.
PARSE_ERRORS = (yaml.YAMLError, ValueError, TypeError, OverflowError, RecursionError)


def parse(text: str):
    """The first document of ``text``."""
    return yaml.load(text, Loader=TextKeyLoader)


def _scalar_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (_dt.date, _dt.datetime)):
        return value.isoformat()
    return str(value)


def _escape(segment) -> str:
    return str(segment).replace("~", "~0").replace("/", "~1")


def leaves(doc, prefix: str = ""):
    """(JSON pointer, scalar text) for every scalar leaf of a parsed document;
    empty maps and lists have no leaf."""
    if isinstance(doc, dict):
        for k, v in doc.items():
            yield from leaves(v, f"{prefix}/{_escape(k)}")
    elif isinstance(doc, list):
        for i, v in enumerate(doc):
            yield from leaves(v, f"{prefix}/{i}")
    else:
        yield prefix, _scalar_text(doc)


def flatten_batches(batches: Iterator[pd.DataFrame], text_col: str,
                    key_cols: list[str], read: Callable[[str], object] | None = None,
                    ) -> Iterator[pd.DataFrame]:
    """Rows of ``key_cols`` + path, value, error: one per leaf, or one error
    row when ``read`` (by default the YAML parser) cannot read the text."""
    for pdf in batches:
        out = {c: [] for c in key_cols}
        out.update(path=[], value=[], error=[])
        keys = pdf[key_cols].to_dict("records")
        for key, text in zip(keys, pdf[text_col]):
            try:
                rows = list(leaves((read or parse)(text))) if text is not None else []
                err = None
            except PARSE_ERRORS as exc:
                rows, err = [(None, None)], f"{type(exc).__name__}: {exc}"
            for path, value in rows:
                for c in key_cols:
                    out[c].append(key[c])
                out["path"].append(path)
                out["value"].append(value)
                out["error"].append(err)
        yield pd.DataFrame(out)


def split_documents(content: str | None) -> list[str]:
    """The non-blank documents of a multi-document YAML text, split at lines
    that are exactly ``---``."""
    if content is None:
        return []
    docs, current = [], []
    for line in content.split("\n"):
        if line == "---":
            docs.append("\n".join(current))
            current = []
        else:
            current.append(line)
    docs.append("\n".join(current))
    return [d for d in docs if d.strip()]


def _json_default(value):
    if isinstance(value, (_dt.date, _dt.datetime)):
        return value.isoformat()
    return str(value)


def _text(value) -> str | None:
    return None if value is None else str(value)


def parse_manifest(text: str) -> dict:
    """kind, namespace, name, JSON body, ok and error of one document."""
    bad = {"kind": None, "namespace": None, "name": None, "body": None, "ok": False}
    try:
        doc = parse(text)
        body = json.dumps(doc, default=_json_default, sort_keys=True)
    except PARSE_ERRORS as exc:
        return {**bad, "error": f"{type(exc).__name__}: {exc}"}
    if not isinstance(doc, dict):
        return {**bad, "error": f"document is a {type(doc).__name__}, not a mapping"}
    if doc.get("kind") is None:
        return {**bad, "error": "document has no kind"}
    meta = doc.get("metadata") if isinstance(doc.get("metadata"), dict) else {}
    return {"kind": _text(doc.get("kind")), "namespace": _text(meta.get("namespace")),
            "name": _text(meta.get("name")),
            "body": body, "ok": True,
            "error": None}


def manifest_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file_id", "doc_index", "kind", "namespace", "name", "body", "ok", "error"]
    for pdf in batches:
        out = {c: [] for c in cols}
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            for i, doc in enumerate(split_documents(content)):
                row = parse_manifest(doc)
                out["file_id"].append(file_id)
                out["doc_index"].append(i)
                for c in cols[2:]:
                    out[c].append(row[c])
        yield pd.DataFrame(out, columns=cols)
