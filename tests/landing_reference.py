"""A plain-Python reading of landing files, written from the loading rules,
used to check the Spark loaders file by file."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import re

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
TIMESTAMP = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:[.]([0-9]{1,6}))?")
NULL_TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
INPUTS = {"pharmacies": re.compile(r"pharmacies/[^/]+\.csv"), "claims": re.compile(r"claims/[^/]+\.json"),
          "reverts": re.compile(r"reverts/[^/]+\.json")}
COLUMNS = {"pharmacies": ("chain", "npi"), "claims": ("id", "npi", "ndc", "price", "quantity", "timestamp"),
           "reverts": ("id", "claim_id", "timestamp")}


class Num(str):
    """A JSON number, kept as its literal text."""


def dataset_of(path):
    for name, pattern in INPUTS.items():
        if pattern.fullmatch(path):
            return name
    return None


def _reject(_):
    raise ValueError("not JSON")


def parse_json_array(body):
    if body == "":
        return None
    try:
        doc = json.loads(body, parse_int=Num, parse_float=Num, parse_constant=_reject)
    except ValueError:
        return None
    return doc if isinstance(doc, list) else None


def number(v):
    if isinstance(v, Num):
        x = float(v)
    elif isinstance(v, str) and NUMBER.fullmatch(v):
        x = float(v)
    else:
        return None
    return x if math.isfinite(x) else None


def timestamp(v):
    if not isinstance(v, str) or isinstance(v, Num):
        return None
    m = TIMESTAMP.fullmatch(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def text(v):
    return str(v) if isinstance(v, str) else None


def json_record(dataset, element):
    if not isinstance(element, dict):
        return None
    if dataset == "claims":
        rec = (text(element.get("id")), text(element.get("npi")), text(element.get("ndc")),
               number(element.get("price")), number(element.get("quantity")), timestamp(element.get("timestamp")))
    else:
        rec = (text(element.get("id")), text(element.get("claim_id")), timestamp(element.get("timestamp")))
    return rec if all(x is not None for x in rec) else None


def parse_csv(body):
    """(header, rows) or None when unreadable."""
    if body == "":
        return None
    lines = re.split(r"\r?\n", re.sub(r"\r?\n\Z", "", body, count=1))
    rows = [next(csv.reader([line])) if line else [""] for line in lines]
    header, data = rows[0], rows[1:]
    if any(len(r) > len(header) for r in data):
        return None
    return header, data


def csv_record(header, row):
    out = []
    for c in ("chain", "npi"):
        v = row[header.index(c)] if c in header and header.index(c) < len(row) else None
        out.append(None if v is None or v in NULL_TOKENS else v)
    return tuple(out) if all(x is not None for x in out) else None


def read_landing(files):
    """files: iterable of (path, body). Returns dict of result lists."""
    out = {"claims": [], "reverts": [], "pharmacies": [], "skipped": [], "quality": [], "missing": []}
    for path, body in files:
        dataset = dataset_of(path)
        if dataset is None:
            continue
        if dataset == "pharmacies":
            parsed = parse_csv(body)
            if parsed is None:
                out["skipped"].append((path, dataset))
                continue
            header, data = parsed
            kept = 0
            for i, row in enumerate(data):
                rec = csv_record(header, row)
                if rec is not None:
                    out["pharmacies"].append((path, i, *rec))
                    kept += 1
            out["quality"].append((path, dataset, len(data), kept, len(data) - kept))
            out["missing"] += [(path, dataset, c) for c in COLUMNS[dataset] if c not in header]
            continue
        doc = parse_json_array(body)
        if doc is None:
            out["skipped"].append((path, dataset))
            continue
        kept = 0
        for pos, element in enumerate(doc):
            rec = json_record(dataset, element)
            if rec is not None:
                out[dataset].append((path, pos, *rec))
                kept += 1
        out["quality"].append((path, dataset, len(doc), kept, len(doc) - kept))
        keys = set().union(*[e.keys() for e in doc if isinstance(e, dict)])
        out["missing"] += [(path, dataset, c) for c in COLUMNS[dataset] if c not in keys]
    return out
