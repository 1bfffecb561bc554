"""A plain-Python reading of uploaded CSV lines, to check the Spark parser against.

Uses the standard library's csv module per line, so it shares no code
with the regular expressions of the library.
"""

from __future__ import annotations

import csv
import re

MEASURES = ("age", "spend", "recency", "frequency")
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _trim(s: str) -> str:
    return re.sub(r"^\s+|\s+$", "", s, flags=re.ASCII)


def _fields(line: str) -> list[str]:
    return next(csv.reader([line], quotechar='"', doublequote=True, strict=False)) if line else [""]


def parse(rows):
    """rows: (upload_id, file_name, line_no, line). Returns report, accepted, malformed, headers."""
    lines, names = {}, {}
    for upload_id, file_name, line_no, line in rows:
        lines[(upload_id, line_no)] = line[:-1] if line.endswith("\r") else line
        names[upload_id] = file_name
    report, accepted, malformed, headers = {}, {}, {}, []
    for upload_id in names:
        header = lines.get((upload_id, 1), "")
        if header.startswith("﻿"):
            header = header[1:]
        raw = _fields(header)
        cols = [_trim(n).lower() for n in raw]
        for i, (r, c) in enumerate(zip(raw, cols)):
            headers.append((upload_id, i + 1, r, c, cols.count(c) > 1))
        missing = [m for m in MEASURES if m not in cols]
        coll = sorted({c for c in cols if cols.count(c) > 1})
        valid = not missing and not coll
        reasons = []
        if missing:
            reasons.append("missing required columns: " + ", ".join(missing))
        if coll:
            reasons.append("duplicate columns: " + ", ".join(coll))
        data = sorted((n, l) for (u, n), l in lines.items() if u == upload_id and n > 1 and l != "")
        bad = 0
        counts = {m: [0, 0, 0] for m in MEASURES}
        for line_no, line in data if valid else []:
            f = _fields(line)
            if len(f) != len(cols):
                bad += 1
                continue
            row = dict(zip(cols, f))
            problem = False
            out = {}
            for m in MEASURES:
                v = _trim(row[m])
                counts[m][0] += 1
                if v == "":
                    counts[m][1] += 1
                    out[m] = None
                elif DECIMAL.fullmatch(v):
                    out[m] = float(v)
                else:
                    counts[m][2] += 1
                    problem = True
            if problem:
                bad += 1
                continue
            ident = row.get("customerid", row.get("id"))
            out["customerid"] = ident if ident else None
            for t in ("gender", "category", "region"):
                out[t] = row.get(t) or None
            if valid:
                accepted[(upload_id, line_no)] = out
        report[upload_id] = (names[upload_id], cols, missing, coll, valid, "; ".join(reasons) or None, len(data),
                             bad if valid else None)
        if valid:
            for m in MEASURES:
                n, e, b = counts[m]
                malformed[(upload_id, m)] = (n, e, b, n - e - b)
    return report, accepted, malformed, headers
