"""Brute-force versions of the file jobs, written with Python's csv module.

They read whole files into memory, which is fine for the small test tables and
gives an independent check of the distributed Spark plans.
"""

from __future__ import annotations

import csv
import io

import duckdb


def files(lines_path: str) -> dict[str, list[tuple]]:
    rows = duckdb.sql(
        f"SELECT file_name, line_no, line, landed_at, sent_at FROM read_parquet('{lines_path}') "
        "ORDER BY file_name, line_no"
    ).fetchall()
    out: dict[str, list[tuple]] = {}
    for f, n, line, landed, sent in rows:
        out.setdefault(f, []).append((n, line, landed, sent))
    return out


def records(lines_path: str) -> dict[tuple[str, int], list[str]]:
    """(file_name, record_no) -> fields, for every record of every file."""
    out = {}
    for f, ls in files(lines_path).items():
        text = "\n".join(line for _, line, _, _ in ls)
        k = 0
        for rec in csv.reader(io.StringIO(text, newline="")):
            if rec == []:
                continue
            k += 1
            out[(f, k)] = rec
    return out


# ---------------------------------------------------------------------------
# Cleaning rules, one record at a time.

import math
import re

FIELDS = [
    "year", "month", "day", "hour", "minute", "second", "validity_number", "cause_code",
    "earthquake_magnitud", "deposits_num", "country", "location", "latitude", "longitude",
    "max_weater_height", "runups_num", "iida_magnitud", "intensity", "total_deaths",
    "total_missing", "total_missing_desc", "total_injuries", "total_damage",
    "total_damage_desc", "total_houses_destroyed", "total_houses_damaged",
]
TSUNAMI = {"iida_magnitud": "double", "earthquake_magnitud": "double", "intensity": "double",
           "runups_num": "int", "deposits_num": "int", "max_weater_height": "double"}
DAMAGE = {"total_deaths": "int", "total_missing": "int", "total_injuries": "int",
          "total_damage": "double", "total_houses_destroyed": "int", "total_houses_damaged": "int"}
PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


# What date parts and coordinates may hold: a decimal number, or a name of a special value.
SPACE = r"\s*"
SPECIAL = r"[+-]?(inf|infinity|nan)"
DIGITS = r"[0-9]+(_[0-9]+)*"
DECIMAL = rf"[+-]?({DIGITS}(\.({DIGITS})?)?|\.{DIGITS})([eE][+-]?{DIGITS})?"
NUMBER = re.compile(rf"{SPACE}(?P<number>{DECIMAL}|(?i:{SPECIAL})){SPACE}")


def lenient_float(field: str) -> float:
    """The field's number by the grammar above; anything else counts as 0."""
    found = NUMBER.fullmatch(field)
    return float(found["number"].replace("_", "")) if found else 0.0


def cleaned(field: str) -> str:
    """Without white space at its ends, in lower case."""
    return field.strip().lower()


def measure(s: str, kind: str):
    """(value, reason) of one measure field."""
    if s == "" or s.lower() == "null":
        return None, None
    if not PLAIN.fullmatch(s):
        return None, "measure_text"
    v = float(s)
    if math.isinf(v):
        return None, "int_range" if kind == "int" else "measure_text"
    if kind == "int":
        if not (-2**31 - 1 < v < 2**31):
            return None, "int_range"
        return int(v), None
    return v, None


def event(rec: dict):
    """(cleaned event columns, findings) of one 26-field record."""
    out, bad = {}, []
    for n in ["year", "month", "day", "minute", "second"]:
        v = lenient_float(rec[n])
        if math.isnan(v) or math.isinf(v):
            bad.append((n, "non_finite"))
        elif not (-2**31 - 1 < v < 2**31):
            bad.append((n, "int_range"))
        else:
            out[n] = int(v)
    out["hour"] = None
    for n in ["latitude", "longitude"]:
        v = lenient_float(rec[n])
        if math.isnan(v) or math.isinf(v):
            bad.append((n, "non_finite"))
        out[n] = v
    for n in ["cause_code", "country", "location"]:
        out[n] = cleaned(rec[n])
        if len(out[n]) > 250:
            bad.append((n, "too_long"))
    return out, bad


def measures(rec: dict, spec: dict):
    out, bad = {}, []
    for n, kind in spec.items():
        v, why = measure(rec[n], kind)
        out[n] = v
        if why:
            bad.append((n, why))
    return out, bad


def load(lines_path: str, start: dict[str, list[tuple]]) -> tuple[dict, list]:
    """Expected tables and load log after loading every file into ``start``.

    ``start`` maps event/tsunami/damage to their stored rows (id first).
    """
    recs = records(lines_path)
    fl = files(lines_path)
    order = sorted(fl, key=lambda f: (min(x[2] for x in fl[f]), f))
    tables = {k: list(v) for k, v in start.items()}
    base = {k: max([r[0] for r in v], default=0) for k, v in start.items()}
    log = []
    for f in order:
        data = sorted((k[1], v) for k, v in recs.items() if k[0] == f and k[1] > 2)
        ok = True
        cleaned = []
        for _, fields in data:
            if len(fields) != 26:
                ok = False
                continue
            rec = dict(zip(FIELDS, fields))
            ev, b1 = event(rec)
            ts, b2 = measures(rec, TSUNAMI)
            dm, b3 = measures(rec, DAMAGE)
            if b1 or b2 or b3:
                ok = False
            dm["total_missing_desc"] = rec["total_missing_desc"]
            dm["total_damage_desc"] = rec["total_damage_desc"]
            cleaned.append((ev, ts, dm))
        if not ok:
            log.append((f, "rejected", len(data), None, None))
            continue
        first = base["event"] + 1
        for ev, ts, dm in cleaned:
            for k in base:
                base[k] += 1
            tables["event"].append((base["event"], ev["year"], ev["month"], ev["day"], None,
                                    ev["minute"], ev["second"], ev["cause_code"], ev["latitude"],
                                    ev["longitude"], ev["country"], ev["location"]))
            tables["tsunami"].append((base["tsunami"], ts["iida_magnitud"], ts["earthquake_magnitud"],
                                      ts["intensity"], ts["runups_num"], ts["deposits_num"],
                                      ts["max_weater_height"], base["event"]))
            tables["damage"].append((base["damage"], dm["total_deaths"], dm["total_missing"],
                                     dm["total_missing_desc"], dm["total_injuries"], dm["total_damage"],
                                     dm["total_damage_desc"], dm["total_houses_destroyed"],
                                     dm["total_houses_damaged"], base["tsunami"]))
        log.append((f, "loaded", len(data), first if data else None, base["event"] if data else None))
    return tables, log
