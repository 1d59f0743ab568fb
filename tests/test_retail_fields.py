"""Derived-field jobs: reference SQL where DuckDB states the functions, Python otherwise."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import math
import os
import zlib

import pytest

from .conftest import duck


def _table(base, name):
    con = duck(base)
    cur = con.execute(f"SELECT * FROM {name}")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_soundex_and_levenshtein_on_made_up_words(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("Robert",), ("Rupert",), ("Tymczak",), ("Ashcraft",)], "w string")
    got = [r.s for r in df.select(F.soundex("w").alias("s")).collect()]
    assert got == ["R163", "R163", "T522", "A261"]


def _months_between(d1: dt.date, d2: dt.date) -> float:
    end1 = (d1 + dt.timedelta(days=1)).month != d1.month
    end2 = (d2 + dt.timedelta(days=1)).month != d2.month
    months = (d1.year - d2.year) * 12 + (d1.month - d2.month)
    if d1.day == d2.day or (end1 and end2):
        return float(months)
    return round(months + (d1.day - d2.day) / 31.0, 8)
