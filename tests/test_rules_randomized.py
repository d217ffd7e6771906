"""Randomized checks of the text rules against plain-Python statements of
the same rules, over generated strings with odd characters."""

import math
import random
import re

from pyspark.sql import functions as F

from folioscope.functions import book_key, canonical_publisher, clean_isbn, extract_country, num, to_count

PIECES = ["0", "1", "7", "9", "x", "X", "-", " ", "\t", "\u00a0", "\u2003", " ", ".", "e", "E", "+", ",", "ß", "é",
          "NaN", "inf", "12", "978", "ab", '"', "/", "penguin", "Harper", "RANDOM HOUSE", "randomhouse"]


def strings(n, seed):
    rng = random.Random(seed)
    out = [None, "", " ", "\t"]
    for _ in range(n):
        out.append("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 8))))
    return out


def py_strip(s):
    # Unicode white space as Java's (?U)\s defines it.
    ws = "\t\n\u000b\f\r \u0085\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200b)) + "\u2028\u2029\u202f\u205f\u3000"
    return s.strip(ws)


def py_num(s):
    if s is None:
        return None
    t = py_strip(s)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_clean(s):
    if s is None:
        return None
    t = re.sub(r"[^A-Z0-9]", "", s.upper())
    return t if len(t) in (10, 13) else None


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return {r["i"]: r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).collect()}


def test_num_matches_python(spark):
    values = strings(400, 1)
    got = run(spark, values, num)
    for i, v in enumerate(values):
        assert got[i] == py_num(v), v


def test_count_matches_python(spark):
    values = strings(300, 2)
    got = run(spark, values, to_count)
    for i, v in enumerate(values):
        x = py_num(v)
        want = int(x) if x is not None and -2 ** 63 <= int(x) < 2 ** 63 else 0
        assert got[i] == want, v


def test_clean_isbn_matches_python(spark):
    values = strings(400, 3)
    got = run(spark, values, clean_isbn)
    for i, v in enumerate(values):
        assert got[i] == py_clean(v), v


def test_composite_key_matches_python(spark):
    values = strings(200, 4)
    df = spark.createDataFrame([(i, v, w) for i, (v, w) in enumerate(zip(values, reversed(values)))],
                               "i int, t string, a string")
    got = {r["i"]: r["k"] for r in df.select("i", book_key(F.lit(None).cast("string"), "t", "a").alias("k")).collect()}
    for i, (t, a) in enumerate(zip(values, reversed(values))):
        if t is None or a is None or py_strip(t) == "" or py_strip(a) == "":
            want = None
        else:
            tt = re.sub(r"[^A-Z0-9]", "", t.upper())[:30]
            aa = re.sub(r"[^A-Z0-9]", "", a.split(",")[0].upper())[:20]
            want = f"COMP_{tt}_{aa}"
        assert got[i] == want, (t, a)


def test_publisher_and_country_match_python(spark):
    values = strings(300, 5)
    rules = [("PENGUIN",), ("BLOOMSBURY",), ("HARPER",), ("MACMILLAN",), ("ORION",), ("FABER",),
             ("RANDOM HOUSE", "RANDOMHOUSE")]
    names = ["PENGUIN", "BLOOMSBURY", "HARPERCOLLINS", "MACMILLAN", "ORION", "FABER", "RANDOM HOUSE"]
    pubs = run(spark, values, canonical_publisher)
    countries = run(spark, values, extract_country)
    for i, v in enumerate(values):
        if v is None:
            want = "Unknown"
        else:
            want = next((n for keys, n in zip(rules, names) if any(k in v.upper() for k in keys)), None)
            if want is None:
                want = py_strip(v) or None
        assert pubs[i] == want, v
        want_c = "Unknown" if v is None else py_strip(v.split(",")[-1]).upper()
        assert countries[i] == want_c, v
