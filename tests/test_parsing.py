"""Value and year reading against the reference SQL's regular expressions, on random text."""

from __future__ import annotations

import random

import duckdb

from isotherm.functions import read_value, read_year
from isotherm.plans.sql_parts import value_sql, year_sql
from tests.support import normalized

TRICKY = [
    "", " ", "5", "-0", "+5", "1e7", "1E-3", "1.", ".5", "+.5", "-.5e+2", ".", "e5", "1e", "1e+", "--3",
    "1-", " 12 ", "\t12\r", "\x0012\x1f", "1 2", "12..5", "1O5", "N/A", "abc", "9999x", "#VALUE!",
    "NaN", "+NaN", "-NaN", " NaN ", "nan", "NAN", "NaNa", "aN", "N", "Infinity", "-Infinity", "inf",
    "1d", "1f", "1.5D", "0x1p3", "0x10", "\u00855", "5\u0085", " 5", "　5", "1" * 400,
    "1.5d", "1.5F", "-2.f", "1dd", "1fd", "d", "0x1.8p1", "-0X.8P+2f", "0x1.8", "0xp1", "0x1p", "+Infinity", " Infinity\r",
    "infinity", "INFINITY", "Infinityd", "NaNd", "-inf", "+nan", "NaN nan", "0xApn",
    "1e400", "-1e400", "4.9e-324", "0000.0000", "1_000", "١٢", "+-1", "e", "E", "Na",
]
ALPHABET = "0123456789.+-eENan \t\rxpIfd,"


def _random_values(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 7))) for _ in range(n)]


def test_value_reading_matches_reference_syntax(spark):
    values = TRICKY + _random_values(11, 20000)
    got = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").select(
        "i", read_value("v").alias("x")
    ).collect()
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [(i, v) for i, v in enumerate(values)])
    expected = con.execute(f"SELECT i, {value_sql('v')} FROM t").fetchall()
    assert normalized(got) == normalized(expected)


def test_written_forms_of_a_value(spark):
    read = {"NaN": "NaN", "Infinity": "Infinity", "-Infinity": "-Infinity", "0x1.8p1": "3.0", "1.5d": "1.5", "1.5F": "1.5",
            "-9999": "-9999.0", " 12\r": "12.0", "0x1.8": None, "abc": None, "1O5": None, "inf": None, "nan": None, "": None}
    rows = spark.createDataFrame(list(read.items()), "v string, expected string")
    assert rows.where(~read_value("v").cast("string").eqNullSafe(rows.expected)).collect() == []


def test_year_reading_matches_reference_syntax(spark):
    rng = random.Random(5)
    dates = ["18800101", "1880-01-01", "+880", "-880", "188", "", "0x1F", "2O23", " 188", "١٨٨٠0101",
             "00990101", "+-88", "++88",
             "188\r", "188\n", "88\r\n1", "1880\r\n"]
    dates += ["".join(rng.choice("0123456789+- x\r\n") for _ in range(rng.randint(0, 6))) for _ in range(5000)]
    got = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "i int, d string").select(
        "i", read_year("d").alias("y")
    ).collect()
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, d VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [(i, d) for i, d in enumerate(dates)])
    expected = con.execute(f"SELECT i, {year_sql('d')} FROM t").fetchall()
    assert normalized(got) == normalized(expected)
