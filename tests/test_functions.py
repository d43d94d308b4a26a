"""Column functions: strip, ASCII-only pattern search, amount parsing, exact formatting."""

from __future__ import annotations

import random
import struct

from pyspark.sql import functions as F

from officeflow.functions.numbers import fixed_grouped, fixed_plain, parse_amount
from officeflow.functions.text import contains_term, strip_ws


def _one_col(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_strip_removes_unicode_white_space_and_separators(spark):
    values = ["\t a b \n", "\xa012.5 ", "　x　", "\x1cq\x1f", "", None, "​z"]
    got = [r[0] for r in _one_col(spark, values, "string").select(strip_ws("x")).collect()]
    expected = [v.strip() if v is not None else None for v in values]
    assert got == expected


def test_parse_accepts_plain_finite_numbers_only(spark):
    accepted = ["+.5", "5.", "1e3", " 12.5 ", "\t-1e3\xa0", "-0", "2.5E-1", "007"]
    rejected = ["", None, "abc", "1,5", "1 000.00", "1d", "0x1p3", "nan", "inf", "-inf",
                "1_000", "1e999", "١٢٣", "e5", "+-1", "--5", ".", "1e", "$40"]
    df = _one_col(spark, accepted + rejected, "string")
    got = [r[0] for r in df.select(parse_amount("x")).collect()]
    assert got[:len(accepted)] == [float(v.strip()) for v in accepted]
    assert all(v is None for v in got[len(accepted):])
    neg_zero = df.select(parse_amount("x").alias("v")).collect()[5]["v"]
    assert str(neg_zero) == "-0.0"


def _python_grouped(x: float, digits: int = 2) -> str:
    return f"{x:,.{digits}f}".replace(",", " ")


def test_formatting_matches_exact_binary_rounding(spark):
    rng = random.Random(7)
    values = [2.675, 0.125, 1.005, -0.001, -0.0, 0.0, 8150.0, -1000.0, 1e23, 1e15 + 0.375,
              123456789012345.67, 1e300, -1e120, 9007199254740993.0, 0.005, 0.015, 1.5e-300]
    values += [k / 8 for k in range(-40, 40)]
    for _ in range(400):
        mag = 10 ** rng.uniform(-3, 20)
        values.append(round(rng.uniform(-1, 1) * mag, rng.randint(0, 6)))
    for _ in range(100):
        bits = rng.getrandbits(64)
        x = struct.unpack("<d", struct.pack("<Q", bits))[0]
        if x == x and abs(x) != float("inf"):
            values.append(x)
    df = _one_col(spark, values, "double")
    rows = df.select(fixed_plain("x").alias("p"), fixed_grouped("x").alias("g"),
                     fixed_plain("x", 0).alias("p0"), fixed_plain("x", 1).alias("p1"),
                     fixed_plain("x", 3).alias("p3")).collect()
    for x, r in zip(values, rows):
        assert r["p"] == "%.2f" % x, x
        assert r["g"] == _python_grouped(x), x
        assert r["p0"] == "%.0f" % x, x
        assert r["p1"] == "%.1f" % x, x
        assert r["p3"] == "%.3f" % x, x


def test_overflowed_values_print_like_python(spark):
    values = [float("inf"), float("-inf"), float("nan")]
    rows = _one_col(spark, values, "double").select(fixed_plain("x"), fixed_grouped("x")).collect()
    assert [tuple(r) for r in rows] == [("%.2f" % v, f"{v:,.2f}") for v in values]


def test_formatting_examples(spark):
    df = _one_col(spark, [2.675, 0.125, 1.005, -0.001, 8150.0, -1000.0], "double")
    got = [tuple(r) for r in df.select(fixed_plain("x"), fixed_grouped("x")).collect()]
    assert got == [("2.67", "2.67"), ("0.12", "0.12"), ("1.00", "1.00"), ("-0.00", "-0.00"),
                   ("8150.00", "8 150.00"), ("-1000.00", "-1 000.00")]


def test_contains_term_rules(spark):
    # Made-up names and departments for the test.
    rows = ["Иван", "иван", "IT", "it dept", "h%r", "HR", "a_b", "x\\y", None, "Ops "]
    df = _one_col(spark, rows, "string")

    def matches(term):
        pred = contains_term(F.col("x"), term)
        return [r[0] for r in df.where(pred).collect()] if pred is not None else None

    assert matches("Иван") == ["Иван"]
    assert matches("иван") == ["иван"]
    assert matches("it") == ["IT", "it dept"]
    assert matches("h_") == ["h%r", "HR"]
    assert sorted(matches("%")) == sorted([r for r in rows if r is not None])
    assert matches("\\") == ["x\\y"]
    assert matches("  ops ") == ["Ops "]
    assert matches("   ") is None


def test_command_line_lists_every_job(capsys):
    from officeflow.__main__ import main
    from officeflow.plans.catalog import JOBS

    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)
