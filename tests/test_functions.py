"""Column functions: title case, stripping, safe parsing, day counts."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from civicflow.functions import (
    calendar_days, elapsed_days, fill_missing, parse_day_month_year, parse_double, parse_long, parse_timestamp,
    strip, title_case,
)
from civicflow.functions.text import INNER_BREAK, WORD_BREAK

BREAKS = set('[](){}/|\\<>!?@"^#$&~_,.:;*%+-')


def title_reference(s: str) -> str:
    """Title case as plain Python: lower everything, upper-case a letter at
    the start or after whitespace or a word-break character."""
    out, start = [], True
    for ch in s.lower():
        out.append(ch.upper() if start else ch)
        start = ch.isspace() or ch in BREAKS
    return "".join(out)


def one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_title_case_breaks_at_punctuation_and_whitespace(spark):
    cases = {
        "NOISE - RESIDENTIAL": "Noise - Residential",
        "noise-street (loud)": "Noise-Street (Loud)",
        "o'neil a=b": "O'neil A=b",
        "line one\nline TWO\tthree": "Line One\nLine Two\tThree",
        "  two  spaces ": "  Two  Spaces ",
        "ÑANDU über—x’y": "Ñandu Über—x’y",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", title_case("s").alias("t")).collect()}
    assert got == cases
    assert one(spark, title_case("s"), None) is None


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aBc ÉñZ-/(.,'=\t\n_x")), max_size=25))
def test_title_case_matches_plain_python(spark, s):
    assert one(spark, title_case("s"), s) == title_reference(s)


def test_title_case_takes_the_long_way_only_for_a_letter_after_a_break(spark):
    plain = ["123 MAIN ST", "(40.71, -73.95)", "DONE. THE CREW LEFT - SEE NOTE", "O'NEIL", "São João", "A. 'B"]
    inner = ["HEAT/HOT", "(LOUD)", "a\tb", "a\u00a0b", "x.'y", "a-é", "b\u2003c", "4-4TH", "ΑΣ.'Β"]
    df = spark.createDataFrame([(v,) for v in plain + inner], "s string")
    spaced = F.regexp_replace("s", WORD_BREAK, "$1 ")
    in_full = F.regexp_replace(F.initcap(spaced), WORD_BREAK + " ", "$1")
    rows = df.select("s", F.col("s").rlike(INNER_BREAK).alias("inner"), title_case("s").alias("t"), in_full.alias("full")).collect()
    assert [r["s"] for r in rows if r["inner"]] == inner
    assert [r["t"] for r in rows] == [r["full"] for r in rows]


def test_strip_removes_all_unicode_whitespace(spark):
    assert one(spark, strip("s"), " \t\n 11201 \n") == "11201"
    assert one(spark, strip("s"), "a b") == "a b"


def test_parse_timestamp_accepts_iso_only(spark):
    assert one(spark, parse_timestamp("s"), "2024-01-05T10:00:00.000") == dt.datetime(2024, 1, 5, 10, 0)
    assert one(spark, parse_timestamp("s"), "2024-01-05 10:00:00") == dt.datetime(2024, 1, 5, 10, 0)
    assert one(spark, parse_timestamp("s"), "2024-01-05") == dt.datetime(2024, 1, 5)
    for bad in ["2024-02-30T00:00:00.000", "01/05/2024", "N/A", "", "2024", "10:00:00", "2024-01-05T24:00:00",
                None]:
        assert one(spark, parse_timestamp("s"), bad) is None, bad


def test_parse_numbers(spark):
    assert one(spark, parse_long("s"), "40000900") == 40000900
    assert one(spark, parse_long("s"), "-12") == -12
    for bad in ["SR-1", "12.7", "1e3", "", " 1", "99999999999999999999", None]:
        assert one(spark, parse_long("s"), bad) is None, bad
    assert one(spark, parse_double("s"), "45.25") == 45.25
    assert one(spark, parse_double("s"), "-1.5e2") == -150.0
    for bad in ["1d", "n/a", "", "0x1F"]:
        assert one(spark, parse_double("s"), bad) is None, bad


def test_day_month_year(spark):
    assert one(spark, parse_day_month_year("s"), "5/1/2024") == dt.datetime(2024, 1, 5)
    assert one(spark, parse_day_month_year("s"), "15/12/2023") == dt.datetime(2023, 12, 15)
    assert one(spark, parse_day_month_year("s"), "31/02/2024") is None
    assert one(spark, parse_day_month_year("s"), "2024-01-01") is None


def test_elapsed_and_calendar_days(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 9, 1))], "a timestamp, b timestamp")
    r = df.select(elapsed_days("a", "b").alias("e"), calendar_days("a", "b").alias("c")).first()
    assert (r["e"], r["c"]) == (7, 8)


def test_a_placeholder_is_title_cased_once_and_not_for_every_row(spark):
    filled = spark.createDataFrame([("north END",), (None,), ("",)], "s string").select(fill_missing("s", "not given").alias("r"))
    assert [r["r"] for r in filled.collect()] == ["North End", "Not Given", ""]
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert "Not Given" in plan and "not given" not in plan
