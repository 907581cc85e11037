"""Clock and date expressions against plain Python on generated values."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from urbanpulse.functions import clock_seconds, parse_day_month_year, wrapped_delay_s

clock = st.tuples(st.integers(0, 23), st.integers(0, 59), st.integers(0, 59)).map(
    lambda t: f"{t[0]:02d}:{t[1]:02d}:{t[2]:02d}")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(clock, clock), min_size=1, max_size=60))
def test_clock_seconds_and_wrapped_delay(spark, pairs):
    df = spark.createDataFrame(pairs, "e string, s string")
    got = df.select(clock_seconds("e").alias("e_s"),
                    wrapped_delay_s("e", "s").alias("d")).collect()

    def secs(t):
        h, m, s = map(int, t.split(":"))
        return h * 3600 + m * 60 + s

    for (e, s), row in zip(pairs, got):
        assert row.e_s == secs(e)
        assert row.d == (secs(e) - secs(s) + 43200) % 86400 - 43200


def test_malformed_clock_text_is_null(spark):
    values = ["", "7:05:00", "ab:cd:ef", "12:00", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    assert [r[0] for r in df.select(clock_seconds("t")).collect()] == [None] * len(values)


def test_day_month_year_dates(spark):
    values = ["1/9/2016", "01/09/2016", "31/09/2016", "29/02/2020", "29/02/2019", "1/1/16", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_day_month_year("t")).collect()]
    assert got == [dt.date(2016, 9, 1), dt.date(2016, 9, 1), None, dt.date(2020, 2, 29), None,
                   None, None]
