"""Scalar expressions: elapsed days, risk bands, the segment grid, money rounding, keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freguesia.functions.dates import elapsed_days
from freguesia.functions.labels import email_key, risk_band, rfm_segment, state_key
from freguesia.functions.money import line_amount


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "start, as_of, days",
    [
        ("2024-01-01 23:00:00", "2024-02-01 01:00:00", 30),
        ("2024-01-02 12:00:00", "2024-01-01 00:00:00", -1),
        ("2024-05-30 13:00:00", "2024-06-30 12:00:00", 30),
        ("2024-05-30 12:00:00", "2024-06-30 12:00:00", 31),
    ],
)
def test_elapsed_days_truncates_whole_periods(spark, start, as_of, days):
    assert one(spark, elapsed_days("t", as_of), "t timestamp_ntz", (dt.datetime.fromisoformat(start),)) == days


def test_risk_band_edges(spark):
    rows = spark.createDataFrame([(0.0,), (0.3,), (0.30000001,), (0.6,), (1.0,), (None,)], "p double")
    got = [r["b"] for r in rows.select(risk_band("p").alias("b")).collect()]
    assert got == [None, "Baixo Risco", "Medio Risco", "Medio Risco", "Alto Risco", None]


def test_segment_grid_covers_all_cells(spark):
    cells = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, 6)], "r int, f int")
    got = {(x["r"], x["f"]): x["s"] for x in cells.select("r", "f", rfm_segment("r", "f").alias("s")).collect()}
    for r in range(1, 6):
        for f in range(1, 6):
            if r >= 4 and f >= 4:
                want = "Campiao"
            elif r >= 3 and f >= 3:
                want = "Cliente Fiel"
            elif r >= 4:
                want = "Cliente Recente"
            elif r <= 2 and f >= 3:
                want = "Em Risco"
            elif r <= 2:
                want = "Perdido"
            else:
                want = "Potencial"
            assert got[(r, f)] == want


def test_line_amount_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125, 1), (-0.125, 1), (19.99, 3)], "p double, q bigint")
    got = [float(r["a"]) for r in df.select(line_amount("p", "q").alias("a")).collect()]
    assert got == [0.13, -0.13, 59.97]


def test_keys_ignore_case_and_surrounding_space(spark):
    df = spark.createDataFrame([("  Ana@Mail.TEST ", " sp "), ("", "  "), (None, None)], "e string, s string")
    got = [(r["e"], r["s"]) for r in df.select(email_key("e").alias("e"), state_key("s").alias("s")).collect()]
    assert got == [("ana@mail.test", "SP"), (None, None), (None, None)]


def test_calendar_starts_ignore_the_session_time_zone(spark):
    from freguesia.functions.dates import day_start, month_start

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # Midnight did not exist in this zone on 2018-11-04 (clocks jumped to 01:00).
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([(dt.datetime(2018, 11, 4, 0, 30),)], "t timestamp_ntz")
        row = df.select(day_start("t").alias("d"), month_start("t").alias("m")).first()
        assert (row["d"], row["m"]) == (dt.datetime(2018, 11, 4), dt.datetime(2018, 11, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
