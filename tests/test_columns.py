"""Column rules on small invented rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from dockflow.functions import columns as C


def test_name_part(spark):
    df = spark.createDataFrame([("007-QUAI",), ("GARE",), ("07 - SAINT-LUC",), (None,), ("00017 - PARVIS ",)], "n string")
    got = [r[0] for r in df.select(C.name_part(F.col("n"))).collect()]
    assert got == ["QUAI", "", " SAINT", None, " PARVIS "]


def test_integer_text_and_key(spark):
    df = spark.createDataFrame([("007",), ("8",), (None,), ("x1",)], "n string")
    got = [r[0] for r in df.select(C.station_key("2", C.integer_text(F.col("n")))).collect()]
    assert got == ["2-7", "2-8", None, None]


def test_statuses(spark):
    df = spark.createDataFrame([("OPEN", "1"), ("CLOSED", "0"), ("WORKS", "true"), ("open", "false"),
                                (None, "2"), ("OPEN", None)], "s string, f string")
    rows = df.select(C.status_from_text(F.col("s")), C.status_from_flag(F.col("f"))).collect()
    assert [tuple(r) for r in rows] == [("OUI", "OUI"), ("NON", "NON"), ("WORKS", "OUI"), ("open", "NON"),
                                        (None, None), ("OUI", None)]


def test_dates_ignore_offsets_and_zones(spark):
    df = spark.createDataFrame([("2024-03-02T00:30:00+01:00", 1709335800), ("2024-01-01T23:59:59Z", None),
                                (None, 0), ("junk", 86399)], "t string, e long")
    for zone in ("UTC", "Europe/Paris", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = df.select(C.text_date(F.col("t")), C.epoch_utc_date(F.col("e"))).collect()
        assert [tuple(r) for r in rows] == [
            (dt.date(2024, 3, 2), dt.date(2024, 3, 1)), (dt.date(2024, 1, 1), None),
            (None, dt.date(1970, 1, 1)), (None, dt.date(1970, 1, 1))]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_epoch_to_iso_any_zone(spark):
    df = spark.createDataFrame([(1709335800,), (None,)], "e long")
    for zone in ("UTC", "Europe/Paris", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(C.epoch_to_iso(F.col("e"))).collect()]
        assert got == ["2024-03-01T23:30:00+00:00", None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_valid_city_code(spark):
    df = spark.createDataFrame([("75056",), ("0",), ("00000",), (None,), ("2A004",), ("99999",)], "c string")
    got = [r[0] for r in df.select(C.valid_city_code(F.col("c"))).collect()]
    assert got == [True, False, False, False, True, True]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (4.0555,), (None,)], "x double")
    got = [r[0] for r in df.select(C.round_half_even_2(F.col("x"))).collect()]
    assert got == [0.12, 1.01, 4.06, None]
