import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oplake.functions import time as tz

UTC = dt.timezone.utc


def test_local_time_is_independent_of_session_zone(spark):
    ts = dt.datetime(2024, 3, 31, 0, 30, tzinfo=UTC)  # Paris moves to summer time at 01:00 UTC
    df = spark.createDataFrame([(ts, "Europe/Paris"), (ts + dt.timedelta(hours=1), "Europe/Paris"), (ts, None)],
                               "ts timestamp, zone string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(tz.local_time("ts", F.col("zone"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 3, 31, 3, 30), None]


def test_month_and_weekdays_at_plus_five(spark):
    ts = dt.datetime(2024, 5, 31, 19, 0, tzinfo=UTC)  # Saturday 1 June 00:00 at +05
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    row = df.select(tz.month_key("ts"), tz.iso_weekday("ts"), tz.day_of_week("ts")).first()
    assert tuple(row) == ("2024_06", 6, 6)


def test_log_header_instant(spark):
    df = spark.createDataFrame([("2024-03-02 11:46:44.133", "+05"), ("2024-03-02 01:00:00.000", "-03")],
                               "t string, o string")
    got = [r[0] for r in df.select(tz.instant_from_local_text("t", "o")).collect()]
    assert [g.astimezone(UTC) for g in got] == [dt.datetime(2024, 3, 2, 6, 46, 44, 133000, tzinfo=UTC),
                                                 dt.datetime(2024, 3, 2, 4, 0, tzinfo=UTC)]
