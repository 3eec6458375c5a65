import datetime as dt

from pyspark.sql import functions as F

from searchlake.functions.rules import (classify_device, classify_isp, classify_network, fill_guest_id,
                                        flag_paid, time_slot)


def column(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r.r for r in df.select(expr(F.col("x")).alias("r")).collect()]


def test_device(spark):
    got = column(spark, classify_device, ["iOS", "SmartTV-Android", "x-ottbox", "web-smart", "web", "android-tv", None])
    assert got == ["mobile", "smarttv", "ottbox", "smarttv", "web", "others", "others"]


def test_network(spark):
    got = column(spark, classify_network, ["WIFI", "cab", "WWAN", "usb-tethering", "no_internet", "2g", None])
    assert got == ["wifi", "ethernet", "cellular", "tethering", "no_internet", "others", "others"]


def test_isp(spark):
    assert column(spark, classify_isp, ["VNPT", " fastly ", "other", None]) == \
        ["local", "international", "unknown", "unknown"]


def test_paid_flag(spark):
    assert column(spark, flag_paid, [" GiftCode ", "direct", ""]) == [0, 1, 1]


def test_guest_fill(spark):
    assert column(spark, fill_guest_id, [None, "", "007"]) == ["00000000", "00000000", "007"]


def test_time_slot(spark):
    hours = [0, 1, 4, 5, 12, 13, 20, 21]
    ts = [dt.datetime(2025, 3, 1, h, 30) for h in hours] + [None]
    got = column(spark, time_slot, ts, "timestamp_ntz")
    assert got == ["Night", "Late Night", "Late Night", "Early Morning", "Morning", "Afternoon", "Evening",
                   "Night", "Night"]
