"""The streaming jobs on a small landing folder built here (the report rows are made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gustline.sources import layers
from gustline.streaming.hourly import add_to_hours, classify, current_hours, partial_hours, start_station_hourly
from gustline.streaming.ingest import start_bronze_ingest
from gustline.streaming.sources import report_stream

COLS = ("source_file", "line_no", "station", "date", "source", "latitude", "longitude", "elevation", "name",
        "report_type", "call_sign", "quality_control", "wnd", "cig", "vis", "tmp", "dew", "slp", "rem", "aa1",
        "ga1", "oc1", "ingested_at")
SCHEMA = ", ".join(f"{c} {'long' if c == 'line_no' else 'timestamp' if c == 'ingested_at' else 'string'}" for c in COLS)


def report(line, date, wnd, arrived):
    values = dict(source_file="archive/2019/S1.csv", line_no=line, station="S1", date=date, source="4",
                  latitude="31.0", longitude="-100.0", elevation="10.0", name="SITE, TX US", report_type="FM-15",
                  call_sign=None, quality_control="V020", wnd=wnd, cig="22000,1,M,N", vis="016093,1,N,1",
                  tmp="+0100,1", dew="+0050,1", slp="10132,1", rem=None, aa1=None, ga1=None, oc1=None,
                  ingested_at=arrived)
    return tuple(values[c] for c in COLS)


UTC = dt.timezone.utc
BATCHES = [
    [report(1, "2019-06-01T10:05:00", "090,1,N,0050,1", dt.datetime(2019, 6, 1, 11, tzinfo=UTC)),
     report(2, "2019-06-01T10:40:00", "270,1,N,0070,1", dt.datetime(2019, 6, 1, 11, tzinfo=UTC)),
     report(3, "bad-date", "090,1,N,0050,1", dt.datetime(2019, 6, 1, 11, tzinfo=UTC))],
    [report(4, "2019-06-09T12:00:00", "180,1,N,0030,1", dt.datetime(2019, 6, 9, 13, tzinfo=UTC)),
     # arrives eight days after its report time: late, must not change 2019-06-01 10:00
     report(5, "2019-06-01T10:50:00", "090,1,N,0500,1", dt.datetime(2019, 6, 9, 13, tzinfo=UTC))],
]


def land(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)


def test_bronze_stream_restarts_without_loss_or_duplicates(spark, tmp_path):
    landing, bronze, ckpt = str(tmp_path / "landing"), str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    for rows in BATCHES:
        land(spark, landing, rows)
        start_bronze_ingest(report_stream(spark, landing, schema), bronze, ckpt).awaitTermination()
    out = layers.read_layer(spark, bronze, layers.BRONZE_SCHEMA)
    assert out.count() == sum(len(b) for b in BATCHES)
    assert out.where(F.col("obs_ts").isNull()).count() == 1


def test_hourly_stream_keeps_late_rows_out_of_their_hour(spark, tmp_path):
    paths = {k: str(tmp_path / k) for k in ("landing", "hours", "late", "ckpt")}
    schema = spark.createDataFrame([], SCHEMA).schema
    master = spark.createDataFrame(
        [("S1", "SITE", "TX", 31.0, -100.0, 10.0)],
        "station_id string, station_name string, state string, latitude double, longitude double, elevation_m double")
    for rows in BATCHES:
        land(spark, paths["landing"], rows)
        for q in start_station_hourly(report_stream(spark, paths["landing"], schema), master,
                                      paths["hours"], paths["late"], paths["ckpt"]):
            q.awaitTermination()
    hours = {r["hour_ts"]: r for r in current_hours(spark, paths["hours"]).collect()}
    first = hours[dt.datetime(2019, 6, 1, 10)]
    assert first["n_obs"] == 2 and first["wind_speed_ms"] == 6.0 and first["max_wind_speed_ms"] == 7.0
    assert first["wind_direction_deg"] is None  # 90 and 270 degrees cancel
    assert hours[dt.datetime(2019, 6, 9, 12)]["wind_speed_ms"] == 3.0
    late = spark.read.parquet(paths["late"]).collect()
    assert len(late) == 1 and late[0]["wind_speed_ms"] == 50.0


def test_open_hours_stay_bounded_and_no_on_time_report_is_lost(spark, tmp_path):
    hours = str(tmp_path / "hours")
    start = dt.datetime(2019, 6, 1, 12)
    master = spark.createDataFrame([("S1", "TX")], "station_id string, state string")

    def batch(number, *times):
        """Made-up reports of the given times that arrive on day ``number`` of the stream."""
        arrived = (start + dt.timedelta(days=number, hours=1)).replace(tzinfo=UTC)
        rows = [report(1, f"{t:%Y-%m-%dT%H:%M:%S}", "090,1,N,0050,1", arrived) for t in times]
        timed = classify(spark.createDataFrame(rows, SCHEMA))
        add_to_hours(partial_hours(timed.where("NOT late").drop("late"), master), hours, number)

    def open_hours(number):
        return spark.read.parquet(f"{hours}/open_{number % 2}").count()

    future = start + dt.timedelta(days=400)
    batch(0, start, future)
    sizes = []
    for day in range(1, 14):
        batch(day, start + dt.timedelta(days=day))
        sizes.append(open_hours(day))
    assert max(sizes) <= 11 and sizes[-1] == sizes[-2] == sizes[-3]
    batch(13, start + dt.timedelta(days=13))  # the same batch once more, as after a stop
    assert open_hours(13) == sizes[-1]
    found = {r["hour_ts"]: r["n_obs"] for r in current_hours(spark, hours).collect()}
    assert found == {**{start + dt.timedelta(days=d): 1 for d in range(14)}, future: 1}
    # A file that lands late brings a report that was on time when it arrived.
    straggler = (start + dt.timedelta(hours=2)).replace(tzinfo=UTC)
    rows = spark.createDataFrame([report(2, f"{start:%Y-%m-%dT%H:%M:%S}", "090,1,N,0070,1", straggler)], SCHEMA)
    add_to_hours(partial_hours(classify(rows).drop("late"), master), hours, 14)
    first = current_hours(spark, hours).where(F.col("hour_ts") == F.lit(start)).first()
    assert (first["n_obs"], first["wind_speed_ms"]) == (2, 6.0)
