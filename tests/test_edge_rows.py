"""Operators on small hand-built rows covering the edge cases of the listing and the reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gustline.operators import features as ft
from gustline.operators import gold, observations as obs, profile, stations as st
from gustline.sources.station_listing import REQUIRED_COLUMNS, select_listing

LISTING_COLS = ("line_no",) + REQUIRED_COLUMNS
BASE = dict(usaf="720001", wban="12345", station_name="BASE FIELD", ctry="US", state="TX",
            lat="+31.000", lon="-100.000", elev_m="+0100.0", begin_date_raw="20000101", end_date_raw="20201231")


def listing(spark, rows):
    data = []
    for i, changes in enumerate(rows, start=1):
        r = dict(BASE, **changes)
        data.append(tuple([i] + [r[c] for c in REQUIRED_COLUMNS]))
    schema = "line_no long, " + ", ".join(f"{c} string" for c in REQUIRED_COLUMNS)
    return select_listing(spark.createDataFrame(data, schema))


def by_id(df):
    return {r["station_id"]: r for r in df.collect()}


def test_station_ids_strip_spaces_and_tabs(spark):
    out = by_id(st.load_stations(listing(spark, [dict(usaf=" 007026", wban="00123\t")])))
    assert list(out) == ["00702600123"]


def test_unlocated_and_unidentified_rows_are_dropped(spark):
    rows = [dict(usaf=None, wban="00001"), dict(usaf="A1", lat="bad"), dict(usaf="A2", lat="NaN"),
            dict(usaf="A3", lat=""), dict(usaf="A4", lon="1e5"), dict(usaf="A5")]
    out = by_id(st.load_stations(listing(spark, rows)))
    assert list(out) == ["A512345"]


def test_elevation_sentinel_is_kept_and_text_is_stripped(spark):
    rows = [dict(usaf="B1", elev_m="-0999.0", station_name="  PADDED NAME \t", state=" FL")]
    r = by_id(st.load_stations(listing(spark, rows)))["B112345"]
    assert r["elevation_m"] == -999.0
    assert r["station_name"] == "PADDED NAME"
    assert r["state"] == "FL"


def test_missing_value_tokens_become_null(spark):
    rows = [dict(usaf="C1", state="NA", station_name="N/A", ctry="null", end_date_raw="nan")]
    r = by_id(st.load_stations(listing(spark, rows)))["C112345"]
    assert r["state"] == "" and r["station_name"] is None and r["country_code"] is None
    assert r["end_date"] is None and r["end_year"] is None


def test_dates_must_be_valid_eight_digit_dates(spark):
    rows = [dict(usaf="D1", begin_date_raw="19990230"), dict(usaf="D2", begin_date_raw="2000011"),
            dict(usaf="D3", begin_date_raw="20000101")]
    out = by_id(st.load_stations(listing(spark, rows)))
    assert out["D112345"]["begin_year"] is None
    assert out["D212345"]["begin_year"] is None
    assert out["D312345"]["begin_date"] == dt.date(2000, 1, 1)


def test_master_filters(spark):
    rows = {
        "E1": {},  # kept
        "E2": dict(ctry="us"),
        "E3": dict(ctry=None),
        "E4": dict(lat="+00.000"),
        "E5": dict(state="AK"),
        "E6": dict(state=None),
        "E7": dict(state="  "),
        "E8": dict(state="NA"),
        "E9": dict(lat="+24.500", lon="-125.000"),  # kept, on the box corner
        "F1": dict(lat="+49.500", lon="-066.000"),  # kept, on the box corner
        "F2": dict(lat="+24.499"),
        "F3": dict(begin_date_raw="19990230"),
        "F4": dict(begin_date_raw="20300101", end_date_raw="19900101"),  # begin after end: kept
    }
    data = [dict(v, usaf=k) for k, v in rows.items()]
    master = by_id(st.station_master(st.load_stations(listing(spark, data))))
    assert sorted(master) == ["E112345", "E912345", "F112345", "F412345"]


def test_dedup_prefers_latest_end_then_earliest_begin_then_file_order(spark):
    rows = [
        dict(usaf="G1", end_date_raw="20101231"), dict(usaf="G1", end_date_raw="20201231", station_name="NEW"),
        dict(usaf="G2", begin_date_raw="20000101", station_name="LATE START"),
        dict(usaf="G2", begin_date_raw="19900101", station_name="EARLY START"),
        dict(usaf="G3", end_date_raw=None, station_name="UNDATED"), dict(usaf="G3", station_name="DATED"),
        dict(usaf="G4", end_date_raw="20201130", station_name="FIRST"),
        dict(usaf="G4", end_date_raw="20201231", station_name="SECOND"),
        dict(usaf="G5", station_name="OLDER", end_date_raw="20101231"),
        dict(usaf="G5", station_name="NEWER UNLOCATED", lat=None),
        dict(usaf="G6", station_name="US"), dict(usaf="G6", ctry="MX", end_date_raw="20211231"),
    ]
    loaded = by_id(st.load_stations(listing(spark, rows)))
    assert loaded["G112345"]["station_name"] == "NEW"
    assert loaded["G212345"]["station_name"] == "EARLY START"
    assert loaded["G312345"]["station_name"] == "DATED"
    assert loaded["G412345"]["station_name"] == "FIRST"
    assert loaded["G512345"]["station_name"] == "OLDER"
    assert loaded["G612345"]["country_code"] == "MX"
    master = by_id(st.station_master(st.load_stations(listing(spark, rows))))
    assert "G612345" not in master


def test_window_overlap_uses_years_inclusive(spark):
    rows = [dict(usaf="H1", begin_date_raw="19800101", end_date_raw="19951231"),
            dict(usaf="H2", begin_date_raw="19800101", end_date_raw="19941231")]
    kept = by_id(st.filter_window_overlap(st.station_master(st.load_stations(listing(spark, rows)))))
    assert list(kept) == ["H112345"]


def test_missing_listing_column_is_named(spark):
    df = spark.createDataFrame([(1, "x")], "line_no long, usaf string")
    with pytest.raises(ValueError) as err:
        select_listing(df)
    for name in REQUIRED_COLUMNS[1:]:
        assert name in str(err.value)


def test_funnel_never_rises_and_ends_at_the_master(spark):
    data = [dict(usaf=f"K{i}", ctry=c, state=s) for i, (c, s) in enumerate(
        [("US", "TX"), ("US", "AK"), ("MX", "TX"), ("US", ""), ("US", "CA")])]
    stations = st.load_stations(listing(spark, data))
    counts = [r["station_count"] for r in profile.scope_funnel(stations).collect()]
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] == st.station_master(stations).count() == 2


# ------------------------------------------------------------------ reports

REPORT_COLS = ("source_file", "line_no", "station", "date", "source", "latitude", "longitude", "elevation",
               "name", "report_type", "quality_control", "wnd", "cig", "vis", "tmp", "dew", "slp")


def reports(spark, rows):
    base = dict(source_file="archive/2019/X.csv", station="X", date="2019-06-01T12:00:00", source="4",
                latitude="31.0", longitude="-100.0", elevation="10.0", name="SITE, TX US", report_type="FM-15",
                quality_control="V020", wnd="090,1,N,0050,1", cig="22000,1,M,N", vis="016093,1,N,1",
                tmp="+0100,1", dew="+0050,1", slp="10132,1")
    data = [tuple(dict(base, line_no=i, **r)[c] for c in REPORT_COLS) for i, r in enumerate(rows)]
    schema = ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in REPORT_COLS)
    return spark.createDataFrame(data, schema)


@pytest.mark.parametrize("raw, bronze_vals, silver_vals", [
    ("045,1,N,0100,1", (45, 10.0), (45, 10.0)),
    ("324,1,H,0051,1", (324, 5.1), (324, 5.1)),
    ("999,9,N,9999,9", (None, None), (None, None)),
    ("999,9,C,0000,1", (None, 0.0), (None, 0.0)),
    ("180,1,N,0050,3", (180, 5.0), (180, None)),
    ("180,4,N,0050,4", (180, 5.0), (180, None)),
    ("400,1,N,0950,1", (400, 95.0), (None, None)),
    ("045,1", (None, None), (None, None)),
    ("", (None, None), (None, None)),
    (None, (None, None), (None, None)),
])
def test_wind_decoding_and_cleaning(spark, raw, bronze_vals, silver_vals):
    b = obs.bronze(reports(spark, [dict(wnd=raw)]))
    row = b.first()
    assert (row["wind_direction_deg"], row["wind_speed_ms"]) == bronze_vals
    clean = obs.apply_quality_flags_and_ranges(b).first()
    assert (clean["wind_direction_deg"], clean["wind_speed_ms"]) == silver_vals


@pytest.mark.parametrize("field, raw, column, bronze_val, silver_val", [
    ("tmp", "+0093,1", "temperature_c", 9.3, 9.3),
    ("tmp", "+0700,1", "temperature_c", 70.0, None),
    ("dew", "-0125,5", "dew_point_c", -12.5, -12.5),
    ("dew", "+9999,9", "dew_point_c", None, None),
    ("vis", "009999,1,9,9", "visibility_m", 9999.0, 9999.0),
    ("cig", "99999,9,9,N", "ceiling_height_m", None, None),
    ("slp", "09999,1", "sea_level_pressure_hpa", 999.9, 999.9),
    ("slp", "10132,1", "sea_level_pressure_hpa", 1013.2, 1013.2),
    ("tmp", "0093,1", "temperature_c", None, None),
])
def test_field_decoding_and_cleaning(spark, field, raw, column, bronze_val, silver_val):
    b = obs.bronze(reports(spark, [{field: raw}]))
    assert b.first()[column] == pytest.approx(bronze_val) if bronze_val is not None else b.first()[column] is None
    clean = obs.apply_quality_flags_and_ranges(b).first()[column]
    assert clean == pytest.approx(silver_val) if silver_val is not None else clean is None


@pytest.mark.parametrize("date", ["2019-13-01T00:00:00", "2019", "", None, "2019-02-29T00:00:00",
                                  "2019-01-01 00:00:00"])
def test_bad_report_times_are_null(spark, date):
    row = obs.observation_time(reports(spark, [dict(date=date)])).first()
    assert row["obs_ts"] is None and row["year"] is None


def test_missing_core_column_is_named(spark):
    with pytest.raises(ValueError, match="slp"):
        obs.bronze(reports(spark, [{}]).drop("slp"))


# -------------------------------------------------------------- time series

def hourly_rows(spark, rows):
    """Usable silver-like rows: (station, report time text, speed, direction)."""
    data = [(s, dt.datetime.fromisoformat(t), "TX", float(v), d) for s, t, v, d in rows]
    df = spark.createDataFrame(data, "station_id string, obs_ts timestamp_ntz, state string, "
                                     "wind_speed_ms double, wind_direction_deg int")
    for c in gold.SUPPORTING:
        df = df.withColumn(c, F.lit(None).cast("double"))
    return gold.station_hourly(df)


def test_vector_mean_direction_and_hour_grouping(spark):
    h = hourly_rows(spark, [("S", "2019-12-31T23:10:00", 2, 350), ("S", "2019-12-31T23:50:00", 4, 10),
                            ("S", "2020-01-01T00:05:00", 3, 90), ("S", "2020-01-01T00:35:00", 3, 270)])
    rows = {r["hour_ts"]: r for r in h.collect()}
    first = rows[dt.datetime(2019, 12, 31, 23)]
    assert first["n_obs"] == 2 and first["wind_speed_ms"] == 3.0 and first["wind_direction_deg"] == 360.0
    assert rows[dt.datetime(2020, 1, 1, 0)]["wind_direction_deg"] is None


def test_lags_are_by_clock_hour_not_by_row(spark):
    h = hourly_rows(spark, [("S", "2020-01-01T00:00:00", 1, 10), ("S", "2020-01-01T01:00:00", 2, 10),
                            ("S", "2020-01-01T03:00:00", 4, 10), ("S", "2020-01-02T01:00:00", 8, 10)])
    lags = {r["hour_ts"].hour + 24 * (r["hour_ts"].day - 1): r for r in ft.lag_features(h).collect()}
    assert lags[1]["wind_speed_lag_1h"] == 1.0
    assert lags[3]["wind_speed_lag_1h"] is None
    assert lags[25]["wind_speed_lag_24h"] == 2.0
    roll = {r["hour_ts"].hour + 24 * (r["hour_ts"].day - 1): r for r in ft.rolling_features(h).collect()}
    assert roll[3]["wind_speed_count_24h"] == 3 and roll[3]["wind_speed_mean_24h"] == pytest.approx(7 / 3)
    assert roll[25]["wind_speed_count_24h"] == 2  # hours 3 and 25 within the trailing 24 hours
    targets = {(r["hour_ts"].hour + 24 * (r["hour_ts"].day - 1), r["horizon_h"]): r
               for r in ft.horizon_targets(h).collect()}
    assert targets[(1, 24)]["target_wind_speed_ms"] == 8.0
    assert targets[(0, 24)]["target_wind_speed_ms"] is None


def test_power_density_is_cubed_per_hour_then_averaged(spark):
    h = hourly_rows(spark, [("S", "2020-01-01T00:00:00", 2, 10), ("S", "2020-01-01T01:00:00", 4, 10)])
    day = gold.station_daily(gold.wind_potential(h)).first()
    assert day["mean_power_density_wm2"] == pytest.approx(22.05)
    assert day["n_hours"] == 2 and day["stddev_wind_speed_ms"] == pytest.approx(2 ** 0.5)


def test_hour_columns_ignore_the_session_time_zone(spark):
    rows = [("S", "2019-03-10T02:30:00", 2, 10), ("S", "2019-11-03T01:30:00", 3, 20)]
    before = sorted((r["hour_ts"], r["n_obs"]) for r in hourly_rows(spark, rows).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = sorted((r["hour_ts"], r["n_obs"]) for r in hourly_rows(spark, rows).collect())
        cal = ft.calendar_features(hourly_rows(spark, rows)).orderBy("hour_ts").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after == [(dt.datetime(2019, 3, 10, 2), 1), (dt.datetime(2019, 11, 3, 1), 1)]
    assert [r["hour_of_day"] for r in cal] == [2, 1]
    assert [r["day_of_week"] for r in cal] == [6, 6]


def test_flag_and_range_steps_compose_to_cleaning(spark):
    rows = [dict(wnd="180,4,N,0050,4"), dict(tmp="+0700,1"), dict(slp="10132,3"), {}]
    b = obs.bronze(reports(spark, rows))
    stepwise = obs.apply_ranges(obs.apply_quality_flags(b)).collect()
    assert stepwise == obs.apply_quality_flags_and_ranges(b).collect()
    flagged = obs.apply_quality_flags(b).collect()
    assert flagged[1]["temperature_c"] == 70.0 and flagged[2]["sea_level_pressure_hpa"] is None


def test_missing_listing_table_raises_file_not_found(spark, tmp_path):
    from gustline.sources.station_listing import scan_station_history

    with pytest.raises(FileNotFoundError):
        scan_station_history(spark, str(tmp_path))


def test_listing_csv_is_read_as_text_with_line_numbers(spark, tmp_path):
    from gustline.sources.station_listing import read_listing_csv

    path = tmp_path / "isd-history.csv"
    path.write_text(
        '"USAF","WBAN","STATION NAME","CTRY","STATE","ICAO","LAT","LON","ELEV(M)","BEGIN","END"\n'
        '"007026","00123","FIRST","US","TX","","+31.000","-100.000","+0010.0","20000101","20201231"\n'
        '" 720001","99999","SECOND, WITH COMMA","US"," CA","","+35.000","-120.000","-0999.0","19990230",""\n'
    )
    rows = read_listing_csv(spark, str(path)).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [1, 2]
    assert rows[0]["usaf"] == "007026" and rows[1]["station_name"] == "SECOND, WITH COMMA"
    assert rows[1]["usaf"] == " 720001" and rows[1]["state"] == " CA"
    loaded = {r["station_id"]: r for r in st.load_stations(read_listing_csv(spark, str(path))).collect()}
    assert set(loaded) == {"00702600123", "72000199999"}
    assert loaded["72000199999"]["begin_year"] is None and loaded["72000199999"]["elevation_m"] == -999.0


def test_bucketed_gaps_and_grid_match_brute_force(spark):
    hours = [0, 1, 2, 7, 8, 20, 21, 22, 23, 40]  # gaps of 4, 11 and 16 hours, crossing empty buckets
    data = [("S", dt.datetime(2020, 1, 1) + dt.timedelta(hours=h), "TX", 1.0 + h, 10) for h in hours]
    df = spark.createDataFrame(data, "station_id string, obs_ts timestamp_ntz, state string, "
                                     "wind_speed_ms double, wind_direction_deg int")
    for c in gold.SUPPORTING:
        df = df.withColumn(c, F.lit(None).cast("double"))
    h = gold.station_hourly(df)
    for bucket in (3, 4, 5, 720):
        r = gold.station_gap_report(h, bucket).first()
        gaps = [b - a - 1 for a, b in zip(hours, hours[1:]) if b - a > 1]
        assert (r["n_hours"], r["span_hours"], r["n_gaps"], r["longest_gap_hours"]) == (
            len(hours), hours[-1] - hours[0] + 1, len(gaps), max(gaps))
        grid = gold.hourly_grid(h, bucket).orderBy("hour_ts").collect()
        assert len(grid) == hours[-1] - hours[0] + 1
        assert [g["observed"] for g in grid] == [i in hours for i in range(hours[0], hours[-1] + 1)]


def test_bucketed_windows_match_unbucketed_at_bucket_edges(spark):
    hours = list(range(0, 100)) + list(range(130, 200))
    data = [("S", dt.datetime(2020, 1, 1) + dt.timedelta(hours=h), "TX", float(h % 17), 10) for h in hours]
    df = spark.createDataFrame(data, "station_id string, obs_ts timestamp_ntz, state string, "
                                     "wind_speed_ms double, wind_direction_deg int")
    for c in gold.SUPPORTING:
        df = df.withColumn(c, F.lit(None).cast("double"))
    h = gold.station_hourly(df)
    speed = {hh: float(hh % 17) for hh in hours}
    base = min(r["hour_ts"] for r in h.collect())
    for r in ft.lag_features(h).collect():
        k = int((r["hour_ts"] - base).total_seconds() // 3600)
        assert r["wind_speed_lag_1h"] == speed.get(k - 1) and r["wind_speed_lag_24h"] == speed.get(k - 24)
    for r in ft.horizon_targets(h).collect():
        k = int((r["hour_ts"] - base).total_seconds() // 3600)
        assert r["target_wind_speed_ms"] == speed.get(k + r["horizon_h"])
    for r in ft.rolling_features(h).collect():
        k = int((r["hour_ts"] - base).total_seconds() // 3600)
        window = [speed[j] for j in range(k - 23, k + 1) if j in speed]
        assert r["wind_speed_count_24h"] == len(window)
        assert r["wind_speed_mean_24h"] == pytest.approx(sum(window) / len(window))


def test_a_trailing_line_break_is_no_part_of_a_value(spark):
    from gustline.functions.text import decimal_or_null
    from gustline.functions.timecols import report_time
    from gustline.operators.profile import column_sparsity

    # Made-up values that end in a line break.
    row = spark.createDataFrame([("45.5\n", "2019-01-01T00:00:00\n")], "n string, t string")
    assert tuple(row.select(decimal_or_null(row.n), report_time(row.t)).first()) == (None, None)
    assert [r.fill_rate for r in column_sparsity(row.limit(0), ["n", "t"]).collect()] == [None, None]


def test_a_lag_may_be_longer_than_a_month(spark):
    from gustline.operators import features

    hours = spark.createDataFrame([("A", h, float(h)) for h in (0, 5000, 8760, 17520)], "station_id string, hour_index long, wind_speed_ms double")
    wide = features.with_halo(hours, 8760, 0)
    found = features.own_rows(wide.select("*", *features.lag_columns([8760]))).collect()
    assert {r.hour_index: r.wind_speed_lag_8760h for r in found} == {0: None, 5000: None, 8760: 0.0, 17520: 8760.0}


def test_cleaning_takes_other_flags_and_ranges(spark):
    from dataclasses import replace

    from gustline.functions.fields import RULES_BY_MEASUREMENT

    rows = spark.createDataFrame([(5.0, "4"), (5.0, "1"), (50.0, "4")], "wind_speed_ms double, wind_speed_qc string")
    own = [replace(RULES_BY_MEASUREMENT["wind_speed_ms"], accepted_flags=("4",), high=40)]
    assert [r[0] for r in obs.apply_quality_flags_and_ranges(rows, own).collect()] == [5.0, None, None]
    assert [r[0] for r in obs.apply_quality_flags_and_ranges(rows).collect()] == [None, 5.0, None]
