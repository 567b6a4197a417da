"""Raw report rows to the bronze and silver layers.

Bronze decodes every packed field into standard units with sentinels as
NULL and keeps every row (a malformed field gives NULLs, never a failure).
Silver keeps rows with a report time, nulls each measurement whose own flag
is not accepted or whose value is implausible, and joins the station master.
All of it is narrow column work except the master join, which broadcasts the
size-checked master so the reports are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.fields import (
    FIELD_RULES, RULES_BY_MEASUREMENT, FieldRule, cleaned, decode_flag, decode_value, decode_wind_type, field_tokens,
    flag_accepted, in_range,
)
from gustline.functions.text import decimal_or_null
from gustline.functions.timecols import report_time
from gustline.operators.joins import join_dimension

# The core report columns as lower-case scan columns.
CORE_SCAN_COLUMNS = (
    "station", "date", "source", "latitude", "longitude", "elevation", "name",
    "report_type", "quality_control", "wnd", "cig", "vis", "tmp", "dew", "slp",
)

# Decoded measurement and flag columns, in layer order.
MEASUREMENT_COLUMNS = (
    "wind_direction_deg", "wind_direction_qc", "wind_type", "wind_speed_ms", "wind_speed_qc",
    "temperature_c", "temperature_qc", "dew_point_c", "dew_point_qc",
    "visibility_m", "visibility_qc", "ceiling_height_m", "ceiling_qc",
    "sea_level_pressure_hpa", "pressure_qc",
)

BRONZE_COLUMNS = ("station_id", "obs_ts", "year", "report_type") + MEASUREMENT_COLUMNS

MASTER_ATTRIBUTES = ("station_name", "state", "latitude", "longitude", "elevation_m")
SILVER_COLUMNS = BRONZE_COLUMNS + MASTER_ATTRIBUTES


def require_core(df: DataFrame) -> None:
    """Raise ValueError naming every core report column the input lacks."""
    missing = [c for c in CORE_SCAN_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"reports lack core columns: {', '.join(missing)}")


def core_projection(reports: DataFrame) -> DataFrame:
    """The fifteen core columns (positions typed, the rest raw text); optional families dropped."""
    require_core(reports)
    typed = {"latitude", "longitude", "elevation"}
    cols = [
        decimal_or_null(F.col(c)).alias(c) if c in typed else F.col(c)
        for c in CORE_SCAN_COLUMNS
    ]
    return reports.select("source_file", "line_no", *cols)


def observation_time(reports: DataFrame) -> DataFrame:
    """Station id, UTC report time and its year for each row."""
    ts = report_time(F.col("date"))
    return reports.select(
        "source_file", "line_no", F.col("station").alias("station_id"),
        ts.alias("obs_ts"), F.year(ts).alias("year"),
    )


# Packed raw fields, each split once into a token column before decoding.
PACKED_FIELDS = ("wnd", "tmp", "dew", "vis", "cig", "slp")
TOKEN_PREFIX = "__tokens_"


def _split_fields(reports: DataFrame, fields=PACKED_FIELDS) -> DataFrame:
    """Add one token array per packed field; the decoders then read the arrays.

    Catalyst keeps this projection apart from the decoding one because each
    array is used several times, so every field is split once per row.
    """
    return reports.select("*", *[field_tokens(F.col(f)).alias(TOKEN_PREFIX + f) for f in fields])


def _tokens(rule) -> F.Column:
    return F.col(TOKEN_PREFIX + rule.source)


def _measurement(measurement: str) -> list[F.Column]:
    rule = RULES_BY_MEASUREMENT[measurement]
    return [decode_value(rule, _tokens(rule)).alias(rule.measurement),
            decode_flag(rule, _tokens(rule)).alias(rule.flag)]


def _wind() -> list[F.Column]:
    direction, speed = RULES_BY_MEASUREMENT["wind_direction_deg"], RULES_BY_MEASUREMENT["wind_speed_ms"]
    return [
        decode_value(direction, _tokens(direction)).alias(direction.measurement),
        decode_flag(direction, _tokens(direction)).alias(direction.flag),
        decode_wind_type(_tokens(speed)).alias("wind_type"),
        decode_value(speed, _tokens(speed)).alias(speed.measurement),
        decode_flag(speed, _tokens(speed)).alias(speed.flag),
    ]


def decoded_columns() -> list[F.Column]:
    """All fifteen decoded measurement and flag columns, in layer order (over split fields)."""
    cols = _wind()
    for name in ("temperature_c", "dew_point_c", "visibility_m", "ceiling_height_m", "sea_level_pressure_hpa"):
        cols += _measurement(name)
    return cols


def decode_wind(reports: DataFrame) -> DataFrame:
    """Wind direction, type, speed (m/s) and their flags from the packed wind field."""
    return _split_fields(reports, ("wnd",)).select("source_file", "line_no", *_wind())


def decode_field(reports: DataFrame, measurement: str) -> DataFrame:
    """One measurement (standard units) and its flag from its packed field."""
    source = RULES_BY_MEASUREMENT[measurement].source
    return _split_fields(reports, (source,)).select("source_file", "line_no", *_measurement(measurement))


def decode_temperature(reports: DataFrame) -> DataFrame:
    return decode_field(reports, "temperature_c")


def decode_dew_point(reports: DataFrame) -> DataFrame:
    return decode_field(reports, "dew_point_c")


def decode_visibility(reports: DataFrame) -> DataFrame:
    return decode_field(reports, "visibility_m")


def decode_ceiling(reports: DataFrame) -> DataFrame:
    return decode_field(reports, "ceiling_height_m")


def decode_pressure(reports: DataFrame) -> DataFrame:
    return decode_field(reports, "sea_level_pressure_hpa")


def bronze(reports: DataFrame, carry=()) -> DataFrame:
    """Parsed, sentinel-free, unit-converted rows; one per input row, none dropped.

    ``carry`` names input columns passed through unchanged after the layer columns.
    """
    require_core(reports)
    ts = report_time(F.col("date"))
    return _split_fields(reports).select(
        F.col("station").alias("station_id"), ts.alias("obs_ts"), F.year(ts).alias("year"),
        "report_type", *decoded_columns(), *[F.col(c) for c in carry],
    )


def apply_quality_flags(df: DataFrame, field_rules: Sequence[FieldRule] = FIELD_RULES) -> DataFrame:
    """Null each measurement whose own quality flag is not accepted; flags are kept for audit."""
    rules = {r.measurement: r for r in field_rules}
    return df.select(*[
        F.when(flag_accepted(rules[c]), F.col(c)).alias(c) if c in rules else F.col(c) for c in df.columns])


def apply_ranges(df: DataFrame, field_rules: Sequence[FieldRule] = FIELD_RULES) -> DataFrame:
    """Null each measurement outside its plausible range."""
    rules = {r.measurement: r for r in field_rules}
    return df.select(*[
        F.when(in_range(rules[c]), F.col(c)).alias(c) if c in rules else F.col(c) for c in df.columns])


def apply_quality_flags_and_ranges(df: DataFrame, field_rules: Sequence[FieldRule] = FIELD_RULES) -> DataFrame:
    """Null each measurement unless its flag is accepted and its value is plausible; flags stay."""
    rules = {r.measurement: r for r in field_rules}
    return df.select(*[cleaned(rules[c]).alias(c) if c in rules else F.col(c) for c in df.columns])


def join_station_master(rows: DataFrame, master: DataFrame) -> DataFrame:
    """Keep rows of master stations and add the station attributes (size-checked broadcast join)."""
    attrs = master.select("station_id", *MASTER_ATTRIBUTES)
    return join_dimension(rows, attrs, "station_id", "inner")


def silver(bronze_rows: DataFrame, master: DataFrame, field_rules: Sequence[FieldRule] = FIELD_RULES) -> DataFrame:
    """Cleaned rows with a report time, of master stations only, with the station attributes.

    ``field_rules`` say which flags and which range each measurement may have;
    a measurement without a rule is left as it is.
    """
    timed = bronze_rows.where(F.col("obs_ts").isNotNull())
    clean = apply_quality_flags_and_ranges(timed, field_rules)
    return join_station_master(clean, master).select(*SILVER_COLUMNS)


def drop_unusable_wind(df: DataFrame) -> DataFrame:
    """Rows with a usable wind speed, the input of every gold table."""
    return df.where(F.col("wind_speed_ms").isNotNull())
