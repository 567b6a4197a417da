"""Packed measurement fields of hourly reports.

Each raw measurement column packs comma-separated tokens such as
``ddd,q,t,ssss,q`` for wind.  One rule per measurement says where its value
and flag sit, how to scale it, which text means "missing", which quality
flags are accepted and which range is plausible.  The same table drives
decoding (raw to bronze) and cleaning (bronze to silver).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSIGNED_DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^[+-][0-9]+\z"


@dataclass(frozen=True)
class FieldRule:
    """How one measurement is packed in a raw field and when it is usable."""

    measurement: str        # output column, in standard units
    flag: str               # output column holding the quality flag text
    source: str             # raw column
    n_tokens: int           # tokens the field must split into
    value_token: int        # 1-based position of the value
    flag_token: int         # 1-based position of the quality flag
    scale: int              # divide the integer value by this
    sentinel: str           # value text meaning "missing"
    signed: bool            # value carries a leading + or -
    integral: bool          # keep as an integer instead of a double
    accepted_flags: tuple[str, ...]
    low: float | None       # inclusive plausible range
    high: float | None


# Flags of "valid" observations, and the stricter "high quality" set used for speed.
VALID_FLAGS = ("0", "1", "4", "5")
HIGH_QUALITY_FLAGS = ("1", "5")

# Field rules: raw field, token layout, scale, sentinel, accepted flags, plausible range.
FIELD_RULES: tuple[FieldRule, ...] = (
    FieldRule("wind_direction_deg", "wind_direction_qc", "wnd", 5, 1, 2, 1, "999", False, True,
              VALID_FLAGS, 1, 360),
    FieldRule("wind_speed_ms", "wind_speed_qc", "wnd", 5, 4, 5, 10, "9999", False, False,
              HIGH_QUALITY_FLAGS, 0, 90),
    FieldRule("temperature_c", "temperature_qc", "tmp", 2, 1, 2, 10, "+9999", True, False,
              VALID_FLAGS, -93.2, 61.8),
    FieldRule("dew_point_c", "dew_point_qc", "dew", 2, 1, 2, 10, "+9999", True, False,
              VALID_FLAGS, -98.2, 36.8),
    FieldRule("visibility_m", "visibility_qc", "vis", 4, 1, 2, 1, "999999", False, False,
              VALID_FLAGS, 0, None),
    FieldRule("ceiling_height_m", "ceiling_qc", "cig", 4, 1, 2, 1, "99999", False, False,
              VALID_FLAGS, 0, None),
    FieldRule("sea_level_pressure_hpa", "pressure_qc", "slp", 2, 1, 2, 10, "99999", False, False,
              VALID_FLAGS, 860, 1090),
)

RULES_BY_MEASUREMENT = {r.measurement: r for r in FIELD_RULES}

# The wind field also carries the observation type code in its third token.
WIND_TYPE_TOKEN = 3


def field_tokens(raw: Column) -> Column:
    """The comma-separated tokens of a packed field (trailing empty tokens kept)."""
    return F.split(raw, ",", -1)


def _token(tokens: Column, position: int) -> Column:
    return F.get(tokens, position - 1)


def _well_formed(tokens: Column, n_tokens: int) -> Column:
    return F.size(tokens) == n_tokens


def _tokens_of(rule: FieldRule, tokens: Column | None) -> Column:
    return field_tokens(F.col(rule.source)) if tokens is None else tokens


def decode_value(rule: FieldRule, tokens: Column | None = None) -> Column:
    """The measurement in standard units, NULL for a sentinel, a malformed token or field.

    ``tokens`` is the field already split with ``field_tokens``; by default
    the rule's raw column is split here.
    """
    tokens = _tokens_of(rule, tokens)
    token = _token(tokens, rule.value_token)
    digits = SIGNED_DIGITS if rule.signed else UNSIGNED_DIGITS
    usable = _well_formed(tokens, rule.n_tokens) & token.rlike(rf"^(?!\Q{rule.sentinel}\E\z){digits[1:]}")
    if rule.integral:
        value = token.try_cast("int")
        if rule.scale != 1:
            value = value / rule.scale
    else:
        value = token.try_cast("long").cast("double") / rule.scale
    return F.when(usable, value)


def decode_flag(rule: FieldRule, tokens: Column | None = None) -> Column:
    """The quality flag token as text, NULL when the field is malformed."""
    tokens = _tokens_of(rule, tokens)
    return F.when(_well_formed(tokens, rule.n_tokens), _token(tokens, rule.flag_token))


def decode_wind_type(tokens: Column | None = None) -> Column:
    """The wind observation type code (N, C, V, ...), NULL when the field is malformed."""
    rule = RULES_BY_MEASUREMENT["wind_speed_ms"]
    tokens = _tokens_of(rule, tokens)
    return F.when(_well_formed(tokens, rule.n_tokens), _token(tokens, WIND_TYPE_TOKEN))


def flag_accepted(rule: FieldRule) -> Column:
    """True when the measurement's flag is in its accepted set."""
    return F.coalesce(F.col(rule.flag).isin(*rule.accepted_flags), F.lit(False))


def in_range(rule: FieldRule) -> Column:
    """True when the measurement lies inside its plausible range (bounds inclusive)."""
    v = F.col(rule.measurement)
    cond = F.lit(True)
    if rule.low is not None:
        cond = cond & (v >= rule.low)
    if rule.high is not None:
        cond = cond & (v <= rule.high)
    return F.coalesce(cond, F.lit(False))


def cleaned(rule: FieldRule) -> Column:
    """The measurement when its flag is accepted and its value is plausible, else NULL.

    A NULL condition keeps nothing, so it needs no check of its own.  That matters:
    Spark turns a step's expressions into one Java method, and a long one is only interpreted.
    """
    v = F.col(rule.measurement)
    flags = ",".join(rule.accepted_flags) if rule.accepted_flags else None
    usable = F.find_in_set(F.col(rule.flag), F.lit(flags).cast("string")) > 0
    if rule.low is not None:
        usable = usable & (v >= rule.low)
    if rule.high is not None:
        usable = usable & (v <= rule.high)
    return F.when(usable, v)
