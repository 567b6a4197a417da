"""Profiling aggregates: scope funnel, counts, descriptive statistics, histograms, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.fields import FIELD_RULES, flag_accepted, in_range
from gustline.operators.stations import CHOSEN_STATES, PROJECT_WINDOW, DEV_WINDOW, SCOPE_STEPS, overlaps_window


def _unpivot_counts(one_row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    return one_row.unpivot([], names, name_col, value_col)


def scope_funnel(stations: DataFrame) -> DataFrame:
    """Stations left after each cumulative scope filter, in one pass over the stations."""
    aggs, cond = [], F.lit(True)
    for name, predicate in SCOPE_STEPS:
        if predicate is not None:
            cond = cond & predicate()
        aggs.append(F.count_if(cond).alias(name))
    counts = stations.agg(*aggs)
    names = [name for name, _ in SCOPE_STEPS]
    return _unpivot_counts(counts, names, "step", "station_count").select(
        "step", F.col("station_count").cast("long")
    )


def master_reconcile(funnel: DataFrame, master: DataFrame) -> DataFrame:
    """Compare the funnel's final count with the composed master's row count (one row)."""
    stepwise = funnel.where(F.col("step") == "final_station_master").select(
        F.col("station_count").alias("stepwise_count"), F.lit(None).cast("long").alias("composed_count"))
    composed = master.agg(F.lit(None).cast("long").alias("stepwise_count"), F.count("*").alias("composed_count"))
    both = stepwise.unionByName(composed).agg(
        F.max("stepwise_count").alias("stepwise_count"), F.max("composed_count").alias("composed_count"))
    return both.select(
        "stepwise_count", "composed_count",
        (F.col("stepwise_count") == F.col("composed_count")).alias("counts_match"),
    )


def top_counts(df: DataFrame, key: str, k: int, null_first: bool = True) -> DataFrame:
    """The k keys with the most rows; ties by key ascending (NULL first when grouped)."""
    order_key = F.col(key).asc_nulls_first() if null_first else F.col(key).asc()
    return (
        df.groupBy(key).agg(F.count("*").alias("station_count"))
        .orderBy(F.col("station_count").desc(), order_key)
        .limit(k)
    )


def country_counts(stations: DataFrame, k: int = 10) -> DataFrame:
    """Top countries by loaded stations; a NULL country is its own group; case matters."""
    return top_counts(stations, "country_code", k)


def state_counts(master: DataFrame, k: int = 25) -> DataFrame:
    """Top states by master stations."""
    return top_counts(master, "state", k)


def selected_state_counts(master: DataFrame, states=CHOSEN_STATES) -> DataFrame:
    """Master stations per chosen state; a state with none has no row."""
    return master.where(F.col("state").isin(*states)).groupBy("state").agg(
        F.count("*").alias("station_count"))


def describe_columns(df: DataFrame, columns=("latitude", "longitude", "begin_year", "end_year")) -> DataFrame:
    """Count, mean, sample stddev, min, interpolated quartiles and max of each column."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(v).alias("n"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"),
            F.min(v).alias("min"),
            F.percentile(v, 0.25).alias("p25"),
            F.percentile(v, 0.5).alias("p50"),
            F.percentile(v, 0.75).alias("p75"),
            F.max(v).alias("max"),
        ).alias(c))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("s")).select("s.*")


def preview(df: DataFrame, n: int = 5, key: str = "station_id") -> DataFrame:
    """The first n rows by key (a top-n, not a full sort)."""
    return df.orderBy(key).limit(n)


def year_span(master: DataFrame) -> DataFrame:
    """Earliest begin year and latest end year."""
    return master.agg(
        F.min("begin_year").alias("earliest_begin_year"),
        F.max("end_year").alias("latest_end_year"),
    )


def year_histogram(df: DataFrame, columns=("begin_year", "end_year"), bins: int = 30) -> DataFrame:
    """Equal-width histograms from min to max, the last bin closed; empty bins count zero.

    A constant column is widened by 0.5 on each side.  The scan is reduced to
    counts per distinct value (a map-side-combined aggregate whose size is
    bounded by the distinct years); bins are assigned over that small table
    and joined on the bin number to a generated list of all bins.
    """
    from pyspark.sql import Window

    frames = []
    everything = Window.partitionBy()
    for c in columns:
        v = F.col(c).cast("double")
        per_value = df.where(v.isNotNull()).groupBy(v.alias("x")).agg(F.count("*").alias("n"))
        lo0, hi0 = F.min("x").over(everything), F.max("x").over(everything)
        bounded = per_value.select(
            "x", "n",
            F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
            F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"),
        )
        binned = bounded.select(
            F.least(F.floor((F.col("x") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int") + 1,
                    F.lit(bins)).alias("bin"), "n",
        ).groupBy("bin").agg(F.sum("n").alias("station_count"))
        bounds = bounded.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        width = (F.col("hi") - F.col("lo")) / bins
        grid = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lower"),
            (F.col("lo") + F.col("bin") * width).alias("bin_upper"),
        )
        frames.append(
            grid.join(binned, "bin", "left").select(
                F.lit(c).alias("column_name"), "bin", "bin_lower", "bin_upper",
                F.coalesce("station_count", F.lit(0)).cast("long").alias("station_count"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def station_scope_study(funnel: DataFrame, master: DataFrame) -> DataFrame:
    """Scope sizing metrics: the funnel, project and development window overlaps, chosen-state counts."""
    chosen = F.col("state").isin(*CHOSEN_STATES)
    metrics = {
        "overlap_1995_2025": overlaps_window(*PROJECT_WINDOW),
        "states_1995_2025": overlaps_window(*PROJECT_WINDOW) & chosen,
        "states_2018_2020": overlaps_window(*DEV_WINDOW) & chosen,
    }
    for s in CHOSEN_STATES:
        metrics[f"state_{s}"] = F.col("state") == s
    counts = master.agg(*[F.count_if(cond).alias(name) for name, cond in metrics.items()])
    tail = _unpivot_counts(counts, list(metrics), "metric", "station_count")
    head = funnel.select(F.col("step").alias("metric"), "station_count")
    return head.unionByName(tail.select("metric", F.col("station_count").cast("long")))


# --------------------------------------------------------------- observations

def quality_report(bronze: DataFrame) -> DataFrame:
    """Per measurement: missing, flag-rejected, out-of-range and usable counts, usable statistics.

    Each row falls in the first matching reason; the four counts sum to the
    rows with a report time.  The reports are scanned once and reduced, with a
    map-side combine, to a (measurement, reason, value) histogram whose size is
    bounded by the measurements' fixed resolution; every figure, including the
    exact median and a two-pass standard deviation, comes from that histogram.
    """
    from pyspark.sql import Window

    rows = bronze.where(F.col("obs_ts").isNotNull())
    cells = []
    for rule in FIELD_RULES:
        v = F.col(rule.measurement).cast("double")
        reason = (
            F.when(v.isNull(), "missing")
            .when(~flag_accepted(rule), "flag_rejected")
            .when(~in_range(rule), "out_of_range")
            .otherwise("usable")
        )
        usable_v = F.when(reason == "usable", v)
        cells.append(F.struct(F.lit(rule.measurement).alias("measurement"), reason.alias("reason"),
                              usable_v.alias("v")))
    hist = rows.select(F.inline(F.array(*cells))).groupBy("measurement", "reason", "v").agg(
        F.count("*").alias("c"))

    # One pass over the small histogram: per-measurement windows (one exchange)
    # give the usable count, mean and running count, then one aggregate.
    is_usable = F.col("reason") == "usable"
    usable_c = F.when(is_usable, F.col("c")).otherwise(F.lit(0))
    per_m = Window.partitionBy("measurement")
    running = per_m.orderBy((~is_usable).asc(), F.col("v").asc()).rowsBetween(Window.unboundedPreceding, 0)
    n_u = F.sum(usable_c).over(per_m)
    framed = hist.select(
        "measurement", "reason", "v", "c",
        n_u.alias("n_u"),
        (F.sum(F.when(is_usable, F.col("v") * F.col("c"))).over(per_m) / n_u).alias("mean"),
        F.sum(usable_c).over(running).alias("cum"),
    )
    pos = (F.col("n_u") - 1) * 0.5
    dev = F.col("v") - F.col("mean")
    summary = framed.groupBy("measurement").agg(
        F.sum("c").alias("n_total"),
        *[F.sum(F.when(F.col("reason") == r, F.col("c")).otherwise(0)).alias(f"n_{r}")
          for r in ("missing", "flag_rejected", "out_of_range", "usable")],
        F.first("mean", ignorenulls=True).alias("mean"),
        F.sum(F.when(is_usable, F.col("c") * dev * dev)).alias("ss"),
        F.min(F.when(is_usable, F.col("v"))).alias("min"),
        F.max(F.when(is_usable, F.col("v"))).alias("max"),
        F.min(F.when(is_usable & (F.col("cum") > F.floor(pos)), F.col("v"))).alias("lo"),
        F.min(F.when(is_usable & (F.col("cum") > F.ceil(pos)), F.col("v"))).alias("hi"),
        F.max(pos - F.floor(pos)).alias("frac"),
    )
    return summary.select(
        "measurement",
        *[F.col(c).cast("long").alias(c) for c in
          ("n_total", "n_missing", "n_flag_rejected", "n_out_of_range", "n_usable")],
        "mean",
        F.when(F.col("n_usable") > 1, F.sqrt(F.col("ss") / (F.col("n_usable") - 1))).alias("stddev"),
        "min",
        (F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo"))).alias("median"),
        "max",
    )


def column_sparsity(reports: DataFrame, columns) -> DataFrame:
    """Fill rate of each raw column: non-null and non-empty values over all rows (NULL for an empty table)."""
    counts = reports.agg(
        F.count("*").alias("__rows"),
        *[F.count_if(F.col(c).isNotNull() & (F.col(c) != "")).alias(c) for c in columns],
    )
    long = counts.unpivot(["__rows"], list(columns), "column_name", "n_filled")
    return long.select(
        "column_name",
        F.col("n_filled").cast("long"),
        F.col("__rows").cast("long").alias("n_rows"),
        F.try_divide("n_filled", "__rows").alias("fill_rate"),
    )
