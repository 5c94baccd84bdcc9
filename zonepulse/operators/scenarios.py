"""What-if scoring: rule-based overrides per request and graded severity
scenarios per zone, plus an as-of lookup of borough rows for probe times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import canonical_model, parse_minute_text, pressure_label, safe_ratio

# Multiplier weights of the override rule: per unit of increase (up) or
# decrease (down) of a context value relative to the zone-hour's own value.
RAIN_UP, RAIN_DOWN, SNOW_UP = 0.06, 0.08, 0.10
EVENT_UP, DISRUPTION_UP, INCIDENT_UP, CLOSURE_UP = 0.12, 0.08, 0.05, 0.06
COLD_RATE, COLD_BELOW, COLD_FLOOR, DEFAULT_TEMPERATURE = 0.005, 15.0, -20.0, 10.0
MIN_MULTIPLIER, MAX_MULTIPLIER = 0.5, 1.8

# Severity effects by level 0-3 for graded scenarios.
WEATHER_LEVELS = [0.0, 0.05, 0.10, 0.18]
INCIDENT_LEVELS = [0.0, 0.04, 0.09, 0.15]
EVENT_LEVELS = [0.0, 0.08, 0.18, 0.30]

OVERRIDES = [("precipitation", "precipitation"), ("snowfall", "snowfall"),
             ("event_intensity_score", "event_intensity_score"), ("disruption_score", "disruption_score"),
             ("incident_flag", "incident_flag"), ("road_closure_flag", "road_closure_flag")]


def _up(new: Column, old: Column) -> Column:
    return F.when(new.isNull(), F.lit(0.0)).otherwise(F.greatest(new - F.coalesce(old, F.lit(0.0)), F.lit(0.0)))


def _down(new: Column, old: Column) -> Column:
    return F.when(new.isNull(), F.lit(0.0)).otherwise(F.greatest(F.coalesce(old, F.lit(0.0)) - new, F.lit(0.0)))


def override_multiplier(r: str = "r", b: str = "b") -> Column:
    """Rule-based multiplier from request overrides (prefix r_) and the
    zone-hour's own values (prefix b_), clamped to [0.5, 1.8]."""
    def new(c):
        return F.col(f"{r}_{c}")

    def old(c):
        return F.col(f"{b}_{c}")

    base_t = old("temperature")
    delta_t = F.when(new("temperature").isNull(), F.lit(0.0)).otherwise(
        new("temperature") - F.coalesce(base_t, F.lit(0.0)))
    t = delta_t + F.when(base_t.isNull() | (base_t == 0), F.lit(DEFAULT_TEMPERATURE)).otherwise(base_t)
    m = (1.0 + RAIN_UP * _up(new("precipitation"), old("precipitation"))
         - RAIN_DOWN * _down(new("precipitation"), old("precipitation"))
         + SNOW_UP * _up(new("snowfall"), old("snowfall"))
         + COLD_RATE * F.greatest(COLD_BELOW - F.greatest(t, F.lit(COLD_FLOOR)), F.lit(0.0))
         + EVENT_UP * _up(new("event_intensity_score"), old("event_intensity_score"))
         + DISRUPTION_UP * _up(new("disruption_score"), old("disruption_score"))
         + INCIDENT_UP * _up(new("incident_flag"), old("incident_flag"))
         + CLOSURE_UP * _up(new("road_closure_flag"), old("road_closure_flag")))
    return F.least(F.greatest(m, F.lit(MIN_MULTIPLIER)), F.lit(MAX_MULTIPLIER))


def whatif_overrides(requests: DataFrame, frame: DataFrame, preds: DataFrame,
                     default_model: str = "XGBoost") -> DataFrame:
    """Score each request at its hour (or the zone's latest) with the rule.

    ``frame`` has one row per panel zone-hour with pickup_count, target,
    pickup_count_roll_mean_24 and the context columns; ``preds`` is the
    canonical prediction table.
    """
    req = requests.select(
        "request_id", "zone_id", parse_minute_text("timestamp").alias("_req_ts"),
        F.coalesce(canonical_model("model_name"), F.lit(default_model)).alias("_model"),
        *[F.col(c).alias(f"r_{c}") for c in ("temperature", "precipitation", "snowfall",
                                             "event_intensity_score", "disruption_score",
                                             "incident_flag", "road_closure_flag",
                                             "pickup_count_roll_mean_24", "actual_next_hour_pickups")])
    latest = frame.groupBy("zone_id").agg(F.max("timestamp").alias("_latest"))
    exists = frame.select("zone_id", F.col("timestamp").alias("_req_ts"), F.lit(True).alias("_hit"))
    chosen = (req.join(latest, "zone_id")  # unknown zones drop out here
              .join(exists, ["zone_id", "_req_ts"], "left")
              .withColumn("timestamp", F.when(F.col("_hit"), F.col("_req_ts")).otherwise(F.col("_latest"))))
    base_cols = frame.select(
        "zone_id", "timestamp", "pickup_count", "target_pickup_count_next_hour",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"b_{c}") for c in (
            "temperature", "precipitation", "snowfall", "event_intensity_score", "disruption_score",
            "incident_flag", "road_closure_flag")],
        F.col("pickup_count_roll_mean_24").alias("b_roll24"))
    stored = preds.groupBy(F.col("model").alias("_model"), "timestamp", "zone_id").agg(
        F.avg("predicted").alias("_stored"))
    j = (chosen.join(base_cols, ["zone_id", "timestamp"], "left")
         .join(stored, ["_model", "timestamp", "zone_id"], "left"))
    base = F.coalesce(F.col("_stored"), F.col("target_pickup_count_next_hour").cast("double"),
                      F.col("pickup_count").cast("double"), F.lit(0.0))
    j = j.withColumn("base", base).withColumn("_m", override_multiplier())
    j = j.withColumn("scenario", F.greatest(F.col("base") * F.col("_m"), F.lit(0.0)))
    denom = F.coalesce(F.col("r_pickup_count_roll_mean_24"), F.col("b_roll24"))
    return j.select(
        "request_id", "zone_id", "timestamp", "base", "scenario",
        (F.col("scenario") - F.col("base")).alias("delta"),
        F.when(F.col("base") > 0, 100.0 * (F.col("scenario") - F.col("base")) / F.col("base")).alias("pct"),
        safe_ratio("base", denom).alias("base_ratio"),
        safe_ratio("scenario", denom).alias("scenario_ratio"),
        pressure_label(safe_ratio("scenario", denom)).alias("label"),
        F.abs(F.col("scenario") - F.col("r_actual_next_hour_pickups")).alias("abs_error"))


def _level(values: list[float], level: str) -> Column:
    return F.try_element_at(F.array(*[F.lit(v) for v in values]), F.col(level) + 1)


def whatif_severity(latest_rows: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every (scenario, zone) at the latest hour.

    Both sides are small and fixed in size: one row per zone at one hour and
    a catalogue of graded scenarios (broadcast). The output is their full
    grid by design.
    """
    s = F.broadcast(scenarios.select(
        "scenario_id", "demand_pct",
        _level(WEATHER_LEVELS, "weather_severity").alias("_w"),
        _level(INCIDENT_LEVELS, "incident_level").alias("_i"),
        _level(EVENT_LEVELS, "event_level").alias("_e")))
    z = latest_rows.select("zone_id", "pred", "roll24")
    j = z.join(s, how="inner", on=F.lit(True))
    m = 1.0 + F.col("demand_pct") + F.col("_w") + F.col("_i") + F.col("_e")
    p = F.col("pred")
    sp = F.when(p.isNotNull(), F.greatest(F.lit(0.0), F.floor(p * m + 0.5).cast("double")))
    ratio = F.when(sp.isNotNull(), safe_ratio(sp, "roll24"))
    return j.select(
        F.col("scenario_id").cast("long"), "zone_id", F.when(p.isNotNull(), m).alias("multiplier"),
        sp.alias("scenario_pred"), ratio.alias("scenario_ratio"),
        F.when(p.isNotNull(), pressure_label(ratio)).alias("tier"),
        (p * F.col("_w")).alias("weather_effect"), (p * F.col("_i")).alias("incident_effect"),
        (p * F.col("_e")).alias("event_effect"))


def asof_lookup(probes: DataFrame, trend: DataFrame) -> DataFrame:
    """Borough rows at each probe hour, or the latest hour before it, or the
    earliest hour; ``exact`` flags exact matches.

    The distinct trend hours (a trailing window, so bounded) become validity
    ranges [hour, next hour) that are broadcast and range-joined to probes.
    """
    hours = trend.select("timestamp").distinct()
    bounds = hours.agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    ranges = hours.select(F.col("timestamp").alias("_h"),
                          F.lead("timestamp").over(Window.orderBy("timestamp")).alias("_next"))
    p = probes.select(F.col("probe").cast("timestamp_ntz").alias("probe"))
    p = (p.withColumn("_one", F.lit(1)).join(F.broadcast(bounds.withColumn("_one", F.lit(1))), "_one")
         .select(F.coalesce("probe", "_last").alias("probe"), "_first").distinct())
    cond = (F.col("probe") >= F.col("_h")) & (F.col("_next").isNull() | (F.col("probe") < F.col("_next")))
    hit = p.join(F.broadcast(ranges), cond, "left")
    matched = hit.select("probe", F.coalesce(F.col("_h"), F.col("_first")).alias("matched"))
    return (matched.join(trend.withColumnRenamed("timestamp", "matched"), "matched")
            .select("probe", "matched", (F.col("probe") == F.col("matched")).alias("exact"), "borough",
                    "pred", "mean_ratio"))
