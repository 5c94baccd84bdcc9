"""Scalar column expressions: ratios, labels, categories, names and times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pressure label thresholds (ratio of predicted demand to the trailing 24-hour
# mean): High at 1.35 and above, Elevated at 1.15, Typical at 0.8, else Low.
HIGH_PRESSURE = 1.35
ELEVATED_PRESSURE = 1.15
TYPICAL_PRESSURE = 0.8


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column, floor: float | None = None) -> Column:
    """num / den when num is present and den > 0 (or den >= floor), else NULL."""
    n, d = col(num), col(den)
    guard = (d >= F.lit(floor)) if floor is not None else (d > 0)
    return F.when(n.isNotNull() & d.isNotNull() & guard, n / d)


def pressure_label(ratio: str | Column, high: float = HIGH_PRESSURE,
                   elevated: float = ELEVATED_PRESSURE,
                   typical: float = TYPICAL_PRESSURE) -> Column:
    """High / Elevated / Typical / Low by threshold; Unavailable when NULL."""
    r = col(ratio)
    return (F.when(r.isNull() | F.isnan(r), F.lit("Unavailable"))
            .when(r >= high, F.lit("High"))
            .when(r >= elevated, F.lit("Elevated"))
            .when(r >= typical, F.lit("Typical"))
            .otherwise(F.lit("Low")))


# Weather code groups (WMO-style codes) and the category each maps to.
WEATHER_CODE_GROUPS = [
    ("clear", [0]),
    ("cloudy", [1, 2, 3]),
    ("fog", [45, 48]),
    ("light_rain", [51, 53, 55, 56, 57, 61, 63, 66, 80]),
    ("heavy_rain", [65, 67, 81, 82]),
    ("light_snow", [71, 73, 77, 85]),
    ("heavy_snow", [75, 86]),
    ("storm", [95, 96, 99]),
]


def weather_category(code: str | Column) -> Column:
    """Category of a weather code truncated to an integer; NULL is unknown."""
    c = col(code)
    k = c.cast("double").cast("long")
    expr = F.when(c.isNull(), F.lit("unknown"))
    for name, codes in WEATHER_CODE_GROUPS:
        expr = expr.when(k.isin(codes), F.lit(name))
    return expr.otherwise(F.lit("other"))


# Names of the weather codes.
WEATHER_STATUS = {
    0: "Clear", 1: "Mainly Clear", 2: "Partly Cloudy", 3: "Overcast", 45: "Fog", 48: "Depositing Rime Fog",
    51: "Light Drizzle", 53: "Drizzle", 55: "Heavy Drizzle", 56: "Freezing Drizzle", 57: "Heavy Freezing Drizzle",
    61: "Light Rain", 63: "Rain", 65: "Heavy Rain", 66: "Freezing Rain", 67: "Heavy Freezing Rain",
    71: "Light Snow", 73: "Snow", 75: "Heavy Snow", 77: "Snow Grains",
    80: "Rain Showers", 81: "Heavy Rain Showers", 82: "Violent Rain Showers", 85: "Snow Showers", 86: "Heavy Snow Showers",
    95: "Thunderstorm", 96: "Thunderstorm with Hail", 99: "Severe Thunderstorm",
}


def weather_status(code: str | Column) -> Column:
    """Name of a weather code cut to a whole number; Unknown for NULL and other codes."""
    names = F.create_map(*[F.lit(x) for item in WEATHER_STATUS.items() for x in item])
    return F.coalesce(F.try_element_at(names, col(code).cast("double").cast("int")), F.lit("Unknown"))


# Canonical model names keyed by the cleaned spelling (lower case, no spaces,
# underscores or hyphens).
MODEL_ALIASES = {
    "xgboost": "XGBoost", "xgb": "XGBoost",
    "randomforest": "Random Forest", "rf": "Random Forest",
    "gradientboosting": "Gradient Boosting", "gbm": "Gradient Boosting",
    "ridgeregression": "Ridge Regression", "ridge": "Ridge Regression",
    "linearregression": "Linear Regression",
    "seasonalnaive": "Seasonal Naive", "naive": "Seasonal Naive",
    "previous24hoursnaive": "Seasonal Naive",
    "lstm": "LSTM", "gru": "GRU",
    "temporalcnn": "Temporal CNN", "tcn": "Temporal CNN",
}
SEQUENCE_MODELS = ["LSTM", "GRU", "Temporal CNN"]
HORIZON_SUFFIX = "24hforecaster"


def _alias_lookup(key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in MODEL_ALIASES.items() for x in kv])
    return F.try_element_at(m, key)


def cleaned_model_key(name: str | Column) -> Column:
    """Lower-case model name with spaces, underscores and hyphens removed."""
    return F.regexp_replace(F.lower(F.trim(col(name))), r"[\s_\-]", "")


def canonical_model(name: str | Column) -> Column:
    """Canonical model name; unknown spellings keep their trimmed text."""
    trimmed = F.trim(col(name))
    key = cleaned_model_key(name)
    return (F.when(trimmed.isNull() | (trimmed == ""), F.lit(None).cast("string"))
            .otherwise(F.coalesce(_alias_lookup(key),
                                  _alias_lookup(F.replace(key, F.lit(HORIZON_SUFFIX), F.lit(""))),
                                  trimmed)))


def is_horizon_model(name: str | Column) -> Column:
    return F.coalesce(F.contains(cleaned_model_key(name), F.lit(HORIZON_SUFFIX)), F.lit(False))


def hour_floor(ts: str | Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, keeping the NTZ type."""
    return F.date_trunc("hour", col(ts)).cast("timestamp_ntz")


def parse_minute_text(text: str | Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM' or 'YYYY-MM-DDTHH:MM' text; NULL if invalid."""
    t = F.regexp_replace(F.trim(col(text)), "T", " ")
    return F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm")).cast("timestamp_ntz")


def month_of_file(path: str | Column) -> Column:
    """First YYYY-MM found in a file path, NULL when there is none."""
    return F.regexp_substr(col(path), F.lit(r"\d{4}-\d{2}"))


def one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put the columns of two single-row aggregates side by side."""
    return (a.withColumn("_one", F.lit(1))
            .join(F.broadcast(b.withColumn("_one", F.lit(1))), "_one").drop("_one"))
