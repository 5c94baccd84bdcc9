"""Feature table and tabular forecasting with Spark MLlib.

The feature table is the model-ready panel (every lag and a next-hour
target present) with calendar, weather, collision, calendar-event and
interaction columns. Encoding (median fill and standardisation of numeric
features, mode fill and one-hot encoding of categorical ones, unseen values
all zero) is fitted on training rows only and saved with the model as one
``PipelineModel``. Fits, scoring and metrics are distributed; only fitted
parameters and one-row aggregates reach the driver.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler,
                                VectorSlicer)
from pyspark.ml.feature import StringIndexerModel, TargetEncoderModel
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGET = "target_pickup_count_next_hour"
BASE_FEATURES = [
    "pickup_count", "mean_trip_distance", "mean_total_amount", "mean_fare_amount", "mean_duration_minutes",
    "median_duration_minutes", "mean_passenger_count", "unique_dropoff_zones", "hour", "day_of_week",
    "day_of_month", "month", "week_of_year", "is_weekend", "is_holiday", "is_rush_hour", "hour_sin", "hour_cos",
    "dow_sin", "dow_cos",
]
LAG_FEATURES = [
    "pickup_count_lag_1", "pickup_count_lag_2", "pickup_count_lag_3", "pickup_count_lag_24",
    "pickup_count_lag_168", "pickup_count_roll_mean_3", "pickup_count_roll_mean_6", "pickup_count_roll_mean_24",
    "pickup_count_roll_std_24", "pickup_count_roll_mean_168", "pickup_count_roll_std_168",
]
WEATHER_FEATURES = [
    "temperature", "precipitation", "snowfall", "wind_speed", "humidity", "rain_indicator",
    "heavy_rain_indicator", "snowfall_indicator", "weather_available",
]
EVENT_FEATURES = [
    "event_active", "event_flag", "event_intensity", "event_intensity_score", "zone_incident_count",
    "citywide_incident_count", "incident_flag", "accident_flag", "road_disruption_flag", "road_closure_flag",
    "disruption_score",
]
INTERACTION_FEATURES = ["rain_x_rush_hour", "snow_x_zone_demand", "event_x_baseline_demand",
                        "accident_x_pickup_pressure"]
ZONE_CATEGORICAL = ["borough", "service_zone", "zone_name", "zone_id"]
NUMERIC_FEATURES = BASE_FEATURES + LAG_FEATURES + WEATHER_FEATURES + EVENT_FEATURES + INTERACTION_FEATURES
CATEGORICAL_FEATURES = ZONE_CATEGORICAL + ["weather_category"]
# Columns of the feature table by what they describe.
FEATURE_GROUPS = {
    "taxi_demand_features": BASE_FEATURES,
    "taxi_zone_lookup_features": ZONE_CATEGORICAL,
    "weather_features": WEATHER_FEATURES + ["weather_category"],
    "event_incident_features": EVENT_FEATURES + ["event_mapping_quality"],
    "lag_rolling_calendar_features": LAG_FEATURES,
    "interaction_features": INTERACTION_FEATURES,
    "target": [TARGET],
}
# Feature sets: "contextual" uses every feature, "base" leaves out weather,
# collision, calendar-event and interaction features.
FEATURE_SETS = {
    "contextual": (NUMERIC_FEATURES, CATEGORICAL_FEATURES),
    "base": (BASE_FEATURES + LAG_FEATURES, ZONE_CATEGORICAL),
}
FEATURE_TABLE_COLUMNS = (["zone_id", "timestamp", TARGET] + BASE_FEATURES + LAG_FEATURES + WEATHER_FEATURES
                         + EVENT_FEATURES + INTERACTION_FEATURES
                         + ["borough", "service_zone", "zone_name", "weather_category",
                            "demand_pressure_ratio", "weather_code", "event_mapping_quality"])


def feature_table(features: DataFrame, context_frame: DataFrame) -> DataFrame:
    """65-column model table: model-ready rows with context and interactions.

    ``features`` holds panel, lag, rolling, target and calendar columns;
    ``context_frame`` the zone-hour context. Other numeric gaps become 0.
    """
    from zonepulse.operators.features import model_ready
    return model_inputs(model_ready(features), context_frame)


def model_inputs(rows: DataFrame, context_frame: DataFrame) -> DataFrame:
    """The columns of the model table for any feature rows, those without a target too."""
    from zonepulse.operators.context import context_interactions
    j = rows.join(context_frame, ["zone_id", "timestamp"])
    j = context_interactions(j).withColumn("accident_flag", F.col("incident_flag"))
    fill = {c: 0 for c in NUMERIC_FEATURES if c not in LAG_FEATURES[:5]}
    return j.select(*FEATURE_TABLE_COLUMNS).fillna(fill)


@dataclass
class LearnerSpec:
    """A named MLlib regressor and how to build it."""
    name: str
    family: str = "tabular"
    params: dict = field(default_factory=dict)


RIDGE = LearnerSpec("Ridge Regression", params={"alpha": 1.5})
FOREST = LearnerSpec("Random Forest", params={"numTrees": 60, "maxDepth": 14, "minInstancesPerNode": 2})
BOOSTED = LearnerSpec("Gradient Boosting", params={"maxIter": 100, "stepSize": 0.05, "maxDepth": 3})
STOCHASTIC_BOOSTED = LearnerSpec("Stochastic Gradient Boosting",
                                 params={"maxIter": 120, "stepSize": 0.05, "maxDepth": 5,
                                         "subsamplingRate": 0.85, "featureSubsetStrategy": "0.85"})
LEARNERS = {s.name: s for s in (RIDGE, FOREST, BOOSTED, STOCHASTIC_BOOSTED)}


def _num_literal(v) -> str:
    """A double literal for SQL text (Catalyst folds the cast)."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def encoder_stages(train: DataFrame, numeric: list[str], categorical: list[str],
                   median_accuracy: int = 1_000, one_hot: bool = True) -> list:
    """Encoding stages fitted on training rows: median fill and
    standardisation (numeric), mode fill and one-hot with unseen values all
    zero (categorical).

    With ``one_hot=False``, a category becomes the mean label of its training
    rows (drawn to the overall mean where it has few). Trees split on that one
    column instead of hundreds, which takes a tenth of the time.

    The fill values and scaling constants come from two aggregations over the
    training rows (modes and medians first, then mean and population standard
    deviation of the filled values). Medians are ``percentile_approx`` with
    relative error ``1 / median_accuracy``, whose buffer is bounded however
    many rows train. The constants become literals of one ``SQLTransformer``,
    so the fitted encoding saves and loads with the model.
    """
    def num(c):
        return F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double"))

    first = train.agg(*[F.mode(F.col(f"`{c}`").cast("string"), deterministic=True).alias(f"m_{i}")
                        for i, c in enumerate(categorical)],
                      *[F.percentile_approx(num(c), 0.5, median_accuracy).alias(f"q_{i}")
                        for i, c in enumerate(numeric)],
                      F.count(F.lit(1)).alias("_n")).first()
    medians = [first[f"q_{i}"] if first[f"q_{i}"] is not None else 0.0 for i in range(len(numeric))]
    filled = [F.coalesce(num(c), F.lit(float(m))) for c, m in zip(numeric, medians)]
    second = train.agg(*[F.avg(x).alias(f"a_{i}") for i, x in enumerate(filled)],
                       *[F.stddev_pop(x).alias(f"s_{i}") for i, x in enumerate(filled)]).first() \
        if numeric else {}
    parts = ["*"]
    for i, (c, m) in enumerate(zip(numeric, medians)):
        mean = second[f"a_{i}"] or 0.0
        std = second[f"s_{i}"] or 0.0
        x = (f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)), {_num_literal(m)}) "
             f"- {_num_literal(mean)}")
        parts.append(f"({x}) / {_num_literal(std)} AS `_std_{c}`" if std > 0 else f"({x}) AS `_std_{c}`")
    for i, c in enumerate(categorical):
        parts.append(f"coalesce(CAST(`{c}` AS STRING), {_sql_literal(first[f'm_{i}'])}) AS `_cat_{c}`")
    stages = [SQLTransformer(statement=f"SELECT {', '.join(parts)} FROM __THIS__")]
    stages.append(VectorAssembler(inputCols=[f"_std_{c}" for c in numeric], outputCol="_num_scaled",
                                  handleInvalid="keep"))
    cat_idx = [f"_idx_{c}" for c in categorical]
    cat_vec = [f"_ohe_{c}" for c in categorical]
    if categorical:
        stages.append(StringIndexer(inputCols=[f"_cat_{c}" for c in categorical], outputCols=cat_idx,
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
    if categorical and one_hot:
        stages.append(OneHotEncoder(inputCols=cat_idx, outputCols=cat_vec, dropLast=True))
    elif categorical:
        means = [f"_mean_{c}" for c in categorical]
        stages.append(TargetEncoder(inputCols=cat_idx, outputCols=means, labelCol="label", targetType="continuous",
                                    handleInvalid="keep", smoothing=10.0))
        # Adding zero drops the mark of a category, so trees take the means as numbers.
        stages.append(SQLTransformer(statement="SELECT *, " + ", ".join(
            f"`{m}` + 0D AS `{v}`" for m, v in zip(means, cat_vec)) + " FROM __THIS__"))
    stages.append(VectorAssembler(inputCols=["_num_scaled"] + cat_vec, outputCol="features"))
    return stages


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def make_learner(spec: LearnerSpec, train: DataFrame, seed: int = 42):
    p = dict(spec.params)
    if spec.name == RIDGE.name:
        # sklearn-style ridge (||y - Xw||^2 + alpha ||w||^2) on standardised
        # inputs equals MLlib's objective with regParam = alpha * std(y) / n.
        st = train.agg(F.count("label").alias("n"), F.stddev_pop(F.col("label")).alias("s")).first()
        n, s = max(st["n"] or 1, 1), st["s"] or 1.0
        return LinearRegression(featuresCol="features", labelCol="label", regParam=p["alpha"] * s / n,
                                elasticNetParam=0.0, standardization=False, solver="normal")
    if spec.name == FOREST.name:
        # Deep trees: cached node ids (checkpointed to the shared checkpoint
        # folder) spare re-walking every tree on each pass.
        return RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=p["numTrees"],
                                     maxDepth=p["maxDepth"], minInstancesPerNode=p["minInstancesPerNode"],
                                     featureSubsetStrategy="all", seed=seed, cacheNodeIds=True,
                                     checkpointInterval=10, maxBins=16, maxMemoryInMB=512)
    if spec.name in (BOOSTED.name, STOCHASTIC_BOOSTED.name):
        kw = {k: v for k, v in p.items()}
        return GBTRegressor(featuresCol="features", labelCol="label", seed=seed, **kw)
    raise ValueError(f"unknown learner {spec.name}")


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(TARGET).cast("double"))


def _model_columns(df: DataFrame, feature_set: str) -> DataFrame:
    numeric, categorical = FEATURE_SETS[feature_set]
    keep = ["label", *numeric, *[c for c in categorical if c not in numeric]]
    return df.select(*[F.col(f"`{c}`") for c in keep])


class EncodedRows:
    """Training rows encoded once for every learner and feature set.

    The encoding covers all features; a smaller feature set is a slice of the
    same vectors. Linear and tree learners have an encoding each, made on first
    use and persisted until ``close``.
    """

    def __init__(self, train: DataFrame):
        self.train = _model_columns(with_label(train), "contextual").persist(StorageLevel.MEMORY_AND_DISK)
        self._ready: dict[bool, tuple[PipelineModel, DataFrame]] = {}
        self._lock = threading.Lock()

    def encoded(self, one_hot: bool) -> tuple[PipelineModel, DataFrame]:
        """The fitted encoder and the rows (label, features)."""
        with self._lock:
            if one_hot not in self._ready:
                encoder = Pipeline(stages=encoder_stages(self.train, *FEATURE_SETS["contextual"], one_hot=one_hot)).fit(self.train)
                rows = encoder.transform(self.train).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
                self._ready[one_hot] = encoder, rows
            return self._ready[one_hot]

    def fit(self, spec: LearnerSpec, feature_set: str = "contextual", seed: int = 42) -> PipelineModel:
        """Fit a learner; the result encodes and scores raw feature rows."""
        encoder, rows = self.encoded(spec.name == RIDGE.name)
        stages, column = list(encoder.stages), "features"
        if feature_set != "contextual":
            used = {c for columns in FEATURE_SETS[feature_set] for c in columns}
            names = encoded_feature_names(encoder, *FEATURE_SETS["contextual"])
            column = "used_features"
            part = VectorSlicer(inputCol="features", outputCol=column, indices=[i for i, (_, c) in enumerate(names) if c in used])
            rows = part.transform(rows)
            stages.append(part)
        learner = make_learner(spec, rows, seed).setFeaturesCol(column)
        return PipelineModel(stages=[*stages, learner.fit(rows)])

    def close(self) -> None:
        for df in [self.train, *[rows for _, rows in self._ready.values()]]:
            df.unpersist()


def fit_key(spec: LearnerSpec, feature_set: str = "contextual", fold: int | None = None, seed: int = 42) -> tuple:
    """What a stored fit was made from; ``fold`` is None for the train split."""
    return spec.name, tuple(sorted(spec.params.items())), feature_set, fold, seed


def fit_pipeline(train: DataFrame, spec: LearnerSpec, feature_set: str = "contextual",
                 seed: int = 42) -> PipelineModel:
    """Fit encoding and learner on training rows."""
    rows = EncodedRows(train)
    try:
        return rows.fit(spec, feature_set, seed)
    finally:
        rows.close()


def fit_encoder(train: DataFrame, feature_set: str = "contextual") -> PipelineModel:
    numeric, categorical = FEATURE_SETS[feature_set]
    t = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=encoder_stages(t, numeric, categorical)).fit(t)
    finally:
        t.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predictions clipped at 0, with the actual target."""
    out = model.transform(with_label(rows))
    return out.select("zone_id", "timestamp", F.col("label").alias("actual"),
                      F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"))


def encoded_feature_names(model: PipelineModel, numeric: list[str], categorical: list[str]) -> list[tuple[str, str]]:
    """(encoded name, source column) for each slot of the feature vector."""
    names = [(c, c) for c in numeric]
    if any(isinstance(s, TargetEncoderModel) for s in model.stages):
        return names + [(c, c) for c in categorical]
    for s in model.stages:
        if isinstance(s, StringIndexerModel):
            for c, labels in zip(categorical, s.labelsArray):
                names += [(f"{c}={v}", c) for v in labels]  # unseen bucket dropped
    return names
