"""Models over clean trips: who rides (subscriber or casual customer) and next month's demand.

Both run as Spark jobs over the whole clean table. The classifier is a
logistic regression trained with Spark ML's distributed optimiser and
applied as a native expression; the forecast is a per-station least-squares
trend computed with grouped aggregates, so neither pulls trips to the
driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclometrics.functions import expressions as X
from cyclometrics.sources.storage import ensure_checkpoint_dir

SUBSCRIBER = "Subscriber"
CUSTOMER = "Customer"


# One-hot levels of the categorical features; anything else falls in "other".
GENERATION_LEVELS = [-1, 0, 1, 2, 3, 4, 5]
GENDER_LEVELS = [0, 1, 2]
HOURS = list(range(24))

#: Labelled lines that the classifier learns from.
TRAINING_ROWS = 1_000_000


def user_type_features(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric features of each clean line for the user-type classifier, and their names.

    Categorical inputs (generation, gender, start hour) are one-hot columns
    built with native expressions.
    """
    start = X.parse_wall_clock("start_time")
    numeric = {
        "log_duration": F.log1p(F.col("trip_duration").cast("double")),
        "log_distance": F.log1p(F.col("station_distance").cast("double")),
        "round_trip": (F.col("start_station_id") == F.col("end_station_id")).cast("double"),
        "weekend": F.when(F.dayofweek(start).isin(1, 7), F.lit(1.0)).otherwise(F.lit(0.0)),
    }
    numeric.update({f"slot{k}": F.col(f"timeslot_{k}").cast("double") for k in range(4)})
    onehot = {}
    for g in GENERATION_LEVELS:
        onehot[f"gen_{g}".replace("-", "m")] = (F.col("generation") == F.lit(g)).cast("double")
    for g in GENDER_LEVELS:
        onehot[f"gender_{g}"] = F.coalesce((F.col("gender") == F.lit(g)).cast("double"), F.lit(0.0))
    onehot["gender_other"] = F.when(F.col("gender").isin(*GENDER_LEVELS), F.lit(0.0)).otherwise(F.lit(1.0))
    hour = F.hour(start)
    for h in HOURS:
        onehot[f"hour_{h}"] = (hour == F.lit(h)).cast("double")
    cols = {**numeric, **onehot}
    feats = lines.select(
        "source_file",
        "line_no",
        "year_month",
        "user_type",
        *[c.alias(name) for name, c in cols.items()],
    )
    return feats, list(cols)


def is_holdout(seed_cols: list[str], fraction: float = 0.2) -> F.Column:
    """Deterministic split of lines by a hash of their key, independent of partitioning."""
    h = F.pmod(F.xxhash64(*[F.col(c) for c in seed_cols]), F.lit(1000))
    return h < F.lit(int(fraction * 1000))


def logistic_margin(names: list[str], coefficients: list[float], intercept: float) -> F.Column:
    """``intercept + sum(coefficient * feature)`` as one native expression."""
    expr = F.lit(float(intercept))
    for name, w in zip(names, coefficients):
        if w != 0.0:
            expr = expr + F.lit(float(w)) * F.col(name)
    return expr


def predict_user_type(
    lines: DataFrame, holdout_fraction: float = 0.2, max_iter: int = 25, reg: float = 0.001, training_rows: int = TRAINING_ROWS
):
    """Train on labelled lines outside the hold-out; score every clean line.

    About ``training_rows`` of the labelled lines are learned from, chosen by
    a hash of their key, however many there are.

    Training is Spark ML's distributed logistic regression (it standardises
    features internally and reports coefficients on the original scale).
    Scoring applies the fitted coefficients as a native expression, so it
    runs inside whole-stage code generation.

    Returns (scores, model): scores has source_file, line_no, year_month,
    user_type, predicted_user_type, customer_probability and holdout.
    """
    feats, names = user_type_features(lines)
    feats = feats.withColumn("holdout", is_holdout(["source_file", "line_no"], holdout_fraction))
    labelled = feats.where(F.col("user_type").isin(SUBSCRIBER, CUSTOMER)).withColumn(
        "label", (F.col("user_type") == F.lit(CUSTOMER)).cast("double")
    )
    known = lines.where(F.col("user_type").isin(SUBSCRIBER, CUSTOMER) & ~is_holdout(["source_file", "line_no"], holdout_fraction))
    share = min(1.0, training_rows / max(known.count(), 1))
    drawn = F.pmod(F.xxhash64("source_file", "line_no", F.lit("training")), F.lit(1 << 30)) < int(share * (1 << 30))
    train = VectorAssembler(inputCols=names, outputCol="features").transform(labelled.where(~F.col("holdout") & drawn))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg).fit(train)
    margin = logistic_margin(names, model.coefficients.toArray().tolist(), model.intercept)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    scores = feats.select(
        "source_file",
        "line_no",
        "year_month",
        "user_type",
        F.when(prob > F.lit(0.5), F.lit(CUSTOMER)).otherwise(F.lit(SUBSCRIBER)).alias("predicted_user_type"),
        prob.alias("customer_probability"),
        "holdout",
    )
    return scores, model


def month_index(year_month: F.Column) -> F.Column:
    """Months since year 0 (``YYYYMM`` -> 12 * YYYY + MM - 1), for month arithmetic; null if not digits."""
    return (
        F.substring(year_month, 1, 4).try_cast("int") * F.lit(12)
        + F.substring(year_month, 5, 2).try_cast("int")
        - F.lit(1)
    )


def index_to_month(idx: F.Column) -> F.Column:
    return F.format_string("%04d%02d", F.floor(idx / F.lit(12)).cast("int"), (F.pmod(idx, F.lit(12)) + F.lit(1)).cast("int"))


def forecast_station_demand(clean: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Forecast each station's departures in the month after the last month with trips.

    For every station, the departures of all months (months without
    departures count as 0, from the station's first active month on) are fitted with a least-squares line, evaluated one month
    ahead and floored at 0. Stations where trips only end, and those of the station list without trips, get 0. Missing months are handled in closed form, so no
    station x month grid is built.
    """
    ends = [F.struct(F.col("start_station_id").alias("station_id"), F.lit(1.0).alias("y"))]
    if "end_station_id" in clean.columns:
        ends.append(F.struct(F.col("end_station_id").alias("station_id"), F.lit(0.0).alias("y")))
    per = clean.select(month_index(F.col("year_month")).alias("t"), F.inline(F.array(*ends))).groupBy("station_id", "t").agg(F.sum("y").alias("y"))
    # The small counts are stored once, so the trips are not cleaned again for each use.
    ensure_checkpoint_dir(clean.sparkSession)
    per = per.checkpoint()
    last = per.agg(F.max("t")).first()[0]
    if last is None:
        return clean.sparkSession.createDataFrame(
            [], "station_id string, forecast_month string, forecast_departures double, months_used int, last_departures long"
        )
    last_t = F.lit(int(last))
    # Months are centred on the last month (x = t - last <= 0) for a well-conditioned fit.
    centred = per.where("y > 0").withColumn("x", (F.col("t") - last_t).cast("double"))
    stats = centred.groupBy("station_id").agg(
        F.min("x").alias("x0"),
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("x")).alias("sxy"),
        F.sum(F.when(F.col("x") == F.lit(0.0), F.col("y")).otherwise(F.lit(0.0))).alias("last_departures"),
    )
    # Over the dense range x0..0 of m months, sum(x) and sum(x^2) have closed forms.
    k = -F.col("x0")
    m = k + F.lit(1.0)
    sx = -k * m / F.lit(2.0)
    sxx = k * m * (F.lit(2.0) * k + F.lit(1.0)) / F.lit(6.0)
    denom = m * sxx - sx * sx
    slope = F.when(denom > 0, (m * F.col("sxy") - sx * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * sx) / m
    pred = intercept + slope
    out = stats.select(
        "station_id",
        index_to_month(last_t + F.lit(1)).alias("forecast_month"),
        F.greatest(pred, F.lit(0.0)).alias("forecast_departures"),
        m.cast("int").alias("months_used"),
        F.col("last_departures").cast("long").alias("last_departures"),
    )
    known = per.select("station_id")
    if stations is not None:
        known = known.unionByName(stations.select("station_id"))
    missing = (
        known.where("station_id IS NOT NULL")
        .distinct()
        .join(out.select("station_id"), "station_id", "left_anti")
        .select(
            "station_id",
            index_to_month(last_t + F.lit(1)).alias("forecast_month"),
            F.lit(0.0).alias("forecast_departures"),
            F.lit(0).alias("months_used"),
            F.lit(0).cast("long").alias("last_departures"),
        )
    )
    return out.unionByName(missing)
