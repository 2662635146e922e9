"""Model jobs: fitting, scoring, forecasts, hold-out checks, model choice and back-tests.

Each job fits all models that it needs together; see :mod:`doughcast.modeling.boosting`.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doughcast.functions.calendar import calendar_columns
from doughcast.modeling.boosting import LOWEST_BIN, POISSON, SQUARED
from doughcast.modeling.store_models import (
    DEFAULT_SETTINGS,
    SHARED_KEYS,
    Models,
    ModelSettings,
    feature_bins,
    fit_models,
    load_models,
    save_models,
    score_rows,
    units,
)
from doughcast.operators import calendar, features, sales, weather
from doughcast.operators.orders import order_quantities
from doughcast.operators.weather import MEASURES
from doughcast.plans.feature_jobs import BASE_DATE, HORIZON, daily_table, daily_weather, key_bounds, store_dates
from doughcast.plans.model_inputs import KEY, PAST, RULE, input_names, inputs, learnable, targets, with_models, with_target
from doughcast.plans.sales_jobs import require_known_stores
from doughcast.session import data_key, job_dir, materialize
from doughcast.sources.tables import Tables

# Default cutoff of the hold-out checks, and their length in days.
HOLDOUT_CUTOFF = "2025-09-05"
HOLDOUT_DAYS = 28
BASELINE_DAYS = 7


def _day(text: str) -> F.Column:
    return F.lit(text).cast("date")


# ---------------------------------------------------------------------------
# One model per store: train, save, forecast


def training_frame(t: Tables, cutoff: str) -> DataFrame:
    """Model inputs and ``target`` of every daily demand row before ``cutoff``, written once."""
    daily = daily_table(t).where(F.col("date") < _day(cutoff))
    return materialize(t.spark, targets(t, inputs(t, daily, daily_weather(t.weather_payloads))), "training")


def fit_stores(t: Tables, cutoff: str, settings: ModelSettings = DEFAULT_SETTINGS) -> Models:
    """A model for every store with sales before ``cutoff``."""
    rows = training_frame(t, cutoff)
    return fit_models(rows, input_names(rows), settings)


def models_dir_for(spark: SparkSession, data_dir: str, cutoff: str) -> str:
    return job_dir(spark, "models", data_key(data_dir), f"cutoff={cutoff.replace('-', '')}")


def train_store_models(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = BASE_DATE,
    settings: ModelSettings = DEFAULT_SETTINGS,
    models_dir: str | None = None,
) -> DataFrame:
    """Fit and save one model per store; one summary row per store with training rows.

    ``train_rmse`` is measured in units (log1p undone) on the training rows.
    """
    t = Tables(spark, data_dir)
    models = fit_stores(t, cutoff, settings)
    save_models(models, models_dir or models_dir_for(spark, data_dir, cutoff))
    listed = features.feature_lists(t.stores, t.promotions).groupBy("store").agg(F.count("*").cast("int").alias("n_features"))
    about = models.about.select(F.col("model").alias("store"), F.col("rows").alias("train_rows"), F.col("rmse").alias("train_rmse"))
    return about.join(t.stores.select("store", "model_type"), "store").join(listed, "store", "left").select(
        "store", "model_type", "train_rows", "n_features", "train_rmse"
    )


def score_grid(t: Tables, models: Models, base_date: str, horizon: int) -> DataFrame:
    """Raw output for every product and horizon day of the stores that have a model.

    A product has a clean line on some day exactly when it has a daily demand
    row, so the product list is read from the daily table.
    """
    products = daily_table(t).select("store", "product").distinct()
    products = products.join(models.about.select(F.col("model").alias("store")), "store", "left_semi")
    rows = inputs(t, features.prediction_grid(products, base_date, horizon), daily_weather(t.weather_payloads))
    return score_rows(rows.withColumn("model", F.col("store")), input_names(rows), models, KEY)


def score_by_store(
    spark: SparkSession,
    data_dir: str,
    base_date: str = BASE_DATE,
    horizon: int = HORIZON,
    models_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Raw model output for every grid row, each store scored by its own saved model.

    Without ``models_dir``, models are fitted on days before ``base_date`` and saved first. They are always
    loaded back for scoring. A store with grid rows but no saved model is an error.
    """
    t = Tables(spark, data_dir)
    if models_dir is None:
        models_dir = models_dir_for(spark, data_dir, base_date)
        save_models(fit_stores(t, base_date, settings), models_dir)
    stores = [r["store"] for r in daily_table(t).select("store").distinct().collect()]
    if not stores:
        return spark.createDataFrame([], "store string, date date, product string, raw_prediction double")
    return score_grid(t, load_models(spark, models_dir, stores), base_date, horizon).select(*KEY, "raw_prediction")


def order_quantity(
    spark: SparkSession, data_dir: str, base_date: str = BASE_DATE, horizon: int = HORIZON
) -> DataFrame:
    """Predicted units and order quantities from the raw scores of every grid row."""
    raw = score_by_store(spark, data_dir, base_date, horizon)
    stores = Tables(spark, data_dir).stores
    return order_quantities(raw, stores).select(*KEY, "raw_prediction", "predicted_qty", "order_qty")


FORECAST_SCHEMA = "store string, date date, product string, predicted_qty double, order_qty bigint"


def forecast_with(t: Tables, models: Models, base_date: str, horizon: int) -> DataFrame:
    """Units and order quantities of every store that has a model."""
    raw = score_grid(t, models, base_date, horizon).drop("log_target")
    return order_quantities(raw, t.stores).select(*KEY, "predicted_qty", "order_qty")


def store_forecast(t: Tables, forecast: DataFrame, base_date: str, stores: list[str], out_dir: str) -> DataFrame:
    """Write a forecast by store and base date, in place of an earlier one of theirs, and read it back."""
    day = F.lit(base_date).cast("date")
    dated = forecast.withColumn("base_date", day)
    writer = dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("base_date", "store").parquet(out_dir)
    back = t.spark.read.schema(dated.schema).parquet(out_dir)
    return back.where((F.col("base_date") == day) & F.col("store").isin(stores)).select(*forecast.columns)


def forecast_demand(
    spark: SparkSession,
    data_dir: str,
    base_date: str = BASE_DATE,
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit a model per store, then write and return its daily units and order quantities over the horizon.

    Raises where any table has a store that the catalogue lacks.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    require_known_stores(spark, data_dir)
    t = Tables(spark, data_dir)
    models = fit_stores(t, base_date, settings)
    stores = models.names()
    if not stores:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    out = out_dir or job_dir(spark, "forecasts", data_key(data_dir))
    return store_forecast(t, forecast_with(t, models, base_date, horizon), base_date, stores, out)


def forecast_saved_models(
    spark: SparkSession,
    data_dir: str,
    base_date: str = BASE_DATE,
    horizon: int = HORIZON,
    stores: list[str] | None = None,
    cutoff: str = HOLDOUT_CUTOFF,
    models_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast chosen stores from the models that :func:`train_store_models` saved; nothing is fitted.

    Without ``stores``, all stores of the catalogue with sales before ``cutoff``
    are forecast. An unknown store, or one without a saved model, is an error.
    The forecast is written by store and base date and read back.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    t = Tables(spark, data_dir)
    if stores is None:
        known = t.stores.join(daily_table(t).where(F.col("date") < _day(cutoff)), "store", "left_semi")
    else:
        known = t.stores.where(F.col("store").isin(stores))
    chosen = sorted(r["store"] for r in known.select("store").distinct().collect())
    unknown = sorted(set(stores or ()) - set(chosen))
    if unknown:
        raise ValueError(f"unknown stores: {', '.join(unknown)}")
    if not chosen:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    models = load_models(spark, models_dir or models_dir_for(spark, data_dir, cutoff), chosen)
    out = out_dir or job_dir(spark, "saved_model_forecasts", data_key(data_dir))
    return store_forecast(t, forecast_with(t, models, base_date, horizon), base_date, chosen, out)


# ---------------------------------------------------------------------------
# Hold-out checks


def evaluate(scored: DataFrame, baseline: DataFrame, groups: list[str]) -> DataFrame:
    """Mean squared errors of predicted units and of the baseline against ``max(qty, 0)``."""
    keys = [c for c in baseline.columns if c in ("store", "product", "base_date")]
    joined = scored.join(baseline.select(*keys, "baseline_qty"), keys, "left")
    sold, guess = F.greatest("qty", F.lit(0.0)), F.coalesce("baseline_qty", F.lit(0.0))
    return joined.groupBy(*groups).agg(
        F.count("*").alias("holdout_rows"),
        F.avg((units(F.col("raw_prediction"), F.col("log_target")) - sold) ** 2).alias("model_mse"),
        F.avg((guess - sold) ** 2).alias("baseline_mse"),
    )


def _split(rows: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Rows to learn from and rows to check on."""
    return rows.where(F.col("date") < _day(cutoff)), rows.where(F.col("date") >= _day(cutoff))


def _up_to_holdout(t: Tables, cutoff: str) -> DataFrame:
    """Daily demand through the last day of the hold-out that starts at ``cutoff``."""
    return daily_table(t).where(F.col("date") < F.date_add(_day(cutoff), HOLDOUT_DAYS))


def holdout_check(
    spark: SparkSession,
    data_dir: str,
    model_type: str,
    cutoff: str = HOLDOUT_CUTOFF,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Model and baseline mean squared error on the four weeks after ``cutoff``, per store of a type."""
    t = Tables(spark, data_dir)
    daily = _up_to_holdout(t, cutoff).join(t.stores.where(F.col("model_type") == model_type), "store", "left_semi")
    rows = materialize(spark, inputs(t, daily, daily_weather(t.weather_payloads)), "holdout")
    train, hold = _split(rows, cutoff)
    names = input_names(rows)
    models = fit_models(materialize(spark, targets(t, train), "training"), names, settings)
    scored = score_rows(hold.withColumn("model", F.col("store")), names, models, [*KEY, "qty"])
    return evaluate(scored, sales.trailing_baseline(daily_table(t), cutoff, BASELINE_DAYS), ["store"])


def train_poisson_model(spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """Hold-out check of the Poisson-loss stores."""
    return holdout_check(spark, data_dir, "poisson", cutoff)


def train_boosted_model(spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """Hold-out check of the squared-loss boosted stores."""
    return holdout_check(spark, data_dir, "boosted", cutoff)


# Candidates for a store in the order that settles ties: name, loss, and whether log1p of units is learned.
CANDIDATES = (("poisson", POISSON, False), ("boosted", SQUARED, False), ("boosted_log", SQUARED, True))


def score_candidates(rows: DataFrame, cutoff: str, settings: ModelSettings = DEFAULT_SETTINGS, candidates=CANDIDATES) -> DataFrame:
    """Raw output of several kinds of model for the rows from ``cutoff`` on, each fitted to its store's earlier rows.

    ``rows`` are model inputs with ``qty``. All candidates of all stores are fitted together; ``candidate`` names them.
    """
    kinds = F.array(*[
        F.struct(F.lit(name).alias("candidate"), F.lit(loss).alias("loss"), F.lit(log).alias("log_target")) for name, loss, log in candidates
    ])
    tried = rows.withColumn("kind", F.explode(kinds)).select(*rows.columns, "kind.*")
    tried = tried.withColumn("model", F.concat("store", F.lit("/"), "candidate"))
    train, hold = _split(tried, cutoff)
    train = train.join(rows.where(F.col("date") >= _day(cutoff)).select("store").distinct(), "store", "left_semi")
    names = input_names(rows)
    models = fit_models(materialize(rows.sparkSession, with_target(train), "training"), names, settings)
    return score_rows(hold, names, models, [*KEY, "candidate", "qty"])


def choose_store_model(
    spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Errors of every candidate for every store on four weeks that no fit has seen, and the best one."""
    t = Tables(spark, data_dir)
    rows = materialize(spark, inputs(t, _up_to_holdout(t, cutoff), daily_weather(t.weather_payloads)), "holdout")
    baseline = sales.trailing_baseline(daily_table(t), cutoff, BASELINE_DAYS)
    found = evaluate(score_candidates(rows, cutoff, settings), baseline, ["store", "candidate"])
    found = materialize(spark, found, "candidates")
    order = F.array_position(F.array(*[F.lit(name) for name, *_ in CANDIDATES]), F.col("candidate"))
    best = found.groupBy("store").agg(F.min_by("candidate", F.struct("model_mse", order.alias("order"))).alias("best"))
    return found.join(best, "store").select(
        "store", "candidate", "holdout_rows", "model_mse", "baseline_mse", (F.col("candidate") == F.col("best")).alias("chosen")
    )


def train_shared_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = HOLDOUT_CUTOFF,
    settings: ModelSettings = DEFAULT_SETTINGS,
    models_dir: str | None = None,
) -> DataFrame:
    """Fit and save one model over all stores but the last, and check it on all of them.

    The last store in code-point order is withheld and stands for a new one. Stores and products enter as
    average sales, so the model also covers those that it has never seen.
    """
    t = Tables(spark, data_dir)
    rows = inputs(t, _up_to_holdout(t, cutoff), daily_weather(t.weather_payloads))
    rows = rows.withColumns({"model": F.lit("all stores"), "loss": F.lit(POISSON), "log_target": F.lit(False)})
    rows = materialize(spark, with_target(rows), "shared")
    withheld = rows.agg(F.max("store")).first()[0]
    train, hold = _split(rows, cutoff)
    names, seen = input_names(rows), F.col("store") != F.lit(withheld)
    out = models_dir or job_dir(spark, "shared_model", data_key(data_dir), f"cutoff={cutoff.replace('-', '')}")
    fitted = fit_models(train.where(seen), names, settings, SHARED_KEYS)
    save_models(fitted, out)
    learned_from = train.where(seen).select("store").distinct().withColumn("seen", F.lit(True))
    scored = score_rows(hold, names, load_models(spark, out, fitted.names(), SHARED_KEYS), [*KEY, "qty"])
    baseline = sales.trailing_baseline(daily_table(t), cutoff, BASELINE_DAYS).join(learned_from, "store", "left_semi")
    return evaluate(scored, baseline, ["store"]).join(learned_from, "store", "left").select(
        "store", F.coalesce("seen", F.lit(False)).alias("seen"), "holdout_rows", "model_mse", "baseline_mse"
    )


# Groups of inputs, each named by the start of its columns or by the columns themselves.
HOLIDAYS = ("is_holiday", "is_holiday_window", "holiday_weight")


def input_group(name: str) -> str | None:
    """The group that a model input belongs to, if any."""
    if name.startswith((PAST, RULE)):
        return "past_sales" if name.startswith(PAST) else "store_rules"
    if name in HOLIDAYS:
        return "holidays"
    if name in MEASURES:
        return "weather"
    return "promotions" if name.startswith(("event_", "evt_")) or name in PROMOTED else None


PROMOTED = {*features.DEFAULT_GROUPS, *(r.column for r in features.DEFAULT_INTERACTIONS)}
GROUPS = ("past_sales", "store_rules", "promotions", "holidays", "weather")


def input_group_value(
    spark: SparkSession, data_dir: str, cutoff: str = HOLDOUT_CUTOFF, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Hold-out errors of each store's model with all inputs, and again without each group of them.

    Past sales and the stores' own promotion rules are among the inputs. All models are fitted together: a
    model that does without a group gets the bins of nulls for its columns, so features are put into bins only once.
    """
    t = Tables(spark, data_dir)
    rows = with_models(t, inputs(t, _up_to_holdout(t, cutoff), daily_weather(t.weather_payloads), daily_table(t)))
    names = input_names(rows)
    kept = [*KEY, "day_of_week", "qty", "loss", "log_target", "target", "temp_max", "precip", "codes"]
    rows = materialize(spark, rows.withColumn("codes", feature_bins(names)).select(*kept), "holdout")
    tried = rows.withColumn("left_out", F.explode(F.array(*map(F.lit, ("none", *GROUPS)))))
    unknown = F.lit(LOWEST_BIN).cast("byte")
    codes = [F.when(F.col("left_out") == F.lit(input_group(c)), unknown).otherwise(F.col("codes")[i]) for i, c in enumerate(names)]
    tried = tried.withColumns({"codes": F.array(*codes), "model": F.concat("store", F.lit("/"), "left_out")})
    train, hold = _split(tried, cutoff)
    train = learnable(train.join(_split(rows, cutoff)[1].select("store").distinct(), "store", "left_semi"))
    models = fit_models(materialize(spark, train, "training"), names, settings, ready=names)
    scored = score_rows(hold, names, models, [*KEY, "left_out", "qty"], names)
    baseline = sales.trailing_baseline(daily_table(t), cutoff, BASELINE_DAYS)
    found = materialize(spark, evaluate(scored, baseline, ["store", "left_out"]), "group_errors")
    full = found.where("left_out = 'none'").select("store", F.col("model_mse").alias("full_mse"))
    return found.join(full, "store").withColumn("mse_change", F.col("model_mse") - F.col("full_mse")).drop("full_mse")


TRIAL_CUTOFF = "2025-12-04"
TRIAL_HOLIDAY_WINDOW = 3


def check_trial_stores(
    spark: SparkSession, data_dir: str, cutoff: str = TRIAL_CUTOFF, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Both kinds of model on the demand of the trial stores, against the trailing baseline.

    Products that start after ``cutoff`` are scored and counted, but not part of the errors.
    """
    t = Tables(spark, data_dir)
    daily = t.trial_demand.select(
        F.col("trial_store").alias("store"), F.col("sale_date").alias("date"), F.col("product_name").alias("product"),
        F.col("qty").cast("double").alias("qty"), F.col("promo_on").cast("int").alias("event_any"), *MEASURES,
    )
    days = store_dates(daily)
    stores = days.select("store").distinct().withColumn("holiday_window", F.lit(TRIAL_HOLIDAY_WINDOW))
    holidays = calendar.holiday_features(calendar.nearest_holiday(days, key_bounds(daily), stores, t.holidays))
    rows = daily.join(holidays, ["store", "date"], "left").select("*", *calendar_columns(F.col("date")))
    rows = materialize(spark, rows, "trial")
    scored = materialize(spark, score_candidates(rows, cutoff, settings, CANDIDATES[:2]), "trial_scores")
    counted = scored.groupBy("store", "candidate").agg(F.count("*").alias("all_rows"))
    known = scored.join(_split(daily, cutoff)[0].select("store", "product").distinct(), ["store", "product"], "left_semi")
    found = evaluate(known, sales.trailing_baseline(daily, cutoff, BASELINE_DAYS), ["store", "candidate"])
    return found.join(counted, ["store", "candidate"]).select(
        "store", F.col("candidate").alias("model_type"), F.col("all_rows").alias("holdout_rows"), "model_mse", "baseline_mse"
    )


# ---------------------------------------------------------------------------
# Rolling-origin back-test


def mondays(first: str, last: str) -> list[str]:
    """Every Monday from ``first`` through ``last`` (both given as Mondays or any day)."""
    day = date.fromisoformat(first)
    day += timedelta(days=(7 - day.weekday()) % 7)
    out = []
    while day <= date.fromisoformat(last):
        out.append(day.isoformat())
        day += timedelta(days=7)
    return out


def backtest_forecast(
    spark: SparkSession,
    data_dir: str,
    first_base: str = "2025-09-01",
    last_base: str = "2025-12-22",
    horizon: int = HORIZON,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rolling-origin back-test: refit per weekly base date on earlier days only, score the days of the horizon.

    All features but the weather are built and put into bins once. Each base date then takes the earlier rows, with the
    weather as it was known when that day began, and the models of all stores and base dates are fitted together.
    """
    t = Tables(spark, data_dir)
    daily = daily_table(t)
    dates = mondays(first_base, last_base)
    if not dates:
        return spark.createDataFrame([], "store string, base_date date, rows bigint, model_mse double, baseline_mse double")
    known = weather.weather_as_known(weather.flatten_weather(t.weather_payloads))
    none = known.where("false").select("store", "date", *MEASURES)
    rows = with_models(t, inputs(t, daily, none).drop(*MEASURES))
    ready = input_names(rows)
    names = sorted([*ready, *MEASURES])
    rows = rows.withColumn("codes", feature_bins(ready)).select(*KEY, "day_of_week", "qty", "loss", "log_target", "target", "codes")
    rows = materialize(spark, rows, "history")
    base = F.explode(F.array(*map(_day, dates)))
    rows = rows.withColumn("base_date", base).where(F.col("date") < F.date_add("base_date", horizon))
    rows = weather.attach_as_known(rows, known, F.col("base_date").cast("timestamp_ntz"))
    rows = rows.withColumn("model", F.concat("store", F.lit("/"), F.col("base_date").cast("string")))
    train = learnable(rows.where(F.col("date") < F.col("base_date")))
    models = fit_models(materialize(spark, train, "training"), names, settings, ready=ready)
    hold = rows.where(F.col("date") >= F.col("base_date"))
    scored = score_rows(hold, names, models, [*KEY, "base_date", "qty"], ready)
    found = evaluate(scored, sales.trailing_baselines(daily, dates, BASELINE_DAYS), ["store", "base_date"])
    return found.withColumnRenamed("holdout_rows", "rows")
