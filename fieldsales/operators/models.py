"""Predictive views: repeat purchase of newly won shops, churn of active shops, sales forecasts.

Features are Spark aggregates and windows over months (bounded per shop or
pair), and the models are Spark ML logistic regressions trained across the
cluster; nothing is collected to the driver but model coefficients and a
handful of month boundaries.
"""

from __future__ import annotations

import datetime as dt
import logging
import statistics
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.columns import SUM_TYPE
from fieldsales.functions.dates import month_text
from fieldsales.operators.classify import PAIR
from fieldsales.operators.monthly import monthly_report, monthly_sales
from fieldsales.operators.relationships import last_sure_order_date, sure_order_date
from fieldsales.profiles import REPORT
from fieldsales.session import by_key, stored

log = logging.getLogger(__name__)

#: The monthly measures that are forecast.
FORECAST = ["total_sales", "new_order_value"]


@dataclass(frozen=True)
class ScoredModel:
    """Scores for every row, and the area under the ROC curve on held-out rows."""

    scores: DataFrame
    test_auc: float | None


def _fit_and_score(
    labelled: DataFrame, scoring: DataFrame, features: list[str], train_flag: str, test_flag: str
) -> tuple[DataFrame, float | None]:
    """Score rows by a model fitted to the training rows; without any, scores are null."""
    assembler = VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=0.01)
    train = labelled.where(F.col(train_flag)).withColumn("_label", F.col("label").cast("double"))
    if train.isEmpty():
        return scoring.withColumn("_score", F.lit(None).cast("double")), None
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(scoring).withColumn("_score", vector_to_array("probability")[1])
    test = scored.where(F.col(test_flag)).withColumn("_label", F.col("label").cast("double"))
    auc = None
    if not test.select("_label").distinct().limit(2).count() < 2:
        evaluator = BinaryClassificationEvaluator(labelCol="_label", rawPredictionCol="_score", metricName="areaUnderROC")
        auc = evaluator.evaluate(test)
    return scored, auc


def _month_index(c: F.Column) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def _month_name(index: str) -> F.Column:
    return F.date_format(F.make_date((F.col(index) / 12).cast("int"), (F.col(index) % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")


def _pair_months(lines: DataFrame, last: Column) -> DataFrame:
    """What each pair ordered in each month, with the maximum ``last`` of its lines.  Lines are dealt out by pair once."""
    dated = by_key(lines.where(F.col("order_date").isNotNull()), *PAIR)
    days = dated.groupBy(*PAIR, "order_date").agg(F.count(F.lit(1)).alias("lines"), F.sum("order_value").alias("value"), last.alias("_last"))
    return days.groupBy(*PAIR, _month_index(F.col("order_date")).alias("_m")).agg(
        F.count(F.lit(1)).alias("_days"),
        F.sum("lines").alias("_lines"),
        F.min_by("lines", "order_date").alias("_first_day_lines"),
        F.sum("value").alias("_value"),
        F.max("_last").alias("_last"),
    )


def _named(table: DataFrame) -> tuple[DataFrame, object]:
    """The rows of a stored table with both names, and the maximum ``_last`` of all rows."""
    named = table.where(F.col("employee").isNotNull() & F.col("shop").isNotNull())
    return named.drop("_last"), table.agg(F.max("_last")).first()[0]


def repeat_purchase_model(lines: DataFrame, window_months: int = 3, test_months: int = 12) -> ScoredModel:
    """Score newly won pairs on ordering again within ``window_months`` of their first month.

    label: a dated line in one of the next ``window_months`` calendar months;
    null when that window passes the latest dated month.  The pairs whose
    first month is among the last ``test_months`` labelled first months are
    held out for testing.  Features use only lines dated up to the end of the
    pair's first month: order days and lines in the first month, first-day
    lines, the shop's lines and employees with others so far.
    """
    months = _pair_months(lines, F.max(_month_index(F.col("order_date"))))
    # One row for each pair, with its months in order: they lie in one task already.
    first = F.min_by(F.struct("_days", "_first_day_lines", "_value"), "_m")
    ordered = F.sort_array(F.collect_list(F.struct("_m", "_lines")))
    pairs = months.groupBy(*PAIR).agg(first.alias("_first"), ordered.alias("_months"), F.max("_last").alias("_last"))
    pairs = pairs.select(
        *PAIR,
        F.col("_months._m")[0].alias("_fm"),
        F.col("_first._days").alias("first_month_days"),
        F.col("_months._lines")[0].alias("first_month_lines"),
        F.col("_first._first_day_lines").alias("first_day_lines"),
        F.log1p(F.greatest(F.col("_first._value"), F.lit(0)).cast("double")).alias("first_month_log_value"),
        F.coalesce(F.get("_months._m", F.lit(1)) <= F.col("_months._m")[0] + window_months, F.lit(False)).alias("_repeat"),
        F.col("_months._m").alias("_m"),
        F.col("_months._lines").alias("_lines"),
        "_last",
    )
    pairs, last_m = _named(stored(pairs, "pair-months"))
    # Pairs are dealt out by shop once.  A shop then has a row for each employee and month, however many lines those have.
    in_shop = by_key(pairs, "shop").select(*(c for c in pairs.columns if c not in ("_m", "_lines")), F.explode(F.arrays_zip("_m", "_lines")).alias("_month"))
    so_far = Window.partitionBy("shop").orderBy("_month._m").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    feats = (
        in_shop.withColumn("_shop_lines", F.sum("_month._lines").over(so_far))
        .withColumn("_emps", F.count_if(F.col("_month._m") == F.col("_fm")).over(so_far))
        .where(F.col("_month._m") == F.col("_fm"))
        .withColumn("other_employee_lines", (F.col("_shop_lines") - F.col("first_month_lines")).cast("double"))
        .withColumn("shop_employees", (F.col("_emps") - 1).cast("double"))
        .withColumn("label", F.when(F.col("_fm") + window_months <= F.lit(last_m), F.col("_repeat")))
    )
    labelled = pairs.where(F.col("_fm") + window_months <= F.lit(last_m)).select("_fm").distinct()
    labelled_months = [r[0] for r in labelled.orderBy(F.desc("_fm")).limit(test_months).collect()]
    feats = feats.withColumn("_test", F.col("label").isNotNull() & F.col("_fm").isin(labelled_months))
    feats = feats.withColumn("_train", F.col("label").isNotNull() & ~F.col("_test"))
    features = [
        "first_month_days",
        "first_month_lines",
        "first_day_lines",
        "first_month_log_value",
        "other_employee_lines",
        "shop_employees",
    ]
    feats = feats.select(*PAIR, "_fm", "label", "_train", "_test", *(F.col(c).cast("double").alias(c) for c in features))
    feats = stored(feats, "repeat-features")
    scored, auc = _fit_and_score(feats, feats, features, "_train", "_test")
    log.info("repeat purchase model: test-set area under ROC = %s", auc)
    first_month = F.date_format(F.make_date((F.col("_fm") / 12).cast("int"), (F.col("_fm") % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")
    out = scored.select(*PAIR, first_month.alias("first_month"), "label", F.col("_score").alias("repeat_score"))
    return ScoredModel(out, auc)


def shop_churn_model(lines: DataFrame, shops: DataFrame, horizon: int = 3, train_cutoffs: int = 6) -> ScoredModel:
    """Score pairs active in the last three months on not ordering in the next ``horizon`` months.

    For a cutoff month c, a pair is active when it ordered in c-2..c and has
    churned when it has no order in c+1..c+horizon.  Models train on
    ``train_cutoffs`` cutoffs, are tested on the last labelled cutoff, and score the pairs active at the latest
    month.  Training labels end before the tested months begin.  Features: months since the last order, active months and value in
    the last year, tenure, the pair's share of the shop's recent lines, and
    the shop's trade channel from the shop master (exact, unique name).
    """
    pm, sure = _named(stored(_pair_months(lines, sure_order_date()), "pair-months"))
    last_m = sure.year * 12 + sure.month - 1 if sure else None
    if last_m is None:
        empty = pm.select(*PAIR, F.lit(None).cast("string").alias("cutoff_month"), F.lit(None).cast("double").alias("churn_score")).limit(0)
        return ScoredModel(empty, None)
    test_c = last_m - horizon
    cutoffs = [test_c - horizon - k for k in range(train_cutoffs)] + [test_c, last_m]
    # each pair-month row feeds the cutoffs up to twelve months after it and
    # the cutoffs up to ``horizon`` months before it (for the label)
    rows = pm.select("*", F.explode(F.array(*(F.lit(c) for c in cutoffs))).alias("cutoff")).where(
        (F.col("cutoff") >= F.col("_m") - horizon) & (F.col("cutoff") < F.col("_m") + 12)
    )
    per_cut = rows.groupBy(*PAIR, "cutoff").agg(
        F.max(F.when(F.col("_m") <= F.col("cutoff"), F.col("_m"))).alias("_last"),
        F.count_if((F.col("_m") <= F.col("cutoff")) & (F.col("_m") > F.col("cutoff") - 12)).alias("active_months_year"),
        F.sum(F.when((F.col("_m") <= F.col("cutoff")) & (F.col("_m") > F.col("cutoff") - 12), F.col("_value"))).alias("_value_year"),
        F.sum(F.when((F.col("_m") <= F.col("cutoff")) & (F.col("_m") > F.col("cutoff") - 3), F.col("_lines"))).alias("_recent_lines"),
        F.bool_or((F.col("_m") > F.col("cutoff")) & (F.col("_m") <= F.col("cutoff") + horizon)).alias("_ordered_after"),
    )
    firsts = pm.groupBy(*PAIR).agg(F.min("_m").alias("_first"))
    active = per_cut.where(F.col("_last") > F.col("cutoff") - 3).join(firsts, list(PAIR))
    active = active.withColumn("_shop_recent", F.sum("_recent_lines").over(Window.partitionBy("shop", "cutoff")))
    channels = shops.groupBy(F.col("shop_name").alias("shop")).agg(
        F.when(F.count(F.lit(1)) == 1, F.max("channel")).alias("_channel")
    )
    # The trade channels of the master: a code list of the company, not one for each shop.
    channel_names = sorted(r[0] for r in shops.where("channel is not null").select("channel").distinct().collect())
    feats = active.join(channels, "shop", "left")
    feats = feats.select(
        *PAIR,
        "cutoff",
        F.when(F.col("cutoff") <= F.lit(test_c), ~F.col("_ordered_after")).alias("label"),
        (F.col("cutoff") - F.col("_last")).cast("double").alias("months_since_last"),
        F.col("active_months_year").cast("double").alias("active_months_year"),
        F.log1p(F.greatest(F.coalesce(F.col("_value_year"), F.lit(0)), F.lit(0)).cast("double")).alias("log_value_year"),
        (F.col("cutoff") - F.col("_first")).cast("double").alias("tenure_months"),
        (F.col("_recent_lines") / F.col("_shop_recent")).cast("double").alias("share_of_shop"),
        *(F.coalesce(F.col("_channel") == c, F.lit(False)).cast("double").alias(f"channel_{i}") for i, c in enumerate(channel_names)),
    )
    feats = stored(feats, "churn-features").withColumn("_train", F.col("cutoff") < F.lit(test_c)).withColumn("_test", F.col("cutoff") == F.lit(test_c))
    features = ["months_since_last", "active_months_year", "log_value_year", "tenure_months", "share_of_shop"] + [
        f"channel_{i}" for i in range(len(channel_names))
    ]
    test_scored, auc = _fit_and_score(feats, feats.where(F.col("_test") | (F.col("cutoff") == F.lit(last_m))), features, "_train", "_test")
    log.info("shop churn model: test-set area under ROC = %s", auc)
    cutoff_month = F.date_format(F.make_date((F.col("cutoff") / 12).cast("int"), (F.col("cutoff") % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")
    out = test_scored.where(F.col("cutoff") == F.lit(last_m)).select(
        *PAIR, cutoff_month.alias("cutoff_month"), F.col("_score").alias("churn_score")
    )
    return ScoredModel(out, auc)


#: How much a month counts against the next, in an employee's share and in the level of the whole company.
SHARE_MEMORY, LEVEL_MEMORY = 0.8, 0.5


def usual_seasons(totals: dict[int, float], last: int, years: int = 5) -> list[float]:
    """Each calendar month against the year around it, from ``totals`` by month up to ``last``.

    A season counts as far as the years agree on it, and not at all before there are two.
    """
    ratios: dict[int, list[float]] = {k: [] for k in range(12)}
    for month in range(last - 12 * years + 1, last - 5):
        around = [totals.get(month + k, 0.0) for k in range(-6, 7)]
        mean = (sum(around) - (around[0] + around[-1]) / 2) / 12
        if around[0] > 0 and mean > 0:
            ratios[month % 12].append(around[6] / mean)
    seasons = []
    for found in ratios.values():
        apart = statistics.fmean(found) - 1 if len(found) > 1 else 0.0
        doubt = 4 * statistics.variance(found) / len(found) if apart else 0.0
        seasons.append(max(1 + apart * max(0.0, 1 - doubt / apart**2), 0.1) if apart else 1.0)
    return seasons


def monthly_sales_forecast(lines: DataFrame, horizon: int = 3, last_month: int | None = None) -> DataFrame:
    """Each employee's sales and new-business value for the ``horizon`` months after the last known one.

    The last known month is that of ``last_sure_order_date`` (or ``last_month``, as months since year 0); later
    ones hold typing errors only and are left out.  An employee's forecast is their share of the company's
    recent level, times the season of the month ahead.  Shares come from the whole history, idle
    months as zero, and recent months count most.  Forecasts are never negative and are rounded to cents.
    """
    if last_month is None:
        sure = last_sure_order_date(lines)
        last_month = sure.year * 12 + sure.month - 1 if sure else 0
    monthly = monthly_report(lines, REPORT).select("employee", _month_index(F.to_date(F.concat("year_month", F.lit("-01")))).alias("_t"), *FORECAST)
    values = stored(monthly.where(F.col("_t") <= last_month), "forecast-months")
    # One row for each month of the calendar.
    totals = {r["_t"]: r for r in values.groupBy("_t").agg(*(F.sum(c).cast("double").alias(c) for c in FORECAST)).collect()}
    age = F.lit(last_month) - F.col("_t")
    seasons = {c: usual_seasons({t: r[c] for t, r in totals.items()}, last_month) for c in FORECAST}
    season = {c: F.element_at(F.array(*map(F.lit, seasons[c])), (F.col("_t") % 12 + 1).cast("int")) for c in FORECAST}
    months = F.max(age) + 1
    shares = stored(
        values.groupBy("employee").agg(
            months.cast("int").alias("history_months"),
            *(
                (F.sum(F.pow(F.lit(SHARE_MEMORY), age) * F.col(c).cast("double") / season[c]) * (1 - SHARE_MEMORY) / (1 - F.pow(F.lit(SHARE_MEMORY), months))).alias(f"_{c}")
                for c in FORECAST
            ),
        ),
        "forecast-shares",
    )
    whole = shares.agg(*(F.sum(f"_{c}").alias(c) for c in FORECAST)).first()
    ahead = shares.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")).withColumn("_t", F.lit(last_month) + F.col("horizon"))

    def forecast(c: str) -> F.Column:
        recent = sum(LEVEL_MEMORY ** (last_month - t) * r[c] / seasons[c][t % 12] for t, r in totals.items()) * (1 - LEVEL_MEMORY)
        return F.greatest(F.col(f"_{c}") * season[c] * (recent / whole[c] if whole[c] else 0.0), F.lit(0.0)).cast(SUM_TYPE)

    return ahead.select(
        "employee",
        _month_name("_t").alias("year_month"),
        F.col("horizon").cast("int").alias("horizon"),
        forecast("total_sales").alias("forecast_sales"),
        forecast("new_order_value").alias("forecast_new_value"),
        "history_months",
    )


def forecast_backtest(lines: DataFrame, months: int = 3) -> DataFrame:
    """The forecast of the last known ``months``, made without them, beside actual sales and the last month before them.

    One row for each of these months and each employee with sales before them.
    """
    sure = last_sure_order_date(lines)
    last = sure.year * 12 + sure.month - 1 if sure else months
    cut = last - months
    past = lines.where(_month_index(F.col("order_date")) <= cut)
    forecast = monthly_sales_forecast(past, months, cut)
    sales = monthly_sales(lines, REPORT).where(F.col("year_month").between(*(F.lit(f"{t // 12:04}-{t % 12 + 1:02}") for t in (cut, last))))
    sales = stored(sales, "backtest-sales")
    naive = sales.where(F.col("year_month") == f"{cut // 12:04}-{cut % 12 + 1:02}").select("employee", F.col("total_sales").alias("naive"))
    return (
        forecast.join(sales, ["employee", "year_month"], "left")
        .join(naive, "employee", "left")
        .select(
            "employee",
            "year_month",
            *(F.coalesce(c, F.lit(0)).cast(SUM_TYPE).alias(name) for c, name in (("total_sales", "actual_sales"), ("naive", "naive_sales"))),
            F.col("forecast_sales").cast("double").alias("forecast_sales"),
        )
    )


def total_errors(backtest: DataFrame) -> tuple[float, float]:
    """The summed absolute errors of the forecast and of repeating the last known month."""
    errors = (F.coalesce(F.sum(F.abs(F.col(c) - F.col("actual_sales"))), F.lit(0)).cast("double") for c in ("forecast_sales", "naive_sales"))
    return tuple(backtest.agg(*(e.alias(str(i)) for i, e in enumerate(errors))).first())
