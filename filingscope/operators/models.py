"""Learned models over client behaviour and company demand (``pyspark.ml``).

Features are built per client address from its own lines with aggregates;
models train and score as Spark ML pipelines, so nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingscope.functions import is_clock_time
from filingscope.session import checkpoint_dir

def _rows():
    """Row count of a group."""
    return F.count(F.lit(1))

CLIENT_FEATURES = [
    "lines", "days", "max_day_lines", "lines_per_day", "error_share", "crawler_share",
    "index_share", "norefer_share", "noagent_share", "browser_share", "filings",
    "companies", "filings_per_line", "hours", "night_share", "mean_find", "size_log_mean",
]


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def client_features(logs: DataFrame) -> DataFrame:
    """Behaviour of each non-NULL address from its own lines: volume, spread
    over days and hours, error and flag shares, breadth of filings."""
    rows = logs.where(F.col("ip_address").isNotNull())
    hour = F.when(is_clock_time("access_time"), F.substring("access_time", 1, 2).cast("int"))
    per_day = (rows.groupBy("ip_address", "access_date").agg(_rows().alias("__n"))
               .groupBy("ip_address").agg(F.max("__n").alias("max_day_lines"),
                                          F.count(F.lit(1)).alias("days")))
    stats = rows.groupBy("ip_address").agg(
        _rows().cast("double").alias("lines"),
        _share(F.col("code") >= 400).alias("error_share"),
        _share(F.col("crawler") == 1).alias("crawler_share"),
        _share(F.col("idx") == 1).alias("index_share"),
        _share(F.col("norefer") == 1).alias("norefer_share"),
        _share(F.col("noagent") == 1).alias("noagent_share"),
        _share(F.col("browser").isNotNull()).alias("browser_share"),
        F.count_distinct("cik", "accession").cast("double").alias("filings"),
        F.count_distinct("cik").cast("double").alias("companies"),
        F.count_distinct(hour).cast("double").alias("hours"),
        _share(hour < 6).alias("night_share"),
        F.coalesce(F.avg("find"), F.lit(0.0)).alias("mean_find"),
        F.coalesce(F.avg(F.log1p(F.greatest(F.col("size"), F.lit(0)))), F.lit(0.0))
        .alias("size_log_mean"))
    out = stats.join(per_day, "ip_address")
    return out.select(
        "ip_address", "lines", F.col("days").cast("double").alias("days"),
        F.col("max_day_lines").cast("double").alias("max_day_lines"),
        (F.col("lines") / F.col("days")).alias("lines_per_day"),
        "error_share", "crawler_share", "index_share", "norefer_share", "noagent_share",
        "browser_share", "filings", "companies",
        (F.col("filings") / F.col("lines")).alias("filings_per_line"),
        "hours", "night_share", "mean_find", "size_log_mean")


def latest_labels(labels: DataFrame) -> DataFrame:
    """Per address, the label of its latest review."""
    return labels.groupBy("ip_address").agg(
        F.max_by("is_robot", "reviewed_on").cast("double").alias("label"))


def holdout_flag(seed: int, share: float = 0.2):
    """A reproducible random split of addresses: True for about ``share``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("ip_address")), F.lit(1 << 30)) / float(1 << 30)
    return draw < share


def train_robot_classifier(features: DataFrame, labels: DataFrame, seed: int = 7,
                           holdout_share: float = 0.2) -> tuple[PipelineModel, dict]:
    """Fit a gradient-boosted tree classifier on labelled addresses, holding
    out a random ``holdout_share`` of them; returns the model and held-out
    AUC and accuracy at threshold 0.5."""
    data = features.join(latest_labels(labels), "ip_address").withColumn(
        "__holdout", holdout_flag(seed, holdout_share))
    assembler = VectorAssembler(inputCols=CLIENT_FEATURES, outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=3,
                        stepSize=0.1, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(data.where(~F.col("__holdout")))
    scored = model.transform(data.where(F.col("__holdout")))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC",
                                        rawPredictionCol="rawPrediction").evaluate(scored)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    held = scored.count()
    return model, {"heldout_auc": auc, "heldout_accuracy": acc, "heldout_clients": held}


def score_clients(model: PipelineModel, features: DataFrame) -> DataFrame:
    """p_robot in [0, 1] per address."""
    return model.transform(features).select(
        "ip_address", vector_to_array("probability")[1].alias("p_robot"))


def client_segments(features: DataFrame, k: int = 3, seed: int = 11) -> DataFrame:
    """Cluster addresses into ``k`` behaviour segments (k-means on scaled,
    log-compressed features) and name them by their centres: the heaviest
    hitters are scrapers, the broadest readers researchers, the rest casual.

    The features, one row per address, are stored first: fitting and naming the
    segments read them several times."""
    checkpoint_dir(features.sparkSession)
    features = features.checkpoint(eager=True)
    used = ["lines", "lines_per_day", "max_day_lines", "days", "filings", "companies",
            "error_share", "index_share", "hours"]
    logged = features.select("ip_address", *[F.log1p(F.col(c)).alias(c) for c in used])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=used, outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    clustered = pipeline.fit(logged).transform(logged).select("ip_address", "cluster")
    out = clustered.join(features, "ip_address")
    centres = out.groupBy("cluster").agg(F.avg("lines_per_day").alias("__volume"),
                                         F.avg("companies").alias("__breadth"))
    by_volume = Window.orderBy(F.desc("__volume"))
    ranked = centres.withColumn("__v", F.row_number().over(by_volume))
    by_breadth = Window.orderBy(F.col("__v") == 1, F.desc("__breadth"))
    # One row per cluster (k rows), so these windows are tiny.
    named = (ranked.withColumn("__b", F.row_number().over(by_breadth))
             .select("cluster", F.when(F.col("__v") == 1, "scraper")
                     .when(F.col("__b") == 1, "researcher").otherwise("casual").alias("segment")))
    return out.join(F.broadcast(named), "cluster").select(
        "ip_address", "cluster", "segment", "lines", "days", "lines_per_day", "companies",
        "filings", "error_share")


def company_daily_counts(base_table: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """(cik, access_date, requests) for every company seen in the span and
    every day of it, zero days included."""
    rows = base_table.where(F.col("access_date").between(
        F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
    counts = rows.groupBy("cik", "access_date").agg(_rows().alias("requests"))
    grid = (rows.select("cik").distinct()
            .select("cik", F.explode(F.sequence(F.to_date(F.lit(first_day)),
                                                F.to_date(F.lit(last_day)))).alias("access_date")))
    return (grid.join(counts, ["cik", "access_date"], "left")
            .select("cik", "access_date", F.coalesce("requests", F.lit(0)).alias("requests")))


FORECASTERS = {
    # name: (number of most recent days averaged; None = all training days)
    "last_day": 1, "mean_3": 3, "mean_7": 7, "mean_all": None,
}


def _forecasts(daily: DataFrame, target: str) -> DataFrame:
    """Every forecaster's prediction per company for ``target`` from the days before."""
    age = F.datediff(F.to_date(F.lit(target)), F.col("access_date"))
    past = daily.where(age >= 1)
    aggs = []
    for name, days in FORECASTERS.items():
        cond = F.lit(True) if days is None else (age <= days)
        aggs.append(F.avg(F.when(cond, F.col("requests"))).alias(name))
    return past.groupBy("cik").agg(*aggs)


def forecast_company_requests(base_table: DataFrame, first_day: str, last_train_day: str,
                              backtest_days: int = 3) -> tuple[DataFrame, str]:
    """Forecast each company's requests on the day after ``last_train_day``.

    Candidates are simple forecasters over zero-filled daily counts; the one
    with the smallest total absolute error over the last ``backtest_days``
    training days (each predicted from the days before it) is used.
    Returns (cik, forecast) and the chosen forecaster's name.
    """
    import datetime as dt

    daily = company_daily_counts(base_table, first_day, last_train_day).cache()
    last = dt.date.fromisoformat(last_train_day)
    errors = None
    for back in range(backtest_days):
        target = (last - dt.timedelta(days=back)).isoformat()
        preds = _forecasts(daily.where(F.col("access_date") < F.to_date(F.lit(target))), target)
        actual = daily.where(F.col("access_date") == F.to_date(F.lit(target))) \
            .select("cik", F.col("requests").alias("__actual"))
        err = preds.join(actual, "cik").agg(
            *[F.sum(F.abs(F.col(n) - F.col("__actual"))).alias(n) for n in FORECASTERS])
        errors = err if errors is None else errors.unionByName(err)
    totals = errors.agg(*[F.sum(n).alias(n) for n in FORECASTERS]).first().asDict()
    best = min(FORECASTERS, key=lambda n: (totals[n] if totals[n] is not None else float("inf")))
    target = (last + dt.timedelta(days=1)).isoformat()
    out = _forecasts(daily, target).select(
        "cik", F.greatest(F.coalesce(F.col(best), F.lit(0.0)), F.lit(0.0)).alias("forecast"))
    return out, best
