"""Predictive models over clean orders: lifetime value, churn probability and channel attribution.

Features are aggregated by Spark to one row per customer (or per day) from
clean orders, so training data grows with customers, not with sales lines.
Models are Spark ML estimators trained on the cluster. Customer models use a
time split: features from orders before a cutoff, targets from the horizon
after it; the fitted model then scores features computed over all orders.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.functions import month_start
from cohortmart.operators.kpis import clean_orders

# Months after the cutoff whose orders form the targets.
HORIZON_MONTHS = 6

FEATURES = ["orders", "revenue", "avg_order_value", "recency_days", "active_days", "active_months",
            "orders_last_90d", "revenue_last_90d", "tenure_months"]


def _known_orders(orders: DataFrame) -> DataFrame:
    return (clean_orders(orders).filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
            .select("customer_id", "transaction_date", F.col("order_revenue").cast("double").alias("revenue")))


def cutoff_date(orders: DataFrame, horizon_months: int = HORIZON_MONTHS):
    """Last order date minus the horizon (one scalar from a global aggregate)."""
    last = _known_orders(orders).agg(F.max("transaction_date").alias("d")).first()["d"]
    if last is None:
        raise ValueError("no dated clean orders to model")
    return orders.sparkSession.range(1).select(F.add_months(F.lit(last), -horizon_months).alias("c")).first()["c"]


def customer_features(orders: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """One row per customer with RFM-style features over clean orders before `as_of`."""
    known = _known_orders(orders).filter(F.col("transaction_date") < F.lit(as_of)) \
        .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0.0)))
    recent = F.col("transaction_date") >= F.date_sub(F.lit(as_of), 90)
    feats = known.groupBy("customer_id").agg(
        F.count("*").cast("double").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.datediff(F.lit(as_of), F.max("transaction_date")).cast("double").alias("recency_days"),
        F.datediff(F.max("transaction_date"), F.min("transaction_date")).cast("double").alias("active_days"),
        F.count_distinct(month_start(F.col("transaction_date"))).cast("double").alias("active_months"),
        F.sum(F.when(recent, 1).otherwise(0)).cast("double").alias("orders_last_90d"),
        F.sum(F.when(recent, F.col("revenue")).otherwise(0.0)).alias("revenue_last_90d"),
    ).withColumn("avg_order_value", F.col("revenue") / F.col("orders"))
    tenure = (customers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.max("tenure_months").cast("double").alias("tenure_months")))
    # Orders whose lines all lack a price have no revenue; such features count as 0.
    return feats.join(tenure, "customer_id", "left").fillna(0.0, subset=FEATURES)


def customer_targets(orders: DataFrame, start, horizon_months: int = HORIZON_MONTHS) -> DataFrame:
    """Per customer: revenue and order count in [start, start + horizon)."""
    end = F.add_months(F.lit(start), horizon_months)
    window = (F.col("transaction_date") >= F.lit(start)) & (F.col("transaction_date") < end)
    return (_known_orders(orders).filter(window).groupBy("customer_id")
            .agg(F.sum("revenue").alias("future_revenue"), F.count("*").alias("future_orders")))


def training_set(orders: DataFrame, customers: DataFrame, horizon_months: int = HORIZON_MONTHS) -> DataFrame:
    """Features before the cutoff joined to targets after it (customers without later orders get 0)."""
    cut = cutoff_date(orders, horizon_months)
    return (customer_features(orders, customers, cut)
            .join(customer_targets(orders, cut, horizon_months), "customer_id", "left")
            .fillna({"future_revenue": 0.0, "future_orders": 0})
            .withColumn("churned", (F.col("future_orders") == 0).cast("double")))


def _assembler():
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")


def fit_lifetime_value(train: DataFrame, seed: int = 7):
    """Gradient-boosted trees predicting horizon revenue from the features."""
    gbt = GBTRegressor(featuresCol="features", labelCol="future_revenue", maxIter=40, maxDepth=4, seed=seed)
    return Pipeline(stages=[_assembler(), gbt]).fit(train)


def fit_churn(train: DataFrame):
    """Logistic regression on scaled features for the probability of no order in the horizon."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="scaled", labelCol="churned", maxIter=100, regParam=0.01)
    return Pipeline(stages=[_assembler(), scaler, lr]).fit(train)


def holdout_rmse(model, test: DataFrame) -> float:
    return RegressionEvaluator(labelCol="future_revenue", predictionCol="prediction", metricName="rmse") \
        .evaluate(model.transform(test))


def holdout_auc(model, test: DataFrame) -> float:
    return BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(model.transform(test))


def customer_lifetime_value_model(orders: DataFrame, customers: DataFrame,
                                  horizon_months: int = HORIZON_MONTHS) -> DataFrame:
    """Per customer: history to date and predicted revenue over the next horizon."""
    model = fit_lifetime_value(training_set(orders, customers, horizon_months))
    last = _known_orders(orders).agg(F.max("transaction_date")).first()[0]
    now = orders.sparkSession.range(1).select(F.date_add(F.lit(last), 1).alias("d")).first()["d"]
    scored = model.transform(customer_features(orders, customers, now))
    return scored.select(
        "customer_id", F.col("orders").cast("bigint").alias("orders"), F.round("revenue", 2).alias("revenue"),
        "recency_days", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_revenue"),
        F.lit(horizon_months).alias("horizon_months"))


def churn_probability_model(orders: DataFrame, customers: DataFrame,
                            horizon_months: int = HORIZON_MONTHS) -> DataFrame:
    """Per customer: probability of placing no clean order over the next horizon."""
    model = fit_churn(training_set(orders, customers, horizon_months))
    last = _known_orders(orders).agg(F.max("transaction_date")).first()[0]
    now = orders.sparkSession.range(1).select(F.date_add(F.lit(last), 1).alias("d")).first()["d"]
    scored = model.transform(customer_features(orders, customers, now))
    return scored.select(
        "customer_id", F.col("orders").cast("bigint").alias("orders"), "recency_days",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.lit(horizon_months).alias("horizon_months"))


def daily_revenue_and_spend(orders: DataFrame, marketing_daily: DataFrame) -> DataFrame:
    """One row per day with revenue or spend, NULL for orders without a date: clean revenue and spend per channel."""
    revenue = (clean_orders(orders).groupBy(F.col("transaction_date").alias("day"))
               .agg(F.sum("order_revenue").cast("double").alias("revenue")))
    spend = (marketing_daily.filter(F.col("spend_date").isNotNull()).groupBy(F.col("spend_date").alias("day"))
             .agg(F.sum(F.when(F.col("channel") == "Online", F.col("spend"))).cast("double").alias("online"),
                  F.sum(F.when(F.col("channel") == "Offline", F.col("spend"))).cast("double").alias("offline")))
    return (spend.join(revenue, "day", "full")
            .fillna({"revenue": 0.0, "online": 0.0, "offline": 0.0}))


def fit_attribution(daily: DataFrame):
    """Revenue = base + a·online + b·offline, least squares with non-negative channel effects."""
    assembler = VectorAssembler(inputCols=["online", "offline"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="revenue", fitIntercept=True, regParam=0.0,
                          solver="normal")
    model = Pipeline(stages=[assembler, lr]).fit(daily)
    coef = model.stages[-1].coefficients
    return model, max(coef[0], 0.0), max(coef[1], 0.0)


def marketing_attribution_model(orders: DataFrame, marketing_daily: DataFrame) -> DataFrame:
    """Per month and channel: spend, revenue attributed to the channel, and its attributed return.

    Each day's revenue is split between a baseline and the two channels in
    proportion to the fitted contributions (effect × spend), so the three
    parts add up to the day's actual revenue.
    """
    daily = daily_revenue_and_spend(orders, marketing_daily)
    _, a, b = fit_attribution(daily)
    base = F.greatest(F.col("revenue") - F.lit(a) * F.col("online") - F.lit(b) * F.col("offline"), F.lit(0.0))
    online_part = F.lit(a) * F.col("online")
    offline_part = F.lit(b) * F.col("offline")
    total = base + online_part + offline_part
    share = lambda part: F.when(total > 0, part / total * F.col("revenue")).otherwise(F.lit(0.0))
    split = daily.select(month_start(F.col("day")).alias("month_start_date"), "online", "offline",
                         share(online_part).alias("online_rev"), share(offline_part).alias("offline_rev"),
                         share(base).alias("base_rev"))
    monthly = split.groupBy("month_start_date").agg(
        F.sum("online").alias("Online_spend"), F.sum("offline").alias("Offline_spend"),
        F.sum("online_rev").alias("Online_rev"), F.sum("offline_rev").alias("Offline_rev"),
        F.sum("base_rev").alias("baseline_revenue"))
    rows = [F.struct(F.lit(ch).alias("channel"), F.col(f"{ch}_spend").alias("spend"),
                     F.col(f"{ch}_rev").alias("attributed_revenue")) for ch in ("Online", "Offline")]
    long = monthly.select("month_start_date", "baseline_revenue", F.explode(F.array(*rows)).alias("r"))
    return (long.select("month_start_date", "r.channel", F.round("r.spend", 2).alias("spend"),
                        F.round("r.attributed_revenue", 2).alias("attributed_revenue"),
                        F.round(F.try_divide(F.col("r.attributed_revenue"), F.col("r.spend")), 4)
                        .alias("attributed_roas"),
                        F.round("baseline_revenue", 2).alias("baseline_revenue"))
            .orderBy("month_start_date", "channel"))
