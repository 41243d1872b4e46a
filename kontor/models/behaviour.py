"""Account behaviour models: segments, transaction anomaly scores and district forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.operators.enrich import account_districts, district_names
from kontor.operators.joins import join_small
from kontor.operators.ledger import booked, dated_bookings
from kontor.sources.tables import read_table

SEGMENT_FEATURES = ("log_transactions", "log_credits", "log_debits", "mean_balance_k", "card_share",
                    "cash_share", "negative_share", "active_months")


def account_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """Per-account activity profile from booked transactions (one hash aggregate)."""
    t = booked(read_table(spark, root, "trans"), "account_id", "type", "operation", "amount", "balance")
    op = F.col("operation")
    agg = t.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(F.col("type") == "CREDIT", F.col("amount"))).cast("double").alias("credits"),
        F.sum(F.when(F.col("type") == "DEBIT", F.col("amount"))).cast("double").alias("debits"),
        F.avg(F.col("balance").cast("double")).alias("mean_balance"),
        F.count(F.when(op == "CARD_OUT", 1)).alias("card_ops"),
        F.count(F.when(op.isin("CASH_IN", "CASH_OUT"), 1)).alias("cash_ops"),
        F.count(F.when(F.col("balance") < 0, 1)).alias("negative_rows"),
        F.countDistinct(F.trunc("booking_date", "month")).alias("active_months"),
    )
    return agg.select(
        "account_id", "transactions", "credits", "debits", "mean_balance",
        F.log1p("transactions").alias("log_transactions"),
        F.log1p(F.coalesce("credits", F.lit(0.0))).alias("log_credits"),
        F.log1p(F.coalesce("debits", F.lit(0.0))).alias("log_debits"),
        (F.coalesce("mean_balance", F.lit(0.0)) / 1000).alias("mean_balance_k"),
        F.try_divide("card_ops", "transactions").alias("card_share"),
        F.try_divide("cash_ops", "transactions").alias("cash_share"),
        F.try_divide("negative_rows", "transactions").alias("negative_share"),
        F.col("active_months").cast("double").alias("active_months"),
    )


def account_segments(spark: SparkSession, root: str, k: int = 5, seed: int = 11) -> DataFrame:
    """Cluster accounts of the account table into ``k`` behavioural segments (k-means on scaled features)."""
    known = read_table(spark, root, "account").select("account_id").distinct()
    profile = account_behaviour(spark, root).join(known, "account_id")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=50),
    ])
    model = pipe.fit(profile)
    return model.transform(profile).select(
        "account_id", F.col("segment").cast("int").alias("segment"), "transactions", "credits", "debits",
        "mean_balance",
    )


def transaction_anomaly_scores(spark: SparkSession, root: str, min_history: int = 5,
                               threshold: float = 4.0) -> DataFrame:
    """Score each booked transaction by how far its log amount is from the account's earlier ones.

    The history of a transaction is the account's transactions booked on
    earlier days. Per-day sums of log amounts and their squares are
    accumulated over days (one row per account and day), so the running
    mean and deviation never need an account's whole history in one task.
    ``score`` is the absolute z-score, null with fewer than ``min_history``
    earlier transactions.
    """
    t = dated_bookings(read_table(spark, root, "trans"), "account_id", "amount").where(F.col("amount") > 0).withColumn("x", F.log(F.col("amount").cast("double")))
    daily = t.groupBy("account_id", "booking_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx")
    )
    earlier = Window.partitionBy("account_id").orderBy("booking_date").rowsBetween(Window.unboundedPreceding, -1)
    hist = daily.select(
        "account_id", "booking_date",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("hn"),
        F.sum("sx").over(earlier).alias("hsx"),
        F.sum("sxx").over(earlier).alias("hsxx"),
    )
    joined = t.join(hist, ["account_id", "booking_date"])
    mean = F.col("hsx") / F.col("hn")
    var = F.greatest(F.col("hsxx") / F.col("hn") - mean * mean, F.lit(0.0))
    std = F.sqrt(var * F.col("hn") / (F.col("hn") - 1))
    z = F.when(F.col("hn") >= min_history, F.abs(F.col("x") - mean) / F.greatest(std, F.lit(1e-9)))
    return joined.select(
        "trans_id", "account_id", "booking_date", "amount", F.col("hn").alias("history"), z.alias("score"),
        (z >= threshold).alias("is_anomaly"),
    )


def monthly_amount_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Forecast the next ``horizon`` months of booked amount per branch district.

    Per district, a least-squares trend over the monthly series (closed form
    from sums, one aggregate) times a seasonal factor per calendar month
    (the district's mean for that month over its overall monthly mean).
    """
    t = booked(read_table(spark, root, "trans"), "account_id", "amount").where(F.col("booking_date").isNotNull())
    per_account = t.groupBy("account_id", "transaction_year", "transaction_month").agg(
        F.sum("amount").alias("s"))
    located = per_account.join(account_districts(read_table(spark, root, "account")), "account_id")
    series = located.groupBy("district_id", "transaction_year", "transaction_month").agg(
        F.sum("s").cast("double").alias("amount")
    ).withColumn("t", F.col("transaction_year") * 12 + F.col("transaction_month") - 1)
    fit = series.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("amount").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("amount")).alias("sty"),
        F.max("t").alias("last_t"), F.avg("amount").alias("mean_amount"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    season = series.groupBy("district_id", "transaction_month").agg(F.avg("amount").alias("month_mean")).join(
        fit.select("district_id", "mean_amount"), "district_id").select(
        "district_id", "transaction_month",
        F.when(F.col("mean_amount") != 0, F.col("month_mean") / F.col("mean_amount")).otherwise(1.0).alias("factor"))
    ahead = fit.select("district_id", "intercept", "slope", "last_t",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    ahead = ahead.withColumn("t", F.col("last_t") + F.col("step")).select(
        "district_id", "step", "intercept", "slope", "t",
        (F.floor(F.col("t") / 12)).cast("int").alias("transaction_year"),
        (F.pmod(F.col("t"), F.lit(12)) + 1).cast("int").alias("transaction_month"))
    out = ahead.join(season, ["district_id", "transaction_month"], "left")
    out = join_small(out, district_names(read_table(spark, root, "district")).select("district_id", "district_name"),
                     "district_id", "left")
    return out.select(
        "district_id", "district_name", "transaction_year", "transaction_month", "step",
        ((F.col("intercept") + F.col("slope") * F.col("t")) * F.coalesce("factor", F.lit(1.0))).alias(
            "forecast_amount"),
    )
