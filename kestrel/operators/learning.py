"""Learned jobs on analyst verdicts: a fraud classifier, client segments, rule tuning.

Features use only what is known at a transaction's time: the row itself and
its card's activity before it. Training and scoring are Spark ML pipelines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import midnight
from kestrel.operators import fraud
from kestrel.operators.velocity import card_velocity
from kestrel.session import new_work_dir

#: Of the card's figures before each transaction, those the classifier uses.
RECENT = ["n_20m", "n_reject_20m", "n_1h", "n_reject_1h", "n_7d", "n_reject_7d"]
FEATURES = ["f_amt", "f_reject", "f_withdraw", "f_payment", "f_hour", "f_terminal_atm", *[f"f_{c}" for c in RECENT]]

SPLIT_DAY = dt.date(2024, 3, 11)


def case_labels(cases: DataFrame) -> DataFrame:
    """Verdict of each transaction's latest case, ties by case id; pending cases dropped."""
    latest = cases.groupBy(F.col("transaction_id").alias("trans_id")).agg(
        F.max_by("is_fraud", F.struct("reviewed_at", "case_id")).alias("is_fraud")
    )
    return latest.filter(F.col("is_fraud").isNotNull()).select(
        "trans_id", F.col("is_fraud").cast("double").alias("label")
    )


def transaction_features(facts: DataFrame) -> DataFrame:
    """``trans_id, trans_date`` and the ``FEATURES`` of every fact; what isn't known is 0."""
    recent = card_velocity(facts).select("trans_id", *[F.log1p(c).alias(f"f_{c}") for c in RECENT])
    rows = facts.select(
        "trans_id",
        "trans_date",
        F.col("amt").cast("double").alias("f_amt"),
        (F.col("oper_result") == "REJECT").cast("double").alias("f_reject"),
        (F.col("oper_type") == "WITHDRAW").cast("double").alias("f_withdraw"),
        (F.col("oper_type") == "PAYMENT").cast("double").alias("f_payment"),
        F.hour("trans_date").cast("double").alias("f_hour"),
        F.col("terminal").startswith("A").cast("double").alias("f_terminal_atm"),
    )
    return rows.join(recent, "trans_id").na.fill(0.0, subset=FEATURES)


def train_classifier(facts: DataFrame, cases: DataFrame, model_path: str, split_day: dt.date = SPLIT_DAY):
    """Fit on transactions before ``split_day``, evaluate on the rest; returns (model, metrics).

    Without a labelled transaction to train on there is no model, and the
    metrics hold the counts and a NULL ``auc``.
    """
    data = transaction_features(facts).join(case_labels(cases), "trans_id")
    is_train = F.coalesce(F.col("trans_date") < midnight(split_day), F.lit(False))
    train, test = data.filter(is_train), data.filter(~is_train)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    spark = facts.sparkSession
    n_train, n_test = train.count(), test.count()
    columns = "n_train bigint, n_test bigint, auc double"
    if not n_train:
        return None, spark.createDataFrame([(n_train, n_test, None)], columns)
    model = pipeline.fit(train)
    model.write().save(model_path)
    scored = model.transform(test)
    auc = None
    if n_test and scored.select("label").distinct().count() > 1:
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    metrics = spark.createDataFrame([(n_train, n_test, auc)], columns)
    return model, metrics


def score(facts: DataFrame, model_path: str | None) -> DataFrame:
    """``trans_id, score``: the fraud probability from the saved model, NULL without one."""
    if model_path is None:
        return facts.select("trans_id", F.lit(None).cast("double").alias("score"))
    model = PipelineModel.load(model_path)
    scored = model.transform(transaction_features(facts))
    return scored.select("trans_id", vector_to_array("probability")[1].alias("score"))


def client_segments(enriched: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Clients clustered by spending behaviour into ``k`` segments with k-means.

    Clustering reads its input many times, so the clients' figures are stored once.
    """
    total = F.coalesce(F.sum("amt").cast("double"), F.lit(0.0))
    per_client = (
        enriched.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.log1p(F.count(F.lit(1)).cast("double")).alias("n_txn"),
            # refunds can leave a total below zero, where log1p alone has no value
            (F.signum(total) * F.log1p(F.abs(total))).alias("amt_total"),
            F.avg((F.col("oper_result") == "REJECT").cast("double")).alias("reject_share"),
            F.count_distinct("terminal_city").cast("double").alias("n_cities"),
            F.avg((F.col("oper_type") == "WITHDRAW").cast("double")).alias("withdraw_share"),
        )
        .na.fill(0.0)
    )
    spark = enriched.sparkSession
    path = new_work_dir(spark, "client-figures")
    per_client.write.parquet(path)
    per_client = spark.read.schema(per_client.schema).parquet(path)
    cols = ["n_txn", "amt_total", "reject_share", "n_cities", "withdraw_share"]
    if per_client.isEmpty():
        return per_client.select("client_id", F.lit(None).cast("int").alias("segment"), *cols)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(per_client)
    return model.transform(per_client).select("client_id", F.col("segment").cast("int").alias("segment"), *cols)


def rule_tuning(enriched: DataFrame, facts: DataFrame, cases: DataFrame) -> DataFrame:
    """Precision and recall of rule variants against analyst verdicts.

    City rule: windows of 30, 60 and 120 minutes with two or three cities.
    Amount rule: runs of two to four rejections within 20 minutes.
    Thresholds of one window are all told from one run of the rule, by the
    number of cities or rejections it found.
    """
    labels = case_labels(cases)
    positives = labels.filter(F.col("label") == 1.0).count()
    out = []
    spark = facts.sparkSession

    def judge(found: DataFrame, n: Column, rule: str, window_min: int, thresholds: tuple[int, ...]):
        most = found.filter(n >= min(thresholds)).groupBy("trans_id").agg(F.max(n).alias("n")).join(labels, "trans_id", "left")
        sums = []
        for k in thresholds:
            hit = F.col("n") >= k
            sums.append(
                F.struct(
                    F.count_if(hit).alias("n_flagged"),
                    F.count_if(hit & F.col("label").isNotNull()).alias("n_labelled"),
                    F.count_if(hit & (F.col("label") == 1.0)).alias("n_fraud"),
                ).alias(str(k))
            )
        got = most.agg(*sums).first()
        for k in thresholds:
            n_flagged, n_labelled, n_fraud = got[str(k)]
            precision = n_fraud / n_labelled if n_labelled else None
            recall = n_fraud / positives if positives else None
            out.append((rule, window_min, k, n_flagged, n_labelled, n_fraud, precision, recall))

    # every window reads the clients' visits twice, so the joins behind them run once
    path = new_work_dir(spark, "client-visits")
    visits = enriched.filter("client_id is not null").select("trans_id", "client_id", "trans_date", "terminal_city")
    visits.write.parquet(path)
    visits = spark.read.schema(visits.schema).parquet(path)
    for minutes in (30, 60, 120):
        cities = fraud.city_counts(visits, window=dt.timedelta(minutes=minutes))
        judge(cities, F.greatest("n_before", "n_after"), "multi_city", minutes, (2, 3))
    runs = fraud.amount_guessing_runs(facts, min_rejects=2)
    judge(runs, F.col("n_rejects"), "amount_guessing", 20, (2, 3, 4))
    schema = (
        "rule string, window_minutes int, threshold int, n_flagged bigint, n_labelled bigint, "
        "n_fraud bigint, precision double, recall double"
    )
    return spark.createDataFrame(out, schema)
