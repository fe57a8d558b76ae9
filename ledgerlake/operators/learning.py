"""Peer groups and sector prediction with Spark ML.

Both models train on per-company or per-period features that Spark computes
from silver and the provider profiles; fitting and scoring run as Spark jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    RegexTokenizer,
    StandardScaler,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_number

PROFILE_FEATURES = ("ebitda_margin", "leverage", "cash_conversion")


def profile_features(silver: DataFrame) -> DataFrame:
    """Per company-period: EBITDA margin, leverage (net debt / EBITDA) and cash conversion
    (free cash flow / EBITDA).  ``complete`` is true where all three are numbers."""
    e = F.col("ebitda")
    pos = is_number(e) & (e > 0)
    df = silver.select("ticker", "date", "sector", "year", "ebitda_margin",
                       F.when(pos, F.col("net_debt") / e).alias("leverage"),
                       F.when(pos, F.col("free_cash_flow") / e).alias("cash_conversion"))
    ok = F.lit(True)
    for c in PROFILE_FEATURES:
        ok = ok & is_number(F.col(c))
    return df.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).withColumn("complete", F.coalesce(ok, F.lit(False)))


def company_clusters(silver: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """K-means peer groups of company-periods on standardized margin, leverage and cash conversion.

    The model sees the inverse hyperbolic sine of each ratio, which grows like a
    logarithm, so that a near-zero EBITDA does not dominate the distances.  The
    result holds the ratios themselves.  Periods that lack a ratio stay, with a null cluster.
    """
    periods = profile_features(silver).persist()
    feats = periods.where("complete").withColumns({f"scaled_{c}": F.asinh(c) for c in PROFILE_FEATURES})
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"scaled_{c}" for c in PROFILE_FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    columns = ["ticker", "date", "sector", "year", *PROFILE_FEATURES]
    return model.transform(feats).select(*columns, F.col("cluster").cast("int")).unionByName(
        periods.where("NOT complete").select(*columns, F.lit(None).cast("int").alias("cluster")))


def company_features(silver: DataFrame, profiles_latest: DataFrame) -> DataFrame:
    """One row per company: average financial ratios and its provider description text."""
    fin = silver.groupBy("ticker").agg(
        *[F.avg(F.when(is_number(F.col(c)), F.col(c))).alias(f"avg_{c}")
          for c in ("gross_margin", "ebitda_margin")],
        F.count(F.lit(1)).alias("periods"))
    text = profiles_latest.select("ticker", F.concat_ws(" ", F.col("industry"), F.col("summary")).alias("text"))
    df = fin.join(text, "ticker", "full_outer")
    return df.select(
        "ticker",
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        *[F.coalesce(F.col(f"avg_{c}"), F.lit(0.0)).alias(f"avg_{c}") for c in ("gross_margin", "ebitda_margin")],
        F.col("avg_gross_margin").isNull().cast("double").alias("no_financials"),
    ).where(F.col("ticker").isNotNull())


def sector_model(num_features: int = 1 << 14) -> Pipeline:
    """Text (TF-IDF of the description) plus average ratios into a multinomial logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+", toLowercase=True),
        StopWordsRemover(inputCol="words", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf"),
        VectorAssembler(inputCols=["tfidf", "avg_gross_margin", "avg_ebitda_margin", "no_financials"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01,
                           family="multinomial"),
    ])


def fit_sector_model(features: DataFrame, lookup: DataFrame):
    """(label names, fitted pipeline) from the companies the dimension knows."""
    labelled = features.join(lookup.select("ticker", "sector"), "ticker", "inner")
    indexer = StringIndexer(inputCol="sector", outputCol="label").fit(labelled)
    return indexer.labels, sector_model().fit(indexer.transform(labelled))


def predict_sectors(fitted, features: DataFrame) -> DataFrame:
    labels, model = fitted
    scored = model.transform(features)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_sector", labels=labels)
    return to_name.transform(scored).select(
        "ticker", "predicted_sector", F.array_max(vector_to_array("probability")).alias("probability"))


def sector_classifier(silver: DataFrame, profiles_latest: DataFrame, lookup: DataFrame) -> DataFrame:
    """Predicted sectors for companies the dimension lacks, from a model trained on those it has."""
    features = company_features(silver, profiles_latest)
    fitted = fit_sector_model(features, lookup)
    unknown = features.join(lookup.select("ticker"), "ticker", "left_anti")
    return predict_sectors(fitted, unknown)


def evaluate_sector_model(silver: DataFrame, profiles_latest: DataFrame, lookup: DataFrame, folds: int = 3) -> DataFrame:
    """Held-out accuracy and confusion counts of the sector model, per sector.

    The companies that the dimension knows are divided by a hash of their ticker.  Each part is predicted by a model
    trained on the other parts only.  Raises ``ValueError`` if all companies fall into one part.
    """
    part = F.pmod(F.xxhash64("ticker"), F.lit(folds))
    features = company_features(silver, profiles_latest).join(lookup.select("ticker"), "ticker", "left_semi").withColumn("part", part).persist()
    try:
        filled = sorted(r.part for r in features.select("part").distinct().collect())
        if len(filled) == 1:
            raise ValueError("too few companies to train on some and predict others")
        predicted = lookup.sparkSession.createDataFrame([], "ticker string, predicted_sector string")
        for k in filled:
            fitted = fit_sector_model(features.where(F.col("part") != k), lookup)
            predicted = predicted.unionByName(predict_sectors(fitted, features.where(F.col("part") == k)).drop("probability"))
        counts = predicted.join(lookup.select("ticker", "sector"), "ticker").groupBy("sector", "predicted_sector").agg(F.count(F.lit(1)).alias("n"))
        right = F.coalesce(F.sum(F.when(F.col("sector") == F.col("predicted_sector"), F.col("n"))), F.lit(0))
        return counts.groupBy("sector").agg(
            F.sum("n").alias("companies"), right.alias("correct"), (right / F.sum("n")).alias("accuracy"),
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("predicted_sector", "n")))).alias("confusion"))
    finally:
        features.unpersist()
