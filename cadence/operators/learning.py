"""Models trained on the catalog with Spark ML pipelines.

Rows are split by track id (ids starting with 0-9 or A-F are held out), so
copies of a track never straddle the split.  Missing numeric values are
imputed with training means and genres are one-hot encoded, with an extra
slot for NULL or unseen labels.  Training and scoring run on the executors;
only model coefficients and one-row metrics reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.schema import MODEL_NUMERIC_FEATURES, UNIT_FEATURES

SEED = 7


def is_test_row(track_id: Column) -> Column:
    """Held-out rows: track ids starting with a digit or an upper-case A-F."""
    return track_id.rlike("^[0-9A-F]")


def _numeric_stages(cols: list[str]):
    imputed = [f"_imp_{c}" for c in cols]
    return Imputer(inputCols=[f"_d_{c}" for c in cols], outputCols=imputed, strategy="mean"), imputed


def _prepared(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"_d_{c}") for c in cols])


def _genre_stages():
    idx = StringIndexer(inputCol="track_genre", outputCol="_genre_idx", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["_genre_idx"], outputCols=["_genre_vec"], handleInvalid="keep")
    return [idx, enc]


def popularity_model(train: DataFrame, with_genre: bool = True) -> Pipeline:
    cols = MODEL_NUMERIC_FEATURES + ["explicit"]
    imputer, imputed = _numeric_stages(cols)
    inputs = imputed + (["_genre_vec"] if with_genre else [])
    stages = [imputer] + (_genre_stages() if with_genre else []) + [
        VectorAssembler(inputCols=inputs, outputCol="_features"),
        # A regularised linear model on genre indicators and features: it beats the
        # mean baseline on held-out tracks, where deeper tree ensembles overfit.
        LinearRegression(featuresCol="_features", labelCol="_label", regParam=0.1),
    ]
    return Pipeline(stages=stages)


def popularity_regression(df: DataFrame) -> DataFrame:
    """Held-out RMSE of a popularity model against always predicting the training mean."""
    cols = MODEL_NUMERIC_FEATURES + ["explicit"]
    rows = _prepared(
        df.where(F.col("track_id").isNotNull() & F.col("popularity").isNotNull()), cols
    ).withColumn("_label", F.col("popularity").cast("double"))
    train = rows.where(~is_test_row(F.col("track_id")))
    test = rows.where(is_test_row(F.col("track_id")))
    model = popularity_model(train).fit(train)
    mean = train.agg(F.avg("_label")).scalar()
    scored = model.transform(test)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("_label"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(mean - F.col("_label"), 2))).alias("baseline_rmse"),
    ).select(
        train.agg(F.count(F.lit(1))).scalar().alias("train_rows"),
        "test_rows", "model_rmse", "baseline_rmse",
    )


def explicit_model() -> Pipeline:
    """Logistic model of the explicit flag.

    The regression standardises the features itself.  A scaler before it would
    centre the genre indicators and so turn each row's few entries into a full
    vector, as long as there are genres.
    """
    imputer, imputed = _numeric_stages(list(MODEL_NUMERIC_FEATURES))
    return Pipeline(stages=[
        imputer, *_genre_stages(),
        VectorAssembler(inputCols=imputed + ["_genre_vec"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=100, regParam=1e-4),
    ])


def explicit_classifier(df: DataFrame) -> DataFrame:
    """Held-out area under the ROC curve of a logistic model of the explicit flag."""
    cols = list(MODEL_NUMERIC_FEATURES)
    rows = _prepared(
        df.where(F.col("track_id").isNotNull() & F.col("explicit").isNotNull()), cols
    ).withColumn("_label", F.col("explicit").cast("double"))
    train = rows.where(~is_test_row(F.col("track_id")))
    test = rows.where(is_test_row(F.col("track_id")))
    scored = explicit_model().fit(train).transform(test)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="_label", metricName="areaUnderROC", numBins=0
    ).evaluate(scored)
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("_label").alias("test_positive_rate"),
    ).select(
        train.agg(F.count(F.lit(1))).scalar().alias("train_rows"),
        "test_rows", "test_positive_rate", F.lit(float(auc)).alias("test_auc"),
    )


def genre_classifier(df: DataFrame, min_train_rows: int = 20) -> DataFrame:
    """Held-out accuracy of a random forest over genres against the majority class."""
    cols = MODEL_NUMERIC_FEATURES + ["explicit"]
    rows = _prepared(df.where(F.col("track_id").isNotNull() & F.col("track_genre").isNotNull()), cols)
    is_test = is_test_row(F.col("track_id"))
    counts = rows.where(~is_test).groupBy("track_genre").agg(F.count(F.lit(1)).alias("_n"))
    classes = counts.where(F.col("_n") >= min_train_rows)
    rows = rows.join(classes.select("track_genre"), "track_genre", "left_semi")
    train = rows.where(~is_test)
    test = rows.where(is_test)
    majority = classes.orderBy(F.col("_n").desc(), F.col("track_genre").asc()).limit(1)
    imputer, imputed = _numeric_stages(cols)
    pipe = Pipeline(stages=[
        imputer,
        StringIndexer(inputCol="track_genre", outputCol="_label"),
        VectorAssembler(inputCols=imputed, outputCol="_features"),
        RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=30, maxDepth=10,
                               seed=SEED),
    ])
    scored = pipe.fit(train).transform(test)
    top = majority.select(F.col("track_genre").alias("_major")).scalar()
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("_label")).cast("double")).alias("accuracy"),
        F.avg((F.col("track_genre") == top).cast("double")).alias("majority_accuracy"),
    ).select(
        classes.agg(F.count(F.lit(1))).scalar().alias("classes"),
        train.agg(F.count(F.lit(1))).scalar().alias("train_rows"),
        "test_rows", "accuracy", "majority_accuracy",
    )


def track_feature_clusters(df: DataFrame, k: int = 8, features=UNIT_FEATURES) -> DataFrame:
    """K-means clusters of tracks by standardised audio features.

    Each track is represented by its lowest-numbered listing with all
    features present.  Output: track_id, cluster and the features used.
    """
    cols = list(features)
    reps = (
        df.where(F.col("track_id").isNotNull())
        .where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))
        .groupBy("track_id")
        .agg(F.min(F.struct("number", *[F.col(c).cast("double").alias(c) for c in cols])).alias("r"))
        .select("track_id", *[F.col(f"r.{c}").alias(c) for c in cols])
    )
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=SEED),
    ])
    model = pipe.fit(reps)
    scored = model.transform(reps)
    return scored.select("track_id", F.col("cluster").cast("int").alias("cluster"),
                         *[F.col(c) for c in cols])


def score_popularity(df: DataFrame) -> DataFrame:
    """Every listing with a popularity prediction from a model trained on the whole catalog."""
    cols = MODEL_NUMERIC_FEATURES + ["explicit"]
    rows = _prepared(df, cols)
    train = rows.where(F.col("popularity").isNotNull()).withColumn("_label", F.col("popularity").cast("double"))
    model = popularity_model(train).fit(train)
    return model.transform(rows).select(
        F.col("number").cast("bigint").alias("number"), "track_id", "track_genre", "popularity",
        F.col("prediction").alias("predicted_popularity"),
    )
