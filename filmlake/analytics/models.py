"""Models of a film's commercial performance.

The train/holdout split is by film id, so duplicates of a film never leak across the split.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    concat,
    concat_ws,
    count,
    exp,
    isnotnull,
    lit,
    log,
    stddev_pop,
    substring,
    transform,
    when,
)

from filmlake.functions.dates import release_year
from filmlake.functions.lists import genres
from filmlake.runtime import materialize

SEED = 7
NUM_SEGMENTS = 6
# All genres, countries, languages and statuses are hashed into this many features.
NUM_HASH_FEATURES = 2**15
# The L2 penalty has the weight of this many rows, so its effect decreases as the training set grows.
_REGULARIZATION_ROWS = 30


def held_out() -> Column:
    """Return whether a row is in the holdout set, which covers 3/16 of ids."""
    return substring("uuid", -1, 1).isin("a", "b", "c")


def _clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _extract_raw_features(
    bronze: DataFrame, include_score: bool, *extra_cols: Column | str
) -> DataFrame:
    """Extract categorical features (``traits``) and centred numeric features with null indicators (``figures``)."""
    scaled_cols = [
        _clamp(log("budget_x") - 15, -10, 10),
        _clamp((release_year() - 2000) / 25, -5, 5),
    ]
    if include_score:
        scaled_cols.append(
            when(
                (F.col("score") > 0) & (F.col("score") <= 100),
                (F.col("score") - 60) / 15,
            )
        )
    numeric = [
        feature
        for col in scaled_cols
        for feature in (coalesce(col, lit(0)), col.isNull().cast("int"))
    ]
    categorical = concat(
        transform(genres(), lambda genre: concat(lit("genre="), genre)),
        array(
            *(
                concat_ws("=", lit(field), field)
                for field in ("country", "orig_lang", "status")
            )
        ),
    )
    model_cols = (
        held_out().alias("held_out"),
        categorical.alias("traits"),
        array(*numeric).alias("figures"),
    )
    return bronze.select("seq", *model_cols, *extra_cols)


def _with_features(films: DataFrame) -> DataFrame:
    hashed = HashingTF(
        inputCol="traits", outputCol="flags", numFeatures=NUM_HASH_FEATURES
    ).transform(films)
    assembler = VectorAssembler(inputCols=["figures", "flags"], outputCol="features")
    vectorized = hashed.withColumn("figures", array_to_vector(F.col("figures")))
    # Clear the metadata to avoid carrying tens of thousands of feature names through every query plan.
    return assembler.transform(vectorized).withMetadata("features", {})


def predict_revenue(bronze: DataFrame) -> DataFrame:
    """Return ``predicted_revenue`` for each film with a budget, using ridge regression on log(revenue / budget)."""
    log_return = (log("revenue") - log("budget_x")).alias("label")
    is_train = ~F.col("held_out") & isnotnull("label")
    films = materialize(
        _extract_raw_features(
            bronze.filter("budget_x > 0"), True, "budget_x", "revenue", log_return
        )
    )
    train_count = films.filter(is_train).count()
    if train_count:
        films = _with_features(films)
        regression = LinearRegression(
            solver="l-bfgs", regParam=_REGULARIZATION_ROWS / train_count
        )
        films = regression.fit(films.filter(is_train)).transform(films)
    else:
        films = films.withColumn("prediction", lit(0.0))
    # Clamp the exponent so that exp() neither overflows nor underflows to zero.
    predicted = exp(_clamp(log("budget_x") + F.col("prediction"), -700, 700))
    return films.select(
        "seq", "held_out", "revenue", predicted.alias("predicted_revenue")
    )


def predict_profitable(bronze: DataFrame) -> DataFrame:
    """Predict each film's ``probability`` of making a profit, using logistic regression on pre-release features."""
    profitable = F.col("revenue") > F.col("budget_x")
    films = materialize(
        _extract_raw_features(bronze, False, profitable.cast("double").alias("label"))
    )
    is_train = ~F.col("held_out") & isnotnull("label")
    train_count, positive_rate = (
        films.filter(is_train).agg(count("*"), avg("label")).first()
    )
    if train_count and 0 < positive_rate < 1:
        films = _with_features(films)
        regression = LogisticRegression(
            regParam=_REGULARIZATION_ROWS / train_count, tol=1e-4
        )
        films = regression.fit(films.filter(is_train)).transform(films)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = lit(positive_rate if train_count else 0.5)
    label = F.col("label").cast("boolean").alias("profitable")
    return films.select("seq", "held_out", label, probability.alias("probability"))


def segment_films(bronze: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster films by standardised log budget, log revenue and score, excluding films that lack any of the three.

    K-means is fitted on the distinct points, weighted by film count. Each film is then assigned to its nearest centroid.
    """
    features = {
        "budget_z": log("budget_x"),
        "revenue_z": log("revenue"),
        "score_z": F.col("score"),
    }
    films = bronze.filter(
        "budget_x > 0 AND revenue > 0 AND score IS NOT NULL"
    ).withColumns(features)
    stats = films.agg(
        *(array(avg(name), stddev_pop(name)) for name in features)
    ).first()
    standardised = (
        ((F.col(name) - mean) / stddev if stddev else lit(0.0)).alias(name)
        for name, (mean, stddev) in zip(features, stats)
    )
    points = films.select("seq", *standardised)

    distinct_points = materialize(
        points.groupBy(*features).agg(count("*").alias("films"))
    )
    if distinct_points.isEmpty():
        return points.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*features))
    # The block solver fails with fewer points than clusters. Any nonzero tolerance is too coarse for tight clusters.
    kmeans = KMeans(
        k=num_segments,
        seed=SEED,
        initSteps=3,
        tol=0,
        maxIter=60,
        solver="row",
        weightCol="films",
    )
    model = kmeans.fit(
        distinct_points.withColumn("features", feature_vector)
    ).setPredictionCol("segment")
    return model.transform(points.withColumn("features", feature_vector)).drop(
        "features"
    )
