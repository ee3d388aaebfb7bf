"""Bot classification for change events whose ``bot`` flag is missing or unreliable."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.session import checkpointed

# Feature hashing keeps the model size fixed regardless of the number of users and sites.
_NUM_HASH_FEATURES = 2**16


def score_bots(labelled_df: DataFrame, unscored_df: DataFrame) -> DataFrame:
    """Train on the ``bot`` flags in ``labelled_df`` and add a ``score`` column to ``unscored_df``.

    The score is the bot probability from a logistic regression on account, edit summary and change
    features. Events with the same features and label are aggregated into one weighted example.
    """
    features = _build_feature_columns()
    training_df = checkpointed(
        labelled_df.where(F.isnotnull("bot"))
        .withColumns(features)
        .groupBy(*features, F.col("bot").cast("double").alias("label"))
        .count()
    )
    bot_fraction = training_df.agg(F.avg("label")).first()[0]
    if bot_fraction in (None, 0.0, 1.0):
        # Training requires examples of both classes, so fall back to a constant score.
        return unscored_df.withColumn(
            "score", F.lit(0.5 if bot_fraction is None else bot_fraction)
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    classifier = LogisticRegression(
        weightCol="count", regParam=1e-4, standardization=False, maxIter=20
    )
    model = classifier.fit(hasher.transform(training_df))

    # Send only the coefficients to tasks. Serializing the model would include its training session.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="terms"
    )
    logit = F.aggregate(
        F.unwrap_udt("terms")["values"], F.lit(model.intercept), lambda acc, x: acc + x
    )
    weighted_df = scaler.transform(hasher.transform(unscored_df.withColumns(features)))
    return weighted_df.select(
        *unscored_df.columns, (1 / (1 + F.exp(-logit))).alias("score")
    )


def _build_feature_columns() -> dict[str, Column]:
    username = F.lower(F.trim("user"))
    features = {
        "account": username,
        "name_ending": F.right(F.rtrim(username, F.lit("0123456789")), F.lit(3)),
        "is_address": username.rlike(r"\A[0-9a-f]*[.:][0-9a-f.:]*\z"),
        "summary_verb": F.substring_index("comment", " ", 1),
        "summary_size": F.ceil(F.log2(F.length("comment") + 1)),
        "summary_has_link": F.col("comment").contains("[["),
        "type": F.col("type"),
        "namespace": F.col("namespace"),
        "minor": F.col("minor"),
    }
    return {f"trait_{key}": feature.cast("string") for key, feature in features.items()}
