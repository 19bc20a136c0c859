"""Binary classification probabilities using regularised logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import materialize

HASHED_FEATURES = 2**12

# Regularisation has the weight of this many samples, so it only matters for small training sets.
PRIOR_CASES = 5.0


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    *,
    categories: Sequence[str],
    numbers: Sequence[str],
) -> DataFrame:
    """Fit the 0/1 ``label_col`` on ``train_df`` and add its ``probability`` to ``scoring_df``.

    Duplicate training rows are aggregated into one weighted row, so fitting iterates over distinct
    rows only. Categorical features are hashed, so no vocabulary is collected and unseen values are
    safe. Missing numeric values are imputed with the training mean. If either class is absent, the
    smoothed positive rate is used instead. Labels in ``scoring_df`` are never read.
    """
    grouped = train_df.groupBy(label_col, *categories, *numbers)
    train_df = materialize(grouped.agg(F.count("*").alias("_weight")), "training")
    weight = F.col("_weight")

    def weighted_mean(name: str) -> Column:
        value = F.col(name)
        return F.zeroifnull(
            F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))
        )

    stats = train_df.agg(
        F.zeroifnull(F.sum(weight)).alias("cases"),
        F.zeroifnull(F.sum(weight * F.col(label_col))).alias("positives"),
        F.array(*map(weighted_mean, numbers)).alias("means"),
    ).first()
    if stats.positives in (0, stats.cases):
        return scoring_df.withColumn(
            "probability", F.lit((stats.positives + 1) / (stats.cases + 2))
        )

    features = {
        f"_{name}": F.col(name) - mean for name, mean in zip(numbers, stats.means)
    }
    features |= {f"_{name}": F.lower(F.trim(name)) for name in categories}
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="_features", numFeatures=HASHED_FEATURES
    )
    model = LogisticRegression(
        featuresCol="_features",
        labelCol=label_col,
        weightCol="_weight",
        probabilityCol="_probabilities",
        regParam=PRIOR_CASES / stats.cases,
        tol=1e-4,
    ).fit(hasher.transform(train_df.withColumns(features)))
    scored = model.transform(hasher.transform(scoring_df.withColumns(features)))
    probability = vector_to_array(F.col("_probabilities"))[1]
    return scored.select(*scoring_df.columns, probability.alias("probability"))
