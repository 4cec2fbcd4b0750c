"""A logistic regression classifier over binned features, shared by the prediction models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, log, rint, when

from tillsift.functions.money import is_positive
from tillsift.functions.periods import local_hour
from tillsift.runtime.scratch import materialize

NUM_HASH_FEATURES = 1 << 12
REG_PARAM = 0.005
TOLERANCE = 1e-5


def log_amount(amount: Column) -> Column:
    """Return the log of a positive, finite amount rounded to the nearest 0.25, otherwise null."""
    return when(is_positive(amount), rint(log(amount) * 4) / 4)


def part_of_day(timestamp: Column | str) -> Column:
    """Return ``night``, ``morning``, ``afternoon`` or ``evening`` in the business time zone."""
    labels = lit(["night", "morning", "afternoon", "evening"])
    return get(labels, (local_hour(timestamp) / 6).cast("int"))


def train_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> PipelineModel:
    """Train, save and return a binary classifier, overwriting any model at ``model_path``.

    String and boolean features are treated as categorical, and null values are ignored. Examples
    with identical features and label are aggregated into one weighted row, so the cost per
    iteration scales with feature cardinality rather than the number of examples.
    """
    counts = examples.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).count()
    # Add one example with null features per class so the fit is defined when a class is missing.
    prior = examples.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, 1L AS count"
    )
    train_df = materialize(
        counts.unionByName(prior, allowMissingColumns=True), "training"
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        ),
        LogisticRegression(weightCol="count", regParam=REG_PARAM, tol=TOLERANCE),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    model.write().overwrite().save(str(model_path))
    return model


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    scored = model.transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
