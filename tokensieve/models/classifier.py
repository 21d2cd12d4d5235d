"""Train, evaluate, save and apply a probabilistic binary classifier."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    stddev_pop,
    zeroifnull,
)

from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store

# L2 penalty on the summed loss. It is constant, so regularization is strong on small samples and weak on large ones.
PRIOR_STRENGTH = 5.0
# Scaled features are clipped to this limit, so a single outlier from a feed cannot dominate a prediction.
SCALED_FEATURE_LIMIT = 2
# Number of hash buckets for words. Feature hashing covers every word regardless of vocabulary size.
NUM_WORD_FEATURES = 2**16
TOLERANCE = 1e-5


def train_and_score(
    store: Store,
    name: str,
    examples: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    words_col: str | None = None,
) -> DataFrame:
    """Train on the examples that are not ``held_out`` and add a ``probability`` column to all examples.

    ``feature_cols`` are nullable numeric columns, and ``words_col`` is a string array column. The model is saved to
    the store, and a row with its path and holdout metrics is appended to the table ``name``.
    """
    examples = materialize(examples.withColumn("label", col(label_col).cast("double")))
    model = _fit_pipeline(examples.where("NOT held_out"), feature_cols, words_col)
    scored = materialize(with_probability(model, examples).drop(*feature_cols))
    folder = f"_models/{name}-{uuid4().hex[:12]}"
    model.save(f"{store.root}/{folder}")
    with store.transaction():
        record = _evaluate_model(scored).withColumns(
            {"version": lit(store.version + 1), "model_folder": lit(folder)}
        )
        store.append(name, record)
    return scored


def load_model(store: Store, name: str) -> PipelineModel:
    """Load the latest version of the named model."""
    folder = store.read(name).agg(max_by("model_folder", "version")).first()[0]
    return PipelineModel.load(f"{store.root}/{folder}")


def with_probability(model: PipelineModel, examples: DataFrame) -> DataFrame:
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def _fit_pipeline(
    train_df: DataFrame, feature_cols: Sequence[str], words_col: str | None
) -> PipelineModel:
    stat_exprs = [
        array(zeroifnull(avg(name)), zeroifnull(stddev_pop(name)))
        for name in feature_cols
    ]
    num_rows, num_positives, *moments = train_df.agg(
        count("*"), count_if(col("label") == 1), *stat_exprs
    ).first()
    if num_positives in (0, num_rows):
        return _build_constant_model((num_positives + 1) / (num_rows + 2))

    scaled = ", ".join(
        _build_scaling_sql(name, *stats)
        for name, stats in zip(feature_cols, moments, strict=True)
    )
    stages = [SQLTransformer(statement=f"SELECT *, {scaled} FROM __THIS__")]
    input_cols = [f"scaled_{name}" for name in feature_cols]
    if words_col:
        stages.append(
            HashingTF(
                inputCol=words_col,
                outputCol="word_flags",
                binary=True,
                numFeatures=NUM_WORD_FEATURES,
            )
        )
        input_cols.append("word_flags")
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    stages.append(
        LogisticRegression(
            regParam=PRIOR_STRENGTH / num_rows, standardization=False, tol=TOLERANCE
        )
    )
    return Pipeline(stages=stages).fit(train_df)


def _build_scaling_sql(name: str, mean: float, stddev: float) -> str:
    """Build SQL that centers, scales and clips a feature, imputing nulls with the mean.

    Dividing by two standard deviations makes its scale comparable to that of a binary feature.
    """
    standardized = f"zeroifnull(try_divide({name} - {mean}D, {2 * stddev}D))"
    return f"greatest(-{SCALED_FEATURE_LIMIT}, least({SCALED_FEATURE_LIMIT}, {standardized})) AS scaled_{name}"


def _build_constant_model(rate: float) -> PipelineModel:
    """Build a model that always predicts the smoothed base rate, for empty or single-class training sets."""
    rates = SQLTransformer(
        statement=f"SELECT *, {1 - rate}D AS rate_no, {rate}D AS rate_yes FROM __THIS__"
    )
    return PipelineModel(
        [
            rates,
            VectorAssembler(inputCols=["rate_no", "rate_yes"], outputCol="probability"),
        ]
    )


def _evaluate_model(scored: DataFrame) -> DataFrame:
    """Return one row with training and holdout counts and the holdout ROC AUC (null unless both classes occur)."""
    held_out = scored.where("held_out")
    has_both_classes = held_out.select("label").distinct().count() == 2
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(held_out)
        if has_both_classes
        else None
    )
    return scored.agg(
        count_if(~col("held_out")).alias("training_rows"),
        count_if("held_out").alias("held_out_rows"),
        count_if(col("held_out") & (col("label") == 1)).alias("held_out_positives"),
        lit(auc).cast("double").alias("held_out_auc"),
    )
