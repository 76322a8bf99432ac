"""Naive Bayes over hashed tokens. Training takes one pass, and model size grows only with the number of classes."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from venuedex.functions.sql import literals
from venuedex.models import IS_TRAINING_ROW, SCORE_DIGITS, features
from venuedex.operators.columns import aggregate_by
from venuedex.sources.exports import save_table

FEATURES = 1 << 14

# Most hash buckets are empty on small datasets, so add-one smoothing would overwhelm the minority classes.
SMOOTHING = 0.1

_CLASSES_SCHEMA = "class string, examples bigint"


def with_features(rows: DataFrame, tokens_expr: str) -> DataFrame:
    """Add the ``features`` column used for training and scoring, hashed from a SQL expression for the tokens."""
    return features.with_hashed_features(rows, tokens_expr, FEATURES)


def train(rows: DataFrame, model_dir: str, *, balance_classes: bool = False) -> None:
    """Fit and save a model that predicts ``label`` from ``features``. ``balance_classes`` weights classes equally."""
    examples = rows.filter(IS_TRAINING_ROW).selectExpr(
        "string(label) AS class", "features"
    )
    counts = _class_counts(
        save_table(
            aggregate_by(examples, ["class"], examples="count(*)"), model_dir, "classes"
        )
    )
    min_count = min(counts.values())
    weights = ", ".join(
        f"{min_count / count if balance_classes else 1}D" for count in counts.values()
    )
    index = f"int(array_position(array({literals(counts)}), class)) - 1"
    indexed = examples.selectExpr(
        f"double({index}) AS label", f"array({weights})[{index}] AS weight", "features"
    )
    model = NaiveBayes(weightCol="weight", smoothing=SMOOTHING).fit(indexed)
    model.write().overwrite().save(f"{model_dir}/naive_bayes")


def score(rows: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted`` class, its ``confidence``, and a class-to-probability map ``chances``."""
    counts = _class_counts(
        rows.sparkSession.read.schema(_CLASSES_SCHEMA).parquet(f"{model_dir}/classes")
    )
    classes = f"array({literals(counts)})"
    model = (
        NaiveBayesModel.load(f"{model_dir}/naive_bayes")
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    scored = model.transform(rows).withColumn(
        "_chances", vector_to_array("probability")
    )
    return scored.selectExpr(
        *rows.columns,
        f"element_at({classes}, int(array_position(_chances, array_max(_chances)))) AS predicted",
        f"round(array_max(_chances), {SCORE_DIGITS}) AS confidence",
        f"map_from_arrays({classes}, _chances) AS chances",
    )


def _class_counts(classes: DataFrame) -> dict[str, int]:
    return dict(sorted(classes.collect()))
