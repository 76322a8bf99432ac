"""Ridge regression that predicts a listing's rating from its other attributes."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from venuedex.functions import urls
from venuedex.models import IS_TRAINING_ROW, SCORE_DIGITS, features

# Small enough for the normal equation solver, which needs only one pass over the data.
NUM_FEATURES = 512
REG_PARAM = 0.02

_TOKENS = f"""concat(
    array(
        concat('dataset:', dataset),
        concat('reviews:', string(floor(log2(greatest(review_count, 0) + 1D)))),
        concat('counted:', string(review_count IS NOT NULL)),
        concat('website:', string({urls.is_http('website')}))),
    {features.words('category', 'category:')},
    {features.words("concat_ws(' ', neighborhood, full_address)")})"""


def with_features(listings: DataFrame) -> DataFrame:
    """Add ``features`` derived from a map listing's dataset, category, location, review count and website."""
    return features.with_hashed_features(listings, _TOKENS, NUM_FEATURES)


def train(rows: DataFrame, model_dir: str) -> None:
    """Fit and save a model that predicts ``label`` from ``features``."""
    regression = LinearRegression(solver="normal", regParam=REG_PARAM)
    regression.fit(rows.filter(IS_TRAINING_ROW)).write().overwrite().save(
        f"{model_dir}/regression"
    )


def score(rows: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted`` rating, clamped to [1, 5]."""
    scored = LinearRegressionModel.load(f"{model_dir}/regression").transform(rows)
    return scored.selectExpr(
        *rows.columns,
        f"round(least(greatest(prediction, 1D), 5D), {SCORE_DIGITS}) AS predicted",
    )
