"""Queries that train a model, score every row, and report evaluation metrics on a held-out test set.

Each query writes ``model``, ``predictions`` and ``reports/evaluation``. The train/test split is based on ids, so
it is deterministic across runs. Empty input returns an empty result and writes nothing. Non-empty input with no
labelled training rows raises ``ValueError``.
"""

from pyspark.sql import DataFrame, SparkSession

from venuedex.functions import text
from venuedex.functions.sql import literal
from venuedex.models import (
    IS_TRAINING_ROW,
    SCORE_DIGITS,
    features,
    rating_regressor,
    street_districts,
    text_classifier,
)
from venuedex.operators import responses, results
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import join_dimension
from venuedex.operators.patterns import flag_aggregators
from venuedex.operators.responses import WEB_API
from venuedex.operators.terms import normalize_terms
from venuedex.schemas import WEB_SOURCES
from venuedex.sources.exports import save_table, write_report
from venuedex.sources.scratch import checkpoint, create_scratch_folder
from venuedex.sources.warehouse import Warehouse

_ACCURACY = {"accuracy": "avg(IF(is_test, int(predicted = label), NULL))"}
_RECALLS = {
    "recall_true": "avg(IF(is_test AND label, int(predicted), NULL))",
    "recall_false": "avg(IF(is_test AND NOT label, int(NOT predicted), NULL))",
}


def venue_type_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each web venue's entity type from its title and snippet to detect misclassified venues."""
    output_dir = out_dir or create_scratch_folder(spark)
    venues = Warehouse(spark, data_dir)["web_venues"].filter(
        "source IN ('web', 'market')"
    )
    tokens_expr = (
        f"concat({features.words('name', 'title:')}, {features.words('description')})"
    )
    featurized = text_classifier.with_features(venues, tokens_expr)
    rows = checkpoint(
        featurized.selectExpr(
            "row_id", "dataset AS label", "row_id % 5 = 0 AS is_test", "features"
        )
    )
    if _has_no_rows(rows):
        return assign(
            rows.drop("features"), predicted="string(NULL)", confidence="double(NULL)"
        )
    text_classifier.train(rows, f"{output_dir}/model")
    return _evaluate(
        text_classifier.score(rows, f"{output_dir}/model").drop("features", "chances"),
        output_dir,
        _ACCURACY,
    )


def aggregator_hit_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score how likely each search hit is to be an aggregator page, to detect directories not in the domain lists."""
    warehouse = Warehouse(spark, data_dir)
    hits = results.with_hit_columns(
        responses.all_results(warehouse[WEB_API.table], WEB_API)
    )
    for source in WEB_SOURCES:
        hits = flag_aggregators(
            hits, warehouse.domains, f"for_{source}", "url", literal(source)
        )
    tokens_expr = (
        f"concat({features.words('name', 'title:')}, {features.words('all_text')})"
    )
    rows = text_classifier.with_features(
        hits.filter(f"{text.trim('url')} != ''"), tokens_expr
    ).selectExpr(
        "response_id",
        "position",
        "for_web OR for_market OR for_free AS label",
        "response_id % 5 = 0 AS is_test",
        "features",
    )
    return _score_binary_label(
        checkpoint(rows), out_dir or create_scratch_folder(spark)
    )


def term_validity_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score how likely each user-entered term is to be a valid business type, using LLM verdicts as labels."""
    terms = normalize_terms(Warehouse(spark, data_dir)["term_requests"]).filter(
        "method != 'blank'"
    )
    tokens_expr = f"concat({features.char_ngrams('typed', 2)}, {features.char_ngrams('typed', 3)})"
    rows = text_classifier.with_features(terms, tokens_expr).selectExpr(
        "run_id",
        "IF(method = 'model', is_valid, NULL) AS label",
        "method = 'model' AND run_id % 7 = 0 AS is_test",
        "features",
    )
    return _score_binary_label(
        checkpoint(rows), out_dir or create_scratch_folder(spark)
    )


def district_from_street_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each listing's district from its street, to locate listings whose address matches no known area."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = out_dir or create_scratch_folder(spark)
    searched_areas = assign(warehouse["areas"].filter("searched"), area="lower(name)")
    listings = warehouse["map_listings"].filter("contains(full_address, ',')")
    addresses = listings.selectExpr(
        "row_id",
        "substring_index(full_address, ',', 1) AS street",
        f"lower({text.trim('neighborhood')}) AS area",
    )
    districts = aggregate_by(searched_areas, ["area"], label="min_by(name, priority)")
    labelled = join_dimension(
        addresses, districts, ["area"], "left", spread_by="row_id"
    )
    rows = labelled.selectExpr(
        "row_id", "label", "label IS NOT NULL AND row_id % 5 = 0 AS is_test", "street"
    )
    if _has_no_rows(rows):
        return assign(
            rows.drop("street"), predicted="string(NULL)", confidence="double(NULL)"
        )
    street_districts.train(rows, f"{output_dir}/model")
    return _evaluate(
        street_districts.score(rows, f"{output_dir}/model").drop("street"),
        output_dir,
        _ACCURACY,
    )


def missing_rating_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a rating for every map listing so that unrated listings do not always sort last."""
    output_dir = out_dir or create_scratch_folder(spark)
    featurized = rating_regressor.with_features(
        Warehouse(spark, data_dir)["map_listings"]
    )
    labelled = assign(featurized, label="IF(rating BETWEEN 1 AND 5, rating, NULL)")
    is_test_expr = "label IS NOT NULL AND row_id % 5 = 0 AS is_test"
    rows = checkpoint(labelled.selectExpr("row_id", "label", is_test_expr, "features"))
    if _has_no_rows(rows):
        return assign(rows.drop("features"), predicted="double(NULL)")
    rating_regressor.train(rows, f"{output_dir}/model")
    scored = rating_regressor.score(rows, f"{output_dir}/model").drop("features")
    test_label = "IF(is_test, label, NULL)"
    training_label = f"IF({IS_TRAINING_ROW}, label, NULL)"
    metrics = {
        "rmse": f"sqrt(avg(pow(predicted - {test_label}, 2)))",
        "training_mean_rmse": f"sqrt(var_pop({test_label}) + pow(avg({test_label}) - avg({training_label}), 2))",
    }
    return _evaluate(scored, output_dir, metrics)


def _has_no_rows(rows: DataFrame) -> bool:
    """Return whether ``rows`` is empty. Raise ``ValueError`` if it is non-empty but has no labelled training rows."""
    if not rows.filter(IS_TRAINING_ROW).isEmpty():
        return False
    if not rows.isEmpty():
        raise ValueError(
            "The model has rows to score but no labelled rows to learn from"
        )
    return True


def _score_binary_label(rows: DataFrame, output_dir: str) -> DataFrame:
    """Train, apply and evaluate a binary classifier. Classes are balanced, as recall matters equally for both."""
    if _has_no_rows(rows):
        return assign(
            rows.drop("features"), score="double(NULL)", predicted="boolean(NULL)"
        )
    text_classifier.train(rows, f"{output_dir}/model", balance_classes=True)
    scored = text_classifier.score(rows, f"{output_dir}/model")
    preds = assign(
        scored,
        score=f"round(coalesce(try_element_at(chances, 'true'), 0D), {SCORE_DIGITS})",
    ).selectExpr(
        "* EXCEPT (features, predicted, confidence, chances)",
        "score >= 0.5 AS predicted",
    )
    return _evaluate(preds, output_dir, _RECALLS)


def _evaluate(scored: DataFrame, output_dir: str, metrics: dict[str, str]) -> DataFrame:
    predictions = save_table(scored, output_dir, "predictions")
    write_report(
        aggregate_by(predictions, [], test_rows="count_if(is_test)", **metrics),
        output_dir,
        "evaluation",
    )
    return predictions
