"""Held-out model quality at each scale factor with enough test rows, and checks for test label leakage."""

from math import sqrt
from statistics import mean

import pytest

from tests.odd_rows import make_listing
from tests.support import frame, json_lines, records, to_sorted_tuples, write_warehouse
from venuedex.catalog import QUERIES
from venuedex.models import features, street_districts, text_classifier
from venuedex.plans import predictions


@pytest.fixture
def held_out(spark, data_root, tmp_path):
    """Return a function that runs a model query and returns its test rows, training rows and evaluation report."""

    def run_model(query, scale):
        rows = records(query(spark, str(data_root / scale), str(tmp_path)))
        assert all(row["predicted"] is not None for row in rows)
        test_rows = [row for row in rows if row["is_test"]]
        (report,) = json_lines(tmp_path / "reports/evaluation")
        assert report["test_rows"] == len(test_rows) >= 500
        return (
            test_rows,
            [row for row in rows if row["label"] is not None and not row["is_test"]],
            report,
        )

    return run_model


@pytest.mark.parametrize(
    ("query", "scale", "target"),
    [
        (predictions.venue_type_model, "sf0.01", 0.7),
        (predictions.venue_type_model, "sf0.1", 0.7),
        (predictions.district_from_street_model, "sf0.1", 0.8),
    ],
)
def test_accuracy_meets_target(held_out, query, scale, target):
    test_rows, _, report = held_out(query, scale)
    assert report["accuracy"] == pytest.approx(
        mean(row["predicted"] == row["label"] for row in test_rows)
    )
    assert report["accuracy"] >= target
    assert all(0 <= row["confidence"] <= 1 for row in test_rows)


@pytest.mark.parametrize(
    ("query", "scale", "target"),
    [
        (predictions.aggregator_hit_model, "sf0.01", 0.75),
        (predictions.aggregator_hit_model, "sf0.1", 0.75),
        (predictions.term_validity_model, "sf0.1", 0.8),
    ],
)
def test_balanced_accuracy_meets_target(held_out, query, scale, target):
    test_rows, _, report = held_out(query, scale)
    recalls = [
        mean(row["predicted"] == label for row in test_rows if row["label"] == label)
        for label in (True, False)
    ]
    assert [report["recall_true"], report["recall_false"]] == pytest.approx(recalls)
    assert mean(recalls) >= target
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in test_rows
    )


def test_rating_rmse_beats_mean_baseline(held_out):
    test_rows, train_rows, report = held_out(predictions.missing_rating_model, "sf0.1")
    train_mean = mean(row["label"] for row in train_rows)
    assert report["rmse"] == pytest.approx(
        sqrt(mean((row["predicted"] - row["label"]) ** 2 for row in test_rows))
    )
    assert report["training_mean_rmse"] == pytest.approx(
        sqrt(mean((train_mean - row["label"]) ** 2 for row in test_rows))
    )
    assert report["rmse"] <= 0.9 * report["training_mean_rmse"]


@pytest.mark.parametrize("model", [text_classifier, street_districts])
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, model):
    train_rows = [("a", False, "1 Red Road")] * 3 + [("b", False, "Blue Lane")] * 2
    non_train_rows = [("leak", True, "22 RED road")] * 9 + [
        (None, False, "blue lane"),
        (None, False, None),
    ]
    rows_with_ids = [
        (row_id, *row) for row_id, row in enumerate(train_rows + non_train_rows)
    ]
    df = frame(
        spark,
        "row_id bigint, label string, is_test boolean, street string",
        rows_with_ids,
    )
    df = text_classifier.with_features(df, features.words("street"))
    model.train(df, str(tmp_path))
    predicted = dict(
        to_sorted_tuples(model.score(df, str(tmp_path)).select("street", "predicted"))
    )
    assert predicted == {
        "1 Red Road": "a",
        "22 RED road": "a",
        "Blue Lane": "b",
        "blue lane": "b",
        None: "a",
    }


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=pytest.mark.query(name))
        for name in QUERIES
        if name.endswith("_model")
    ],
)
def test_empty_tables_return_empty_result_with_same_schema(spark, tmp_path, run, name):
    result_df = QUERIES[name](spark, write_warehouse(tmp_path))
    assert (records(result_df), result_df.dtypes) == ([], run.types)


def test_raises_when_no_rows_are_labelled(spark, tmp_path):
    with pytest.raises(ValueError, match="no labelled rows"):
        predictions.missing_rating_model(
            spark, write_warehouse(tmp_path, map_listings=[make_listing(1, "Unrated")])
        )
