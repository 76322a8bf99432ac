"""Queries over the search terms (business types) that users enter for the free-text job."""

from pyspark.sql import DataFrame, SparkSession

from venuedex.functions import text
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.graphs import connected_components
from venuedex.operators.joins import join_lookup, join_salted, with_group_aggregates
from venuedex.operators.ranking import first_per_group
from venuedex.operators.similarity import edit_distance_join
from venuedex.operators.terms import REJECTION_REASON, normalize_terms
from venuedex.sources.scratch import checkpoint, materialize
from venuedex.sources.warehouse import Warehouse

MAX_TYPOS = 2


def term_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each input term to a search label and dataset slug, using the model's reply or the local fallback."""
    return _terms(spark, data_dir).drop("typed", "asked_at", "message")


def term_refusal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected term's reason and model message, plus its acceptance count and latest accepted label."""
    terms = normalize_terms(
        assign(Warehouse(spark, data_dir)["term_requests"], term="raw_term")
    )
    validated = materialize(terms.filter("method != 'local'").drop("slug", "corrected"))
    accepted = aggregate_by(
        validated.filter("is_valid"),
        ["typed"],
        times="count(*)",
        accepted_label="max_by(label, struct(asked_at, run_id))",
    )
    return join_salted(
        validated.filter("NOT is_valid"),
        accepted,
        ["typed"],
        "left",
        spread_by="run_id",
    ).selectExpr(
        "run_id",
        "term AS raw_term",
        "asked_at",
        f"{REJECTION_REASON} AS reason",
        "message",
        "coalesce(times, 0) AS times_accepted",
        "accepted_label",
    )


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct valid labels that share a slug and would therefore write to the same dataset."""
    valid = _terms(spark, data_dir).filter("is_valid")
    collisions = with_group_aggregates(
        checkpoint(
            aggregate_by(
                valid,
                ["slug", "label"],
                requests="count(*)",
                first_asked_at="min(asked_at)",
            )
        ),
        ["slug"],
        spread_by="label",
        extend=lambda slugs: slugs.filter("labels > 1"),
        how="inner",
        labels="count(*)",
    )
    return collisions.selectExpr(
        "slug", "label", "labels", "requests", "first_asked_at"
    )


def term_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest model label, within an edit distance of two, for each term without a usable reply.

    Ties are broken in favor of the label that the model returned most often.
    """
    valid = (
        _terms(spark, data_dir).filter("is_valid").selectExpr("method", "label AS text")
    )
    counts = materialize(aggregate_by(valid, ["method", "text"], requests="count(*)"))
    fallback_terms = counts.filter("method = 'local'")
    model_labels = counts.filter("method = 'model'")
    lengths = f"sequence(length(text) - {MAX_TYPOS}, length(text) + {MAX_TYPOS})"
    candidates = edit_distance_join(
        fallback_terms, model_labels, radius=str(MAX_TYPOS), target_lengths=lengths
    )
    weighted = join_lookup(
        candidates,
        model_labels.selectExpr("text AS target", "requests AS weight"),
        ["target"],
    )
    best_matches = first_per_group(weighted, ["probe"], "distance, weight DESC, target")
    suggestions = best_matches.selectExpr(
        "probe AS term", "target AS suggestion", "distance"
    )
    return fallback_terms.selectExpr("text AS term", "requests").join(
        suggestions, "term", "left"
    )


def term_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group input terms and labels connected by model corrections, naming each group after its most frequent label."""
    corrected = _terms(spark, data_dir).filter("method = 'model' AND is_valid")
    corrections = corrected.selectExpr(
        "typed AS a", f"lower({text.trim('label')}) AS b"
    )
    edges = materialize(aggregate_by(corrections, ["a", "b"], requests="count(*)"))
    terms = aggregate_by(
        edges.selectExpr("stack(2, a, 0L, b, requests) AS (term, given)"),
        ["term"],
        given="sum(given)",
    )
    term_components = terms.join(
        connected_components(edges).toDF("term", "component"), "term", "left"
    )
    groups = with_group_aggregates(
        term_components.selectExpr(
            "term", "given", "coalesce(component, term) AS component"
        ),
        ["component"],
        spread_by="term",
        group_label="min_by(term, struct(-given, term))",
        group_size="count(*)",
    )
    return groups.selectExpr("term", "group_label", "group_size")


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_terms(Warehouse(spark, data_dir)["term_requests"])
