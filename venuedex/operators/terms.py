"""Normalize free-text business search terms and validate the runs that use them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from venuedex.functions import formats, text
from venuedex.functions.sql import is_in, let, literal, literals
from venuedex.operators.columns import assign, assign_without_pushdown, aggregate_by
from venuedex.operators.joins import prefilter
from venuedex.operators.ranking import first_per_group
from venuedex.schemas import DATASETS

# Rejection reason for a normalized term that failed validation.
REJECTION_REASON = "IF(method = 'blank', 'no_term', 'invalid_term')"

_REPLY_FIELDS = (
    "candidates array<struct<content struct<parts array<struct<text variant>>>>>"
)
_ANSWER_FIELDS = (
    "corrected string, message string, label variant, slug variant, is_valid variant"
)

# The LLM may wrap its response in a Markdown code fence.
_FENCE_START = literal(r"^```[a-z]*\n?")
_FENCE_END = literal("` \n")


def normalize_terms(requests: DataFrame) -> DataFrame:
    """Derive a search ``label``, a dataset ``slug`` and an ``is_valid`` flag for each raw term.

    ``method`` records how they were derived: 'model' for the LLM response, 'local' for the raw term when the
    response is missing or unusable, or 'blank' for an empty term. ``typed`` is the trimmed, lowercased
    term, and ``message`` is the model's feedback on it.
    """
    reply = formats.parse_json_object("reply", _REPLY_FIELDS)
    part = let(
        "_part",
        f"get(get({reply}.candidates, 0).content.parts, 0).text",
        formats.json_string("_part"),
    )
    answer_json = f"trim(TRAILING {_FENCE_END} FROM regexp_replace({text.trim(part)}, {_FENCE_START}, ''))"
    parsed = assign_without_pushdown(
        requests,
        answer=let(
            "_answer", answer_json, formats.parse_json_object("_answer", _ANSWER_FIELDS)
        ),
        typed=_term_join_key("raw_term"),
    )
    classified = assign_without_pushdown(
        parsed,
        method=f"""CASE
            WHEN coalesce(typed, '') = '' THEN 'blank'
            WHEN isnotnull({formats.json_string('answer.label')}) AND isnotnull({formats.json_string('answer.slug')})
                THEN 'model'
            ELSE 'local'
        END""",
    )
    return classified.selectExpr(
        "* EXCEPT (raw_term, reply, answer)",
        "CASE method WHEN 'model' THEN string(answer.label) WHEN 'local' THEN typed END AS label",
        f"CASE method WHEN 'model' THEN string(answer.slug) WHEN 'local' THEN {text.slug('typed')} END AS slug",
        "CASE method WHEN 'model' THEN answer.corrected WHEN 'local' THEN raw_term END AS corrected",
        "method = 'local' OR (method = 'model' AND NOT to_json(answer.is_valid) <=> 'false') AS is_valid",
        "IF(method = 'model', coalesce(answer.message, ''), NULL) AS message",
    )


def create_terms_df(spark: SparkSession, terms: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a single ``term`` column from command-line terms."""
    return spark.sql(
        f"SELECT explode(CAST(array({literals(terms)}) AS array<string>)) AS term"
    )


def resolve_terms(terms: DataFrame, requests: DataFrame) -> DataFrame:
    """Normalize each distinct ``term`` using the latest usable LLM response for that exact text, or a local fallback.

    ``request_run_id`` identifies the request that supplied the response. Unknown terms are retained.
    """
    terms = terms.select("term").filter("term IS NOT NULL").distinct()
    llm_df = normalize_terms(
        prefilter(assign(requests, term="raw_term"), terms, ["term"])
    ).filter("method = 'model'")
    fallback_df = normalize_terms(assign(terms, raw_term="term", reply="string(NULL)"))
    candidates = llm_df.unionByName(fallback_df, allowMissingColumns=True)
    latest = first_per_group(
        candidates, ["term"], "asked_at DESC NULLS LAST, run_id DESC"
    )
    return (
        latest.join(terms, "term", "left_semi")
        .withColumnRenamed("run_id", "request_run_id")
        .drop("asked_at")
    )


def with_fallback_requests(
    terms: Sequence[str], requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return all requests plus fallback requests with no reply, with ``is_given`` flagging those that match ``terms``.

    Fallbacks cover runs that searched without calling the model and terms that no run has used. Term matching
    ignores case and surrounding whitespace.
    """
    terms_df = assign(
        create_terms_df(requests.sparkSession, terms), key=_term_join_key("term")
    )
    free_text_runs = aggregate_by(
        responses.filter("source = 'free'"), ["run_id"], raw_term="min(query_type)"
    )
    fallback_df = free_text_runs.join(requests.select("run_id"), "run_id", "left_anti")
    combined = assign(
        requests.unionByName(fallback_df, allowMissingColumns=True),
        key=_term_join_key("raw_term"),
    )
    combined = assign(
        combined,
        is_given=f"coalesce({is_in('key', {row.key for row in terms_df.collect()})}, false)",
    )
    unused_terms = terms_df.join(
        combined.filter("is_given").select("key").distinct(), "key", "left_anti"
    )
    return combined.drop("key").unionByName(
        unused_terms.selectExpr("term AS raw_term", "true AS is_given"), True
    )


def validate_runs(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate each run's source and query type, or its search term for free-text runs.

    Adds ``status`` and, when it is 'ok', the output ``dataset`` and the search ``term``.
    Most term requests have no matching run, so replies are parsed only after the join.
    """
    fixed_source_cases = " ".join(
        f"WHEN source = {literal(source)} THEN IF(query_type IN ({literals(types)}), 'ok', 'unknown_type')"
        for source, types in DATASETS.items()
    )
    validated = assign(
        normalize_terms(runs.join(requests, "run_id", "left")),
        status=f"""CASE
            {fixed_source_cases}
            WHEN source != 'free' THEN 'unknown_source'
            WHEN coalesce(method, 'blank') = 'blank' THEN 'no_term'
            WHEN NOT is_valid THEN 'invalid_term'
            ELSE 'ok'
        END""",
    )
    return validated.selectExpr(
        "run_id",
        "source",
        "is_refresh",
        "status",
        "IF(status = 'ok', IF(source = 'free', slug, query_type), NULL) AS dataset",
        "IF(status = 'ok', IF(source = 'free', label, query_type), NULL) AS term",
    )


def _term_join_key(term: str) -> str:
    return f"lower({text.trim(term)})"
