"""District prediction from street names.

Street cardinality grows with the data, so the model is a lookup table with one row per street and scoring is a join.
"""

from pyspark.sql import DataFrame

from venuedex.functions import text
from venuedex.functions.sql import literal
from venuedex.models import IS_TRAINING_ROW
from venuedex.operators.columns import assign, aggregate_by
from venuedex.operators.joins import join_salted
from venuedex.sources.exports import save_table
from venuedex.sources.scratch import checkpoint

_MODEL_SCHEMA = "street_key string, district string, share double"

# The join key ignores a leading house number, case and markup, but keeps numbers in the name, as in '5th Avenue'.
_HOUSE_NUMBER = literal(r"^\d+[a-z]? ")
_STREET_KEY = f"regexp_replace(lower({text.clean('street')}), {_HOUSE_NUMBER}, '')"


def train(rows: DataFrame, model_dir: str) -> None:
    """Save the most frequent ``label`` per ``street``, and the most frequent label overall under a null key.

    The probability is smoothed as ``count / (total + 1)``, so that a street seen only once does not get
    full confidence.
    """
    examples = rows.filter(IS_TRAINING_ROW).selectExpr(
        f"explode(array({_STREET_KEY}, NULL)) AS street_key", "label"
    )
    counts = aggregate_by(examples, ["street_key", "label"], votes="count(*)")
    model = aggregate_by(
        counts,
        ["street_key"],
        district="min_by(label, struct(-votes, label))",
        share="max(votes) / (sum(votes) + 1)",
    )
    save_table(model, model_dir, "streets")


def score(rows: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted`` district and ``confidence``.

    Unseen streets fall back to the most frequent district. The join is salted by ``row_id`` to spread skewed
    streets across all tasks.
    """
    model = rows.sparkSession.read.schema(_MODEL_SCHEMA).parquet(f"{model_dir}/streets")
    fallback = model.filter("street_key IS NULL").first()
    keyed = checkpoint(assign(rows, street_key=_STREET_KEY))
    return join_salted(
        keyed, model, ["street_key"], "left", spread_by="row_id"
    ).selectExpr(
        *rows.columns,
        f"coalesce(district, {literal(fallback.district)}) AS predicted",
        f"coalesce(share, {fallback.share!r}D) AS confidence",
    )
