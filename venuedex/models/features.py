"""Text tokenization and feature hashing."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from venuedex.functions.sql import literal

_WORD = literal(r"\p{L}+")


def words(expr: str, prefix: str = "") -> str:
    """Return a SQL expression for a text's lowercased words, empty for null. ``prefix`` namespaces them by field."""
    words_expr = f"regexp_extract_all(lower(coalesce({expr}, '')), {_WORD}, 0)"
    return (
        f"transform({words_expr}, _word -> concat({literal(prefix)}, _word))"
        if prefix
        else words_expr
    )


def char_ngrams(expr: str, n: int) -> str:
    """Return a SQL expression for the character n-grams of a text padded with a space at each end."""
    return f"regexp_extract_all(concat(' ', {expr}, ' '), '(?s)(?=(.{{{n}}}))', 1)"


def with_hashed_features(
    rows: DataFrame, tokens_expr: str, n_features: int
) -> DataFrame:
    """Add a binary ``features`` vector by hashing the array ``tokens_expr`` into ``n_features`` buckets."""
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(rows.selectExpr("*", f"{tokens_expr} AS _tokens")).drop(
        "_tokens"
    )
