"""Queries that run each operator on a full table in a corpus directory. Rewritten documents are reported as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuedex.llm.chat_format import format_conversations
from venuedex.llm.collocations import mine_collocations, top_collocations
from venuedex.llm.decontamination import find_contamination
from venuedex.llm.filter_audit import audit_filters
from venuedex.llm.jaccard_join import find_jaccard_groups
from venuedex.llm.language_id import identify_language, train_language_model
from venuedex.llm.packing import pack_documents
from venuedex.llm.simhash import near_duplicate_groups
from venuedex.llm.substring_dedup import remove_repeated_passages
from venuedex.llm.suffix_dedup import remove_duplicate_substrings
from venuedex.llm.token_counts import count_tokens
from venuedex.llm.url_filter import PATH, filter_urls, mine_block_rules
from venuedex.llm.vector_search import quantize_embedding, top_k_search

CONTEXT_TOKENS = 1024
# Conversations larger than this are formatted in parts of about this size.
CHAT_PART_BYTES = 1 << 20

# Manually curated URL rules as (verdict, host, path).
LISTED_URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by fixed-point inner product for each vector whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_embedding("embedding", 1024).alias("vector")
    )
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), tiers=(128, 256, 512, CONTEXT_TOKENS)
    )
    placement_cols = ("doc_tokens", "sequence_id", "offset", "tier", "step_id")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        *placement_cols,
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 = 2")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with its token ids and a mask marking the assistant's content."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), part_bytes=CHAT_PART_BYTES
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from the labels.

    Each page inherits the label of the document whose id is the first number in its URL path. A page is labeled bad
    if that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    page_doc_ids = pages.selectExpr(
        "url", f"try_cast(regexp_extract({PATH}, '/([0-9]+)') AS bigint) AS doc_id"
    )
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS is_bad"
    )
    mined_rules = mine_block_rules(page_doc_ids.join(labels, "doc_id"))
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in LISTED_URL_RULES))
    listed_rules = spark.tvf.inline(rule_structs).toDF("verdict", "host", "path")
    return filter_urls(pages, listed_rules, mined_rules).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of at least 35 words, and hash the remaining words."""
    normalized_text = r"trim(regexp_replace(text, r'[ \t-\r]{2,}|[\t-\r]', ' '))"
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 35
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(coalesce({normalized_text}, ''), 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams from benchmark items, and hash the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        docs, benchmark, window_words=13, min_hit_percent=5
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remaining bytes."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removal counts per source and step for every ordering of the five quality filters."""
    return audit_filters(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 top-scoring collocations of two to five words that occur at least 100 times."""
    phrases = mine_collocations(
        read_table(spark, data_dir, "documents"), min_count=100, max_words=5
    )
    return top_collocations(phrases, 2000)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 85% Jaccard similarity on four-word shingles."""
    return find_jaccard_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, min_percent=85
    )
