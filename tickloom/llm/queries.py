"""Predefined reports that each apply one operator, with its standard settings, to a full table in a data directory.

Reports return digests instead of texts and token lists, so runs are cheap to compare and audit. Each report whose
result is independent of the algorithm has an equivalent DuckDB SQL file next to it, for validation on small tables.
"""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
)

from tickloom.functions.columns import with_pushdown_barrier
from tickloom.llm.batches import utf8_bytes
from tickloom.llm.bpe import Tokenizer
from tickloom.llm.embedding_dedup import find_near_duplicate_vectors
from tickloom.llm.language import LanguageModel
from tickloom.llm.mixing import cyclic_weights, plan_mix
from tickloom.llm.near_dedup import NearDuplicateDetector
from tickloom.llm.quality import QualityRules
from tickloom.llm.scratch import materialize_result
from tickloom.llm.sharding import assign_shards
from tickloom.llm.substring_dedup import remove_repeated_words
from tickloom.llm.suffix_dedup import find_repeated_bytes, remaining_bytes
from tickloom.llm.text_measures import measure
from tickloom.llm.units import WORD
from tickloom.llm.url_filter import classify_urls

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_report_sql(report: Callable[[SparkSession, str], DataFrame]) -> str:
    """Return a report's reference SQL. It expects views named after the tables, with unique, non-null ids."""
    return (resources.files(__package__) / f"{report.__name__}.sql").read_text()


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing repeated 200-byte substrings, which a model would memorize."""
    return find_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2(remaining_bytes(), 256).alias("kept_sha256"),
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's matches (cosine similarity >= 0.95) and its cluster, for semantic deduplication."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 5, 2, 1 and at most three epochs."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        expr("size * copies").alias("taken"),
        "copies",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text, which must match the input."""
    round_trip = Tokenizer(spark).round_trip("text").alias("coded")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            expr("octet_length(coded.packed_ids) div 4").alias("n_tokens"),
            sha2("coded.packed_ids", 256).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return NearDuplicateDetector().classes(read_table(spark, data_dir, "documents"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing repeated 35-word passages, ignoring whitespace differences."""
    cleaned = remove_repeated_words(read_table(spark, data_dir, "documents"))
    words = regexp_extract_all(coalesce("text", lit("")), lit(WORD), 0)
    return cleaned.select(
        "doc_id", "n_removed", with_pushdown_barrier(words).alias("words")
    ).select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest match in ``URL_RULES``. Pages with no matching rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return classify_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it passes the base rules and the rules calibrated per language."""
    metrics = materialize_result(
        measure(
            read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
        ).drop("text")
    )
    results = QualityRules.calibrate(
        metrics, read_table(spark, data_dir, "labels")
    ).judge(metrics)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position in 24 byte-balanced shards, with a checksum for verifying the written shards.

    ``law`` names the quantity being balanced. Changing the shard count recomputes the whole layout, so
    ``grown_shard`` is always null.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", crc32(utf8_bytes("text")).alias("text_crc32")
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training for evaluation.

    ``rejected`` flags texts that are too far from the nearest language for the prediction to be reliable.
    """
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    predictions = LanguageModel.fit(docs.where("NOT held_out")).identify(
        docs.drop("lang")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("nearest_language").alias("lang_pred"),
        "score",
        "rejected",
    )
