"""Build a tokenised training mix from raw documents: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory with auxiliary tables such as ``labels``. Every stage except the last returns only the ``documents``
columns. See ``tickloom.llm`` for how null texts, duplicate rows and empty tables are handled.

Run it with ``spark-submit corpus_pipeline.py <data folder> <new output folder>``.
"""

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, octet_length

from tickloom.llm.batches import utf8_bytes
from tickloom.llm.bpe import Tokenizer
from tickloom.llm.frames import derive
from tickloom.llm.mixing import cyclic_weights, plan_mix, explode_copies
from tickloom.llm.near_dedup import NearDuplicateDetector
from tickloom.llm.quality import drop_low_quality
from tickloom.llm.queries import SOURCE_WEIGHTS, read_table
from tickloom.llm.scratch import materialize_result, scratch
from tickloom.llm.suffix_dedup import remove_repeated_bytes
from tickloom.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return NearDuplicateDetector().drop(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all remaining duplicate substrings of at least 200 bytes and recompute ``n_chars``."""
    cleaned_df = remove_repeated_bytes(docs.select(*DOCUMENT_COLUMNS))
    return cleaned_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to source weights that cycle through 5, 2 and 1, with at most three copies of each document."""
    return explode_copies(plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``packed_ids`` (little-endian 32-bit integers) and flag whether it round-trips."""

    def build_token_columns(encoded: Column) -> dict[str, Column]:
        return {
            "n_tokens": (octet_length(encoded["packed_ids"]) / 4).cast("long"),
            "packed_ids": encoded["packed_ids"],
            "decodes_to_text": encoded["decoded"] == utf8_bytes("text"),
        }

    df = docs.select("doc_id", "lang", "source", "text")
    return derive(df, Tokenizer(spark).round_trip("text"), build_token_columns).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch(docs) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline on a data folder, and store its result."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
