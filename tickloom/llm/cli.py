"""CLI with one subcommand per corpus operator. Each reads and writes a Parquet table, so they can be chained."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.cli import run_command, build_command_parser
from tickloom.cli.arguments import Commands, argument
from tickloom.llm.bpe import Tokenizer
from tickloom.llm.embedding_dedup import find_near_duplicate_vectors
from tickloom.llm.language import LanguageModel
from tickloom.llm.mixing import plan_mix, explode_copies
from tickloom.llm.near_dedup import NearDuplicateDetector
from tickloom.llm.quality import drop_low_quality
from tickloom.llm.sharding import assign_shards, write_shards
from tickloom.llm.substring_dedup import remove_repeated_words
from tickloom.llm.suffix_dedup import remove_repeated_bytes
from tickloom.llm.url_filter import VERDICTS, classify_urls

command = Commands()

_TABLE_ARGS = argument("input", "Parquet table to read"), argument(
    "output", "new folder for the result"
)
_RANKS = argument(
    "--ranks", "tiktoken rank file (default: the multilingual one in $TOKENIZER_DIR)"
)
_SEED = argument("--seed", "seed of the random choices", default=0)


@command(
    *_TABLE_ARGS,
    argument("--rules", "CSV file with the header host,path,verdict", required=True),
    argument(
        "--otherwise",
        "verdict on a URL that no rule fits",
        choices=VERDICTS,
        default="allow",
    ),
)
def filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Keep the pages whose URL is allowed."""
    rules = spark.read.csv(args.rules, header=True)
    classified = classify_urls(
        spark.read.parquet(args.input), rules, default=args.otherwise
    )
    classified.where("verdict = 'allow'").write.parquet(args.output)


@command(
    *_TABLE_ARGS,
    argument(
        "--examples", "Parquet table of documents with a known lang", required=True
    ),
    _SEED,
)
def identify_language(spark: SparkSession, args: Namespace) -> None:
    """Add each document's language, or und (undetermined) if it resembles none of the training examples."""
    model = LanguageModel.fit(spark.read.parquet(args.examples), seed=args.seed)
    model.identify(spark.read.parquet(args.input)).write.parquet(args.output)


@command(
    *_TABLE_ARGS,
    argument(
        "--labels",
        "Parquet table with the doc_id and quality of a random holdout",
        required=True,
    ),
    argument("--by", "column whose values are the strata", default="lang"),
    argument(
        "--risk",
        "largest share of a stratum's good documents that may be rejected",
        default=0.05,
    ),
    argument("--confidence", "chance that this holds for all strata", default=0.95),
)
def filter_quality(spark: SparkSession, args: Namespace) -> None:
    """Keep the documents that pass quality rules calibrated on labels."""
    docs = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels)
    drop_low_quality(
        docs, labels, by=args.by, risk=args.risk, confidence=args.confidence
    ).write.parquet(args.output)


@command(
    *_TABLE_ARGS,
    argument(
        "--threshold",
        "Jaccard similarity from which two documents are linked",
        default=0.75,
    ),
    argument("--shingle-words", "words per shingle", default=5),
    _SEED,
)
def drop_near_copies(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each cluster of exact and near duplicates."""
    detector = NearDuplicateDetector(args.threshold, args.shingle_words, seed=args.seed)
    detector.drop(spark.read.parquet(args.input)).write.parquet(args.output)


@command(
    *_TABLE_ARGS,
    argument("--threshold", "cosine from which two vectors are linked", default=0.95),
)
def link_vectors(spark: SparkSession, args: Namespace) -> None:
    """Assign each embedding to a cluster of near duplicates."""
    find_near_duplicate_vectors(
        spark.read.parquet(args.input), args.threshold
    ).write.parquet(args.output)


@command(
    *_TABLE_ARGS,
    argument("--min-bytes", "shortest string that counts as a repeat", default=200),
)
def cut_bytes(spark: SparkSession, args: Namespace) -> None:
    """Remove long byte sequences that occur more than once."""
    remove_repeated_bytes(spark.read.parquet(args.input), args.min_bytes).write.parquet(
        args.output
    )


@command(
    *_TABLE_ARGS,
    argument("--window", "fewest words that count as a repeat", default=35),
)
def cut_words(spark: SparkSession, args: Namespace) -> None:
    """Remove long word sequences that occur more than once, ignoring whitespace differences."""
    remove_repeated_words(spark.read.parquet(args.input), args.window).write.parquet(
        args.output
    )


@command(
    *_TABLE_ARGS,
    argument("--weights", "CSV file with the header source,weight", required=True),
    argument(
        "--share", "words of the mix, as a multiple of those of the input", default=1.0
    ),
    argument("--max-epochs", "most copies of a document", default=3),
    _SEED,
)
def mix(spark: SparkSession, args: Namespace) -> None:
    """Downsample or upsample documents to match the given source weights."""
    strict_reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    docs = spark.read.parquet(args.input)
    weights = strict_reader.csv(args.weights, "source string, weight double")
    planned = plan_mix(
        docs, weights, share=args.share, max_epochs=args.max_epochs, seed=args.seed
    )
    explode_copies(planned).write.parquet(args.output)


@command(
    *_TABLE_ARGS,
    argument("--shards", "number of shards", type=int, required=True),
    _SEED,
)
def shard(spark: SparkSession, args: Namespace) -> None:
    """Shuffle the documents into shard directories of roughly equal byte size."""
    write_shards(
        assign_shards(spark.read.parquet(args.input), args.shards, seed=args.seed),
        args.output,
    )


@command(*_TABLE_ARGS, _RANKS)
def encode(spark: SparkSession, args: Namespace) -> None:
    """Replace each text with its token ids."""
    ids = Tokenizer(spark, args.ranks).encode("text")
    spark.read.parquet(args.input).withColumn("ids", ids).drop("text").write.parquet(
        args.output
    )


@command(*_TABLE_ARGS, _RANKS)
def decode(spark: SparkSession, args: Namespace) -> None:
    """Replace each row's token ids with their raw bytes."""
    decoded = Tokenizer(spark, args.ranks).decode("ids")
    spark.read.parquet(args.input).withColumn("bytes", decoded).drop(
        "ids"
    ).write.parquet(args.output)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one operator and return its exit status."""
    return run_command(
        build_command_parser(
            "tickloom.llm", "Prepare a text corpus on Spark.", command
        ).parse_args(argv),
        spark,
    )
