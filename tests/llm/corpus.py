"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc spans SIZE count bucket start stop copies leader node weight draw host path rule range shard kept score"
    " n_words vector stratum good target a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "naïve 語 🙂\xa0x\0y",
    "12 34 --",
    "x" * 450,
    "la " * 300,
]


def random_text(num_words: int, seed: object, alphabet: str = "abcdefghé語") -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"w{rng.getrandbits(40):x}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(
    texts: Iterable[str | None], **common_fields: object
) -> list[dict]:
    """Build document rows with sequential IDs starting at 0."""
    return [
        {"doc_id": doc_id, "text": text, **common_fields}
        for doc_id, text in enumerate(texts)
    ]


def with_edge_case_rows(rows: Sequence[dict]) -> list[dict]:
    """Append edge-case texts, a duplicate row, null IDs, an ID shared by two texts, and int64 boundary IDs."""
    edge_case_rows = [
        {"doc_id": 10**6 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    id_seeds = [
        (-5, "twice"),
        (-5, "twice"),
        (None, "a"),
        (None, "b"),
        (-6, "c"),
        (-6, "d"),
    ]
    id_seeds += [(2**63 - 1, "e"), (-(2**63), "b")]
    return [
        *rows,
        *edge_case_rows,
        *(
            {"doc_id": doc_id, "text": random_text(60, seed)}
            for doc_id, seed in id_seeds
        ),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must neither read nor fail on."""
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: Sequence[dict], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with conflicting columns and a ``row`` column holding each index in ``rows``."""
    table = pa.Table.from_pylist(list(rows), SCHEMA).append_column(
        "row", pa.array(range(len(rows)), pa.int64())
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def collect_in_row_order(df: DataFrame) -> list[dict]:
    """Collect ``df`` as dicts sorted by the ``row`` column."""
    return df.toArrow().sort_by("row").to_pylist()


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect ``df`` as dicts sorted by the first column."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()


def read_sorted_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table without Spark and return its rows sorted by the first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def repeated_window_masks(
    sequences: Sequence[Sequence], window_size: int
) -> list[list[bool]]:
    """Return a mask per sequence marking items covered by a window that occurs more than once across all sequences."""
    counts = Counter(
        seq[i : i + window_size]
        for seq in sequences
        for i in range(len(seq) - window_size + 1)
    )
    masks = [[False] * len(seq) for seq in sequences]
    for seq, mask in zip(sequences, masks):
        for i in range(len(seq) - window_size + 1):
            if counts[seq[i : i + window_size]] > 1:
                mask[i : i + window_size] = [True] * window_size
    return masks


def expected_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{i} for i in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for i in merged:
                components[i] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def repetitive_texts() -> list[str]:
    """Generate exact and near duplicates, a passage shared by many texts, in-text repeats and a very long text."""
    passage = random_text(70, "passage")
    original = random_text(400, "original")
    return [
        *(
            f"{random_text(30, (n, 'before'))} {passage} {random_text(n % 40, (n, 'after'))}"
            for n in range(40)
        ),
        *(random_text(20 + 3 * n, n) for n in range(50)),
        *(replace_random_words(original, n, n) for n in range(6)),
        *[random_text(90, "copied")] * 3,
        f"{random_text(50, 'inner')} between {random_text(50, 'inner')}",
        random_text(60, "spaced").replace(" ", " \n\t"),
        random_text(60, "spaced"),
        f"{random_text(60_000, 'long')} {passage}",
    ]
