"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams of its lowercased words.
Spherical k-means fits several centroids per language to cover different scripts, registers and text lengths. Each
centroid has a radius beyond which a text is rejected as out of distribution.
"""

import functools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, row_number, when

from tickloom.llm.batches import arrow_schema, make_text_udf, utf8_bytes
from tickloom.llm.frames import derive, uniform
from tickloom.llm.hashing import run_start_mask
from tickloom.llm.scratch import scratch

UNDETERMINED = "und"

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_AT_ONCE = 1 << 18
_KMEANS_ITERATIONS = 20
# A cluster's radius is _RADIUS_MARGIN times the _RADIUS_SHARE quantile of its members' distances to the centroid.
_RADIUS_MARGIN, _RADIUS_SHARE = 1.1, 0.99

_CENTROIDS_SCHEMA = "lang string, members long, radius double, centroid array<float>"
_NGRAMS_SCHEMA = "features array<short>, counts array<long>"

SparseVector = tuple[np.ndarray, np.ndarray]
"""Feature indices in ascending order, and their values."""


@functools.cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lowercase and everything else to 0."""
    chars = (chr(code) for code in range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(char.lower()[0]) * (unicodedata.category(char)[0] in "LM")
            for char in chars
        ),
        np.uint32,
    )


def _count_ngrams_by_chunk(text: str, letters: np.ndarray) -> Iterator[SparseVector]:
    """Yield the counts of the n-grams that end in each chunk of ``text``."""
    overlap = np.empty(0, np.uint32)
    for start in range(0, len(text), _CHARS_AT_ONCE):
        chunk = np.frombuffer(
            text[start : start + _CHARS_AT_ONCE].encode("utf-32-le"), np.uint32
        )
        codes = np.concatenate([overlap, letters[chunk]])
        codes = codes[(codes != 0) | run_start_mask(codes)]
        hashes = (codes + np.uint32(1)) * _HASH_MULTIPLIER
        hashes_by_length = [hashes[len(overlap) :][codes[len(overlap) :] != 0]]
        for length in range(1, _MAX_NGRAM_LENGTH):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ codes[length:]
            ) * _HASH_MULTIPLIER
            hashes_by_length.append(hashes[max(len(overlap) - length, 0) :])
        features = np.concatenate(hashes_by_length) >> 32 - _FEATURE_BITS
        features.sort()
        run_starts = np.flatnonzero(run_start_mask(features))
        yield features[run_starts], np.append(run_starts[1:], len(features))[
            : len(run_starts)
        ] - run_starts
        overlap = codes[1 - _MAX_NGRAM_LENGTH :]


def _add_sparse(one: SparseVector, other: SparseVector) -> SparseVector:
    counts = np.bincount(*map(np.concatenate, zip(one, other))).astype(np.int64)
    return np.flatnonzero(counts), counts[counts > 0]


def _count_ngrams(text: bytes, letters: np.ndarray) -> SparseVector:
    """Count the hashed n-grams in ``text``, collapsing everything between words to a single space."""
    return functools.reduce(
        _add_sparse,
        _count_ngrams_by_chunk(f" {text.decode(errors='replace')} ", letters),
    )


def _tfidf_vector(ngrams: SparseVector, idf: np.ndarray) -> SparseVector:
    features, counts = ngrams
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1)


def _spherical_kmeans(
    vectors: list[SparseVector], num_clusters: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run spherical k-means, initialized by grouping on feature count. Return centroids, cluster sizes and radii."""
    features, weights = (np.concatenate(parts) for parts in zip(*vectors))
    sizes = np.array([len(indices) for indices, _ in vectors])
    assignments = (
        np.argsort(np.argsort(sizes, kind="stable")) * num_clusters // len(sizes)
    )
    for _ in range(_KMEANS_ITERATIONS):
        _, assignments = np.unique(assignments, return_inverse=True)
        flat_indices = np.repeat(assignments, sizes) * _NUM_FEATURES + features
        sums = np.bincount(
            flat_indices, weights, (assignments.max() + 1) * _NUM_FEATURES
        ).reshape(-1, _NUM_FEATURES)
        norms = np.linalg.norm(sums, axis=1)
        products = np.stack(
            [
                np.add.reduceat(row[features] * weights, sizes.cumsum() - sizes)
                for row in sums
            ],
            axis=1,
        )
        labels, assignments = assignments, (products / norms).argmax(axis=1)
        if np.array_equal(labels, assignments):
            break
    # Use leave-one-out distances to the centroid so that the radii generalize to unseen texts.
    assigned_products = products[np.arange(len(sizes)), labels]
    cosines = (assigned_products - 1) / np.sqrt(
        np.maximum(norms[labels] ** 2 - 2 * assigned_products + 1, 1e-6)
    )
    radii = [
        _RADIUS_MARGIN * np.quantile(1 - cosines[labels == label], _RADIUS_SHARE)
        for label in range(len(sums))
    ]
    return (
        (sums / norms[:, None]).astype(np.float32),
        np.bincount(labels),
        np.array(radii),
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding IDF weights and, per cluster, a column of ``centroids``, a language and a radius."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        clusters: int = 4,
        sample_size: int = 2000,
        max_languages: int = 256,
        seed: int = 0,
    ) -> "LanguageModel":
        """Fit a model on the documents with a non-null ``lang`` and at least one letter in ``text``.

        Document frequencies use all such documents. Each language's ``clusters`` centroids are fitted on a seeded
        sample of at most ``sample_size`` full texts. Only their n-gram counts are shuffled to a single task, and those
        are bounded regardless of text length. To bound the model size, exceeding ``max_languages`` raises ValueError.
        """
        labelled = docs.where(col("lang").isNotNull() & _has_letter())
        labelled = labelled.select(
            "lang",
            utf8_bytes("text").alias("text"),
            uniform(seed, "doc_id", "text").alias("draw"),
        )
        letters = docs.sparkSession.sparkContext.broadcast(_letter_table())
        schema = arrow_schema(_CENTROIDS_SCHEMA)

        def count_doc_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_NUM_FEATURES, np.int64)
            for batch in batches:
                for text in batch["text"]:
                    counts[_count_ngrams(text.as_py(), letters.value)[0]] += 1
            yield pa.record_batch(
                {"feature": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        def featurize(texts: pa.Array) -> pa.Array:
            features, counts = zip(
                *(_count_ngrams(text, letters.value) for text in texts.to_pylist())
            )
            columns = [
                pa.array([indices.astype(np.int16) for indices in features]),
                pa.array(counts),
            ]
            return pa.StructArray.from_arrays(columns, ["features", "counts"])

        def fit_clusters(group: pa.Table) -> pa.Table:
            ordered = group.sort_by("draw")["grams"].combine_chunks()
            doc_ngrams = zip(
                *(field.to_numpy(zero_copy_only=False) for field in ordered.flatten())
            )
            vectors = [
                _tfidf_vector(ngrams, idf) for ngrams in doc_ngrams if len(ngrams[0])
            ]
            if not vectors:
                return schema.empty_table()
            centroids, sizes, radii = _spherical_kmeans(vectors, clusters)
            return pa.table(
                [
                    pa.repeat(group["lang"][0], len(radii)),
                    sizes,
                    radii,
                    list(centroids),
                ],
                schema=schema,
            )

        with scratch(docs) as save:
            lang_counts = save(labelled.groupBy("lang").count())
            num_languages, num_docs = lang_counts.agg(
                count("*"), F.sum("count")
            ).first()
            if num_languages > max_languages:
                raise ValueError(
                    f"The documents have {num_languages} languages, more than the {max_languages} allowed"
                )
            partial_counts = labelled.select("text").mapInArrow(
                count_doc_frequencies, "feature long, count long"
            )
            totals = save(
                partial_counts.groupBy("feature").agg(F.sum("count").alias("count"))
            ).toArrow()
            frequencies = np.bincount(
                totals["feature"].to_numpy(), totals["count"].to_numpy(), _NUM_FEATURES
            )
            idf = (np.log((1 + (num_docs or 0)) / (1 + frequencies)) + 1).astype(
                np.float32
            )

            candidates = labelled.join(broadcast(lang_counts), "lang").where(
                col("draw") * col("count") < sample_size + 20
            )
            candidates = candidates.select(
                "lang",
                "draw",
                make_text_udf(featurize, _NGRAMS_SCHEMA)(col("text")).alias("grams"),
            )
            rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
            sample = candidates.withColumn("place", rank).where(
                col("place") <= sample_size
            )
            fitted = _drop_mislabelled_clusters(
                save(
                    sample.groupBy("lang").applyInArrow(fit_clusters, _CENTROIDS_SCHEMA)
                ).toArrow()
            )
        return cls(
            idf,
            _centroid_matrix(fitted).T.copy(),
            fitted["lang"].to_pylist(),
            fitted["radius"].to_numpy(),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``nearest_language``, ``score`` (cosine similarity to its centroid), ``rejected`` and ``language``.

        Only ``text`` is read. A text outside its nearest centroid's radius is rejected and gets the language ``und``.
        If the text is null or has no letters, or the model is empty, the nearest language is also ``und`` and the
        score is 0. Ties are broken by language name in ascending order.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (_letter_table(), self.idf, self.centroids)
        )
        # Index 0 is a sentinel for "no centroid".
        languages = lit([UNDETERMINED, *self.languages])
        radii = lit([-1.0, *self.radii.tolist()])

        def find_nearest_centroid(texts: pa.Array) -> pa.Array:
            letters, idf, centroids = broadcast_model.value
            cosines = np.full((len(texts), centroids.shape[1] + 1), -1.0)
            for row, text in enumerate(texts.to_pylist()):
                if text is not None:
                    features, weights = _tfidf_vector(_count_ngrams(text, letters), idf)
                    cosines[row, 1:] = weights @ centroids.take(features, axis=0)
            return pa.StructArray.from_arrays(
                [cosines.argmax(axis=1), cosines.max(axis=1).clip(0, 1)],
                ["at", "score"],
            )

        def build_columns(nearest: Column) -> dict[str, Column]:
            index = nearest["at"].cast("int")
            rejected = 1 - nearest["score"] > radii[index]
            return {
                "nearest_language": languages[index],
                "score": nearest["score"],
                "rejected": rejected,
                "language": when(rejected, UNDETERMINED).otherwise(languages[index]),
            }

        valid_text = when(_has_letter(), utf8_bytes("text"))
        return derive(
            docs,
            make_text_udf(find_nearest_centroid, "at long, score double")(valid_text),
            build_columns,
        )


def _centroid_matrix(clusters: pa.Table) -> np.ndarray:
    return (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )


def _drop_mislabelled_clusters(clusters: pa.Table) -> pa.Table:
    """Drop clusters closer to another language's mean than their own, always keeping each language's largest."""
    if not len(clusters):
        return clusters
    clusters = clusters.sort_by(
        [("lang", "ascending"), ("members", "descending"), ("radius", "ascending")]
    )
    centroids = _centroid_matrix(clusters)
    is_largest = run_start_mask(clusters["lang"].to_numpy())
    sizes = clusters["members"].to_numpy().astype(np.float32)
    means = np.add.reduceat(centroids * sizes[:, None], np.flatnonzero(is_largest))
    nearest = (centroids @ means.T / np.linalg.norm(means, axis=1)).argmax(axis=1)
    return clusters.filter(is_largest | (nearest == is_largest.cumsum() - 1))
