"""Helpers for processing Arrow batches of text in slices of bounded size."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.columns import as_column

SLICE_BYTES = 1 << 18


def utf8_bytes(text: Column | str) -> Column:
    """Return the UTF-8 bytes of ``text``, treating null as empty."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string (``"name type, ..."``) to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices of about ``SLICE_BYTES``, exceeding that size by at most one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_starts = np.flatnonzero(
        np.diff((lengths.cumsum() - lengths) // SLICE_BYTES, prepend=-1)
    )
    return itertools.starmap(
        slice, itertools.pairwise([*slice_starts.tolist(), len(texts)])
    )


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts`` and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def substrings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Extract the given byte ranges of ``data`` as a binary array."""
    view = memoryview(data)
    return pa.array(
        [
            view[start:stop].tobytes()
            for start, stop in zip(starts.tolist(), stops.tolist())
        ],
        pa.binary(),
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach ``SLICE_BYTES`` to reduce transfer overhead."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= SLICE_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of binary values or of structs with a binary first field."""

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slice_by_bytes(
                values.field(0) if pa.types.is_struct(values.type) else values
            ):
                yield func(values[row_slice])

    return apply
