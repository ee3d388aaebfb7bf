"""Apply vectorised Python functions to text columns in chunks of bounded byte size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from landfall.functions.expressions import column

CHUNK_BYTES = 2**20

# Takes a batch of texts and returns a mapping from field name to one value per text.
Annotator = Callable[[pa.Array], dict[str, pa.Array | np.ndarray | list]]


def to_valid_utf8(name: str) -> Column:
    """Cast a column to valid UTF-8. Nulls become empty strings and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def annotate(
    docs: DataFrame,
    text_col: str,
    fields_ddl: str,
    annotator: Annotator,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``fields_ddl``, computed from each text, replacing any of the same name.

    Requires no shuffle, and only the text column is sent to the Python workers.
    """
    schema = StructType.fromDDL(fields_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_row_slices(texts, chunk_bytes):
                values = annotator(texts[row_slice])
                arrays = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    annotations = annotate_batches(to_valid_utf8(text_col))
    return docs.withColumns({name: annotations[name] for name in schema.names})


def iter_row_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``chunk_bytes``, excluding each one's first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    bounds = pairwise([0, *split_indices.tolist(), len(texts)])
    return (slice(start, stop) for start, stop in bounds if start < stop)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the string offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``. Inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
