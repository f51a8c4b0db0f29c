"""Arrow batches inside tasks: viewing them as NumPy arrays and keeping them small."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger.llm.arrays import split_by_weight, find_run_offsets

# Working arrays are some 50 times the size of the text they describe, and even an empty text
# takes some room.
TEXT_BATCH_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 512

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]


def to_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their offsets. Null is empty."""
    _, offsets, data = (
        filled := strings.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_string_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binaries that ``string_parts`` describes, without copying."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of every list. Null is empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = TEXT_BATCH_BYTES
) -> Batches:
    """The same rows in batches of about ``size`` bytes of ``text``. No text is cut."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[part] for part in split_by_weight(lengths + _ROW_OVERHEAD_BYTES, size)
        )


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rows sorted by an integer ``key``, rebatched so that no group spans two batches."""
    unfinished = []
    for batch in filter(len, batches):
        if last_start := int(find_run_offsets(batch[key].to_numpy())[-2]):
            yield pa.concat_batches([*unfinished, batch[:last_start]])
            unfinished = []
        unfinished.append(batch[last_start:])
    if unfinished:
        yield pa.concat_batches(unfinished)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns in the order of the schema."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def typed(column: pa.Array | np.ndarray | list, kind: pa.DataType) -> pa.Array:
        return (
            column.cast(kind)
            if isinstance(column, pa.Array)
            else pa.array(column, kind)
        )

    def run(batches: Batches) -> Batches:
        for columns in function(batches):
            yield pa.record_batch(
                list(map(typed, columns, fields.types)), schema=fields
            )

    return rows.mapInArrow(run, schema)


def map_text_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a function to each of the ``text_slices`` of the rows."""
    return map_batches(
        rows, lambda batches: map(function, rebatch_by_text_size(batches)), schema
    )


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], text: Column, kind: str
) -> Column:
    """A column of the given type, computed from slices of texts. Broken UTF-8 is replaced first."""

    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        slices = rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays([function(part["text"]) for part in slices])

    return run(F.make_valid_utf8(text))
