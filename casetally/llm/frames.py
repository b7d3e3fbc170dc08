"""Apply row-wise or grouped Python functions to Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetally.session import get_parallelism

# One array, or list of values, for each column of a schema.
Columns = Sequence[Sequence]

_CHUNK_BYTES = 2 << 20


def map_arrow_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` receives chunks of about 2 MB and yields plain columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_split_batches(batches)):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(
                    _to_arrow_arrays(columns, arrow_schema), schema=arrow_schema
                )

    return df.mapInArrow(process_partition, schema)


def with_arrow_columns(
    df: DataFrame, input_cols: Sequence[str], func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func`` from Arrow arrays of ``input_cols``.

    New columns replace existing columns of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    fields = [*df.schema, *added_schema]
    output_indices = list(
        {field.name.lower(): i for i, field in enumerate(fields)}.values()
    )
    output_schema = StructType([fields[i] for i in output_indices])
    output_names = output_schema.names
    input_indices = [
        [name.lower() for name in df.columns].index(name.lower()) for name in input_cols
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            new_columns = func(*(chunk.column(i) for i in input_indices))
            arrays = [*chunk.columns, *_to_arrow_arrays(new_columns, arrow_schema)]
            yield pa.record_batch(
                [arrays[i] for i in output_indices], names=output_names
            )

    return df.toDF(*(f"c{i}" for i in range(len(df.columns)))).mapInArrow(
        process_partition, output_schema
    )


def map_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func(batch, bounds)`` on batches of complete groups, which start at ``bounds[:-1]``.

    Keys must be non-null integers, and the caller must bound the group size. Small groups share a
    batch, whereas ``applyInArrow`` would send them to Python one at a time.
    """

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_chunks_to_groups(chunks, keys):
            yield from func(batch, _group_bounds(batch, keys))

    sorted_df = df.repartition(
        get_parallelism(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    return map_arrow_chunks(sorted_df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Call ``func`` on each group, with the same requirements as :func:`map_group_batches`."""

    def apply_per_group(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        return (func(batch[start:end]) for start, end in pairwise(bounds.tolist()))

    return map_group_batches(df, keys, apply_per_group, schema)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _to_arrow_arrays(columns: Columns, schema: pa.Schema) -> list[pa.Array]:
    return [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > _CHUNK_BYTES:
            midpoint = batch.num_rows // 2
            yield from _split_batches([batch[:midpoint], batch[midpoint:]])
        elif batch.num_rows:
            yield batch


def _group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any(
        [key[1:] != key[:-1] for key in columns_to_numpy(batch, *keys)], axis=0
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])


def _align_chunks_to_groups(
    chunks: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted chunks so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for chunk in chunks:
        if last_group_start := int(_group_bounds(chunk, keys)[-2]):
            yield pa.concat_batches([*buffered, chunk[:last_group_start]])
            buffered = []
        buffered.append(chunk[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
