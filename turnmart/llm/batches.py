"""Shared helpers for Python tasks that process dictionary-encoded text a few MB at a time."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from turnmart.runtime import create_scratch_dir
from turnmart.sources.files import FileStore

SLICE_BYTES = 2 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "turnmart-tasks.zip"
_shipping_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those that start later.

    Each Arrow batch is held both off-heap by Spark and in the Python worker, so this also sets a
    small batch size for the rest of the session unless one is already configured.
    """
    with _shipping_lock:
        spark.conf.set(
            ARROW_BATCH_BYTES_KEY,
            spark.conf.get(ARROW_BATCH_BYTES_KEY, str(3 * SLICE_BYTES)),
        )
        if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        path = f"{create_scratch_dir(spark)}/{_ARCHIVE_NAME}"
        FileStore(spark, path).write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield evenly sized slices that exceed ``max_bytes`` by less than the size of their last text.

    Python workers are reused across tasks, so unused Arrow memory is released after each slice.
    """
    byte_offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1
    )
    target_offsets = np.linspace(
        0, byte_offsets[-1], -(-byte_offsets[-1] // max_bytes) + 1
    )
    boundaries = np.unique(np.searchsorted(byte_offsets, target_offsets)).tolist()
    for row_slice in map(slice, boundaries, boundaries[1:]):
        yield row_slice
        pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``df`` in batches of at most roughly ``max_bytes`` of ``text``."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], max_bytes):
                yield func(batch[row_slice])

    prepare_workers(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def map_text_column(
    func: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF over slices of bounded size, returning one value per text."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    prepare_workers(SparkSession.active())
    return arrow_udf(map_batch, result_type)(text)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Lazily convert the rows of ``batches`` to Python dicts."""
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.promote_types(values.dtype, np.int64))
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    buffers = pa.array(offsets * values.itemsize, pa.int32()).buffers()
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [*buffers, pa.py_buffer(values)]
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of several texts. Text ``i`` is ``codes[offsets[i]:offsets[i+1]]``.

    Each code is an index into ``vocabulary``, so per-word computations run once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split ``texts`` on ASCII whitespace and encode the words. A null text has no words."""
        return cls.of_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> Self:
        """Encode lists of words, dropping empty strings."""
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        offsets -= np.searchsorted(np.flatnonzero(~non_empty), offsets)
        encoded = words.filter(non_empty).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def spell_out(self, encodings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Expand each word to its numbers in ``encodings``; return flat values and text offsets."""
        expanded = encodings.take(self.codes)
        return expanded.flatten().to_numpy(), expanded.offsets.to_numpy()[
            self.offsets
        ].astype(int)
