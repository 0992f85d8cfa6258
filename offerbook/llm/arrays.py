"""NumPy and Arrow utilities shared by the Spark tasks of several operators."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerbook.llm.corpus import text_or_empty

TextFunction = Callable[[list[str]], pa.Array]

_BYTES_PER_ENTRY = 130
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    Spark defaults to 64 MiB, and the JVM and Python worker each hold several copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def iter_chunk_slices(texts: pa.Array, most_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of about ``most_bytes`` to bound a task's working memory.

    Texts are never split. Each counts as at least 256 bytes, which also bounds the row count.
    """
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), 256)
    offsets = run_offsets(np.cumsum(sizes, dtype=np.int64) // most_bytes).tolist()
    return map(slice, offsets, offsets[1:])


def iter_batch_chunks[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch], most_bytes: int, column: str | None = None
) -> Iterator[Batch]:
    """Yield a task's batches in chunks of about ``most_bytes``, measured on ``column`` if given.

    Python workers are reused across tasks, so unused Arrow memory is released at the end.
    """
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            batch[column] if column else batch, most_bytes
        ):
            yield batch[chunk_slice]
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(
    docs: DataFrame,
    kind: str,
    factory: Callable[[], TextFunction],
    most_bytes: int = 2**19,
) -> Column:
    """Return an Arrow UDF column that maps each full text in ``docs`` to a value of type ``kind``.

    ``factory`` is called once per worker and returns the function applied to each chunk of texts.
    """
    limit_arrow_batch_size(docs.sparkSession)
    get_text_function = broadcast_worker_singleton(docs.sparkSession, factory)

    @F.arrow_udf(kind)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_batch_chunks(batches, most_bytes):
            yield get_text_function()(texts.to_pylist())

    # Mark as nondeterministic so a filter on the column does not re-evaluate the UDF in a second
    # Python worker for each task.
    return text_udf.asNondeterministic()(text_or_empty())


class WordCache(dict):
    """Memoise an expensive per-word function, caching up to about ``most_bytes``.

    Entries are never evicted once the cache is full, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[str], Any], kind: pa.DataType, most_bytes: int = 2**26
    ):
        self._compute = compute
        self._kind = kind
        self._room = most_bytes

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array([self[word] for word in distinct], self._kind).take(
            encoded.indices
        )

    def __missing__(self, word: str) -> Any:
        value = self._compute(word)
        if self._room > 0:
            self[word] = value
            self._room -= _BYTES_PER_ENTRY + 2 * len(word)
        return value


def broadcast_worker_singleton[Made](
    spark: SparkSession, factory: Callable[[], Made]
) -> Callable[[], Made]:
    """Broadcast ``factory`` and return a getter for a lazily created per-worker instance.

    The instance is shared by all of a job's tasks on that worker.
    """
    broadcast = spark.sparkContext.broadcast({"make": cloudpickle.dumps(factory)})

    def get_instance():
        if "made" not in broadcast.value:
            broadcast.value["made"] = cloudpickle.loads(broadcast.value["make"])()
        return broadcast.value["made"]

    return get_instance
