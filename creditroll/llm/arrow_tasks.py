"""Utilities for running vectorised Python inside Spark tasks with bounded memory."""

import gc
import io
import zipfile
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from creditroll.llm.text_arrays import to_flat_bytes, hashes_of
from creditroll.runtime.files import UniquePath
from creditroll.runtime.scratch import get_shared_dir

# Keep slices small, because intermediate arrays are tens of times larger than their input.
SLICE_BYTES = 2 << 20

Sliceable = TypeVar("Sliceable", pa.Array, pa.RecordBatch)
Helper = TypeVar("Helper")

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_library: WeakSet = WeakSet()
_worker_cache: dict[Hashable, object] = {}


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], kind: str, column: Column
) -> Column:
    """Apply `func` to size-bounded slices of `column` as an Arrow UDF with return type `kind`."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, in_slices(batch))
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, kind)(column)


def in_slices(values: Sliceable) -> Iterator[Sliceable]:
    """Yield consecutive slices of at most `SLICE_BYTES`. An oversized row gets its own slice."""
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        midpoint = len(values) // 2
        yield from in_slices(values.slice(0, midpoint))
        yield from in_slices(values.slice(midpoint))
    elif len(values):
        yield values


def get_worker_resource(key: Hashable, factory: Callable[[], Helper]) -> Helper:
    """Get or create a large resource, such as a tokenizer, cached in the worker across tasks.

    Workers outlive jobs, so only one resource is cached. It is evicted before another is created.
    """
    if key not in _worker_cache:
        _worker_cache.clear()
        gc.collect()
        _worker_cache[key] = factory()
    return _worker_cache[key]


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    if sc in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    archive_file = UniquePath(spark, get_shared_dir(spark), "library", ".zip")
    archive_file.write_bytes(buffer.getvalue())
    archive_file.remove_on_exit()
    sc.addPyFile(archive_file.path)
    _contexts_with_library.add(sc)


class BytesCache:
    """Memoises a vectorised string-to-bytes function. The cache is cleared when full.

    Keys and results are interleaved in one buffer, so an entry takes a quarter of the memory it
    would in a `dict`. Hashes only locate an entry; a cache hit requires an exact match on the key.
    """

    # Bytes per entry: two slots, a hash and two offsets, then a typical key and its result.
    _INDEX_BYTES = 20
    _CONTENT_BYTES = 24

    def __init__(self, func: Callable[[pa.Array], pa.Array], max_bytes: int = 80 << 20):
        capacity = max_bytes // (self._INDEX_BYTES + self._CONTENT_BYTES)
        self._compute = func
        # Entry 0 is an empty sentinel that marks a free slot.
        self._size = 1
        self._slots = np.zeros(2 * capacity, np.int32)
        self._hashes = np.zeros(capacity, np.uint32)
        self._bounds = np.zeros(2 * capacity + 1, np.int32)
        self._content = np.zeros(self._CONTENT_BYTES * capacity, np.uint8)

    def __call__(self, keys: pa.Array) -> pa.Array:
        key_bytes = keys.cast(pa.large_binary())
        hashes = hashes_of(key_bytes)
        slots = self._slots_of(hashes)
        entries = self._slots[slots]
        key_matches = pc.equal(self._held(2 * entries), key_bytes).to_numpy(False)
        cached = self._held(2 * entries + 1)
        if not len(misses := np.flatnonzero((entries == 0) | ~key_matches)):
            return cached
        computed = self._compute(keys.take(misses)).cast(pa.large_binary())
        self._remember(key_bytes.take(misses), computed, hashes[misses], slots[misses])
        result_indices = np.arange(len(keys))
        result_indices[misses] = len(keys) + np.arange(len(misses))
        return pa.concat_arrays([cached, computed]).take(result_indices)

    def _slots_of(self, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's slot, or the next free slot, by linear probing."""
        slots = hashes.astype(np.int64) % len(self._slots)
        pending = np.arange(len(hashes))
        while len(pending):
            entries = self._slots[slots[pending]]
            pending = pending[
                (entries > 0) & (self._hashes[entries] != hashes[pending])
            ]
            slots[pending] = (slots[pending] + 1) % len(self._slots)
        return slots

    def _held(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._content)]
        stored = pa.Array.from_buffers(pa.binary(), 2 * self._size, buffers)
        return stored.take(indices).cast(pa.large_binary())

    def _remember(
        self, keys: pa.Array, results: pa.Array, hashes: np.ndarray, slots: np.ndarray
    ) -> None:
        """Insert entries, or clear the cache if full. If keys collide on a slot, only one is cached."""
        interleaved_indices = np.arange(2 * len(keys)).reshape(2, -1).T.ravel()
        content, offsets = to_flat_bytes(
            pa.concat_arrays([keys, results]).take(interleaved_indices)
        )
        start = self._size
        end = self._size + len(keys)
        used_bytes = self._bounds.item(2 * self._size)
        if end > len(self._hashes) or used_bytes + len(content) > len(self._content):
            self._slots[:], self._size = 0, 1
            return
        self._content[used_bytes : used_bytes + len(content)] = content
        self._bounds[2 * start : 2 * end + 1] = used_bytes + offsets
        self._hashes[start:end] = hashes
        self._slots[slots], self._size = np.arange(start, end), end
