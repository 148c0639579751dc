"""Arrays and a priority queue that spill to disk when they exceed their memory budget.

Spill files are anonymous temporary files, so they are cleaned up even if the task fails or is killed.
"""

import heapq
import os
import tempfile
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import numpy.typing as npt

from tillhouse.llm.arrays import run_starts


@dataclass(frozen=True)
class SpillConfig:
    """Each array or queue spills to `folder` once it exceeds `allowance` bytes. `folder=None` disables spilling."""

    folder: str | None
    allowance: int = 32 << 20

    @property
    def chunk(self) -> int:
        """Number of items to process per chunk."""
        return max(self.allowance // 256, 2)

    def chunks(self, size: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.chunk, size))
            for start in range(0, size, self.chunk)
        )

    def is_exceeded_by(self, num_bytes: int) -> bool:
        return self.folder is not None and num_bytes > self.allowance

    def new_file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder)

    def gathered(
        self, chunks: Iterable[np.ndarray], dtype: npt.DTypeLike
    ) -> np.ndarray:
        builder = SpillableArray(self, dtype)
        for chunk in chunks:
            builder.append(chunk)
        return builder.finish()

    def filled(self, size: int, value: int, dtype: npt.DTypeLike) -> np.ndarray:
        return self.gathered(
            (
                np.full(chunk.stop - chunk.start, value, dtype)
                for chunk in self.chunks(size)
            ),
            dtype,
        )


class SpillableArray:
    """An append-only array builder that can spill to disk."""

    def __init__(self, space: SpillConfig, dtype: npt.DTypeLike):
        self._space, self._dtype = space, np.dtype(dtype)
        self._held, self._file = bytearray(), None
        self.size = 0

    def append(self, values: np.ndarray) -> None:
        self._held += np.ascontiguousarray(values, self._dtype).view(np.uint8).data
        self.size += len(values)
        if self._space.is_exceeded_by(self.size * self._dtype.itemsize):
            self._file = self._file or self._space.new_file()
            self._file.write(self._held)
            self._held = bytearray()

    def finish(self) -> np.ndarray:
        """Return the complete, writable array, memory-mapped if it has spilled."""
        if self._file is None:
            return np.frombuffer(self._held, self._dtype)
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype))


@dataclass
class _Band:
    """Pending records of one priority band in FIFO order: spilled (offset, size) extents, then in-memory buffers."""

    stored: deque = field(default_factory=deque)
    held: deque = field(default_factory=deque)


class BandQueue:
    """A priority queue of records with a `priority` field, similar to an external radix heap.

    `boundaries` splits the priority range into bands. Records are dequeued from the lowest band first, in FIFO order
    within each band.
    """

    def __init__(self, space: SpillConfig, dtype: np.dtype, boundaries: np.ndarray):
        self._space = space
        self._dtype = dtype
        self._edges = boundaries
        self._band_per_priority = len(boundaries) == boundaries[-1] - boundaries[0] + 1
        self._bands: dict[int, _Band] = {}
        self._waiting: list[int] = []
        self._held_bytes, self._file = 0, None

    def __bool__(self) -> bool:
        return bool(self._waiting)

    def close(self) -> None:
        if self._file:
            self._file.close()

    def push(self, records: np.ndarray) -> None:
        if self._band_per_priority:
            band_ids = records["priority"] - self._edges[0]
        else:
            band_ids = np.searchsorted(self._edges, records["priority"], "right") - 1
        band_ids = band_ids.astype(np.min_scalar_type(len(self._edges)))
        order = np.argsort(band_ids, kind="stable")
        band_ids = band_ids[order]
        raw_records = records.view(f"V{self._dtype.itemsize}").take(order)
        starts = run_starts(band_ids).tolist()
        for band_id, (start, end) in zip(
            band_ids[starts].tolist(), pairwise([*starts, len(records)]), strict=True
        ):
            if band_id not in self._bands:
                self._bands[band_id] = _Band()
                heapq.heappush(self._waiting, band_id)
            self._bands[band_id].held.append(raw_records[start:end].tobytes())
        self._held_bytes += records.nbytes
        if self._space.is_exceeded_by(self._held_bytes):
            self._spill()

    def pop(self) -> tuple[int, int, np.ndarray]:
        """Return the lowest band's bounds and dequeue its oldest records, draining the band if it fits in a chunk."""
        band_id = self._waiting[0]
        band = self._bands[band_id]
        buffer = bytearray()
        chunk_bytes = self._space.chunk * self._dtype.itemsize
        while band.stored and len(buffer) < chunk_bytes:
            offset, size = band.stored.popleft()
            if size > chunk_bytes:
                band.stored.appendleft((offset + chunk_bytes, size - chunk_bytes))
            buffer += os.pread(self._file.fileno(), min(size, chunk_bytes), offset)
        while band.held and len(buffer) < chunk_bytes:
            self._held_bytes -= len(band.held[0])
            buffer += band.held.popleft()
        if not band.stored and not band.held:
            del self._bands[heapq.heappop(self._waiting)]
        return (
            int(self._edges[band_id]),
            int(self._edges[band_id + 1]),
            np.frombuffer(buffer, self._dtype),
        )

    def _spill(self) -> None:
        self._file = self._file or self._space.new_file()
        for band in self._bands.values():
            if band.held:
                band.stored.append((self._file.tell(), sum(map(len, band.held))))
                self._file.writelines(band.held)
                band.held.clear()
        self._file.flush()
        self._held_bytes = 0
