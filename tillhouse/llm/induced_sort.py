"""Build the suffix array and longest common prefix (LCP) array of one shard by induced sorting in bounded memory.

This follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A suffix is
L-type if it is greater than its successor and S-type otherwise. An LMS (leftmost S-type) suffix is an S-type suffix
preceded by an L-type one. Once the LMS suffixes are sorted, an ascending pass places the L-type suffixes and a
descending pass places the S-type ones: each suffix popped from the priority queue pushes its predecessor, keyed by
the predecessor's first symbol and the popped suffix's rank. The LMS suffixes are sorted by using the same two passes
to assign lexicographic names to the LMS substrings, then recursing on the string of names.

Tuples carry LCP values at every recursion level. Two consecutively induced suffixes with the same first symbol have
an LCP of one plus that of their inducers, and two LMS suffixes share at least the LMS substrings whose names match.
Symbols are compared directly only where the LCP is still undetermined, and only up to a given maximum length.

Tuples are processed one queue band at a time so that NumPy can vectorize the work. Symbols are read through a memory
map rather than stored in the tuples.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from tillhouse.llm.arrays import changes, sizes_to_offsets
from tillhouse.llm.packets import make_records
from tillhouse.llm.spill import BandQueue, SpillConfig, SpillableArray

MAX_DEPTH = 254

_UP, _DOWN = 1, -1
_UNKNOWN = -1


def sorted_suffixes(
    text: np.ndarray, max_lcp: int, space: SpillConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of a byte array in batches, in descending order.

    Each batch holds the suffix positions and each suffix's LCP with the previous one, capped at `max_lcp` bytes.
    """
    if len(text):
        for batch in _RecursionLevel(text, np.arange(256), space).suffixes(max_lcp):
            yield batch["position"], batch["common"]


class _RecursionLevel:
    """Suffix sorter for one recursion level. Less than one chunk of its symbols falls between adjacent `splitters`.

    A tuple's `priority` is twice its first symbol, signed by the pass direction. Seeds (the initial tuples of a pass)
    add one, so they are popped after induced tuples with the same symbol. `order` breaks ties within a priority.
    """

    def __init__(self, symbols: np.ndarray, splitters: np.ndarray, space: SpillConfig):
        self._symbols = symbols
        self._splitters = splitters.astype(np.int64)
        self._space = space
        self._size = len(symbols)
        self._index = np.int32 if self._size < 1 << 30 else np.int64
        self._tuple = np.dtype(
            [
                (name, self._index)
                for name in ("position", "priority", "order", "common")
            ]
        )

    def suffixes(self, max_lcp: int) -> Iterator[np.ndarray]:
        """Yield all suffix tuples in descending order, with LCPs capped at `max_lcp` symbols."""
        lms_positions, min_lcp = self._sorted_valleys(max_lcp)

        def generate_seeds() -> Iterator[np.ndarray]:
            for chunk in self._space.chunks(len(lms_positions)):
                previous = np.append(
                    lms_positions[chunk.start - 1], lms_positions[chunk][:-1]
                )
                lcp = self._compared(
                    previous, lms_positions[chunk], min_lcp[chunk], max_lcp
                )
                yield self._seeds(
                    _UP, lms_positions[chunk], np.arange(chunk.start, chunk.stop), lcp
                )

        return self._induce(generate_seeds(), max_lcp)

    def _valleys(self) -> Iterator[np.ndarray]:
        run_starts = np.empty(0, np.int64)
        for chunk in self._space.chunks(self._size - 1):
            differs = (
                self._symbols[chunk] != self._symbols[chunk.start + 1 : chunk.stop + 1]
            )
            run_starts = np.append(
                run_starts[-1:], np.flatnonzero(differs) + chunk.start + 1
            )
            is_increasing = self._symbols[run_starts] > self._symbols[run_starts - 1]
            yield run_starts[:-1][~is_increasing[:-1] & is_increasing[1:]]

    def _sorted_valleys(self, max_lcp: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS positions in ascending suffix order, and a lower bound on each LCP with the previous one."""
        space = self._space
        lms_positions = space.gathered(self._valleys(), self._index)
        if len(lms_positions) < 2:
            return lms_positions, np.zeros_like(lms_positions)
        positions, names = self._named_stretches(lms_positions)
        n_distinct = int(names[-1])
        if n_distinct == len(lms_positions):
            return positions[::-1], np.broadcast_to(0, n_distinct)

        # LMS positions are never adjacent, so position // 2 is a unique slot and the recursion needs half the LCP cap.
        slots = space.filled(self._size // 2 + 1, 0, self._index)
        for chunk in space.chunks(len(lms_positions)):
            slots[positions[chunk] // 2] = n_distinct - names[chunk]
        reduced = space.gathered(
            (
                slots[lms_positions[chunk] // 2]
                for chunk in space.chunks(len(lms_positions))
            ),
            self._index,
        )
        next_level = _RecursionLevel(
            reduced, np.union1d(n_distinct - names[:: space.chunk], [0]), space
        )
        del slots, positions, names
        descending = SpillableArray(space, self._index)
        min_lcp = SpillableArray(space, self._index)
        for batch in next_level.suffixes((max_lcp + 1) // 2):
            descending.append(starts := lms_positions.take(batch["position"]))
            min_lcp.append(
                lms_positions.take(batch["position"] + batch["common"]) - starts
            )
        min_lcp.append(np.zeros(1))
        return descending.finish()[::-1], min_lcp.finish()[:0:-1]

    def _named_stretches(
        self, lms_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS positions in descending LMS substring order, and their names (1-based dense ranks)."""
        positions = SpillableArray(self._space, self._index)
        names = SpillableArray(self._space, self._index)
        last_name = last_order = 0
        unsorted_seeds = (
            self._seeds(_UP, lms_positions[chunk], 0, 0)
            for chunk in self._space.chunks(len(lms_positions))
        )
        for batch in self._induce(unsorted_seeds, 0):
            position = batch["position"]
            priority = batch["priority"]
            is_lms = (
                (priority & 1 == 0)
                & (position > 0)
                & (self._priorities(_DOWN, position - 1) < priority)
            )
            if len(order := batch["order"][is_lms]):
                batch_names = last_name + np.cumsum(
                    np.diff(order, prepend=last_order) != 0
                )
                positions.append(position[is_lms])
                names.append(batch_names)
                last_name, last_order = batch_names[-1], order[-1]
        return positions.finish(), names.finish()

    def _induce(
        self, lms_seeds: Iterable[np.ndarray], max_lcp: int
    ) -> Iterator[np.ndarray]:
        ascending = self._sweep(_UP, lms_seeds, max_lcp)
        l_suffixes = self._space.gathered(
            (batch.compress(batch["priority"] & 1 == 0) for batch in ascending),
            self._tuple,
        )
        return self._sweep(_DOWN, self._turned_round(l_suffixes[::-1]), max_lcp)

    def _turned_round(self, tuples: np.ndarray) -> Iterator[np.ndarray]:
        """Yield seeds for the descending pass, shifting each LCP by one tuple to match the reversed order."""
        for chunk in self._space.chunks(len(tuples)):
            lcp = np.append(
                tuples["common"][chunk.start - 1], tuples["common"][chunk][:-1]
            )
            yield self._seeds(
                _DOWN,
                tuples["position"][chunk],
                self._size - tuples["order"][chunk],
                lcp,
            )

    def _sweep(
        self, direction: int, seeds: Iterable[np.ndarray], max_lcp: int
    ) -> Iterator[np.ndarray]:
        """Yield the seeds and all induced tuples in sorted order, replacing `order` with a dense rank.

        LCP computation is skipped if `max_lcp` is 0.
        """
        band_edges = np.unique(2 * direction * self._splitters[:, None] + np.arange(3))
        with closing(BandQueue(self._space, self._tuple, band_edges)) as queue:
            if direction == _UP:
                queue.push(self._tuples(_UP, np.array([self._size - 1]), 0, 0))
            for batch in seeds:
                queue.push(batch)
            last_rank, last_key, last_position = 0, None, self._size
            while queue:
                low, high, batch = queue.pop()
                min_priority = low
                if high - low > 1:
                    batch, min_priority = (
                        self._settled(direction, batch, low, high),
                        high,
                    )
                is_new = changes(batch["priority"], batch["order"])
                is_new[0] = (batch["priority"][0], batch["order"][0]) != last_key
                last_key = batch["priority"][-1], batch["order"][-1]
                batch["order"] = last_rank + np.cumsum(is_new, dtype=self._index)
                last_rank = batch["order"][-1]

                predecessors = batch["position"].astype(np.intp) - 1
                inducing = np.flatnonzero(
                    (predecessors >= 0)
                    & (self._priorities(direction, predecessors) >= min_priority)
                )
                lcp = 0
                if max_lcp:
                    self._complete_prefixes(batch, last_position, max_lcp)
                    inducing, lcp = self._induced_prefixes(batch, inducing, max_lcp)
                    last_position = batch["position"][-1]
                if len(inducing):
                    queue.push(
                        self._tuples(
                            direction,
                            predecessors[inducing],
                            batch["order"][inducing],
                            lcp,
                        )
                    )
                yield batch

    def _settled(
        self, direction: int, batch: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        """Sort a band that spans many rare symbols, including all tuples induced within the band.

        Processing one symbol at a time would cost a Python iteration for every few tuples. Instead, all generations
        are induced up front, and each tuple is ranked by its chain of inducers using prefix doubling.
        """
        positions = [batch["position"]]
        priorities = [batch["priority"]]
        inducers = [np.arange(len(batch))]
        total = 0
        while len(positions[-1]):
            prev_priorities = self._priorities(direction, positions[-1] - 1)
            inducing = np.flatnonzero(
                (positions[-1] > 0)
                & (prev_priorities >= priorities[-1])
                & (prev_priorities < high)
            )
            inducers.append(total + inducing)
            total += len(positions[-1])
            positions.append(positions[-1][inducing] - 1)
            priorities.append(prev_priorities[inducing])
        generation_offsets = sizes_to_offsets(
            [len(generation) for generation in positions]
        )
        position, priority, inducer = map(
            np.concatenate, (positions, priorities, inducers)
        )

        order = np.append(batch["order"], np.full(total - len(batch), self._size + 1))
        rank = _refine_ranks(
            np.zeros(total, np.int64),
            (priority - np.int64(low)) * (self._size + 2) + order,
        )
        stride = 1
        while stride < len(positions) - 1:
            unresolved = slice(generation_offsets[stride], None)
            rank[unresolved] = _refine_ranks(
                rank[unresolved], rank[unresolved] * total + rank[inducer[unresolved]]
            )
            inducer[unresolved], stride = inducer[inducer[unresolved]], 2 * stride
        lcp = np.append(batch["common"], np.full(total - len(batch), _UNKNOWN))
        ranked = make_records(
            self._tuple, position=position, priority=priority, order=rank, common=lcp
        )
        return ranked.take(np.argsort(rank))

    def _complete_prefixes(
        self, batch: np.ndarray, last_position: int, max_lcp: int
    ) -> None:
        """Fill in the LCPs that could not be induced, such as for the first tuple of each priority."""
        unknown = np.flatnonzero(
            changes(batch["priority"]) | (batch["common"] == _UNKNOWN)
        )
        previous = np.append(last_position, batch["position"][unknown[1:] - 1])
        batch["common"][unknown] = self._compared(
            previous, batch["position"][unknown], np.zeros_like(unknown), max_lcp
        )

    def _induced_prefixes(
        self, batch: np.ndarray, inducing: np.ndarray, max_lcp: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inducing tuples' indices sorted by preceding symbol, and the LCP of each induced suffix."""
        prev_symbols = self._symbols.take(batch["position"][inducing] - 1)
        sort_order = np.argsort(prev_symbols, kind="stable")
        inducing, lcp = inducing[sort_order], np.full(len(inducing), _UNKNOWN)
        repeats = np.flatnonzero(~changes(prev_symbols[sort_order]))
        inducer_lcp = _range_minima(
            batch["common"].astype(np.uint8),
            inducing[repeats - 1] + 1,
            inducing[repeats] + 1,
        )
        lcp[repeats] = np.minimum(inducer_lcp + 1, max_lcp)
        return inducing, lcp

    def _compared(
        self, left: np.ndarray, right: np.ndarray, min_lcp: np.ndarray, max_lcp: int
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair by direct comparison, starting from the lower bound `min_lcp`."""
        limit = np.minimum(max_lcp, self._size - np.maximum(left, right))
        lcp = np.minimum(min_lcp, limit, dtype=np.intp)
        active = np.flatnonzero(lcp < limit)
        while len(active):
            offsets = lcp[active]
            active = active[
                self._symbols.take(left[active] + offsets)
                == self._symbols.take(right[active] + offsets)
            ]
            lcp[active] += 1
            active = active[lcp[active] < limit[active]]
        return lcp

    def _priorities(self, direction: int, positions: np.ndarray) -> np.ndarray:
        return self._symbols.take(positions) * self._index(2 * direction)

    def _tuples(self, direction: int, positions: np.ndarray, order, lcp) -> np.ndarray:
        priority = self._priorities(direction, positions)
        return make_records(
            self._tuple, position=positions, priority=priority, order=order, common=lcp
        )

    def _seeds(self, direction: int, positions: np.ndarray, order, lcp) -> np.ndarray:
        seeds = self._tuples(direction, positions, order, lcp)
        seeds["priority"] += 1
        return seeds


def _refine_ranks(rank: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties in `rank` (the count of smaller items) using `keys`, whose order must be consistent with `rank`."""
    sort_order = np.argsort(keys)
    indices = np.arange(len(keys))
    old_rank = rank[sort_order]
    key_starts, rank_starts = (
        np.maximum.accumulate(indices * changes(values))
        for values in (keys[sort_order], old_rank)
    )
    refined = np.empty_like(rank)
    refined[sort_order] = old_rank + key_starts - rank_starts
    return refined


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries by covering each range with two overlapping windows of power-of-two width."""
    minima = np.empty(len(starts), values.dtype)
    active = np.arange(len(starts))
    width = 1
    while len(active):
        is_wider = ends[active] - starts[active] >= 2 * width
        done, active = active[~is_wider], active[is_wider]
        minima[done] = np.minimum(values[starts[done]], values[ends[done] - width])
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
