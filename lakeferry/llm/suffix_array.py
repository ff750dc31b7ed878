"""Word-level suffix array over one shard of training documents."""

from typing import NamedTuple

import numpy as np

from lakeferry.llm.arrays import TokenizedTexts, is_run_start


class Matches(NamedTuple):
    """Query suffix `i` shares a prefix of `length[i]` words with the suffix array range `[low[i], high[i])`."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray
    # Each match starts this many words before the suffixes in its range.
    shift: np.ndarray


class SuffixArray:
    """Suffix array with a unique sentinel after each document, so matches never cross document boundaries."""

    def __init__(self, words: TokenizedTexts):
        self._first_word = len(words.bounds) - 1
        sentinels = np.arange(self._first_word)
        self._symbols = np.insert(
            words.ids + self._first_word, words.bounds[1:], sentinels
        )
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.order = _sort_suffixes(self._symbols)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and the word offset within that document for each position."""
        doc_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return doc_indices, positions - self.bounds[doc_indices]

    def search(
        self, word_ids: np.ndarray, suffix_lens: np.ndarray, target_lens: np.ndarray
    ) -> tuple[Matches, Matches]:
        """Binary-search all suffixes of a query at once, narrowing their ranges word by word.

        Words missing from the shard have negative ids. Suffix `i` has `suffix_lens[i]` words. Returns the longest
        matches and the matches of exactly `target_lens[i]` words, with empty ranges where no such match exists.
        """
        symbols = np.where(word_ids < 0, -1, word_ids + self._first_word)
        size = len(symbols)
        length = np.zeros(size + 1, int)
        low = np.zeros(size + 1, int)
        high = np.full(size + 1, len(self.order))
        target_matches = Matches(
            target_lens, np.zeros(size, int), np.zeros(size, int), np.zeros(size, int)
        )
        is_deferred = np.zeros(size, bool)
        active, depth = np.arange(size), 0
        while len(active):
            next_symbols = symbols[active + depth]
            start = self._first_at_least(next_symbols, depth, low[active], high[active])
            end = self._first_at_least(
                next_symbols + 1, depth, start.copy(), high[active]
            )
            active, start, end = (
                values[start < end] for values in (active, start, end)
            )
            # If the next suffix matches only where this one does, reuse its result instead of extending both.
            same_occurrences = (length[active + 1] == depth) & (
                high[active + 1] - low[active + 1] == end - start
            )
            depth += 1
            length[active], low[active], high[active] = depth, start, end
            at_target = active[target_lens[active] == depth]
            target_matches.low[at_target], target_matches.high[at_target] = (
                low[at_target],
                high[at_target],
            )
            is_deferred[active] = (
                same_occurrences
                & (depth >= target_lens[active])
                & (suffix_lens[active] > depth)
            )
            active = active[~is_deferred[active] & (suffix_lens[active] > depth)]
        resolved = np.flatnonzero(~is_deferred)
        next_resolved = resolved[np.searchsorted(resolved, np.arange(size))]
        shift = next_resolved - np.arange(size)
        return (
            Matches(
                length[next_resolved] + shift,
                low[next_resolved],
                high[next_resolved],
                shift,
            ),
            target_matches,
        )

    def _first_at_least(
        self, symbols: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound of each symbol at offset `depth`, in a range of suffixes equal up to that offset."""
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_smaller = self._symbols[self.order[mid] + depth] < symbols[active]
            low[active[is_smaller]] = mid[is_smaller] + 1
            high[active[~is_smaller]] = mid[~is_smaller]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 8)
    depth = 63 // symbol_bits
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys[: max(size - offset, 0)] |= symbols[offset:]
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied[key_order]]
        is_group_start = is_run_start(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = rank[order[tied]] * size + rank[order[tied] + depth]
        depth *= 2
    return order
