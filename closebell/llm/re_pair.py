"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression").

The most frequent adjacent pairs are repeatedly replaced by new symbols. To allow vectorization, each pass replaces all
pairs in a frequency band instead of just one; where occurrences overlap, the more frequent pair takes precedence.
"""

from dataclasses import dataclass

import numpy as np

# A rule takes as much space as four symbols, so less frequent pairs save nothing.
MIN_COUNT = 5
# The first pass's count threshold as a fraction of the sequence length, and the factor applied to it after each pass.
INITIAL_SAMPLE_FRACTION = 1 / 4096
FREQUENCY_BAND_RATIO = 1 / 4
# Once the threshold reaches the minimum count, passes continue while they shorten the sequence by this fraction.
MIN_GAIN = 0.1

_SLOT_BITS = 18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbol ``s`` maps to the id ``terminals[s]``; higher symbols map to a pair in ``rules``.

    ``lengths`` holds the number of ids that each symbol expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Decode ``symbols`` and return the ids in ``[start, stop)``. Rules outside that range are not expanded."""
        lengths = self.lengths.astype(np.int64)
        first_rule = len(self.terminals)
        left_children, right_children = self.rules.T.astype(np.int64, order="C")
        decoded = np.empty(stop - start, symbols.dtype)
        sizes = lengths.take(symbols)
        positions = np.cumsum(sizes) - sizes - start
        is_partial = start > 0 or stop < sizes.sum()
        while len(symbols):
            if is_partial:
                in_range = (positions < len(decoded)) & (
                    positions + lengths.take(symbols) > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
                decoded[positions[positions >= 0]] = symbols[positions >= 0]
            else:
                decoded[positions] = symbols
            # A rule's position is overwritten by its left child on each iteration, until it holds a terminal.
            nonterminal_indices = np.flatnonzero(symbols >= first_rule)
            rule_indices = symbols.take(nonterminal_indices) - first_rule
            positions = positions.take(nonterminal_indices)
            left_symbols = left_children.take(rule_indices)
            symbols = np.concatenate([left_symbols, right_children.take(rule_indices)])
            positions = np.concatenate(
                [positions, positions + lengths.take(left_symbols)]
            )
        return self.terminals.take(decoded)


def compress(ids: np.ndarray, min_count: int = MIN_COUNT) -> tuple[Grammar, np.ndarray]:
    """Compress the non-empty ``ids`` into a grammar and the symbol sequence that encodes them.

    Symbols are 16 bits wide unless the distinct ids leave too little room for rules. Compression stops when replacing
    pairs that occur ``min_count`` times gains little more, or when the symbol space is exhausted.
    """
    is_used = np.zeros(int(ids.max()) + 1, bool)
    is_used[ids] = True
    terminals = np.flatnonzero(is_used).astype(ids.dtype)
    width = 2 if len(terminals) <= 60_000 else 4
    symbol_type = np.dtype(f"<u{width}")
    pair_type = np.dtype(f"<u{2 * width}")
    symbols = (np.cumsum(is_used) - 1).astype(symbol_type).take(ids)
    rules = np.empty((0, 2), symbol_type)
    lengths = np.ones(len(terminals), np.uint32)

    count_threshold = max(min_count, int(len(ids) * INITIAL_SAMPLE_FRACTION))
    while len(symbols) > min_count and (
        n_free_symbols := (1 << 8 * width) - 1 - len(lengths)
    ):
        pairs = symbols[1:].astype(pair_type) << 8 * width | symbols[:-1]
        candidates = _find_frequent_pairs(pairs, count_threshold)[:n_free_symbols]
        positions, ranks = _find_disjoint_occurrences(pairs, candidates, symbol_type)
        is_applied = np.bincount(ranks, minlength=len(candidates)) > 0
        symbols[positions] = (len(lengths) - 1 + np.cumsum(is_applied)).take(ranks)
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        symbols = symbols.compress(keep_mask)
        new_rules = candidates[is_applied].view(symbol_type).reshape(-1, 2)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
        )
        if count_threshold == min_count and len(positions) < MIN_GAIN * len(keep_mask):
            break
        count_threshold = max(min_count, int(count_threshold * FREQUENCY_BAND_RATIO))
    return Grammar(terminals, rules, lengths), symbols


def _find_frequent_pairs(pairs: np.ndarray, min_count: int) -> np.ndarray:
    """Return the pairs that occur at least ``min_count`` times, most frequent first. ``min_count`` must be at least 2."""
    sorted_pairs = np.sort(pairs)
    shifted = sorted_pairs[min_count - 1 :]
    frequent_pairs, excess_counts = np.unique(
        shifted[shifted == sorted_pairs[: len(shifted)]], return_counts=True
    )
    return frequent_pairs[np.argsort(-excess_counts, kind="stable")]


def _find_disjoint_occurrences(
    pairs: np.ndarray, candidates: np.ndarray, rank_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping positions of candidate pairs, and the index in ``candidates`` of the pair at each."""
    bits = 8 * pairs.itemsize

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (
            values * pairs.dtype.type(_HASH_MULTIPLIER >> 64 - bits)
            >> bits - _SLOT_BITS
        )

    # On a hash collision, the less frequent pair is deferred to the next pass.
    hash_table = np.full(1 << _SLOT_BITS, len(candidates), rank_type)
    np.minimum.at(
        hash_table,
        hash_to_slots(candidates),
        np.arange(len(candidates), dtype=rank_type),
    )
    ranks = hash_table.take(hash_to_slots(pairs))
    positions = np.flatnonzero(ranks < len(candidates))
    ranks = ranks.take(positions)
    is_match = candidates.take(ranks) == pairs.take(positions)
    positions = positions[is_match]
    ranks = ranks[is_match]

    # Resolve overlaps by dropping every second pair, moving outward from a local frequency maximum or along a symbol run.
    overlaps = np.flatnonzero(np.diff(positions) == 1)
    prefer_right = ranks.take(overlaps + 1) < ranks.take(overlaps)
    is_selected = np.ones(len(positions), bool)
    is_selected[_take_alternate_in_runs(overlaps[~prefer_right]) + 1] = False
    is_selected[-_take_alternate_in_runs(-overlaps[prefer_right][::-1])] = False
    selected_indices = np.flatnonzero(is_selected)
    return positions.take(selected_indices), ranks.take(selected_indices)


def _take_alternate_in_runs(values: np.ndarray) -> np.ndarray:
    """Return every other element, starting with the first, of each run of consecutive integers in ascending ``values``."""
    is_run_start = np.diff(values, prepend=values[:1]) != 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, values, values[:1]))
    return values[(values - run_starts) & 1 == 0]
