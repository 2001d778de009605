"""Find repeated substrings in a shard of byte strings using the Burrows-Wheeler transform (BWT)."""

import numpy as np

from tallyray.llm.batches import expand_counts, run_starts

# Two ranks and a position are packed into one 63-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = 1 << _POSITION_BITS

# Alphabet order: the end-of-shard sentinel, the string terminator, then the 256 byte values.
_SHARD_END, _STRING_END, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only zero."""
    n = len(symbols)
    prefix_len = 2 * _POSITION_BITS // _SYMBOL_BITS
    if n > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols, not {n}")
    padded = np.pad(symbols, (0, prefix_len))
    key = np.zeros(n, np.int64)
    for offset in range(prefix_len):
        key = key << _SYMBOL_BITS | padded[offset : offset + n]
    order = np.empty(n, np.int64)
    rank = np.empty(n, np.int64)
    rows = suffixes = np.arange(n)
    while len(rows):
        packed = np.sort(key << _POSITION_BITS | suffixes)
        key = packed >> _POSITION_BITS
        suffixes = packed & (MAX_SYMBOLS - 1)
        is_boundary = np.r_[True, key[1:] != key[:-1], True]
        order[rows], rank[suffixes] = suffixes, np.maximum.accumulate(
            rows * is_boundary[:-1]
        )
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        key = rank[suffixes] << _POSITION_BITS | rank[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return order


def bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from a BWT, with values capped at ``max_lcp``.

    Uses the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger (2013). Suffixes with a
    common prefix form a suffix array interval. Extending each interval backwards by every BWT symbol
    it contains gives the intervals for the next prefix length. The first length at which an interval
    ends between two suffixes determines their LCP. Only intervals with a new end are extended.
    """
    n = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(n, np.int64)
    lf_mapping[by_symbol] = np.arange(n)
    is_same_symbol = np.diff(bwt[by_symbol]) == 0
    prev_occurrence = np.r_[-1, np.where(is_same_symbol, by_symbol[:-1], -1)][
        lf_mapping
    ]
    next_occurrence = np.r_[np.where(is_same_symbol, by_symbol[1:], n), n][lf_mapping]

    lcp = np.r_[0, np.full(n - 1, max_lcp), 0]
    starts, ends = np.array([0]), np.array([n])
    for length in range(max_lcp):
        interval_ids, rows = expand_counts(ends - starts)
        start = starts[interval_ids]
        end = ends[interval_ids]
        rows += start
        # The new intervals are disjoint, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping[rows[prev_occurrence[rows] < start]])
        ends = np.sort(lf_mapping[rows[next_occurrence[rows] >= end]]) + 1
        is_new = lcp[ends] == max_lcp
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends] = length
        if not len(ends):
            break
    return lcp[:n]


def find_repeated_ranges(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the string index, start and end of each run of ``length``-byte windows that occur more than once.

    String ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and represents ``counts[i]`` identical strings.
    """
    delimited = np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _STRING_END)
    symbols = np.append(delimited, np.int16(_SHARD_END))
    order = suffix_array(symbols)
    window_ids = np.empty(len(symbols), np.int64)
    window_ids[order] = np.cumsum(
        bounded_lcp_array(symbols[order - 1], length) < length
    )

    sizes = np.diff(offsets)
    string_ids, starts = expand_counts(sizes + 1)
    valid = np.flatnonzero(starts + length <= sizes[string_ids])
    repeated = valid[
        np.bincount(window_ids[valid], counts[string_ids[valid]])[window_ids[valid]] > 1
    ]
    run_offsets = run_starts(repeated - np.arange(len(repeated)))
    first_pos = repeated[run_offsets]
    n_windows = np.diff(np.r_[run_offsets, len(repeated)])
    return (
        string_ids[first_pos],
        starts[first_pos],
        starts[first_pos] + n_windows + length - 1,
    )
