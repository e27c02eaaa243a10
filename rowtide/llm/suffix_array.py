"""Suffix array and permuted longest-common-prefix (PLCP) array construction for one shard.

The suffix array uses SA-IS from Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost
Pure Induced-Sorting" (2009). The PLCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (2009). Both require input terminated by a unique zero sentinel.
"""

import numpy as np

from rowtide.llm.ragged import indices_in_run


def to_terminated_symbols(content: np.ndarray) -> np.ndarray:
    """Map bytes to symbols starting at 1 and append the zero sentinel."""
    symbols = np.zeros(len(content) + 1, np.uint16)
    np.add(content, 1, out=symbols[:-1], dtype=np.uint16)
    return symbols


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes, in lexicographic order of the suffixes."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    # A suffix is S-type if it sorts before the next, else L-type. Runs of equal symbols share a type.
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_run = symbols[run_ends] < symbols[run_ends + 1]
    is_s_type = np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the unsorted leftmost S-type (LMS) suffixes sorts the LMS substrings.
    approx_sa = _induced_sort(
        symbols, is_s_type, lms_positions[symbols[lms_positions].argsort(kind="stable")]
    )
    sorted_lms = approx_sa[is_lms.take(approx_sa)]
    ranks = _rank_lms_substrings(symbols, lms_positions, sorted_lms)
    if int(ranks.max()) + 1 < len(ranks):
        sorted_lms = lms_positions.take(suffix_array(ranks))
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from the LMS suffixes, then S-type from L-type."""
    ascending = _induce_pass(symbols, ~is_s_type, lms_positions)
    induce_mask = np.append(is_s_type[:-1], False)
    seeds = ascending[~induce_mask.take(ascending)]
    return _induce_pass(symbols.max() - symbols, induce_mask, seeds[::-1])[::-1]


def _induce_pass(
    symbols: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Scan once, inserting each suffix's predecessor at its bucket head if set in ``induce_mask``.

    All suffixes before the first empty slot are final, so they are processed in one vectorized step.
    """
    alphabet_size = int(symbols.max()) + 1
    seed_symbols = symbols.take(seeds)
    induce_counts = np.bincount(symbols[induce_mask], minlength=alphabet_size)
    bucket_sizes = induce_counts + np.bincount(seed_symbols, minlength=alphabet_size)
    bucket_heads = np.cumsum(bucket_sizes) - bucket_sizes
    sa = np.empty(bucket_sizes.sum(), np.int32)
    is_empty = np.ones(len(sa) + 1, bool)
    slots = np.cumsum(induce_counts).take(seed_symbols) + np.arange(len(seeds))
    sa[slots], is_empty[slots] = seeds, False
    scan_start = 0
    while scan_start < len(sa):
        scan_end = scan_start + is_empty[scan_start:].argmax()
        induced = sa[scan_start:scan_end] - 1
        induced = induced.compress(induce_mask.take(induced))
        buckets = symbols.take(induced)
        bucket_order = buckets.argsort(kind="stable")
        buckets = buckets.take(bucket_order)
        slots = bucket_heads.take(buckets) + indices_in_run(buckets)
        sa[slots], is_empty[slots] = induced.take(bucket_order), False
        bucket_heads.put(buckets, slots + 1)
        scan_start = scan_end
    return sa


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring, in text order. Equal substrings share a rank."""
    by_position = np.empty(len(symbols), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position.take(sorted_lms)
    is_duplicate = np.zeros(len(sorted_lms), bool)
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    depth = 0
    while len(candidates):
        current = sorted_lms.take(candidates)
        previous = sorted_lms.take(candidates - 1)
        candidates = candidates.compress(
            symbols[depth:].take(current) == symbols[depth:].take(previous)
        )
        depth += 1
        is_full_match = lengths.take(candidates) == depth
        is_duplicate[candidates.compress(is_full_match)] = True
        candidates = candidates.compress(~is_full_match)
    ranks = np.cumsum(~is_duplicate) - 1
    by_position[sorted_lms] = ranks
    return by_position.take(lms_positions).astype(np.min_scalar_type(ranks[-1]))


def permuted_lcp_array(symbols: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and its predecessor in the suffix array.

    If both are preceded by the same symbol, the value is reducible: it is one less than at the
    previous text position. Only irreducible positions are compared directly.
    """
    positions = np.arange(len(symbols), dtype=np.int32)
    predecessors = np.empty_like(positions)
    predecessors[sa] = np.roll(sa, 1)
    prev_symbols = np.roll(symbols, 1)
    active = np.flatnonzero(prev_symbols[:-1] != prev_symbols.take(predecessors[:-1]))
    active_predecessors = predecessors.take(active)
    match_ends = positions.copy()
    depth = 0
    while len(active):
        is_match = symbols[depth:].take(active) == symbols[depth:].take(
            active_predecessors
        )
        match_ends[active.compress(~is_match)] += depth
        active = active.compress(is_match)
        active_predecessors = active_predecessors.compress(is_match)
        depth += 1
    return np.maximum.accumulate(match_ends) - positions
