"""Re-Pair compression of a shard's token ids, with random-access decoding (Larsson and Moffat, 1999)."""

from typing import NamedTuple

import numpy as np

from celltide.llm.tokenizing import ID_TYPE

GRAMMAR_COLUMNS = (
    "first_rule long, n_symbols long, symbols binary, rules binary, rule_lengths binary"
)


class Grammar(NamedTuple):
    """A Re-Pair grammar. Symbols below `first_rule` are terminals (token ids). Nonterminal `first_rule` + r expands
    to the pair `rules[r]`, and ultimately to `rule_lengths[r]` token ids.
    """

    first_rule: int
    symbols: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, min_count: int) -> "Grammar":
        """Build a grammar by replacing frequent pairs with new symbols until none can be replaced `min_count` times.

        Each pass creates multiple rules: a pair is replaced wherever it is more frequent than both overlapping pairs.
        An infrequent pair stays infrequent however its symbols are later merged, so a symbol between two infrequent
        pairs is final and is excluded from later passes.
        """
        symbols = ids.astype(np.int32)
        first_rule = int(ids.max(initial=0)) + 1
        rules = [np.empty((0, 2), np.int32)]
        lengths = np.ones(first_rule, np.int64)
        result = symbols.copy()
        orig_idx = np.arange(len(ids))
        candidates = np.arange(len(ids) - 1)
        while True:
            positions, counts, overlapping = _find_frequent_pairs(
                symbols, candidates, len(lengths), min_count
            )
            if not len(counts):
                return cls(
                    first_rule,
                    np.compress(result >= 0, result),
                    np.concatenate(rules),
                    lengths[first_rule:],
                )
            rank = np.empty(len(counts), np.int32)
            rank[np.argsort(counts, kind="stable")] = np.arange(1, len(counts) + 1)
            padded = np.zeros(len(symbols) + 2, np.int32)
            priority = padded[1:-1]
            priority[positions] = np.repeat(rank, counts)
            is_local_max = ((priority > padded[:-2]) & (priority > padded[2:]))[
                positions
            ]
            merge_counts = np.add.reduceat(
                is_local_max, counts.cumsum() - counts, dtype=np.int64
            )
            eligible = merge_counts >= min_count
            replaced = np.compress(
                is_local_max & np.repeat(eligible, counts), positions
            )
            freqs = merge_counts[eligible]

            first_positions = replaced[freqs.cumsum() - freqs]
            rules.append(
                np.column_stack(
                    [symbols[first_positions], symbols[first_positions + 1]]
                )
            )
            new_symbols = np.repeat(
                np.arange(len(lengths), len(lengths) + len(freqs), dtype=np.int32),
                freqs,
            )
            (
                symbols[replaced],
                result[orig_idx[replaced]],
                result[orig_idx[replaced + 1]],
            ) = (new_symbols, new_symbols, -1)
            lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])

            is_pair_start = priority > 0
            is_pair_start[overlapping] = True
            is_active = is_pair_start | np.roll(is_pair_start, 1)
            is_pair_start[replaced], is_active[replaced + 1] = (
                is_pair_start[replaced + 1],
                False,
            )
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            orig_idx = orig_idx[active]
            candidates = np.flatnonzero(is_pair_start[active])

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in [`start`, `stop`), using rule lengths to expand only the symbols in that range."""
        lengths = np.concatenate(
            [np.ones(self.first_rule, np.int64), self.rule_lengths]
        )
        bounds = np.concatenate([[0], lengths[self.symbols].cumsum()])
        first = np.searchsorted(bounds, start, "right") - 1
        last = np.searchsorted(bounds, stop)
        symbols = self.symbols[first:last]
        offsets = bounds[first:last] - bounds[first]
        ids = np.empty(bounds[last] - bounds[first], ID_TYPE)
        lefts, rights = np.ascontiguousarray(self.rules.T)
        while len(symbols):
            ids[offsets] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.first_rule)
            rule = symbols[nonterminal_idx] - self.first_rule
            offsets = offsets[nonterminal_idx]
            left = lefts[rule]
            symbols = np.concatenate([left, rights[rule]])
            offsets = np.concatenate([offsets, offsets + lengths[left]])
        return ids[start - bounds[first] : stop - bounds[first]]

    def stored(self) -> tuple:
        """Serialize to a `GRAMMAR_COLUMNS` tuple, bit-packing symbols to the width of the largest one."""
        bit_width = (self.first_rule + len(self.rules) - 1).bit_length()
        symbols = _pack_bits(self.symbols, bit_width)
        rules = _pack_bits(self.rules.ravel(), bit_width)
        return (
            self.first_rule,
            len(self.symbols),
            symbols,
            rules,
            self.rule_lengths.astype(ID_TYPE).tobytes(),
        )

    @classmethod
    def restored(
        cls,
        first_rule: int,
        n_symbols: int,
        symbols: bytes,
        rules: bytes,
        rule_lengths: bytes,
    ) -> "Grammar":
        """Deserialize a grammar from the values returned by `stored`."""
        lengths = np.frombuffer(rule_lengths, ID_TYPE)
        bit_width = (first_rule + len(lengths) - 1).bit_length()
        pairs = _unpack_bits(rules, bit_width, 2 * len(lengths)).reshape(-1, 2)
        return cls(
            first_rule, _unpack_bits(symbols, bit_width, n_symbols), pairs, lengths
        )


def _find_frequent_pairs(
    symbols: np.ndarray, positions: np.ndarray, alphabet_size: int, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the frequent pairs among those starting at `positions`.

    Returns their positions (grouped by pair), their counts, and the positions skipped because of overlap: in a run of
    identical symbols, only every other pair can be replaced.
    """
    left = symbols[positions]
    right = symbols[1:][positions]
    pairs = left.astype(np.int64) * alphabet_size + right
    repeat_idx = np.flatnonzero(left == right)
    repeat_positions = positions[repeat_idx]
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeat_positions, prepend=-2) > 1, repeat_positions, 0)
    )
    is_overlapping = (repeat_positions - run_starts) % 2 == 1
    overlapping, pairs[repeat_idx[is_overlapping]] = (
        repeat_positions[is_overlapping],
        -1,
    )

    position_bits = len(symbols).bit_length()
    if alphabet_size**2 << position_bits < 2**63:
        # Sorting pair and position packed into one integer is several times faster than an argsort.
        sort_keys = pairs << position_bits | positions
        sort_keys.sort()
        pairs = sort_keys >> position_bits
        positions = sort_keys & ((1 << position_bits) - 1)
    else:
        order = np.argsort(pairs, kind="stable")
        pairs, positions = pairs[order], positions[order]
    pairs = pairs[len(overlapping) :]
    positions = positions[len(overlapping) :]
    counts = np.diff(
        np.flatnonzero(pairs[1:] != pairs[:-1]), prepend=-1, append=len(pairs) - 1
    )
    is_frequent = counts >= min_count
    return (
        np.compress(np.repeat(is_frequent, counts), positions),
        counts[is_frequent],
        overlapping,
    )


def _pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Pack values into byte planes, least significant first, followed by one bit plane per remaining bit."""
    aligned_bits = bit_width - bit_width % 8
    planes = [(values >> shift).astype(np.uint8) for shift in range(0, aligned_bits, 8)]
    planes += [
        np.packbits((values >> shift & 1).astype(np.uint8))
        for shift in range(aligned_bits, bit_width)
    ]
    return b"".join(planes)


def _unpack_bits(data: bytes, bit_width: int, count: int) -> np.ndarray:
    rest = np.frombuffer(data, np.uint8)
    values = np.zeros(count, np.int64)
    aligned_bits = bit_width - bit_width % 8
    for shift in (*range(0, aligned_bits, 8), *range(aligned_bits, bit_width)):
        plane, rest = np.split(
            rest, [count if shift < aligned_bits else -(-count // 8)]
        )
        values |= (
            plane if shift < aligned_bits else np.unpackbits(plane, count=count)
        ).astype(np.int64) << shift
    return values
