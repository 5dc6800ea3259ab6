"""Patience alignment of two sequences of words."""

from bisect import bisect_left
from collections.abc import Sequence

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return (text, template) position pairs of matching words, increasing in both sequences.

    Words that occur exactly once in both are anchors, and their longest increasing subsequence is kept. Each gap
    between anchors is aligned in the same way after matching its common prefix and suffix, since a word that repeats in
    the full sequence is often unique within a gap.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, stop, template_start, template_stop = gaps.pop()
        while (
            start < stop
            and template_start < template_stop
            and text[start] == template[template_start]
        ):
            pairs.append((start, template_start))
            start = start + 1
            template_start = template_start + 1
        while (
            start < stop
            and template_start < template_stop
            and text[stop - 1] == template[template_stop - 1]
        ):
            stop, template_stop = stop - 1, template_stop - 1
            pairs.append((stop, template_stop))
        text_index, template_index = _unique_words(text, start, stop), _unique_words(
            template, template_start, template_stop
        )
        anchors = longest_increasing_subsequence(
            [
                (pos, template_index[word])
                for word, pos in text_index.items()
                if word in template_index
            ]
        )
        if anchors:
            pairs += anchors
            for pos, template_pos in [*anchors, (stop, template_stop)]:
                if start < pos and template_start < template_pos:
                    gaps.append((start, pos, template_start, template_pos))
                start, template_start = pos + 1, template_pos + 1
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of `pairs` with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_words(words: Sequence[str], start: int, stop: int) -> dict[str, int]:
    positions: dict[str, int | None] = {}
    for pos in range(start, stop):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}
