"""License detection: find license templates in a text, with their positions and coverage, using patience alignment."""

import math
import re
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.errors import ConfigError
from celltide.llm.license_templates import CATEGORIES, TEMPLATES, Template
from celltide.llm.patience import Pair, align
from celltide.llm.tasks import map_partitions

_WORD = re.compile(r"[^\W_]+")
_MATCH = "struct<license: string, category: string, coverage: double, start: long, length: long>"


class Match(NamedTuple):
    """A template match with a zero-based character span. `coverage` is the fraction of template words aligned."""

    license: str
    category: str
    coverage: float
    start: int
    length: int


class _CompiledTemplate:
    """A license template preprocessed for matching."""

    def __init__(self, template: Template, min_coverage: float):
        self.template = template
        self.words = _split_words(template.text)
        self.counts = Counter(self.words)
        self.required = set(_split_words(template.required))
        self.needed = math.ceil(min_coverage * len(self.words) - 1e-9)
        self.window = len(self.words) + len(self.words) // 3
        if (
            not self.words
            or not self.required <= self.counts.keys()
            or template.category not in CATEGORIES
        ):
            raise ConfigError(
                f"The {template.license} template needs words, its required words and a known category"
            )

    def could_match(self, text_words: set[str]) -> bool:
        """Prefilter a text by its word set. Return False only if a match is impossible."""
        return (
            self.required <= text_words
            and sum(n for word, n in self.counts.items() if word in text_words)
            >= self.needed
        )

    def alignments(self, words: Sequence[str]) -> Iterator[list[Pair]]:
        """Yield the best alignment for each occurrence of the template, from left to right.

        Aligning within a window lets words that repeat elsewhere serve as unique anchors, and prevents scattered
        words from adding up to a match.
        """
        windows = deque(self._promising_windows(words))
        while windows:
            candidates, best_pairs = [windows.popleft()], []
            while (
                windows
                and windows[0][0] <= candidates[0][0] + self.window - self.needed
            ):
                candidates.append(windows.popleft())
            for start, upper_bound in sorted(candidates, key=lambda window: -window[1]):
                if upper_bound <= len(best_pairs):
                    break
                pairs = align(words[start : start + self.window], self.words)
                if len(pairs) > len(best_pairs) and self.required <= {
                    self.words[pos] for _, pos in pairs
                }:
                    best_pairs = [
                        (start + window_pos, template_pos)
                        for window_pos, template_pos in pairs
                    ]
            if len(best_pairs) >= self.needed:
                yield best_pairs
                while windows and windows[0][0] <= best_pairs[-1][0]:
                    windows.popleft()

    def _promising_windows(self, words: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Yield the start and overlap count of each sliding window with enough template words, ignoring order."""
        positions = [pos for pos, word in enumerate(words) if word in self.counts]
        window_counts = Counter()
        overlap = 0
        pending = deque(positions)
        for start in positions:
            while pending and pending[0] < start + self.window:
                word = words[pending.popleft()]
                window_counts[word] += 1
                overlap += window_counts[word] <= self.counts[word]
            if overlap >= self.needed:
                yield start, overlap
            overlap -= window_counts[words[start]] <= self.counts[words[start]]
            window_counts[words[start]] -= 1


class LicenseScanner:
    """Finds license templates in a single text, ignoring case, punctuation and line breaks."""

    def __init__(
        self, templates: Sequence[Template] = TEMPLATES, min_coverage: float = 0.8
    ):
        if not 0 < min_coverage <= 1:
            raise ConfigError(
                f"min_coverage must be above 0 and at most 1, not {min_coverage}"
            )
        self._wordings = [
            _CompiledTemplate(template, min_coverage) for template in templates
        ]
        self._vocabulary = {
            word for compiled in self._wordings for word in compiled.words
        }

    def matches(self, text: str) -> list[Match]:
        """Return matches in text order, resolving overlaps by most aligned words, then highest coverage."""
        words = _split_words(text)
        text_words = self._vocabulary.intersection(words)
        candidates = [
            (
                len(pairs),
                len(pairs) / len(compiled.words),
                pairs[0][0],
                pairs[-1][0],
                compiled.template,
            )
            for compiled in self._wordings
            if compiled.could_match(text_words)
            for pairs in compiled.alignments(words)
        ]
        if not candidates:
            return []
        spans = [word.span() for word in _WORD.finditer(_fold_case(text))]
        covered = bytearray(len(words))
        matches = []
        for _, coverage, first, last, template in sorted(
            candidates, key=lambda match: match[:2], reverse=True
        ):
            if not any(covered[first : last + 1]):
                covered[first : last + 1] = b"\1" * (last + 1 - first)
                start, stop = spans[first][0], spans[last][1]
                matches.append(
                    Match(
                        template.license,
                        template.category,
                        coverage,
                        start,
                        stop - start,
                    )
                )
        return sorted(matches, key=lambda match: match.start)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Detect licenses in each document without a shuffle.

    Returns one row per input row with `doc_id`, the fields of the primary match, and all `matches`. Each match has
    `license`, `category`, `coverage`, `start` and `length`.

    A match requires at least `min_coverage` of a template's words, in order, within a window one third longer than the
    template. The primary match is chosen by strictest category, then highest coverage, then earliest position. Texts
    without a match, including null and empty texts, get null fields and an empty `matches` array. Matching is purely
    lexical, so a text that only discusses a license can also match it.
    """
    scanner = LicenseScanner(templates, min_coverage)

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            matches = scanner.matches(text or "")
            primary = max(
                matches,
                key=lambda match: (CATEGORIES.index(match.category), match.coverage),
                default=None,
            )
            yield doc_id, primary, matches

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    scanned = map_partitions(
        texts,
        scan_partition,
        f"doc_id long, deciding {_MATCH}, matches array<{_MATCH}>",
    )
    return scanned.select("doc_id", "deciding.*", "matches")


def _fold_case(text: str) -> str:
    """Lowercase the text, preserving offsets. Only the dotted capital I would otherwise expand to two characters."""
    return text.replace("İ", "i").lower()


def _split_words(text: str) -> list[str]:
    return _WORD.findall(_fold_case(text))
