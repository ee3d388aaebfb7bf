"""Detect license texts and notices in documents, including reworded or reflowed ones."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.alignment import PositionPair, patience_align
from landfall.llm.batches import annotate
from landfall.llm.license_templates import TEMPLATES, LicenseTemplate

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_END_PATTERN = re.compile(r"""[.!?]["')\]]*\s+[^\sa-z]|\n\s*\n""")
# Extra gap, in words, allowed for a clause inserted within a sentence. Words further apart are
# treated as unrelated even if there is no sentence boundary between them.
_CLAUSE_WORDS = 40


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add ``licenses``, an array of (license, coverage, start, end) ordered by text position.

    Word comparison ignores case and punctuation. Coverage is the fraction of a template's words
    matched by patience alignment; start and end are code point offsets, end exclusive. Texts are
    scanned in full regardless of length, and null or empty texts have no matches.

    A match spans its first to its last matched word. The maximum gap between consecutive matched
    words is half the template's word count, plus 40 within a sentence unless the template is a
    ``set_phrase``. Matches that share words are ranked by highest matched minus missing word
    count, then fewest inserted words, then template order, and the best one is kept.

    All rows are preserved, including duplicates, and empty input produces empty output. Other
    columns pass through unchanged, except that an existing ``licenses`` column is replaced.
    """
    schema = "licenses array<struct<license: string, coverage: double, start: long, end: long>>"
    return annotate(
        docs, text_col, schema, _LicenseScanner(templates, min_coverage).scan
    )


class _Match(NamedTuple):
    """A template match.

    ``places`` holds the text positions of all matched words, ``names`` those of the required words.
    """

    license: str
    places: tuple[int, ...]
    names: frozenset[int]
    n_missing: int
    n_needed: int

    @property
    def coverage(self) -> float:
        return len(self.places) / (len(self.places) + self.n_missing)

    @property
    def n_inserted(self) -> int:
        return self.places[-1] - self.places[0] + 1 - len(self.places)

    def without(self, excluded: Sequence[int]) -> "_Match | None":
        """Return the match without the ``excluded`` positions, or None if it becomes invalid."""
        remaining = tuple(sorted(set(self.places).difference(excluded)))
        if len(remaining) < self.n_needed or not self.names.issubset(remaining):
            return None
        return self._replace(
            places=remaining,
            n_missing=self.n_missing + len(self.places) - len(remaining),
        )


class _TokenizedText:
    def __init__(self, text: str):
        self._text = text
        self.words = _words(text)

    @cached_property
    def spans(self) -> list[tuple[int, int]]:
        return [word.span() for word in _WORD_PATTERN.finditer(self._text)]

    def starts_sentence(self, position: int) -> bool:
        prev_end = self.spans[position - 1][1]
        start = self.spans[position][0]
        return _SENTENCE_END_PATTERN.search(self._text, prev_end, start + 1) is not None


class _TemplateMatcher:
    """Matches one template by aligning it to candidate windows and extending each alignment."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self._license = template.license
        self._words = _words(template.text)
        self._counts = Counter(self._words)
        self._required = set(_words(template.required))
        self._needed = max(1, math.ceil(round(min_coverage * len(self._words), 9)))
        self._gap = len(self._words) // 2
        self._gap_in_sentence = self._gap + (
            0 if template.set_phrase else _CLAUSE_WORDS
        )
        self._forwards, self._backwards = _build_position_bitmasks(
            self._words
        ), _build_position_bitmasks(self._words[::-1])
        self.vocabulary = set(self._words)

    def could_match(self, present_words: set[str]) -> bool:
        return (
            self._required <= present_words
            and sum(map(self._counts.get, self.vocabulary & present_words))
            >= self._needed
        )

    def matches(
        self, text: _TokenizedText, positions_by_word: dict[str, list[int]]
    ) -> Iterator[_Match]:
        vocab_positions = sorted(
            pos for word in self.vocabulary for pos in positions_by_word[word]
        )
        exact_span = range(0)
        for window in self._promising_windows(text.words, vocab_positions):
            if window[0] in exact_span and window[-1] in exact_span:
                continue
            if match := self._match(text, self._chain(text, window)):
                if not match.n_missing and not match.n_inserted:
                    exact_span = range(match.places[0], match.places[-1] + 1)
                yield match

    def _match(self, text: _TokenizedText, chain: tuple[int, ...]) -> _Match | None:
        required_positions = frozenset(
            pos for pos in chain if text.words[pos] in self._required
        )
        if len(chain) < self._needed or self._required != {
            text.words[pos] for pos in required_positions
        }:
            return None
        return _Match(
            self._license,
            chain,
            required_positions,
            len(self._words) - len(chain),
            self._needed,
        )

    def _promising_windows(
        self, words: list[str], positions: list[int]
    ) -> Iterator[range]:
        """Yield minimal windows with enough template words in order. Every match contains one."""
        vocab_words = [words[pos] for pos in positions]
        gaps = (next_pos - prev_pos - 1 for prev_pos, next_pos in pairwise(positions))
        breaks = [i for i, gap in enumerate(gaps, 1) if gap > self._gap_in_sentence]
        for start, stop in pairwise([0, *breaks, len(positions)]):
            while (
                last := self._enough_at(vocab_words, range(start, stop), self._forwards)
            ) is not None:
                first = self._enough_at(
                    vocab_words, range(last, start - 1, -1), self._backwards
                )
                yield range(positions[first], positions[last] + 1)
                start = first + 1

    def _enough_at(
        self, words: list[str], positions: range, masks: dict[str, int]
    ) -> int | None:
        """Return the first position at which the LCS with the template is long enough, or None.

        Uses the bit-parallel longest common subsequence (LCS) recurrence, in which each cleared
        bit counts one common word.
        """
        unmatched_bits = full_mask = (1 << len(self._words)) - 1
        max_missing = len(self._words) - self._needed
        for position in positions:
            hits = unmatched_bits & masks[words[position]]
            unmatched_bits = (
                (unmatched_bits + hits) | (unmatched_bits - hits)
            ) & full_mask
            if unmatched_bits.bit_count() <= max_missing:
                return position
        return None

    def _chain(self, text: _TokenizedText, window: range) -> tuple[int, ...]:
        """Return the text positions of a window's longest aligned chain, extended at both ends.

        A chain is a sequence of aligned words in which no gap exceeds the limit.
        """
        pairs = self._align(text, window, range(len(self._words)))
        segments = [pairs[:1]]
        for (prev_pos, _), pair in pairwise(pairs):
            if pair[0] - prev_pos - 1 > self._gap and pair[0] not in self._reach(
                text, prev_pos, 1
            ):
                segments.append([])
            segments[-1].append(pair)
        chain = max(segments, key=len)
        for step, stop in ((1, len(self._words)), (-1, -1)):
            while extension := self._continuation(text, chain[-1], step, stop):
                chain += extension
            chain.reverse()
        return tuple(pos for pos, _ in chain)

    def _continuation(
        self, text: _TokenizedText, end: PositionPair, step: int, stop: int
    ) -> list[PositionPair]:
        """Align the remaining template words as close as possible to one end of a chain."""
        if not (remaining := range(end[1] + step, stop, step)):
            return []
        search_range = self._reach(text, end[0], step)
        pairs = []
        while (candidate := self._align(text, search_range, remaining)) and len(
            candidate
        ) >= len(pairs):
            search_range = range(search_range.start, candidate[-1][0], step)
            pairs = candidate
        return pairs

    def _reach(self, text: _TokenizedText, position: int, step: int) -> range:
        """Return the allowed positions of the next matched word, forwards (1) or backwards (-1)."""
        stop, same_sentence = position + step, True
        while 0 <= stop < len(text.words):
            same_sentence = same_sentence and not text.starts_sentence(
                max(stop, stop - step)
            )
            if abs(stop - position) - 1 > (
                self._gap_in_sentence if same_sentence else self._gap
            ):
                break
            stop += step
        return range(position + step, stop, step)

    def _align(
        self, text: _TokenizedText, text_range: range, template_range: range
    ) -> list[PositionPair]:
        text_words = [text.words[i] for i in text_range]
        template_words = [self._words[j] for j in template_range]
        return [
            (text_range[i], template_range[j])
            for i, j in patience_align(text_words, template_words)
        ]


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._matchers = [
            _TemplateMatcher(template, min_coverage) for template in templates
        ]
        self._vocabulary = {
            word for matcher in self._matchers for word in matcher.vocabulary
        }

    def scan(self, texts: pa.Array) -> dict:
        return {"licenses": list(map(self._licenses, texts.to_pylist()))}

    def _licenses(self, content: str) -> list[tuple[str, float, int, int]]:
        text = _TokenizedText(content)
        present_words = self._vocabulary.intersection(text.words)
        matchers = [
            matcher for matcher in self._matchers if matcher.could_match(present_words)
        ]
        if not matchers:
            return []
        positions_by_word = defaultdict(list)
        for pos, word in enumerate(text.words):
            if word in present_words:
                positions_by_word[word].append(pos)
        candidates = (
            match
            for matcher in matchers
            for match in matcher.matches(text, positions_by_word)
        )
        return [
            (
                m.license,
                m.coverage,
                text.spans[m.places[0]][0],
                text.spans[m.places[-1]][1],
            )
            for m in _resolve_overlapping_matches(
                _trim_spliced_matches(list(dict.fromkeys(candidates)))
            )
        ]


def _words(text: str) -> list[str]:
    return " ".join(_WORD_PATTERN.findall(text)).lower().split()


def _build_position_bitmasks(words: list[str]) -> dict[str, int]:
    """Map each word to a bitmask of its positions."""
    masks = dict.fromkeys(words, 0)
    for position, word in enumerate(words):
        masks[word] |= 1 << position
    return masks


def _trim_spliced_matches(matches: list[_Match]) -> Iterator[_Match]:
    """Trim the words that a match shares with a more compact match of a different license.

    Otherwise, adjacent "CC BY-NC 3.0" and "CC BY-SA 4.0" notices could match CC BY-NC-SA 4.0.
    """
    indices_by_position = defaultdict(set)
    for index, match in enumerate(matches):
        for pos in match.places:
            indices_by_position[pos].add(index)
    for match in matches:
        trimmed = match
        for index in sorted(set().union(*map(indices_by_position.get, match.places))):
            other = matches[index]
            is_distinct_notice = (
                other.license != match.license
                and not other.names.issubset(match.places)
            )
            if trimmed and is_distinct_notice and other.n_inserted < match.n_inserted:
                remainder = trimmed.without(other.places)
                if remainder or other.coverage >= match.coverage:
                    trimmed = remainder
        if trimmed:
            yield trimmed


def _resolve_overlapping_matches(matches: Iterable[_Match]) -> list[_Match]:
    """Greedily select the best-ranked matches that share no words, and return them in text order."""
    used_positions, selected = set(), []
    for match in sorted(
        matches, key=lambda m: (m.n_missing - len(m.places), m.n_inserted)
    ):
        if used_positions.isdisjoint(match.places):
            used_positions.update(match.places)
            selected.append(match)
    return sorted(selected, key=lambda match: match.places[0])
