"""Quality filters that reject short or repetitive texts."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from landfall.llm.batches import annotate, to_byte_buffers
from landfall.llm.suffix_array import find_maximal_repeats

SYMBOLS = b"#*$%&|<>"
_METRIC_FIELDS = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, covered_fraction double, longest_repeat long,
    repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filters. All lengths are in words.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in a repeated n-gram of length ``window_words``. Common phrases also repeat in high-quality
    text, so the stricter rules consider only repeats of ``passage_words`` or more: together they
    may cover up to ``max_covered_fraction`` of the text, and none may exceed
    ``max_longest_repeat``.
    """

    min_words: int = 50
    window_words: int = 3
    max_repeat_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 250


def check_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Compute repetition metrics for each text using a word-level suffix array.

    Words are split on ASCII whitespace and compared exactly. Adds the following columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a repeated n-gram, including its first occurrence;
    - ``repeat_spans``: the union of all repeated passages, as word offsets, end exclusive;
    - ``covered_fraction``: the fraction of words in those spans;
    - ``longest_repeat``: the length of the longest repeat, with no minimum length applied;
    - ``base_failed``: whether a base rule failed;
    - ``kept``: whether all rules passed.

    Every row is evaluated independently and returned, including duplicate rows. Null text is
    treated as empty: all counts are zero and ``kept`` is false. Texts are never truncated. Other
    columns, including nulls, pass through unless an output column has the same name. Empty input
    produces empty output.
    """
    return annotate(
        docs,
        text_col,
        _METRIC_FIELDS,
        partial(_compute_repetition_metrics, rules=rules),
    )


def _compute_repetition_metrics(texts: pa.Array, rules: RepetitionRules) -> dict:
    words, doc_idx = _words(texts)
    n_words = np.bincount(doc_idx, minlength=len(texts))
    doc_offsets = np.cumsum(n_words) - n_words

    def sum_per_doc(positions: np.ndarray | slice, values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx[positions], values, len(texts)).astype(np.int64)

    # Prefix word ids with the document index, so the batch can share one suffix array without
    # matching repeats across documents.
    starts, lengths = find_maximal_repeats(
        doc_idx << 32 | words.dictionary_encode().indices.to_numpy()
    )
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, doc_idx[starts], lengths)

    begin, end = _merge_repeat_spans(starts, lengths, doc_idx, rules.window_words)
    n_repeat_words = sum_per_doc(begin, end - begin)
    begin, end = _merge_repeat_spans(starts, lengths, doc_idx, rules.passage_words)
    coverage = sum_per_doc(begin, end - begin) / np.maximum(n_words, 1)
    doc_start = doc_offsets[doc_idx[begin]]
    spans = pa.StructArray.from_arrays(
        [begin - doc_start, end - doc_start], ["start", "end"]
    )
    span_offsets = np.searchsorted(doc_idx[begin], np.arange(len(texts) + 1)).astype(
        np.int32
    )

    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    within_limits = (coverage <= rules.max_covered_fraction) & (
        longest <= rules.max_longest_repeat
    )
    return {
        "n_words": n_words,
        "word_chars": sum_per_doc(slice(None), pc.utf8_length(words).to_numpy()),
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": list(
            map(_count_repeated_lines, texts.cast(pa.large_binary()).to_pylist())
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & within_limits,
        "covered_fraction": coverage,
        "longest_repeat": longest,
        "repeat_spans": pa.ListArray.from_arrays(span_offsets, spans),
    }


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the document index of each word."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    doc_idx = pc.list_parent_indices(token_lists).filter(is_word)
    return tokens.filter(is_word), doc_idx.to_numpy().astype(np.int64)


def _merge_repeat_spans(
    starts: np.ndarray, lengths: np.ndarray, doc_idx: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent repeats of at least ``min_length`` words within each text."""
    is_long_enough = lengths >= min_length
    starts, ends = starts[is_long_enough], (starts + lengths)[is_long_enough]
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (np.diff(doc_idx[starts]) > 0)
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffers(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))


def _count_repeated_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))
