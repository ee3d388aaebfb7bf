"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from landfall.functions.expressions import column
from landfall.llm.batches import (
    from_byte_buffers,
    to_byte_buffers,
    iter_row_slices,
    to_valid_utf8,
)

ID_TYPE = np.dtype("<u4")
_CHUNK_BYTES = 2 * 2**20
_CALL_BYTES = 2**11
# Size limit of the word-to-ids cache. There is no eviction, since frequent words appear early.
_MEMORY_BYTES = 8 * 2**20
# Latin, Greek or Cyrillic letters with an optional leading space, which the byte-level
# pre-tokenizer never splits.
_PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# The delimiter between concatenated words, and its representation in byte-level vocabularies.
_SEPARATOR, _SEPARATOR_TOKEN = "\0", "Ā"


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and
    ``ids`` (little-endian 32-bit). Only a document's first chunk can be shorter than ``capacity``.
    A null or empty text produces one chunk containing only ``end_id``.

    ``tokenizer_path`` points to a ``tokenizers`` file, which is read on the driver and broadcast.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder_args = tokenizer.to_str(), _supports_word_level_encoding(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast({"recipe": encoder_args})
    texts = docs.select(
        column(id_col).cast("long").alias("id"), to_valid_utf8(text_col).alias("text")
    )
    return texts.mapInArrow(
        partial(_tokenize_batches, shared=shared, capacity=capacity, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer is plain byte-level BPE with no merges involving the separator."""
    config = json.loads(tokenizer.to_str())
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and byte_level.items() <= (config["pre_tokenizer"] or {}).items()
        and config["model"]["type"] == "BPE"
        and not any(map(config["model"].get, unsupported_options))
        and [t for t in config["model"]["vocab"] if _SEPARATOR_TOKEN in t]
        == [_SEPARATOR_TOKEN]
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Each worker caches its copy of the broadcast value, so the encoder is reused across its tasks.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _WordCachingEncoder(*shared.value["recipe"])
    encoder = shared.value["encoder"]
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], _CHUNK_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            chunk_idx = (
                np.arange(len(doc_idx)) - (np.cumsum(n_chunks) - n_chunks)[doc_idx]
            )
            end = doc_lengths[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
            start = np.maximum(end - capacity, 0)
            byte_offsets = np.append(0, np.cumsum(end - start)) * ID_TYPE.itemsize
            yield pa.record_batch(
                {
                    "doc_id": batch["id"][row_slice].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": from_byte_buffers(ids, byte_offsets).cast(pa.binary()),
                }
            )


class _WordCachingEncoder:
    """Tokenizer wrapper that encodes each distinct word once and caches its token ids.

    The result is exact for byte-level BPE, whose tokens never cross the word boundaries used here.
    With any other tokenizer, or when a text contains an added token, the text is encoded whole.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._added_tokens = list(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._by_word = by_word
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._merges_only.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_byte_buffers(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        for token in self._added_tokens:
            for doc_idx in pc.indices_nonzero(
                pc.match_substring(texts, token)
            ).to_pylist():
                is_boundary[text_offsets[doc_idx] : text_offsets[doc_idx + 1]] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffers(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_idx = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_idx < 0)
        new_words = words.take(misses).cast(pa.large_string())
        is_plain = self._is_plain(new_words)
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_idx[misses] = len(self._known_words) + np.arange(len(misses))
        encoded = self._encode_joined(new_words.filter(is_plain)), self._encode_each(
            new_words.filter(~is_plain)
        )
        ids = pa.concat_arrays([self._known_ids, *encoded])
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= _MEMORY_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(misses)]
            )
            self._known_ids = ids
        return ids.take(cache_idx)

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        is_plain = pc.and_(pc.match_substring_regex(words, _PLAIN_WORD), self._by_word)
        for token in self._added_tokens:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        return is_plain.to_numpy(zero_copy_only=False)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode plain words as joined strings, since per-word setup costs more than BPE merges."""
        joined_texts = (
            _SEPARATOR.join(words[row_slice].to_pylist()) + _SEPARATOR
            for row_slice in iter_row_slices(words, _CALL_BYTES)
        )
        encoded = (
            self._merges_only.encode_batch_fast([text])[0].ids for text in joined_texts
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        separator_idx = np.flatnonzero(
            ids == self._merges_only.token_to_id(_SEPARATOR_TOKEN)
        )
        offsets = (
            np.append(0, separator_idx - np.arange(len(separator_idx)))
            * ID_TYPE.itemsize
        )
        return from_byte_buffers(np.delete(ids, separator_idx), offsets)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        arrays = [pa.array([], pa.large_binary())]
        for row_slice in iter_row_slices(words, _CALL_BYTES):
            batch = words[row_slice].to_pylist()
            ids = [
                e.ids
                for e in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            offsets = np.cumsum([0, *map(len, ids)]) * ID_TYPE.itemsize
            arrays.append(
                from_byte_buffers(
                    np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets
                )
            )
        return pa.concat_arrays(arrays)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are always token boundaries in byte-level BPE.

    A boundary precedes whitespace that follows a visible character, and ASCII punctuation or a
    digit that follows an ASCII letter. A single line feed between visible characters is its own
    token.
    """
    is_ascii = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - ord("a") < 26
    # No two-byte UTF-8 character at or above U+00C0 is whitespace.
    is_lead_byte = (data >= 0xC3) & (data < 0xE0)
    starts_visible = is_ascii | is_lead_byte
    ends_visible = is_ascii | np.roll(is_lead_byte, 1)
    is_line_feed = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (is_line_feed[1:] | (data[1:] == ord(" ")))
    is_boundary[1:-1] |= is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]
    is_boundary[2:-1] |= ends_visible[:-2] & is_line_feed[1:-1] & starts_visible[2:]
    return is_boundary
