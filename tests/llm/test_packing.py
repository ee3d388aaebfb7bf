import math
import os
import random
import struct
import zlib
from collections import defaultdict
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from landfall.llm import packing, queries, tokens
from landfall.llm.packing import (
    BinPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from landfall.llm.tokens import tokenize_into_chunks
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents
from tests.support.compare import assert_same_rows


def expected_pieces(docs, capacity, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc in docs:
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            piece_ids = ids[max(0, end - capacity) : end]
            id_bytes = struct.pack(f"<{len(piece_ids)}I", *piece_ids)
            yield doc.doc_id, piece, end - len(piece_ids), len(piece_ids), id_bytes


def count_sequences(placements, capacity):
    """Count sequences, asserting (sequence, offset, length) rows are contiguous and fit."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


@cache
def most_pairs(lengths, capacity):
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    candidates = [i for i, length in enumerate(rest) if first + length <= capacity]
    pair_counts = [
        1 + most_pairs(rest[:i] + rest[i + 1 :], capacity) for i in candidates
    ]
    return max([most_pairs(rest, capacity), *pair_counts])


def test_packed_pieces_packs_every_token_with_minimal_padding(
    spark, corpus_dir, corpus
):
    rows = queries.packed_pieces(spark, corpus_dir).collect()
    expected = list(expected_pieces(corpus, 2048, queries.get_default_tokenizer_path()))
    assert_same_rows(
        [row[:5] for row in rows], [(*p[:4], zlib.crc32(p[4])) for p in expected]
    )
    n_sequences = count_sequences(
        [(r.sequence_id, r.offset, r.length) for r in rows], 2048
    )
    assert n_sequences <= 1.005 * math.ceil(sum(row.length for row in rows) / 2048)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(table, vocabulary):
    fragments = [
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        " ",
        " ",
        "\x85",
        "\x1f",
        "'",
        "s",
        "'ll",
    ]
    fragments += [
        "word",
        "É",
        "漢",
        "😀",
        "12",
        ".",
        "!!",
        "<|endoftext|>",
        "é",
        "×",
        "ß",
        "_",
        "@",
    ]
    rng = random.Random(0)
    docs = make_documents(
        ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(4000)]
    )
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    assert_same_rows(
        tokenize_into_chunks(table(docs), path, 7, 0), expected_pieces(docs, 7, path)
    )


def test_unicode_and_control_characters_match_reference_tokenizer(table):
    docs = make_documents([f"a{c}b {c}{c} {c}s. on{c}" for c in map(chr, range(0x600))])
    path = queries.get_default_tokenizer_path()
    assert_same_rows(
        tokenize_into_chunks(table(docs), path, 9, 0), expected_pieces(docs, 9, path)
    )


@pytest.mark.parametrize(
    "merges, added, options",
    [
        ([("a", "b")], [], {}),
        ([("a", "b")], ["ba"], {}),
        ([("b", "Ā"), ("a", "b")], [], {}),
        ([], [], {"ignore_merges": True}),
    ],
)
def test_concatenates_words_only_when_vocabulary_allows(
    table, tmp_path, merges, added, options
):
    vocab_tokens = [*sorted(ByteLevel.alphabet()), "ab", "bĀ"]
    tokenizer = Tokenizer(
        BPE({token: n for n, token in enumerate(vocab_tokens)}, merges, **options)
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.add_tokens(added)
    tokenizer.save(path := str(tmp_path / "vocabulary.json"))
    docs = make_documents(["ab", "abab", "ab ab b", "ab\0ab", "12", "", None])
    assert_same_rows(
        tokenize_into_chunks(table(docs), path, 9, 0), expected_pieces(docs, 9, path)
    )


def test_token_ids_are_unchanged_when_word_cache_is_full(table, corpus, monkeypatch):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 2000)
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 100_000)
    docs = corpus[:150]
    path = queries.get_default_tokenizer_path()
    pieces = tokenize_into_chunks(table(docs), path, 99, 0)
    assert_same_rows(pieces, expected_pieces(docs, 99, path))


@given(
    st.lists(st.integers(11, 30), max_size=9), st.lists(st.integers(1, 10), max_size=20)
)
def test_pairs_large_items_optimally_and_places_small_items_by_best_fit(large, small):
    packer = BinPacker(30)
    placements = [
        (*packer.place(length), length) for length in sorted(large, reverse=True)
    ]
    assert count_sequences(placements, 30) == len(large) - most_pairs(
        tuple(sorted(large)), 30
    )
    for length in sorted(small, reverse=True):
        bin_loads = {bin_id: offset + size for bin_id, offset, size in placements}
        placements.append((*packer.place(length), length))
        assert placements[-1][1] == max(
            (n for n in bin_loads.values() if n + length <= 30), default=0
        )
    count_sequences(placements, 30)


def test_shards_have_disjoint_sequences_and_ignore_row_order(spark):
    rows = [(n % 300, 0, 1 + n * n % 64) for n in range(600)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = pack_pieces(pieces, 64, shards=5)
    assert_same_rows(packed.select(pieces.columns), rows)
    count_sequences(packed.select("sequence_id", "offset", "length").collect(), 64)
    assert_same_rows(pack_pieces(pieces.repartition(3), 64, shards=5), packed)


def test_rejects_piece_larger_than_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        BinPacker(8).place(9)


def test_edge_case_rows_round_trip_through_sequences(odd_docs, table):
    path = queries.get_default_tokenizer_path()
    packed = pack_documents(odd_docs, path, 512)
    rows = packed.collect()
    assert_same_rows(
        [row[:5] for row in rows], expected_pieces(EDGE_CASE_DOCS, 512, path)
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert (row.doc_id, row.length) in zip(sequence.doc_ids, sequence.lengths)
    assert pack_documents(table([]), path).collect() == []


def test_packed_pieces_computes_checksums_from_packed_ids(
    spark, corpus_dir, monkeypatch
):
    def pack_with_sentinel_ids(pieces, capacity, shards):
        assert "ids" in pieces.columns
        return pack_pieces(pieces, capacity, shards).withColumn("ids", F.lit(b"packed"))

    monkeypatch.setattr(packing, "pack_pieces", pack_with_sentinel_ids)
    checksums = queries.packed_pieces(spark, corpus_dir).select("ids_crc32").distinct()
    assert_same_rows(checksums, [(zlib.crc32(b"packed"),)])
