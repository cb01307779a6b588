"""Tests that histogram-based packing matches best-fit decreasing and preserves every token."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_numbered_documents,
    make_edge_case_rows,
    read_sample_rows,
)
from wakeline.llm import tokenizing
from wakeline.llm.packing import assemble_sequences, pack_pieces, plan_best_fit
from wakeline.llm.queries import TOKENIZER_FILE, packed_sequences
from wakeline.llm.tokenizing import TextEncoder, tokenize_documents


def get_tokenizer_path(file_name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def token_ids_to_bytes(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for row in rows:
        token_ids = tokenizer.encode(
            row["text"] or "", add_special_tokens=False
        ).ids + [1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield row["doc_id"], piece_index, start, len(
                piece_tokens
            ), token_ids_to_bytes(piece_tokens)


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence_id, offset, length) tuples, asserting no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def test_plan_matches_best_fit_decreasing():
    rng = random.Random(20)
    for _ in range(300):
        capacity = rng.randrange(1, 60)
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(8)], k=rng.randrange(120)
        )
        plan = plan_best_fit(Counter(lengths), capacity)
        placements = [
            (
                step.first_sequence + sequence_index,
                step.offset + slot * step.length,
                step.length,
            )
            for step in plan
            for sequence_index, slot in (
                divmod(rank, step.per_sequence) for rank in range(step.count)
            )
        ]
        assert get_sequence_lengths(placements) == reference_best_fit(lengths, capacity)


def test_plan_for_billions_of_pieces_stays_small():
    assert (
        len(
            plan_best_fit({length: 10**10 // length for length in range(1, 4097)}, 4096)
        )
        < 50_000
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_plan_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        plan_best_fit({length: 1}, 8)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(21)
    encoder = TextEncoder(tokenizer.to_str())
    fragments = [
        *"aZsÉßÿİΣ9.,!' \n\v\x1c\x00\u00a0\u0301漢𝒜",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert encoder.encode(text.encode()) == token_ids_to_bytes(
            tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_cache_evicts_long_words_to_bound_memory(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_BYTES", 10_000, raising=False)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rng = random.Random(25)
    encoder = TextEncoder(tokenizer.to_str())
    for _ in range(100):
        text = rng.randbytes(100).hex()
        assert encoder.encode(text.encode()) == token_ids_to_bytes(
            tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert (
            sum(len(word) + len(token_ids) for word, token_ids in encoder.items())
            <= 11_000
        )


def test_tokenizer_is_loaded_once_per_process(monkeypatch):
    tokenizer_spy = Mock(wraps=Tokenizer)
    tokenizer_json = Tokenizer.from_file(get_tokenizer_path()).to_str()
    monkeypatch.setattr(tokenizing, "Tokenizer", tokenizer_spy)
    assert (
        len({TextEncoder(tokenizer_json).encode(b"the same words") for _ in range(3)})
        == 1
    )
    assert tokenizer_spy.from_str.call_count <= 1


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = make_edge_case_rows() + make_numbered_documents(
        "a " * n_words for n_words in (62, 63, 64, 127)
    )
    packed_df = pack_pieces(
        tokenize_documents(make_documents_df(spark, rows), get_tokenizer_path(), 1, 64),
        64,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64
    restored = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(restored, list(reference_pieces(rows, 64)))


def test_query_packs_all_pieces_and_matches_best_fit(spark, sample_dir):
    packed_rows = packed_sequences(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(read_sample_rows(sample_dir), 4096)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    sequence_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert sequence_lengths == reference_best_fit(
        [row.length for row in packed_rows], 4096
    )
