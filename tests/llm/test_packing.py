"""Test that packed pieces reassemble into the tokenizer's output for each full document."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gainsmith.llm import packing, queries
from gainsmith.llm.packing import pack_by_powers_of_two
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, prose

WORD_TOKENIZER = "word_bpe_49k.json"
TEXTS = [
    None,
    "",
    " \n\t",
    "It's  3,141.5 km\r\nto İSTANBUL\xa0or Σίσυφος; é ́ 😀\x00 <|endoftext|> 'll",
    "x" * 3000,
    prose(Random(1), 20_000),
    *[prose(Random(2), 70)] * 2,
]


def unpack_documents(pieces):
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(token_ids_by_doc[piece.doc_id])
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    return token_ids_by_doc


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_piece_lengths_are_binary_decomposition_of_document_length(spark, name):
    tokenizer_path = queries.resolve_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    pieces = pack_by_powers_of_two(
        documents(spark, enumerate(TEXTS)), tokenizer_path, 2, 256
    ).collect()

    for doc_id, token_ids in unpack_documents(pieces).items():
        assert token_ids == tokenizer.encode(
            TEXTS[doc_id] or "", add_special_tokens=False
        ).ids + [2]
        doc_pieces = sorted(
            (p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == doc_id
        )
        remainder_lengths = [
            1 << bit for bit in range(7, -1, -1) if len(token_ids) >> bit & 1
        ]
        assert [length for _, length, _ in doc_pieces] == [256] * (
            len(token_ids) // 256
        ) + remainder_lengths
        assert {doc_tokens for _, _, doc_tokens in doc_pieces} == {len(token_ids)}
    assert len(unpack_documents(pieces)) == len(TEXTS)
    assert len({piece.sequence_id for piece in pieces}) == len(pieces)
    for bucket in range(9):
        bucket_pieces = [piece for piece in pieces if piece.bucket == bucket]
        assert sorted(piece.bucket_index for piece in bucket_pieces) == list(
            range(len(bucket_pieces))
        )
        assert all(piece.length == 1 << bucket for piece in bucket_pieces)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(packing, "_WORDS_REMEMBERED", 50)
    tokenizer = Tokenizer.from_file(str(queries.resolve_tokenizer_path(WORD_TOKENIZER)))
    encoder = packing._CachingEncoder(tokenizer)
    assert encoder.ignores_spacing
    for seed in range(5):
        text = prose(Random(seed), 200)
        token_ids, _ = encoder.encode(pa.array([text]))
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_null_and_duplicate_ids_empty_input_and_invalid_max_length(spark):
    tokenizer_path = queries.resolve_tokenizer_path(WORD_TOKENIZER)
    pieces_df = pack_by_powers_of_two(
        documents(spark, [(None, "a"), (1, "a"), (1, "a")]), tokenizer_path, 2
    )
    assert_same_rows(pieces_df.select("doc_id", "length"), [(None, 2), (1, 2), (1, 2)])
    assert pieces_df.select("sequence_id").distinct().count() == 3
    assert pack_by_powers_of_two(documents(spark, []), tokenizer_path, 2).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        pack_by_powers_of_two(documents(spark, []), tokenizer_path, 2, max_length=3000)


def test_checksums_match_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    tokenizer = Tokenizer.from_file(str(queries.resolve_tokenizer_path(WORD_TOKENIZER)))
    token_ids_by_doc = {
        row.doc_id: np.array(
            tokenizer.encode(row.text, add_special_tokens=False).ids + [2], "<u4"
        )
        for row in queries.read_corpus_table(spark, data_dir, "documents").collect()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
