"""Test the lattice encoder against SentencePiece and brute force, and check round-tripping."""

from itertools import accumulate
from random import Random

import pytest
import sentencepiece

from gainsmith.llm import queries
from gainsmith.llm.piece_lattice import PieceModel, segment_words
from gainsmith.llm.sentence_pieces import decode_ids, encode_documents
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, prose


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        str(queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE))
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 5000])
def test_token_ids_match_sentencepiece_and_round_trip(
    spark, model, library, broadcast_bytes
):
    rng, pieces = Random(1), list(model.pieces())
    texts = [
        None,
        "",
        " ",
        "  two  spaces,\ttabs\r\n" + " " * 37 + "and indents ",
        "aaaaaaa ======= ababababa ........ 1234567",
        "naïve ﬁancé 日本語のテキスト 😀🪿 \x00 <s> <0x41> <unk>",
        prose(rng, 20_000),
        *("".join(rng.choices(pieces, k=30)) for _ in range(60)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (3, "another text"), (None, "no id")]
    encoded_df = encode_documents(
        documents(spark, rows), model, broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(
        encoded_df.select("doc_id", decode_ids(model), "ids"),
        [
            (doc_id, text, None if text is None else library.encode(text))
            for doc_id, text in rows
        ],
    )


def test_text_without_safe_split_point_round_trips(spark, model):
    rows = [(1, "a" * 200_000), (2, "x" + "на" * 500), (3, " " * 999)]
    encoded_df = encode_documents(documents(spark, rows), model, max_word_bytes=33)
    assert_same_rows(encoded_df.select("doc_id", decode_ids(model)), rows)


def test_unigram_picks_most_probable_segmentation_and_breaks_ties_by_position(spark):
    rng = Random(2)
    pieces = ["?", "a", "b", "ab", "ba", "aa", "aba", "bab", "abab"]
    scores = {piece_id: -rng.randint(2, 9) / 2 for piece_id in range(1, len(pieces))}
    model = PieceModel(tuple(piece.encode() for piece in pieces), scores, is_bpe=False)

    def enumerate_segmentations(word):
        if not word:
            yield 0, []
        for piece_id in scores:
            if word.startswith(pieces[piece_id]):
                for cost, ids in enumerate_segmentations(
                    word.removeprefix(pieces[piece_id])
                ):
                    yield cost - scores[piece_id], [piece_id, *ids]

    def sort_key(segmentation):
        cost, ids = segmentation
        end_offsets = accumulate(len(pieces[piece_id]) for piece_id in ids)
        spans = [
            (end - len(pieces[piece_id]), end)
            for piece_id, end in zip(ids, end_offsets)
        ]
        return cost, [span for span in spans if span[1] - span[0] > 1] + [(99, 99)]

    words = {"".join(rng.choices("ab", k=rng.randint(1, 11))) for _ in range(150)}
    expected = [
        (word, min(enumerate_segmentations(word), key=sort_key)[1]) for word in words
    ]
    expected.append(("aéb", [1, 0, 2]))
    words_df = spark.createDataFrame([(word,) for word, _ in expected], "word string")
    assert_same_rows(segment_words(words_df, model), expected)
    assert encode_documents(documents(spark, []), model).count() == 0


def test_decodes_null_control_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    unknown_text = library.decode([0])
    cases = [
        (None, None),
        ([], ""),
        ([1, *hello_ids, 2], "Hello"),
        ([*hello_ids, None, -1, 10**6], "Hello" + unknown_text * 3),
        ([library.piece_to_id("<0xFF>")], "�"),
    ]
    cases_df = spark.createDataFrame(cases, "ids array<int>, text string")
    assert all(
        actual == expected
        for actual, expected in cases_df.select(decode_ids(model), "text").collect()
    )


def test_sample_corpus_round_trips(spark, data_root, library):
    data_dir = f"{data_root}/sf0.001"
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    rows = queries.sentence_piece_ids(spark, data_dir).join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count()
    assert all(row.round_trips and row.ids == library.encode(row.text) for row in rows)
