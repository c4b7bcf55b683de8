"""Queries that apply each operator to a full table in a data directory, given (spark, data_dir)."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainsmith.llm.labels import in_fold
from gainsmith.llm.language_model import score_with_interpolated_model
from gainsmith.llm.main_text import extract_main_text
from gainsmith.llm.minhash import MinHash, find_near_duplicate_groups
from gainsmith.llm.neighbours import build_index, calibrate, search
from gainsmith.llm.packing import pack_by_powers_of_two
from gainsmith.llm.piece_lattice import PieceModel
from gainsmith.llm.quality import QualityModel, fit_quality_model, quality_score
from gainsmith.llm.sentence_pieces import decode_ids, encode_documents
from gainsmith.llm.similar_vectors import find_similar_vector_groups
from gainsmith.llm.substrings import cut_repeated_passages
from gainsmith.llm.toxicity import Lexicon, fit_lexicon, toxicity_score
from gainsmith.sources.tables import table_path

# Minimum scores for classifying a text as toxic or as good quality.
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
# (number of folds, fold held out from training) for each model.
TOXICITY_HOLD_OUT = (5, 0)
QUALITY_HOLD_OUT = (4, 2)
LANGUAGE_MODEL_HOLD_OUT = (7, 2)

PIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _classify_documents(
    docs: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_docs = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the labelled documents, holding out one of five folds."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLD_OUT)
    )
    return fit_lexicon(read_corpus_table(spark, data_dir, "documents"), train_labels)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents, holding out one of four folds."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLD_OUT)
    )
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the lexicon from :func:`train_toxicity_lexicon`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(*TOXICITY_HOLD_OUT)
    return _classify_documents(
        docs,
        is_held_out,
        toxicity_score(train_toxicity_lexicon(spark, data_dir)),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the model from :func:`train_quality_model`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(*QUALITY_HOLD_OUT)
    model = train_quality_model(spark, data_dir)
    return _classify_documents(
        docs, is_held_out, quality_score(model), QUALITY_THRESHOLD
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into unpadded sequences of up to 4096 tokens, one row per piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_by_powers_of_two(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "bucket",
        "bucket_index",
    )


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and report word counts and a text hash."""
    deduplicated_docs = cut_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).fillna({"text": ""})
    normalised_text = F.trim(
        F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated_docs.select("doc_id", "n_words", "n_removed", digest)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to its text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL_FILE))
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        "ids",
        F.array_size("ids").alias("n_pieces"),
        decode_ids(model).eqNullSafe(F.col("text")).alias("round_trips"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, and report recall on a sample."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    search_params = calibrate(index, k=5)
    neighbours = search(
        index, vectors.filter(F.col("vec_id") % 50 == 0), k=5, effort=search_params
    )
    return neighbours.withColumn(
        "sample_recall", F.lit(search_params.recall).cast("double")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 85% of their three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinHash(shingle_words=3, similarity=0.85))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_with_interpolated_model(
        docs, trains=~in_fold(*LANGUAGE_MODEL_HOLD_OUT)
    )
    metric_columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.select(
        "doc_id", (~F.col("trains")).alias("held_out"), *metric_columns
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings that are connected by a cosine similarity of at least 0.95."""
    return find_similar_vector_groups(
        read_corpus_table(spark, data_dir, "embeddings"), cosine=0.95
    )
