"""Filter, deduplicate and pack raw documents into training sequences.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the
session's shared directory and read back, so executor loss never recomputes an earlier stage.
Both classifiers are trained on the data directory's ``labels`` and the matching ``documents``.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainsmith.llm import queries
from gainsmith.llm.minhash import MinHash, drop_near_duplicates
from gainsmith.llm.packing import pack_by_powers_of_two
from gainsmith.llm.quality import quality_score
from gainsmith.llm.substrings import remove_repeated_passages
from gainsmith.llm.toxicity import toxicity_score
from gainsmith.session import build_session
from gainsmith.workspace import generate_unique_path, scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass the quality classifier, unchanged.

    Each row is scored independently on its full text, with null treated as empty. If the labels
    do not contain both classes, the model cannot discriminate and all rows are kept.
    """
    model = queries.train_quality_model(spark, sf_dir)
    return (
        docs.filter(quality_score(model) >= queries.QUALITY_THRESHOLD)
        if model.discriminates
        else docs
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that score below the toxicity threshold, unchanged.

    Each row is scored independently on its full text. Null and empty texts are kept. If no
    document is labelled toxic, all rows are kept.
    """
    lexicon = queries.train_toxicity_lexicon(spark, sf_dir)
    return docs.filter(toxicity_score(lexicon) < queries.TOXICITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Rows are not modified. Rows with no words or no id are kept, as are exact copies of a kept row.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity=0.8))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in earlier documents and recompute ``n_chars``.

    A fully removed text is kept as an empty string. Rows with a null text or id keep their text.
    """
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per unpadded training sequence of up to 4096 tokens.

    Each document is packed separately and in full; a null or empty text yields only the end token.
    """
    tokenizer_path = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
    return pack_by_powers_of_two(docs, tokenizer_path, queries.END_OF_DOCUMENT_ID)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data directory's ``documents``. Empty input produces empty output."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = generate_unique_path(spark, name)
        with scratch_folder(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Write a data directory's training sequences to a new directory, partitioned by length."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output")
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_folder(spark):
        run(spark, options.data).write.partitionBy("length").parquet(options.output)


if __name__ == "__main__":
    main()
