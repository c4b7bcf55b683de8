"""Test the pipeline on synthetic data with junk, toxic text, duplicates and repeated passages."""

from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gainsmith.llm import queries
from gainsmith.llm.shuffles import stored
from tests.llm.corpora import documents, junk, prose, insert_insults

INSULTS = ["grobnik", "snarf"]
CLEAN = range(200)
JUNK = range(200, 260)
TOXIC = range(260, 300)
COPY, NEAR_COPY, QUOTING, LONG, EMPTY, NULL = range(300, 306)


def write_corpus(spark, data_dir, doc_rows, label_rows):
    docs_df = documents(spark, doc_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    random_length = lambda: int(2 ** rng.uniform(1, 11))
    texts = [
        prose(rng, 300),
        prose(rng, 60),
        *(prose(rng, random_length()) for _ in CLEAN[2:]),
    ]
    assert len(set(texts)) == len(CLEAN)
    texts += [junk(rng, 40 + random_length()) for _ in JUNK]
    texts += [
        insert_insults(rng, prose(rng, 20 + random_length()), INSULTS) for _ in TOXIC
    ]
    texts += [texts[0], texts[0] + " One more.", f"{prose(rng, 80)}\n{texts[1]}"]
    return [*texts, prose(rng, 20_000), "", None]


def test_each_stage_removes_only_expected_content(spark, tmp_path, texts):
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[0])]
    label_rows = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC)) for doc_id in range(300)
    ]
    label_rows.append((None, None, None))
    data_dir = write_corpus(spark, tmp_path, rows, label_rows)
    docs_df = input_df = queries.read_corpus_table(spark, data_dir, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages, [JUNK, TOXIC, [COPY, NEAR_COPY], []], strict=True
    ):
        docs_df = stored(stage(spark, docs_df, data_dir))
        rows = [row for row in rows if row[0] not in removed_ids]
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(str(row.doc_id) for row in docs_df.collect()) == sorted(
            str(r[0]) for r in rows
        )

    expected = dict(rows) | {QUOTING: texts[QUOTING].removesuffix(texts[1])}
    output_rows = docs_df.collect()
    assert {row.doc_id: row.text for row in output_rows} == expected
    assert all(
        row.n_chars == len(row.text) for row in output_rows if row.text is not None
    )

    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE))
    )
    pieces = pack_stage(spark, docs_df, data_dir).orderBy("start").collect()
    quoting_token_bytes = b"".join(
        piece.token_ids for piece in pieces if piece.doc_id == QUOTING
    )
    assert {piece.doc_id for piece in pieces} == expected.keys()
    assert np.frombuffer(quoting_token_bytes, "<u4").tolist() == tokenizer.encode(
        expected[QUOTING]
    ).ids + [2]


def test_full_run_without_labels_writes_output_and_cleans_up_checkpoints(
    spark, tmp_path
):
    data_dir = write_corpus(spark, tmp_path, [(1, "a"), (2, "A"), (3, None)], [])
    list_checkpoint_files = lambda: set(
        Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")
    )
    files_before = list_checkpoint_files()
    corpus_pipeline.main([data_dir, f"{tmp_path}/out"])
    sequences_df = spark.read.parquet(f"{tmp_path}/out").select("doc_id", "length")
    assert (
        sorted(sequences_df.collect()) == [(1, 2), (3, 1)]
        and list_checkpoint_files() == files_before
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
