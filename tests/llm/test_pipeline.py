"""End-to-end pipeline tests, from injected data quality issues to the decoded output sequences."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_prose,
    collect_records,
    with_conflicting_columns,
    words,
)

PASSAGE = generate_prose("passage", 63)
CLEAN_DOCS = {n: generate_prose(n, 20 + 3 * n) for n in range(100, 200)}
# Synthetic low-quality text, duplicates and an email address.
JUNK_DOCS = {n: "### ".join(words(n, n - 150)) for n in range(200, 260)}
INJECTED_DOCS = {
    300: CLEAN_DOCS[150],
    301: f"{CLEAN_DOCS[160]} More.",
    302: f"{generate_prose(302, 90)}\n{PASSAGE}",
    303: f"{PASSAGE}\n{generate_prose(303, 90)}",
    304: f"{generate_prose(304, 200)} jo@example.org",
}


def write_folder(spark, input_dir, rows):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    with_conflicting_columns(docs_df).write.parquet(f"{input_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | JUNK_DOCS]
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir)


def test_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, library, monkeypatch
):
    input_dir = write_folder(
        spark,
        tmp_path,
        [*(CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS).items(), *EDGE_CASE_ROWS],
    )
    stages = corpus_pipeline.STAGES
    output_dir = f"{tmp_path}/output"

    def fail_stage(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_pipeline(spark, input_dir, output_dir)
    completed_stages = [(name, fail_stage) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[2:])
    corpus_pipeline.run_pipeline(spark, input_dir, output_dir)

    for name, _ in stages[:-1]:
        stage_df = spark.read.parquet(f"{output_dir}/{name}")
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        )
        assert stage_df.filter(
            "NOT n_chars <=> length(text) OR spans <> 'theirs'"
        ).isEmpty()
    assert (
        collect_multiset(stage_df, "doc_id", "text")[8, generate_prose("twice", 80)]
        == 1
    )

    token_ids_by_doc = defaultdict(list)
    for piece in collect_records(
        spark.read.parquet(f"{output_dir}/packing").orderBy("start")
    ):
        token_ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    decoded_docs = {
        doc_id: library.decode(ids[:-1])
        for doc_id, ids in token_ids_by_doc.items()
        if doc_id in range(100, 400)
    }
    expected_injected = {
        302: INJECTED_DOCS[302],
        303: generate_prose(303, 90),
        304: f"{generate_prose(304, 200)} [EMAIL]",
    }
    assert decoded_docs == CLEAN_DOCS | expected_injected


def test_inserting_stage_reruns_downstream_stages(spark, tmp_path, monkeypatch):
    input_dir = write_folder(spark, tmp_path, CLEAN_DOCS.items())
    output_dir = f"{tmp_path}/output"
    copy_stage = "copy", lambda spark, docs_df, input_dir: docs_df
    halve_stage = "halve", lambda spark, docs_df, input_dir: docs_df.filter(
        "doc_id < 150"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [copy_stage])
    assert corpus_pipeline.run_pipeline(spark, input_dir, output_dir) == {"copy": 100}
    monkeypatch.setattr(corpus_pipeline, "STAGES", [halve_stage, copy_stage])
    assert corpus_pipeline.run_pipeline(spark, input_dir, output_dir) == {
        "halve": 50,
        "copy": 50,
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path, tokenizer):
    assert (
        collect_records(corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])))
        == []
    )
