"""Tests for the corpus jobs and pipeline on the sample tables."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from freshet.llm import queries, queries_sql
from freshet.llm.corpus import read, stored
from freshet.llm.pieces import decode
from tests.compare import assert_matches_sql, collect_rows, run_duckdb_query
from tests.llm import test_suffix_dedup
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    DOCUMENT_SCHEMA,
    mutate_text,
    make_edge_case_rows,
    generate_text,
)


def index_by_doc_id(rows):
    return {row["doc_id"]: row for row in rows}


def held_out(rows, fold, num_folds):
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % num_folds == fold
        )
        assert 0 <= row["score"] <= 1
    return [row for row in rows if row["held_out"]]


@pytest.mark.parametrize("name", ["nearest_vectors", "copied_words"])
def test_job_matches_reference_sql(spark, shop_dir, name):
    result = getattr(queries, name)(spark, shop_dir)
    assert_matches_sql(result, shop_dir, getattr(queries_sql, name.upper()))


def test_repeated_bytes_match_brute_force(spark, shop_dir, tmp_path):
    short_docs = read(spark, shop_dir, "documents").where("n_chars < 1500")
    short_docs.write.parquet(str(tmp_path / "documents.parquet"))
    results = test_suffix_dedup.brute_force(
        short_docs.select("doc_id", "text").collect(), 400
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in results
    ]
    assert sorted(queries.repeated_bytes(spark, str(tmp_path)).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "job, label, fold, of",
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_classifier_recall_on_held_out_documents(
    spark, large_shop_dir, job, label, fold, of
):
    labels = index_by_doc_id(run_duckdb_query(large_shop_dir, "FROM labels"))
    rows = held_out(collect_rows(job(spark, large_shop_dir)), fold, of)
    rows = [row for row in rows if row["doc_id"] in labels]
    for true_label, min_recall in ((0, 0.95), (1, 0.88)):
        predictions = [
            row["predicted"]
            for row in rows
            if labels[row["doc_id"]][label] == true_label
        ]
        assert np.mean(np.equal(predictions, true_label)) >= min_recall


@pytest.mark.parametrize(
    "job, fold, of",
    [
        (queries.toxicity_scores, 2, 4),
        (queries.quality_scores, 0, 5),
        (queries.document_languages, 2, 4),
    ],
)
def test_held_out_labels_and_sources_do_not_leak_into_scores(
    spark, shop_dir, tmp_path, job, fold, of
):
    is_held_out = f"crc32(string(doc_id)) % {of} = {fold}"
    label_exprs = (
        f"IF({is_held_out}, 1 - {name}, {name}) AS {name}"
        for name in ("toxic", "quality")
    )
    document_exprs = [
        "text",
        f"IF({is_held_out}, 'xx', lang) AS lang",
        "'other' AS source",
    ]
    for name, columns in (("labels", label_exprs), ("documents", document_exprs)):
        modified = (
            read(spark, shop_dir, name).selectExpr("doc_id", *columns).repartition(3)
        )
        modified.write.parquet(str(tmp_path / f"{name}.parquet"))
    baseline, modified = (
        index_by_doc_id(collect_rows(job(spark, folder)))
        for folder in (shop_dir, str(tmp_path))
    )
    assert all(
        row == pytest.approx(modified[doc_id]) for doc_id, row in baseline.items()
    )


def test_language_accuracy_on_held_out_documents(spark, large_shop_dir):
    docs = index_by_doc_id(
        run_duckdb_query(large_shop_dir, "SELECT doc_id, lang FROM documents")
    )
    rows = held_out(
        collect_rows(queries.document_languages(spark, large_shop_dir)), 2, 4
    )
    assert (
        np.mean([row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in rows])
        >= 0.99
    )


def write_corpus(spark, folder, rows, labels):
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)
    extra_columns = (f"'own' AS {name}" for name in COLLIDING_COLUMNS)
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars", *extra_columns)
    docs.write.parquet(str(folder / "documents.parquet"))
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The slur is a nonsense word made up for the test.
    rng = random.Random(16)
    texts = {
        n: generate_text(rng, 150) + " zorp" * (n % 10 == 0) for n in range(100, 500)
    }
    passage = generate_text(rng, 51, "bb")
    unique_text = texts[105]
    texts |= {102: texts[101], 103: mutate_text(rng, texts[101], 1)}
    texts |= {104: f"{texts[104]}({passage})", 105: f"{passage}{unique_text}"}
    rows = [
        (n, text, "aa", "web" if n % 7 else "news") for n, text in texts.items()
    ] + make_edge_case_rows()
    folder = write_corpus(
        spark, tmp_path, rows, [(n, int(n % 10 == 0)) for n in range(100, 400)]
    )

    stage_dfs = [read(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], folder)))
    assert all(docs.schema == stage_dfs[0].schema for docs in stage_dfs[:-1])
    raw, non_toxic, near_deduped, span_deduped, mixed = (
        index_by_doc_id(collect_rows(docs)) for docs in stage_dfs[:-1]
    )
    assert raw.keys() - non_toxic.keys() == set(range(100, 500, 10))
    assert non_toxic.keys() - near_deduped.keys() == {2, 3, 102, 103}
    assert near_deduped.keys() - span_deduped.keys() == {1, 6}
    assert {n for n in span_deduped if span_deduped[n] != near_deduped[n]} == {104, 105}
    assert (span_deduped[105]["text"], span_deduped[105]["n_chars"]) == (
        unique_text,
        len(unique_text),
    )
    assert mixed.keys() < span_deduped.keys()

    decoded_df = stage_dfs[-1].select(
        "doc_id", decode(queries.load_default_vocabulary(), "token_ids")
    )
    assert Counter(decoded_df.collect()) == Counter(
        stage_dfs[-2].select("doc_id", "text").collect()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
