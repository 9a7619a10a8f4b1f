"""End-to-end tests of the queries and the pipeline on sample and empty tables."""

from __future__ import annotations

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablewright.llm import queries
from tablewright.plans.equivalent_sql import load_equivalent_sql
from tests.llm import brute_force
from tests.llm.conftest import COLLIDING_COLUMN_NAMES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_pandas_table,
    pairwise_auc,
)

EXACT_QUERIES = [
    "simhash_groups",
    "stored_tokens",
    "bpe_round_trip",
    "repeated_passages",
    "common_lines",
]
OTHER_QUERIES = [
    "nearest_vectors",
    "benchmark_contamination",
    "quality_scores",
    "document_languages",
]
TABLES = ["documents", "embeddings", "benchmark", "labels"]


def read_id_value_pairs(folder, table_name):
    """Read the first two columns of a table as (id, text) or (id, vector) pairs."""
    ids, values, *_ = (
        pq.read_table(f"{folder}/{table_name}.parquet").to_pydict().values()
    )
    return list(zip(ids, values))


def copy_tables(source_dir, target_dir, transform):
    for table_name in TABLES:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        pq.write_table(
            transform(table_name, table), target_dir / f"{table_name}.parquet"
        )
    return str(target_dir)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_brute_force(spark, small, name):
    expected = getattr(brute_force, name)(read_id_value_pairs(small, "documents"))
    assert_rows(getattr(queries, name)(spark, small), expected)


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.common_lines])
def test_query_matches_equivalent_sql(spark, tiny, query):
    assert_matches_sql(query(spark, tiny), load_equivalent_sql(query), tiny)


def test_contamination_matches_all_pairs_comparison(spark, small):
    expected = brute_force.find_contamination(
        read_id_value_pairs(small, "documents"), read_id_value_pairs(small, "benchmark")
    )
    contaminated_df = (
        queries.benchmark_contamination(spark, small)
        .where("contaminated")
        .select("doc_id")
    )
    assert expected
    assert_rows(contaminated_df, {row[:1] for row in expected})


def test_quality_model_is_accurate_without_label_leakage(spark, small, tmp_path):
    def flip_held_out_labels(table_name, table):
        if table_name != "labels":
            return table
        rows = table.to_pylist()
        flipped_rows = [
            {**row, "quality": row["quality"] ^ is_held_out(row["doc_id"])}
            for row in rows
        ]
        return pa.Table.from_pylist(flipped_rows)

    scores_df = queries.quality_scores(spark, small)
    labelled_pdf = scores_df.toPandas().merge(read_pandas_table(small, "labels"))
    assert (labelled_pdf.held_out == labelled_pdf.doc_id.map(is_held_out)).all()
    held_out_pdf = labelled_pdf[labelled_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95
    assert pairwise_auc(held_out_pdf.quality, held_out_pdf.score) > 0.97
    rescored_df = queries.quality_scores(
        spark, copy_tables(small, tmp_path, flip_held_out_labels)
    )
    assert_rows(rescored_df, scores_df.collect())


def test_language_classifier_is_accurate_without_label_leakage(spark, small, tmp_path):
    def mislabel_held_out(table_name, table):
        if table_name != "documents":
            return table
        rows = table.to_pylist()
        return pa.Table.from_pylist(
            [
                {**row, "lang": "xx"} if is_held_out(row["doc_id"]) else row
                for row in rows
            ]
        )

    result_df = queries.document_languages(
        spark, copy_tables(small, tmp_path, mislabel_held_out)
    )
    labelled_pdf = result_df.toPandas().merge(
        read_pandas_table(small, "documents"), validate="1:1"
    )
    assert "xx" not in set(labelled_pdf.lang_pred)
    assert (labelled_pdf.lang_pred == labelled_pdf.lang)[
        labelled_pdf.held_out
    ].mean() > 0.98


@pytest.mark.parametrize("name", [*EXACT_QUERIES, *OTHER_QUERIES, "pipeline"])
def test_empty_input_returns_no_rows(spark, tiny, tmp_path, name):
    folder = copy_tables(tiny, tmp_path, lambda _, table: table[:0])
    assert_rows(getattr(queries, name, corpus_pipeline.run)(spark, folder), [])


def test_each_pipeline_stage_produces_expected_output(spark, tiny, tmp_path):
    def add_edge_cases(table_name, table):
        if table_name != "documents":
            return table
        rows = table.to_pylist()
        edge_cases = [
            {"doc_id": -1},
            {"doc_id": -2, "text": ""},
            {"doc_id": -3, "text": "1 + 1"},
            rows[7],
        ]
        edge_cases.append(
            {"doc_id": -4, "text": " ".join(sorted(rows[0]["text"].split()) * 200)}
        )
        table = pa.Table.from_pylist(rows + edge_cases, table.schema)
        for column_name in [*COLLIDING_COLUMN_NAMES, "n_lines", "n_dropped", "score"]:
            table = table.append_column(column_name, pa.repeat("extra", len(table)))
        return table

    folder = copy_tables(tiny, tmp_path, add_edge_cases)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs, input_dtypes = [], docs_df.dtypes
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{stage_name}.parquet")
        docs_df = spark.read.parquet(f"{folder}/{stage_name}.parquet")
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.where("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(sorted(read_id_value_pairs(folder, stage_name)))
    identified, line_deduped, doc_deduped, decontaminated = stage_outputs

    docs_with_letters = [
        doc
        for doc in read_id_value_pairs(folder, "documents")
        if doc[0] not in (-1, -2, -3)
    ]
    assert identified == sorted(docs_with_letters)
    assert line_deduped == [
        row[:2] for row in brute_force.remove_common_lines(identified)
    ]
    assert line_deduped != identified
    canonical_ids = {
        component_id for *_, component_id in brute_force.simhash_groups(line_deduped)
    }
    assert (
        doc_deduped
        == sorted({doc for doc in line_deduped if doc[0] in canonical_ids})
        != line_deduped
    )
    contaminated_ids = {
        row[0]
        for row in brute_force.find_contamination(
            doc_deduped, read_id_value_pairs(folder, "benchmark")
        )
    }
    assert (
        decontaminated
        == [doc for doc in doc_deduped if doc[0] not in contaminated_ids]
        != doc_deduped
    )
    encode = brute_force.merging_encoder(queries.MULTILINGUAL_RANKS).encode_ordinary
    expected = [
        (doc_id, len(ids := encode(text)), ids, True) for doc_id, text in decontaminated
    ]
    assert_rows(corpus_pipeline.run(spark, folder), expected)
