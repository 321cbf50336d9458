"""Integration tests for the corpus queries and pipeline on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starwake.llm import queries
from starwake.sources.scratch import materialize
from tests.llm import test_pii, test_simhash
from tests.llm.corpus import DOCUMENT_COLUMNS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def location(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def texts(location) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{location}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def labels(location) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{location}/labels.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL, "pages"),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL, "embeddings"),
    ],
    ids=["url_verdicts", "nearest_vectors"],
)
def test_queries_match_reference_sql(spark, location, query, statement, table):
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{location}/{table}.parquet"))
        expected = connection.sql(statement)
        result_df = query(spark, location)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize(("query", "plain"), [(queries.personal_data, test_pii)])
def test_span_reports_match_brute_force(spark, location, texts, query, plain):
    for row in query(spark, location).collect():
        spans = plain.plain_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert Counter({kind: row[f"n_{kind}"] for kind in plain.RULES}) == Counter(
            span[0] for span in spans
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert (
            spans
            or not row.spans
            or any(character.isdigit() for character in texts[row.doc_id])
        )


def test_fingerprints_are_hex_encoded(spark, location, texts):
    for row in queries.simhash_groups(spark, location).collect():
        assert row.component_id <= row.doc_id
        if len(texts[row.doc_id]) < 1_000:
            assert (
                row.fingerprint
                == f"{test_simhash.reference_simhash(texts[row.doc_id]):016x}"
            )


def test_predicts_quality_of_held_out_documents(spark, location, labels):
    scored_rows = queries.quality_scores(spark, location).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 50


def test_tokens_decode_to_original_text(spark, location, texts):
    digests = {
        row.doc_id: row.decoded_sha256
        for row in queries.token_digests(spark, location).collect()
    }
    assert digests == {
        doc_id: sha256(text.encode()).hexdigest() for doc_id, text in texts.items()
    }


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, location, texts, labels
):
    longest_lines = [
        max(texts[doc_id].split("\n"), key=len)
        for doc_id, label in labels.items()
        if label
    ]
    good_texts = list(
        {line[:20]: line for line in longest_lines if len(line) > 400}.values()
    )[:40]
    bad_text = next(
        texts[doc_id]
        for doc_id, label in labels.items()
        if not label and len(texts[doc_id]) > 500
    )
    rows = [
        (n, f"{text}\nSee page {n} of the site.", ["a", "b", None][n % 3])
        for n, text in enumerate(good_texts)
    ]
    rows += [
        (100, bad_text),
        (101, None),
        (102, ""),
        (103, good_texts[5].lower()[:1] + good_texts[5][1:]),
        (None, good_texts[6]),
        rows[7],
    ]
    df = with_conflicting_columns(documents(spark, rows))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns[:5] == DOCUMENT_COLUMNS
        df = materialize(stage(spark, df, location))
        results[name] = df.collect()

    assert {row.doc_id for row in results["quality_classifier"]} == {
        *range(40),
        103,
        None,
    }
    assert [row.doc_id for row in results["line_dedup"] if "See page" in row.text] == [
        0
    ]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert sorted(row.doc_id for row in results["simhash_near_dedup"]) == list(
        range(40)
    )
    words_before, words_after = (
        sum(len(row.text.split()) for row in results[name])
        for name in list(results)[2:4]
    )
    assert words_after / words_before == pytest.approx(1.5, abs=0.06)
    assert Counter(row.doc_id for row in results["byte_bpe"]) == Counter(
        row.doc_id for row in results["source_mixing"]
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in results["byte_bpe"]
    )


def test_pipeline_handles_empty_corpus(spark, location, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{location}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
