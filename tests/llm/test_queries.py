"""Tests for the built-in corpus queries on the sample tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest

from tillhouse.llm import queries


@pytest.fixture(scope="module")
def corpus(data_dir) -> pd.DataFrame:
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{data_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    return docs_pdf.merge(labels_pdf, how="left").assign(
        encoded=lambda pdf: pdf.text.fillna("").str.encode("utf-8")
    )


@pytest.fixture
def run(spark, data_dir, corpus):
    """Return a function that runs a query, asserts one row per document and joins the result to the corpus."""

    def run_query(query) -> pd.DataFrame:
        result_pdf = query(spark, data_dir).toPandas()
        assert sorted(result_pdf.doc_id) == sorted(corpus.doc_id)
        return corpus.merge(result_pdf, on="doc_id", suffixes=("", "_after"))

    return run_query


def test_token_round_trip_preserves_text(run):
    result_pdf = run(queries.token_round_trip)
    assert result_pdf.decoded_sha256.tolist() == [
        hashlib.sha256(text).hexdigest() for text in result_pdf.encoded
    ]


def test_quality_is_predicted_for_held_out_documents(run):
    result_pdf = run(queries.quality_scores)
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    held_out_pdf = result_pdf[result_pdf.held_out].dropna(subset="quality")
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9


def test_languages_are_predicted_for_held_out_documents(run):
    held_out_pdf = (
        run(queries.document_languages).query("held_out").dropna(subset="lang")
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.98


def test_quality_rules_keep_high_quality_and_reject_low_quality_documents(run):
    pass_rates = (
        run(queries.quality_verdicts)
        .query("n_words >= 50")
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_adding_shard_moves_rows_only_to_new_shard(run):
    result_pdf = run(queries.document_shards)
    assert list(zip(result_pdf["size"], result_pdf.text_crc32)) == [
        (len(text) + 8, zlib.crc32(text)) for text in result_pdf.encoded
    ]
    assert set(result_pdf.grown_shard[result_pdf.grown_shard != result_pdf.shard]) == {
        queries.SHARD_COUNT
    }
    assert np.array_equal(result_pdf.groupby("shard").slot.rank(), result_pdf.slot + 1)


def test_each_deduplication_query_removes_later_duplicates(run):
    def get_later_duplicates(query) -> pd.DataFrame:
        result_pdf = run(query).sort_values("doc_id")
        return result_pdf[
            result_pdf.duplicated("encoded") & (result_pdf.encoded.map(len) >= 200)
        ]

    assert set(get_later_duplicates(queries.near_duplicate_documents).kept) == {False}
    assert set(
        get_later_duplicates(queries.deduplicated_lines).text_after.str.strip()
    ) == {""}
    assert set(get_later_duplicates(queries.repeated_passages).kept_sha256) == {
        hashlib.sha256().hexdigest()
    }
