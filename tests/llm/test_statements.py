"""Compare the corpus queries that are expressible in SQL with brute-force reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tillhouse.llm import queries
from tillhouse.statements import statement

QUERIES_WITH_SQL = {
    "base_quality_figures": queries.quality_verdicts,
    "embedding_duplicates": queries.embedding_duplicates,
    "near_duplicate_documents": queries.near_duplicate_documents,
    "repeated_passage_digests": queries.repeated_passages,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    """Write synthetic texts and vectors on both sides of each threshold, including nulls and duplicate rows."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    essay = generate_text(1, 300)
    passage = generate_text(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        essay,
        essay.swapcase(),
        f"{essay} {generate_text(3, 70)}",
        f"{generate_text(4, 80)} {essay}",
        "a" * 200,
    ]
    texts += [
        "é" * 101,
        f"{passage}\n# 5% <b>\n\n{passage}\n",
        f"{generate_text(5, 60)} {passage} {generate_text(6, 60)}",
        generate_text(7, 90),
    ]
    ids = [*range(len(texts)), 90, 90, 91, 91, None]
    texts = [*texts, *[generate_text(8, 55)] * 2, essay, None, essay]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), corpus_dir / "documents.parquet"
    )

    rng = np.random.default_rng(0)
    clusters = np.repeat(
        rng.standard_normal((20, 32)), 10, axis=0
    ) + 0.36 * rng.standard_normal((200, 32))
    vectors = [
        *clusters.tolist(),
        None,
        [],
        [0.0] * 32,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0],
    ]
    ids = [*range(len(vectors)), 0, 900, None]
    vectors = [*vectors, *vectors[:3]]
    embeddings = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(embeddings, corpus_dir / "embeddings.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, spark, name, tables):
    corpus_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.register(
                table, pq.read_table(Path(corpus_dir, f"{table}.parquet"))
            )
        expected = connection.sql(statement(name)).to_arrow_table()
    assert_same_rows(
        QUERIES_WITH_SQL[name](spark, corpus_dir).select(*expected.column_names),
        expected,
    )
