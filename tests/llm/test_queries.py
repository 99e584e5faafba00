"""Compare the corpus queries with their DuckDB reference SQL."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows
from tripframe.llm import queries, queries_sql


@pytest.fixture(scope="module")
def corpus_dir(samples, tmp_path_factory):
    """Write the sample documents and embeddings, adding near-duplicate and invalid vectors."""
    output_dir = tmp_path_factory.mktemp("corpus")
    sample_dir = samples / "sf0.01"
    pq.write_table(
        pq.read_table(sample_dir / "documents.parquet"),
        output_dir / "documents.parquet",
    )
    table = pq.read_table(sample_dir / "embeddings.parquet")
    rng = np.random.default_rng(0)
    rows = table.to_pylist()
    for row in rows[:60] * 3:
        perturbed = np.array(row["embedding"]) * rng.normal(
            1, 0.16, len(row["embedding"])
        )
        rows.append(row | {"vec_id": len(rows), "embedding": perturbed.tolist()})
    dim = len(rows[0]["embedding"])
    for vector in (None, [0.0] * dim, [None] * dim, [float("nan")] * dim):
        rows.append({"vec_id": 100 * len(rows), "embedding": vector, "label": 1})
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), output_dir / "embeddings.parquet"
    )
    return output_dir


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_embeddings",
        "best_inner_products",
        "duplicate_texts",
        "infilled_texts",
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    with duckdb.connect() as connection:
        for file in corpus_dir.iterdir():
            connection.read_parquet(str(file)).create_view(file.stem)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, str(corpus_dir)), expected)
