"""Check corpus queries against their DuckDB reference SQL, where available, and on empty tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartflow.crosscheck import load_statements
from cartflow.llm import corpus, queries
from tests.support import make_arrow_table, assert_matches_sql, sample_dir

STATEMENTS = load_statements(Path(queries.__file__).parent)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql_on_sample_data(spark, name):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), STATEMENTS[name], data_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_findings,
        queries.personal_data,
        queries.url_verdicts,
        queries.nearest_vectors,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    for dataset in (corpus.DOCUMENTS, corpus.LABELS, corpus.PAGES, corpus.EMBEDDINGS):
        pq.write_table(
            make_arrow_table([], dataset.schema), tmp_path / f"{dataset.name}.parquet"
        )
    assert query(spark, str(tmp_path)).collect() == []
