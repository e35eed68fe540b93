import pytest

from speechprep.llm import queries, queries_sql
from tests.helpers import assert_same_rows, get_executed_plan, run_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.nearest_vectors,
            queries_sql.NEAREST_VECTORS_SQL,
            id="nearest_vectors",
        ),
        pytest.param(
            queries.url_verdicts, queries_sql.URL_VERDICTS_SQL, id="url_verdicts"
        ),
        pytest.param(
            queries.shared_line_removal,
            queries_sql.SHARED_LINE_REMOVAL_SQL,
            id="shared_line_removal",
        ),
        pytest.param(
            queries.similar_document_groups,
            queries_sql.SIMILAR_DOCUMENT_GROUPS_SQL,
            id="similar_documents",
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))


def test_url_verdicts_prunes_html_column(spark, data_dir):
    assert "html" not in get_executed_plan(queries.url_verdicts(spark, data_dir))
