import duckdb
import pytest
from pyspark.sql import functions as F

from landfall.llm import queries, queries_sql
from landfall.session import temporary_setting
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copy_groups, queries_sql.EXACT_COPY_GROUPS),
        (queries.shared_line_report, queries_sql.SHARED_LINE_REPORT),
    ],
    ids=["exact_copy_groups", "shared_line_report"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        result = query(spark, corpus_dir)
        assert result.columns == list(expected.columns)
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("query", [queries.repetition_report, queries.license_report])
def test_scan_plan_has_one_udf_no_shuffle_column_pruning_and_pushdown(
    spark, corpus_dir, query, capsys
):
    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        query(spark, corpus_dir).where(F.col("doc_id") > 5).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert (
        "struct<doc_id:bigint,text:string>" in plan and "GreaterThan(doc_id,5)" in plan
    )
