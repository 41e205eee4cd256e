"""Tests for the operators with production settings on the sample tables."""

import html
import re

import pytest

from tallyhouse.llm import queries
from tests.support.compare import STATEMENTS, assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.exact_duplicates, queries.repeated_passages],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert (
        assert_matches_sql(
            query(spark, sample_dir), sample_dir, STATEMENTS[query.__name__]
        )
        > 0
    )


def test_extracts_article_from_every_sample_page(spark, large_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|b|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page.page_id: extract_article(page.html)
        for page in queries.read_table(spark, large_dir, "pages").collect()
    }
    assert (
        dict(
            queries.page_articles(spark, large_dir).select("page_id", "text").collect()
        )
        == expected
    )


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.source_mixture])
def test_query_runs_no_python_on_executors(spark, sample_dir, capsys, query):
    query(spark, sample_dir).explain()
    assert not re.search(
        "EvalPython|InArrow|InPandas|ExistingRDD", capsys.readouterr().out
    )
