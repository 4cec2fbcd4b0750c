"""Test that corpus queries match their SQL equivalents and native queries use no Python UDFs."""

import re

import pytest

from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import table
from tillsift.catalog import equivalent_sql
from tillsift.llm.chat_template import format_chats
from tillsift.llm.exact_dedup import exact_copies
from tillsift.llm.licenses import license_scan
from tillsift.llm.substrings import repeated_passages
from tillsift.llm.url_filter import url_verdicts
from tillsift.llm.vector_search import nearest_embeddings


@pytest.mark.parametrize(
    "query", [exact_copies, nearest_embeddings, repeated_passages, url_verdicts]
)
def test_query_matches_equivalent_sql_on_sample_data(spark, sample_data, query):
    data_dir = sample_data(0.01)
    assert_same_table(query(spark, data_dir), run_sql(equivalent_sql(query), data_dir))


def test_license_scan_and_chat_formatting_avoid_python_udfs_and_shuffles(
    spark, sample_data, capsys
):
    license_scan(spark, sample_data(0.001)).explain()
    format_chats(table(spark, "record string", [["{}"]])).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
