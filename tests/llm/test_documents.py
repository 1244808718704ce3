import pytest

from tests.compare import assert_rows
from tests.llm.corpus import make_df
from tripmart.llm import documents


@pytest.mark.parametrize("filter_words", [1, 2**19])
def test_joins_each_text_once_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(documents, "_FILTER_WORDS", filter_words)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(-600, 600)]
    docs = make_df(spark, [*rows, *rows[:30], (3, "another text"), (None, "no id")])
    keys_df = documents.keyed_texts(make_df(spark, rows[::3])).select("document")
    result_df = documents.with_texts(keys_df, docs)
    assert_rows(result_df.select("document.doc_id", "text"), rows[::3])
