import os

import pytest

from tests.compare import assert_rows
from tests.llm import corpus, faults
from tests.llm.corpus import make_text
from tripmart.llm import line_dedup, packing, queries
from tripmart.llm.workspace import stored
from tripmart.session import create_local_df


def unordered_documents(spark, texts):
    docs_df = create_local_df(
        spark, corpus.with_doc_ids(texts), "doc_id long, text string"
    )
    return faults.with_nondeterministic_order(docs_df.coalesce(2))


def test_shuffle_output_loss_does_not_drop_or_duplicate_lines(spark):
    docs_df = unordered_documents(
        spark, [f"{make_text(9, n)}\n{make_text(20, n)}" for n in range(500)]
    )
    with faults.many_tasks(spark), faults.losing_shuffle_output(spark, after_tasks=20):
        lines_df = stored(
            line_dedup._extract_line_occurrences(docs_df).repartition("digest"), "lines"
        )
    expected = [(doc_id, line_no) for doc_id in range(500) for line_no in (0, 1)]
    assert_rows(lines_df.select("doc_id", "line_no"), expected)


def test_shuffle_output_loss_does_not_drop_or_duplicate_pieces(spark):
    sizes = sorted([*range(1, 101)] * 50)
    docs_df = unordered_documents(spark, ["a " * (size - 1) for size in sizes])
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    packed_df = packing.pack_documents(
        docs_df, tokenizer_path, capacity=128, open_bins=4, by_word=True
    )
    with faults.many_tasks(spark), faults.losing_shuffle_output(spark, after_tasks=20):
        sequences_df = stored(packing.assemble_sequences(packed_df), "sequences")
    assert (
        sorted(size for row in sequences_df.collect() for size in row.lengths) == sizes
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.contamination_report,
        queries.near_duplicate_groups,
        queries.personal_data_report,
        queries.shard_assignment,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.substring_removal_report,
        queries.texts_without_repeated_lines,
    ],
)
def test_repeated_shuffle_output_loss_does_not_change_query_results(
    spark, small_dir, query
):
    expected = [tuple(row) for row in query(spark, small_dir).collect()]
    with faults.losing_shuffle_output(spark):
        assert_rows(query(spark, small_dir), expected)
