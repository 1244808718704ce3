from random import Random

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import altered, make_df, make_text
from tripmart.llm import queries, substring_dedup
from tripmart.llm.batches import sizes_to_offsets
from tripmart.llm.fm_index import FMIndex


def removed_positions(docs, ngram_size) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id, text in sorted(docs):
        ngrams = corpus.windows(corpus.split_words(text), ngram_size)
        match_starts = (start for start, ngram in enumerate(ngrams) if ngram in seen)
        removed[doc_id] = {
            position
            for start in match_starts
            for position in range(start, start + ngram_size)
        }
        seen.update(ngrams)
    return removed


def test_substring_removal_report_matches_brute_force(spark, tmp_path, small_dir):
    passage = corpus.words(120, 1)
    long_text = make_text(30_000, 2)
    synthetic_texts = [
        " ".join(passage * 2),
        " ".join(passage[:49]),
        "before\n" + "\t ".join(passage[5:55]) + " after",
        " ".join(passage).upper(),
        long_text,
        altered(long_text, 400, 1),
        "same " * 500,
        "same " * 50 + "end",
    ]
    docs = corpus.sample_documents(spark, small_dir)
    docs += corpus.with_doc_ids(synthetic_texts + corpus.EDGE_CASE_TEXTS, -100)
    removed = removed_positions(docs, 50)
    expected = []
    for doc_id, text in docs:
        words = corpus.split_words(text)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed[doc_id]
        )
        expected.append(
            (doc_id, len(words), len(removed[doc_id]), corpus.sha256(deduped_text))
        )
    data_dir = corpus.write_tables(tmp_path, documents=make_df(spark, docs))
    assert_rows(queries.substring_removal_report(spark, data_dir), expected)


def test_finds_all_repeated_spans_with_skewed_anchors(spark):
    docs = corpus.with_doc_ids(
        [" ".join(corpus.words(150, n, vocabulary=3)) for n in range(40)]
    )
    spans_df = substring_dedup.find_repeated_spans(
        make_df(spark, docs), min_words=8, shard_words=600
    )
    covered_positions = {
        row.document.doc_id: {
            position for span in row.spans for position in range(*span)
        }
        for row in spans_df.collect()
    }
    assert covered_positions == {
        doc_id: x for doc_id, x in removed_positions(docs, 8).items() if x
    }


def test_remove_repeated_spans_handles_duplicate_rows_and_tied_or_null_ids(spark):
    text = make_text(60, 1)
    unchanged = [(1, text), (1, text), (1, f"{text} more"), (None, text), (0, None)]
    docs_df = make_df(spark, unchanged + [(2, f" one\n{text}  two\n")] * 2)
    deduped_df = substring_dedup.remove_repeated_spans(docs_df)
    assert_rows(
        corpus.check_passthrough_and_collect(deduped_df, docs_df),
        unchanged + [(2, " one\ntwo\n")] * 2,
    )


def test_remove_repeated_spans_handles_empty_input(spark):
    assert substring_dedup.remove_repeated_spans(make_df(spark, [])).isEmpty()


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_equal_brute_force(seed):
    rng = Random(seed)

    def make_random_strings(count, alphabet):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(count)
        ]
        symbols = np.array([int(char) for char in "".join(texts)])
        owners = np.array([rng.randrange(-2, 5) for _ in texts])
        return list(zip(texts, owners, strict=True)), (
            symbols,
            sizes_to_offsets([*map(len, texts)]),
            owners,
        )

    (passages, index_args), (patterns, query_args) = make_random_strings(
        9, "0013"[: 1 + seed % 4]
    ), make_random_strings(9, "00123")

    def get_longest_match_length(text, max_owner):
        candidates = [passage for passage, owner in passages if owner <= max_owner]
        return sum(
            any(text[: n + 1] in x for x in candidates) for n in range(len(text))
        )

    expected = [
        get_longest_match_length(text[i:], max_owner)
        for text, max_owner in patterns
        for i in range(len(text))
    ]
    assert FMIndex(*index_args).matching_statistics(*query_args).tolist() == expected
