from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import altered, make_df, make_text
from tripmart.llm import near_dedup, queries
from tripmart.llm.buckets import find_shared_buckets
from tripmart.llm.components import connected_components
from tripmart.llm.minhash import MinMaxHash
from tripmart.llm.workspace import Workspace
from tripmart.session import create_local_df


def brute_force(docs, shingle_size):
    def get_shingles(text):
        words = corpus.split_words(corpus.ascii_lower(text))
        return set(corpus.windows(words, min(shingle_size, len(words)) or 1))

    shingles = {doc_id: get_shingles(text) for doc_id, text in docs}

    def is_near_duplicate(left, right):
        overlap = len(shingles[left] & shingles[right])
        return overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )

    components = corpus.brute_force_components(list(shingles), is_near_duplicate)
    return [(doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles]


def test_near_duplicate_groups_match_brute_force(spark, tmp_path, small_dir):
    words = corpus.words(400, 1)
    long_text = make_text(80_000, 2)
    synthetic_texts = [
        *(" ".join(words[start : start + 93]) for start in range(0, 200, 10)),
        " ".join(words[201:294]),
        long_text,
        altered(long_text, 500, 1),
        *(
            "One two",
            "one\tTWO ",
            "two one",
            "É b c d",
            "é b c d",
            "a a a a a",
            "a a a a",
        ),
    ]
    docs = corpus.sample_documents(spark, small_dir)
    docs += corpus.with_doc_ids(synthetic_texts + corpus.EDGE_CASE_TEXTS * 2, 10**6)
    data_dir = corpus.write_tables(tmp_path, documents=make_df(spark, docs))
    expected = [(*row, row[0] == row[2]) for row in brute_force(docs, 4)]
    assert_rows(queries.near_duplicate_groups(spark, data_dir), expected)


def test_splitting_sparse_group_into_cells_preserves_components(spark):
    rng, texts = Random(1), [make_text(200, 1)]
    for seed in range(150):
        texts.append(altered(rng.choice(texts[:30]), rng.randint(1, 6), seed))
    rng.shuffle(texts)
    docs = corpus.with_doc_ids(texts)
    groups_df = near_dedup.group_near_duplicates(make_df(spark, docs), cell_documents=8)
    assert_rows(
        groups_df.select("document.doc_id", "n_shingles", "first.doc_id"),
        brute_force(docs, 5),
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = make_text(200, 1)
    other_text = make_text(200, 2)
    ungrouped_rows = [(None, text), (5, None), (6, None), (7, ""), (3, other_text)]
    docs_df = make_df(
        spark,
        [(3, text), (3, text), (4, text), (8, altered(text, 1, 1)), *ungrouped_rows],
    )
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert_rows(
        corpus.check_passthrough_and_collect(deduped_df, docs_df),
        [(3, text), *ungrouped_rows],
    )


def test_drop_near_duplicates_shuffles_each_join_side_once(spark, no_broadcast):
    deduped_df = near_dedup.drop_near_duplicates(
        make_df(spark, corpus.with_doc_ids(["a", "b", "a"]))
    )
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert_rows(deduped_df.select("doc_id"), [(0,), (1,)])


def test_drop_near_duplicates_handles_empty_input(spark):
    assert near_dedup.drop_near_duplicates(make_df(spark, [])).isEmpty()


def test_min_and_max_hashes_estimate_jaccard_similarity():
    hasher, matches = MinMaxHash(shingle_words=1), []
    for seed in range(100):
        words = [f"{seed}-{i}" for i in range(100)]
        texts = pa.array([" ".join(words[:90]), " ".join(words[10:])])
        matches.append(np.equal(*hasher.signatures(hasher.shingle_sets(texts))))
    min_max_match_rates = np.reshape(matches, (-1, 2)).mean(axis=0)
    assert min_max_match_rates == pytest.approx([0.8, 0.8], abs=0.015)
    assert np.reshape(matches, (-1, 6)).all(axis=1).mean() == pytest.approx(
        0.8**6, abs=0.025
    )


def test_connected_components_handles_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(60)] + [(1000, n) for n in range(500, 600)]
    with Workspace(spark, "test") as workspace:
        components_df = connected_components(
            create_local_df(spark, edges, "left long, right long"), workspace
        )
        sizes = components_df.groupBy("component").count().collect()
    assert sorted(size for _, size in sizes) == [61, 101]


def test_find_shared_buckets_keeps_hot_and_small_buckets_and_drops_singletons(spark):
    entries_df = spark.range(4000).selectExpr(
        "CASE WHEN id < 3000 THEN -1 WHEN id < 3100 THEN id DIV 2 ELSE id END bucket",
        "id node",
    )
    assert_rows(find_shared_buckets(entries_df), entries_df.filter("node < 3100"))
