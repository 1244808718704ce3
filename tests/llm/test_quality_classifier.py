import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import make_df
from tripmart.llm import quality_classifier, queries
from tripmart.llm.crf import LinearChainCRF
from tripmart.llm.queries import read_table

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    tables = read_table(spark, medium_dir), read_table(spark, medium_dir, "labels")
    return quality_classifier.fit_quality_model(*tables)


def test_crf_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8, 3))
    offsets = np.array([0, 5, 5, 6, 8])
    crf = LinearChainCRF(rng.normal(size=3), 0.7)
    labels = rng.integers(0, 2, 8)

    def compute_feature_counts(labelling):
        same_label_pairs = sum(
            labelling[i] == labelling[i + 1] for i in (0, 1, 2, 3, 6)
        )
        return np.append(labelling @ features, same_label_pairs)

    labellings = np.array(list(product((0, 1), repeat=8)))
    all_counts = np.array(
        [compute_feature_counts(labelling) for labelling in labellings]
    )
    probabilities = np.exp(all_counts @ np.append(crf.weights, crf.coupling))
    probabilities /= probabilities.sum()
    assert crf.marginals(features, offsets) == pytest.approx(probabilities @ labellings)
    expected = compute_feature_counts(labels) - probabilities @ all_counts
    assert crf.gradient(features, offsets, labels) == pytest.approx(expected)


def test_model_has_high_per_class_recall_on_held_out_documents(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir)
    rows = scores_df.join(read_table(spark, medium_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality
            for row in rows
            if row.held_out and row.quality == quality
        ]
        assert np.mean(is_correct) >= 0.9


def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, small_dir, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    data_dir = corpus.write_tables(
        tmp_path,
        documents=read_table(spark, small_dir).select("doc_id", "text").repartition(3),
        labels=read_table(spark, small_dir, "labels").withColumn(
            "quality", flipped_label
        ),
    )
    assert_rows(
        queries.quality_scores(spark, data_dir),
        queries.quality_scores(spark, small_dir),
    )


def test_flags_low_quality_lines_in_good_document(spark, medium_dir, model):
    labelled_df = read_table(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    good_rows = labelled_df.filter("quality = 1").orderBy("doc_id").limit(20).collect()
    lines = [
        line for row in good_rows for line in row.text.split("\n") if len(line) > 200
    ][:6]
    lines[2:4] = [line.replace(" ", "### ") for line in lines[2:4]]
    docs_df = make_df(spark, [(1, "\n" + "\n".join(lines))])
    (scored_row,) = quality_classifier.score_documents(docs_df, model).collect()
    assert scored_row.bad_lines == [3, 4] and 0.2 < scored_row.score < 0.9


def test_edge_case_scores_do_not_depend_on_partitioning(spark, model):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.make_text(100_000, 1),
        "A line.\n" * 20_000,
    ]
    rows = corpus.with_doc_ids(texts) + [(None, "x"), (None, "x")]
    docs_df = make_df(spark, rows)
    baseline_rows = quality_classifier.score_documents(
        docs_df.coalesce(1), model
    ).collect()
    assert len(baseline_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in baseline_rows
    )
    assert [row.score for row in baseline_rows[:4]] == [0, 0, 0, 0]
    assert_rows(
        quality_classifier.score_documents(docs_df.repartition(8, "doc_id"), model),
        baseline_rows,
    )


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs_df = make_df(spark, [(1, "some words"), (2, "more")])
    labels_df = make_df(spark, [(1, None), (None, 1), (2, 7), (3, 1)], LABELS_SCHEMA)
    untrained_model = quality_classifier.fit_quality_model(docs_df, labels_df)
    assert {
        row.score
        for row in quality_classifier.score_documents(
            docs_df, untrained_model
        ).collect()
    } == {0.5}
    assert quality_classifier.score_documents(
        make_df(spark, []), untrained_model
    ).isEmpty()
