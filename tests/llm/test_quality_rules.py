from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import make_df, make_text
from tripmart.llm import quality_rules, queries
from tripmart.session import create_local_df

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def brute_force(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = corpus.windows(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, x in enumerate(trigrams)
        if trigram_counts[x] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def test_quality_metrics_match_brute_force(spark, tmp_path, small_dir):
    synthetic_texts = [
        "a a a",
        "a a a a",
        "a b\na b\n a b\n \n \na b\r",
        make_text(49, 1),
        make_text(50, 1),
        f"{make_text(25, 2)} {make_text(50, 3)} {make_text(25, 2)}",
        f"{make_text(25, 2)} {make_text(49, 3)} {make_text(25, 2)}",
        " ".join(corpus.words(150_000, 4, vocabulary=80)),
    ]
    docs = corpus.sample_documents(spark, small_dir)
    docs += corpus.with_doc_ids(synthetic_texts + corpus.EDGE_CASE_TEXTS, 10**6)
    docs_df = make_df(
        spark, [(*row, f"host{row[0] % 7}") for row in docs], DOCS_WITH_SOURCE_SCHEMA
    )
    result_df = queries.quality_verdicts(
        spark, corpus.write_tables(tmp_path, documents=docs_df)
    )
    rows = result_df.collect()
    assert_rows(
        [row[:7] for row in rows],
        [(doc_id, *brute_force(text)) for doc_id, text in docs],
    )
    assert not any(row.kept for row in rows if row.base_failed)


def test_filter_drops_low_quality_host_but_keeps_host_with_small_sample(spark):
    good_text = make_text(80, 1)
    bad_text = "too short"
    host_counts = {f"site{i}": (40 - i % 9, i % 9) for i in range(40)}
    host_counts |= {"farm": (3, 57), "unlucky": (1, 2), None: (1, 30)}
    rows = [
        (None, x, host)
        for host, (n_good, n_bad) in host_counts.items()
        for x in [good_text] * n_good + [bad_text] * n_bad
    ]
    docs_df = make_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA)

    filtered_df = quality_rules.filter_by_quality(docs_df)
    assert {
        text for _, text in corpus.check_passthrough_and_collect(filtered_df, docs_df)
    } == {good_text}
    retained_counts = Counter(row.source for row in filtered_df.collect())
    assert retained_counts == {
        host: n_good for host, (n_good, _) in host_counts.items() if host != "farm"
    }


def test_reports_failed_rules_by_name(spark):
    texts_by_rule = {
        "": make_text(60, 1),
        "too_short": None,
        "repetitive": "buy now " * 40,
        "symbols": make_text(60, 2).replace(" ", "### "),
        "shouting": make_text(60, 4).upper().replace(" ", "!! "),
        "duplicate_lines": make_text(200, 3) + "\nHome" * 4,
    }
    docs_df = make_df(
        spark,
        [(1, text, rule) for rule, text in texts_by_rule.items()],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    rows = quality_rules.evaluate_documents(docs_df).collect()
    assert {row.host: ",".join(row.failed_rules) for row in rows} == {
        rule: rule for rule in texts_by_rule
    }


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(1)
    host_sizes = rng.integers(1, 200, 3000)
    failures = rng.binomial(host_sizes, rng.beta(2, 8, len(host_sizes)))
    counts = zip(host_sizes.tolist(), failures.tolist(), strict=True)
    prior = quality_rules.fit_prior(
        create_local_df(spark, counts, "documents long, failures long")
    )
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.1)


def test_filter_by_quality_handles_empty_input(spark):
    assert quality_rules.filter_by_quality(
        make_df(spark, [], DOCS_WITH_SOURCE_SCHEMA)
    ).isEmpty()
