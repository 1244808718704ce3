"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from random import Random

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import make_df
from tripmart.llm import boosting, pii, queries
from tripmart.llm.pii_examples import generate_synthetic_examples
from tripmart.session import create_local_df


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 13 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


DETERMINISTIC_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
}


def find_deterministic_spans(text) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in DETERMINISTIC_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(generate_synthetic_examples(spark))


def test_deterministic_spans_match_reference_regexes(spark, tmp_path, small_dir):
    parts = [
        *"@.-+ ()\n😀é0",
        "a@b.c",
        "x_y",
        "1.2.3.4",
        "255",
        "256",
        "000000000000001",
        "+1 555",
    ]
    parts += [
        "4111 1111 1111 1111",
        "378282246310005",
        "0100 123",
        "99999999999999999999",
    ]
    rng = Random(1)
    fuzz_texts = ["".join(rng.choices(parts, k=14)) for _ in range(1500)]
    docs = corpus.sample_documents(spark, small_dir)
    docs += corpus.with_doc_ids(fuzz_texts + corpus.EDGE_CASE_TEXTS, 10**6)
    data_dir = corpus.write_tables(tmp_path, documents=make_df(spark, docs))
    report_df = queries.personal_data_report(spark, data_dir)
    assert not corpus.uses_python_udf(report_df)

    rows = report_df.collect()
    spans_by_doc = {doc_id: find_deterministic_spans(text) for doc_id, text in docs}
    expected = [
        (
            doc_id,
            *(sum(kind in x for x in spans) for kind in DETERMINISTIC_RULES),
            corpus.sha256(",".join(spans)),
        )
        for doc_id, spans in spans_by_doc.items()
    ]
    assert_rows([row[:6] for row in rows], expected)
    assert all(
        set(spans_by_doc[row.doc_id]) <= set(row.spans.split(",")) for row in rows
    )


def test_model_has_high_precision_and_recall_on_unseen_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=99)
    true_spans = {
        (row.doc_id, span.start, span.end)
        for row in examples_df.collect()
        for span in row.spans
    }
    detections = [
        (row.document.doc_id, span)
        for row in pii.find_pii_spans(examples_df, model).collect()
        for span in row.spans
    ]
    detected_spans = {(doc_id, span.start, span.end) for doc_id, span in detections}
    model_spans = {
        (doc_id, span.start, span.end)
        for doc_id, span in detections
        if not span.certain
    }
    assert len(detected_spans & true_spans) >= 0.95 * len(true_spans)
    assert len(model_spans & true_spans) >= 0.95 * len(model_spans)


def test_redaction_depends_on_context(spark, model):
    redactions = {
        "😀 Please call 2025550143 today.": "😀 Please call # today.",
        "Your order 2025550143 has shipped.": None,
        "She was born on 1984-03-12 in town.": "She was born on # in town.",
        "It was published 1984-03-12 in town.": None,
        "Write to jane [at] example [dot] org or jane@example.org": "Write to # or #",
        "password: tr0ub4dor3\nFrom +1 (202) 555-0143.": "password: #\nFrom #.",
        "The meeting is at 10:30:15, see page 12.": None,
    }
    rows = [(7, text) for text in redactions] * 2 + [(None, None), (None, "")]
    docs_df = make_df(spark, rows)
    expected = [(doc_id, redactions.get(text) or text) for doc_id, text in rows]
    assert_rows(
        corpus.check_passthrough_and_collect(pii.redact(docs_df, model, "#"), docs_df),
        expected,
    )


def test_adversarial_input_does_not_cause_stack_overflow_or_quadratic_runtime(
    spark, model
):
    fragments = ["1", "1 ", "a", "a.", "+1", "1.", "a:", "a@", "x at "]
    texts = ["a@b" + fragment * 100_000 + "\n10.0.0.1" for fragment in fragments] + [
        "10.0.0.1, " * 20_000
    ]
    rows = pii.find_pii_spans(
        make_df(spark, corpus.with_doc_ids(texts)), model
    ).collect()
    last_span_ends = {
        row.document.doc_id: max(span.end for span in row.spans) for row in rows
    }
    assert last_span_ends == {
        doc_id: len(text.rstrip(", ")) for doc_id, text in enumerate(texts)
    }


def test_find_pii_spans_handles_empty_input(spark, model):
    assert pii.find_pii_spans(make_df(spark, []), model).isEmpty()


def test_compiled_trees_match_fitted_model_predictions(spark):
    features = np.random.default_rng(1).normal(size=(400, 2))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > -0.2)
    trees = boosting.fit_boosted_trees(("x", "y"), features, labels)
    assert np.mean((trees.log_odds(features) > 0) == labels) > 0.98
    features_df = create_local_df(spark, features.tolist(), "x double, y double")
    compiled_log_odds = [
        value for (value,) in features_df.select(trees.log_odds_column()).collect()
    ]
    assert compiled_log_odds == pytest.approx(trees.log_odds(features))
