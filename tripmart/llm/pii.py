"""PII detection and redaction using candidate generators and boosted trees.

Well-formed e-mail addresses, IP addresses, card numbers and international phone numbers are marked
``certain``. Looser generators produce additional, possibly overlapping candidate spans. Boosted
trees score those by format and context, and a calibrated threshold per kind selects them. The trees
are fitted on a bounded sample and compiled to SQL, so the corpus is processed in one scan using
only built-in functions, and only candidates are shuffled.

Edge cases: null text is treated as empty and has no spans; redaction leaves it null. Rows with the
same ``doc_id`` and text are reported once and redacted identically, and a null ``doc_id`` is treated
like any other id. A selected span nested in another is dropped unless it is certain; for identical
ranges, the highest probability wins. Empty input returns no rows. Runtime is linear in text length.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    desc,
    exists,
    exp,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tripmart.llm.boosting import (
    BoostedTrees,
    best_threshold,
    fit_boosted_trees,
    fit_calibration,
)
from tripmart.llm.crf import sigmoid
from tripmart.llm.documents import document_key, apply_text_edits
from tripmart.llm.expressions import let
from tripmart.llm.pii_candidates import KINDS, generate_candidate_spans, span_features
from tripmart.llm.spans import merge_spans

# One in every N examples is held out from training and used for calibration.
_CALIBRATION_STRIDE = 3


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with a linear log-odds calibration and a decision threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self) -> Column:
        return 1 / (
            1 + exp(-(self.trees.log_odds_column() * self.slope + self.intercept))
        )

    def threshold(self, kind: Column) -> Column:
        return create_map(*(lit(x) for item in self.thresholds.items() for x in item))[
            kind
        ]


def _is_covered(span: Column) -> Column:
    """Check whether the candidate has the same kind as a ground-truth span and fully covers it."""
    is_contained = (span["start"] >= col("start")) & (span["end"] <= col("end"))
    return (span["kind"] == col("kind")) & is_contained


def fit_span_model(
    examples: DataFrame, max_candidates: int = 50_000, false_negative_cost: float = 2.0
) -> SpanModel:
    """Fit the model on documents labelled with ``spans``, an array of (kind, start, end).

    Samples at most ``max_candidates`` candidates in hash order. When tuning thresholds, one false
    negative costs as much as ``false_negative_cost`` false positives.
    """
    features = span_features()
    ground_truth = examples.select(document_key().alias("document"), "spans")
    label = coalesce(exists("spans", _is_covered), lit(False))
    is_held_out = xxhash64("document") % _CALIBRATION_STRIDE == 0
    sample = (
        generate_candidate_spans(examples)
        .filter(col("kind").isNotNull() & col("certain").isNull())
        .join(ground_truth, "document")
        .orderBy(xxhash64("document", "generator", "start"))
        .limit(max_candidates)
        .select(label, is_held_out, *features.values())
    )
    matrix = np.array(sample.collect(), float).reshape(-1, 2 + len(features))
    labels, holdout_mask, values = matrix[:, 0] > 0, matrix[:, 1] > 0, matrix[:, 2:]

    trees = fit_boosted_trees(
        tuple(features), values[~holdout_mask], labels[~holdout_mask]
    )
    labels, values = labels[holdout_mask], values[holdout_mask]
    slope, intercept = fit_calibration(trees.log_odds(values), labels)
    probs = sigmoid(trees.log_odds(values) * slope + intercept)
    kind_masks = {
        kind: values[:, trees.names.index(f"is_{kind}")] > 0 for kind in KINDS
    }
    thresholds = {
        k: best_threshold(probs[x], labels[x], false_negative_cost)
        for k, x in kind_masks.items()
    }
    return SpanModel(trees, slope, intercept, thresholds)


def find_pii_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each ``document`` with its ``spans`` (kind, start, end, certain, probability).

    Spans are sorted by kind, in ``KINDS`` order, and then by position.
    """
    certain = col("certain")
    probability = col("probability")
    scored = (
        generate_candidate_spans(docs)
        .withColumns(span_features())
        .withColumn(
            "probability", coalesce(certain.cast("double"), model.probability())
        )
        .select(
            "document", "kind", "start", "end", certain.eqNullSafe(True), "probability"
        )
        .toDF("document", "kind", "start", "end", "certain", "probability")
    )
    is_selected = probability >= model.threshold(col("kind"))
    span_window = Window.partitionBy("document").orderBy(
        "start", desc("end"), desc("certain"), desc("probability"), "kind"
    )
    preceding_rows = span_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_max_end = coalesce(
        F.max(when(is_selected, col("end"))).over(preceding_rows), lit(0)
    )
    span = struct("kind", "start", "end", "certain", "probability").alias("span")
    ranked = struct(array_position(lit(list(KINDS)), col("kind")), span)
    return (
        scored.withColumn(
            "ranked",
            when(certain | (is_selected & (col("end") > prev_max_end)), ranked),
        )
        .groupBy("document")
        .agg(sort_array(collect_list("ranked"))["span"].alias("spans"))
    )


def redact(
    docs: DataFrame, model: SpanModel, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Return all rows, with each merged PII span replaced by ``placeholder``."""

    def replace_spans(text: Column, spans: Column) -> Column:
        def extract_non_pii_segments(characters: Column) -> Column:
            starts = concat(array(lit(0)), spans["end"])
            ends = concat(spans["start"], array(size(characters)))
            return zip_with(
                starts,
                ends,
                lambda a, b: concat_ws("", F.slice(characters, a + 1, b - a)),
            )

        return concat_ws(placeholder, let(split(text, ""), extract_non_pii_segments))

    spans = find_pii_spans(docs, model).select("document", inline("spans"))
    return apply_text_edits(
        docs, merge_spans(spans).withColumnRenamed("spans", "edit"), replace_spans
    )
