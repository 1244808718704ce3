"""Rule-based quality filtering of documents and their source hosts.

Every document is checked against five rules. Failures are then aggregated per host, and each host's
failure rate is shrunk towards the corpus rate using a beta prior fitted to all hosts. As a result,
a mostly low-quality host has all its documents dropped, while a small host is not rejected for two
bad pages. Texts are scanned once, using only built-in functions.

Edge cases: null text has no words and fails as too short. Documents without a host are evaluated
on the rules alone. Every row is evaluated and counts towards its host, including duplicates and
rows with a null ``doc_id``. Empty input returns an empty result. Runtime per text is O(n log n).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tripmart.llm.documents import document_key, drop_documents
from tripmart.llm.expressions import let, index_range, text_or_empty
from tripmart.llm.workspace import stored
from tripmart.operators.joins import Lookup

# In Java regexes, whitespace is the space character and control characters 9 to 13.
_WORD = r"\S+"
_SYMBOL = "[#*$%&|<>]"
_REPEATED_MARKS = "[!?]{2,}+"
_REPEAT_WINDOW = 3
_LOW_32_MASK = 2**32 - 1
# Bounds on intra-host correlation, which keep the prior's weight between 1 and a million documents.
_MIN_CORRELATION, _MAX_CORRELATION = 1e-6, 0.5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for documents and hosts. A value equal to its threshold passes.

    ``max_outbursts_per_100_words`` limits runs of exclamation or question marks (``!!``, ``?!``).

    A host is rejected if its smoothed failure rate exceeds ``max_host_failure_rate`` and is also
    more than ``max_host_excess`` above the corpus-wide rate.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_outbursts_per_100_words: int = 10
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5
    max_host_excess: float = 0.1


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterized by mean and weight (a document pseudo-count)."""

    mean: float
    weight: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.weight) / (documents + self.weight)


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, idx: (key(item) == key(get(sorted_items, idx - 1)))
            | (key(item) == key(get(sorted_items, idx + 1))),
        )

    return let(sort_array(items), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting numbers is far cheaper than sorting strings, so each n-gram is first packed into a long
    (32 hash bits and its start index). Only n-grams with matching hashes are compared exactly.
    """

    def get_ngram(start: Column) -> Column:
        return concat_ws(" ", F.slice(words, start + 1, _REPEAT_WINDOW))

    packed = transform(
        index_range(F.size(words) - (_REPEAT_WINDOW - 1)),
        lambda start: shiftleft(xxhash64(get_ngram(start)), 32).bitwiseOR(start),
    )
    candidate_starts = transform(
        _filter_duplicate_items(packed, lambda item: shiftright(item, 32)),
        lambda item: item.bitwiseAND(_LOW_32_MASK).cast("int"),
    )
    ngrams = transform(
        candidate_starts,
        lambda idx: struct(get_ngram(idx).alias("words"), idx.alias("at")),
    )
    covered_positions = transform(
        _filter_duplicate_items(ngrams, lambda item: item["words"]),
        lambda item: array(*(item["at"] + offset for offset in range(_REPEAT_WINDOW))),
    )
    return F.size(array_distinct(flatten(covered_positions)))


def text_statistics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. ``text`` must not be null."""

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_outbursts": regexp_count(text, lit(_REPEATED_MARKS)),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _failed_rules(rules: QualityThresholds) -> Column:
    def exceeds_percent(count_col: str, total_col: str, percent: int) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    violations = {
        "too_short": col("n_words") < rules.min_words,
        "repetitive": exceeds_percent(
            "n_repeat_words", "n_words", rules.max_repeat_word_percent
        ),
        "symbols": exceeds_percent(
            "n_symbols", "n_words", rules.max_symbols_per_100_words
        ),
        "shouting": exceeds_percent(
            "n_outbursts", "n_words", rules.max_outbursts_per_100_words
        ),
        "duplicate_lines": exceeds_percent(
            "n_dup_lines", "n_lines", rules.max_duplicate_line_percent
        ),
    }
    return array_compact(
        array(*(when(cond, name) for name, cond in violations.items()))
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit the prior to per-host ``documents`` and ``failures`` by beta-binomial method of moments."""
    size = col("documents").cast("double")
    failures = col("failures").cast("double")
    num_hosts, total_docs, total_failures, squared_sizes, squared_rates = (
        host_counts.agg(
            count("*"),
            F.sum(size),
            F.sum(failures),
            F.sum(size**2),
            F.sum(failures**2 / size),
        ).first()
    )
    if not num_hosts:
        return BetaPrior(0.0, 1.0)
    mean = total_failures / total_docs
    variance = mean * (1 - mean)
    overdispersion = squared_rates - total_docs * mean**2 - variance * (num_hosts - 1)
    max_overdispersion = variance * (
        total_docs - squared_sizes / total_docs - (num_hosts - 1)
    )
    correlation = overdispersion / max_overdispersion if max_overdispersion > 0 else 0.0
    return BetaPrior(
        mean, 1 / min(max(correlation, _MIN_CORRELATION), _MAX_CORRELATION) - 1
    )


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute the smoothed failure rate and rejection flag per ``host`` from ``failed_rules``."""
    host_counts = (
        rule_results.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(F.size("failed_rules") > 0).alias("failures"),
        )
    )
    prior = fit_prior(host_counts)
    rate = prior.shrink(col("failures"), col("documents"))
    threshold = max(rules.max_host_failure_rate, prior.mean + rules.max_host_excess)
    return host_counts.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate > threshold).alias("host_rejected"),
    )


def evaluate_documents(
    docs: DataFrame,
    host_col: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``document`` key, counts, ``failed_rules``, host result and ``kept`` flag."""
    doc_stats = docs.select(
        document_key(host_col).alias("document"),
        col(host_col).alias("host"),
        inline(array(text_statistics(text_or_empty()))),
    )
    rule_results = stored(doc_stats, "text-statistics").withColumn(
        "failed_rules", _failed_rules(rules)
    )
    joined = Lookup.measured(evaluate_hosts(rule_results, rules)).join(
        rule_results, ["host"]
    )
    host_rejected = coalesce("host_rejected", lit(False))
    return joined.withColumns(
        {
            "host_rejected": host_rejected,
            "kept": (F.size("failed_rules") == 0) & ~host_rejected,
        }
    )


def filter_by_quality(
    docs: DataFrame,
    host_col: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass all rules and whose host is not rejected."""
    return drop_documents(
        docs, evaluate_documents(docs, host_col, rules).filter(~col("kept")), host_col
    )
