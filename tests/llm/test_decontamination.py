import re

import pytest

from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import make_df, make_text
from tripmart.llm import decontamination, queries

BENCHMARK_SCHEMA = "item_id long, text string"
LONG, OTHER = make_text(25, 1), make_text(12, 2)
BENCHMARK = [
    (9, LONG),
    (10, LONG),
    (11, OTHER),
    (12, "Très Short-item"),
    (13, "?!"),
    (14, None),
]


def brute_force(docs, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))

    ngram_index = {}
    for item_id, text in items:
        for ngram in corpus.windows(tokenize(text), min(len(tokenize(text)), 10) or 1):
            ngram_index.setdefault(ngram, set()).add(str(item_id))
    for doc_id, text in docs:
        matched_positions, item_ids = set(), set()
        for n in set(map(len, ngram_index)):
            for start, ngram in enumerate(corpus.windows(tokenize(text), n)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + n))
                    item_ids.update(ngram_index[ngram])
        digest = corpus.sha256(",".join(sorted(item_ids)))
        yield doc_id, len(tokenize(text)), len(matched_positions), len(
            item_ids
        ), digest, bool(matched_positions)


@pytest.mark.parametrize("settings", ["spark", "no_broadcast"])
def test_report_matches_brute_force(spark, tmp_path, small_dir, request, settings):
    request.getfixturevalue(settings)
    injected_texts = [
        LONG.upper().replace(" ", ",\n_"),
        " ".join(LONG.split()[:9]),
        " ".join(LONG.split()[3:13]) + " gap " + OTHER,
        "très short item",
        "TRÈS SHORT ITEM",
        make_text(60_000, 3) + " " + OTHER,
        (OTHER + " ") * 300,
    ]
    docs = corpus.sample_documents(spark, small_dir)
    docs += corpus.with_doc_ids(injected_texts + corpus.EDGE_CASE_TEXTS, 10**6)
    sample_items = spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()
    items = BENCHMARK + [(row.item_id + 100, row.text) for row in sample_items]
    data_dir = corpus.write_tables(
        tmp_path,
        documents=make_df(spark, docs),
        benchmark=make_df(spark, items, BENCHMARK_SCHEMA),
    )
    report_df = queries.contamination_report(spark, data_dir)
    assert not corpus.uses_python_udf(report_df)
    assert_rows(report_df, brute_force(docs, items))


def test_removes_documents_and_spans_with_null_or_duplicate_ids(spark):
    contaminated = f"  Before, {OTHER.title()}! After."
    rows = [
        (1, contaminated),
        (1, contaminated),
        (1, "clean"),
        (None, contaminated),
        (None, "clean"),
        (2, None),
    ]
    docs = make_df(spark, rows)
    items = make_df(spark, [(None, OTHER)], BENCHMARK_SCHEMA)

    filtered_df = decontamination.drop_contaminated_documents(docs, items)
    assert_rows(
        corpus.check_passthrough_and_collect(filtered_df, docs),
        [row for row in rows if row[1] != contaminated],
    )
    cleaned_df = decontamination.remove_contaminated_spans(docs, items)
    expected = [
        (doc_id, "  Before, After." if text == contaminated else text)
        for doc_id, text in rows
    ]
    assert_rows(corpus.check_passthrough_and_collect(cleaned_df, docs), expected)
    results = decontamination.find_contamination(docs, items).collect()
    assert len(results) == 5 and not any(row.item_ids for row in results)


def test_handles_empty_tables(spark):
    docs = make_df(spark, [(1, LONG)])
    items = make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    assert decontamination.find_contamination(make_df(spark, []), items).isEmpty()
    assert (
        decontamination.drop_contaminated_documents(
            docs, make_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
