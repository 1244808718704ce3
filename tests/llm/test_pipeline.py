import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import make_df, make_text
from tripmart.llm.queries import TOKENIZER_FILE
from tripmart.llm.workspace import stored

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_texts = [make_text(120, seed) for seed in range(20)]
    benchmark_text = make_text(15, 99)
    footer = "\nAll rights."
    texts = dict(enumerate(text + footer for text in clean_texts)) | {
        100: "too short",
        101: None,
        200: clean_texts[0].upper(),
        300: clean_texts[1].replace(" ", "\n", 60),
        400: f"{make_text(60, 50)} {benchmark_text} {make_text(60, 51)}",
    }
    rows = [(doc_id, text, None, len(text or "")) for doc_id, text in texts.items()]
    source_df = docs_df = make_df(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA)
    data_dir = corpus.write_tables(
        tmp_path, benchmark=make_df(spark, [(1, benchmark_text)], BENCHMARK_SCHEMA)
    )

    remaining_ids, dropped_by_stage = set(texts), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        output_texts = dict(corpus.check_passthrough_and_collect(docs_df, source_df))
        dropped_by_stage.append(remaining_ids - set(output_texts))
        remaining_ids = set(output_texts)
    assert dropped_by_stage == [{100, 101}, {200}, {300}, {400}]
    assert output_texts == dict(enumerate([clean_texts[0] + footer, *clean_texts[1:]]))
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())
    packed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(20))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    tables = {
        "documents": make_df(spark, [], DOCUMENTS_SCHEMA),
        "benchmark": make_df(spark, [], BENCHMARK_SCHEMA),
    }
    assert corpus_pipeline.run(spark, corpus.write_tables(tmp_path, **tables)).isEmpty()


def test_cli_resumes_after_failure_and_writes_token_ids(
    spark, tmp_path, monkeypatch, capsys
):
    docs_df = make_df(
        spark,
        [(1, make_text(60, 1), "site", 0), (2, "too short", "site", 0)],
        DOCUMENTS_SCHEMA,
    )
    data_dir = corpus.write_tables(
        tmp_path, documents=docs_df, benchmark=make_df(spark, [], BENCHMARK_SCHEMA)
    )
    output_dir = tmp_path / "output"
    with monkeypatch.context() as patch, pytest.raises(FileNotFoundError):
        patch.setenv("TOKENIZER_DIR", data_dir)
        corpus_pipeline.main([data_dir, str(output_dir)])
    first_run_files = set(output_dir.glob("*/*.parquet"))

    corpus_pipeline.main([data_dir, str(output_dir)])
    assert {
        file.parent.name
        for file in set(output_dir.glob("*/*.parquet")) ^ first_run_files
    } == {"sequences"}
    assert "documents: 2 rows\nquality_rules: 1 rows\n" in capsys.readouterr().out
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected_ids = [
        *tokenizer.encode(make_text(60, 1), add_special_tokens=False).ids,
        0,
    ]
    (sequence,) = spark.read.parquet(str(output_dir / "sequences")).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected_ids
    assert (sequence.doc_ids, sequence.lengths) == ([1], [len(expected_ids)])
