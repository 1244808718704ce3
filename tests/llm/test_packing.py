import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import make_df, make_text
from tripmart.llm import packing, queries, tokens

TRICKY = ["It's<|endoftext|>O'Clock <|ENDOFTEXT|>", "e ́é 12,5\x85x\x1cy", "A. a, A.,"]


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer_path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [x or "" for x in texts], False, False
    )
    return [encoding.ids for encoding in encodings]


def test_packed_pieces_match_tokenizer_ids_and_fill_sequences(
    spark, tmp_path, small_dir
):
    docs = corpus.sample_documents(spark, small_dir)
    boundary_texts = ["a " * 2047, "a " * 2048, make_text(40_000, 1)]
    docs += corpus.with_doc_ids(TRICKY + boundary_texts + corpus.EDGE_CASE_TEXTS, 10**6)
    docs += [(None, "no id"), (None, "no id"), docs[0]]
    data_dir = corpus.write_tables(tmp_path, documents=make_df(spark, docs))
    rows = queries.packed_pieces(spark, data_dir).collect()

    expected = []
    for (doc_id, _), ids in zip(
        docs, reference_token_ids(tokenizer_file(), [x for _, x in docs]), strict=True
    ):
        for piece_index, start in enumerate(range(0, len(ids) + 1, 2048)):
            piece_tokens = np.array([*ids, 0][start : start + 2048], "<u4")
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    assert_rows([row[:5] for row in rows], expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 2048


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_best_fit_packer_matches_linear_search_of_open_bins(limit):
    packer, free_capacities, rng = packing.BestFitPacker(100, limit), [], Random(limit)
    for size in (rng.randint(1, 100) for _ in range(2000)):
        best_fit = min((x for x in free_capacities if x >= size), default=100)
        if best_fit < 100:
            free_capacities.remove(best_fit)
        elif len(free_capacities) == limit and size < 100:
            free_capacities.remove(min(free_capacities))
        free_capacities += [best_fit - size] * (best_fit > size)
        assert packer.place(size)[1] == 100 - best_fit


def test_small_word_cache_does_not_change_token_ids():
    encoder = tokens.WordEncoder(
        Path(tokenizer_file()).read_text(encoding="utf-8"), max_words=40
    )
    for seed in range(8):
        texts = [" ".join(corpus.words(200, seed, vocabulary=90)), None, *TRICKY]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [text_tokens.tolist() for text_tokens in np.split(ids, offsets[1:-1])]
        assert actual == reference_token_ids(tokenizer_file(), texts)


def test_packing_round_trips_with_byte_level_tokenizer(spark):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    texts = [make_text(n, n) + "\n " for n in range(12)]
    pieces_df = tokens.split_into_pieces(
        make_df(spark, corpus.with_doc_ids(texts)), tokenizer_path, 64, end_id=50256
    )
    unpacked = []
    for row in packing.assemble_sequences(packing.pack_pieces(pieces_df, 64)).collect():
        unpacked += np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
    expected = [[*ids, 50256] for ids in reference_token_ids(tokenizer_path, texts)]
    assert sorted(piece.tolist() for piece in unpacked) == sorted(expected)


@pytest.mark.parametrize(("words", "tasks"), [(10, 1), (5_000_000, 3)])
def test_partition_count_scales_with_document_size(spark, words, tasks):
    docs_df = spark.range(3, numPartitions=3).selectExpr(
        "id doc_id", f"repeat(id || ' ', {words}) text"
    )
    assert (
        packing.pack_documents(docs_df, tokenizer_file()).rdd.getNumPartitions()
        == tasks
    )


def test_packing_handles_empty_input_and_rejects_invalid_sizes(spark):
    assert packing.pack_documents(make_df(spark, []), tokenizer_file()).isEmpty()
    for size in (None, 0, 11):
        with pytest.raises(ValueError):
            packing.BestFitPacker(10, 2).place(size)
