import re
from itertools import combinations
from random import Random

import pytest

from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import altered, make_df, make_text
from tests.measure import measured_work
from tripmart.llm import line_dedup, queries
from tripmart.sources.files import Folder
from tripmart.sources.scratch import get_checkpoint_root


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def brute_force(docs, min_percent=80):
    def normalize(line):
        return tuple(re.findall(r"[^\W_]+", line.lower()))

    first_seen = {}
    for doc_id, text in sorted(docs):
        for line_no, line in enumerate(text.split("\n")):
            first_seen.setdefault(normalize(line), (doc_id, line_no))
    first_seen.pop((), None)

    def is_similar(left, right):
        (_, left), (_, right) = left, right
        max_len = max(len(left), len(right))
        return 100 * (max_len - edit_distance(left, right)) >= min_percent * max_len

    components = corpus.brute_force_components(
        [(pos, line) for line, pos in first_seen.items()], is_similar
    )
    retained = {pos for pos, _ in components.values()}
    for doc_id, text in docs:
        lines = enumerate(text.split("\n"))
        yield doc_id, "\n".join(
            x for n, x in lines if (doc_id, n) in retained or not normalize(x)
        )


def test_deduplicated_texts_match_brute_force(spark, tmp_path):
    rng, lines = Random(1), [make_text(size, size) for size in (3, 12, 30, 31, 60)]
    for seed in range(250):
        lines.append(altered(rng.choice(lines[:25]), rng.randint(0, 3), seed))
    for seed in range(40):
        # Same words in a different order, so only edit distance can distinguish these lines.
        words = rng.choice(lines[2:4] + lines[255:]).split()
        start = rng.randrange(20)
        words[start : start + 8] = Random(seed).sample(words[start : start + 8], 8)
        lines.append(" ".join(words))
    lines += ["", "---", "---", "Über uns!", "  ÜBER,  uns"] * 3
    rng.shuffle(lines)
    docs = corpus.with_doc_ids(
        ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    )
    data_dir = corpus.write_tables(tmp_path, documents=make_df(spark, docs))
    deduped_df = queries.texts_without_repeated_lines(spark, data_dir)
    assert_rows(deduped_df.select("doc_id", "text"), brute_force(docs))


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = make_text(60_000, 1)
    unchanged = [
        (None, "shared line"),
        (5, None),
        (6, ""),
        (7, "\n \n"),
        (1, f"shared line\n{long_line}"),
    ]
    duplicate = (2, "Shared line.\nown words")
    docs = make_df(
        spark, [*unchanged, duplicate, duplicate, (3, altered(long_line, 2, 1) + "\n")]
    )
    deduped_df = line_dedup.remove_repeated_lines(docs, drop_emptied=True)
    assert_rows(
        corpus.check_passthrough_and_collect(deduped_df, docs),
        unchanged + [(2, "own words")] * 2,
    )


def test_handles_empty_table(spark):
    assert line_dedup.remove_repeated_lines(make_df(spark, [])).isEmpty()


def test_detects_duplicates_at_threshold_for_any_edit_position(spark):
    # Each synthetic pair has its own vocabulary, so it cannot match transitively via a third line.
    edits = [(10, positions) for positions in combinations(range(10), 2)]
    edits += [
        (size, range(start, size, 5)) for size in (5, 15, 40, 200) for start in range(5)
    ]
    texts, expected = [], []
    for size, positions in edits:
        for kind in ("changed", "dropped", "added", "beyond"):
            words = [f"p{len(texts)}w{i}" for i in range(size)]
            edited = [
                f"{word}x" if i in positions else word for i, word in enumerate(words)
            ]
            if kind in ("dropped", "added"):
                edited = [word for word in edited if word in words]
            if kind == "beyond":
                edited.append("more")
            pair = [
                " ".join(x)
                for x in ((edited, words) if kind == "added" else (words, edited))
            ]
            texts.append("\n".join(pair))
            expected.append(texts[-1] if kind == "beyond" else pair[0])
    deduped_df = line_dedup.remove_repeated_lines(
        make_df(spark, corpus.with_doc_ids(texts))
    )
    assert_rows(deduped_df.select("doc_id", "text"), corpus.with_doc_ids(expected))


@pytest.mark.parametrize("min_percent", [70, 80])
def test_matches_brute_force_with_small_vocabulary(spark, min_percent):
    rng = Random(min_percent)
    lines = [" ".join(rng.choices("abcd", k=rng.randint(1, 14))) for _ in range(200)]
    docs = corpus.with_doc_ids(lines)
    similarity = line_dedup.LineSimilarity(min_percent=min_percent)
    deduped_df = line_dedup.remove_repeated_lines(make_df(spark, docs), similarity)
    assert_rows(deduped_df.select("doc_id", "text"), brute_force(docs, min_percent))


def make_lines_with_shared_passage(
    num_lines, prefix_lengths, vocab_size, passage_length
):
    # Each synthetic line is a short random prefix followed by the same passage.
    rng = Random(num_lines)
    passage = [f"shared{i}" for i in range(passage_length)]
    prefixes = (
        rng.choices(range(vocab_size), k=rng.choice(prefix_lengths))
        for _ in range(num_lines)
    )
    return [
        " ".join([f"own{word}" for word in prefix] + passage) for prefix in prefixes
    ]


def test_does_not_shuffle_line_pairs_with_shared_passage(spark):
    docs = corpus.with_doc_ids(make_lines_with_shared_passage(600, [12], 10**6, 28))
    with measured_work(spark) as metrics:
        assert line_dedup.find_repeated_lines(make_df(spark, docs)).isEmpty()
    assert max(metrics.shuffled) < 2 * 600 * 40


def test_finds_non_hub_edges_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_TILE_LINES", 8)
    docs = corpus.with_doc_ids(make_lines_with_shared_passage(160, [5, 6, 7], 16, 12))
    deduped_df = line_dedup.remove_repeated_lines(make_df(spark, docs))
    assert_rows(deduped_df.select("doc_id", "text"), brute_force(docs))


def test_frees_unrelated_line_checkpoints_before_candidate_generation(
    spark, monkeypatch
):
    # Synthetic lines with no words in common.
    texts = [" ".join(f"l{line}w{i}" for i in range(500)) for line in range(200)]
    root = Folder(spark, get_checkpoint_root(spark))
    original_candidates = line_dedup._candidates
    disk_usage = []
    existing_paths = set(root.glob("*"))

    def spy_candidates(*args):
        disk_usage.append(sum(map(root.size, set(root.glob("*")) - existing_paths)))
        return original_candidates(*args)

    monkeypatch.setattr(line_dedup, "_candidates", spy_candidates)
    assert line_dedup.find_repeated_lines(
        make_df(spark, corpus.with_doc_ids(texts))
    ).isEmpty()
    assert max(disk_usage) < 200 * 500


def make_unrelated_lines_df(spark, num_lines, num_words):
    # Synthetic lines with no words in common.
    texts = [
        " ".join(f"l{line}w{i}" for i in range(num_words)) for line in range(num_lines)
    ]
    return make_df(spark, corpus.with_doc_ids(texts))


def test_stores_only_one_copy_of_line_tokens_on_disk(spark, monkeypatch):
    root = Folder(spark, get_checkpoint_root(spark))
    original_prefilter = line_dedup._screened
    disk_usage = []
    existing_paths = set(root.glob("*"))

    def spy_prefilter(*args):
        disk_usage.append(sum(map(root.size, set(root.glob("*")) - existing_paths)))
        return original_prefilter(*args)

    monkeypatch.setattr(line_dedup, "_screened", spy_prefilter)
    assert line_dedup.find_repeated_lines(
        make_unrelated_lines_df(spark, 200, 500)
    ).isEmpty()
    # Each word has 20 bits of entropy, so two copies would need at least five bytes per word.
    assert max(disk_usage) < 5 * 200 * 500


def test_removes_duplicates_with_broadcast_disabled(spark, no_broadcast):
    lines = [make_text(20, seed) for seed in range(40)]
    docs = corpus.with_doc_ids(
        [*lines, *lines[:30], *(altered(x, 2, 1) for x in lines[20:])] * 2
    )
    deduped_df = line_dedup.remove_repeated_lines(make_df(spark, docs).coalesce(1))
    assert_rows(deduped_df.select("doc_id", "text"), brute_force(docs))


def test_prefilter_shuffles_far_fewer_rows_than_word_count(spark):
    with measured_work(spark) as metrics:
        assert line_dedup.find_repeated_lines(
            make_unrelated_lines_df(spark, 200, 500)
        ).isEmpty()
    assert sum(metrics.shuffled) < 200 * 500 / 10


def test_skips_resolved_lines_in_later_hub_rounds(spark, monkeypatch):
    # Synthetic lines, each with a near-duplicate that differs in every tenth word.
    def make_line(line_id, suffix):
        return " ".join(f"l{line_id}w{i}{'' if i % 10 else suffix}" for i in range(50))

    original_links_to_hubs = line_dedup._links_to_hubs
    input_counts = []

    def spy_links_to_hubs(spokes, lines, similarity):
        input_counts.append(lines.count())
        return original_links_to_hubs(spokes, lines, similarity)

    monkeypatch.setattr(line_dedup, "_links_to_hubs", spy_links_to_hubs)
    docs = corpus.with_doc_ids(
        [f"{make_line(i, 'a')}\n{make_line(i, 'b')}" for i in range(20)]
    )
    duplicates_df = line_dedup.find_repeated_lines(make_df(spark, docs))
    assert_rows(
        duplicates_df.select("document.doc_id", "line_no"),
        [(doc_id, 1) for doc_id, _ in docs],
    )
    assert input_counts == [40, 0]
