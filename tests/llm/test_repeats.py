"""Tests for finding and removing maximal repeats against a brute-force substring search."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import pytest

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    sort_null_safe,
    generate_text,
)
from tillbook.llm import plans
from tillbook.llm.repeats import RepeatSearchConfig, find_repeats, remove_repeats
from tillbook.llm.suffix_array import LEFT_DIVERSE, Interval, scan_intervals


def reference_remove_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return (doc_id, size, removed spans, kept bytes) for each row. Assumes unique doc IDs."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], kept_bytes)
        )
    return results


def run_repeat_removal(docs_df, config: RepeatSearchConfig) -> list[tuple]:
    results = remove_repeats(docs_df, config).collect()
    return sort_null_safe(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in results
    )


def reference_maximal_repeats(rows: list[tuple], min_length: int) -> set[tuple]:
    """Return the length and all (doc_id, start) occurrences of each maximal repeat."""
    texts = {doc_id: text.encode() for doc_id, text in rows}
    substring_index = defaultdict(list)
    for doc_id, data in texts.items():
        for start in range(len(data)):
            for end in range(start + min_length, len(data) + 1):
                substring_index[data[start:end]].append((doc_id, start))

    def has_diverse_context(occurrences: list[tuple], offset: int) -> bool:
        def get_byte_or_sentinel(doc_id: int, pos: int) -> object:
            return (
                texts[doc_id][pos] if 0 <= pos < len(texts[doc_id]) else (doc_id, pos)
            )

        return (
            len(
                {
                    get_byte_or_sentinel(doc_id, start + offset)
                    for doc_id, start in occurrences
                }
            )
            > 1
        )

    return {
        (len(substring), tuple(sorted(occurrences)))
        for substring, occurrences in substring_index.items()
        if has_diverse_context(occurrences, -1)
        and has_diverse_context(occurrences, len(substring))
    }


def random_texts(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(n, "".join(rng.choices("aab", k=rng.randrange(70)))) for n in range(count)]


def test_finds_all_maximal_repeats_and_occurrences(spark, spread_out):
    rows = [*random_texts(1, 25), (30, "ab" * 30), (31, "é" * 20), (32, "é" * 20)]
    config = RepeatSearchConfig(min_length=9, max_nesting=1000, block_size=7, fan_in=5)
    groups = defaultdict(list)
    for row in (
        find_repeats(make_documents_df(spark, rows), config).occurrences().collect()
    ):
        groups[row.first, row.length].append((row.doc_id, row.start, row.is_origin))

    actual = [
        (key[1], tuple(occurrence[:2] for occurrence in sorted(group)))
        for key, group in groups.items()
    ]
    assert sorted(actual) == sorted(reference_maximal_repeats(rows, 9))
    for occurrences in groups.values():
        assert [occurrence for occurrence in occurrences if occurrence[2]] == [
            min(occurrences)
        ]


@pytest.mark.parametrize("length, nesting", [(1, 2), (7, 1), (20, 3)])
def test_nesting_limit_does_not_change_removed_spans(spark, length, nesting):
    base_text = generate_text(1, 40)
    rows = random_texts(length, 30) + [
        (40 + n, replace_words(base_text, n, 2)) for n in range(30)
    ]
    config = RepeatSearchConfig(length, nesting, block_size=50, fan_in=8)
    assert run_repeat_removal(make_documents_df(spark, rows), config) == sort_null_safe(
        reference_remove_repeats(rows, length)
    )


def test_handles_frequent_passage_periodic_text_and_edge_cases(spark, spread_out):
    passage = generate_text(2, 60)
    long_text = generate_text(3, 30_000)
    rows = [
        (n, f"{generate_text(100 + n, 20)} {passage} {generate_text(900 + n, 20)}")
        for n in range(300)
    ]
    rows += [(None, passage), (-5, None), (400, ""), (401, "x" * 99), (402, "x" * 100)]
    rows += [
        (403, "x" * 150_000),
        (404, "日本語の行\n" * 4000),
        (405, long_text),
        (406, long_text),
    ]
    rows += [(407, replace_words(long_text, 1, 50)), (408, "y" * 60), (409, "y" * 60)]
    config = RepeatSearchConfig(block_size=4096)
    assert run_repeat_removal(make_documents_df(spark, rows), config) == sort_null_safe(
        reference_remove_repeats(rows, 100)
    )


def test_long_repeat_forms_single_group(spark):
    text = generate_text(4, 20_000)
    repeats = find_repeats(
        make_documents_df(spark, [(1, text), (2, f"<{text}>"), (3, f"[{text}")])
    )
    actual = repeats.occurrences().select("length", "doc_id", "start").collect()
    assert sort_null_safe(actual) == [
        (len(text.encode()), *occurrence) for occurrence in [(1, 0), (2, 1), (3, 1)]
    ]


def test_duplicate_rows_count_as_one_document_and_shared_ids_keep_one_copy(spark):
    unique_text = generate_text(5, 40)
    shared_text = generate_text(6, 40)
    rows = [
        (1, unique_text),
        (1, unique_text),
        (2, shared_text + "!"),
        (2, shared_text + "?"),
    ]
    first, second, *shared_id_rows = run_repeat_removal(
        make_documents_df(spark, rows), RepeatSearchConfig()
    )
    assert first == second == (1, len(unique_text.encode()), [], unique_text.encode())
    assert sorted(len(kept_bytes) for *_, kept_bytes in shared_id_rows) == [
        1,
        len(shared_text.encode()) + 1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_repeat_removal(make_documents_df(spark, []), RepeatSearchConfig()) == []


@pytest.mark.parametrize("seed", range(20))
def test_blockwise_scan_matches_single_scan(seed):
    rng = random.Random(seed)
    lengths = [0, *rng.choices([0, 3, 4, 5, 5, 8], k=60), 0]
    leaves = [
        Interval(
            rank, rank, length, rng.choice([7, 7, 7, 8, LEFT_DIVERSE]), (rng.random(),)
        )
        for rank, length in enumerate(lengths)
    ]
    expected, actual = scan_intervals(leaves)[0], []
    for block_size in (3, 12, 100):
        blocks = [
            list(block)
            for _, block in groupby(leaves, lambda leaf: leaf.first // block_size)
        ]
        scans = list(map(scan_intervals, blocks))
        actual += [repeat for repeats, _ in scans for repeat in repeats]
        leaves = [leaf for _, unresolved in scans for leaf in unresolved]
    assert sorted(actual) == sorted(expected)


def test_sample_corpus_matches_reference(spark, data_folder):
    rows = (
        plans.read_table(spark, data_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_remove_repeats(rows, 100)
    ]
    assert sort_null_safe(
        plans.repeated_passages(spark, data_folder).collect()
    ) == sort_null_safe(expected)
