"""Test greedy string tiling against a brute-force reference. Benchmark items are synthetic."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    sort_null_safe,
    generate_text,
    table,
)
from tillbook.llm.decontamination import drop_contaminated, find_contamination
from tillbook.llm.tiling import find_greedy_tiles

TOKENS = st.lists(st.integers(1, 3), max_size=40)
QUESTION_PREFIX = "which of the following statements is true of"
BENCHMARK_ITEMS = [(i, f"{QUESTION_PREFIX} {generate_text(i, 22)}") for i in range(12)]
BENCHMARK_ITEMS += [
    (40, BENCHMARK_ITEMS[0][1].upper()),
    (41, None),
    (42, "too short"),
    (None, generate_text(43, 20)),
]
BENCHMARK_ITEMS += [(44, "name the longest river")]


def brute_force_tiles(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    item = [*item, None]
    text = [*text, None]
    tiles = []
    while True:
        best = (0, 0, min_match - 1)
        for i in range(len(item)):
            for j in range(len(text)):
                length = 0
                while (
                    item[i + length] is not None
                    and item[i + length] == text[j + length]
                ):
                    length += 1
                best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        item[i : i + length] = text[j : j + length] = [None] * length


@given(TOKENS, TOKENS, st.integers(1, 4))
@settings(deadline=None, database=None, max_examples=300)
def test_running_karp_rabin_tiles_match_brute_force(item, text, min_match):
    actual = find_greedy_tiles(
        np.array(item, np.int64), np.array(text, np.int64), min_match
    )
    assert actual == brute_force_tiles(item, text, min_match)


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return table(spark, rows, "item_id long, text string")


def test_contamination_matches_all_pairs_tiling(spark, spread_out):
    rng, rows = random.Random(1), []
    for doc_id in range(50):
        words = replace_words(
            rng.choice(BENCHMARK_ITEMS[:12])[1], doc_id, rng.randint(0, 5)
        ).split()
        parts = [" ".join(words[start : start + 8]) for start in range(0, 30, 8)]
        parts = rng.sample(parts, rng.randint(1, 4)) + [generate_text(100 + doc_id, 9)]
        rows.append(
            (doc_id, ".\n".join(part.title() for part in rng.sample(parts, len(parts))))
        )

    expected = []
    for doc_id, text in rows:
        terms = re.findall(r"\w+", text.lower())
        tilings = [
            (item_id, brute_force_tiles(t.split(), terms, 5))
            for item_id, t in BENCHMARK_ITEMS[:12]
        ]
        scored = [
            (-sum(t[2] for t in tiles) / 30, item, sorted(tiles))
            for item, tiles in tilings
        ]
        matches = [candidate for candidate in scored if candidate[0] <= -0.5]
        neg_coverage, item_id, tiles = min(matches, default=(0, None, []))
        expected.append(
            (doc_id, bool(matches), len(matches), item_id, -neg_coverage, tiles)
        )
    assert 10 < sum(row[1] for row in expected) < 40
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark)
    ).orderBy("doc_id")
    assert result_df.collect() == expected


def test_flags_and_drops_contaminated_edge_case_rows(spark):
    item_words = BENCHMARK_ITEMS[3][1].split()
    contaminated = [
        (1, " ".join(item_words[15:])),
        (2, f"{generate_text(200, 100_000)} {BENCHMARK_ITEMS[4][1]}"),
        (3, BENCHMARK_ITEMS[0][1]),
        (3, BENCHMARK_ITEMS[0][1]),
        (None, generate_text(43, 20)),
        (8, "Too short!"),
        (9, "Name the longest river."),
        (10, f"{generate_text(9, 30)}: name the longest river {generate_text(8, 30)}"),
    ]
    clean = [
        (4, " ".join(item_words[16:])),
        (5, f"{QUESTION_PREFIX} " * 9),
        (6, None),
        (7, ""),
    ]
    clean += [(11, "life is too short"), (12, "name the longest day")]
    clean += [(3, "the same id as a leak"), (None, "no id")]
    docs_df = make_documents_df(spark, contaminated + clean)

    flags_df = find_contamination(docs_df, make_benchmark_df(spark)).select(
        "doc_id", "contaminated"
    )
    expected = [(row[0], row in contaminated) for row in contaminated + clean]
    assert sort_null_safe(flags_df.collect()) == sort_null_safe(expected)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert clean_df.columns == docs_df.columns
    assert sort_null_safe(
        clean_df.select("doc_id", "text").collect()
    ) == sort_null_safe(clean)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, QUESTION_PREFIX)]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )
