import re
from itertools import pairwise

import numpy as np
import pytest

from ratesmith.llm import queries
from ratesmith.llm.decontamination import flag_contamination
from ratesmith.llm.simhash import HammingIndex, WindowHasher
from tests.llm.support import (
    make_documents,
    replace_random_words,
    random_text,
    read_rows,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 300, np.uint64)
    probes = np.tile(indexed, 10) ^ np.packbits(
        rng.random((3000, 64)) < radius / 64
    ).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert (
        set(zip(*HammingIndex(indexed, radius).within_radius(probes)))
        == set(zip(*expected))
        != set()
    )


@pytest.mark.parametrize("width", [10, 63, 500])
def test_sliding_window_fingerprints_match_naive_simhash(width):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2**64, 2000, np.uint64)
    weights = rng.integers(1, 5, 2000)
    signs = 2 * np.unpackbits(features.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    starts = np.arange(0, 1500, 7)
    bit_sums = np.array(
        [
            weights[start : start + width] @ signs[start : start + width]
            for start in starts
        ]
    )
    actual = WindowHasher(features, weights, 4 * width)(starts, starts + width)
    assert (actual == np.packbits(bit_sums > 0).view(np.uint64)).all()


def test_decontamination_query_matches_substring_search(spark, medium_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_rows(medium_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_rows(medium_dir, "documents")
    }
    rows = queries.decontamination(spark, medium_dir).collect()
    assert {row.doc_id: [leak.item_id for leak in row.leaks] for row in rows} == {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in texts.items()
    }
    assert all(row.contaminated == bool(row.leaks) for row in rows) and any(
        row.contaminated for row in rows
    )


def test_detects_exact_and_edited_items_across_lengths_and_offsets(spark):
    items = {length: random_text(length, length) for length in [*range(5, 70), 400]}
    verbatim = [
        (key, f"{random_text(1000 + key, key % 13)} {item.upper()}")
        for key, item in items.items()
    ]
    edited = [
        (
            -key,
            f"{random_text(2000 + key, 9)} {replace_random_words(item, key, key // 20)} end",
        )
        for key, item in items.items()
    ]
    df = make_documents(spark, verbatim + edited)
    benchmark = make_documents(spark, items.items(), ITEM_SCHEMA)
    rows = flag_contamination(df, benchmark, part_bytes=8000).collect()
    assert all(
        [leak.item_id for leak in row.leaks] == [abs(row.doc_id)] for row in rows
    )
    for row, leak in ((row, row.leaks[0]) for row in rows if row.doc_id > 0):
        assert (
            leak.similarity == 1
            and row.text[leak.start : leak.end] == items[row.doc_id].upper()
        )


def brute_force_best_match(item, text):
    """Compare ``item`` with ``text`` at every word offset and return the best ``(similarity, start, end)``."""

    def weight(shingles):
        return sum(len(first) + len(second) for first, second in shingles)

    item_words = re.findall(r"[^\W_]+", item.lower())
    words = list(re.finditer(r"[^\W_]+", text.lower()))
    item_shingles = set(pairwise(item_words))
    matches = []
    for start in range(1 - len(item_words), len(words)):
        window = words[max(start, 0) : start + len(item_words)]
        window_shingles = set(pairwise(word[0] for word in window))
        matches.append(
            (
                weight(item_shingles & window_shingles)
                / weight(item_shingles | window_shingles),
                window[0].start(),
                window[-1].end(),
            )
        )
    return max(matches, key=lambda leak: (leak[0], -leak[1], leak[2]))


def test_fuzzy_matches_agree_with_brute_force(spark):
    # The edited and truncated items are synthetic test data.
    items = [random_text(seed, 8 + seed) for seed in range(24)]
    items += [f"{items[9]} {random_text(50, 3)}", " ".join([random_text(51, 3)] * 4)]
    texts = [
        f"{random_text(100 + seed, seed % 7)} {replace_random_words(item, seed, 1 + seed % 4)} {random_text(500 + seed, seed % 3)}"
        for seed, item in enumerate(items * 7)
    ]
    texts += [
        part
        for item in items
        for part in (item[len(item) // 3 :], item[: -len(item) // 3])
    ]
    rows = flag_contamination(
        make_documents(spark, enumerate(texts)),
        make_documents(spark, enumerate(items), ITEM_SCHEMA),
    ).collect()
    for row in rows:
        best_matches = [
            (key, *brute_force_best_match(item, row.text))
            for key, item in enumerate(items)
        ]
        assert [tuple(leak) for leak in row.leaks] == [
            leak for leak in best_matches if leak[1] >= 0.5
        ]
    assert {row.contaminated for row in rows} == {True, False}


def test_detects_short_items_and_scripts_without_spaces(spark):
    # The questions and their edited copies are synthetic test data.
    chinese = "一列火车每小时行驶八十公里，三小时后它一共行驶了多少公里"
    thai = "เมืองหลวงของประเทศไทยคืออะไร"
    edited = chinese.replace("八", "九")
    items = [
        chinese,
        thai,
        "Define marginal utility.",
        "Quillfeather",
        "光合作用",
        "?!",
    ]
    expected = {
        f"请回答{chinese}呢": [(0, chinese)],
        f"请回答{edited}呢": [(0, edited)],
        f"ถาม{thai}นะ": [(1, thai)],
        "Now DEFINE marginal  utility; define marginal utility": [
            (2, "DEFINE marginal  utility")
        ],
        "quillfeather研究光合作用2次": [(3, "quillfeather"), (4, "光合作用")],
        "Quillfeathers redefine marginal utility?! Define marginal": [],
        "utility 光合": [],
    }
    rows = flag_contamination(
        make_documents(spark, enumerate(expected)),
        make_documents(spark, enumerate(items), ITEM_SCHEMA),
    ).collect()
    assert {
        r.text: [(leak.item_id, r.text[leak.start : leak.end]) for leak in r.leaks]
        for r in rows
    } == expected


@pytest.mark.parametrize("part_bytes", [1 << 20, 100])
def test_handles_edge_case_rows_and_empty_inputs(spark, part_bytes):
    item = random_text(1, 30)
    null_id_item = random_text(2, 30)
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    reversed_item = " ".join(reversed(item.split()))
    texts = [
        *[f"{item} {item}"] * 2,
        f"{random_text(3, 100_000)} {null_id_item}",
        reversed_item,
        "too short",
        None,
        "",
    ]
    df, benchmark = (
        with_clashing_columns(make_documents(spark, *args))
        for args in ([enumerate(texts)], [items, ITEM_SCHEMA])
    )
    rows = (
        flag_contamination(df, benchmark, part_bytes=part_bytes)
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        [1],
        [1],
        [None],
        [],
        [5],
        [],
        [],
    ]
    assert rows[0].leaks[0].start == 0
    assert (
        flag_contamination(df, benchmark.limit(0)).filter("contaminated").count() == 0
    )
    assert (
        flag_contamination(df.limit(0), benchmark, part_bytes=part_bytes).collect()
        == []
    )


def test_benchmark_sharding_preserves_results_with_null_or_duplicate_ids(spark):
    first = random_text(1, 30)
    second = random_text(2, 30)
    rows = [
        *[(1, f"{second} {first}")] * 2,
        (1, random_text(3, 30)),
        (None, first),
        (None, second),
        (None, None),
    ]
    df = make_documents(spark, rows)
    benchmark = make_documents(
        spark, [(1, first), (1, first.upper()), (2, second)], ITEM_SCHEMA
    )
    unsharded, sharded = (
        flag_contamination(df, benchmark, part_bytes=size).collect()
        for size in (1 << 20, 100)
    )
    assert [[leak.item_id for leak in row.leaks] for row in unsharded] == [
        [1, 2],
        [1, 2],
        [],
        [1],
        [2],
        [],
    ]
    assert sorted(sharded, key=repr) == sorted(unsharded, key=repr)
