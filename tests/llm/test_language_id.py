import zlib

import numpy as np
import pytest

from ratesmith.llm import queries
from ratesmith.llm.language_id import LetterEmbeddings, fit_language_profiles
from tests.llm.support import (
    make_documents,
    random_text,
    read_rows,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string"


def test_predicts_language_of_held_out_documents(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(large_dir, "documents")
    }
    rows = queries.language_id(spark, large_dir).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.99
    )


def test_text_vectors_encode_letter_order_and_sum_over_words():
    abc_vec, cba_vec, xyz_vec, combined_vec = LetterEmbeddings().text_vectors(
        ["abc", "cba", "xyz", "ABC, 12 xyz!"]
    )
    assert abs(abc_vec @ cba_vec) < 0.1 * abc_vec @ abc_vec
    assert (combined_vec == abc_vec + xyz_vec).all()


def test_handles_edge_case_rows(spark):
    greek = random_text(1, 400, "αβγδε")
    latin = random_text(2, 400, "abcde")
    training_rows = [
        (1, greek, "el"),
        (2, latin, "b"),
        (None, latin, "a"),
        (4, None, "x"),
        (5, "1", "y"),
        (6, "ж", None),
    ]
    profiles = fit_language_profiles(
        with_clashing_columns(make_documents(spark, training_rows, SCHEMA))
    )
    assert profiles.languages == ["a", "b", "el"]

    texts = [
        random_text(3, 100_000, "ΑΒΓΔΕ"),
        latin,
        latin,
        None,
        "",
        "12 + 😀",
        random_text(4, 50, "жзий"),
    ]
    rows = (
        profiles.transform(
            with_clashing_columns(make_documents(spark, enumerate(texts)))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows[:6]] == ["el", "a", "a", "und", "und", "und"]
    assert [row.score for row in rows[1:6]] == [1, 1, 0, 0, 0] and rows[
        6
    ].score < profiles.chance_score


def test_handles_empty_training_set_and_rejects_oversized_model(spark):
    df = make_documents(spark, [(1, "some text", "en")], SCHEMA)
    profiles = fit_language_profiles(df.limit(0))
    assert (
        profiles.transform(df).first()[3:] == ("und", 0)
        and profiles.transform(df.limit(0)).collect() == []
    )
    with pytest.raises(ValueError, match="too many values"):
        fit_language_profiles(df, max_model_bytes=100)
