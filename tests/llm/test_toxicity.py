"""The toxic terms in these tests are made up."""

import zlib
from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_allclose

from ratesmith.llm import queries
from ratesmith.llm.chain import forward_backward
from ratesmith.llm.toxicity import fit_toxicity_model
from tests.llm.support import (
    make_documents,
    random_text,
    read_rows,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_PHRASE = "grumbling snarfwit"


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    sequence_ids = np.repeat([0, 1, 3, 4], [7, 1, 2, 9])
    emissions = np.random.default_rng(0).normal(-1, 3, len(sequence_ids))
    marginals = forward_backward(emissions, coupling, sequence_ids)
    for mask in (sequence_ids == sequence_id for sequence_id in set(sequence_ids)):
        tag_sequences = np.array(list(product((0, 1), repeat=mask.sum())))
        pairs = tag_sequences * np.pad(tag_sequences, ((0, 0), (1, 0)))[:, :-1]
        weights = np.exp(tag_sequences @ emissions[mask] + coupling * pairs.sum(axis=1))
        assert_allclose(marginals.marked[mask], weights @ tag_sequences / weights.sum())
        assert_allclose(marginals.continued[mask], weights @ pairs / weights.sum())
        assert_allclose(marginals.log_partition[mask].sum(), np.log(weights.sum()))


def test_predicts_held_out_labels(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")
    }
    rows = queries.toxicity(spark, large_dir).collect()
    assert len(rows) == len(read_rows(large_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    y_pred, y_true = np.array(
        [(row.predicted, true_labels[row.doc_id]) for row in eval_rows]
    ).T
    assert y_pred @ y_true >= 0.9 * max(y_pred.sum(), y_true.sum())


@pytest.mark.parametrize("with_spans", [True, False])
def test_learns_toxic_spans_and_handles_edge_case_rows(spark, with_spans):
    texts = [
        f"{random_text(seed, 20)} {TOXIC_PHRASE * (seed % 4 == 0)} {random_text(-seed - 500, 20)}"
        for seed in range(120)
    ]
    spans = [
        (
            [
                {
                    "start": t.find(TOXIC_PHRASE),
                    "end": t.find(TOXIC_PHRASE) + len(TOXIC_PHRASE),
                }
            ]
            if TOXIC_PHRASE in t
            else []
        )
        for t in texts
    ]
    labels = [
        (doc_id, len(doc_spans), doc_spans) for doc_id, doc_spans in enumerate(spans)
    ] + [(0, 0, None), (None, 1, None), (1, None, None)]
    model = fit_toxicity_model(
        with_clashing_columns(
            make_documents(
                spark, [*enumerate(texts), (2, texts[2]), (3, None), (None, "no id")]
            )
        ),
        with_clashing_columns(
            make_documents(
                spark,
                labels,
                f"{LABEL_SCHEMA}, marks array<struct<start: long, end: long>>",
            )
        ),
        spans="marks" if with_spans else None,
    )

    long_text = f"{random_text(900, 100_000)} {TOXIC_PHRASE}"
    unseen_texts = [
        *[f"😀 {TOXIC_PHRASE.title()}! {random_text(901, 30)}"] * 2,
        long_text,
        random_text(902, 40),
        None,
        "",
        "?!",
    ]
    rows = (
        model.transform(
            with_clashing_columns(make_documents(spark, enumerate(unseen_texts)))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(span) for span in rows[0].toxic_spans] == [(2, 20)]
    assert tuple(rows[2].toxic_spans[-1]) == (
        len(long_text) - len(TOXIC_PHRASE),
        len(long_text),
    )
    assert rows[0].score == rows[1].score > 0.5 > rows[3].score
    assert [(row.score, row.toxic_spans) for row in rows[4:]] == [(0, [])] * 3


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_scores_zero_when_labels_are_empty_or_single_class(spark, labels):
    df = make_documents(spark, [(1, "some words")])
    model = fit_toxicity_model(df, make_documents(spark, labels, LABEL_SCHEMA))
    assert (
        model.transform(df).first().score == 0
        and model.transform(df.limit(0)).collect() == []
    )
