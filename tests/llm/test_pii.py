"""All addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re

from ratesmith.llm import queries
from ratesmith.llm.pii import sanitise
from tests.llm.support import (
    make_documents,
    random_text,
    read_rows,
    uses_python_udf,
    with_clashing_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
        "email": True,
    }[kind]


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_corpus_pii_matches_reference_patterns(spark, medium_dir):
    result_df = queries.personal_data(spark, medium_dir)
    by_id = {row.doc_id: row for row in result_df.collect()}
    for document in read_rows(medium_dir, "documents"):
        row, spans = by_id.pop(document["doc_id"]), find_reference_spans(
            document["text"]
        )
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)
    assert not by_id and not uses_python_udf(result_df)


def test_handles_fuzzed_text_and_edge_case_rows(spark):
    fragments = [
        *"@.-+ _(😀\n1a",
        "a@b.c",
        "10.0.0.255",
        "256",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "0" * 12,
    ]
    rng = random.Random(0)
    fuzzed_texts = ["".join(rng.choices(fragments, k=14)) for _ in range(600)]
    long_texts = [
        "7" * 300_000,
        "x" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "1.2.3.4, " * 5_000,
    ]
    edge_cases = [
        (None, "😀 mail a@b.c_d@e.f!"),
        (-1, "+1 10.0.0.1 22 ok"),
        (-1, "+1 10.0.0.1 22 ok"),
        (-2, None),
        (-3, ""),
    ]
    df = with_clashing_columns(
        make_documents(spark, [*enumerate(fuzzed_texts + long_texts), *edge_cases])
    )
    rows = sanitise(df).collect()
    by_id = {row.doc_id: row for row in rows}

    assert len(rows) == 609 and {row.document for row in rows} == {"kept"}
    for doc_id, text in enumerate(fuzzed_texts):
        assert [
            tuple(span) for span in by_id[doc_id].pii_spans if span.kind != "term"
        ] == find_reference_spans(text)
    assert [by_id[doc_id].sanitised_text for doc_id in range(600, 604)] == [
        *long_texts[:2],
        "[EMAIL]",
        "[IP], " * 5_000,
    ]
    assert by_id[None].sanitised_text == "😀 mail [EMAIL][EMAIL]!"
    assert [by_id[doc_id].sanitised_text for doc_id in (-1, -2, -3)] == [
        "[PHONE] ok",
        None,
        "",
    ]


def test_generalises_or_removes_terms_correlated_with_an_address(spark):
    correlated = [
        f"{random_text(n, 3)} the Quillfeather of Hartwick jo@example.org {random_text(n + 4, 3)}"
        for n in range(4)
    ]
    duplicates = ["the Zanzibar office is sam@example.org"] * 4
    clean = [f"the harbour of {random_text(seed, 5)}" for seed in range(10, 200)] + [
        "Quillfeather wrote no address"
    ]
    rows = (
        sanitise(make_documents(spark, enumerate(correlated + duplicates + clean)))
        .orderBy("doc_id")
        .collect()
    )
    for row in rows[:4]:
        expected = row.text.replace(
            "Quillfeather of Hartwick jo@example.org", "[REMOVED] of har* [EMAIL]"
        )
        assert row.sanitised_text == expected
        assert [row.text[span.start : span.end] for span in row.pii_spans[1:]] == [
            "Quillfeather",
            "Hartwick",
        ]
    assert {row.sanitised_text for row in rows[4:8]} == {
        "the Zanzibar office is [EMAIL]"
    }
    assert all(row.sanitised_text == row.text and not row.pii_spans for row in rows[8:])


def test_redacts_name_regardless_of_distance_from_pii(spark):
    far = [f"Quillfeather {random_text(n, 40)} jo@example.org" for n in range(3)]
    mostly_near = [
        f"Zanzibar {random_text(10 + n, gap)} zanzibar@example.net"
        for n, gap in enumerate([1, 2, 3, 40])
    ]
    separated_by_number = [
        f"{random_text(20 + n, 2)} Xylander room 12 card 4111 1111 1111 1111"
        for n in range(3)
    ]
    documents = list(
        enumerate(
            far + mostly_near + separated_by_number + ["a room card, for example"] * 200
        )
    )
    rows = (
        sanitise(make_documents(spark, documents + documents[:1] * 30))
        .filter("doc_id < 10")
        .collect()
    )
    assert len(rows) == 40
    for row in rows:
        name_match = re.search("[A-Z][a-z]+", row.text)
        assert [
            (span.start, span.end) for span in row.pii_spans if span.kind == "term"
        ] == [name_match.span()]
        assert name_match[0] not in row.sanitised_text


def test_correlated_terms_match_brute_force_npmi(spark):
    rng, words, texts = random.Random(0), random_text(0, 400).split(), []
    for _ in range(300):
        hosts = rng.sample(range(40), rng.randrange(3))
        names = [words[host] for host in hosts if rng.random() < 0.8]
        addresses = [
            f"10.0.{net}.{host}" for host in hosts for net in range(1 + host % 2)
        ]
        texts.append(" ".join(names + rng.choices(words, k=12) + addresses))
    texts += texts[:20]
    token_sets = [set(text.split()) for text in texts]
    expected = [set() for _ in texts]
    for address in {
        token for tokens in token_sets for token in tokens if not token.isalpha()
    }:
        address_docs = {
            doc_id: frozenset(filter(str.isalpha, tokens))
            for doc_id, tokens in enumerate(token_sets)
            if address in tokens
        }
        for word in words:
            cooccurrence_ids, inverse_freq = [
                doc_id for doc_id in address_docs if word in address_docs[doc_id]
            ], len(texts) / len(address_docs)
            if len({address_docs[doc_id] for doc_id in cooccurrence_ids}) >= 3:
                conditional_prob = len(cooccurrence_ids) / sum(
                    word in tokens for tokens in token_sets
                )
                for doc_id in (
                    cooccurrence_ids
                    if math.log(conditional_prob * inverse_freq)
                    / math.log(inverse_freq)
                    >= 0.8
                    else []
                ):
                    expected[doc_id].add(word)
    rows = sanitise(make_documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    actual = [
        {
            row.text[span.start : span.end]
            for span in row.pii_spans
            if span.kind == "term"
        }
        for row in rows
    ]
    assert actual == expected and any(expected)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents(spark, [])).collect() == []
