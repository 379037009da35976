from ratesmith.llm import queries, queries_sql
from ratesmith.llm.line_dedup import remove_cross_site_lines
from tests.llm.support import (
    make_documents,
    run_sql,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, source string, text string"


def test_corpus_dedup_matches_reference_sql(spark, medium_dir):
    cleaned_df = queries.line_dedup(spark, medium_dir)
    assert_same_rows(
        cleaned_df.collect(), run_sql(medium_dir, queries_sql.TEXTS_WITHOUT_BOILERPLATE)
    )
    assert not uses_python_udf(cleaned_df)


def test_threshold_is_exact_with_low_precision_sketch(spark):
    site_counts = [5, *range(290, 311), 1500]
    rows = [
        (site, str(site), "\n".join(f"on {n} sites" for n in site_counts if site < n))
        for site in range(1500)
    ]
    first_doc = (
        remove_cross_site_lines(make_documents(spark, rows, SCHEMA), 300, sketch_bits=7)
        .filter("doc_id = 0")
        .first()
    )
    assert first_doc.text.split("\n") == [
        f"on {n} sites" for n in site_counts if n < 300
    ]


def test_preserves_syndicated_article_when_duplicates_count_once(spark):
    duplicate_rows = [(site, str(site), "menu\nthe article") for site in range(20)]
    unique_rows = [(100 + site, str(site), f"menu\nstory {site}") for site in range(5)]
    df = make_documents(
        spark, [*duplicate_rows, *unique_rows, (None, None, None)], SCHEMA
    )
    expected_unique = [
        *((100 + site, f"story {site}") for site in range(5)),
        (None, None),
    ]
    for copies_count_once, expected_text in [(True, "the article"), (False, "")]:
        actual = (
            remove_cross_site_lines(df, copies_count_once=copies_count_once)
            .select("doc_id", "text")
            .collect()
        )
        assert_same_rows(
            actual, [(site, expected_text) for site in range(20)] + expected_unique
        )


def test_handles_edge_case_rows(spark):
    cases = [
        (1, "a", "menu\nown\n\n menu\r\nlast\n", "own\n\nlast\n", 2),
        (1, "a", "own\nmenu", "own", 1),
        (2, "b", "menu", "", 1),
        (2, "b", "menu", "", 1),
        (None, None, "\nmenu\nown", "\nown", 1),
        (3, None, "own", "own", 0),
        (4, "c", None, None, 0),
        (5, "c", "", "", 0),
        (6, "a", "menu\nlong\n" * 50_000, "long\n" * 50_000, 50_000),
    ]
    cleaned_df = remove_cross_site_lines(
        with_clashing_columns(
            make_documents(spark, [case[:3] for case in cases], SCHEMA)
        ),
        3,
    )
    actual = cleaned_df.select("doc_id", "text", "n_removed_lines", "line").collect()
    assert_same_rows(
        actual,
        [(doc_id, text, n_removed, "kept") for doc_id, _, _, text, n_removed in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_cross_site_lines(make_documents(spark, [], SCHEMA)).collect() == []
