"""Tests for the quality rules, checked against reference SQL and hand-computed values."""

import random

import duckdb

from tallyray.llm import jobs, quality, quality_sql
from tests.llm.corpus import EDGE_CASE_DOCS, documents, random_words
from tests.support import assert_rows


def reference_quality_report(df):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", df.toArrow())
            .sql(quality_sql.QUALITY_REPORT)
            .fetchall()
        )


def test_statistics_match_known_values(spark):
    text = "a b c d e f\n#<é>\xa0🙂\n\n \na b c d e f\n \n#<é>\xa0🙂 "
    stats_df = quality.with_text_statistics(documents(spark, [(1, text)]))
    (row,) = stats_df.select(*quality.STATISTICS, "base_failed").collect()
    assert tuple(row) == (14, 24, 6, 1, 14, True)


def test_statistics_match_sql_on_edge_cases(spark):
    rng = random.Random(2)
    fragments = ["a ", "b\n", "a\x0b", "$\r\n", "\xa0", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(200)]
    boundary_texts = [
        " ".join(random_words(1, 5) + random_words(2, count) + random_words(1, 5))
        for count in (39, 40)
    ]
    docs = documents(
        spark,
        [
            *enumerate(
                [
                    *texts,
                    *boundary_texts,
                    "x " * 6,
                    " ".join(random_words(3, 40_000) * 2),
                ]
            ),
            *EDGE_CASE_DOCS,
        ],
    )
    stats_df = quality.with_text_statistics(docs).select(
        "doc_id", *quality.STATISTICS, "base_failed"
    )
    assert_rows(
        stats_df,
        [
            row[:7]
            for row in reference_quality_report(
                docs.selectExpr("doc_id", "text", "'' as source")
            )
        ],
    )


def test_report_matches_sql_on_generated_documents(spark, data):
    rows = jobs.report_quality(spark, data("sf0.01")).collect()
    docs = jobs.read_corpus_table(spark, data("sf0.01"), "documents")
    assert_rows(rows, reference_quality_report(docs))
    assert any(row.n_lines_removed for row in rows) and sum(
        row.kept for row in rows
    ) > 0.8 * len(rows)


def test_removes_only_boilerplate_shared_by_many_distinct_documents_per_host(
    spark, many_partitions
):
    def make_body(seed):
        return " ".join(random_words(seed, 30))

    footer = "Accept all our cookies to read on, as {} of our readers do!"
    with_boilerplate = [
        (i, f"{make_body(i)}\n{footer.format(10**i)}\n\n---", host)
        for host in ("busy", None)
        for i in range(3)
    ]
    mostly_boilerplate = [
        (10, f"{footer.format(5).upper()}\nHi", host) for host in ("busy", None)
    ]
    below_threshold = [
        (20 + i, f"{make_body(i)}\n{footer.format(1)}\n{footer.format(2)}", "quiet")
        for i in range(3)
    ]
    duplicates = [(30 + i, make_body(30), "busy") for i in range(9)]
    unchanged = [
        *below_threshold,
        *duplicates,
        *((*row, "odd") for row in EDGE_CASE_DOCS),
    ]
    result_df = quality.apply_quality_rules(
        documents(
            spark, with_boilerplate + mostly_boilerplate + unchanged, ", source string"
        )
    )
    assert_rows(
        result_df.select("doc_id", "clean_text", "n_lines_removed", "depleted", "kept"),
        [
            (doc_id, f"{make_body(doc_id)}\n\n---", 1, False, True)
            for doc_id, _, _ in with_boilerplate
        ]
        + [(10, "Hi", 1, True, False)] * 2
        + [
            (doc_id, text or "", 0, False, (doc_id, text, host) in duplicates)
            for doc_id, text, host in unchanged
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.apply_quality_rules(documents(spark, [], ", source string")).collect()
        == []
    )
