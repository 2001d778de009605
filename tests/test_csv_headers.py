"""Tests for loading CSV exports using each file's header."""

from tallyray.plans.post_ingest import load_posts_by_header
from tallyray.sources.outputs import OutputFolder
from tests.support import NOON, assert_rows, write_table

# Synthetic exports with deliberately malformed lines.
EXPORTS = {
    1: '﻿,reach,"a,b",reach\r\n7,10,"x ""y""",no\r\n\r\n8,NA,1,no\r\n1,2\r\n9,1,"open,2\r\n',
    2: "reach,Reach,row_id,line_no\n1.5,,9,3\n",
    3: 'id,"open\n1,2\n',
    4: None,
}


def test_infers_schema_per_file(spark, tmp_path):
    files = [
        (file_id, f"{file_id}.csv", NOON, content)
        for file_id, content in EXPORTS.items()
    ]
    values_df = load_posts_by_header(
        spark, write_table(tmp_path / "in", "post_files", files), f"{tmp_path}/out"
    )
    assert_rows(
        values_df,
        [
            (1, 2, "row_id", "bigint", 7, None, None),
            (1, 2, "reach", "bigint", 10, None, None),
            (1, 2, "a,b", "string", None, None, 'x "y"'),
            (1, 4, "row_id", "bigint", 8, None, None),
            (1, 4, "reach", "bigint", None, None, None),
            (1, 4, "a,b", "string", None, None, "1"),
            (2, 2, "reach", "double", None, 1.5, None),
            (2, 2, "Reach", None, None, None, None),
            (2, 2, "row_id", "bigint", 9, None, None),
            (2, 2, "line_no", "bigint", 3, None, None),
        ],
    )
    output = OutputFolder(spark, f"{tmp_path}/out")
    assert output.read("posts").columns == [
        "file_id",
        "line_no",
        "Reach",
        "a,b",
        "line_no_",
        "reach_",
        "row_id",
    ]
    assert_rows(
        output.read("posts"),
        [
            (1, 2, None, 'x "y"', None, 10.0, 7),
            (1, 4, None, "1", None, None, 8),
            (2, 2, None, None, 3, 1.5, 9),
        ],
    )
    assert_rows(
        output.read("quarantine").select("file_id", "line_no", "reason"),
        [(1, 5, "field_count"), (1, 6, "open_quote"), (3, 2, "open_quote_in_header")],
    )
