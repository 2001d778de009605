"""Tests for CSV loading, using Python's CSV reader as the reference."""

import os
import re

import pytest

from tallyray.plans.post_ingest import (
    infer_post_csv_types,
    load_post_csv,
    merge_post_exports,
    rejected_post_lines,
)
from tallyray.sources.outputs import OutputFolder
from tests.by_hand import fields_of, reference_load_csv, reference_merge
from tests.odd_inputs import EDGE_CASE_CSV_FILES, EDGE_CASE_LINES
from tests.support import HEADER, assert_rows, read_rows, collect_rows, write_table


@pytest.fixture(params=["odd", "generated"])
def exports(request, tmp_path, data):
    data_dir = (
        write_table(tmp_path, "post_files", EDGE_CASE_CSV_FILES)
        if request.param == "odd"
        else data("sf0.01")
    )
    return data_dir, read_rows(data_dir, "post_files")


def test_every_line_is_loaded_or_rejected(spark, exports):
    data_dir, files = exports
    loaded, rejected = reference_load_csv(files)
    assert_rows(load_post_csv(spark, data_dir), loaded)
    assert_rows(rejected_post_lines(spark, data_dir), rejected)


def test_load_quarantines_malformed_lines_with_reason(spark, tmp_path):
    load_post_csv(
        spark,
        write_table(tmp_path, "post_files", EDGE_CASE_CSV_FILES[:1]),
        str(tmp_path / "out"),
    )
    lines_df = OutputFolder(spark, str(tmp_path / "out")).read("lines")
    assert [row.reason for row in lines_df.orderBy("line_no").collect()] == list(
        EDGE_CASE_LINES.values()
    )


def test_merge_keeps_latest_record_per_post(spark, exports):
    data_dir, files = exports
    assert_rows(merge_post_exports(spark, data_dir), reference_merge(files))


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    for index in (1, 0, 4, 2, 0, 3):
        batch_dir = write_table(
            tmp_path / f"batch{index}", "post_files", [EDGE_CASE_CSV_FILES[index]]
        )
        merged_df = merge_post_exports(spark, batch_dir, str(tmp_path / "out"))
    assert_rows(merged_df, reference_merge(EDGE_CASE_CSV_FILES))


def test_type_inference_uses_all_lines_matching_header_field_count(spark, exports):
    def infer_type(values):
        if all(
            re.fullmatch("-?[0-9]+", value) and -(2**63) <= int(value) < 2**63
            for value in values
        ):
            return "bigint" if values else None
        return (
            "double"
            if all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) for value in values)
            else "string"
        )

    data_dir, files = exports
    expected = []
    for file_id, _, _, content in (file for file in files if file[3]):
        header, *lines = map(
            fields_of, filter(None, re.split("\r?\n", content.removeprefix("\ufeff")))
        )
        lines = [line for line in lines if line and len(line) == len(header)]
        for i, name in enumerate(header):
            values = [line[i] for line in lines if line[i] not in ("", "NA", "NaN")]
            expected.append(
                (
                    file_id,
                    i + 1,
                    name or "row_id",
                    len(values),
                    len(lines) - len(values),
                    infer_type(values),
                )
            )
    assert_rows(infer_post_csv_types(spark, data_dir), expected)


def test_directory_load_preserves_line_numbers_across_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    input_dir = tmp_path / "in put"
    (input_dir / "week+1 ö%20").mkdir(parents=True)
    lines = (f"{row_id},5,0,1,2,3,4,1.0,6,7" for row_id in range(2, 900))
    (input_dir / "week+1 ö%20" / "big.csv").write_bytes(
        "\r\n".join([HEADER, *lines, "", "oops"]).encode()
    )
    (input_dir / "older.CSV").write_text(f"{HEADER}\n2,1,1,1,1,1,1,1,1,1\n")
    (input_dir / "notes.txt").write_text("no\nexport")
    os.utime(input_dir / "older.CSV", (0, 0))

    rows = collect_rows(
        load_post_csv(spark, str(input_dir)).select("line_no", "row_id")
    )
    assert sorted(rows) == [(2, 2), *((row_id, row_id) for row_id in range(2, 900))]
    assert collect_rows(rejected_post_lines(spark, str(input_dir)).drop("file_id")) == [
        (901, "week+1 ö%20/big.csv", "field_count", "oops")
    ]
    assert (
        merge_post_exports(spark, str(input_dir))
        .filter("row_id = 2")
        .first()
        .page_total_likes
        == 5
    )
