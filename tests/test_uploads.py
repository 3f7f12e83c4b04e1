"""Tests for CSV upload edge cases in quoting, row length and naming."""

import json

import pytest
from meshwatch.jobs.uploads import export_upload, load_uploads
from meshwatch.sources.tables import CONFIG_MESSAGES, UPLOAD_LINES, UPLOADS
from tests.support import (
    timestamp_at,
    create_data_dir,
    normalize_rows,
    make_classification_data,
)

# Synthetic test data; some lines are intentionally malformed.
FILES = {
    (1, "a.CSV", "y, z"): [
        "",
        'x,"y, z","say ""hi""",gap,x',
        '1,2.5,"a,b",NA,+3',
        "2,4e0,,null,-1",
        '3,"7",""',
        "4,.5",
        '5,"open,1',
        '6,"a"b,1',
        "7,1,2,3,4,5",
    ],
    (2, "a.csv.bak", "y"): ["x,y", "1,2"],
    (3, "header.csv", "y"): ["x,y"],
    (4, "nothing.csv", "y"): [],
    (5, None, "y"): ["x,y", "1,2"],
    (6, "case.csv", "Y"): ["x,y", " 1,2", "x,y"],
    (7, "broken.csv", "y"): ['"x,y', "1,2"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    line_rows = [
        (key[0], 10 * n, line)
        for key, lines in FILES.items()
        for n, line in enumerate(lines)
    ]
    upload_rows = [(*key, timestamp_at(0)) for key in FILES]
    orphan_row = (99, 1, "x,y")
    return create_data_dir(
        tmp_path_factory.mktemp("uploads"),
        uploads=upload_rows,
        upload_lines=[orphan_row, *line_rows],
    )


def test_load_uploads_stores_valid_rows_and_quarantines_malformed_rows(
    spark, folder, tmp_path
):
    input_paths = UPLOADS.path(folder), UPLOAD_LINES.path(folder)
    first_run, second_run = (
        normalize_rows(load_uploads(spark, *input_paths, str(tmp_path)))
        for _ in range(2)
    )
    assert (
        first_run
        == second_run
        == [
            (1, 1, "x", "integer", 4, 0),
            (1, 2, "y, z", "double", 4, 0),
            (1, 3, 'say "hi"', "string", 4, 3),
            (1, 4, "gap", "empty", 4, 4),
            (1, 5, "x", "integer", 4, 2),
            (3, 1, "x", "empty", 0, 0),
            (3, 2, "y", "empty", 0, 0),
            (6, 1, "x", "string", 2, 0),
            (6, 2, "y", "string", 2, 0),
        ]
    )
    assert normalize_rows(
        spark.read.parquet(f"{tmp_path}/run=2/quarantine").drop("line_text")
    ) == [
        (1, 60, "broken_quoting"),
        (1, 70, "broken_quoting"),
        (1, 80, "too_many_fields"),
        (7, 10, "broken_header"),
    ]
    assert {
        row.upload_id
        for row in spark.read.parquet(f"{tmp_path}/run=2/refused").collect()
    } == {2, 5}

    exported_df = export_upload(spark, str(tmp_path), 1, f"{tmp_path}/table")
    assert exported_df.columns == ["row_id", "x", "y, z"]
    assert normalize_rows(exported_df) == [
        (20, 1.0, 2.5),
        (30, 2.0, 4.0),
        (40, 3.0, 7.0),
        (50, 4.0, 0.5),
    ]
    with pytest.raises(LookupError):
        export_upload(spark, str(tmp_path), 2, f"{tmp_path}/other")


def make_synthetic_csv_lines(num_rows):
    values, labels = make_classification_data(num_rows, width=4)
    lines = [f"{c},{y},{a},text,{b},{d},{y}" for (a, b, c, d), y in zip(values, labels)]
    return [
        'noise,y,"snr, dB",note,snr,Other,noise',
        *lines,
        "1,NA,1,x,1,1",
        "1e999,1,1,x,1,1",
        "1,1,1,1,1,1,1,1",
    ]
