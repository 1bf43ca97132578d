"""Test parsing of CSV files with differing schemas and lossless snapshot round trips."""

from __future__ import annotations

import csv
import gzip
import io
from itertools import product

import pytest

from blotter.plans.transform import transform_files, transform_folder
from blotter.schema import CSV_SNAPSHOTS
from blotter.sources import snapshots
from blotter.sources.csv_files import infer_column_types, file_records
from blotter.sources.snapshots import write_snapshot
from blotter.sources.tables import read_table
from tests.builders import make_df_from_columns, make_df
from tests.compare import collect_sorted_rows

# All strings of one to four characters drawn from "a" and characters that some CSV readers treat specially.
EDGE_CASE_TEXTS = [
    "".join(chars)
    for length in range(1, 5)
    for chars in product('a,"\n\r\\ #', repeat=length)
]


def make_csv_snapshots(spark, *contents):
    rows = [
        {"file_id": file_id, "file_name": f"{file_id}.csv", "content": text}
        for file_id, text in enumerate(contents)
    ]
    return make_df(spark, CSV_SNAPSHOTS, rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_writer_output_round_trips(spark, line_end):
    content = io.StringIO()
    csv.writer(content, lineterminator=line_end).writerows(
        [("Boro", "PRECINCT"), *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)]
    )
    records = file_records(make_csv_snapshots(spark, content.getvalue()))
    assert collect_sorted_rows(records, "record_no", "boro", "precinct") == [
        (n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_columns_are_mapped_by_per_file_header(spark):
    ragged_csv = '\ufeffBORO,extra,Precinct\nx,y,"NULL"\n\n  \n5\'11" tall'
    contents = [ragged_csv, "precinct,boro\r\n nan,N/A\r\n", "BORO\n", ""]
    assert collect_sorted_rows(
        file_records(make_csv_snapshots(spark, *contents)),
        "file_id",
        "record_no",
        "boro",
        "precinct",
    ) == [
        (0, 0, "x", None),
        (0, 1, "5'11\" tall", None),
        (1, 0, None, " nan"),
    ]


def test_multi_megabyte_field_is_not_truncated(spark):
    long_text = 'a "b",\n' * 300_000
    escaped = long_text.replace('"', '""')
    assert collect_sorted_rows(
        file_records(make_csv_snapshots(spark, f'BORO\n"{escaped}"\n')), "boro"
    ) == [(long_text,)]


def test_infers_narrowest_type_that_fits_all_values(spark):
    content = f"a,b,c,d,e,f\n1,1,1,1,NA,{10**17}\n -2\t,,.5e1,1D,,{10**18}\n"
    assert collect_sorted_rows(
        infer_column_types(make_csv_snapshots(spark, content)),
        "column_name",
        "inferred_type",
        "null_count",
    ) == [
        ("a", "bigint", 0),
        ("b", "double", 1),
        ("c", "double", 0),
        ("d", "string", 0),
        ("e", "double", 2),
        ("f", "double", 0),
    ]


def test_files_missing_required_column_are_rejected_and_reported(spark, tmp_path):
    header = "incident_key,OCCUR_DATE,Occur_Time\n"
    contents = [
        "INCIDENT_KEY,OCCUR_TIME\n1,1:00:00\n",
        f"{header}1,,2:00:00\n",
        f"{header}1,,3:00:00\n",
    ]
    result = transform_files(make_csv_snapshots(spark, *contents), str(tmp_path))
    assert collect_sorted_rows(result.cleaning.clean, "file_id", "occur_time") == [
        (1, "02:00")
    ]
    assert collect_sorted_rows(result.rejected_files) == [(0, "0.csv", ["occur_date"])]
    assert (result.cleaning.raw_rows, result.rejected_count) == (2, 1)


HEADER = "INCIDENT_KEY,OCCUR_DATE,OCCUR_TIME"
CSV_FILES = {
    "a.csv": f'\ufeff{HEADER},weapon\n1,,,"bat, ""wooden""\nand old"\n\n  \n2\n',
    "b [new].CSV": "Unit.No,OCCUR_TIME,occur_date,INCIDENT_KEY,WEAPON,year\r\n007,,,3,NULL,1999\r\n8,,,2,knife,\r\n",
    "c.csv.gz": f"{HEADER},weapon\n4,,, unknown \n",
    "d.csv": f"{HEADER},never filled\n",
    "notes.txt": "These files came by post.\n",
}


def write_folder(folder, contents):
    folder.mkdir()
    for name, text in contents.items():
        (folder / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(folder)


def test_transform_reads_or_rejects_every_file_and_preserves_extra_columns(
    spark, tmp_path
):
    results = (
        transform_folder(
            spark,
            write_folder(tmp_path / "in", CSV_FILES),
            str(tmp_path / "from_folder"),
        ),
        transform_files(
            make_csv_snapshots(spark, *CSV_FILES.values()), str(tmp_path / "from_table")
        ),
    )
    multiline_value = 'Bat, "Wooden"\nAnd Old'
    expected = [
        ("1", 0, None, multiline_value),
        ("2", 1, None, None),
        ("3", 0, "007", None),
        ("4", 0, None, None),
    ]
    for result in results:
        assert (result.extra_columns, result.cleaning.raw_rows) == (
            ["UNIT.NO", "WEAPON"],
            5,
        )
        assert (
            collect_sorted_rows(
                result.cleaning.clean,
                "incident_key",
                "record_no",
                "`UNIT.NO`",
                "WEAPON",
            )
            == expected
        )
    assert collect_sorted_rows(results[0].rejected_files, "file_name") == [
        ("notes.txt",)
    ]


def test_folder_and_table_transforms_match_on_sample_files(spark, sample_dir, tmp_path):
    files_df = read_table(spark, sample_dir, "csv_snapshots")
    folder = write_folder(
        tmp_path / "in",
        {f"{row.file_id:09}.csv": row.content for row in files_df.collect()},
    )
    folder_result = transform_folder(spark, folder, str(tmp_path / "a"))
    table_result = transform_files(files_df, str(tmp_path / "b"))
    assert collect_sorted_rows(
        folder_result.cleaning.clean.drop("file_id")
    ) == collect_sorted_rows(table_result.cleaning.clean.drop("file_id"))


def test_least_frequent_extra_columns_over_limit_go_to_overflow_column(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(snapshots, "MOST_EXTRA_COLUMNS", 1)
    clean_df = transform_files(
        make_csv_snapshots(spark, f'{HEADER},a,b\n1,,,x,"Y"\n'), str(tmp_path)
    ).cleaning.clean
    assert collect_sorted_rows(clean_df, "A", snapshots.OTHER_FIELDS) == [
        ("X", '[["B","Y"]]')
    ]


def test_snapshot_round_trip_is_lossless_except_for_empty_strings(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "NULL",
        "nan",
        "007",
        "\t東京\u00a0",
        "\ufeffa",
        "a\x00b",
        "\x00",
        "x" * 50_000,
        None,
    ]
    df = make_df_from_columns(
        spark, boro=[*texts, ""], seq=range(len(texts) + 1), latitude=[*texts, ""]
    )
    actual = collect_sorted_rows(
        write_snapshot(df, str(tmp_path)), "seq", "boro", "latitude"
    )
    assert actual == [(seq, text, text) for seq, text in enumerate([*texts, None])]


def test_write_snapshot_overwrites_previous_snapshot_with_standard_csv(spark, tmp_path):
    write_snapshot(
        make_df_from_columns(spark, boro=["old"], latitude=["old"]), str(tmp_path)
    )
    write_snapshot(
        make_df_from_columns(spark, boro=['say "hi"'], latitude=["40.7"]), str(tmp_path)
    )
    assert [part.read_text() for part in tmp_path.glob("*.csv")] == [
        'BORO,Latitude\n"say ""hi""",40.7\n'
    ]


def test_write_snapshot_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_snapshot(make_df_from_columns(spark, boro=["x"]), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
