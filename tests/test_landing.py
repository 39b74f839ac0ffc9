"""Tests for reading landing zone files. All files, including malformed ones, are synthetic."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_category_json,
    make_df,
    record,
    write_dataset,
    write_files,
    write_landing,
)
from tests.compare import assert_rows_equal, run_duckdb_query
from tests.plain_csv import parse_snapshot_records
from trendstar.errors import MissingInputError
from trendstar.plans.sql import CLEANED_RECORDS
from trendstar.schemas import SNAPSHOT_COLUMNS
from trendstar.session import session_settings
from trendstar.settings import WHOLE_CSV_BYTES, WHOLE_CSV_SHARES
from trendstar.sinks.files import unpack_files
from trendstar.sources.landing import Landing
from trendstar.sources.queries import read_snapshot_csv

HEADER = ",".join(SNAPSHOT_COLUMNS)
FIELDS = (
    "",
    "  ",
    "plain",
    "  led by blanks",
    "trailed ",
    "None",
    "back\\slash\\",
    '5" disk',
    "#1 \U0001f600",
    '""',
    '""""',
    '"a,b"',
    '  " spaced "',
    '"say ""hi"", twice"',
    '"ends in backslash\\"',
    '"two\nlines"',
    '"\n"',
    '"crlf\r\n\r\ninside"',
    '"one,\n"",looks like a field\n,three"',
    '"' + "a line without quotes\n" * 30 + '"',
)

# Fields containing a CR that Spark's built-in reader cannot distinguish from a line ending.
FIELDS_WITH_CR = ('"line\r"', '"\r"', '"\r\r"', "bare\rinside")

# Treat the test files as large and read them in splits smaller than some of their fields.
SPLIT_READ_CONF = {
    WHOLE_CSV_BYTES.name: "500",
    WHOLE_CSV_SHARES.name: "0",
    "spark.sql.files.maxPartitionBytes": "257",
}


def _make_fuzzed_csv(
    rng: random.Random, num_records: int, fields: tuple[str, ...] = FIELDS
) -> str:
    lines = [HEADER]
    for _ in range(num_records):
        num_fields = rng.choice((0, 2, 7, 12, 12, 12, 14))
        lines.append(
            ",".join(rng.choices(fields, [9] * (len(fields) - 1) + [1], k=num_fields))
        )
    text = "".join(line + rng.choice(("\n", "\r\n")) for line in lines)
    return rng.choice((text, text.rstrip("\r\n")))


def _read_records(landing: Landing):
    return landing.records().select("source_file", "region", *SNAPSHOT_COLUMNS)


@pytest.mark.parametrize(
    "settings", [{}, SPLIT_READ_CONF], ids=["whole files", "in blocks"]
)
def test_fuzzed_csv_matches_reference_parser(spark, tmp_path, settings):
    rng = random.Random(1)
    files = {
        "US/a.csv": _make_fuzzed_csv(rng, 90),
        "US/late/b+c 100%.csv": _make_fuzzed_csv(rng, 40),
        "MIDDLE EAST/[1].csv": _make_fuzzed_csv(rng, 40),
        "GB/short.csv": _make_fuzzed_csv(rng, 2),
        "GB/returns.csv": _make_fuzzed_csv(rng, 60, FIELDS_WITH_CR * 3 + FIELDS),
        "GB/last.csv": f'{HEADER}\na,"line\r"\r\nb,"\r",,\n"\r"',
        "GB/blanks.csv": "\r\n" * 200 + f" \n{HEADER}\n \t\n\r\nv\n  \r\n ",
        "GB/header-only.csv": HEADER,
        "GB/empty.csv": "",
        "GB/cut.csv.tmp": f'{HEADER}\nv,"cut off',
    }
    landing = Landing(spark, write_files(tmp_path / "landing {1} 5% é+", files))
    with session_settings(spark, settings):
        assert_rows_equal(_read_records(landing), parse_snapshot_records(files))


@pytest.mark.parametrize(("copies", "is_shared"), [(1, True), (3, False)])
def test_splits_file_only_to_avoid_straggler_task(
    spark, tmp_path, as_if_large, copies, is_shared
):
    files = {
        f"US/{copy}.csv": _make_fuzzed_csv(random.Random(2), 60)
        for copy in range(copies)
    }
    with session_settings(spark, {**SPLIT_READ_CONF, WHOLE_CSV_SHARES.name: "2"}):
        records_df = _read_records(Landing(spark, write_files(tmp_path, files)))
        num_splits = (
            records_df.select("source_file", F.spark_partition_id()).distinct().count()
        )
        assert (num_splits > copies) == is_shared
        assert_rows_equal(records_df, parse_snapshot_records(files))


def test_dataset_snapshots_match_reference_parser(spark, medium_dataset):
    _, files = run_duckdb_query(medium_dataset, "SELECT path, body FROM snapshot_files")
    assert_rows_equal(
        read_snapshot_csv(spark, medium_dataset), parse_snapshot_records(dict(files))
    )


def test_delivered_at_is_file_modification_time(spark, tmp_path):
    landing = Landing(spark, write_landing(tmp_path, [record()]))
    os.utime(tmp_path / "US" / "a.csv", (86_400, 86_400))
    assert_rows_equal(
        landing.records().select("delivered_at"), [(datetime(1970, 1, 2),)]
    )


@pytest.mark.parametrize("spelling", ["{}/", "file:{}", "file://{}", "{}/US/..//."])
def test_normalizes_root_path(spark, tmp_path, spelling):
    landing = Landing(spark, spelling.format(write_landing(tmp_path, [record()])))
    assert_rows_equal(
        landing.records().select("region", "source_file"), [("US", "US/a.csv")]
    )
    assert_rows_equal(landing.categories(), [("US", 1, "Music")])


def test_unpacks_files_into_directory_with_special_characters(spark, tmp_path):
    output_dir = tmp_path / "a b+é 5%=#"
    unpack_files(
        make_df(spark, [("US/a.csv.gz", "é\r\n")], "path string, body string"),
        str(output_dir),
    )
    assert (output_dir / "US" / "a.csv.gz").read_bytes() == "é\r\n".encode()


def test_preserves_special_characters_in_archived_paths(spark, tmp_path):
    paths = (
        "US/_late.csv",
        "US/.b.csv",
        "US/_retry/c%3A.csv",
        "US/2024-06-15T10:00:00 100%3A.csv",
        "US/escaped=%25.csv",
        "_/a.csv",
        "/a.csv",
    )
    files = dict.fromkeys(paths, f"{HEADER}\nv")
    archived_files = [(path, path.split("/")[0], body) for path, body in files.items()]
    dataset = write_dataset(tmp_path, snapshot_files=archived_files)
    assert_rows_equal(read_snapshot_csv(spark, dataset), parse_snapshot_records(files))


def test_logs_hidden_files_skipped_by_spark(spark, tmp_path, caplog):
    hidden_paths = ("US/_late.csv", "US/deep/.b.csv", "US/_retry/deep/c.csv")
    other_paths = ("US/a.csv", "US/_temporary/0/d.csv", "US/_SUCCESS")
    root = write_files(
        tmp_path, dict.fromkeys(hidden_paths + other_paths, f"{HEADER}\nv")
    )
    assert Landing(spark, root).records().count() == 1
    logged_paths = [
        entry.args[0] for entry in caplog.records if "is not read" in entry.msg
    ]
    assert sorted(logged_paths) == sorted(
        f"file:{root}/{path}" for path in hidden_paths
    )


def test_discovers_regions_from_directories(spark, tmp_path):
    single_row_csv = f"{HEADER}\nv"
    files = {
        "US/a.csv": single_row_csv,
        "region=A%2FB/a.csv": single_row_csv,
        "_logs/a.csv": single_row_csv,
    }
    landing = Landing(spark, write_files(tmp_path, files))
    assert landing.regions() == ["A/B", "US"]
    assert_rows_equal(landing.records(["A/B"]).select("region"), [("A/B",)])
    with pytest.raises(MissingInputError, match="no folder for GB"):
        landing.records(["US", "GB"])
    with pytest.raises(MissingInputError, match="does not exist"):
        Landing(spark, str(tmp_path / "nowhere")).records()


def test_malformed_category_json_does_not_affect_valid_items(spark, tmp_path):
    documents = {
        "US": make_category_json(
            ("01", "Music"), ("1", "Music"), ("x", "Odd"), (7, "Bare"), ("2", None)
        ),
        "GB": '{"items": [null, {"id": "3", "snippet": 5}, '
        '{"id": "4", "snippet": {"title": " a "}}]}',
        "AU": '{"items": null}',
        "BR": '{"items": []}',
        "CA": "{}",
        "DE": "",
        "ZA": '{"items": [{"id": "1", "snippet": {"title": "Whole"}}, {"id": "2", "snip',
    }
    files = {
        f"{region}/{region}_category_id.json": body
        for region, body in documents.items()
    }
    files["US/old_US_category_id.json"] = files["NZ/notes.json"] = documents["US"]
    assert_rows_equal(
        Landing(spark, write_files(tmp_path, files)).categories(),
        [
            ("US", 1, "Music"),
            ("US", 1, "Music"),
            ("US", None, "Odd"),
            ("US", 7, "Bare"),
            ("US", 2, None),
            ("GB", None, None),
            ("GB", 3, None),
            ("GB", 4, " a "),
        ],
    )


def test_region_without_category_file_has_no_categories(spark, tmp_path):
    assert (
        Landing(spark, write_files(tmp_path, {"NZ/a.csv": HEADER}))
        .categories()
        .isEmpty()
    )


def test_rejects_path_traversal_in_archived_files(spark, tmp_path):
    dataset = write_dataset(tmp_path, snapshot_files=[("../US/a.csv", "US", HEADER)])
    with pytest.raises(Exception, match="leads out of the folder"):
        read_snapshot_csv(spark, dataset)
