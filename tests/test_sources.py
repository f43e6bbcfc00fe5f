"""Tests for file readers and writers. The malformed lines are synthetic test data."""

import gzip
import math
from datetime import date
from pathlib import Path

import pytest

from blotter.filesystem import FileSystem
from blotter.quality.files import check_headers
from blotter.settings import overridden
from blotter.sources.archive import FEED, INITIAL, Archive
from blotter.sources.csv_files import read_csv
from blotter.sources.deliveries import read_delivery, stream_landing
from blotter.sources.export import write_csv_files, write_text_files
from blotter.sources.headers import read_by_header
from blotter.sources.landing import list_files, read_lines
from blotter.sources.replay import NUM_BATCHES, replaying
from blotter.streaming.sinks import for_each_batch
from blotter.street import STREET_SCHEMA
from tests.archives import HEADER
from tests.deliveries import MAY, land
from tests.helpers import NO_COALESCING, to_multiset, create_df, get_physical_plan

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "700"}
LINES_SCHEMA = "file_name string, line_no long, line string"


def test_malformed_lines_are_padded_truncated_or_nulled_but_not_rejected(
    spark, tmp_path
):
    lines = [
        "short,2023-05",
        "long,2023-05-31,,,1e1,-.5,,,,,,,extra,fields",
        "unreadable,2023-13,,,NaN,1d",
        '"",2023,,, 1,n/a',
        "",
        "   ",
        HEADER,
    ]
    df = read_delivery(spark, land(tmp_path / "damaged.csv", lines))
    assert df.select("crime_id", "month", "longitude", "latitude").collect() == [
        ("short", date(2023, 5, 1), None, None),
        ("long", date(2023, 5, 31), 10.0, -0.5),
        ("unreadable", None, None, None),
        (None, None, None, None),
        ("Crime ID", None, None, None),
    ]


def test_lenient_parsing_accepts_extra_formats_and_nulls_invalid_values(
    spark, tmp_path
):
    lines = [
        "a,2023,,,1d, -2.5F ",
        "b, 2023-5-7 ,,,-Inf,NaN",
        "c,2023-2-30,,,inf,nan",
        "d,23,,,1e",
    ]
    df = read_csv(spark, land(tmp_path / "odd.csv", lines), STREET_SCHEMA, lenient=True)
    assert to_multiset(df.select("month", "longitude", "latitude")) == to_multiset(
        [
            (date(2023, 1, 1), 1.0, -2.5),
            (date(2023, 5, 7), -math.inf, math.nan),
            *[(None,) * 3] * 2,
        ]
    )


@pytest.mark.parametrize("reader", ["batch", "stream", "by header"])
def test_readers_keep_tab_only_and_very_wide_lines(spark, tmp_path, reader):
    ids = ["\t", *(f"id{i}" for i in range(300)), " \t"]
    land(tmp_path / "in/long.csv", [*ids, "   ", '"a,b"' + "," * 21_000])
    (tmp_path / "in/tab first.csv").write_text("\n\t\nsecond\n")
    folder, rows = str(tmp_path / "in"), []
    with overridden(spark, SMALL_SPLITS_CONF):
        if reader == "stream":
            stream = stream_landing(spark, folder)
            checkpoint = str(tmp_path / "checkpoint")
            query = for_each_batch(
                stream, lambda batch_df, _: rows.extend(batch_df.collect()), checkpoint
            )
            query.awaitTermination()
        else:
            df = (read_csv if reader == "batch" else read_by_header)(
                spark, folder, STREET_SCHEMA
            )
            assert df.rdd.getNumPartitions() > 2
            rows = df.where("crime_id != 'Crime ID'").collect()
    extra_ids = ["\t"] if reader == "by header" else []
    assert sorted(row.crime_id for row in rows) == sorted(
        [*ids, "a,b", "second", *extra_ids]
    )


def test_header_check_parses_quoted_name_after_leading_space(spark):
    lines_df = create_df(
        spark, LINES_SCHEMA, [("a.csv", 1, HEADER.replace("Location", ' "Loca,tion"'))]
    )
    assert check_headers(lines_df).collect() == [("a.csv", 12, 0, None, "ok")]


def test_gzip_file_with_crlf_line_endings_matches_plain_file(spark, tmp_path):
    plain_df = read_delivery(spark, land(tmp_path / "plain.csv", MAY))
    (tmp_path / "may.csv.gz").write_bytes(
        gzip.compress("\r\n".join([HEADER, *MAY]).encode())
    )
    gzip_df = read_delivery(spark, str(tmp_path / "may.csv.gz"))
    assert to_multiset(gzip_df.drop("source_file")) == to_multiset(
        plain_df.drop("source_file")
    )


@pytest.mark.parametrize(
    "extra", [[], ["two\nlines", "carriage\rreturn", "both\r\nof them"]]
)
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, extra):
    texts = [
        " padded ",
        '"quoted"',
        "a,b",
        "back\\",
        '\\"',
        "#note",
        "\t",
        "🚓",
        None,
        *extra,
    ]
    rows = [(text, text, f"file {i % 2}.csv") for i, text in enumerate(texts)]
    df = create_df(spark, "a string, b string, file_name string", rows)
    multiline = write_csv_files(df, str(tmp_path))
    assert multiline == bool(extra)
    result_df = read_csv(spark, str(tmp_path), df.drop("file_name").schema, multiline)
    assert to_multiset(result_df) == to_multiset(rows)


@pytest.mark.parametrize("storage", ["mounted", "joining", "object store"])
def test_text_files_are_written_byte_for_byte(spark, tmp_path, monkeypatch, storage):
    if storage != "mounted":
        monkeypatch.setattr(FileSystem, "mounted_path", lambda *_: None)
        monkeypatch.setattr(
            FileSystem, "can_join_files", lambda *_: storage == "joining"
        )
    files = {
        "long é.csv": [f"line {n}" for n in range(500)],
        "short.csv": ["", ' "a" ', ""],
    }
    rows = [
        (name, n, line) for name, lines in files.items() for n, line in enumerate(lines)
    ]
    with overridden(spark, NO_COALESCING):
        write_text_files(
            create_df(spark, LINES_SCHEMA, rows[::-1]),
            str(tmp_path),
            lines_per_piece=50,
        )
    written = {
        path.name: path.read_text(encoding="utf-8") for path in tmp_path.iterdir()
    }
    assert written == {name: "\n".join(lines) + "\n" for name, lines in files.items()}


@pytest.mark.parametrize("name", ["../escape.csv", "_hidden.csv"])
def test_write_rejects_unreadable_file_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="could not read"):
        write_text_files(
            create_df(spark, LINES_SCHEMA, [(name, 1, "a")]), str(tmp_path / "out")
        )
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_write_does_not_overwrite_existing_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("precious")
    with pytest.raises(FileExistsError):
        write_text_files(
            create_df(spark, LINES_SCHEMA, [("a.csv", 1, "new")]), str(tmp_path)
        )
    assert (tmp_path / "a.csv").read_text() == "precious"


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" if n % 9 else "" for n in range(400)],
        "short.csv": MAY,
    }
    for name, lines in files.items():
        land(tmp_path / name, lines)
    with overridden(spark, SMALL_SPLITS_CONF):
        numbered_lines = to_multiset(
            read_lines(spark, str(tmp_path)).drop("modified_at")
        )
    assert numbered_lines == to_multiset(
        (name, n, line)
        for name in files
        for n, line in enumerate([HEADER, *files[name]], start=1)
    )


def test_readers_load_files_recursively(spark, tmp_path):
    for name in ("top.csv", "2023-05/may.csv", "force=north/2023/june.csv"):
        land(tmp_path / name, MAY)
    positional_rows = to_multiset(read_delivery(spark, str(tmp_path)))
    assert positional_rows.total() == 3 * len(MAY)
    assert (
        to_multiset(read_by_header(spark, str(tmp_path), STREET_SCHEMA))
        == positional_rows
    )
    assert read_lines(spark, str(tmp_path)).count() == 3 * (len(MAY) + 1)


def test_read_lines_distinguishes_files_with_same_basename(spark, tmp_path):
    for force in ("north", "south"):
        land(tmp_path / force / "may.csv", MAY)
    line_counts_df = (
        read_lines(spark, str(tmp_path)).groupBy("file_name").max("line_no")
    )
    assert dict(line_counts_df.collect()) == {"north/may.csv": 9, "south/may.csv": 9}


def test_readers_load_delivery_replayed_as_part_files(spark, sample_archive, tmp_path):
    df = Archive(spark, sample_archive).delivery_text(INITIAL)
    df.repartition(2).write.parquet(Archive(spark, str(tmp_path)).location(INITIAL))
    with replaying(spark, str(tmp_path)) as replay:
        folder = replay.delivery(INITIAL).folder
        by_header_df = read_by_header(spark, folder, STREET_SCHEMA)
        assert to_multiset(by_header_df) == to_multiset(read_delivery(spark, folder))
        assert read_lines(spark, folder).where("line_no > 1").count() == df.count()


def test_header_mapping_applies_to_all_file_splits(spark, tmp_path):
    rows = [(f"id{n}", date(2023, 5, 1), None) for n in range(300)]
    body = "".join(f"x,2023-05,{crime_id}\n" for crime_id, _, _ in rows)
    (tmp_path / "moved.csv").write_text(f"Ward,MONTH,crime-id\n{body}")
    with overridden(spark, SMALL_SPLITS_CONF):
        result_df = read_by_header(spark, str(tmp_path), STREET_SCHEMA)
        assert to_multiset(
            result_df.select("crime_id", "month", "location")
        ) == to_multiset(rows)


def test_list_files_reads_no_content_and_skips_marker_files(spark, tmp_path):
    land(tmp_path / "may.csv", MAY)
    for marker in ("_SUCCESS", ".upload"):
        (tmp_path / marker).write_text("x")
    files_df = list_files(spark, str(tmp_path))
    assert [row.file_name for row in files_df.collect()] == ["may.csv"]
    assert "content" not in get_physical_plan(files_df).replace(str(tmp_path), "")


@pytest.mark.parametrize("files", [1, 7])
def test_feed_replay_emits_all_rows_in_multiple_batches(
    spark, awkward_archive, tmp_path, files
):
    feed_df = Archive(spark, awkward_archive).feed()
    archive_dir = str(tmp_path / "archive")
    feed_df.repartition(files).write.parquet(Archive(spark, archive_dir).location(FEED))
    batches = []
    with replaying(spark, archive_dir) as replay:
        for stream in replay.feed_streams(["record_id"]):
            for_each_batch(
                stream,
                lambda batch_df, _: batches.append(batch_df.collect()),
                str(tmp_path / "checkpoint"),
            ).awaitTermination()
        was_copied = any(Path(replay.folder).iterdir())
    assert len(batches) == NUM_BATCHES and was_copied == (files < NUM_BATCHES)
    assert to_multiset(sum(batches, [])) == to_multiset(feed_df.select("record_id"))
    assert not Path(replay.folder).exists()
