"""Dated-folder reads: one batch only, stamped with its date; a missing batch is an error."""

from __future__ import annotations

import json

import pytest

from paddock.sources import feeds
from paddock.sources.feeds import FolderFeeds


def test_batch_reads_only_its_folder_and_a_missing_one_fails(spark, tmp_path):
    # made-up result rows, one per batch folder
    root = tmp_path / "raw"
    for d, rid in (("2025-01-06", 1), ("2025-01-13", 2)):
        folder = root / d
        folder.mkdir(parents=True)
        (folder / "results.json").write_text(
            '{"resultId": %d, "raceId": 7, "driverId": 3, "position": "\\\\N", "points": 0.5}\n' % rid)
    feeds = FolderFeeds(spark, str(root))
    assert feeds.dates() == ["2025-01-06", "2025-01-13"]
    rows = feeds.batch("results", "2025-01-13").collect()
    assert [(r.resultId, r.position, r.points, r.file_date) for r in rows] == \
        [(2, "\\N", 0.5, "2025-01-13")]
    with pytest.raises(Exception):
        feeds.batch("results", "2025-01-20").collect()


def test_csv_keeps_blanks_and_tells_empty_text_from_null(spark, tmp_path):
    from paddock.sources.feeds import read_csv_typed

    path = tmp_path / "rows.csv"
    path.write_text('id,name,note\n1," lead","a ""b"", c"\n2,"trail ",""\n3,"é",\n')
    rows = read_csv_typed(spark, str(path), "id int, name string, note string").collect()
    assert [tuple(r) for r in rows] == [(1, " lead", 'a "b", c'), (2, "trail ", ""), (3, "é", None)]


def test_reading_before_the_first_folder_keeps_the_declared_schema(spark, tmp_path):
    from paddock.sources.feeds import FEEDS, FolderFeeds

    (tmp_path / "2025-01-06").mkdir()
    before = FEEDS["results"].schema.fieldNames()[:]
    none = FolderFeeds(spark, str(tmp_path)).batches_upto("results", "2000-01-01")
    assert none.columns == [*before, "file_date"] and none.count() == 0
    assert FEEDS["results"].schema.fieldNames() == before


def test_feed_missing_from_a_batch_folder_has_no_rows(spark, tmp_path):
    (tmp_path / "2025-01-06").mkdir()
    feeds = FolderFeeds(spark, str(tmp_path))
    none = feeds.batch("lap_times", "2025-01-06")
    assert none.count() == 0 and "file_date" in none.columns
    with pytest.raises(FileNotFoundError):
        feeds.batch("lap_times", "2025-01-07")


def test_large_json_arrays_are_shared_by_tasks(spark, tmp_path):
    file = tmp_path / "stops.json"
    # Made up for the test: texts with quotes, brackets and an opening brace.
    rows = [{"raceId": n, "stop": ['a "b", [c]', "\\N", "{", "é\\", None][n % 5]} for n in range(5000)]
    schema = feeds.PIT_STOPS_SCHEMA
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "50000b")
    try:
        for indent in (None, 2):  # objects in one line, or over several
            file.write_text(json.dumps(rows, indent=indent), encoding="utf-8")
            got = feeds.read_json_arrays(spark, str(file), schema, large=1000)
            assert got.schema == schema
            assert got.rdd.getNumPartitions() > 2
            assert sorted((r.raceId, r.stop) for r in got.collect()) == [
                (r["raceId"], r["stop"]) for r in rows]
    finally:
        spark.conf.set(size, before)


@pytest.mark.parametrize("odd", ["a}b", "}, {", '"}'])
def test_json_arrays_with_closing_braces_in_texts(spark, tmp_path, odd):
    file = tmp_path / "stops.json"
    # Made up for the test: no real stop number holds a brace.
    file.write_text(json.dumps([{"raceId": 1, "stop": odd}, {"raceId": 2, "stop": "x"}]))
    got = feeds.read_json_arrays(spark, str(file), feeds.PIT_STOPS_SCHEMA, large=0)
    assert sorted((r.raceId, r.stop) for r in got.collect()) == [(1, odd), (2, "x")]
