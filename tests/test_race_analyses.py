"""Lap analyses, version histories and strength models against SQL and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from paddock.plans import  laps, strength


LAPS = "race_id long, driver_id long, lap int, milliseconds int"


def test_gaps_with_ties_and_missing_laps(spark):
    rows = [(1, 7, 1, 100), (1, 7, 2, 100), (1, 8, 1, 90), (1, 8, 2, 110), (1, 9, 1, 130), (1, 9, 3, 90),
            (1, 5, 1, None), (1, 5, 2, 80), (1, None, 1, 1), (1, 7, 1, 120)]
    found = laps.lap_gaps(spark.createDataFrame(rows, LAPS))
    assert {(r.driver_id, r.lap): tuple(r)[3:] for r in found.collect()} == {
        (7, 1): (100, 2, 10, 10), (7, 2): (200, 1, 0, None), (8, 1): (90, 1, 0, None),
        (8, 2): (200, 1, 0, None), (9, 1): (130, 3, 40, 30), (9, 3): (None,) * 4,
        (5, 1): (None,) * 4, (5, 2): (None,) * 4}


def test_stints_with_repeated_and_untimed_stops(spark):
    rows = [(1, 7, k, 100 + 2 * k) for k in (1, 2, 3, 4, 5, 7, 8)]
    stops = [(1, 7, "1", 3), (1, 7, "2", 3), (1, 7, "3", 6), (1, 7, "4", None), (1, 8, "1", 2)]
    found = laps.stint_pace(spark.createDataFrame(rows, LAPS), spark.createDataFrame(
        stops, "race_id long, driver_id long, stop string, lap int"))
    assert [tuple(r)[2:] for r in found.orderBy("stint").collect()] == [
        (1, 1, 3, 3, 104.0, None), (2, 4, 5, 2, 109.0, 2.0), (3, 7, 8, 2, 115.0, 2.0)]


def test_every_check_of_results_and_laps(spark):
    timed = [(1, d, k, 60_000 + k) for d in (1, 2, 3, 4, 5) for k in (1, 2)]
    results = [(1, 2, 120_003, "1:00.001"), (2, 3, 120_003, "1:00.001"), (3, 2, 99, "1:00.001"),
               (4, 2, None, "1:00.002"), (6, 1, 5, "x")]
    rows = [(k, 1, d, n, ms, fast, "b") for k, (d, n, ms, fast) in enumerate(results)]
    rows.append((9, 1, 1, 77, 1, None, "a"))  # an older row that no longer counts
    found = laps.reconcile_results_laps(spark.createDataFrame(
        rows, "result_id long, race_id long, driver_id long, laps int, milliseconds long, "
              "fastest_lap_time string, file_date string"), spark.createDataFrame(timed, LAPS))
    assert {tuple(r)[1:] for r in found.collect()} == {
        (2, "laps", 3, 2), (3, "race_time", 99, 120_003), (4, "fastest_lap", 60_002, 60_001),
        (5, "no_result", None, 2), (6, "laps", 1, 0)}
