"""A 12-row hand-made release table with known answers.

The rows are invented for the tests; `img` labels each row.  Every measure is
a multiple of 0.25, so sums are exact.
"""

from __future__ import annotations

import datetime as dt

from releaselens.schema import RELEASE_SCHEMA

D = dt.date.fromisoformat

ROWS = [
    ("r01", "Star Raid", "PS4", "Shooter", "Apex", "Nova", 8.0, 10.0, 5.0, 1.0, 3.0, 1.0, D("2015-01-01"), D("2020-01-01")),
    ("r02", "Star Raid", "PC", "Shooter", "Apex", "Nova", 7.0, 2.0, 1.0, None, 0.75, 0.25, D("2014-12-31"), D("2020-01-01")),
    ("r03", "Star Raid II", "PS4", "Shooter", "Apex", "Nova", 9.0, 12.0, 6.0, 1.0, 4.0, 1.0, D("2016-01-01"), D("2020-01-01")),
    ("r04", "STAR RAID III", "PS4", "Shooter", "Apex", "Orbit", 7.5, 8.0, 4.0, 0.5, 2.5, 1.0, D("2017-01-01"), None),
    ("r05", "Star Raid, Reloaded", "PS4", "Action", "Apex", "Orbit", 6.0, 6.0, 3.0, 0.5, 2.0, 0.5, D("2018-01-01"), D("2020-01-01")),
    ("r06", "Goal 20", "NS", "Sports", "Bolt", "Pitch", 7.0, 4.0, 1.0, 2.0, 0.75, 0.25, D("2020-12-31"), D("2021-01-01")),
    ("r07", "Goal 21", "NS", "Sports", "Bolt", "Pitch", 8.5, 4.0, 1.0, 2.0, 0.75, 0.25, D("2021-01-01"), D("2021-06-01")),
    ("r08", "Quiet Tale", "PC", "Adventure", "Cedar", "Moss", None, None, None, None, None, None, D("2016-05-05"), None),
    ("r09", "No Date", "PC", "Action", "Cedar", "Moss", 5.0, 1.0, 0.5, 0.0, 0.25, 0.25, None, None),
    ("r10", None, "PC", "Action", "Bolt", "Pitch", None, 0.5, 0.5, None, None, None, D("2019-03-03"), None),
    ("r11", "100% Puzzle", "NS", None, None, None, 4.0, 0.25, 0.0, 0.25, 0.0, 0.0, D("2019-07-07"), D("2020-01-01")),
    ("r12", "1000 Puzzles", "NS", "Puzzle", "Dune", "Moss", 9.0, 1.0, 0.25, 0.25, 0.25, 0.25, D("2024-01-01"), D("2024-02-02")),
]


def tiny(spark):
    return spark.createDataFrame(ROWS, RELEASE_SCHEMA)
