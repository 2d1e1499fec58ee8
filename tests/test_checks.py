"""Run checks on report tables made up here."""

from __future__ import annotations

from dealflow.plans import checks


def test_equal_tables_are_found_although_sums_were_rounded(spark):
    labels = [("USA", 2015), ("USA", 2016), (None, 2015)]
    tables = {
        "a": [0.1 + 0.2 + 0.3, 5.0, None],
        "b": [0.3 + 0.2 + 0.1, 5.0, None],  # another order of adding: the last digit differs
        "c": [0.6, 5.1, None],
        "d": [5.0, 0.6, None],  # the same total, other places
        "e": [0.6, 5.0, 0.0],
    }
    assert tables["a"][0] != tables["b"][0]
    rows = [(name, *label, value) for name, values in tables.items() for label, value in zip(labels, values)]
    rows += [("f", "USA", 2015, 0.6), ("f", "USA", 2016, 5.0), ("f", "China", 2015, None)]
    reports = spark.createDataFrame(rows, "report string, region string, year int, value double")
    got = checks.identical_pairs(reports, "made up").collect()
    assert [tuple(r) for r in got] == [("made up", "a", "b", 3)]
