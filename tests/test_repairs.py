"""A warehouse that breaks its keys: what stays, what is rejected and why."""

import os

from orderlake.operators import keys


def test_the_smallest_row_of_a_key_stays_and_faults_come_in_order(spark):
    rows = [("a", "x", "2"), ("a", "x", "1"), ("a", "x", "1"), ("a", "gone", "0"), ("b", "gone", None), ("b", "", "1"), (None, "x", "1")]
    table = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], f"id string, parent string, v string, {keys.ROW} long")
    parents = spark.createDataFrame([("x",), ("",)], "p string")
    judged = keys.judge_repeats(keys.judge_references(table, {"parent": parents}), "id")
    found = sorted(map(tuple, judged.collect()), key=str)
    assert found == sorted([
        ("a", "x", "2", "repeated_key"), ("a", "x", "1", None), ("a", "x", "1", "repeated_key"), ("a", "gone", "0", "missing_parent"),
        ("b", "gone", None, "null_value"), ("b", "", "1", None), (None, "x", "1", "null_value"),
    ], key=str)
