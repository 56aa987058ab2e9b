"""Generic operators on small hand-built frames, checked against brute force in Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from perilscope.operators.broadcast import broadcast_if_small
from perilscope.operators.checks import ERROR, WARN, Rule, apply_checks, flags, rules_from_dicts, split_by_checks
from perilscope.operators.expectations import expect_all_or_drop, expectation_failures
from perilscope.operators.intervals import interval_join
from perilscope.operators.latest import latest_per_key
from perilscope.operators.measures import measure_query
from perilscope.operators.topk import top_k_by_sum
from perilscope.operators.upsert import append_new_rows, keyed_upsert, upsert_changes

RULES = [
    Rule(ERROR, "is_not_null_and_not_empty", "name"),
    Rule(ERROR, "is_in_range", "code", min_limit=1, max_limit=99),
    Rule(WARN, "is_not_null", "zone"),
    Rule(WARN, "is_in_range", "deaths", min_limit=0, max_limit=9999, filter="deaths IS NOT NULL"),
]


def _rows(spark):
    schema = "id int, name string, code int, zone int, deaths int"
    return spark.createDataFrame(
        [
            (1, "A", 1, 5, 0),  # clean; both bounds inclusive
            (2, "", 99, 5, None),  # empty name
            (3, None, 100, None, -1),  # two errors, two warnings
            (4, "B", None, None, 12000),  # NULL passes the range check; warn only
            (5, " ", 0, 1, 9999),  # a space is not empty; code 0 fails
            (5, " ", 0, 1, 9999),  # exact repeat
        ],
        schema,
    )


def test_apply_checks_lists_failures_in_rule_order(spark):
    checked = apply_checks(_rows(spark), RULES).orderBy("id").collect()
    names = [([e.name for e in r._errors], [w.name for w in r._warnings]) for r in checked]
    assert names == [
        ([], []),
        (["name_is_not_null_and_not_empty"], []),
        (["name_is_not_null_and_not_empty", "code_is_in_range"], ["zone_is_not_null", "deaths_is_in_range"]),
        ([], ["zone_is_not_null", "deaths_is_in_range"]),
        (["code_is_in_range"], []),
        (["code_is_in_range"], []),
    ]


def test_split_loses_no_row_and_warn_only_goes_to_both(spark):
    valid, quarantined = split_by_checks(_rows(spark), RULES)
    valid_ids = sorted(r.id for r in valid.collect())
    quarantined_ids = sorted(r.id for r in quarantined.collect())
    assert valid_ids == [1, 4]
    assert quarantined_ids == [2, 3, 4, 5, 5]
    assert set(valid_ids) | set(quarantined_ids) == {1, 2, 3, 4, 5}
    assert "_errors" not in valid.columns


def test_flags_count_every_failed_check(spark):
    counts = {(r.check_name, r.criticality): r.n for r in
              flags(apply_checks(_rows(spark), RULES)).groupBy("check_name", "criticality").agg(F.count("*").alias("n")).collect()}
    assert counts == {
        ("name_is_not_null_and_not_empty", "error"): 2,
        ("code_is_in_range", "error"): 3,
        ("zone_is_not_null", "warn"): 2,
        ("deaths_is_in_range", "warn"): 2,
    }


def test_rules_from_declarations():
    rules = rules_from_dicts([
        {"criticality": "warn", "filter": "x IS NOT NULL",
         "check": {"function": "is_in_range", "arguments": {"column": "X", "min_limit": 0, "max_limit": 5}}},
    ])
    assert rules == [Rule(WARN, "is_in_range", "X", 0, 5, "x IS NOT NULL")]
    assert rules[0].check_name == "x_is_in_range"


def test_expectations_drop_unless_true_and_count_failures(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (None, 11.0), (4, -2.0), (5, 10.0)], "id int, mag double")
    expectations = {"has_id": "id IS NOT NULL", "mag_ok": "mag BETWEEN -2 AND 10"}
    assert sorted(r.id for r in expect_all_or_drop(df, expectations).collect()) == [1, 4, 5]
    counts = {r.expectation: r.failed_rows for r in expectation_failures(df, expectations).collect()}
    assert counts == {"has_id": 1, "mag_ok": 2, "all": 2}


def test_expectation_counts_present_on_empty_input(spark):
    df = spark.createDataFrame([], "id int")
    counts = {r.expectation: r.failed_rows for r in expectation_failures(df, {"has_id": "id IS NOT NULL"}).collect()}
    assert counts == {"has_id": 0, "all": 0}


def test_latest_per_key_with_a_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(3000)] + [("cold", 1, "a"), ("cold", 7, "b"), ("tie", 3, "x"), ("tie", 3, "y")]
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(8)
    got = {r.k: (r.t, r.v, r.n) for r in latest_per_key(df, ["k"], ["t"], count_as="n").collect()}
    assert got == {"hot": (2999, "v2999", 3000), "cold": (7, "b", 2), "tie": (3, "y", 2)}


def test_keyed_upsert_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "old"), (2, "same"), (3, "kept")], "k int, v string")
    source = spark.createDataFrame([(1, "new"), (2, "same"), (4, "inserted")], "k int, v string")
    merged = {r.k: r.v for r in keyed_upsert(target, source, ["k"]).collect()}
    assert merged == {1: "new", 2: "same", 3: "kept", 4: "inserted"}
    changes = upsert_changes(target, source, ["k"], ["v"]).first().asDict()
    assert changes == {"keys_updated": 1, "keys_unchanged": 1, "keys_inserted": 1, "keys_kept": 1, "rows_after": 4}
    again = upsert_changes(keyed_upsert(target, source, ["k"]), source, ["k"], ["v"]).first().asDict()
    assert again["keys_updated"] == 0 and again["keys_unchanged"] == 3 and again["rows_after"] == 4


def test_append_new_rows_is_null_safe_and_keeps_repeats(spark):
    schema = "k int, v string, tags array<struct<name:string>>"
    stored = spark.createDataFrame([(1, None, [("a",)]), (2, "x", [])], schema)
    incoming = spark.createDataFrame(
        [(1, None, [("a",)]), (2, "x", []), (2, "x", [("b",)]), (3, "y", []), (3, "y", [])], schema
    )
    added = sorted((r.k, r.v, len(r.tags)) for r in append_new_rows(stored, incoming).collect())
    assert added == [(2, "x", 1), (3, "y", 0), (3, "y", 0)]
    assert append_new_rows(None, incoming).count() == 5


def test_interval_join_half_open_and_open_ended(spark):
    change = dt.datetime(2024, 9, 1)
    facts = spark.createDataFrame(
        [("a", "S1", dt.datetime(2024, 8, 31, 23)), ("b", "S1", change), ("c", "S2", change), ("d", "S1", dt.datetime(2020, 1, 1))],
        "id string, sku string, at timestamp",
    )
    prices = spark.createDataFrame(
        [("S1", dt.datetime(2024, 1, 1), change, Decimal("1.0")), ("S1", change, None, Decimal("2.0"))],
        "sku string, start timestamp, end timestamp, price decimal(18,6)",
    )
    got = {r.id: r.price for r in
           interval_join(facts, prices, ["sku"], "at", "start", "end", {"price": "price"}).collect()}
    assert got == {"a": Decimal("1.000000"), "b": Decimal("2.000000"), "c": None, "d": None}


def test_measure_query_and_top_k(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3), (None, 4), ("z", 3)], "g string, v int")
    m = {r.g: (r.total, r.n) for r in measure_query(df, ["g"], {"total": "sum(v)", "n": "count(1)"}).collect()}
    assert m == {"x": (3, 2), "y": (3, 1), None: (4, 1), "z": (3, 1)}
    assert measure_query(df, [], {"total": "sum(v)"}).first().total == 13
    top = [(r.g, r.v) for r in top_k_by_sum(df.filter("g IS NOT NULL"), ["g"], "v", 2, ["g"]).collect()]
    assert top == [("x", 3), ("y", 3)]


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    big = spark.range(50)
    plan = lambda df: spark.range(100).join(df, "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan(broadcast_if_small(small, max_rows=10)).lower()
    assert "broadcast" not in plan(broadcast_if_small(big, max_rows=10)).lower()


def test_rules_from_yaml_match_declared_rules():
    from perilscope.operators.checks import rules_from_yaml
    from perilscope.plans.storms import STORM_RULES

    text = """
- criticality: error
  check: {function: is_not_null_and_not_empty, arguments: {column: EVENT_ID}}
- criticality: error
  check: {function: is_not_null_and_not_empty, arguments: {column: STATE}}
- criticality: error
  check: {function: is_not_null, arguments: {column: BEGIN_DATE_TIME}}
- criticality: error
  check: {function: is_not_null_and_not_empty, arguments: {column: EVENT_TYPE}}
- criticality: error
  check: {function: is_in_range, arguments: {column: STATE_FIPS, min_limit: 1, max_limit: 99}}
- criticality: warn
  check: {function: is_not_null, arguments: {column: CZ_FIPS}}
- criticality: warn
  check: {function: is_in_range, arguments: {column: MAGNITUDE, min_limit: 0, max_limit: 500}}
- criticality: warn
  filter: DEATHS_DIRECT IS NOT NULL
  check: {function: is_in_range, arguments: {column: DEATHS_DIRECT, min_limit: 0, max_limit: 9999}}
"""
    assert rules_from_yaml(text) == STORM_RULES
    assert [r.check_name for r in STORM_RULES] == [
        "event_id_is_not_null_and_not_empty", "state_is_not_null_and_not_empty", "begin_date_time_is_not_null",
        "event_type_is_not_null_and_not_empty", "state_fips_is_in_range", "cz_fips_is_not_null",
        "magnitude_is_in_range", "deaths_direct_is_in_range",
    ]
