"""Damage parsing against a plain Python reading of the same rule, on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from perilscope.functions import damage_usd
from perilscope.sources.dimension import conform_state_dimension, read_state_seed_csv

FACTORS = {"K": 1e3, "M": 1e6, "B": 1e9}


def brute_force(text):
    if text is None or text == "":
        return 0.0
    number = re.match(r"[0-9]*\.?[0-9]+", text)
    if not number:
        return None
    last = text[-1] if text[-1:].isascii() and text[-1:].isalpha() else ""
    return float(number.group(0)) * FACTORS.get(last.upper(), 1.0)


texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[ -]?[0-9]{0,4}(\.[0-9]{0,3})?[KkMmBbTt ]?\Z", fullmatch=True),
    st.text(alphabet="0123456789.,KMBkmb -", max_size=8),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_damage_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.usd for r in df.select("i", damage_usd("t").alias("usd")).collect()}
    for i, value in enumerate(values):
        expected = brute_force(value)
        assert got[i] == expected or (expected is not None and abs(got[i] - expected) <= 1e-9 * abs(expected))


def test_state_seed_csv_reads_as_text(spark, tmp_path):
    seed = tmp_path / "state_fips.csv"
    seed.write_text("state_fips,state_abbr,state_name\n01,AA,Alpha\n72,PR,Puerto Rico\nxx,ZZ,Bad Code \n")
    rows = conform_state_dimension(read_state_seed_csv(spark, str(seed))).orderBy("state_abbr").collect()
    assert [tuple(r) for r in rows] == [(1, "AA", "Alpha"), (72, "PR", "Puerto Rico"), (None, "ZZ", "Bad Code ")]


keys = st.integers(min_value=1, max_value=12)
values = st.one_of(st.none(), st.sampled_from(["a", "b", "", " c"]))


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(keys, values, max_size=10), st.dictionaries(keys, values, max_size=10))
def test_keyed_upsert_matches_a_dict_merge(spark, target, source):
    from perilscope.operators.upsert import keyed_upsert, upsert_changes

    schema = "k int, v string"
    t = spark.createDataFrame(list(target.items()), schema)
    s = spark.createDataFrame(list(source.items()), schema)
    merged = {r.k: r.v for r in keyed_upsert(t, s, ["k"]).collect()}
    assert merged == {**target, **source}
    changes = upsert_changes(t, s, ["k"], ["v"]).first()
    both = target.keys() & source.keys()
    assert changes.keys_updated == sum(target[k] != source[k] for k in both)
    assert changes.keys_unchanged == sum(target[k] == source[k] for k in both)
    assert changes.keys_inserted == len(source.keys() - target.keys())
    assert changes.keys_kept == len(target.keys() - source.keys())
    assert changes.rows_after == len(merged)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(keys, values), max_size=12), st.lists(st.tuples(keys, values), max_size=12))
def test_append_new_rows_matches_brute_force(spark, stored, incoming):
    from perilscope.operators.upsert import append_new_rows

    schema = "k int, v string"
    added = append_new_rows(spark.createDataFrame(stored, schema), spark.createDataFrame(incoming, schema))
    expected = sorted((row for row in incoming if row not in set(stored)), key=repr)
    assert sorted(map(tuple, added.collect()), key=repr) == expected
