"""Keyed merges against row-at-a-time models, including null keys and repeats."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from tillcraft.operators import merge

KEYS = ["username", "campaign_id", "feedback_date"]
SCHEMA = "file_name string, position int, username string, campaign_id string, feedback_date date, comment string"
TARGET = "id bigint, username string, campaign_id string, feedback_date date, comment string"

users = st.sampled_from(["ann", "bob", None])
camps = st.sampled_from(["C1", "c1", None])
days = st.sampled_from([dt.date(2026, 1, 1), None])
comments = st.sampled_from(["good", "bad", None])
records = st.lists(st.tuples(st.sampled_from(["a.json", "b.json"]), users, camps, days, comments), max_size=12)
targets = st.lists(st.tuples(users, camps, days, comments), max_size=5)


def _incoming(spark, recs):
    rows = [(f, i + 1, u, c, d, m) for i, (f, u, c, d, m) in enumerate(recs)]
    return spark.createDataFrame(rows, SCHEMA)


def _target(spark, tgt):
    seen, rows = set(), []
    for i, (u, c, d, m) in enumerate(tgt):
        if None not in (u, c, d) and (u, c, d) in seen:
            continue
        seen.add((u, c, d))
        rows.append((i + 1, u, c, d, m))
    return spark.createDataFrame(rows, TARGET), rows


def _ordered(recs):
    rows = [(f, i + 1, u, c, d, m) for i, (f, u, c, d, m) in enumerate(recs)]
    return sorted(rows, key=lambda r: (r[0], r[1]))


@settings(max_examples=8, deadline=None)
@given(records, targets)
def test_first_write_wins(spark, recs, tgt):
    target, target_rows = _target(spark, tgt)
    taken = {(u, c, d) for _, u, c, d, _ in target_rows if None not in (u, c, d)}
    expected = []
    for f, p, u, c, d, m in _ordered(recs):
        key = (u, c, d)
        if None in key:
            expected.append((f, p))
        elif key not in taken:
            taken.add(key)
            expected.append((f, p))
    got = merge.insert_new(target, _incoming(spark, recs), KEYS, ["file_name", "position"])
    assert sorted((r["file_name"], r["position"]) for r in got.collect()) == sorted(expected)


@settings(max_examples=8, deadline=None)
@given(records, targets)
def test_last_write_wins_keeps_identity(spark, recs, tgt):
    target, target_rows = _target(spark, tgt)
    model = {}
    loose = []
    for i, u, c, d, m in target_rows:
        if None in (u, c, d):
            loose.append((i, None, None, m, "kept"))
        else:
            model[(u, c, d)] = [i, None, None, m, "kept"]
    for f, p, u, c, d, m in _ordered(recs):
        key = (u, c, d)
        if None in key:
            loose.append((None, f, p, m, "inserted"))
        elif key in model:
            row = model[key]
            row[3] = m
            if row[4] == "kept":
                row[4] = "updated"
        else:
            model[key] = [None, f, p, m, "inserted"]
    expected = sorted([tuple(v) for v in model.values()] + loose, key=str)
    got = merge.upsert_last_wins(target, _incoming(spark, recs), KEYS, ["file_name", "position"], ["comment"])
    out = sorted([(r["origin_id"], r["first_file_name"], r["first_position"], r["comment"], r["action"])
                  for r in got.collect()], key=str)
    assert out == expected


def test_assign_ids_are_increasing_above_target_and_partition_free(spark):
    rows = [(f, p) for f in ("b.json", "a.json", "c.json") for p in (3, 1, 2)]
    df = spark.createDataFrame(rows, "file_name string, position int")
    for parts in (1, 5):
        got = merge.assign_ids(df.repartition(parts), "file_name", "position", 100).collect()
        ordered = [r["id"] for r in sorted(got, key=lambda r: (r["file_name"], r["position"]))]
        assert ordered == sorted(ordered) and len(set(ordered)) == len(ordered) and min(ordered) > 100


def test_upsert_replace_null_safe_keys(spark):
    target = spark.createDataFrame([("C1", None, 5), ("C2", "W", 1)], "campaign_id string, product string, n int")
    fresh = spark.createDataFrame([("C1", None, 7), ("C3", "W", 2)], "campaign_id string, product string, n int")
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           merge.upsert_replace(target, fresh, ["campaign_id", "product"], null_safe=True).collect()}
    assert got == {("C1", None): (7, "updated"), ("C2", "W"): (1, "kept"), ("C3", "W"): (2, "inserted")}


def test_constraint_violations(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "source_id int, username string")
    got = {r["rule"]: r["violations"] for r in
           merge.constraint_violations(df, "silver_feedback", ["username"], ["source_id"]).collect()}
    assert got == {"not_null:username": 1, "unique": 1}


group_keys = st.tuples(st.sampled_from(["C1", "C2", None]), st.sampled_from(["W", None]))
measures = st.integers(min_value=0, max_value=9)


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(group_keys, measures, max_size=5), st.dictionaries(group_keys, measures, max_size=5),
       st.booleans())
def test_replace_by_key_matches_a_model(spark, old, new, null_safe):
    schema = "campaign_id string, product string, n int, score int"
    target = spark.createDataFrame([(c, p, n, 1) for (c, p), n in old.items()], schema)
    incoming = spark.createDataFrame([(c, p, n, None) for (c, p), n in new.items()], schema)
    got = sorted(((r[0], r[1], r[2], r[3], r[4]) for r in merge.upsert_replace(
        target, incoming, ["campaign_id", "product"], null_safe=null_safe, reset={"score": None}).collect()),
        key=str)

    def matches(a, b):
        return a == b and (null_safe or None not in a)

    expected = []
    for key, n in old.items():
        hit = [k for k in new if matches(key, k)]
        expected.append((*key, new[hit[0]], None, "updated") if hit else (*key, n, 1, "kept"))
    for key, n in new.items():
        if not any(matches(k, key) for k in old):
            expected.append((*key, n, None, "inserted"))
    assert got == sorted(expected, key=str)
