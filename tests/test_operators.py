"""Operator tests against brute-force references, with partition coalescing off to exercise partition boundaries."""

from datetime import date, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, count, desc, desc_nulls_last

from revlake.operators import components, grouping, joins, repeats
from revlake.operators.ranking import keep_last, ranked, top_per_group
from revlake.operators.sequences import consecutive_pairs, label_islands, running_totals
from tests.support import assert_tables_equal, collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def separate_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def day(number):
    return None if number is None else date(2024, 1, 1) + timedelta(number)


def test_keep_last_returns_whole_rows_and_groups_null_keys(spark):
    versions = [
        ("a", 2, None),
        ("a", 1, "old"),
        ("a", None, "oldest"),
        (None, 4, "y"),
        (None, 3, "x"),
        ("", 5, "z"),
    ]
    df = spark.createDataFrame(versions, "key string, place int, value string")
    assert collect_sorted_rows(keep_last(df, ["key"], "place")) == [
        (None, 4, "y"),
        ("", 5, "z"),
        ("a", 2, None),
    ]


def test_top_per_group(spark):
    df = spark.range(10).withColumn("group", col("id") < 9)
    top_df = top_per_group(df, ["group"], [desc("id")], 2)
    assert collect_sorted_rows(top_df) == [(7, True, 2), (8, True, 1), (9, False, 1)]


def test_ranked_sorts_and_gives_ties_equal_rank(spark):
    summary_df = spark.createDataFrame(
        [(1,), (None,), (5,), (5,), (None,)], "value int"
    )
    result = ranked(summary_df, desc_nulls_last("value")).collect()
    assert list(map(tuple, result)) == [(5, 1), (5, 1), (1, 3), (None, 4), (None, 4)]


def test_metrics_by_dimension_keeps_null_groups_and_skips_missing_dimensions(spark):
    df = spark.createDataFrame([("x", None), (None, None), ("x", 1)], "a string, b int")
    counts_df = grouping.metrics_by_dimension(
        df, ["a", "absent", "b"], count("*").alias("rows")
    )
    assert collect_sorted_rows(counts_df) == [
        ("a", None, 1),
        ("a", "x", 2),
        ("b", None, 2),
        ("b", "1", 1),
    ]


def test_no_matching_dimensions_returns_empty_table_with_expected_columns(spark):
    counts_df = grouping.totals_by_dimension(
        spark.range(3), ["absent"], count("*").alias("rows")
    )
    assert (counts_df.columns, counts_df.count()) == (
        ["dimension", "dimension_value", "rows"],
        0,
    )


def test_pivot_counts_unlisted_and_null_values_as_other(spark):
    counts_df = spark.createDataFrame(
        [("r", "a", 1), ("r", "z", 1), ("r", None, 2)], "row string, kind string, n int"
    )
    pivot_df = grouping.pivot_counts(counts_df, "row", "kind", ["a", "b"], "n")
    assert pivot_df.first().asDict() == {"row": "r", "a": 1, "b": 0, "other_kind": 3}
    assert collect_sorted_rows(grouping.row_percentages(pivot_df, "row")) == [
        ("r", 25, 0, 75)
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("max_salted_keys", [1, 10])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how, max_salted_keys):
    monkeypatch.setattr(joins, "_MAX_SALTED_KEYS", max_salted_keys)
    key_expr = "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 'unmatched' WHEN 2 THEN '0' WHEN 3 THEN '1' ELSE string(id) END"
    left_df = spark.range(80_000).selectExpr(
        "nullif(id, 2) AS id", f"{key_expr} AS key"
    )
    right_df = spark.range(2000).selectExpr("string(id DIV 2) AS key", "id AS value")
    salted_df = joins.salted_join(left_df, right_df, ["key"], how, spread_by="id")
    assert_tables_equal(
        salted_df, left_df.join(right_df, "key", how).select("id", "key", "value")
    )


def test_as_of_join(spark):
    rng = Random(1)
    day_offsets = [None, *range(12)]
    states = [
        (rng.choice("aab"), day(rng.choice(day_offsets)), state_id)
        for state_id in [None, *range(25)]
    ]
    events = [
        (event_id, rng.choice("abc"), day(rng.choice([-1, *day_offsets])))
        for event_id in range(150)
    ]

    def get_state_as_of(key, as_of):
        candidates = [
            (d, n) for k, d, n in states if k == key and d and as_of and d <= as_of
        ]
        return max(
            candidates,
            key=lambda state: (state[0], -1 if state[1] is None else state[1]),
            default=(None, None),
        )

    joined_df = joins.as_of_join(
        spark.createDataFrame(events, "event int, key string, day date"),
        spark.createDataFrame(states, "key string, since date, state int"),
        key="key",
        event_id="event",
        event_day="day",
        state_day="since",
        tie_break="state",
    )
    assert collect_sorted_rows(joined_df) == [
        (event_id, key, as_of, *get_state_as_of(key, as_of))
        for event_id, key, as_of in events
    ]


@pytest.mark.parametrize(
    "limit, join", [(10, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_key_filter_broadcasts_only_up_to_its_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 0)
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("",)], "key string")
    filtered_df = joins.KeyFilter(
        spark.createDataFrame([("a",), ("a",), (None,)], "key string"), "key"
    )(df)
    filtered_df.explain()
    assert join in capsys.readouterr().out
    assert collect_sorted_rows(filtered_df) == [(None,), ("a",), ("a",)]


def test_key_filter_includes_and_excludes_small_key_sets(spark):
    df = spark.createDataFrame([(str(i),) for i in range(60)] + [(None,)], "key string")
    for keys_df in (
        df.filter("key < '4'"),
        df.filter("key IS NULL OR key = '7'"),
        df.limit(0),
    ):
        key_filter = joins.KeyFilter(keys_df, "key")
        assert collect_sorted_rows(key_filter(df)) == collect_sorted_rows(keys_df)
        assert collect_sorted_rows(key_filter.others(df)) == collect_sorted_rows(
            df.subtract(keys_df)
        )


def test_union_all_of_no_tables_is_empty(spark):
    assert (grouping.union_all([]).columns, grouping.union_all([]).count()) == ([], 0)


def test_running_totals(spark):
    values = [Random(seed).randrange(60) for seed in range(300)]
    totals_df = running_totals(
        spark.createDataFrame([(v,) for v in values], "value int"),
        [desc("value")],
        ["value"],
    )
    assert collect_sorted_rows(totals_df) == sorted(
        (v, sum(other for other in values if other >= v), sum(values)) for v in values
    )


def test_consecutive_pairs_with_hot_key_spanning_partitions(spark):
    rng = Random(2)
    rows = [
        (rng.choice(["hot"] * 40 + list("abcxyz")), position)
        for position in rng.sample(range(1000), 300)
    ]
    rows.append(("single", 0))
    pairs_df = consecutive_pairs(
        spark.createDataFrame(rows, "key string, place int"),
        "key",
        ["place"],
        col("place"),
    )
    assert collect_sorted_rows(pairs_df) == [
        (key, pos, next_pos)
        for (key, pos), (next_key, next_pos) in pairwise(sorted(rows))
        if key == next_key
    ]


@pytest.mark.parametrize(
    "max_gap, starts", [(0, [0, 0, 0, 13, 20, 20]), (1, [0, 0, 0, 0, 20, 20])]
)
def test_label_islands_with_nested_adjacent_and_open_ended_intervals(
    spark, max_gap, starts
):
    spans = [(0, 10), (2, 3), (10, 12), (13, 14), (20, None), (90, 91)]
    intervals_df = spark.createDataFrame(
        [("k", day(a), day(b)) for a, b in spans], "key string, start date, end date"
    )
    labelled_df = label_islands(intervals_df, "key", "start", "end", max_gap)
    assert [row.island_start for row in labelled_df.orderBy("start").collect()] == list(
        map(day, starts)
    )


def reference_connected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return sorted((node, root) for node, root in roots.items() if node != root)


GRAPHS = {
    "sorted chain": list(pairwise(range(200))),
    "shuffled chain": list(pairwise(Random(3).sample(range(200), 200))),
    "star on its highest node": [(leaf, 200) for leaf in range(200)],
    "random with loops": [
        (Random(seed).randrange(150), Random(-seed - 0.5).randrange(150))
        for seed in range(90)
    ]
    + [(7, 7), (500, 500)],
    "empty": [],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components_converge_in_few_iterations(spark, monkeypatch, graph):
    iterations = []
    large_star = components._large_star
    monkeypatch.setattr(
        components,
        "_large_star",
        lambda edges: iterations.append(1) or large_star(edges),
    )
    roots_df = components.connected_components(
        spark.createDataFrame(GRAPHS[graph], "one int, other int")
    )
    assert collect_sorted_rows(roots_df) == reference_connected_components(
        GRAPHS[graph]
    )
    assert len(iterations) <= 9


@pytest.mark.parametrize("words, fewest_single", [(1, 0), (16, 300), (500_000, 990)])
def test_saturated_filter_never_classifies_duplicate_key_as_unique(
    spark, monkeypatch, words, fewest_single
):
    monkeypatch.setattr(repeats, "_WORDS", words)
    unique_keys = [f"once {i}" for i in range(1000)]
    duplicate_keys = [None, *map(str, range(200))]
    df = spark.createDataFrame(
        list(enumerate(duplicate_keys + unique_keys + duplicate_keys)),
        "_word long, key string",
    )
    unique_df, candidates_df = repeats.split_duplicate_candidates(df, ["key"])
    assert_tables_equal(unique_df.union(candidates_df), df)
    detected_unique_keys = {key for _, key in unique_df.collect()}
    assert (
        detected_unique_keys <= set(unique_keys)
        and len(detected_unique_keys) >= fewest_single
    )
