import math

from cohortkit.operators import woe
from tests.support import assert_rows_equal


def test_selects_monotonic_binning_with_most_bins(frame):
    events = {5, 13, 18, 22, 25, 28, 31, 33, 36, 39}
    df = frame(
        [(x, int(x in events)) for x in range(1, 41)] + [(7, None)], "x int, label int"
    )
    bins = woe.woe_monotonic(df, ["x"], "label").select(
        "bin", "min_value", "max_value", "events", "iv"
    )
    assert_rows_equal(
        bins, [(n, 10.0 * n - 9, 10.0 * n, n, 0.394285) for n in (1, 2, 3, 4)], rel=1e-5
    )


def test_zero_inflated_feature_is_split_at_one(frame):
    values = [0] * 20 + [1, 1, 2, 5, None]
    df = frame([(x, i % 2) for i, x in enumerate(values)], "x int, label int")
    bins = woe.woe_monotonic(df, ["x"], "label").select(
        "bin", "min_value", "max_value", "records"
    )
    assert_rows_equal(bins, [(0, None, None, 1), (1, 0.0, 1.0, 22), (2, 2.0, 5.0, 2)])


def test_single_class_level_has_zero_woe(frame):
    counts = {"a": (3, 1), "b": (1, 3), "c": (2, 0), None: (1, 1)}
    rows = [
        (level, label)
        for level, (events, non_events) in counts.items()
        for label in [1] * events + [0] * non_events
    ]
    levels = woe.woe_categorical(
        frame(rows, "x string, label int"), ["x"], "label"
    ).select("level", "woe", "iv")
    expected = zip(counts, [0.762140, -1.435085, 0.0, -0.336472], [0.849469] * 4)
    assert_rows_equal(levels, expected, rel=1e-5)


def test_binning_method_selection_counts_null_as_distinct_value(frame):
    rows = [(0, 0, 0, 1, "a"), (1, 1, 1, None, "b"), (1, None, 2, 1, "c")]
    df = frame(
        rows, "flag int, gappy_flag int, count int, gappy_constant int, text string"
    )
    assert woe.split_features_by_binning_method(df, df.columns) == (
        ["gappy_flag", "count"],
        ["flag", "gappy_constant", "text"],
    )


def test_information_value_ranking_excludes_label_column(frame):
    rows = [
        (label, float(label if i % 4 else 1 - label), 1, None)
        for label in (0, 1)
        for i in range(8)
    ]
    df = frame(rows, "label int, telling double, constant int, empty int")
    bins = woe.woe_table(df, "label")
    assert {row.level for row in bins.where("feature = 'telling'").collect()} == {
        "0",
        "1",
    }
    ranking = woe.rank_by_information_value(bins).select(
        "feature", "bins", "iv", "iv_rank"
    )
    assert_rows_equal(
        ranking,
        [("telling", 2, math.log(3), 1), ("constant", 1, 0.0, 2), ("empty", 1, 0.0, 3)],
    )


def test_information_value_is_zero_without_events(frame):
    df = frame([(x, 0) for x in range(30)], "x int, label int")
    assert woe.information_values(df, "label", ["x"]) == {"x": 0.0}
