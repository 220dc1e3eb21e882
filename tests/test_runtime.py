from pathlib import Path
from unittest.mock import Mock

import pytest

from cohortkit.runtime import (
    collect_bounded,
    fit_task_count,
    map_concurrently,
    materialize,
    task_count,
)
from cohortkit.session import CHECKPOINT_SETTING, ensure_checkpoint_dir


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5).selectExpr("rand() AS draw"))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.collect() == materialized_df.collect()


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_dir(mock_spark)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])


@pytest.mark.parametrize(
    ("rows", "jobs", "tasks"),
    [
        (0, 1, 1),
        (9_000, 1, 3),
        (10**5, 1, 16),
        (10**5, 8, 2),
        (10**7, 8, 100),
        (10**9, 1, 500),
    ],
)
def test_task_count_scales_to_cores_then_shuffle_partitions(rows, jobs, tasks):
    mock_spark = Mock(
        **{"conf.get.return_value": "500", "sparkContext.defaultParallelism": 16}
    )
    assert task_count(mock_spark, rows, jobs) == tasks


def test_fit_task_count_depends_only_on_row_count():
    assert [
        fit_task_count(row_count) for row_count in (0, 9_000, 10**5, 10**9)
    ] == [1, 3, 8, 10_000]
