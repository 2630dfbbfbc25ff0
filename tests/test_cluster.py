from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from wavefold.cluster import (
    checkpoint,
    collect_at_most,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)


def session_without_shared_folder(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoints_and_scratch_paths_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(5))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 5
    assert new_scratch_path(spark, "job").startswith(checkpoint_dir)
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_shared_folder(master))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(get_shared_dir(session_without_shared_folder("local[2]"))).parent
        == tmp_path
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "rules")) == 5
    with pytest.raises(ValueError, match="at most 4 rules"):
        collect_at_most(spark.range(5), 4, "rules")


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0])
