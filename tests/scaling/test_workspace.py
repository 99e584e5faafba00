import threading
from types import SimpleNamespace

import pytest

from tests.support.compare import sorted_values, explain_plan
from tripframe.scaling.workspace import materialize, new_scratch_folder, snapshot


def stub_session(master, settings):
    """Return a minimal SparkSession stub for resolving the checkpoint directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_scratch_folders_are_unique_and_under_checkpoint_dir(master):
    session = stub_session(master, {"spark.checkpoint.dir": "hdfs:///shared"})
    folders = {new_scratch_folder(session), new_scratch_folder(session)}
    assert len(folders) == 2 and all(
        folder.startswith("hdfs:///shared/") for folder in folders
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(stub_session(master, {}))


@pytest.mark.parametrize("keep", [materialize, snapshot])
def test_materialized_result_is_not_recomputed(spark, keep):
    materialized_df = keep(spark.range(3))
    assert sorted_values(materialized_df) == [
        0,
        1,
        2,
    ] and "Range (" not in explain_plan(materialized_df)
