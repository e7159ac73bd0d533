"""Tests that intermediate results are written only to the cluster's configured shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from courtledger import workspace


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING)).as_uri()
    files = workspace.scratch_table(spark.range(3)).inputFiles()
    assert files and all(file.startswith(shared_uri) for file in files)


def test_checkpoints_are_written_to_shared_folder(spark):
    shared_dir = Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING))
    dirs_before = set(shared_dir.glob("*/rdd-*"))
    workspace.checkpoint(spark.range(3))
    assert len(set(shared_dir.glob("*/rdd-*")) - dirs_before) == 1


def test_scratch_scope_removes_only_its_own_unretained_dirs(spark):
    shared_dir = Path(workspace.shared_folder(spark))

    def list_temp_dirs():
        return {*shared_dir.glob("courtledger-*"), *shared_dir.glob("*/rdd-*")}

    outer_df = workspace.checkpoint(spark.range(3))
    dirs_before = list_temp_dirs()
    with pytest.raises(InterruptedError), workspace.scratch_scope() as retain:
        retained_df = retain(workspace.scratch_table(workspace.checkpoint(outer_df)))
        assert len(list_temp_dirs() - dirs_before) == 3
        raise InterruptedError
    assert (
        len(list_temp_dirs() ^ dirs_before) == 1
        and retained_df.count() == outer_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
