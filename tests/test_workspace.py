"""Run folders and file-system helpers."""

from __future__ import annotations

import os

from landfall import workspace


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    a, b = workspace.run_folder(spark, "x"), workspace.run_folder(spark, "x")
    assert a != b and a.startswith(workspace.shared_root(spark))


def test_rename_into_a_missing_parent_keeps_the_file(spark, scratch):
    src = os.path.join(scratch, "a.txt")
    with open(src, "w") as fh:
        fh.write("x\n")
    os.utime(src, (1_700_000_000, 1_700_000_000))
    dst = os.path.join(scratch, "new", "deeper", "a.txt")
    workspace.rename(spark, src, dst)
    assert not os.path.exists(src) and open(dst).read() == "x\n"
    assert int(os.path.getmtime(dst)) == 1_700_000_000


def test_listing_helpers(spark, scratch):
    os.makedirs(os.path.join(scratch, "d1"))
    open(os.path.join(scratch, "f1"), "w").close()
    open(os.path.join(scratch, "_SUCCESS"), "w").close()
    assert workspace.list_dirs(spark, scratch) == ["d1"]
    assert workspace.data_files(spark, scratch) == ["d1", "f1"]
    assert workspace.list_names(spark, os.path.join(scratch, "missing")) == []


def test_stamp_notices_a_new_file_at_any_depth(spark, scratch):
    deep = os.path.join(scratch, "table", "year=2024", "month=3")
    os.makedirs(deep)
    before = workspace.modification_stamp(spark, os.path.join(scratch, "table"))
    with open(os.path.join(deep, "part-0.txt"), "w") as fh:
        fh.write("x\n")
    assert workspace.modification_stamp(spark, os.path.join(scratch, "table")) != before


def test_removal_takes_only_run_folders_of_this_process(spark, scratch, monkeypatch):
    monkeypatch.setattr(workspace, "_run_folders", [])
    own = workspace.run_folder(spark, "own")
    other = own + "-other"
    for folder in (own, other):
        workspace.mkdirs(spark, folder)
    assert workspace.remove_run_folders(spark) == 1
    assert not workspace.exists(spark, own) and workspace.exists(spark, other)
