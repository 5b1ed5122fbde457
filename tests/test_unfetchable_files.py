"""Tests that a missing or access-denied file is rejected once and does not block other files."""

import errno
import os

import pytest

from feeledger.jobs import importing
from feeledger.plans import intake
from feeledger.sources import folders
from feeledger.sources.task_files import FileEntry, TaskFolder
from feeledger.streaming import intake as streaming
from tests.support.tables import row_multiset
from tests.support.workbooks import make_payment_workbook


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    submit(folder, "a", "~$a", "b")
    return folder


def submit(folder, *names):
    for name in names:
        (folder / f"{name}.xlsx").write_bytes(make_payment_workbook([["1", name]]))


def patch_after_listing(patch, module, callback):
    """Patch ``module`` so ``callback`` runs after files are listed but before they are read."""
    list_files = module.workbook_files

    def list_then_run_callback(*args):
        listing = list_files(*args)
        callback()
        return listing

    patch.setattr(module, "workbook_files", list_then_run_callback)


def make_failing_stub(error):
    def fail(*_):
        raise error

    return fail


def watched(workspace, inbox):
    """Process all available files and return the payee names imported so far and the rejections."""
    job = streaming.WorkbookImport(workspace)
    job.watch(str(inbox)).awaitTermination()
    names = sorted(
        name for (name,) in row_multiset(job.lines.read(), "payee_name").elements()
    )
    return names, row_multiset(job.rejected.read(), "source_file", "reason")


def test_import_rejects_unfetchable_files(workspace, inbox, monkeypatch):
    def modify_inbox():
        (inbox / "~$a.xlsx").unlink()
        (inbox / "now a folder.xlsx").unlink()
        (inbox / "now a folder.xlsx").mkdir()

    submit(inbox, "now a folder")
    (inbox / "dangling.xlsx").symlink_to(inbox / "nowhere")
    patch_after_listing(monkeypatch, importing, modify_inbox)
    assert importing.import_workbooks(workspace, str(inbox)) == 2
    rejected_df = (
        workspace.table(importing.REJECTED_WORKBOOKS_TABLE)
        .read()
        .filter("detail LIKE '%Error%'")
    )
    assert row_multiset(rejected_df, "source_file", "reason") == {
        (f"{name}.xlsx", "missing"): 1 for name in ("~$a", "now a folder", "dangling")
    }


def test_watch_skips_missing_file_and_imports_it_when_available(
    workspace, inbox, monkeypatch
):
    (inbox / "c.xlsx").symlink_to(inbox.parent / "c.xlsx")
    rejections = {("~$a.xlsx", "missing"): 1, ("c.xlsx", "missing"): 1}
    with monkeypatch.context() as patch:
        patch_after_listing(patch, streaming, (inbox / "~$a.xlsx").unlink)
        assert watched(workspace, inbox) == (["a", "b"], rejections)
    submit(inbox, "d")
    assert watched(workspace, inbox) == (["a", "b", "d"], rejections)
    submit(inbox.parent, "c")
    for _ in range(2):
        assert watched(workspace, inbox) == (["a", "b", "c", "d"], rejections)


def test_watch_handles_file_changes_between_crash_and_restart(
    workspace, inbox, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch_after_listing(patch, streaming, (inbox / "b.xlsx").unlink)
        patch.setattr(
            intake, "rejected_workbooks", make_failing_stub(RuntimeError("made up"))
        )
        watched(workspace, inbox)
    (inbox / "a.xlsx").unlink()
    submit(inbox, "b")
    watched(workspace, inbox)
    assert watched(workspace, inbox) == (["a", "b", "~$a"], {("b.xlsx", "missing"): 1})


@pytest.mark.parametrize(
    "refusal",
    [PermissionError(errno.EACCES, "made up"), OSError("AWS Error ACCESS_DENIED")],
)
def test_access_denied_is_isolated_to_the_file_or_subfolder(
    inbox, monkeypatch, refusal
):
    folder = TaskFolder(f"file:{inbox}")
    with monkeypatch.context() as patch:
        patch.setattr(TaskFolder, "read", make_failing_stub(refusal))
        patch.setattr(os, "scandir", make_failing_stub(refusal))
        assert folder.fetch("a.xlsx") == (None, "forbidden", repr(refusal))
        assert list(folder.entries("office")) == [FileEntry("office/")]
        with pytest.raises(OSError):
            list(folder.entries(""))


def test_unreachable_folder_and_other_io_errors_fail_the_task(inbox, monkeypatch):
    with pytest.raises(FileNotFoundError):
        TaskFolder(f"file:{inbox}/not mounted").fetch("a.xlsx")
    monkeypatch.setattr(
        TaskFolder, "read", make_failing_stub(OSError(errno.EIO, "made up"))
    )
    with pytest.raises(OSError, match="made up"):
        TaskFolder(f"file:{inbox}").fetch("a.xlsx")


def test_listing_is_complete_for_large_folder_and_empty_for_missing_folder(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(folders, "_ENTRIES_PER_BATCH", 2)
    assert folders.list_files_recursive(spark, str(inbox), "*.xlsx").count() == 3
    assert list(TaskFolder(f"file:{inbox}").entries("gone")) == []
