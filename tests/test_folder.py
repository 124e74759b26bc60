"""Reading a real mail folder: top-level files only, hidden and nested files skipped."""

import os

import pytest
from mailroom.sources.mail_folder import read_mail_folder

# Made-up file names and contents for the test.
FILES = {
    "a.eml": b"From: ann\r\nTo: bob\r\n\r\nhi there\r\n",
    "empty.eml": b"",
    "newlines.eml": b"\n\n",
    "bad-bytes.eml": b"From: \xff ok\n",
    ".hidden.eml": b"From: hidden\n",
    "_underscore.eml": b"From: under\n",
    "sub/nested.eml": b"From: nested\n",
    "k=1/part.eml": b"From: partition\n",
}


def make_folder(root):
    for name, data in FILES.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(data)
    return root


def test_reads_top_level_files_whole(spark, scratch):
    folder = make_folder(os.path.join(scratch, "mail"))
    rows = {r["path"]: r["content"] for r in read_mail_folder(spark, folder).collect()}
    assert rows == {
        "a.eml": "From: ann\r\nTo: bob\r\n\r\nhi there\r\n",
        "empty.eml": "",
        "newlines.eml": "\n\n",
        "bad-bytes.eml": "From: � ok\n",
    }


def test_plain_subfolders_are_not_opened(spark, scratch):
    folder = os.path.join(scratch, "flat")
    for name, data in {"a.eml": b"From: ann\n", "sub/b.eml": b"From: bob\n", "sub/deeper/c.eml": b""}.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(data)
    df = read_mail_folder(spark, folder)
    assert {r["path"]: r["content"] for r in df.collect()} == {"a.eml": "From: ann\n"}
    assert all("sub" not in f for f in df.inputFiles())


def test_partition_named_subfolder_does_not_hide_top_level_files(spark, scratch):
    folder = os.path.join(scratch, "parted")
    for name, data in {"a.eml": b"From: ann\n", "k=1/b.eml": b"From: bob\n"}.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(data)
    df = read_mail_folder(spark, folder)
    assert df.columns == ["path", "content"]
    assert {r["path"]: r["content"] for r in df.collect()} == {"a.eml": "From: ann\n"}


def test_awkward_names_are_read_once_and_hidden_ones_never(spark, scratch):
    folder = os.path.join(scratch, "my mails")
    names = ["a b.eml", "100%.eml", "c%20d.eml", "empty one.eml", "_k=v.eml", ".h", "k=1/x.eml", "sub/y.eml"]
    for name in names:
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as handle:
            handle.write("" if name.startswith("empty") else "From: ann\n")
    rows = sorted(tuple(row) for row in read_mail_folder(spark, folder).collect())
    some = "From: ann\n"
    assert rows == [("100%.eml", some), ("a b.eml", some), ("c%20d.eml", some), ("empty one.eml", "")]


def test_listed_names_do_not_pass_through_python(spark, scratch, monkeypatch):
    from pyspark.sql import DataFrame

    for name in ("a mail+1%.eml", "empty"):
        with open(os.path.join(scratch, name), "w") as handle:
            handle.write("hi\n" if name != "empty" else "")
    monkeypatch.setattr(DataFrame, "inputFiles", None)
    rows = read_mail_folder(spark, scratch).collect()
    assert sorted(map(tuple, rows)) == [("a mail+1%.eml", "hi\n"), ("empty", "")]
