"""Tests that copying a stored table creates independent data files."""

from pathlib import Path

from ebbwatch.sources import files


def test_copy_table_preserves_bytes_locally_and_rows_remotely(
    spark, store, monkeypatch
):
    def read_files(name):
        paths = map(Path, store.latest(name).mounted_files())
        return {path.name: path.read_bytes() for path in paths}

    store.write_table("rows", spark.range(0, 10, 1, 2))
    store.copy_table("rows", "copy")
    assert len(read_files("copy")) == 2 and read_files("copy") == read_files("rows")
    monkeypatch.setattr(files, "mounted_path", lambda _: None)
    store.copy_table("rows", "remote_copy")
    for name in ("copy", "remote_copy"):
        assert sorted(store.read(name).collect()) == [(number,) for number in range(10)]
