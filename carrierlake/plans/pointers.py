"""Pointer files: small texts that name the current version of a stored table.

Writing one replaces the old text by an atomic rename, so readers see the old or the
new version and never a mix.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs


def _located(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder)


def write_pointer(folder: str, text: str) -> None:
    fs, root = _located(folder)
    fs.create_dir(root, recursive=True)
    temp = f"{root}/_CURRENT.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp) as out:
        out.write(text.encode())
    fs.move(temp, f"{root}/_CURRENT")


def read_pointer(folder: str) -> str | None:
    """The text of the folder's pointer file, None without one."""
    fs, root = _located(folder)
    if fs.get_file_info(f"{root}/_CURRENT").type == pafs.FileType.NotFound:
        return None
    with fs.open_input_stream(f"{root}/_CURRENT") as source:
        return source.read().decode()
