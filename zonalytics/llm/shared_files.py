"""Binary files that Spark tasks write to and read from shared storage.

Each attempt of a task writes a file of its own name and reports it only
when it is complete, so repeated or failed attempts do no harm: readers open
reported files alone.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by a path or a URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str):
    """(name, output stream) of a new file in ``folder``."""
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    name = uuid.uuid4().hex + suffix
    return name, files.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str):
    """Random-access reader of a file in ``folder``."""
    files, path = open_folder(folder)
    return files.open_input_file(f"{path}/{name}")
