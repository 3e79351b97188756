"""Helpers for accessing shared storage from Python tasks."""

import os
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a local path or a URI such as ``hdfs://host/folder`` to a filesystem and a path within it."""
    if not urlsplit(uri).scheme:
        return LocalFileSystem(), os.path.abspath(uri)
    return FileSystem.from_uri(quote(uri, safe=":/@"))
