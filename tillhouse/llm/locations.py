"""Resolve Spark paths for access from Python code running in a task."""

import re
from urllib.parse import quote

from pyarrow import fs


def to_local_path(path: str) -> str | None:
    """Return the local filesystem path, or None if `path` points to remote storage."""
    if path.startswith("file:"):
        return re.sub(r"^file:/*", "/", path)
    return None if re.match(r"[A-Za-z][\w+.-]*:/", path) else path


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem for `path` and the path within that filesystem."""
    if (local_path := to_local_path(path)) is not None:
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))
