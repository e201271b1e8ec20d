"""Files written inside tasks, by local path or storage URI.

Only what Spark's own writers cannot do goes through here: members of ZIP
archives stored byte by byte.
"""

from __future__ import annotations

import shutil
import uuid
from typing import BinaryIO

from pyarrow import fs as pafs

# Hadoop's names of stores that Arrow knows by another scheme.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system of a path, and the path within it."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    scheme, found, rest = path.partition("://")
    if not found:
        return pafs.LocalFileSystem(), path
    authority, _, inner = rest.partition("/")
    filesystem, base = pafs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/")
    return filesystem, f"{base.rstrip('/')}/{inner}"


def store_file(path: str, source: BinaryIO) -> None:
    """Copy a stream to path in one step: a hidden temporary name, then a rename.

    A retried task stores the same bytes again, and a reader that lists the
    folder never sees half a file.
    """
    filesystem, inner = file_system(path)
    folder, name = inner.rsplit("/", 1)
    filesystem.create_dir(folder, recursive=True)
    hidden = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(hidden, compression=None) as out:
        shutil.copyfileobj(source, out, 1 << 20)
    filesystem.move(hidden, inner)
