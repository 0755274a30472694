"""Binary files that tasks write and read in the session's shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file, given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri)


def new_name(kind: str, part: int, ending: str) -> str:
    """A file name no other attempt at the same task uses.

    Only names that a finished task reports are read later, so a failed or
    repeated attempt leaves at most an unused file behind.
    """
    return f"{kind}-{part:05d}-{uuid.uuid4().hex[:12]}.{ending}"
