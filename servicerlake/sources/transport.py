"""Transports for per-key API requests.

A transport answers ``get(api, key)`` with the reply text, ``None`` for an
empty reply, or raises for a failed request.  It is pickled to the
executors, so it must hold only plain settings (a root path, a base URL).
"""

from __future__ import annotations

import os


class FileTransport:
    """Replies stored as ``<root>/<api>/<key>.json`` (an unkeyed request reads ``<root>/<api>.json``).

    Reads through the Arrow file-system layer, so ``root`` may be a local
    path or an object-store URI.
    """

    def __init__(self, root: str):
        self.root = root if "://" in root else os.path.abspath(root)

    def get(self, api: str, key: str | None) -> str | None:
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(self.root)
        path = f"{base.rstrip('/')}/{api}.json" if key is None else f"{base.rstrip('/')}/{api}/{key}.json"
        if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
            return None
        with filesystem.open_input_stream(path) as f:
            text = f.read().decode("utf-8")
        return text or None
