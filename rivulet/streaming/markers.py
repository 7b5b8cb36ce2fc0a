"""Small state files beside a streaming checkpoint (commit markers, carried values).

Paths may be local folders or URIs (``hdfs://``, ``s3://``, ...); files are
read and written through the Arrow file system of the path, from the Spark
driver, which is where ``foreachBatch`` functions run.
"""

from __future__ import annotations

import json


def _fs(path: str):
    from pyarrow import fs as pafs

    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def write_json(folder: str, name: str, value) -> None:
    filesystem, base = _fs(folder)
    filesystem.create_dir(base, recursive=True)
    with filesystem.open_output_stream(f"{base}/{name}") as fh:
        fh.write(json.dumps(value).encode())


def publish_json(folder: str, name: str, value) -> None:
    """Write a new file that appears whole or not at all."""
    write_json(folder, f"_{name}", value)
    filesystem, base = _fs(folder)
    filesystem.move(f"{base}/_{name}", f"{base}/{name}")


def read_json(folder: str, name: str, default=None):
    from pyarrow import fs as pafs

    filesystem, base = _fs(folder)
    if filesystem.get_file_info(f"{base}/{name}").type == pafs.FileType.NotFound:
        return default
    with filesystem.open_input_stream(f"{base}/{name}") as fh:
        return json.loads(fh.read().decode())


def list_names(folder: str) -> list[str]:
    from pyarrow import fs as pafs

    filesystem, base = _fs(folder)
    if filesystem.get_file_info(base).type == pafs.FileType.NotFound:
        return []
    return [i.base_name for i in filesystem.get_file_info(pafs.FileSelector(base))]


def exists(folder: str, name: str) -> bool:
    from pyarrow import fs as pafs

    filesystem, base = _fs(folder)
    return filesystem.get_file_info(f"{base}/{name}").type != pafs.FileType.NotFound


def make_dir(folder: str) -> None:
    filesystem, base = _fs(folder)
    filesystem.create_dir(base, recursive=True)


def is_file(path: str) -> bool:
    from pyarrow import fs as pafs

    filesystem, base = _fs(path)
    return filesystem.get_file_info(base).type == pafs.FileType.File


def is_dir(path: str) -> bool:
    from pyarrow import fs as pafs

    filesystem, base = _fs(path)
    return filesystem.get_file_info(base).type == pafs.FileType.Directory
