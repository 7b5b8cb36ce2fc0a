"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Reading plans one partition per file.  Equality and ``IN`` filters on header
columns, record type included, are pushed into the reader, which parses the
headers of a record first and leaves the payload compressed when a filter
rejects the record or the schema has no ``payload`` column.

Every record is written as a gzip member of its own whose header states the
member's length (the ``sl`` field), so a reader steps over it without
inflating.  Archives of other writers, compressed or not, can be read too.
Write tasks use file names of their own, and only files named in a commit list
count, so a repeated or failed task leaves no records behind.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
          "payload_length long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
TYPES = {"payload_length": pa.int64(), "payload": pa.binary()}
#: A file is closed once it holds this many bytes.
FILE_BYTES = 256 << 20
_PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"


def enable(spark: SparkSession) -> None:
    """Make the format known to a session and let Spark push filters into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _member(text: bytes) -> bytes:
    """One gzip member that states its own compressed and uncompressed length."""
    squeeze = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = squeeze.compress(text) + squeeze.flush() + struct.pack("<II", zlib.crc32(text), len(text) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, len(body) + 24, len(text) & 0xFFFFFFFF) + body


def _record(row: dict, date: str) -> bytes:
    """A response, or a revisit, whose block ends after the HTTP headers."""
    payload = (row["payload"] or b"") if row["record_type"] != "revisit" else b""
    block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % (row["payload_length"] or 0) + payload
    lines = "".join(f"{HEADERS[c]}: {row[c]}\r\n" for c in HEADERS if row[c] is not None)
    if row["record_type"] == "revisit":
        lines += _PROFILE
    lines += f"WARC-Date: {date}\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n"
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


class _Text:
    """The text of one record, inflated only as far as it is asked for."""

    def __init__(self, stream: io.BufferedReader):
        self.stream, self.text, self.squeezed = stream, b"", stream.peek(2)[:2] == b"\x1f\x8b"
        self.measured = False  # whether the whole member is at hand
        if self.squeezed:
            self.inflate = zlib.decompressobj(31)
            self.input = stream.read(24)
            if self.input[3:4] == b"\x04" and self.input[12:14] == b"sl":
                self.measured = True
                self.input += stream.read(struct.unpack("<I", self.input[16:20])[0] - 24)

    def more(self, size: int) -> bool:
        """Take in up to ``size`` more bytes; false at the end."""
        part = b"" if self.squeezed else self.stream.read(size)
        while self.squeezed and not part and not self.inflate.eof:
            if not self.input and not self.measured:
                self.input = self.stream.read(1 << 16)
            before = self.input
            part = self.inflate.decompress(before, size)
            self.input = self.inflate.unconsumed_tail
            if not part and not before:
                break
        self.text += part
        return bool(part)

    def until(self, mark: bytes, start: int) -> int:
        """Where the text after the next ``mark`` begins."""
        while (at := self.text.find(mark, start)) < 0:
            if not self.more(1024):
                return len(self.text)
        return at + len(mark)

    def upto(self, size: int) -> bytes:
        while len(self.text) < size and self.more(size - len(self.text)):
            pass
        return self.text[:size]

    def close(self, size: int) -> None:
        """Step to the next record."""
        if not self.squeezed:
            rest = size + 4 - len(self.text)
            self.stream.seek(rest, io.SEEK_CUR)
        elif not self.measured:
            while self.more(1 << 20):
                self.text = b""
            self.stream.seek(-len(self.inflate.unused_data), io.SEEK_CUR)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.wanted = path, columns, {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for one in filters:
            if isinstance(one, (EqualTo, In)) and len(one.attribute) == 1 and one.attribute[0] in HEADERS:
                values = {one.value} if isinstance(one, EqualTo) else set(one.value)
                name = one.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield one

    def partitions(self) -> list[InputPartition]:
        system, folder = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(folder, recursive=True))
        names = sorted(x.path for x in found if x.is_file)
        lists = [x for x in names if x.rpartition("/")[2].startswith("_committed-")]
        if lists:
            names = [f"{folder}/{x}" for one in lists for x in json.loads(system.open_input_stream(one).readall())]
        return [InputPartition(x) for x in names if x.endswith((".warc", ".warc.gz"))]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark still reads once where there is no file
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        kinds = [TYPES.get(c, pa.string()) for c in self.columns]
        rows: list[tuple] = []
        held = 0
        with io.BufferedReader(system.open_input_file(partition.value), 1 << 20) as stream:
            while stream.peek(1):
                text = _Text(stream)
                begin = text.until(b"\r\n\r\n", 0)
                fields = _fields(text.text[:begin])
                size = begin + int(fields.get("content-length", 0))
                row = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
                if all(row[c] in values for c, values in self.wanted.items()):
                    http = fields.get("content-type", "").startswith("application/http")
                    body = min(text.until(b"\r\n\r\n", begin), size) if http else begin
                    stated = _fields(text.text[begin:body]).get("content-length", "") if http else ""
                    row["payload_length"] = int(stated) if stated.isdigit() else size - body
                    if "payload" in self.columns:
                        row["payload"] = text.upto(size)[body:]
                        held += size
                    rows.append(tuple(row.get(c) for c in self.columns))
                text.close(size)
                if len(rows) >= 1000 or held > 8 << 20:
                    yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], self.columns)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], self.columns)


class Written(WriterCommitMessage):
    def __init__(self, files: list[str]):
        self.files = files


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = fs.FileSystem.from_uri(self.path)
        date, files, out, size = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), [], None, 0
        for batch in iterator:
            for start in range(0, batch.num_rows, 200):
                for row in batch.slice(start, 200).to_pylist():
                    if out is None:
                        files.append(f"{uuid.uuid4().hex}.warc.gz")
                        system.create_dir(folder)
                        out, size = system.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
                    size += out.write(_member(_record(row, date)))
                    if size >= FILE_BYTES:
                        out.close()
                        out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(folder)
        with system.open_output_stream(f"{folder}/_committed-{uuid.uuid4().hex}") as out:
            out.write(json.dumps([x for m in messages if m for x in m.files]).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Nothing to undo: files outside a commit list don't count."""


class WarcSource(DataSource):
    """WARC records; the schema may name any of the columns of :data:`SCHEMA`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("WARC archives are only appended to")
        return WarcWriter(self.options["path"])
