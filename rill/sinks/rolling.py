"""Text files that roll by time and size, written by a stream into folders that the rows name.

Tasks write hidden files. When all tasks of a micro-batch are done, the list of its
files is stored in the commit log, and then they get their visible names. A batch
that Spark replays finds its list there: the listed files are brought in, and those
of the new attempt are removed. So every line is visible once, whenever the stream
stops.
"""

from __future__ import annotations

import json
import sys
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rill.streaming import sinks

# The writer travels to the workers by value, so they need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_OPEN_FILES = 100  # in one task; beyond that, the file open longest is closed


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class Written(WriterCommitMessage):
    """The files of one task: hidden and final names, below the output folder."""

    files: list[tuple[str, str]]


@dataclass
class OpenFile:
    stream: pa.NativeFile
    since: float
    size: int = 0


class RollingWriter(DataSourceStreamArrowWriter):
    """Writes lines (``folder``, ``line``); see ``write_rolling_text``."""

    def __init__(self, path: str, log: str, max_seconds: float, max_bytes: int):
        self.path, self.log, self.max_seconds, self.max_bytes = path, log, max_seconds, max_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = located(self.path)
        task, names, opened = uuid.uuid4().hex, [], {}

        def open_in(folder: str) -> OpenFile:
            system.create_dir(f"{root}/{folder}")
            name = f"part-{task}-{len(names):05d}.txt"
            names.append((f"{folder}/.{name}", f"{folder}/{name}"))
            return OpenFile(system.open_output_stream(f"{root}/{folder}/.{name}"), time.monotonic())

        for batch in iterator:
            for folder, data in self._by_folder(batch):
                file = opened.get(folder)
                if file and file.size + len(data) > self.max_bytes:
                    opened.pop(folder).stream.close()
                    file = None
                if file is None:
                    file = opened[folder] = open_in(folder)
                file.stream.write(data)
                file.size += len(data)
                # The files are in the order in which they were opened.
                while opened:
                    oldest = next(iter(opened))
                    if len(opened) <= MAX_OPEN_FILES and time.monotonic() - opened[oldest].since < self.max_seconds:
                        break
                    opened.pop(oldest).stream.close()
        for file in opened.values():
            file.stream.close()
        return Written(names)

    def _by_folder(self, batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        """The text for each folder, in pieces that fit in a file unless a single line does not."""
        for folder in pc.unique(batch.column("folder")).to_pylist():
            lines = batch.filter(pc.equal(batch.column("folder"), folder)).column("line").to_pylist()
            piece, size = [], 0
            for line in (f"{line}\n".encode() for line in lines):
                if piece and size + len(line) > self.max_bytes:
                    yield folder, b"".join(piece)
                    piece, size = [], 0
                piece.append(line)
                size += len(line)
            yield folder, b"".join(piece)

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        system, log = located(self.log)
        entry = f"{log}/{batchId}.json"
        files = [list(names) for message in messages if message for names in message.files]
        if system.get_file_info(entry).type == fs.FileType.NotFound:
            system.create_dir(log)
            with system.open_output_stream(f"{entry}.new") as out:
                out.write(json.dumps(files).encode())
            system.move(f"{entry}.new", entry)
        else:
            self.abort(messages, batchId)
            with system.open_input_stream(entry) as stored:
                files = json.loads(stored.read())
        system, root = located(self.path)
        for hidden, final in files:
            if system.get_file_info(f"{root}/{hidden}").type != fs.FileType.NotFound:
                system.move(f"{root}/{hidden}", f"{root}/{final}")

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        """Removes the files that this attempt has written."""
        system, root = located(self.path)
        for hidden, _ in (names for message in messages if message for names in message.files):
            system.delete_file(f"{root}/{hidden}")


class RollingText(DataSource):
    """The sink as a format that Spark knows by name."""

    @classmethod
    def name(cls) -> str:
        return "rolling_text"

    def streamWriter(self, schema: StructType, overwrite: bool) -> RollingWriter:
        if overwrite:
            raise ValueError("rolling text files are only appended to")
        return RollingWriter(self.options["path"], self.options["log"], float(self.options["seconds"]),
                             int(self.options["bytes"]))


def write_rolling_text(lines: DataFrame, path: str, checkpoint: str, max_seconds: float = 1.0,
                       max_bytes: int = 1 << 30, trigger: dict | None = None) -> StreamingQuery:
    """Starts a stream that writes each ``line`` as UTF-8 text to a file in ``path/<folder>``.

    A file is closed when it has been open for ``max_seconds``, written to or not,
    before it would pass ``max_bytes``, and at the end of its task. A task looks at
    the time whenever rows arrive. Null lines and folders are written as ``null``.

    The path may be on any file system that pyarrow reaches. A lost task leaves its
    hidden file behind, which readers pass over.
    """
    lines.sparkSession.dataSource.register(RollingText)
    text = lines.selectExpr("coalesce(folder, 'null') AS folder", "coalesce(line, 'null') AS line")
    system, root = located(path)
    system.create_dir(root)  # readers find the folder even if no line comes
    return sinks.start(text, checkpoint, output_mode="append", trigger=trigger, fmt=RollingText.name(), options={
        "path": path, "log": f"{checkpoint}/rolled", "seconds": str(max_seconds), "bytes": str(max_bytes)})
