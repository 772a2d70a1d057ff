"""Write files directly from tasks, for file names or formats that Spark's writers cannot produce."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from fantally.sources import storage


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def make_unique_uri(folder: str, suffix: str) -> str:
    """Return a URI under ``folder`` that is unique across tasks and task attempts."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing, and rename it to ``uri`` on success."""
    file_system, path = resolve_uri(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def write_text_files(lines: DataFrame, folder: str, header: str | None = None) -> None:
    """Write each ``line`` to its ``path`` under a new folder, with an optional ``header`` per file.

    A file's lines must be contiguous within one partition. A retried task overwrites the same
    files, so retries do not create duplicates.
    """
    storage.make_folder(lines.sparkSession, folder)
    uri = storage.qualify_path(lines.sparkSession, folder)
    header_bytes = b"" if header is None else f"{header}\n".encode()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, chunks in groupby(_concat_lines_by_path(batches), key=itemgetter(0)):
            with new_file(f"{uri}/{path}") as stream:
                stream.write(header_bytes)
                for _, chunk in chunks:
                    stream.writelines([chunk, b"\n"])
        yield from ()

    write_plan = lines.select("path", "line").mapInArrow(write_partition, "path string")
    write_plan.write.format("noop").mode("append").save()


def _concat_lines_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the path and newline-joined lines for each run of same-path rows in a batch."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        lines = batch["line"].cast(pa.string())
        lines_by_path = pa.ListArray.from_arrays(
            [0, *path_runs.run_ends.to_pylist()], lines
        )
        for path, chunk in zip(
            path_runs.values.to_pylist(), pc.binary_join(lines_by_path, "\n")
        ):
            yield path, chunk.as_buffer()
