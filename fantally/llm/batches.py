"""Executor-side helpers for chunking Arrow batches and converting them to NumPy arrays."""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

Batches = Iterator[pa.RecordBatch]

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 17
CHUNK_ROWS = 1 << 10


def iter_chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_row, chunk)`` slices of whole texts. An oversized text gets its own chunk."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(
            ends, (ends[start - 1] if start else 0) + CHUNK_BYTES, "right"
        )
        stop = int(np.clip(max_stop, start + 1, start + CHUNK_ROWS))
        yield start, texts[start:stop]
        start = stop


def split_long_text(chunk: pa.Array) -> list[pa.Array]:
    """Split a chunk with a single oversized text at whitespace. Other chunks are left intact."""
    if len(chunk) > 1 or chunk[0].as_buffer().size <= CHUNK_BYTES:
        return [chunk]
    parts = re.findall(rb"(?s).{1,%d}\S*" % CHUNK_BYTES, chunk[0].as_py())
    return [pa.array([part]) for part in parts]


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to chunks of UTF-8 texts in an Arrow UDF that returns ``return_type``."""

    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_chunks(texts)])

    return arrow_udf(map_chunks, return_type)(encode_utf8(text))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the row offsets, including the end."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 texts, substituting the replacement character for invalid bytes."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all strings, each followed by a space, and the string offsets."""
    joined = " ".join([*strings, ""]).encode("utf-32-le")
    offsets = np.cumsum([0, *(len(string) + 1 for string in strings)])
    return np.frombuffer(joined, np.uint32).astype(np.intp), offsets


def build_alphabet(codes: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Dictionary-encode code points as a sorted alphabet and an array of indices into it.

    Character properties can then be computed once per distinct character and looked up by index.
    """
    present = np.bincount(codes) > 0
    return [chr(code) for code in np.flatnonzero(present)], (np.cumsum(present) - 1)[
        codes
    ]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)


def parent_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map ``positions`` in a flattened array to their parent row indices."""
    return np.searchsorted(offsets, positions, "right") - 1


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Batches:
    """Rebatch input sorted by ``key``, splitting at the first key change after ``target_rows``."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        boundaries = group_starts(buffer[key].to_numpy())
        start = 0
        while (split_idx := np.searchsorted(boundaries, start + target_rows)) < len(
            boundaries
        ):
            yield buffer[start : boundaries[split_idx]]
            start = boundaries[split_idx]
        buffer = buffer[start:]
    if buffer is not None and len(buffer):
        yield buffer
