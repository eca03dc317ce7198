"""Stream file contents from Arrow batches sorted by file and line."""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_PER_CHECKSUM = 512


def iter_file_contents(
    batches: Iterable[pa.RecordBatch], file_col: str
) -> Iterator[tuple[object, Iterator[pa.Buffer]]]:
    """Yield each value of ``file_col`` with its binary ``content``, in chunks no larger than one batch."""

    def iter_chunks() -> Iterator[tuple[object, pa.Buffer]]:
        for batch in filter(len, batches):
            file_runs = pc.run_end_encode(batch[file_col])
            by_file = pa.ListArray.from_arrays(
                np.append(0, file_runs.run_ends), batch["content"]
            )
            joined = pc.binary_join(by_file, pa.scalar(b"", batch["content"].type))
            yield from zip(
                file_runs.values.to_pylist(),
                (content.as_buffer() for content in joined),
            )

    for file_id, chunks in groupby(iter_chunks(), key=lambda item: item[0]):
        yield file_id, (content for _, content in chunks)


def write_file(path: Path, chunks: Iterable[pa.Buffer]) -> None:
    """Write a file and the ``.crc`` sidecar that Spark's readers use to verify it.

    Both are written to hidden temporary files and renamed when complete, so a failed or retried task leaves no
    partial or duplicate output.
    """
    path.parent.mkdir(exist_ok=True)
    tmp_path, tmp_crc_path = (
        path.with_name(f".{uuid.uuid4().hex}.draft") for _ in range(2)
    )
    with tmp_path.open("xb") as data_file, tmp_crc_path.open("xb") as crc_file:
        crc_file.write(b"crc\0" + BYTES_PER_CHECKSUM.to_bytes(4))
        buffer = bytearray()
        for chunk in chunks:
            data_file.write(chunk)
            buffer += chunk
            aligned_size = len(buffer) - len(buffer) % BYTES_PER_CHECKSUM
            crc_file.write(_checksums(buffer[:aligned_size]))
            del buffer[:aligned_size]
        crc_file.write(_checksums(buffer))
    tmp_crc_path.replace(path.with_name(f".{path.name}.crc"))
    tmp_path.replace(path)


def _checksums(data: bytearray) -> bytes:
    return b"".join(
        zlib.crc32(data[offset : offset + BYTES_PER_CHECKSUM]).to_bytes(4)
        for offset in range(0, len(data), BYTES_PER_CHECKSUM)
    )
