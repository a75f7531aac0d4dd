"""Files of numpy arrays on shared storage, memory-mapped by the tasks that read them."""

from __future__ import annotations

import json
import mmap
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def save_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write the arrays to a new file in ``folder`` and return its address.
    Each attempt of a task writes a file of its own, so only addresses that
    Spark reports back belong to a result."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.arrays"
    arrays = {key: np.ascontiguousarray(a) for key, a in arrays.items()}
    head = json.dumps({key: [a.dtype.str, len(a)] for key, a in arrays.items()}).encode()
    head += b" " * (-len(head) % 8)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(len(head).to_bytes(8, "little") + head)
        for a in arrays.values():
            out.write(a.tobytes() + bytes(-a.nbytes % 8))
    return f"{folder}/{name}"


def map_arrays(address: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped and not read. A file on remote storage is
    first copied to a nameless temporary file, which ends with its last user."""
    store, path = fs.FileSystem.from_uri(address)
    if isinstance(store, fs.LocalFileSystem):
        data = np.asarray(np.memmap(path, np.uint8, "r"))
    else:
        with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
            while block := source.read(1 << 22):
                copy.write(block)
            copy.flush()
            data = np.frombuffer(mmap.mmap(copy.fileno(), 0, access=mmap.ACCESS_READ), np.uint8)
    at = 8 + int(data[:8].view(np.int64)[0])
    arrays = {}
    for key, (kind, size) in json.loads(bytes(data[8:at])).items():
        end = at + size * np.dtype(kind).itemsize
        arrays[key] = data[at:end].view(kind)
        at = end + (-end % 8)
    return arrays
