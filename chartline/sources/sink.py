"""Dated JSON array files written straight from executors.

Spark's text writer chooses its own part-file names, but snapshot files must
carry their snapshot date in their name.  :func:`write_named_files` therefore
writes each row's text to its own named file with ``pyarrow.fs`` (local,
HDFS or object stores) from inside ``mapInPandas``: files are written in
parallel by the tasks that hold the rows, and nothing passes through the
driver.  An existing name is never overwritten with other content; the file
gets the next free ``_<n>`` suffix instead.
"""

import sys
import uuid

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WRITTEN_SCHEMA = "rel_path string, written_path string, bytes long"


def filesystem(root: str):
    import pyarrow.fs as pafs

    uri = root if "://" in root else ("file://" + root.split(":", 1)[1] if root.startswith("file:") else root)
    return pafs.FileSystem.from_uri(uri)


def _target_name(fs, path: str, data: bytes) -> str:
    """``path`` if free or already holding exactly ``data``, else the next free ``_<n>`` name."""
    import pyarrow.fs as pafs

    stem, dot, ext = path.rpartition(".")
    base = stem if dot else path
    suffix = ("." + ext) if dot else ""
    n = 0
    while True:
        candidate = path if n == 0 else f"{base}_{n}{suffix}"
        info = fs.get_file_info(candidate)
        if info.type == pafs.FileType.NotFound:
            return candidate
        if info.size == len(data):
            with fs.open_input_stream(candidate) as stream:
                if stream.read() == data:
                    return candidate
        n += 1


def _write_file(fs, path: str, data: bytes) -> str:
    """Write under a temporary name, then rename.

    Readers of the folder only ever see whole files, and a task that died
    midway leaves nothing under the final name for its retry to avoid.
    """
    folder, _, name = path.rpartition("/")
    fs.create_dir(folder, recursive=True)
    part = f"{folder}/_{name}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(part) as stream:
        stream.write(data)
    target = _target_name(fs, path, data)
    fs.move(part, target)
    return target


def _writer(root: str):
    def write(batches):
        fs, base = filesystem(root)
        for pdf in batches:
            out = []
            for rel, text in zip(pdf["rel_path"], pdf["text"]):
                data = text.encode("utf-8")
                target = _write_file(fs, f"{base.rstrip('/')}/{rel}", data)
                out.append((rel, target, len(data)))
            yield pd.DataFrame(out, columns=["rel_path", "written_path", "bytes"])

    return write


def write_named_files(df: DataFrame, root: str, rel_path: str = "rel_path", text: str = "text") -> DataFrame:
    """Write each row's ``text`` to ``<root>/<rel_path>``; returns what was written.

    The result is materialised (checkpoint-free: the write happens once, on the
    action that consumes the returned DataFrame).
    """
    rows = df.select(F.col(rel_path).alias("rel_path"), F.col(text).alias("text"))
    return rows.mapInPandas(_writer(root), WRITTEN_SCHEMA)


def json_array_text(elements, order):
    """Aggregate: JSON array text of ``elements`` (JSON texts) in ``order``."""
    ordered = F.array_sort(F.collect_list(F.struct(order.alias("o"), elements.alias("e"))))
    return F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda x: x["e"]), ","), F.lit("]"))
