"""A Spark data source that writes named JSON array files, all of them or none.

Tasks write their files into a hidden folder of the job.  When every task is
done, the job's commit gathers the files of the successful attempts and renames
the folder once, which makes all of them visible together.  A job that fails or
is killed leaves readers nothing to see.

The rename happens in one step on file systems with folders, such as HDFS.  An
object store renames file by file; readers there should wait for the job.
"""

import sys
import uuid
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from chartline.sources.sink import filesystem

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "json_array_files"


@dataclass
class WrittenFiles(WriterCommitMessage):
    """The folder of one task attempt and the names of the files in it."""

    folder: str
    names: list


class ArrayFileWriter(DataSourceWriter):
    """Writes rows of ``file_name`` and ``element``; rows of one file must follow each other."""

    def __init__(self, options):
        self.root, self.batch = options["path"].rstrip("/"), options["batch"]
        self.job = uuid.uuid4().hex

    def _open(self) -> tuple:
        fs, root = filesystem(self.root)
        return fs, root.rstrip("/"), f"{root.rstrip('/')}/_{self.batch}-{self.job}"

    def write(self, iterator):
        fs, _, hidden = self._open()
        folder, names, stream, current = f"{hidden}/attempt-{uuid.uuid4().hex}", [], None, None
        for file_name, element in iterator:
            if stream is None or file_name != current:
                if stream is None:
                    fs.create_dir(folder, recursive=True)
                else:
                    stream.write(b"]")
                    stream.close()
                stream, current = fs.open_output_stream(f"{folder}/{file_name}"), file_name
                names.append(file_name)
                stream.write(b"[")
            else:
                stream.write(b",")
            stream.write(element.encode("utf-8"))
        if stream is not None:
            stream.write(b"]")
            stream.close()
        return WrittenFiles(folder, names)

    def commit(self, messages):
        fs, root, hidden = self._open()
        ready = f"{hidden}/ready"
        fs.create_dir(ready, recursive=True)
        for message in messages:
            for name in message.names if message else ():
                fs.move(f"{message.folder}/{name}", f"{ready}/{name}")
        fs.move(ready, f"{root}/{self.batch}")
        fs.delete_dir(hidden)

    def abort(self, messages):
        fs, _, hidden = self._open()
        fs.create_dir(hidden, recursive=True)  # no task may have come as far as this
        fs.delete_dir(hidden)


class ArrayFileSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def writer(self, schema, overwrite):
        return ArrayFileWriter(self.options)


def write_array_files(rows: DataFrame, root: str, batch: str) -> bool:
    """Write ``element`` texts into one JSON array file per ``file_name``, under ``<root>/<batch>``.

    Readers see all files of a batch or none.  A batch that is there already is
    left as it is and gives False, so that a rerun gives each file once.  An
    array is written as a stream and never held in memory.
    """
    import pyarrow.fs as pafs

    fs, base = filesystem(root)
    if fs.get_file_info(f"{base.rstrip('/')}/{batch}").type != pafs.FileType.NotFound:
        return False
    rows.sparkSession.dataSource.register(ArrayFileSource)
    files = rows.select("file_name", F.col("element").cast("string")).repartition("file_name").sortWithinPartitions("file_name")
    files.write.format(FORMAT).mode("append").option("batch", batch).save(root)
    return True
