"""Landing pages as files that show only once all of them are there.

``df.write.format("civicflow_pages")`` takes rows of ``page_path`` and ``body``.
Tasks write below a hidden folder that no reader lists.  When the last task is
done the files move to their places; when the job fails, none does.  A stream's
batch moves as one folder, named by its number, so a batch that is repeated
after a stop finds itself landed.  Register the format with
:func:`civicflow.session.register_source`.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage

from civicflow.sources.landing import qualified


def sink_uri(spark: SparkSession, root: str) -> str:
    """The ``path`` option for a folder: its full URI on the file system that Spark reads."""
    return re.sub("^file:/+", "file:///", qualified(spark, root))


@dataclass
class _Written(WriterCommitMessage):
    pages: list[tuple[str, str]]


class _PageWriter:
    def __init__(self, options: dict):
        self.uri = options["path"].rstrip("/")
        self.hidden = f"_landing/{uuid.uuid4().hex}"

    def _open(self):
        from pyarrow import fs as pafs
        return pafs.FileSystem.from_uri(self.uri)

    def write(self, iterator) -> _Written:
        fs, root = self._open()
        fs.create_dir(f"{root}/{self.hidden}", recursive=True)
        pages = []
        for row in iterator:
            name = f"{self.hidden}/{uuid.uuid4().hex}"
            with fs.open_output_stream(f"{root}/{name}") as out:
                out.write(row["body"].encode("utf-8"))
            pages.append((name, row["page_path"]))
        return _Written(pages)

    def _move(self, messages, below: str) -> None:
        fs, root = self._open()
        for name, page_path in (page for message in messages if message for page in message.pages):
            target = f"{root}/{below}{page_path}"
            fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
            fs.move(f"{root}/{name}", target)


class PageFilesWriter(_PageWriter, DataSourceWriter):
    def commit(self, messages) -> None:
        self._move(messages, "")

    def abort(self, messages) -> None:
        """What was written stays hidden."""


class PageFilesStreamWriter(_PageWriter, DataSourceStreamWriter):
    def commit(self, messages, batchId: int) -> None:
        from pyarrow import fs as pafs
        fs, root = self._open()
        batch = f"batch_{batchId:09d}"
        if fs.get_file_info(f"{root}/{batch}").type != pafs.FileType.NotFound:
            return
        ready = f"{self.hidden}/{uuid.uuid4().hex}"
        fs.create_dir(f"{root}/{ready}", recursive=True)
        self._move(messages, ready + "/")
        fs.move(f"{root}/{ready}", f"{root}/{batch}")

    def abort(self, messages, batchId: int) -> None:
        """What was written stays hidden."""


class PageFilesSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return "civicflow_pages"

    def schema(self) -> str:
        return "page_path string, body string"

    def writer(self, schema, overwrite: bool) -> PageFilesWriter:
        return PageFilesWriter(self.options)

    def streamWriter(self, schema, overwrite: bool) -> PageFilesStreamWriter:
        return PageFilesStreamWriter(self.options)
