"""A folder of Parquet tables, each replaced as a whole.

Data always goes to a new folder.  A small pointer file beside it names the
folder in force, and replacing that file by a rename is what publishes it:
readers see the old table or the new one, and a job that stops half way
changes nothing.  Two writers of one table are not coordinated; the later
one wins.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.cartwise.store.dir"


class _Files:
    """Small files on whatever storage a path names, through Spark's own file systems."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm, self.gateway = spark._jvm, spark.sparkContext._gateway
        self.hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self.path(root).getFileSystem(self.hadoop)

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(name)

    def exists(self, name: str) -> bool:
        return self.fs.exists(self.path(name))

    def read(self, name: str) -> str | None:
        if not self.exists(name):
            return None
        stream = self.fs.open(self.path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def replace(self, name: str, text: str) -> None:
        """Writes a new file and moves it over ``name`` in one step."""
        fresh = self.fs.makeQualified(self.path(f"{name}-{uuid.uuid4().hex}"))
        stream = self.fs.create(fresh)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        rename = self.jvm.org.apache.hadoop.fs.Options.Rename
        how = self.gateway.new_array(rename, 1)
        how[0] = rename.OVERWRITE
        context = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(fresh.toUri(), self.hadoop)
        context.rename(fresh, self.fs.makeQualified(self.path(name)), how)


def file_version(spark: SparkSession, path: str) -> str | None:
    """A name for the present contents of a table that is one file; None for a folder of files."""
    files = _Files(spark, path)
    status = files.fs.getFileStatus(files.path(path))
    return f"{status.getModificationTime()}-{status.getLen()}" if status.isFile() else None


class TableStore:
    """Named tables, models and finished tasks under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = _Files(spark, self.root)

    def pointer(self, name: str) -> dict | None:
        """What the pointer of ``name`` says, or None where there is none."""
        text = self.files.read(f"{self.root}/{name}/_current.json")
        return None if text is None else json.loads(text)

    def point(self, name: str, **content) -> None:
        self.files.replace(f"{self.root}/{name}/_current.json", json.dumps(content))

    def new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def exists(self, name: str) -> bool:
        return self.pointer(name) is not None

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replaces table ``name``, its rows and schema, and returns it read back."""
        path = self.new_folder(name)
        df.write.parquet(path)
        self.point(name, path=path)
        return self.spark.read.schema(df.schema).parquet(path)

    def path(self, name: str) -> str:
        current = self.pointer(name)
        if current is None:
            raise KeyError(f"{name!r} was never written to {self.root}")
        return current["path"]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_folder(self, folder: str, schema: str) -> DataFrame:
        """The rows of a plain folder that rows are appended to; none if nothing was written yet."""
        if not self.files.exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder)

    def start_run(self, job: str) -> int:
        """The number of the unfinished run of ``job``, or that of a new one."""
        last = self.pointer(f"_runs/{job}") or {"run": 0, "finished": True}
        if last["finished"]:
            last = {"run": last["run"] + 1, "finished": False}
            self.point(f"_runs/{job}", **last)
        return last["run"]

    def finish_run(self, job: str, run: int) -> None:
        self.point(f"_runs/{job}", run=run, finished=True)

    def mark_done(self, task: str, run: int) -> None:
        """Records that a task of a run has finished."""
        self.point(f"_tasks/{task}", run=run)

    def is_done(self, task: str, run: int) -> bool:
        return (self.pointer(f"_tasks/{task}") or {"run": None})["run"] == run


def source_tag(tables_dir: str) -> str:
    """A short name for a folder of tables, to keep what is derived from it apart."""
    return hashlib.md5(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def default_store(spark: SparkSession, name: str = "cartwise") -> TableStore:
    """The store named by ``spark.cartwise.store.dir``, else one in the warehouse."""
    root = spark.conf.get(STORE_CONF, None)
    return TableStore(spark, root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}")
