"""A numbered list of writes that several writers extend at the same time.

Every entry is a small JSON file named by its number.  A writer creates the next number,
which must not exist yet; of two writers that try, one succeeds and the other looks again
at what is new.  What an entry refers to is written before it, so readers that follow the
entries never see half a write.  Needs a file system that renames without overwriting in
one step, such as HDFS or a local disk.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from officeflow.sources.storage import path_has_data

#: ``folder`` holds the rows of the write, ``handled`` the keys of the requests it dealt with.
ENTRY = ("number bigint, writer string, action string, start bigint, last_id bigint, "
         "folder string, handled string, rows bigint")


def create_once(spark: SparkSession, path: str, content: str) -> bool:
    """Create a file with ``content`` and return True, or return False if it exists."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(content.encode()))
    stream.close()
    try:
        if fs.getScheme() == "file":  # renaming on a local disk would replace the other file
            local = [jvm.java.nio.file.Paths.get(p.toUri().getPath(), spark.sparkContext._gateway.new_array(
                jvm.java.lang.String, 0)) for p in (target, draft)]
            jvm.java.nio.file.Files.createLink(*local)
        else:
            options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, options)
        return True
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    finally:
        fs.delete(draft, False)


def entries(spark: SparkSession, ledger: str) -> list[dict]:
    """All entries in order: one small row for each write."""
    if not path_has_data(spark, ledger):
        return []
    return [r.asDict() for r in spark.read.schema(ENTRY).json(ledger).orderBy("number").collect()]


def record(spark: SparkSession, ledger: str, number: int, **entry: object) -> bool:
    """Add entry ``number``; False if another writer has taken that number."""
    return create_once(spark, f"{ledger}/{number:012d}.json", json.dumps({"number": number, **entry}))


def find(held: list[dict], action: str, writer: str) -> dict | None:
    return next((e for e in held if (e["action"], e["writer"]) == (action, writer)), None)
