"""Number ranges for writers that append to one table at the same time.

Each claim is a small file, named by its place in the sequence of claims, that
holds the highest number taken so far. A writer makes the next file by a rename
that fails if another writer was faster, and then tries the place after it. The
rename is one atomic step on HDFS. On a local disk only writers of the same
process are kept apart, and object stores without such a rename don't suit.
"""

from __future__ import annotations

import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_LOCAL_WRITERS = threading.Lock()


def claim_range(spark: SparkSession, folder: str, count: int, above: int = 0) -> int:
    """Reserve `count` numbers higher than `above` and than every earlier claim in `folder`; returns the number before the first.

    Numbers of a writer that fails after its claim stay unused.
    """
    jvm = spark._jvm
    hadoop = jvm.org.apache.hadoop.fs
    home = hadoop.Path(folder)
    files = home.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    files.mkdirs(home)
    context = hadoop.FileContext.getFileContext(files.getUri(), files.getConf())
    only_if_absent = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    only_if_absent[0] = getattr(hadoop, "Options$Rename").NONE
    while True:
        places = [int(s.getPath().getName()) for s in files.listStatus(home) if s.getPath().getName().isdigit()]
        last, place = above, max(places, default=0) + 1
        if places:
            taken = files.open(hadoop.Path(home, str(place - 1)))
            last = max(last, taken.readLong())
            taken.close()
        draft = hadoop.Path(home, f"_{uuid.uuid4().hex}")
        out = files.create(draft, False)
        out.writeLong(last + count)
        out.close()
        try:
            with _LOCAL_WRITERS:
                context.rename(draft, hadoop.Path(home, str(place)), only_if_absent)
            return last
        except Py4JJavaError as e:
            files.delete(draft, False)
            if "FileAlreadyExistsException" not in e.java_exception.getClass().getName():
                raise
