"""Stored tables with one row for each key, merged batch by batch.

The rows are divided into parts by a hash of their key.  A batch rewrites only
the parts that it touches, under a new name, and then names the current file
folder of every part in a small *version* file, which is written last and moved
into place in one step.  So a reader sees all of a batch or nothing of it, and a
stop in between leaves the earlier version as it was.  A version carries the
number of its batch: a batch that is sent again after a restart is recognised
and not applied twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part"


class KeyedTable:
    """``combine`` holds one aggregate for each column that isn't a key, under
    that column's own name.  It must give the same whatever the order and
    grouping of its input (sum, minimum, maximum), since it merges new rows
    among themselves and with the stored ones.

    ``parts`` is fixed when the table is first written: by default, the
    session's number of shuffle partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], combine: Sequence[Column],
                 parts: int | None = None) -> None:
        self.spark, self.path, self.keys, self.combine = spark, path, list(keys), list(combine)
        self.schema = T.StructType.fromDDL(schema)
        self.parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._written: set[str] = set()
        self._replaced: list[str] = []
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/versions")
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _version(self, before: int | None = None) -> tuple[int, dict]:
        """The newest version, or the newest one before a batch: its batch and content."""
        names = [f.getPath().getName() for f in self._files.listStatus(self._folder)] if self._files.exists(self._folder) else []
        batches = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith((".", "_"))]
        batch = max((b for b in batches if before is None or b < before), default=-1)
        if batch < 0:
            return batch, {"parts": self.parts, "current": {}}
        content = self._files.open(self._at(f"{batch}.json"))
        try:
            return batch, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(content, "UTF-8"))
        finally:
            content.close()

    def _at(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self._folder, name)

    def _publish(self, batch_id: int, version: dict) -> None:
        draft = self._at(f"_{batch_id}-{uuid.uuid4().hex}")
        out = self._files.create(draft)
        out.write(json.dumps(version).encode())
        out.close()
        if not self._files.rename(draft, self._at(f"{batch_id}.json")):
            raise OSError(f"could not publish version {batch_id} of {self.path}")

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self, before: int | None = None) -> DataFrame:
        """The table now, or as it was before a batch.  Only the last two
        versions are sure to be there."""
        return self._rows(list(self._version(before)[1]["current"].values()))

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Merge the rows of one batch; do nothing if it has been merged before."""
        last, version = self._version()
        if last >= batch_id:
            return
        current, part = version["current"], F.pmod(F.hash(*self.keys), F.lit(version["parts"]))
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema]
        fresh = changes.groupBy(*self.keys).agg(*self.combine).select(*columns).persist()
        touched = [str(r[0]) for r in fresh.select(part).distinct().collect()]
        if touched:
            name = f"batch-{batch_id}-{uuid.uuid4().hex[:8]}"
            stored = self._rows([current[p] for p in touched if p in current])
            # At most two rows share a key here, so the parts are even.
            rows = stored.unionByName(fresh).withColumn(PART, part).repartition(len(touched), PART)
            merged = rows.groupBy(PART, *self.keys).agg(*self.combine).select(PART, *columns)
            merged.write.partitionBy(PART).parquet(f"{self.path}/{name}")
            new = {p: f"{name}/{PART}={p}" for p in touched}
        else:
            new = {}
        fresh.unpersist()
        self._publish(batch_id, {"parts": version["parts"], "current": current | new})
        self._forget([current[p] for p in new if p in current])
        self._written.update(new.values())

    def _forget(self, replaced: list[str]) -> None:
        """Delete what this object wrote and the last two versions don't name."""
        for folder in self._replaced:
            self._files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}"), True)
        self._replaced = [f for f in replaced if f in self._written]
