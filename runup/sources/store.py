"""A model folder: plain Parquet tables that loads append to, and a table of the files loaded.

The folder holds ``event``, ``tsunami``, ``damage`` and ``location``, the log of loaded files (``loads``) and the
failed checks of rejected ones (``rejects``).  A load appends its rows to the linked tables under a batch
name of its own, and its files to the log last.  Rows count if the log names their batch, so what a
stopped load left behind doesn't, and the next run loads the same files again.

A model may start from a tables folder, whose rows are read in place before those appended here.  Nothing is
ever deleted: a job that removes rows writes a new tables folder, and an emptied model is a new folder.
The folder must live on storage that every executor can reach.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runup.operators.lineage import hadoop_path
from runup.schema import MODEL_SCHEMAS
from runup.sources.tables import Model, read_model

LINKED = ("event", "tsunami", "damage")
BATCH = "load_batch"



def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


LOADS_SCHEMA = _schema(
    file_name=T.StringType(),
    status=T.StringType(),
    records=T.LongType(),
    first_event_id=T.LongType(),
    last_event_id=T.LongType(),
    landed_at=T.TimestampNTZType(),
    loaded_at=T.TimestampType(),
)
REJECTS_SCHEMA = _schema(
    file_name=T.StringType(), record_no=T.LongType(), column=T.StringType(), reason=T.StringType()
)
SCHEMAS = MODEL_SCHEMAS | {"loads": LOADS_SCHEMA, "rejects": REJECTS_SCHEMA}


class ModelStore:
    """Reads and appends the tables of one model folder, which may start from a tables folder."""

    def __init__(self, spark: SparkSession, root: str, tables_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.start = read_model(spark, tables_dir) if tables_dir is not None else None

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def rows(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """All rows appended to a table, with their batch; none if there is no such table yet."""
        schema = T.StructType([*(schema or SCHEMAS[name]).fields, T.StructField(BATCH, T.StringType())])
        fs, path = hadoop_path(self.spark, self.path(name))
        if not fs.exists(path):
            return self.spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        return self.spark.read.schema(schema).parquet(self.path(name))

    def append(self, name: str, rows: DataFrame, batch: str, schema: T.StructType | None = None) -> None:
        fields = (schema or SCHEMAS[name]).fields
        columns = [F.col(f.name).cast(f.dataType) for f in fields]
        rows = rows.select(*columns, F.lit(batch).alias(BATCH))
        rows.write.mode("append").partitionBy(BATCH).parquet(self.path(name))

    def loaded(self, name: str) -> DataFrame:
        """The rows that finished loads added to a linked table."""
        return self.rows(name).join(self.rows("loads").select(BATCH).distinct(), BATCH, "left_semi").drop(BATCH)

    def table(self, name: str) -> DataFrame:
        """All rows of a model table (``event``, ``tsunami``, ``damage``, ``location``)."""
        added = self.loaded(name) if name in LINKED else self.rows(name).drop(BATCH)
        return added if self.start is None else self.start.table(name).unionByName(added)

    def model(self) -> Model:
        return Model(**{name: self.table(name) for name in MODEL_SCHEMAS})

    def loads(self) -> DataFrame:
        """The latest attempt to load each delivered file."""
        attempts = self.rows("loads")
        latest = F.max_by(F.struct(*attempts.columns), F.struct("loaded_at", BATCH)).alias("latest")
        return attempts.groupBy("file_name").agg(latest).select("latest.*")

    def rejects(self) -> DataFrame:
        """Failed checks of the files whose latest attempt was rejected."""
        return self.rows("rejects").join(self.loads(), ["file_name", BATCH], "left_semi").drop(BATCH)

    def max_ids(self) -> dict[str, int]:
        """The largest id of each model table (0 when empty), in one job."""
        largest = [self.table(n).agg(F.max("id").alias("id")).select(F.lit(n), "id") for n in MODEL_SCHEMAS]
        return {name: int(i or 0) for name, i in reduce(DataFrame.unionAll, largest).collect()}
