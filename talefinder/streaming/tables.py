"""Append-only Parquet tables written one micro-batch at a time.

A table is a folder of parts; each part is one commit (a micro-batch or a
batch write) in its own sub-folder named after its commit number. Writing a
part replaces that sub-folder, so replaying a micro-batch after a crash
rewrites the same part instead of adding a copy. Readers list the folder
recursively with the declared schema, as a batch or as a stream of new
parts. Required columns are checked inside the write job: a null fails the
job, and a failed job commits no file.

Many small parts can be merged (``merge_parts``). Merged copies stand in a folder
of their own, and a manifest beside it says which parts each one replaces; it is
written last, so that a merge either counts whole or not at all. Readers take the
live parts by the manifest. Streams follow the parts as they were appended, so a
merge brings them nothing new and takes nothing from them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talefinder.session import exists, list_in_few_tasks, make_dir, paths_like
from talefinder.sources.audio import literal_path
from talefinder.sources.tables import TRANSCRIPT_SCHEMA

MAX_FILE_AGE = "36500d"


BUCKET = "bucket"
MERGE_SCHEMA = T.StructType([T.StructField("part", T.StringType()), T.StructField("into", T.StringType())])


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _size(spark: SparkSession, part: str) -> tuple[int, int]:
    """Bytes and data files of a part; one more file says that it is complete."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(part)
    summary = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder)
    return summary.getLength(), summary.getFileCount() - 1


@dataclass(frozen=True)
class Table:
    path: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    buckets: int = 0  # parts are split into so many buckets by the first required column, 0: not at all

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ensure(self, spark: SparkSession) -> Table:
        """Create the table's folder if absent; an existing table is left alone."""
        list_in_few_tasks(spark)
        make_dir(spark, self.path)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, from the live parts if any were merged."""
        self.ensure(spark)
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        return reader.parquet(*(literal_path(p) for p in self.live_parts(spark))) if exists(spark, self.merges.path) else reader.parquet(literal_path(self.path))

    @property
    def merged(self) -> Table:
        return replace(self, path=f"{self.path.rstrip('/')}_merged")

    @property
    def merges(self) -> Table:
        """The manifest: ``part`` was replaced by the merged part ``into``."""
        return Table(f"{self.path.rstrip('/')}_merges", MERGE_SCHEMA)

    def _parts(self, spark: SparkSession) -> list[str]:
        """Paths of the parts that were written to their end."""
        return [p.rsplit("/", 1)[0] for p in paths_like(spark, f"{literal_path(self.path.rstrip('/'))}/part-*/_SUCCESS")]

    def _replaced(self, spark: SparkSession) -> dict[str, str]:
        """Name of each part that was merged, and of the merged part that holds its rows."""
        if not (complete := self.merges._parts(spark)):
            return {}
        return {r["part"]: r["into"] for r in spark.read.schema(MERGE_SCHEMA).parquet(*(literal_path(p) for p in complete)).collect()}

    def live_parts(self, spark: SparkSession) -> list[str]:
        """Paths of the parts that together hold every row once."""
        replaced = self._replaced(spark)
        merged = [p for p in self.merged._parts(spark) if _name(p) in set(replaced.values())]
        return [p for p in [*self._parts(spark), *merged] if _name(p) not in replaced]

    def replaced_parts(self, spark: SparkSession) -> list[str]:
        """Paths of the parts that no reader needs any more.

        They can be deleted once every stream that follows the table has taken
        them and no query planned before the merge is still running.
        """
        replaced = self._replaced(spark)
        return [p for p in [*self._parts(spark), *self.merged._parts(spark)] if _name(p) in replaced]

    def merge_parts(self, spark: SparkSession, file_bytes: int = 128 << 20) -> int:
        """Merge the parts with files below half of ``file_bytes`` into files of about that size; returns how many were merged.

        Rows stay as they are, repeated ones included. Run one merge of a table at a time.
        """
        sizes = {p: _size(spark, p) for p in self.live_parts(spark)}
        small = {p: (n, files) for p, (n, files) in sizes.items() if n < files * file_bytes / 2}
        wanted = max(1, -(-sum(n for n, _ in small.values()) // file_bytes))
        if sum(files for _, files in small.values()) <= wanted:
            return 0
        rows = spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*(literal_path(p) for p in small))
        into = uuid.uuid4().hex
        self.merged.write_part(rows.coalesce(wanted), into)
        replaced = [(_name(p), _name(self.merged.part_path(into))) for p in small]
        self.merges.write_part(spark.createDataFrame(replaced, MERGE_SCHEMA), into)
        return len(small)

    def stream(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        self.ensure(spark)
        r = spark.readStream.schema(self.schema).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
        if max_files:
            r = r.option("maxFilesPerTrigger", max_files)
        return r.parquet(literal_path(self.path))

    def checked(self, df: DataFrame) -> DataFrame:
        """``df`` in table column order, failing on a null in a required column."""
        cols = []
        for f in self.schema.fields:
            c = F.col(f.name).cast(f.dataType)
            if f.name in self.required:
                c = F.coalesce(c, F.raise_error(F.lit(f"{f.name} must not be null")).cast(f.dataType))
            cols.append(c.alias(f.name))
        return df.select(*cols)

    def part_path(self, part: int | str) -> str:
        name = f"part-{part:010d}" if isinstance(part, int) else f"part-{part}"
        return f"{self.path.rstrip('/')}/{name}"

    def write_part(self, df: DataFrame, part: int | str) -> None:
        """Write one commit; writing the same part again replaces it."""
        rows = self.checked(df)
        if self.buckets:
            rows = rows.withColumn(BUCKET, self._bucket())
        writer = rows.repartition(BUCKET).write.partitionBy(BUCKET) if self.buckets else rows.write
        writer.mode("overwrite").parquet(self.part_path(part))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.required[0]), F.lit(self.buckets)).cast("int")

    def read_buckets_of(self, spark: SparkSession, keys: DataFrame) -> DataFrame:
        """All rows of the buckets that ``keys`` (with the first required column) fall into.

        Other buckets are neither listed in full nor opened; rows of parts that were written without buckets are there too.
        """
        if not self.buckets:
            return self.read(spark)
        asked = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
        wanted = f"{{{','.join([*(f'{BUCKET}={b}' for b in asked), 'part-*'])}}}"
        paths = [p for part in self.live_parts(spark) for p in paths_like(spark, f"{literal_path(part)}/{wanted}")]
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        return reader.parquet(*map(literal_path, paths)) if paths else spark.createDataFrame([], self.schema)

    def has_part(self, spark: SparkSession, part: int | str) -> bool:
        """Whether a commit was written to its end."""
        return exists(spark, f"{self.part_path(part)}/_SUCCESS")


def transcript_table(path: str) -> Table:
    """A raw or clean transcript table; ``filename`` is required."""
    return Table(path, TRANSCRIPT_SCHEMA, required=("filename",))


def declare(spark: SparkSession, name: str, table: Table) -> None:
    """Register ``table`` in the session catalog under ``name`` if absent.

    Columns listed as required are declared ``NOT NULL``; the write path
    enforces them, because Parquet tables do not.
    """
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    cols = ", ".join(
        f"{f.name} {f.dataType.simpleString()}{' NOT NULL' if f.name in table.required else ''}"
        for f in table.schema.fields
    )
    table.ensure(spark)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{table.path}'"
    )


def name_live_parts(spark: SparkSession, name: str, table: Table) -> None:
    """Let ``name`` show the live parts of ``table`` as a view, replaced in one step; call it after an append or a merge.

    ``declare`` names the folder of appended parts instead, which is complete as long as replaced parts are kept.
    """
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    parts = [f"SELECT {', '.join(table.columns)} FROM parquet.`{literal_path(p)}`" for p in table.live_parts(spark)]
    none = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in table.schema.fields)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(parts) or f'SELECT {none} WHERE false'}")


def append(table: Table, df: DataFrame, commit: str | None = None) -> None:
    """Append ``df`` as one new part; a null in a required column writes nothing."""
    table.write_part(df, commit or uuid.uuid4().hex)
