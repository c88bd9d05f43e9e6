"""Tables that change part by part, in one step."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.sources.tables import read_if_present

COMMITS = "part int, written bigint, row_count bigint, version bigint"


class PartedTable:
    """A table in parts, of which each change writes only those that it touches.

    Every change has a version number and its own folder, split by ``part``. A
    commit then lists, for each part, the folders that hold its rows. So
    readers see the table before or after a change and never a mix, and a job
    that stops midway leaves the table as it was. Repeating a change under its
    number replaces what its first attempt wrote. Folders that no commit lists
    any more are kept, for readers of earlier versions.
    """

    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema = path, schema

    def version(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The latest version, or the latest below ``before``; None if there is none."""
        commits = read_if_present(spark, COMMITS, f"{self.path}/commits")
        if commits is None:
            return None
        earlier = commits if before is None else commits.where(F.col("version") < before)
        return earlier.agg(F.max("version")).first()[0]

    def folders(self, spark: SparkSession, before: int | None = None) -> dict[int, list[tuple[int, int]]]:
        """For each part, the versions that wrote its rows, oldest first, with their row counts."""
        found: dict[int, list[tuple[int, int]]] = {}
        version = self.version(spark, before)
        if version is not None:
            commit = spark.read.schema(COMMITS.replace(", version bigint", "")).parquet(f"{self.path}/commits/version={version}")
            for row in commit.where("part is not null").orderBy("part", "written").collect():  # a few rows for each part
                found.setdefault(row["part"], []).append((row["written"], row["row_count"]))
        return found

    def _rows(self, spark: SparkSession, chosen: Iterable[tuple[int, int]]) -> DataFrame:
        """The rows that the given parts have in the given versions; no other folder is listed or read."""
        paths = [f"{self.path}/rows/written={written}/part={part}" for part, written in chosen]
        schema = T.StructType([*self.schema.fields, T.StructField("part", T.IntegerType())])
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(*paths).select(*schema.names)

    def read(self, spark: SparkSession, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The table's rows with their ``part``; only those of ``parts`` if given."""
        found = self.folders(spark, before)
        wanted = found if parts is None else set(parts) & set(found)
        return self._rows(spark, [(p, written) for p in sorted(wanted) for written, _ in found[p]])

    def _commit(self, rows: DataFrame, version: int, kept: dict[int, list[tuple[int, int]]]) -> None:
        spark = rows.sparkSession
        folder = f"{self.path}/rows/written={version}"
        rows.select(*self.schema.names, "part").hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(folder)
        schema = T.StructType([*self.schema.fields, T.StructField("part", T.IntegerType())])
        counts = spark.read.schema(schema).parquet(folder).groupBy("part").count().collect()
        listed = [(p, written, n) for p, all_of in kept.items() for written, n in all_of]
        listed += [(r["part"], version, r["count"]) for r in counts]
        commit = spark.createDataFrame(listed or [(None, None, None)], COMMITS.replace(", version bigint", ""))
        commit.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/commits/version={version}")

    def replace(self, rows: DataFrame, version: int, parts: Iterable[int] | None = None) -> None:
        """Put ``rows`` in place of ``parts``, or of the whole table."""
        kept = {} if parts is None else self.folders(rows.sparkSession, version)
        for part in parts or ():
            kept.pop(part, None)
        self._commit(rows, version, kept)

    def append(self, rows: DataFrame, version: int) -> None:
        """Add rows.

        A part's latest folders are merged with the new rows while they hold no
        more than these. So a part has few folders however many changes there
        were, and a row is written again only a few times.
        """
        spark = rows.sparkSession
        kept, merged = self.folders(spark, version), []
        for part, total in rows.groupBy("part").count().collect():
            while kept.get(part) and kept[part][-1][1] <= total:
                written, n = kept[part].pop()
                merged.append((part, written))
                total += n
        self._commit(rows.select(*self.schema.names, "part").unionByName(self._rows(spark, merged)) if merged else rows, version, kept)


def part_of(day: Column, parts: int) -> Column:
    """The part of a table that all rows of a day lie in."""
    return F.pmod(F.xxhash64(day), F.lit(parts)).cast("int")
