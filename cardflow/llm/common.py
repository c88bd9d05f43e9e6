"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.session import run_dir

# A word: a run of characters other than the six ASCII white-space characters.
# bytes.split() without arguments cuts UTF-8 text into the same words.
WORD = r"[^\x20\x09-\x0D]+"

# The most common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an er so dass "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec "
    "el que y los del las por con no una su para es al lo como más o pero sus le ha me si sin"
).split()


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; none for null."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def unit_hash(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the keys alone."""
    return F.xxhash64(F.lit(seed), *keys).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the cluster's shared folder.

    Later steps read the files instead of computing ``df`` again, whichever
    executors are lost, and Spark knows the table's size when it plans them.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
