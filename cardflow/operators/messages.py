"""Decoding transaction messages and setting aside the unreadable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.json_text import CORRUPT as _CORRUPT
from cardflow.functions.json_text import STRICT_JSON, is_one_object, number_text_kept
from cardflow.schemas import WIRE_FIELDS

_WIRE_SCHEMA = T.StructType(
    [T.StructField(wire, T.StringType()) for wire, _ in WIRE_FIELDS] + [T.StructField(_CORRUPT, T.StringType())]
)


def with_decoded(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_reason`` (null when readable) and the parsed record ``_rec``.

    A message is readable when its bytes are valid UTF-8 holding exactly one
    JSON object. Reasons: 'empty', 'not_utf8', 'not_object'.
    """
    value = F.col(value_col)
    text = value.cast("string")
    # The one-element explode pins the parse into a single Generate node, so
    # filters on the parsed record are not rewritten into repeated parses.
    parsed = messages.select("*", F.explode(F.array(F.from_json(number_text_kept(text), _WIRE_SCHEMA, STRICT_JSON))).alias("_rec"))
    reason = (
        F.when(F.length(value) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(
            ~is_one_object(text) | F.col("_rec").isNull() | F.col(f"_rec.{_CORRUPT}").isNotNull(),
            F.lit("not_object"),
        )
    )
    return parsed.withColumn("_reason", reason)


def decode_transactions(messages: DataFrame, keep: tuple[str, ...] = ("seq", "ingest_ts")) -> DataFrame:
    """One row per readable message: ``keep`` columns plus the 15 record fields.

    Unknown keys are ignored, a missing key or JSON null gives null, a JSON
    number gives its text as written, strings are kept exactly.
    """
    df = with_decoded(messages)
    fields = [F.col("_rec").getField(wire).alias(name) for wire, name in WIRE_FIELDS]
    return df.filter(F.col("_reason").isNull()).select(*keep, *fields)


def quarantine_messages(messages: DataFrame, keep: tuple[str, ...] = ("seq", "ingest_ts", "value")) -> DataFrame:
    """The unreadable messages, unchanged, with the reason they were rejected."""
    df = with_decoded(messages)
    return df.filter(F.col("_reason").isNotNull()).select(*keep, F.col("_reason").alias("reason"))


def split_messages(messages: DataFrame, keep: tuple[str, ...] = ("seq", "ingest_ts")) -> DataFrame:
    """Decode once and keep both outcomes: record fields plus ``reason``.

    Used where one pass must feed both the decoded rows and the rejects.
    """
    df = with_decoded(messages)
    fields = [F.col("_rec").getField(wire).alias(name) for wire, name in WIRE_FIELDS]
    return df.select(*keep, *fields, F.col("_reason").alias("reason"))
