"""Strict reading of text that must hold exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"
STRICT_JSON = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}
# Any character is written as a dot, which Java matches many times faster than [\s\S].
_OBJECT_SHAPE = r"(?s)^\s*\{.*\}\s*$"
_STRING = r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*[,}])"
# A number behind a key, after strings and other text that lead to none.
_KEYED_NUMBER = rf'(\G(?:[^"]++|{_STRING}(?!\s*:\s*{_NUMBER}))*+{_STRING}\s*:\s*)({_NUMBER})'


def is_one_object(text: Column) -> Column:
    """Whether the text has the shape of one JSON object with nothing behind it."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return text.rlike(_OBJECT_SHAPE) & F.coalesce(alone, F.lit(False))


def number_text_kept(text: Column) -> Column:
    """The JSON text with the numbers behind keys put in quotes, so that they are read as written."""
    return F.when(text.rlike(r'"\s*:\s*-?[0-9]'), F.regexp_replace(text, _KEYED_NUMBER, '$1"$2"')).otherwise(text)
