"""Finding personal data: fixed formats first, then what stands in the same contexts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardflow.llm.common import written

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and look-behinds keep long runs linear; they match the same text.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What an unseen identifier can look like: a word with digits and the groups of digits
# behind it, some in brackets, or an address, whose @ and dots can be spelled out in brackets.
NUMBER = re.compile(
    r"(?<![A-Za-z0-9._@+-])(?:(?:\+?[0-9]++[\x20.-]?|\+)?\([0-9]++\)|[A-Za-z._@+-]*+[0-9][A-Za-z0-9._@+-]*+)"
    r"(?:(?<=[0-9)-])(?:[\x20\xA0]?[/-][\x20\xA0]?|[\x20\xA0.])?+(?:\([0-9]++\)|[0-9]++(?![A-Za-z_@])))*+"
)
AT = re.compile(r"@|[(\[{]\x20?(?:at|@)\x20?[)\]}]", re.I)
DOT = r"(?:\.|\x20?[(\[{]\x20?(?:dot|\.)\x20?[)\]}]\x20?)"
# Words joined by dots match as a whole even where no address follows, so that none is tried again from its middle.
ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-]++(?:{DOT}[A-Za-z0-9_%+-]++)*+"
    rf"(?P<host>\x20?(?:{AT.pattern})\x20?[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)*+)?+", re.I
)
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Stands for an identifier among the context words of the next one.
IDENTIFIER = "\0"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(n - 9 if n > 9 else n for n in twice)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Start and end of the e-mail addresses, found from their ``@``."""
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            floor = m.end()
            found.append((start, floor))
        else:
            floor = at + 1
        at = text.find("@", floor)
    return found


def fixed_formats(text: str | None) -> list[tuple[int, int, int]]:
    """Start, kind (as numbered in ``KINDS``) and end of every e-mail address,
    IPv4 address, card number and phone number, in order."""
    if not text:
        return []
    spans = [(a, 0, b) for a, b in emails(text)]
    if re.search("[0-9]", text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p) < 4 and int(p) < 256 for p in (x.lstrip("0") or "0" for x in m[0].split(".")))]
        spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(d := digits(m)) <= 19 and luhn(d)]
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(spans)


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of what can be an identifier between the known spans:
    addresses, and groups of four digits or more in all."""

    def between(pattern: re.Pattern, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        for (_, start), (end, _) in zip([(0, 0), *taken], [*taken, (len(text), 0)]):
            for m in pattern.finditer(text, start, max(start, end)):
                if pattern is ADDRESS and not m["host"]:
                    continue
                # A word that goes on into a known span is part of it.
                if m.end() < end or end == len(text) or not text[end - 1].isalnum():
                    yield m.span()

    taken = [(a, b) for a, _, b in spans]
    found = list(between(ADDRESS, taken)) if AT.search(text) else []
    for a, b in between(NUMBER, sorted([*taken, *found])):
        while text[b - 1] in "._@+-":
            b -= 1
        if sum(c in "0123456789" for c in text[a:b]) >= 4:
            found.append((a, b))
    return found


def mentions(text: str | None, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """Every identifier with its lexical pattern: the two words before it.

    The identifier before it counts as one word, whatever it is, and no pattern
    reaches back further; so all patterns of a text together are no longer than
    the text. Known spans have their kind. ``candidates``, which overlap none,
    have kind null. Gives ``pattern, instance`` (a hash), ``kind, start, end``.
    """
    if not text:
        return []
    found = [*((a, k, b) for a, k, b in spans), *((a, None, b) for a, b in candidates(text, spans))]
    out, before = [], 0
    for a, k, b in sorted(found, key=lambda m: (m[0], m[2])):
        words = text[before:a].lower().split()
        if before and len(words) < 2:
            words.insert(0, IDENTIFIER)
        if words:
            instance = xxh64_intdigest(text[a:b].encode("utf-8", "surrogatepass")) - (1 << 63)
            out.append((" ".join(words[-2:]), instance, k, a, b))
        before = max(before, b)
    return out


def scan(docs: DataFrame) -> DataFrame:
    """Spans of fixed format and mentions of every document: ``doc_id, text_key, base, mentions``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base = [fixed_formats(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"],
                "base": [[{"start": a, "kind": k, "end": b} for a, k, b in s] for s in base],
                "mentions": [[dict(zip(("pattern", "instance", "kind", "start", "end"), m)) for m in mentions(t, s)] for t, s in zip(batch["text"], base)],
            })

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInPandas(
        read,
        f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, base array<struct<start int, kind int, end int>>, "
        "mentions array<struct<pattern string, instance long, kind int, start int, end int>>",
    )


def score_patterns(links: DataFrame, rounds: int, least: float) -> DataFrame:
    """Patterns that reliably precede one kind of identifier: ``pattern, kind``.

    ``links`` joins patterns to distinct instances; ``kind`` is null for those
    not known yet. A pattern's score for a kind is the confidence of its
    instances of that kind over the number of its instances plus three, so a
    pattern needs support. An unknown instance takes the kind and the score of
    its best pattern if that reaches ``least``. In the next round it supports
    the other patterns it occurs with.
    """
    known = links.select("instance", "pattern", "kind", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0).alias("trust"))
    for left in reversed(range(rounds)):
        size = F.sum("n").over(Window.partitionBy("pattern")) + 3
        by_kind = known.groupBy("pattern", "kind").agg(F.sum("trust").alias("trust"), F.count("*").alias("n"))
        scores = (
            by_kind.withColumn("score", F.col("trust") / size).where("kind is not null")
            .groupBy("pattern").agg(F.max(F.struct("score", "kind")).alias("best"))
            .where(F.col("best.score") >= least).select(F.col("pattern").alias("of"), "best")
        )
        good = written(scores, "patterns")
        if not left or good.isEmpty():
            return good.select(F.col("of").alias("pattern"), "best.kind")
        new = (
            links.where("kind is null").join(good, F.col("pattern") == F.col("of"))
            .groupBy(F.col("instance").alias("who")).agg(F.max("best").alias("best"))
        )
        known = links.join(new, F.col("kind").isNull() & (F.col("instance") == F.col("who")), "left").select(
            "instance", "pattern", F.coalesce("kind", "best.kind").alias("kind"),
            F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("best.score", F.lit(0.0))).alias("trust"),
        )


def discovered(scanned: DataFrame, rounds: int = 3, least: float = 0.7) -> DataFrame:
    """Identifiers of no fixed format, found by their context: ``doc_id, text_key, extra``."""
    each = scanned.select("doc_id", "text_key", F.explode("mentions").alias("m")).select("doc_id", "text_key", "m.*")
    links = written(each.select("pattern", "instance", "kind").distinct(), "pattern-links")
    good = score_patterns(links, rounds, least).select(F.col("pattern").alias("of"), F.col("kind").alias("as"))
    return (
        each.where("kind is null").join(good, F.col("pattern") == F.col("of"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", F.col("as").alias("kind"), "end")).alias("extra"))
    )


def find_personal_data(docs: DataFrame, rounds: int = 3, least: float = 0.7) -> DataFrame:
    """Spans of personal data in every document.

    E-mail and IPv4 addresses, card and phone numbers in their fixed formats
    are the seeds. The two words before an identifier are a pattern; patterns
    and instances form a graph over the whole corpus that ``score_patterns``
    weighs in ``rounds`` rounds. Groups of digits and addresses of any form that
    follow a pattern of high confidence are taken for identifiers of its kind.

    Returns ``doc_id, base, spans``: arrays of ``start, kind, end`` in code
    points, sorted, ``kind`` a place in ``KINDS``; ``base`` has the seeds only.
    Null and empty texts have none. Repeated rows give repeated results.
    """
    scanned = written(scan(docs), "personal-data")
    extra = discovered(scanned, rounds, least).select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "extra")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    return scanned.join(extra, same, "left").select(
        "doc_id", "base",
        F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "extra"))).alias("spans"),
    )


def masked(text: str | None, extra: list | None) -> str | None:
    """The text with each identifier replaced by its kind, as in ``<email>``."""
    if not text:
        return text
    spans = fixed_formats(text)
    if extra is not None:
        spans = sorted([*spans, *((s["start"], s["kind"], s["end"]) for s in extra)])
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, rounds: int = 3, least: float = 0.7) -> DataFrame:
    """All rows and columns, with personal data in ``text`` replaced by its kind."""
    extra = written(discovered(written(scan(docs), "personal-data"), rounds, least), "discovered")
    extra = extra.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), F.col("extra").alias("_extra"))

    @F.pandas_udf("string")
    def mask(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([masked(t, e) for t, e in zip(texts, found)], dtype=object)

    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(extra, same, "left").withColumn("_masked", mask("text", "_extra")).select(
        *[F.col("_masked").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    )
