"""Document fingerprints from what follows common words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.common import COMMON_WORDS

# doc_ids that share all but their last CELL_BITS bits are put in order together.
CELL_BITS, GROUP_BITS = 8, 12
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PUNCTUATION = ".,;:!?\"'`()[]{}*_-–—…“”„‘’«»¿¡。，、；：！？「」（）"


def words_after_start(text: Column) -> Column:
    """An empty word for the start of the text, then its words in lower case (A-Z), without punctuation."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS + PUNCTUATION, CAPITALS.lower() + " " * len(PUNCTUATION))
    return F.array_prepend(F.array_remove(F.split(lower, r"[\x20\x09-\x0D]+"), ""), F.lit(""))


def are_anchors(words: Column, anchors: Sequence[str]) -> Column:
    """For each word, whether it is the start of the text or one of ``anchors``."""
    return F.transform(words, lambda w: w.isin(["", *dict.fromkeys(anchors)]))


def signatures(words: Column, known: Column, anchors: Sequence[str], chain: int, reach: int) -> Column:
    """The sorted set of a text's spot signatures, each hashed to 32 bits.

    Every anchor word gives one: itself and the next ``chain`` content words,
    looked for among the ``reach`` words behind it. ``known`` are the words'
    ``are_anchors``. A word with no anchor among the ``chain`` words before it
    is an anchor too. So every word is in a signature, in any language, and an
    edit changes only the signatures around it.
    """
    common = ["", *dict.fromkeys(anchors)]
    near = lambda i: F.slice(known, F.greatest(i - chain, F.lit(1)), chain + 1)
    spots = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.element_at(known, i) | ~F.array_contains(near(i), True))
    content = lambda i: F.slice(F.filter(F.slice(words, i + 1, reach), lambda w: ~w.isin(common)), 1, chain)
    return F.array_sort(F.array_distinct(F.transform(spots, lambda i: F.hash(F.element_at(words, i), content(i)))))


def likeness(one: Column, other: Column, least: float) -> Column:
    """Jaccard similarity of two sets of signatures; 0 if it is under ``least``.

    It can't exceed the ratio of the sets' lengths, so only sets of similar
    length are compared.
    """
    a, b = F.size(one), F.size(other)
    both = F.size(F.array_intersect(one, other))
    similarity = F.when(F.least(a, b) >= least * F.greatest(a, b), both / (a + b - both))
    return F.when(similarity >= least, similarity).otherwise(F.lit(0.0))


def with_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Rows ``doc_id, text, cell, lent``, and the window in which the next row is the next document.

    Documents are sorted by doc_id in cells of consecutive ids. Each cell also
    gets the first document of the cell behind it, marked ``lent``; the last
    cell gets the very first document.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.shiftright("doc_id", CELL_BITS), F.lit((1 << 62))).alias("cell"))
    heads = rows.groupBy("cell").agg(F.min("doc_id").alias("head")).withColumn("grp", F.shiftright("cell", GROUP_BITS))
    tops = heads.groupBy("grp").agg(F.max("cell").alias("top")).select(
        F.col("grp").alias("of"),
        F.coalesce(F.lag("top").over(Window.orderBy("grp")), F.max("top").over(Window.partitionBy())).alias("below"),
    )
    before = F.coalesce(F.lag("cell").over(Window.partitionBy("grp").orderBy("cell")), F.col("below"))
    heads = heads.join(tops, F.col("grp") == F.col("of")).select("head", before.alias("before"))
    lent = rows.join(heads, F.col("doc_id").eqNullSafe(F.col("head"))).select("doc_id", "text", F.col("before").alias("cell"), F.lit(True).alias("lent"))
    order = Window.partitionBy("cell").orderBy("lent", F.col("doc_id").asc_nulls_last(), "text")
    return rows.withColumn("lent", F.lit(False)).unionByName(lent), order


def fingerprint_edits(
    docs: DataFrame, anchors: Sequence[str] = COMMON_WORDS, chain: int = 2, reach: int = 8, least: float = 0.0
) -> DataFrame:
    """Fingerprint every document, and show how the fingerprint reacts to an edit.

    The edited text has its last half (rounded down) replaced by as many code
    points from the start of the next document by doc_id; the first document
    follows the last. Fingerprints are the sorted spot signatures, so texts
    with equal words have equal ones.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint``,
    ``near_edited`` and ``near_next``: the likeness to the edited text and to the
    next document (0 if it is under ``least``), and ``n_signatures``. Null text counts as empty; empty
    texts are alike. Rows with the same doc_id follow each other by text.
    """
    rows, order = with_next(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    prints = lambda name: F.concat_ws(" ", F.col(name).cast("array<string>"))
    return (
        rows.withColumn("text", text("text"))
        .withColumn("next", F.lead("text").over(order))
        .withColumn("edited", F.concat(F.left(F.col("text"), F.length("text") - half), F.left(text("next"), half)))
        .withColumn("words", words_after_start(F.col("text")))
        .withColumn("edited_words", words_after_start(F.col("edited")))
        .withColumn("known", are_anchors(F.col("words"), anchors))
        .withColumn("edited_known", are_anchors(F.col("edited_words"), anchors))
        .withColumn("own", signatures(F.col("words"), F.col("known"), anchors, chain, reach))
        .withColumn("next_own", F.lead("own").over(order))
        .where("not lent")
        .withColumn("edited_own", signatures(F.col("edited_words"), F.col("edited_known"), anchors, chain, reach))
        .select(
            "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
            prints("own").alias("fingerprint"), prints("edited_own").alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("edited_own"), least).alias("near_edited"),
            likeness(F.col("own"), F.col("next_own"), least).alias("near_next"),
            F.size("own").alias("n_signatures"),
        )
    )
