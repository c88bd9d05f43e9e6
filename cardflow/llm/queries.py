"""Each text operator applied to the whole ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import (
    classifier, language_model, mixing, packing, personal_data, pieces, quality_rules, repeated_spans, sharding, simhash, spot_signatures,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def id_remainder(parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in training sequences of 2,048, 4,096 or 8,192 tokens."""
    return packing.pack_sequences(_table(spark, sf_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return repeated_spans.drop_repeated_spans(docs)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log10 probability of every document; a seventh is held out from the model."""
    scored = language_model.score_texts(_table(spark, sf_dir, "documents"), id_remainder(7) != 2)
    return scored.select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the fixed formats, and all spans as text."""
    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents"))
    kind = lambda s: F.element_at(F.array(*map(F.lit, personal_data.KINDS)), s["kind"] + 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def mix_repetitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's target."""
    rated = mixing.repetition_rates(_table(spark, sf_dir, "documents").select("doc_id", "source", "text"))
    return rated.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "source", "mix.copies",
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it is in."""
    groups = simhash.near_copies(_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document, of an edited version, and how alike they are."""
    return spot_signatures.fingerprint_edits(_table(spark, sf_dir, "documents"))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    return quality_rules.judge_quality(_table(spark, sf_dir, "documents"))


def trained_classifier(spark: SparkSession, sf_dir: str, docs: DataFrame) -> classifier.AdditiveModel:
    """The quality model learned from the labels outside the held-out fifth."""
    return classifier.train_quality(docs, _table(spark, sf_dir, "labels").where(id_remainder(5) != 0))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The learned quality score of every document; a fifth of the labels is held out."""
    docs = _table(spark, sf_dir, "documents")
    scored = classifier.score_quality(docs, trained_classifier(spark, sf_dir, docs))
    return scored.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", "predicted")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards with equal mixtures of sources, row counts at most one apart."""
    shards = sharding.interleave_shards(_table(spark, sf_dir, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they give back."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return pieces.encode_texts(docs, pieces.model_path(), text_back="decoded").select(
        "doc_id", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
