"""Every operator runs on odd rows, on repeated rows and on empty tables, and loses no document."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.llm import (
    classifier, language_model, mixing, packing, personal_data, quality_rules, repeated_spans, sharding, simhash, spot_signatures,
)

MODEL = classifier.fit_additive(np.zeros((0, len(classifier.FEATURES))), np.zeros(0))
OPERATORS = {
    "classifier": lambda d: classifier.score_quality(d, MODEL),
    "language_model": lambda d: language_model.score_texts(d, F.col("doc_id") % 7 != 2, block_bytes=50_000),
    "mixing": mixing.repetition_rates,
    "personal_data": personal_data.find_personal_data,
    "mask": personal_data.mask_personal_data,
    "quality_rules": quality_rules.judge_quality,
    "repeated_spans": repeated_spans.drop_repeated_spans,
    "sharding": sharding.interleave_shards,
    "simhash": simhash.near_copies,
    "spot_signatures": spot_signatures.fingerprint_edits,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(name, make_docs, odd_texts):
    docs = make_docs(odd_texts)
    found = OPERATORS[name](docs.union(docs.limit(3))).toPandas()
    assert sorted(found["doc_id"]) == sorted([*range(len(odd_texts)), 0, 1, 2])


@pytest.mark.parametrize("name", [*OPERATORS, "packing"])
def test_empty_table(name, make_docs):
    operator = OPERATORS.get(name, packing.pack_sequences)
    assert operator(make_docs(["x"]).limit(0)).count() == 0
