"""The corpus pipeline over a whole small table."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from stockroom.llm.corpus import read_documents


def test_stages_keep_the_columns_and_encode(spark, small_dir):
    docs = read_documents(spark, small_dir)
    kept = docs
    for _, stage in STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, small_dir)
        assert kept.schema.names == docs.schema.names
        assert before * 0.5 < kept.count() <= before
    encoded = run(spark, small_dir)
    assert encoded.count() == kept.count()
    assert encoded.where("n_tokens <> size(token_ids)").isEmpty()
