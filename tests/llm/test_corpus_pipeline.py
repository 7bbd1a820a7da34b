import os

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from splitlens.llm import jobs
from tests.llm.tables import documents, empty, needs_tokenizer


@needs_tokenizer
def test_stages_act_on_what_is_left(spark):
    """The credential is invented for the test."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = jobs.table(spark, data, "documents")
    copy = docs.where("text is not null").orderBy("doc_id").limit(1)
    extra = documents(spark, [(900_001, "123 456"), (900_002, None), (900_003, "one token: abcdefghijklmnop here")])
    docs = docs.unionByName(copy.withColumn("doc_id", F.lit(900_004).cast("long"))).unionByName(extra)
    docs = docs.unionByName(docs.where("doc_id = 900003")).withColumn("row", F.lit(1)).cache()
    known = pipeline.keep_known_languages(spark, docs, data)
    assert known.columns == docs.columns and known.where("doc_id in (900001, 900002)").count() == 0
    assert known.count() >= 0.97 * docs.count()
    once = pipeline.keep_one_of_near_duplicates(spark, known, data).cache()
    assert once.where("doc_id = 900004").count() == 0 and once.where("doc_id = 900003").count() == 1
    hidden = pipeline.hide_secrets(spark, once, data)
    assert hidden.where("doc_id = 900003").first().text == "one [secret] here" and hidden.count() == once.count()
    mixed = pipeline.mix_by_source(spark, hidden, data)
    assert mixed.columns == docs.columns and 0 < mixed.count() < 2 * hidden.count()
    assert pipeline.pack_sequences(spark, mixed, data).count() >= mixed.count()


@needs_tokenizer
def test_stages_of_no_documents(spark):
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty(spark), "").count() == 0


def test_documents_without_known_languages_stay(spark):
    docs = documents(spark, [(1, "some text"), (2, "123 456"), (3, None), (4, "другой текст")])
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    named = docs.withColumn("lang", F.lit("und"))
    for own in (unknown, named):
        kept = pipeline.keep_known_languages(spark, own, "").collect()
        assert sorted(r.doc_id for r in kept) == [1, 4] and {r.lang for r in kept} == {own.first().lang}
