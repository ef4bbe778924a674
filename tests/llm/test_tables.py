"""Staged tables and the batches that their jobs hand to Python."""

import pyarrow as pa
from pyspark.sql import functions as F

from mercato.llm import pii
from mercato.llm.tables import BATCH_BYTES, BATCH_SETTING, staged


def test_staged_jobs_take_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([len(batch)]), pa.array([batch.nbytes])], ["n", "size"])

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), F.lit(1_000_000)).alias("text"))
    before = spark.conf.get(BATCH_SETTING)
    rows = staged(texts.mapInArrow(sizes, "n long, size long"), "batch-sizes").collect()
    assert sum(row.n for row in rows) == 40
    assert max(row.size for row in rows) < 2 * BATCH_BYTES
    assert spark.conf.get(BATCH_SETTING) == before


def test_redaction_leaves_texts_without_data_as_they_are(spark):
    # Made up for the test: the addresses and numbers belong to nobody.
    texts = [None, "", "plain words\n", "mail a.b@example.org", "call +49 30 1234567 now", "7 apples", "no٣digit"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    hidden = [row[0] for row in docs.select("doc_id", pii.redact(F.col("text")).alias("t")).orderBy("doc_id").select("t").collect()]
    assert hidden == [None if t is None else pii.redacted(t) for t in texts]
    assert hidden[3] == "mail [EMAIL]"
