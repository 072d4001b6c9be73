"""The whole pipeline on small tables, with odd rows and columns made up for the test."""

import os
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_works_on_what_the_one_before_kept(spark, data_root):
    folder = tempfile.mkdtemp(prefix="pipeline-", dir="/tmp")
    source = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumns({"grading": F.lit("mine"), "size": F.lit(1)})
    odd = docs.limit(2).withColumns({"doc_id": F.col("doc_id") + 100_000, "text": F.when(F.col("doc_id") % 2 == 0, "")})
    docs.unionByName(odd).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{folder}/labels.parquet")

    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder)
        assert kept.dtypes == before.dtypes, name
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in docs.collect()} | {r.doc_id for r in odd.collect()}
    rows = packed.collect()
    assert rows and {r.doc_id for r in rows} < ids
    filled = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
