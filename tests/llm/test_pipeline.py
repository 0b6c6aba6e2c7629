"""The corpus pipeline on the smallest folder, stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm.storage import stored


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.unionByName(docs.limit(5)).unionByName(spark.createDataFrame([(None,) * 5], docs.schema))
    docs = docs.withColumns({"id": F.lit(7), "kept": F.lit("own"), "quality_score": F.lit(-1.0)})  # names that stages use
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.columns == columns and docs.where("kept <> 'own' or quality_score <> -1").isEmpty()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == counts[-1]
