"""The pipeline's stages keep the columns of documents and take effect."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import FAKE_TOKEN, frame, prose


def test_run_prepares_documents(spark, workdir):
    rows = [(i, prose(i, 90), "en", "s", 1) for i in range(40)]
    rows += [(100, rows[3][1] + " end", "en", "s", 1), (101, None, None, None, None),
             (102, f'{prose(77, 80)} token = "{FAKE_TOKEN}"', "en", "s", 1)]
    rows += [(200 + i, " ".join(w + "###" for w in prose(500 + i, 70).split()), "en", "s", 1)
             for i in range(10)]
    docs = frame(spark, rows)
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 200)) for r in rows if r[0] != 101],
                          "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    stage_docs = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_docs = stage(spark, stage_docs, workdir)
        assert stage_docs.schema.names == docs.schema.names
    out = corpus_pipeline.run(spark, workdir).collect()
    assert {r["doc_id"] for r in out} == {*range(40), 102}
    assert not stage_docs.where(stage_docs.text.contains(FAKE_TOKEN)).count()
