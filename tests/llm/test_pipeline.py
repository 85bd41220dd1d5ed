"""The corpus pipeline on the small tables: each stage's decisions take effect."""

import re

import corpus_pipeline
from meterworks.llm import bpe, jobs
from pyspark.sql import functions as F


def test_stages(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kinds, sizes = docs.dtypes, []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(i)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(i)))
        sizes.append(docs.count())
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.dtypes == kinds, name
        if name == "exact duplicates":
            assert sizes[-1] == len({re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in before.collect()})
    assert sizes[-1] == sizes[-2] > 0 and sizes[2] <= sizes[1] <= sizes[0]
    texts = {r.doc_id: r.text for r in before.collect()}
    for r in docs.select("doc_id", bpe.decode(F.col("ids")).alias("data")).collect():
        assert bytes(r.data).decode() == texts[r.doc_id]


def test_jobs_take_odd_and_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "pages"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.encode_documents, jobs.mix_sources, jobs.find_near_duplicates, jobs.drop_repeated_passages, jobs.find_exact_duplicates,
                jobs.drop_repeated_lines, jobs.archive_pages, jobs.judge_quality, jobs.scan_licenses, jobs.store_token_ids, jobs.find_personal_data, corpus_pipeline.run):
        assert job(spark, str(tmp_path)).count() == 0


def test_stages_take_odd_rows(spark, data_dir):
    """Rows without id, text, language or source, a very long text and repeated rows."""
    good = " ".join(f"word{i}" for i in range(60))
    near = good.replace("word59", "word60")
    rows = [(None, good, None, None), (None, near, None, None), (7, None, "en", "a"), (8, "", "en", None), (9, good, "en", "a"), (9, good, "en", "a"),
            (10, " ".join(f"term{i * i}" for i in range(30_000)), "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
    assert sorted(r.doc_id for r in docs.collect()) == [9, 10]
    no_ids = spark.createDataFrame(rows[:2], docs.schema)
    assert corpus_pipeline.drop_near_copies(spark, no_ids, "").count() == 1
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert {r.doc_id for r in corpus_pipeline.encode_texts(spark, mixed, "").collect()} <= {9, 10}
