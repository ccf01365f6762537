"""The corpus pipeline, stage by stage, over made-up documents."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Made up for the test.
CREDENTIAL = "password=abcdef123456"


def _documents(spark):
    rng = random.Random(12)
    words = lambda n: ["".join(rng.choices("abcdefghijkl", k=rng.randint(3, 8))) for _ in range(n)]
    plain = [(i, " ".join(words(3000))) for i in range(20)]
    secret = (40, " ".join([*words(100), CREDENTIAL, *words(100)]))
    texts = [*plain, (30, plain[5][1] + " "), (31, plain[3][1] + " changed"), secret, (41, "too short"), (42, None), (None, " ".join(words(90)))]
    return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in texts], SCHEMA)


def test_stages(spark, tmp_path):
    docs, left = _documents(spark), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.simpleString() == "struct<" + SCHEMA.replace(" ", ":").replace(",:", ",") + ">"
        path = str(tmp_path / name)
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    everything = {*range(20), 30, 31, 40, None}
    assert set(left["quality rules"]) == everything
    assert set(left["exact dedup"]) == everything - {5}, "the longer copy stays"
    assert set(left["near dedup"]) == everything - {5, 31}
    assert CREDENTIAL in left["near dedup"][40] and CREDENTIAL not in left["secret scan"][40]
    assert {i: t for i, t in left["secret scan"].items() if i != 40} == {i: t for i, t in left["near dedup"].items() if i != 40}


def test_whole_run(spark, tmp_path):
    _documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {*range(20), 30, 40, None} - {5}


def test_no_documents(spark, tmp_path):
    _documents(spark).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
