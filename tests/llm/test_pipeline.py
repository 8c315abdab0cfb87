"""Insults in this test are made up."""

import corpus_pipeline
from tests.llm.conftest import prose


def test_each_stage_takes_effect(spark, make_docs, tmp_path):
    folder = tmp_path.as_uri()
    good = {i: "\n".join(prose(100 * i + k, 25) for k in range(3)) for i in range(300)}
    toxic = {i: good[i - 300].replace(" ", " dunderhead ", 6) for i in range(300, 400)}
    item, line = prose(77_000, 20), prose(88_000, 10)
    special = {
        500: prose(51, 90), 501: prose(51, 90) + " tail",
        502: f"{prose(52, 40)} {item} {prose(53, 40)}",
        **{510 + i: f"{prose(54 + i, 60)}\n{line}" for i in range(4)},
        520: "", 521: None,
    }
    docs = make_docs({**good, **toxic, **special}).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 300)) for i in range(400) if i % 10]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = {}
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = corpus_pipeline.materialize(stage(spark, rows, folder), "stage")
        assert rows.columns == docs.columns and rows.dtypes == docs.dtypes
        texts[name] = {r["doc_id"]: r["text"] for r in rows.collect()}
    first, lines, near, last = texts.values()
    assert len(good.keys() & first.keys()) >= 298 and len(toxic.keys() & first.keys()) <= 2
    assert not {520, 521} & first.keys()
    assert [line in lines[510 + i] for i in range(4)] == [False, False, False, True]
    assert 500 in near and 501 not in near and 501 in lines
    assert near.keys() - last.keys() == {502}
    coded = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in coded.collect()} == last.keys()
    assert coded.where("n_pieces = 0 OR n_pieces <> size(ids)").count() == 0
    assert coded.where("exact").count() == len(last)


def test_the_last_stage_checks_that_ids_decode_to_the_text(spark, make_docs, odd_rows):
    coded = corpus_pipeline.encode_pieces(spark, make_docs(odd_rows), "")
    assert coded.columns == ["doc_id", "lang", "source", "n_pieces", "ids", "exact"]
    assert coded.where("exact").count() == len(odd_rows)
