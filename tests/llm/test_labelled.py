"""Samples of labelled documents, on rows made up for the tests."""

from riskloom.llm.labelled import labelled_sample


def test_long_texts_take_part_with_an_excerpt(spark):
    long = "".join(chr(97 + k * 26 // 10_000) for k in range(10_000))
    docs = spark.createDataFrame([(1, "short"), (2, long), (3, None), (None, "x"), (1, "short"), (4, "no label")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 1), (4, None), (None, 1)], "doc_id long, quality int")
    whole = {r.doc_id: (r.text, r.quality) for r in labelled_sample(docs, labels, ["quality"]).collect()}
    assert whole == {1: ("short", 1), 2: (long, 0)}
    part = {r.doc_id: r.text for r in labelled_sample(docs, labels, ["quality"], chars=1_000).collect()}
    assert part[1] == "short" and len(part[2]) == 1_019
    assert part[2][0] == "a" and part[2][-1] == "z" and len(set(part[2])) > 15
    assert labelled_sample(docs.limit(0), labels, ["quality"]).count() == 0
