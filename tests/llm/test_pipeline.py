"""Stages of the corpus pipeline on texts made up for the tests."""

import corpus_pipeline as pipeline


def test_an_article_on_two_sites_leaves_one_document_and_no_fragment(spark):
    shared = "\n".join(f"Sentence number {i} of an article that two sites carry word for word, ad lines aside." for i in range(12))
    own = "\n".join(f"Line {i} of a text that only this site has, long enough to count as a long line of its own." for i in range(6))
    footer = "This footer is long enough to be seen as a long line and closes the pages of every single site."
    rows = [
        (1, "Home\n" + shared, "en", "a"),
        (2, shared + "\nMore news", "en", "b"),
        (3, own + "\n" + footer, "en", "a"),
        (4, "A short note.\n" + footer, "en", "c"),
        (5, None, "en", "c"),
        (6, "", None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "length(text) AS n_chars")
    lines = pipeline.remove_shared_lines(spark, docs, "")
    assert lines.columns == docs.columns
    kept = {r.doc_id: r for r in pipeline.keep_one_copy(spark, lines, "").collect()}
    assert {1, 3, 5, 6} <= kept.keys() and 2 not in kept
    assert kept[1].text == rows[0][1] and kept[1].n_chars == len(rows[0][1])
    assert kept[3].text.startswith(own) and kept[3].n_chars == len(kept[3].text)
    assert kept[5].n_chars is None and kept[6].n_chars == 0
