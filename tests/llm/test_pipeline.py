"""What the stages of the corpus pipeline keep, drop and change. All texts are made up for the tests."""

import pytest

import corpus_pipeline

PASSAGE = " ".join(f"question{i}" for i in range(20))
LONG = " ".join(f"w{i}" for i in range(200))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("1", PASSAGE)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, texts):
    """Documents with further columns, some named like those that the operators work with."""
    rows = [(i, text, "en", "host", len(text or ""), "own", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string, row int")


def test_one_document_of_each_group_stays(spark, tables):
    docs = documents(spark, [LONG, LONG.replace("w9 ", "new "), "something else", LONG, None, None, "something else"])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, tables)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 2, 4, 5}


def test_texts_with_a_twentieth_of_benchmark_words_go(spark, tables):
    docs = documents(spark, [f"{LONG} {PASSAGE}", f"{LONG} {LONG} {LONG} {PASSAGE}", LONG, PASSAGE.upper(), None])
    kept = corpus_pipeline.drop_benchmark_texts(spark, docs, tables)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 4}


def test_personal_data_is_masked_and_other_columns_stay(spark, tables):
    docs = documents(spark, ["write to jo@site.org or 10.0.0.1", LONG, None])
    found = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, docs, tables).collect()}
    assert found[0].text == "write to [email] or [ip]" and found[0].n_chars == 24
    assert (found[1].text, found[1].spans, found[1].row, found[2].text) == (LONG, "own", 7, None)
