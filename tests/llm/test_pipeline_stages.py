"""Every stage of the corpus pipeline on small tables with odd rows."""

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def folder(spark, workdir):
    spark.createDataFrame([(1, 1, 0), (9, None, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{workdir}/labels.parquet"
    )
    item = " ".join(f"q{i}" for i in range(20))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    return workdir


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_stage_takes_odd_rows_and_empty_tables(spark, folder, number):
    stage = corpus_pipeline.STAGES[number][1]
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "word " * 9000, "en", None, None), (3, "word " * 9000, "en", None, None)]
    for docs in (spark.createDataFrame(rows, DOCS), spark.createDataFrame([], DOCS)):
        found = stage(spark, docs, folder)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert found.columns == docs.columns
        assert found.count() <= docs.count()


def test_decisions_take_effect(spark, folder):
    item, shared = (" ".join(f"{c}{i}" for i in range(20)) for c in "qs")
    texts = {1: f"one {shared} two", 2: f"three {shared} four", 3: f"five {item}", 4: "clean  text\nhere", 5: "clean text here"}
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in texts.items()], DOCS)
    stages = dict(corpus_pipeline.STAGES)

    def ids(df):
        return {r.doc_id: r.text for r in df.collect()}

    assert ids(stages["near-duplicates"](spark, docs, folder)).keys() == {1, 2, 3, 4}
    assert ids(stages["repeated passages"](spark, docs, folder)) == texts | {2: "three four"}
    assert ids(stages["benchmark decontamination"](spark, docs, folder)).keys() == {1, 2, 4, 5}


def test_null_ids_and_clashing_columns_keep_their_data(spark, folder):
    text = " ".join(f"s{i}" for i in range(20))
    extra = "kept_text string, removal int, starts int, fingerprint string, component_id int, label int, item_id string, `a.b` int"
    own = ("kept", 1, 2, "print", 3, 4, "item", 5)
    rows = [(i, text + end, "en", "a", 70, *own) for i, end in ((None, ""), (None, ""), (1, " x"), (2, " y"))]
    docs = spark.createDataFrame(rows, f"{DOCS}, {extra}")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        left = found.collect()
        assert {r[5:] for r in left} <= {own}
        if name != "quality classifier":
            assert sum(r.doc_id is None for r in left) == 2
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == 4
