import pytest

from commentlens.operators import features as FX
from commentlens.plans import evaluation as EV
from commentlens.plans import evaluation_sql as EQ
from commentlens.plans import features as FJ
from commentlens.plans import features_sql as FQ
from tests.compare import check_against_sql

CASES = [
    ("extract_terms", FJ.extract_terms, FQ.EXTRACT_TERMS_SQL),
    ("fit_vocabulary", FJ.fit_vocabulary, FQ.FIT_VOCABULARY_SQL),
    ("fit_idf", FJ.fit_idf, FQ.FIT_IDF_SQL),
    ("transform_tfidf", FJ.transform_tfidf, FQ.TRANSFORM_TFIDF_SQL),
    ("class_weights", FJ.class_weights, FQ.CLASS_WEIGHTS_SQL),
    ("confusion_matrix", EV.confusion_matrix, EQ.CONFUSION_MATRIX_SQL),
    ("class_report", EV.class_report, EQ.CLASS_REPORT_SQL),
    ("report_averages", EV.report_averages, EQ.REPORT_AVERAGES_SQL),
    ("metric_rows", EV.metric_rows, EQ.METRIC_ROWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_tasks_grow_with_the_texts(spark, monkeypatch):
    monkeypatch.setattr(FX, "TEXTS_PER_TASK", 10)
    texts = spark.range(95).withColumnRenamed("id", "line_no")
    assert FX.spread(texts).rdd.getNumPartitions() == 10
