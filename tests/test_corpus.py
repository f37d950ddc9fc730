import pytest

from commentlens.plans import corpus as J
from commentlens.plans import corpus_sql as Q
from tests.compare import check_against_sql

CASES = [
    ("drop_incomplete_rows", J.drop_incomplete_rows, Q.DROP_INCOMPLETE_ROWS_SQL),
    ("drop_duplicate_comments", J.drop_duplicate_comments, Q.DROP_DUPLICATE_COMMENTS_SQL),
    ("drop_blank_text", J.drop_blank_text, Q.DROP_BLANK_TEXT_SQL),
    ("fill_missing_text", J.fill_missing_text, Q.FILL_MISSING_TEXT_SQL),
    ("split_train_test", J.split_train_test, Q.SPLIT_TRAIN_TEST_SQL),
    ("ingest_labeled_corpus", J.ingest_labeled_corpus, Q.INGEST_LABELED_CORPUS_SQL),
    ("write_corpus_splits", J.write_corpus_splits, Q.WRITE_CORPUS_SPLITS_SQL),
    ("clean_text", J.clean_texts, Q.CLEAN_TEXT_SQL),
    ("remove_stop_words", J.remove_stop_word_texts, Q.REMOVE_STOP_WORDS_SQL),
    ("build_lemma_table", J.lemma_table, Q.BUILD_LEMMA_TABLE_SQL),
    ("lemmatize_tokens", J.lemmatize_tokens, Q.LEMMATIZE_TOKENS_SQL),
    ("normalize_text", J.normalize_texts, Q.NORMALIZE_TEXT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_join_lemmatizer_matches_inline(spark, sf001):
    from commentlens.operators.lemmas import Lemmatizer
    from commentlens.tables import read_table

    lex = read_table(spark, sf001, "noun_lexicon")
    exc = read_table(spark, sf001, "lemma_exceptions")
    inline = Lemmatizer.from_tables(lex, exc)
    joined = Lemmatizer.from_tables(lex, exc, max_lexicon=0)
    assert inline.inline and not joined.inline
    stopped = J.remove_stop_word_texts(spark, sf001)
    a = {r.line_no: r.text for r in inline.apply(stopped, "text", ["line_no"]).collect()}
    b = {r.line_no: r.text for r in joined.apply(stopped, "text", ["line_no"]).collect()}
    assert a == b


def test_fixture_lemmas(spark):
    from commentlens.operators.lemmas import Lemmatizer

    lex = spark.createDataFrame([(w,) for w in ["cat", "city", "box", "mouse", "glass", "glasses"]], "lemma string")
    exc = spark.createDataFrame([("mice", "mouse")], "form string, lemma string")
    df = spark.createDataFrame([(1, "cats cities boxes mice glasses cats, loved"), (2, ""), (3, None)],
                               "line_no bigint, text string")
    out = {r.line_no: r.text for r in Lemmatizer.from_tables(lex, exc).apply(df, "text", ["line_no"]).collect()}
    assert out == {1: "cat city box mouse glass cats, loved", 2: "", 3: None}
