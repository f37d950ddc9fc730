import pytest

from commentlens.plans import feed_reports as FR
from commentlens.plans import words as J
from commentlens.plans import words_sql as Q
from tests.compare import check_against_sql


@pytest.mark.parametrize("name,job,sql", [
    ("word_frequencies", J.word_frequencies, Q.WORD_FREQUENCIES_SQL),
    ("top_words", J.top_words, Q.TOP_WORDS_SQL),
], ids=["word_frequencies", "top_words"])
@pytest.mark.parametrize("folder", ["sf001", "odd_promised"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd_promised"])
def test_approx_commenters_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {r.video_id: r for r in FR.comment_summary(spark, data_dir).collect()}
    approx = J.approx_comment_summary(spark, data_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.video_id]
        assert (r.n_comments, r.total_words) == (e.n_comments, e.total_words)
        if e.n_commenters <= 100:
            assert r.commenters_est == e.n_commenters
        assert abs(r.commenters_est - e.n_commenters) <= 0.05 * e.n_commenters


@pytest.mark.parametrize("folder", ["sf001", "odd_promised"])
def test_approx_top_words_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {}
    for r in J.word_frequencies(spark, data_dir).collect():
        exact.setdefault(r.video_id, {})[r.word] = r.n
    got = {}
    for r in J.approx_top_words(spark, data_dir).collect():
        got.setdefault(r.video_id, {})[r.word] = r.n_est
    assert set(got) == set(exact)
    for video, counts in exact.items():
        w = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        n200 = ranked[min(199, len(ranked) - 1)]
        mine = got[video]
        assert len(mine) <= 200
        for word, n_est in mine.items():
            assert abs(n_est - counts.get(word, 0)) <= 0.001 * w
            assert counts.get(word, 0) >= n200 - 0.002 * w
        for word, n in counts.items():
            if n > n200 + 0.002 * w:
                assert word in mine
