import os

from quarry.__main__ import jobs, main


def test_job_list_covers_the_plans():
    names = set(jobs())
    assert {"qa_score_clusters", "time_usage_report", "linkage_threshold_counts", "flight_delay_sort",
            "page_top_words", "article_language_ranking", "stream_best_answer_score"} <= names
    assert not any(n.startswith("_") for n in names)


def test_run_writes_the_result(spark, sf0001, scratch, capsys):
    assert main(["list"]) == 0
    assert "questions_per_tag" in capsys.readouterr().out
    out = os.path.join(scratch, "result")
    assert main(["run", "questions_per_tag", "--data", sf0001, "--out", out]) == 0
    from quarry.plans.qa import questions_per_tag
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in questions_per_tag(spark, sf0001).collect())
