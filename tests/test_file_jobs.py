"""Jobs started on text files; all lines are made up for the tests."""

import pytest

from quarry.plans import files


def test_linkage_counts_over_a_pattern(spark, tmp_path):
    match, other = "1,2,1,?,1,?,1,1,1,1,0,TRUE\n", "3,4,0,?,0,?,1,0,0,1,0,FALSE\n"
    (tmp_path / "block_1.csv").write_text('"id_1","id_2"\n' + match + other)
    (tmp_path / "block_2.csv").write_text(match + '"id_1","id_2"\n' + match)
    (tmp_path / "notes.txt").write_text("not a comparison\n")
    got = files.linkage_counts_from_files(spark, f"{tmp_path}/block_*.csv").collect()
    assert [tuple(r) for r in got] == [(True, 3)]


def test_article_ranking(spark, tmp_path):
    dump = tmp_path / "dump.dat"
    lines = ['"<page><title>A</title><text>Scala and Java here</text></page>",',
             '"<page><title>B</title><text>Java, not Scala</text></page>",']
    dump.write_text("\n".join(lines) + "\n")
    got = files.article_ranking_from_file(spark, str(dump)).collect()
    assert [tuple(r) for r in got] == [("Scala", 2), ("Java", 1)]
    dump.write_text("\n".join([*lines, '"<page>no separator</page>",']) + "\n")
    with pytest.raises(Exception, match="separator|title"):
        files.article_ranking_from_file(spark, str(dump)).collect()


def flight(carrier, dest, delay, **others):
    """A line with 24 fields, blank but for those given."""
    fields = {2: "2016-01-01", 3: carrier, 5: "1", 6: "2", 8: dest, 9: "3", 20: delay} | {int(k[1:]): v for k, v in others.items()}
    return ",".join(fields.get(i, "") for i in range(24))


def test_flight_sort_keeps_blanks(spark, tmp_path):
    lines = [flight("A", "9", "1.5"), flight("A", "", ""), flight("A", "9", "7", _5="", _6='""', _9=""), flight('""', "9", "1")]
    (tmp_path / "flights.csv").write_text("\n".join(lines) + "\n")
    got = files.flight_sort_from_file(spark, str(tmp_path / "flights.csv")).orderBy("carrier", "pos").collect()
    assert [tuple(r) for r in got] == [
        ("", 9, 1.0, "2016-01-01", "1", "2", "3", 1),
        ("A", 0, 0.0, "2016-01-01", "1", "2", "3", 1),
        ("A", 9, 7.0, "2016-01-01", "", "", "", 2),
        ("A", 9, 1.5, "2016-01-01", "1", "2", "3", 3)]


SURVEY_HEADER = "tucaseid,telfs,teage,tesex,t010101,t050101,t020101,t500101\n"


@pytest.mark.parametrize("line", [
    "2,1,30,1,60,60,60,junk",     # a column that the report doesn't read
    "2,5,30,1,60,junk,60,0",      # a respondent outside the labour force
    "2,5,30,1,60,,60,0"])
def test_time_usage_fails_on_stray_text(spark, tmp_path, line):
    survey = tmp_path / "survey.csv"
    survey.write_text(SURVEY_HEADER + "1,1,30,1,60,120,180,0\n")
    assert [tuple(r) for r in files.time_usage_from_file(spark, str(survey)).collect()] == [
        ("working", "male", "active", 1.0, 2.0, 3.0)]
    survey.write_text(SURVEY_HEADER + "1,1,30,1,60,120,180,0\n" + line + "\n")
    with pytest.raises(Exception, match="not a number in t|empty survey cell in t"):
        files.time_usage_from_file(spark, str(survey)).collect()


def test_qa_clusters_from_lines(spark, tmp_path):
    questions = [f"1,{i},,,5,Java" for i in range(1, 7)]
    answers = [f"2,{10 + i},,{i},{i * 10}" for i in range(1, 7)]     # without a tag field
    (tmp_path / "posts.csv").write_text("\n".join(questions + answers + answers[:2]) + "\n")
    got = files.qa_clusters_from_file(spark, str(tmp_path / "posts.csv")).collect()
    assert sum(r["size"] for r in got) == 6 and {r.language for r in got} == {"Java"}
    assert [r.median_score for r in got] == sorted(r.median_score for r in got)
    (tmp_path / "posts.csv").write_text("\n".join(questions + answers + ["5,99,x,,1,"]) + "\n")
    with pytest.raises(Exception, match="not a number in accepted_answer"):
        files.qa_clusters_from_file(spark, str(tmp_path / "posts.csv")).collect()
