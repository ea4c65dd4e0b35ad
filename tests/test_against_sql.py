"""Every job that has a SQL statement of its result is compared with DuckDB running
that SQL over the same tables."""

import pytest

from quarry.plans import clustering, flights, linkage, qa, streams, survey, text
from tests.helpers import assert_same, duck

CASES = {
    "sample_per_key": (clustering.sample_per_key, clustering.SAMPLE_PER_KEY_SQL),
    "nearest_centroid": (clustering.nearest_centroid, clustering.NEAREST_CENTROID_SQL),
    "kmeans_fit": (clustering.kmeans_fit, clustering.KMEANS_FIT_SQL),
    "centroid_update": (clustering.centroid_update, clustering.CENTROID_UPDATE_SQL),
    "cluster_dominant_category": (clustering.cluster_dominant_category, clustering.CLUSTER_DOMINANT_CATEGORY_SQL),
    "cluster_median": (clustering.cluster_median, clustering.CLUSTER_MEDIAN_SQL),
    "qa_score_clusters": (clustering.qa_score_clusters, clustering.QA_SCORE_CLUSTERS_SQL),
    "cluster_assignments": (clustering.cluster_assignments, clustering.CLUSTER_ASSIGNMENTS_SQL),
    "kmeans_per_language": (clustering.kmeans_per_language, clustering.KMEANS_PER_LANGUAGE_SQL),
    "classic_seed_draw": (clustering.classic_seed_draw, clustering.CLASSIC_SEED_DRAW_SQL),
    "question_answer_groups": (qa.question_answer_groups, qa.QUESTION_ANSWER_GROUPS_SQL),
    "stratified_question_sample": (qa.stratified_question_sample, qa.STRATIFIED_QUESTION_SAMPLE_SQL),
    "language_popularity_compare": (qa.language_popularity_compare, qa.LANGUAGE_POPULARITY_COMPARE_SQL),
    "linkage_entity_groups": (linkage.linkage_entity_groups, linkage.LINKAGE_ENTITY_GROUPS_SQL),
    "posts_load": (qa.posts_load, qa.POSTS_LOAD_SQL),
    "split_posts": (qa.split_posts, qa.SPLIT_POSTS_SQL),
    "question_answer_join": (qa.question_answer_join, qa.QUESTION_ANSWER_JOIN_SQL),
    "best_answer_score": (qa.best_answer_score, qa.BEST_ANSWER_SCORE_SQL),
    "category_vectors": (qa.category_vectors, qa.CATEGORY_VECTORS_SQL),
    "vector_count_check": (qa.vector_count_check, qa.VECTOR_COUNT_CHECK_SQL),
    "questions_per_tag": (qa.questions_per_tag, qa.QUESTIONS_PER_TAG_SQL),
    "unanswered_questions_per_tag": (qa.unanswered_questions_per_tag, qa.UNANSWERED_QUESTIONS_PER_TAG_SQL),
    "orphan_answers": (qa.orphan_answers, qa.ORPHAN_ANSWERS_SQL),
    "answer_time_anomalies": (qa.answer_time_anomalies, qa.ANSWER_TIME_ANOMALIES_SQL),
    "accepted_answer_agreement": (qa.accepted_answer_agreement, qa.ACCEPTED_ANSWER_AGREEMENT_SQL),
    "most_answered_questions": (qa.most_answered_questions, qa.MOST_ANSWERED_QUESTIONS_SQL),
    "answer_score_histogram": (qa.answer_score_histogram, qa.ANSWER_SCORE_HISTOGRAM_SQL),
    "tag_answer_profile": (qa.tag_answer_profile, qa.TAG_ANSWER_PROFILE_SQL),
    "first_answer_delay": (qa.first_answer_delay, qa.FIRST_ANSWER_DELAY_SQL),
    "posts_upsert_merge": (qa.posts_upsert_merge, qa.POSTS_LOAD_SQL),
    "demographic_buckets": (survey.demographic_buckets, survey.DEMOGRAPHIC_BUCKETS_SQL),
    "activity_hours": (survey.activity_hours, survey.ACTIVITY_HOURS_SQL),
    "time_usage_summary": (survey.time_usage_summary, survey.TIME_USAGE_SUMMARY_SQL),
    "time_usage_grouped": (survey.time_usage_grouped, survey.TIME_USAGE_GROUPED_SQL),
    "time_usage_grouped_sql": (survey.time_usage_grouped_sql, survey.TIME_USAGE_GROUPED_SQL_SQL),
    "time_usage_report": (survey.time_usage_report, survey.TIME_USAGE_REPORT_SQL),
    "time_usage_by_day": (survey.time_usage_by_day, survey.TIME_USAGE_BY_DAY_SQL),
    "match_blocks_load": (linkage.match_blocks_load, linkage.MATCH_BLOCKS_LOAD_SQL),
    "match_score": (linkage.match_score, linkage.MATCH_SCORE_SQL),
    "linkage_threshold_counts": (linkage.linkage_threshold_counts, linkage.LINKAGE_THRESHOLD_COUNTS_SQL),
    "column_stats": (linkage.column_stats, linkage.COLUMN_STATS_SQL),
    "column_stats_by_label": (linkage.column_stats_by_label, linkage.COLUMN_STATS_BY_LABEL_SQL),
    "feature_separation": (linkage.feature_separation, linkage.FEATURE_SEPARATION_SQL),
    "linkage_threshold_sweep": (linkage.linkage_threshold_sweep, linkage.LINKAGE_THRESHOLD_SWEEP_SQL),
    "linkage_block_profile": (linkage.linkage_block_profile, linkage.LINKAGE_BLOCK_PROFILE_SQL),
    "flights_load": (flights.flights_load, flights.FLIGHTS_LOAD_SQL),
    "flight_lookup_join": (flights.flight_lookup_join, flights.FLIGHT_LOOKUP_JOIN_SQL),
    "flight_delay_sort": (flights.flight_delay_sort, flights.FLIGHT_DELAY_SORT_SQL),
    "worst_delays_per_destination": (flights.worst_delays_per_destination, flights.WORST_DELAYS_PER_DESTINATION_SQL),
    "carrier_destination_delays": (flights.carrier_destination_delays, flights.CARRIER_DESTINATION_DELAYS_SQL),
    "carrier_daily_delays": (flights.carrier_daily_delays, flights.CARRIER_DAILY_DELAYS_SQL),
    "flight_code_misses": (flights.flight_code_misses, flights.FLIGHT_CODE_MISSES_SQL),
    "page_text": (text.page_text, text.PAGE_TEXT_SQL),
    "page_top_words": (text.page_top_words, text.PAGE_TOP_WORDS_SQL),
    "corpus_top_words": (text.corpus_top_words, text.CORPUS_TOP_WORDS_SQL),
    "articles_load": (text.articles_load, text.ARTICLES_LOAD_SQL),
    "article_term_counts": (text.article_term_counts, text.ARTICLE_TERM_COUNTS_SQL),
    "article_language_ranking": (text.article_language_ranking, text.ARTICLE_LANGUAGE_RANKING_SQL),
    "article_language_pairs": (text.article_language_pairs, text.ARTICLE_LANGUAGE_PAIRS_SQL),
    "article_search": (text.article_search, text.ARTICLE_SEARCH_SQL),
    "article_redirects": (text.article_redirects, text.ARTICLE_REDIRECTS_SQL),
    "activity_participation": (survey.activity_participation, survey.ACTIVITY_PARTICIPATION_SQL),
    "language_score_comparison": (qa.language_score_comparison, qa.LANGUAGE_SCORE_COMPARISON_SQL),
    "language_trends": (qa.language_trends, qa.LANGUAGE_TRENDS_SQL),
    "word_counts": (text.word_counts, text.WORD_COUNTS_SQL),
    "time_usage_weighted": (survey.time_usage_weighted, survey.TIME_USAGE_WEIGHTED_SQL),
    "posts_stream_dedup": (streams.posts_stream_dedup, streams.POSTS_STREAM_DEDUP_SQL),
    "stream_tag_question_counts": (streams.stream_tag_question_counts, streams.STREAM_TAG_QUESTION_COUNTS_SQL),
    "stream_best_answer_score": (streams.stream_best_answer_score, streams.STREAM_BEST_ANSWER_SCORE_SQL),
    "stream_flight_delay_stats": (streams.stream_flight_delay_stats, streams.STREAM_FLIGHT_DELAY_STATS_SQL),
    "stream_linkage_label_counts": (streams.stream_linkage_label_counts, linkage.LINKAGE_THRESHOLD_COUNTS_SQL),
}

ORDERED = {"qa_score_clusters", "time_usage_grouped", "time_usage_grouped_sql", "time_usage_report", "article_term_counts",
           "article_language_ranking"}


@pytest.fixture(scope="module")
def con(sf0001):
    return duck(sf0001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf0001, con, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf0001), con, sql, ordered=name in ORDERED)


@pytest.fixture(scope="module")
def odd(data_root):
    import os
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, odd_con, name):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), odd_con, sql, ordered=name in ORDERED)
