"""Check that every batch job expressible in SQL matches its reference query."""

import pytest

from folkscope.plans import (
    chat,
    chat_sql,
    communities,
    communities_sql,
    crawl,
    crawl_sql,
    graphs,
    graphs_sql,
    members,
    members_sql,
    network,
    network_sql,
    numerals,
    numerals_sql,
    photos,
    photos_sql,
    review_feed,
    review_feed_sql,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    members.member_enrich: members_sql.ENRICHED_MEMBERS_SQL,
    members.member_segment: members_sql.WOMEN_WITH_CITY_AND_AGE_SQL,
    members.members_head: members_sql.HIGHEST_IDS_SQL,
    members.top_cities: members_sql.TOP_CITIES_SQL,
    members.top_ages: members_sql.TOP_AGES_SQL,
    members.audience_value_counts: members_sql.VALUE_COUNTS_SQL,
    members.sex_share: members_sql.SEX_SHARE_SQL,
    members.sex_distribution: members_sql.SEX_DISTRIBUTION_SQL,
    members.age_histogram: members_sql.AGE_HISTOGRAM_SQL,
    members.city_share_other: members_sql.CITY_SHARES_SQL,
    members.load_members: members_sql.MEMBER_TABLE_SQL,
    members.merge_profiles: members_sql.CURRENT_PROFILES_SQL,
    members.audience_churn: members_sql.CHURN_SQL,
    communities.audience_report: communities_sql.AUDIENCE_REPORT_SQL,
    communities.cohort_sex_split: communities_sql.COHORT_SEX_SPLIT_SQL,
    communities.cohort_age_histogram: communities_sql.COHORT_AGE_HISTOGRAM_SQL,
    communities.cohort_city_shares: communities_sql.COHORT_CITY_SHARES_SQL,
    communities.overlap_top_ages: communities_sql.OVERLAP_TOP_AGES_SQL,
    communities.audience_overlap: communities_sql.OVERLAP_MEMBERS_SQL,
    communities.overlap_top_cities: communities_sql.OVERLAP_TOP_CITIES_SQL,
    communities.overlap_city_lift: communities_sql.CITY_LIFT_SQL,
    communities.community_neighbors: communities_sql.NEAREST_COMMUNITIES_SQL,
    crawl.member_crawl_audit: crawl_sql.MEMBER_AUDIT_SQL,
    crawl.member_page_plan: crawl_sql.MEMBER_PAGE_PLAN_SQL,
    crawl.photo_page_plan: crawl_sql.PHOTO_PAGE_PLAN_SQL,
    crawl.friend_fetch_backlog: crawl_sql.FRIEND_BACKLOG_SQL,
    crawl.photo_download_resume: crawl_sql.OUTSTANDING_DOWNLOADS_SQL,
    graphs.friend_graph_build: graphs_sql.GRAPH_NODES_SQL,
    graphs.community_comparison_run: graphs_sql.RUN_SUMMARY_SQL,
    graphs.overlap_friend_edges: graphs_sql.OVERLAP_EDGES_SQL,
    graphs.isolated_members: graphs_sql.ISOLATED_MEMBERS_SQL,
    graphs.overlap_components: graphs_sql.OVERLAP_COMPONENTS_SQL,
    graphs.community_cohesion: graphs_sql.COMMUNITY_COHESION_SQL,
    graphs.community_hubs: graphs_sql.COMMUNITY_HUBS_SQL,
    graphs.community_prospects: graphs_sql.COMMUNITY_PROSPECTS_SQL,
    graphs.load_friends: graphs_sql.FRIEND_ENTRIES_SQL,
    network.friend_degree_distribution: network_sql.DEGREE_DISTRIBUTION_SQL,
    network.friend_clustering: network_sql.CLUSTERING_SQL,
    network.friend_homophily: network_sql.HOMOPHILY_SQL,
    network.friend_pagerank: network_sql.PAGERANK_SQL,
    network.friend_hops: network_sql.HOPS_SQL,
    network.friend_circles: network_sql.CIRCLES_SQL,
    photos.album_download: photos_sql.ALBUM_ARCHIVE_TOTALS_SQL,
    photos.owner_photo_archive: photos_sql.OWNER_ARCHIVE_TOTALS_SQL,
    photos.album_refs: photos_sql.ALBUM_REFS_SQL,
    photos.photo_manifest: photos_sql.MANIFEST_SQL,
    photos.download_progress: photos_sql.PROGRESS_SQL,
    photos.album_reconcile: photos_sql.RECONCILIATION_SQL,
    photos.photo_path_collisions: photos_sql.PATH_COLLISIONS_SQL,
    photos.download_audit: photos_sql.DOWNLOAD_TOTALS_SQL,
    photos.load_albums: photos_sql.ALBUM_CATALOGUE_SQL,
    photos.load_photos: photos_sql.PHOTO_CATALOGUE_SQL,
    numerals.roman_normalize: numerals_sql.NORMALIZED_SQL,
    numerals.roman_normalize_additive: numerals_sql.NORMALIZED_ADDITIVE_SQL,
    numerals.roman_mentions: numerals_sql.MENTIONS_SQL,
    numerals.roman_frequency: numerals_sql.FREQUENCY_SQL,
    review_feed.reviews_csv_roundtrip: review_feed_sql.EXPORTED_REVIEWS,
    review_feed.review_text_clean: review_feed_sql.CLEAN_TEXTS,
    review_feed.sentence_split: review_feed_sql.NUMBERED_SENTENCES,
    review_feed.sentence_scores: review_feed_sql.SENTENCE_SCORES,
    review_feed.review_sentiment: review_feed_sql.REVIEW_SENTIMENT,
    review_feed.sentiment_corr: review_feed_sql.CORRELATIONS,
    review_feed.sentiment_confusion: review_feed_sql.CONFUSION,
    review_feed.film_sentiment_summary: review_feed_sql.FILM_SUMMARY,
    review_feed.merge_review_scores: review_feed_sql.CURRENT_SCORES,
    communities.stored_audience_overlap: communities_sql.OVERLAP_MEMBERS_SQL,
    network.friend_suggestions: network_sql.SUGGESTIONS_SQL,
    chat.message_route_backfill: chat_sql.SENDER_HISTORY_SQL,
    chat.unmatched_texts_approx: chat_sql.FREQUENT_UNMATCHED_TEXTS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables), REFERENCE_SQL[job], tables)
