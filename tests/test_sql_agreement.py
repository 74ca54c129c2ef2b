"""Every exact analysis agrees with its reference SQL, run by DuckDB over the
same Parquet tables: on the small network and on the copy with NULLs,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from engagekit.operators import audiences, campaigns, content, graph, lifecycle, quality, users
from engagekit.plans import jobs
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    (jobs.find_duplicate_keys_job, quality.FIND_DUPLICATE_KEYS_SQL),
    (jobs.delete_duplicated_keys_job, quality.DELETE_DUPLICATED_KEYS_SQL),
    (jobs.find_null_rows_job, quality.FIND_NULL_ROWS_SQL),
    (jobs.delete_null_rows_job, quality.DELETE_NULL_ROWS_SQL),
    (jobs.fill_null_values_job, quality.FILL_NULL_VALUES_SQL),
    (jobs.dedup_keep_one_job, quality.DEDUP_KEEP_ONE_SQL),
    (jobs.audit_tables_job, quality.AUDIT_TABLES_SQL),
    (jobs.username_namesakes_job, quality.USERNAME_NAMESAKES_SQL),
    (jobs.referential_integrity_report_job, quality.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (jobs.event_time_checks_job, quality.EVENT_TIME_CHECKS_SQL),
    (jobs.user_activity_job, users.USER_ACTIVITY_SQL),
    (jobs.activity_distribution_job, users.ACTIVITY_DISTRIBUTION_SQL),
    (jobs.username_engagement_rank_job, users.USERNAME_ENGAGEMENT_RANK_SQL),
    (jobs.avg_post_engagement_job, users.AVG_POST_ENGAGEMENT_SQL),
    (jobs.users_never_liked_job, users.USERS_NEVER_LIKED_SQL),
    (jobs.user_totals_job, users.USER_TOTALS_SQL),
    (jobs.user_engagement_rank_job, users.USER_ENGAGEMENT_RANK_SQL),
    (jobs.monthly_engagement_rank_job, users.MONTHLY_ENGAGEMENT_RANK_SQL),
    (jobs.loyal_users_job, users.LOYAL_USERS_SQL),
    (jobs.least_active_users_job, users.LEAST_ACTIVE_USERS_SQL),
    (jobs.user_scorecard_job, users.USER_SCORECARD_SQL),
    (jobs.inactive_users_job, users.INACTIVE_USERS_SQL),
    (jobs.received_engagement_rank_job, users.RECEIVED_ENGAGEMENT_RANK_SQL),
    (jobs.avg_tags_per_post_job, content.AVG_TAGS_PER_POST_SQL),
    (jobs.tag_avg_likes_all_posts_job, content.TAG_AVG_LIKES_ALL_POSTS_SQL),
    (jobs.post_engagement_facts_job, content.POST_ENGAGEMENT_FACTS_SQL),
    (jobs.top_posts_per_author_job, content.TOP_POSTS_PER_AUTHOR_SQL),
    (jobs.tag_cooccurrence_job, content.TAG_COOCCURRENCE_SQL),
    (jobs.tag_usage_monthly_job, content.TAG_USAGE_MONTHLY_SQL),
    (jobs.tag_audience_job, content.TAG_AUDIENCE_SQL),
    (jobs.user_tag_affinity_job, content.USER_TAG_AFFINITY_SQL),
    (jobs.follow_counts_job, graph.FOLLOW_COUNTS_SQL),
    (jobs.follow_leaders_job, graph.FOLLOW_LEADERS_SQL),
    (jobs.follow_backs_job, graph.FOLLOW_BACKS_SQL),
    (jobs.mutual_follows_job, graph.MUTUAL_FOLLOWS_SQL),
    (jobs.follow_reciprocity_job, graph.FOLLOW_RECIPROCITY_SQL),
    (jobs.two_hop_reach_job, graph.TWO_HOP_REACH_SQL),
    (jobs.follow_suggestions_job, graph.FOLLOW_SUGGESTIONS_SQL),
    (jobs.celebrity_audience_overlap_job, graph.CELEBRITY_AUDIENCE_OVERLAP_SQL),
    (jobs.follower_growth_monthly_job, graph.FOLLOWER_GROWTH_MONTHLY_SQL),
    (jobs.follower_share_of_likes_job, graph.FOLLOWER_SHARE_OF_LIKES_SQL),
    (jobs.influencer_candidates_job, audiences.INFLUENCER_CANDIDATES_SQL),
    (jobs.influencers_by_rate_job, audiences.INFLUENCERS_BY_RATE_SQL),
    (jobs.user_segments_per_post_job, audiences.USER_SEGMENTS_PER_POST_SQL),
    (jobs.daily_active_users_job, lifecycle.DAILY_ACTIVE_USERS_SQL),
    (jobs.signup_acquisition_monthly_job, lifecycle.SIGNUP_ACQUISITION_MONTHLY_SQL),
    (jobs.retention_cohorts_job, lifecycle.RETENTION_COHORTS_SQL),
    (jobs.engagement_by_account_age_job, lifecycle.ENGAGEMENT_BY_ACCOUNT_AGE_SQL),
    (jobs.user_engagement_shares_job, campaigns.USER_ENGAGEMENT_SHARES_SQL),
    (jobs.post_follow_attribution_job, campaigns.POST_FOLLOW_ATTRIBUTION_SQL),
    (jobs.share_driven_likes_job, campaigns.SHARE_DRIVEN_LIKES_SQL),
    (jobs.demographic_engagement_job, campaigns.DEMOGRAPHIC_ENGAGEMENT_SQL),
    (jobs.win_back_campaign_job, campaigns.WIN_BACK_CAMPAIGN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__.removesuffix("_job") for j, _ in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    df = job(spark, path)
    expected = duck_for(path).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected)
