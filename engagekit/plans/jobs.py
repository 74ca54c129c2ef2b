"""Batch jobs: read a network folder and run one analysis.

Each job takes a SparkSession and the folder holding the network tables
(``users.parquet``, ``photos.parquet`` ...) and returns a lazy DataFrame.
Only the tables an analysis needs are opened, and each is checked against
its declared schema before the plan is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit.operators import approx, audiences, campaigns, circles, content, graph, impostors, learned, lifecycle, quality, spread, topics, users
from engagekit.sources import read_table


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# --- data quality -------------------------------------------------------------

def find_duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    (u,) = _read(spark, folder, "users")
    return quality.find_duplicate_keys(u, ["id"])


def delete_duplicated_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    (u,) = _read(spark, folder, "users")
    return quality.delete_duplicated_keys(u, ["id"])


def find_null_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    (u,) = _read(spark, folder, "users")
    return quality.find_null_rows(u)


def delete_null_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    (u,) = _read(spark, folder, "users")
    return quality.delete_null_rows(u)


def fill_null_values_job(spark: SparkSession, folder: str) -> DataFrame:
    (u,) = _read(spark, folder, "users")
    return quality.fill_null_values(u, {"id": -1})


def dedup_keep_one_job(spark: SparkSession, folder: str) -> DataFrame:
    (u,) = _read(spark, folder, "users")
    return quality.dedup_keep_one(u, "id")


def audit_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ["users", "photos", "likes", "comments", "tags", "photo_tags", "follows"]
    return quality.audit_tables(dict(zip(names, _read(spark, folder, *names))))


def username_namesakes_job(spark: SparkSession, folder: str) -> DataFrame:
    (u,) = _read(spark, folder, "users")
    return quality.username_namesakes(u)


def referential_integrity_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.referential_integrity_report(
        *_read(spark, folder, "users", "photos", "likes", "comments", "tags", "photo_tags", "follows")
    )


def event_time_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.event_time_checks(*_read(spark, folder, "users", "photos", "likes", "comments", "follows"))


# --- user activity ------------------------------------------------------------

def user_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_activity(*_read(spark, folder, "users", "photos", "likes", "comments"))


def activity_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.activity_distribution(*_read(spark, folder, "users", "photos", "likes", "comments"))


def username_engagement_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.username_engagement_rank(*_read(spark, folder, "users", "likes", "comments"))


def avg_post_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.avg_post_engagement(*_read(spark, folder, "users", "photos", "likes", "comments"))


def users_never_liked_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.users_never_liked(*_read(spark, folder, "users", "likes"))


def user_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_totals(*_read(spark, folder, "users", "likes", "comments", "photos", "photo_tags"))


def user_engagement_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_engagement_rank(*_read(spark, folder, "users", "likes", "comments"))


def monthly_engagement_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.monthly_engagement_rank(*_read(spark, folder, "users", "likes", "comments"))


_SCORECARD_TABLES = ("users", "likes", "comments", "photos", "photo_tags", "follows")


def loyal_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.loyal_users(*_read(spark, folder, *_SCORECARD_TABLES))


def least_active_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.least_active_users(*_read(spark, folder, *_SCORECARD_TABLES))


def user_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_scorecard(*_read(spark, folder, *_SCORECARD_TABLES))


def inactive_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.inactive_users(*_read(spark, folder, "users", "likes", "comments", "photos"))


def received_engagement_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return users.received_engagement_rank(*_read(spark, folder, "users", "photos", "likes", "comments"))


# --- content ------------------------------------------------------------------

def avg_tags_per_post_job(spark: SparkSession, folder: str) -> DataFrame:
    return content.avg_tags_per_post(*_read(spark, folder, "photos", "photo_tags"))


def tag_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    return content.tag_usage(*_read(spark, folder, "tags", "photo_tags"))


def tag_avg_likes_job(spark: SparkSession, folder: str) -> DataFrame:
    return content.tag_avg_likes(*_read(spark, folder, "tags", "photo_tags", "likes"))


def tag_avg_likes_all_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    return content.tag_avg_likes_all_posts(*_read(spark, folder, "tags", "photo_tags", "likes"))


def tag_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    return content.tag_engagement(*_read(spark, folder, "tags", "photo_tags", "likes", "comments"))


def posting_time_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    return content.posting_time_engagement(*_read(spark, folder, "photos", "likes", "comments"))


def post_engagement_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    return content.post_engagement_facts(*_read(spark, folder, "photos", "likes", "comments", "photo_tags"))


def top_posts_per_author_job(spark: SparkSession, folder: str) -> DataFrame:
    return content.top_posts_per_author(*_read(spark, folder, "photos", "likes"))


def tag_cooccurrence_job(spark: SparkSession, folder: str) -> DataFrame:
    return content.tag_cooccurrence(*_read(spark, folder, "tags", "photo_tags"))


def tag_usage_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return content.tag_usage_monthly(*_read(spark, folder, "tags", "photo_tags", "photos"))


def tag_audience_job(spark: SparkSession, folder: str) -> DataFrame:
    return content.tag_audience(*_read(spark, folder, "tags", "photo_tags", "likes", "comments"))


def user_tag_affinity_job(spark: SparkSession, folder: str) -> DataFrame:
    return content.user_tag_affinity(*_read(spark, folder, "likes", "photo_tags", "tags"))


# --- follow graph -------------------------------------------------------------

def follow_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follow_counts(*_read(spark, folder, "users", "follows"))


def follow_leaders_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follow_leaders(*_read(spark, folder, "users", "follows"))


def follow_backs_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follow_backs(*_read(spark, folder, "follows"))


def mutual_follows_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.mutual_follows(*_read(spark, folder, "follows"))


def follow_reciprocity_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follow_reciprocity(*_read(spark, folder, "follows"))


def two_hop_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.two_hop_reach(*_read(spark, folder, "follows"))


def follow_suggestions_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follow_suggestions(*_read(spark, folder, "follows"))


def celebrity_audience_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.celebrity_audience_overlap(*_read(spark, folder, "follows"))


def follower_growth_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follower_growth_monthly(*_read(spark, folder, "follows"))


def follower_share_of_likes_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follower_share_of_likes(*_read(spark, folder, "photos", "likes", "follows"))


def follow_graph_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follow_graph_components(*_read(spark, folder, "follows"))


def follower_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follower_pagerank(*_read(spark, folder, "follows"))


# --- audiences ----------------------------------------------------------------

def user_tag_interests_job(spark: SparkSession, folder: str) -> DataFrame:
    return audiences.user_tag_interests(*_read(spark, folder, "users", "likes", "photos", "photo_tags", "tags"))


def influencer_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return audiences.influencer_candidates(*_read(spark, folder, "users", "follows", "photos", "likes", "comments"))


def influencers_by_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return audiences.influencers_by_rate(*_read(spark, folder, "users", "follows", "photos", "likes", "comments"))


def user_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return audiences.user_segments(*_read(spark, folder, "users", "photos", "likes", "comments"))


def user_segments_per_post_job(spark: SparkSession, folder: str) -> DataFrame:
    return audiences.user_segments_per_post(*_read(spark, folder, "users", "photos", "likes", "comments"))


# --- lifecycle ----------------------------------------------------------------

def daily_active_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.daily_active_users(*_read(spark, folder, "photos", "likes", "comments", "follows"))


def signup_acquisition_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.signup_acquisition_monthly(*_read(spark, folder, "users", "photos", "likes", "comments", "follows"))


def retention_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.retention_cohorts(*_read(spark, folder, "users", "photos", "likes", "comments", "follows"))


def engagement_by_account_age_job(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.engagement_by_account_age(*_read(spark, folder, "users", "likes", "comments"))


# --- approximate dashboards ---------------------------------------------------

def approx_top_liked_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    (likes,) = _read(spark, folder, "likes")
    return approx.approx_top_liked_posts(likes)


def approx_distinct_likers_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_likers(*_read(spark, folder, "photos", "likes"))


def like_count_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.like_count_quantiles(*_read(spark, folder, "photos", "likes"))


# --- learned and scored analyses ------------------------------------------------

def follow_communities_job(spark: SparkSession, folder: str) -> DataFrame:
    return graph.follow_communities(*_read(spark, folder, "follows"))


def behaviour_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return learned.behaviour_clusters(*_read(spark, folder, "users", "photos", "likes", "comments", "follows"))


def churn_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    return learned.churn_prediction(*_read(spark, folder, "users", "photos", "likes", "comments", "follows"))


def bot_account_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    return learned.bot_account_detection(*_read(spark, folder, "users", "likes", "comments", "follows"))


def daily_likes_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    (likes,) = _read(spark, folder, "likes")
    return learned.daily_likes_forecast(likes)


def photo_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    return learned.photo_recommendations(*_read(spark, folder, "likes", "photos", "follows"))


def hashtag_suggestions_job(spark: SparkSession, folder: str) -> DataFrame:
    return learned.hashtag_suggestions(*_read(spark, folder, "photos", "photo_tags", "tags", "likes"))


# --- campaign planning ----------------------------------------------------------

def user_engagement_shares_job(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.user_engagement_shares(*_read(spark, folder, "users", "likes", "comments", "shares"))


def post_follow_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.post_follow_attribution(*_read(spark, folder, "photos", "likes", "comments", "follows"))


def share_driven_likes_job(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.share_driven_likes(*_read(spark, folder, "likes", "shares", "follows"))


def demographic_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.demographic_engagement(*_read(spark, folder, "profiles", "photos", "likes", "comments"))


def influencer_reach_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.influencer_reach_plan(*_read(spark, folder, "users", "follows"))


def win_back_campaign_job(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.win_back_campaign(*_read(spark, folder, "users", "photos", "likes", "comments", "follows"))


# --- topics, spread and ties ----------------------------------------------------

def content_topic_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    return topics.content_topic_engagement(*_read(spark, folder, "photos", "tags", "photo_tags", "comments", "likes"))


def share_cascades_job(spark: SparkSession, folder: str) -> DataFrame:
    return spread.share_cascades(*_read(spark, folder, "shares", "follows"))


def lookalike_usernames_job(spark: SparkSession, folder: str) -> DataFrame:
    return impostors.lookalike_usernames(*_read(spark, folder, "users", "follows"))


def core_audiences_job(spark: SparkSession, folder: str) -> DataFrame:
    return circles.core_audiences(*_read(spark, folder, "follows"))


def coordinated_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return circles.coordinated_accounts(*_read(spark, folder, "likes"))


def friend_triangles_job(spark: SparkSession, folder: str) -> DataFrame:
    return circles.friend_triangles(*_read(spark, folder, "follows"))


def return_after_silence_job(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.return_after_silence(*_read(spark, folder, "users", "photos", "likes", "comments", "follows"))


def posting_time_effect_job(spark: SparkSession, folder: str) -> DataFrame:
    return content.posting_time_effect(*_read(spark, folder, "photos", "likes", "comments"))


def first_week_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.first_week_retention(*_read(spark, folder, "users", "photos", "likes", "comments", "follows"))


def reach_by_hops_job(spark: SparkSession, folder: str) -> DataFrame:
    return spread.reach_by_hops(*_read(spark, folder, "follows"))
