"""Every report with a equivalent SQL statement, compared on real and odd tables."""

import os

import pytest

from logloom.plans import campaigns, consumers, quality, reduction, sharing, stages, traffic, words
from tests.conftest import assert_matches_sql, data_root

CASES = [
    (stages.filter_requests_job, stages.FILTER_REQUESTS_SQL),
    (stages.project_requests_job, stages.PROJECT_REQUESTS_SQL),
    (stages.request_epoch_seconds_job, stages.REQUEST_EPOCH_SECONDS_SQL),
    (stages.consumer_request_counts_job, stages.CONSUMER_REQUEST_COUNTS_SQL),
    (stages.heavy_consumers_job, stages.HEAVY_CONSUMERS_SQL),
    (stages.drop_heavy_consumers_job, stages.DROP_HEAVY_CONSUMERS_SQL),
    (stages.attach_metadata_job, stages.ATTACH_METADATA_SQL),
    (stages.select_day_job, stages.SELECT_DAY_SQL),
    (stages.tokenize_lines_job, stages.TOKENIZE_LINES_SQL),
    (traffic.app_daily_reach, traffic.APP_DAILY_REACH_SQL),
    (traffic.top_apps_by_requests, traffic.TOP_APPS_BY_REQUESTS_SQL),
    (traffic.device_os_breakdown, traffic.DEVICE_OS_BREAKDOWN_SQL),
    (traffic.geo_cell_counts, traffic.GEO_CELL_COUNTS_SQL),
    (traffic.hourly_local_volume, traffic.HOURLY_LOCAL_VOLUME_SQL),
    (traffic.source_method_mix, traffic.SOURCE_METHOD_MIX_SQL),
    (traffic.serve_time_stats_by_app, traffic.SERVE_TIME_STATS_BY_APP_SQL),
    (traffic.bid_floor_by_placement, traffic.BID_FLOOR_BY_PLACEMENT_SQL),
    (consumers.consumer_activity_span, consumers.CONSUMER_ACTIVITY_SPAN_SQL),
    (consumers.requests_per_consumer_day, consumers.REQUESTS_PER_CONSUMER_DAY_SQL),
    (consumers.top_consumers_by_day, consumers.TOP_CONSUMERS_BY_DAY_SQL),
    (consumers.consumer_request_gaps, consumers.CONSUMER_REQUEST_GAPS_SQL),
    (consumers.consumer_sessions, consumers.CONSUMER_SESSIONS_SQL),
    (consumers.category_mix_per_consumer, consumers.CATEGORY_MIX_PER_CONSUMER_SQL),
    (consumers.top_category_per_consumer, consumers.TOP_CATEGORY_PER_CONSUMER_SQL),
    (consumers.home_location_per_consumer, consumers.HOME_LOCATION_PER_CONSUMER_SQL),
    (consumers.consumer_profile_snapshot, consumers.CONSUMER_PROFILE_SNAPSHOT_SQL),
    (consumers.consumer_id_variants, consumers.CONSUMER_ID_VARIANTS_SQL),
    (quality.request_validation_report, quality.REQUEST_VALIDATION_REPORT_SQL),
    (quality.dedupe_requests, quality.DEDUPE_REQUESTS_SQL),
    (quality.duplicate_request_ids, quality.DUPLICATE_REQUEST_IDS_SQL),
    (quality.late_requests, quality.LATE_REQUESTS_SQL),
    (quality.unmatched_requests, quality.UNMATCHED_REQUESTS_SQL),
    (quality.orphan_metadata, quality.ORPHAN_METADATA_SQL),
    (quality.metadata_multiplicity, quality.METADATA_MULTIPLICITY_SQL),
    (quality.zone_offset_mismatch, quality.ZONE_OFFSET_MISMATCH_SQL),
    (quality.late_metadata, quality.LATE_METADATA_SQL),
    (reduction.reduce_requests_tables, reduction.REDUCE_REQUESTS_SQL),
    (reduction.iab_category_daily_counts, reduction.IAB_CATEGORY_DAILY_COUNTS_SQL),
    (campaigns.interest_segment_changes, campaigns.INTEREST_SEGMENT_CHANGES_SQL),
    (sharing.share_anonymous_history, sharing.SHARE_ANONYMOUS_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, scale):
    root = os.path.join(data_root(), scale)
    assert_matches_sql(job(spark, root), sql, root)


WORD_CASES = [
    (words.word_count_files, words.WORD_COUNT_FILES_SQL),
    (words.word_frequency_rank, words.WORD_FREQUENCY_RANK_SQL),
    (words.word_document_frequency, words.WORD_DOCUMENT_FREQUENCY_SQL),
    (words.words_by_language, words.WORDS_BY_LANGUAGE_SQL),
    (words.word_count_documents, words.WORD_COUNT_DOCUMENTS_SQL),
    (words.file_token_profile, words.FILE_TOKEN_PROFILE_SQL),
    (words.word_count_by_topic, words.WORD_COUNT_BY_TOPIC_SQL),
    (words.file_key_terms, words.FILE_KEY_TERMS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", WORD_CASES, ids=[c[0].__name__ for c in WORD_CASES])
def test_word_report_matches_sql(spark, job, sql, scale):
    root = os.path.join(data_root(), scale)
    assert_matches_sql(job(spark, root), sql, root)
