"""Event- and account-level jobs against their reference SQL over the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from auditspark.plans import accounts, events
from tests.conftest import assert_same_rows, duck

CASES = [
    (events.null_token_normalize, events.NULL_TOKEN_NORMALIZE_SQL),
    (events.event_time_parse, events.EVENT_TIME_PARSE_SQL),
    (events.service_category_query, events.SERVICE_CATEGORY_SQL),
    (events.service_category_six_keywords, events.SERVICE_CATEGORY_SIX_KEYWORDS_SQL),
    (events.service_category_ec2_as_vpc, events.SERVICE_CATEGORY_EC2_AS_VPC_SQL),
    (events.event_class_flags, events.EVENT_CLASS_FLAGS_SQL),
    (events.event_profile_fields, events.EVENT_PROFILE_FIELDS_SQL),
    (events.event_dedup, events.EVENT_DEDUP_SQL),
    (events.event_silver_build, events.EVENT_SILVER_BUILD_SQL),
    (events.first_rows_sample, events.FIRST_ROWS_SAMPLE_SQL),
    (events.newest_events_pull, events.NEWEST_EVENTS_PULL_SQL),
    (events.account_event_drilldown, events.ACCOUNT_EVENT_DRILLDOWN_SQL),
    (events.account_picker, events.ACCOUNT_PICKER_SQL),
    (events.account_type_catalog, events.ACCOUNT_TYPE_CATALOG_SQL),
    (events.dataset_split_write, events.DATASET_SPLIT_WRITE_SQL),
    (accounts.account_activity_counts, accounts.ACCOUNT_ACTIVITY_COUNTS_SQL),
    (accounts.account_hour_profile, accounts.ACCOUNT_HOUR_PROFILE_SQL),
    (accounts.account_time_entropy, accounts.ACCOUNT_TIME_ENTROPY_SQL),
    (accounts.account_event_class_counts, accounts.ACCOUNT_EVENT_CLASS_COUNTS_SQL),
    (accounts.account_ground_truth, accounts.ACCOUNT_GROUND_TRUTH_SQL),
    (accounts.watch_ip_hits, accounts.WATCH_IP_HITS_SQL),
    (accounts.standard_scale_fit, accounts.STANDARD_SCALE_FIT_SQL),
    (accounts.iam_risk_scores, accounts.IAM_RISK_SCORES_SQL),
    (accounts.cloudtrail_risk_scores, accounts.CLOUDTRAIL_RISK_SCORES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, sf_small, odd_dir, fn, sql, which):
    d = sf_small if which == "small" else odd_dir
    assert_same_rows(fn(spark, d), duck(d, sql))
