"""Jobs whose result SQL can state, checked against that SQL run by DuckDB.

Both the small dataset and the odd one (nulls, repeated rows, repeated
keys) are used.
"""

from __future__ import annotations

import os

import pytest

from factorlab.plans import associations, evaluation, landing, ratings, streams
from tests.conftest import duck_rows
from tests.helpers import same_rows

CASES = [
    (ratings.latest_rating_per_pair, ratings.CLEAN_RATINGS_SQL),
    (ratings.quarantine_invalid_ratings, ratings.QUARANTINED_RATINGS_SQL),
    (ratings.ratings_view_query, ratings.RATINGS_VIEW_SQL),
    (ratings.preview_ratings, ratings.RATING_PREVIEW_SQL),
    (ratings.rating_stats_per_movie, ratings.RATING_STATS_PER_MOVIE_SQL),
    (ratings.rating_stats_per_user, ratings.RATING_STATS_PER_USER_SQL),
    (ratings.rating_value_histogram, ratings.RATING_HISTOGRAM_SQL),
    (ratings.late_arrival_profile, ratings.LATE_ARRIVAL_SQL),
    (ratings.movie_concentration_top20, ratings.MOVIE_CONCENTRATION_SQL),
    (associations.latest_association_per_pair, associations.CLEAN_ASSOCIATIONS_SQL),
    (associations.quarantine_invalid_associations, associations.QUARANTINED_ASSOCIATIONS_SQL),
    (associations.association_stats_per_disease, associations.ASSOCIATION_STATS_SQL),
    (associations.prior_call_confusion, associations.PRIOR_CALL_CONFUSION_SQL),
    (associations.exclude_seen_pairs, associations.EXCLUDE_SEEN_SQL),
    (associations.interaction_matrix_summary, associations.INTERACTION_SUMMARY_SQL),
    (evaluation.hash_holdout_split, evaluation.HASH_SPLIT_SQL),
    (evaluation.holdout_sizes_by_fraction, evaluation.HOLDOUT_SIZES_SQL),
    (evaluation.cold_start_pairs, evaluation.COLD_START_SQL),
    (evaluation.roc_points_per_run, evaluation.ROC_POINTS_SQL),
    (evaluation.auc_per_run, evaluation.AUC_PER_RUN_SQL),
    (evaluation.best_cutoff_per_run, evaluation.BEST_CUTOFF_SQL),
    (evaluation.auc_leakage_gap, evaluation.AUC_LEAKAGE_GAP_SQL),
    (evaluation.score_label_audit, evaluation.SCORE_AUDIT_SQL),
    (landing.latest_file_deliveries, landing.LATEST_DELIVERIES_SQL),
    (ratings.merge_rating_batches, ratings.MERGE_RECORD_SQL),
    (streams.ratings_feed_stream_ingest, ratings.CLEAN_RATINGS_SQL),
    (streams.association_stream_upsert, associations.CLEAN_ASSOCIATIONS_SQL),
    (streams.ratings_stream_daily_counts, streams.DAILY_COUNTS_SQL),
    (streams.ratings_stream_movie_stats, streams.MOVIE_STATS_SQL),
]


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder_name, job, sql):
    folder = os.path.join(data_dir, folder_name)
    df = job(spark, folder)
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert same_rows(df.collect(), expected)
