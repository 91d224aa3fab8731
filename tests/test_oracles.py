"""Each job against the SQL that states its rows, on clean and odd tables."""

import pytest

from trialgraph.plans import cleaning, profiling, sampling, tables

from .oracle import assert_same

CASES = [
    (tables.completed_studies_conditions, tables.COMPLETED_STUDIES_CONDITIONS_SQL),
    (tables.condition_study_keys, tables.CONDITION_STUDY_KEYS_SQL),
    (tables.calculated_means, tables.CALCULATED_MEANS_SQL),
    (tables.condition_names, tables.CONDITION_NAMES_SQL),
    (tables.collapsed_outcomes, tables.COLLAPSED_OUTCOMES_SQL),
    (tables.facilities_and_outcome_titles, tables.FACILITIES_AND_OUTCOME_TITLES_SQL),
    (tables.phase_conditions_duration, tables.PHASE_CONDITIONS_DURATION_SQL),
    (tables.namespaced_conditions, tables.NAMESPACED_CONDITIONS_SQL),
    (tables.condition_name_counts, tables.CONDITION_NAME_COUNTS_SQL),
    (tables.condition_study_counts, tables.CONDITION_STUDY_COUNTS_SQL),
    (tables.key_checks, tables.KEY_CHECKS_SQL),
    (profiling.studies_empty_columns, profiling.STUDIES_EMPTY_COLUMNS_SQL),
    (profiling.studies_categorical_columns, profiling.STUDIES_CATEGORICAL_COLUMNS_SQL),
    (profiling.numeric_columns, profiling.NUMERIC_COLUMNS_SQL),
    (profiling.text_columns, profiling.TEXT_COLUMNS_SQL),
    (profiling.classify_columns, profiling.CLASSIFY_COLUMNS_SQL),
    (profiling.profile_catalog, profiling.PROFILE_CATALOG_SQL),
    (profiling.sampled_study_roles, profiling.SAMPLED_STUDY_ROLES_SQL),
    (sampling.sampled_studies, sampling.SAMPLED_STUDIES_SQL),
    (sampling.study_dense_ids, sampling.STUDY_DENSE_IDS_SQL),
    (sampling.factorized_studies, sampling.FACTORIZED_STUDIES_SQL),
    (sampling.study_splits, sampling.STUDY_SPLITS_SQL),
    (cleaning.sparse_calculated_columns, cleaning.SPARSE_CALCULATED_COLUMNS_SQL),
    (cleaning.dense_calculated_rows, cleaning.DENSE_CALCULATED_ROWS_SQL),
    (cleaning.blank_titles_to_null, cleaning.BLANK_TITLES_TO_NULL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
