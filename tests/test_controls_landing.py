import pytest

from servicerlake.plans import controls


def test_environment_count_history_matches_sql(spark, tables_dir, odd_dir, matches_sql):
    for folder in (tables_dir, odd_dir):
        got = matches_sql(controls.environment_count_history(spark, folder),
                          controls.ENVIRONMENT_COUNT_HISTORY_SQL, folder)
        last = got.sort_values("day").iloc[-1]
        final = controls.environment_reconciliation(spark, folder).where("check = 'loan_count'").first()
        assert (last["prod_loan_count"], last["np_loan_count"]) == (final["prod_loan_count"], final["np_loan_count"])
