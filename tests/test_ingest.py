import pytest

from servicerlake.plans import ingest

CASES = [
    (ingest.header_rule_catalog, ingest.HEADER_RULE_CATALOG_SQL),
    (ingest.locate_header_rows, ingest.LOCATE_HEADER_ROWS_SQL),
    (ingest.grid_trim, ingest.GRID_TRIM_SQL),
    (ingest.servicer_csv_ingest, ingest.SERVICER_CSV_INGEST_SQL),
    (ingest.database_export_ingest, ingest.DATABASE_EXPORT_INGEST_SQL),
    (ingest.property_data_ingest, ingest.PROPERTY_DATA_INGEST_SQL),
    (ingest.custody_inventory_ingest, ingest.CUSTODY_INVENTORY_INGEST_SQL),
    (ingest.archive_member_ingest, ingest.ARCHIVE_MEMBER_INGEST_SQL),
    (ingest.trade_finance_ingest, ingest.TRADE_FINANCE_INGEST_SQL),
    (ingest.insurance_sheet_extract, ingest.INSURANCE_SHEET_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, matches_sql, job, sql):
    matches_sql(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, matches_sql, job, sql):
    matches_sql(job(spark, odd_dir), sql, odd_dir)
