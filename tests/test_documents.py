import datetime as dt

from servicerlake.plans import documents


def test_extract_matches_sql(spark, tables_dir, matches_sql):
    matches_sql(documents.counsel_document_extract(spark, tables_dir), documents.COUNSEL_DOCUMENT_EXTRACT_SQL,
                tables_dir)


def test_extract_matches_sql_on_odd_rows(spark, odd_dir, matches_sql):
    matches_sql(documents.counsel_document_extract(spark, odd_dir), documents.COUNSEL_DOCUMENT_EXTRACT_SQL, odd_dir)


def test_resume_point(spark):
    # Made-up documents for the test: created or updated around the resume point.
    rows = [("a", dt.datetime(2024, 6, 1, 5, tzinfo=dt.timezone.utc), None),
            ("b", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 6, 2, 23, tzinfo=dt.timezone.utc)),
            ("c", dt.datetime(2024, 5, 30, tzinfo=dt.timezone.utc), None)]
    docs = spark.createDataFrame(rows, "doc_key string, created_on timestamp, updated_on timestamp")
    # The partition of yesterday is reloaded from its own midnight.
    picked, day = documents.changed_since(docs, dt.date(2024, 6, 2), dt.date(2024, 6, 1))
    assert day == dt.date(2024, 6, 1) and sorted(r[0] for r in picked.collect()) == ["a", "b"]
    # An older partition resumes the day after it.
    picked, day = documents.changed_since(docs, dt.date(2024, 6, 10), dt.date(2024, 6, 1))
    assert day == dt.date(2024, 6, 2) and sorted(r[0] for r in picked.collect()) == ["b"]
    picked, day = documents.changed_since(docs, dt.date(2024, 6, 10), None)
    assert day == dt.date(2024, 6, 9) and picked.count() == 3


def test_wide_names_are_unique(spark, tables_dir):
    from servicerlake.sources.tables import read_table
    wide = documents.flatten_wide(read_table(spark, tables_dir, "counsel_docs"))
    assert len(set(wide.columns)) == len(wide.columns)
    assert "property_address" in wide.columns and "property_address_2" in wide.columns
