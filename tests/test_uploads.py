"""Newer uploads replace older ones, whatever the order and number of runs; all files are made up for the tests."""

import datetime as dt
import itertools

from servicerlake.sinks.uploads import current_rows, held_files, load_uploads

DAY = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
# File, event, day of upload, rows.
UPLOADS = [("a", 1, 0, ["x", "y"]), ("a", 4, 3, ["z"]), ("a", 3, 3, ["old"]), ("b", 2, 0, ["p"]), ("c", 5, 1, ["q", "q"])]


def load(spark, chosen, root):
    rows = [(name, event, value) for name, event, _, values in chosen for value in values]
    events = [(name, event, DAY + dt.timedelta(days=day)) for name, event, day, _ in chosen]
    load_uploads(spark.createDataFrame(rows, "object_name string, event_id long, value string"),
                 spark.createDataFrame(events, "object_name string, event_id long, uploaded_at timestamp"), root)


def held(spark, root):
    return sorted((r.object_name, r.event_id, r.value, str(r.upload_date)) for r in current_rows(spark, root).collect())


def test_the_result_does_not_depend_on_order_or_runs(spark, tmp_path):
    want = [("a", 4, "z", "2024-03-04"), ("b", 2, "p", "2024-03-01"), ("c", 5, "q", "2024-03-02"), ("c", 5, "q", "2024-03-02")]
    a = UPLOADS[:3]
    for n, order in enumerate([[UPLOADS], [a[:1], UPLOADS[3:], a[1:]], *[[[u] for u in p] + [UPLOADS[3:]] for p in itertools.islice(itertools.permutations(a), 0, 6, 2)]]):
        root = str(tmp_path / str(n))
        for run in order:
            load(spark, run, root)
        assert held(spark, root) == want
        load(spark, order[0], root)
        assert held(spark, root) == want
        files = {r.object_name: (r.event_id, r.loaded_rows, r.replaced_uploads) for r in held_files(spark, root).collect()}
        assert files == {"a": (4, 1, 2), "b": (2, 1, 0), "c": (5, 2, 0)}


def test_no_partition_keeps_rows_of_a_replaced_upload(spark, tmp_path):
    root = str(tmp_path)
    for upload in UPLOADS[:2]:
        load(spark, [upload], root)
    stored = spark.read.parquet(f"{root}/rows")
    assert [(r.value, str(r.upload_date)) for r in stored.where("value is not null").collect()] == [("z", "2024-03-04")]


def test_a_run_that_broke_off_before_the_ledger_is_repeated(spark, tmp_path, monkeypatch):
    from servicerlake.sinks import uploads
    root = str(tmp_path)
    load(spark, UPLOADS[:1], root)
    with monkeypatch.context() as patch:
        patch.setattr(uploads, "append", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        try:
            load(spark, UPLOADS[1:2], root)
        except OSError:
            pass
    load(spark, UPLOADS[1:2], root)
    assert held(spark, root) == [("a", 4, "z", "2024-03-04")]


def test_a_run_leaves_the_stored_rows_of_other_files_alone(spark, tmp_path):
    root = str(tmp_path)
    first = [(f"first-{i}", i, 0, ["x"]) for i in range(40)]
    load(spark, first, root)
    stored = {path: path.stat().st_mtime_ns for path in tmp_path.glob("rows/**/*.parquet")}
    load(spark, [(f"second-{i}", 100 + i, 0, ["y"]) for i in range(40)], root)
    assert all(path.exists() and path.stat().st_mtime_ns == time for path, time in stored.items())
    assert len(held(spark, root)) == 80


def test_other_uploads_of_a_run_that_broke_off_leave_no_rows(spark, tmp_path, monkeypatch):
    from servicerlake.sinks import uploads
    root = str(tmp_path)
    load(spark, UPLOADS[3:4], root)
    with monkeypatch.context() as patch:
        patch.setattr(uploads, "append", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        try:
            load(spark, UPLOADS[:1], root)
        except OSError:
            pass
    load(spark, UPLOADS[1:2], root)
    assert held(spark, root) == [("a", 4, "z", "2024-03-04"), ("b", 2, "p", "2024-03-01")]
