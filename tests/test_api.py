import json
import os

import pyarrow as pa
import pytest
from sql_comparison import canonical_rows, duck

from servicerlake.plans import api

CASES = [
    (api.loan_charge_details, api.LOAN_CHARGE_DETAILS_SQL),
    (api.api_portfolio_flatten, api.API_PORTFOLIO_FLATTEN_SQL),
    (api.api_key_harvest, api.API_KEY_HARVEST_SQL),
    (api.raw_reply_landing, api.RAW_REPLY_LANDING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, matches_sql, job, sql):
    matches_sql(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, matches_sql, job, sql):
    matches_sql(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_reply_ingest_matches_sql_as_parsed_json(spark, request, which):
    folder = request.getfixturevalue(which)
    got, want = api.api_reply_ingest(spark, folder).toArrow(), duck(api.API_REPLY_INGEST_SQL, folder)
    assert got.column_names == want.column_names
    place = got.column_names.index("record")
    parsed = lambda table: table.set_column(place, "record", pa.array([json.dumps(json.loads(t), sort_keys=True) for t in table["record"].to_pylist()]))
    assert canonical_rows(parsed(got)) == canonical_rows(parsed(want))
    assert not any("\\n" in json.dumps({k: v for k, v in json.loads(r).items() if isinstance(v, str)})
                   for r in got["record"].to_pylist())


def test_raw_replies_round_trip(spark, tables_dir, tmp_path):
    landing = api.raw_reply_landing(spark, tables_dir)
    written = api.write_raw_replies(landing, str(tmp_path)).collect()
    bodies = {r["landing_path"]: r["body"] for r in landing.collect()}
    assert len(written) == len(bodies)
    for row in written:
        with open(os.path.join(tmp_path, row["landing_path"]), encoding="utf-8") as fh:
            assert fh.read() == bodies[row["landing_path"]]
