import os

import pytest

from tablecraft.plans import bank, flights as fl
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (fl.daily_delay_means, fl.DAILY_DELAY_MEANS_SQL, False),
    (fl.destination_delay_stats, fl.DESTINATION_DELAY_STATS_SQL, False),
    (fl.worst_delays_to_hub, fl.WORST_DELAYS_TO_HUB_SQL, True),
    (fl.carrier_flight_counts, fl.CARRIER_FLIGHT_COUNTS_SQL, True),
    (fl.carrier_index, fl.CARRIER_INDEX_SQL, False),
    (fl.carrier_one_hot, fl.CARRIER_ONE_HOT_SQL, False),
    (fl.delay_regression_metrics, fl.DELAY_REGRESSION_METRICS_SQL, False),
    (fl.carrier_delay_ranking, fl.CARRIER_DELAY_RANKING_SQL, False),
    (bank.ingest_bank_lines, bank.INGEST_BANK_LINES_SQL, False),
    (bank.demographic_report, bank.DEMOGRAPHIC_REPORT_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, which, job, sql, ordered):
    base = os.path.join(data_root(), which)
    assert_same_rows(job(spark, base), base, sql, ordered=ordered)


def test_bank_parser_classifies_odd_lines(spark):
    # Made-up marketing lines covering each rejection rule.
    rows = [
        (0, '"age";"job";"marital";"education";"default";"balance"'),
        (1, '30; "admin."; "single"; "primary";"no";120;"yes"\r'),
        (2, ""),
        (3, '31;"retired"'),
        (4, '"NA";"admin.";"single";"primary";"no";5'),
        (5, '40;"admin.";"single";"primary";"no";3.5'),
        (6, '40;"admin.";"single";"primary";"no";99999999999'),
    ]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    out = {r.line_no: r for r in bank.parse_bank_lines(df).collect()}
    assert out[0].kind == "header"
    assert out[1].kind == "client" and out[1].job == "admin." and out[1].balance == 120
    assert [out[i].kind for i in range(2, 7)] == ["malformed"] * 5


def test_route_delay_report_against_exact_ranks(spark, sf001):
    import duckdb

    p = os.path.join(sf001, "flights.parquet")
    con = duckdb.connect()
    exact = {
        (o, d): (n, sorted(v for v in vals if v is not None))
        for o, d, n, vals in con.execute(
            f"SELECT origin, dest, COUNT(*), list(arr_delay) FROM '{p}' WHERE origin <> dest "
            "GROUP BY origin, dest"
        ).fetchall()
    }
    got = {(r.origin, r.dest): r for r in fl.route_delay_report(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, (n, vals) in exact.items():
        r = got[k]
        assert r.n_flights == n
        if not vals:
            assert r.p90_arr_delay is None
            continue
        # The sketch returns a value whose rank is within 1% of the 90% rank.
        lo = vals[max(0, int(0.89 * len(vals)) - 1)]
        hi = vals[min(len(vals) - 1, int(0.91 * len(vals)) + 1)]
        assert lo <= r.p90_arr_delay <= hi


def test_bank_lines_lose_one_carriage_return(spark):
    from tablecraft.plans.bank import parse_bank_lines

    # Made-up lines: the second return belongs to the last field.
    rows = spark.createDataFrame([(1, '30;"a";"b";"c";"no";5\r'), (2, '30;"a";"b";"c";"no";5\r\r')], "line_no bigint, line string")
    balances = {r.line_no: r.balance for r in parse_bank_lines(rows).collect()}
    assert balances[1] == 5 and balances[2] != 5
