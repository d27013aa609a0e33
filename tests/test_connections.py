from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.oracle import assert_same_rows
from tidewater.plans import connections as C
from tidewater.session import table

ORACLE = [(C.flight_onward_connections, C.FLIGHT_ONWARD_CONNECTIONS_SQL)]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_earliest_arrivals_match_one_pass_over_departures(spark, request, which):
    flights = table(spark, request.getfixturevalue(which), C.FLIGHTS)
    rows = flights.select("FL_DATE", "ORIGIN").collect()
    source = min(Counter(r.ORIGIN for r in rows).items(), key=lambda x: (-x[1], x[0]))[0]
    begin = datetime.combine(min(r.FL_DATE for r in rows), datetime.min.time())
    ready, arrival = {source: begin}, {source: begin}
    epoch = datetime(1970, 1, 1)
    for leg in sorted(C.scheduled_legs(flights).where("DEST is not null").collect(), key=lambda r: r.departs):
        departs, arrives = (epoch + timedelta(minutes=m) for m in (leg.departs, leg.arrives))
        if leg.ORIGIN in ready and departs >= ready[leg.ORIGIN] and (leg.DEST not in arrival or arrives < arrival[leg.DEST]):
            arrival[leg.DEST], ready[leg.DEST] = arrives, arrives + timedelta(minutes=45)
    assert {r.airport: r.arrives_at for r in C.airport_arrivals(flights).collect()} == arrival
