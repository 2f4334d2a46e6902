"""Alerts for busy clients equal a count over all lines, over several batches and a restart.
The log lines are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from filingscope.streaming.alerts import alert_stream, read_alerts

SCHEMA = "ip_address string, access_date date, line_id long"
DAY = dt.date(2016, 1, 5)


def test_alerts_equal_a_plain_count(spark, tmp_path):
    # One client with most lines, one that reaches the limit exactly, one that
    # stays below it, one without dates, and lines without an address.
    clients = [("busy", DAY)] * 7 + [("busy", None)] * 2 + [(None, DAY)]
    lines = [(*clients[i % 10], i) for i in range(300)]
    lines += [("exact", DAY, 1000 + i) for i in range(20)] + [("quiet", DAY, 2000 + i) for i in range(19)]
    lines.sort(key=lambda line: line[2] % 1000)
    numbered = [(ip, day, number) for number, (ip, day, _) in enumerate(lines)]
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for part in (numbered[:150], numbered[150:]):
        spark.createDataFrame(part, SCHEMA).repartition(3).write.mode("append").parquet(landing)
        alert_stream(spark.readStream.schema(SCHEMA).parquet(landing), out, checkpoint, limit=20).awaitTermination()
    ids = defaultdict(list)
    for ip, day, number in numbered:
        if ip is not None:
            ids[ip, day].append(number)
    expected = {(*key, held[19], len(held)) for key, held in ids.items() if len(held) >= 20}
    assert len(expected) == 3
    assert {tuple(row) for row in read_alerts(spark, out).collect()} == expected
    assert spark.read.parquet(out).where("raised_now").count() == len(expected)
