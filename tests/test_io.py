"""Result exports on small made-up rows."""

import os
import tempfile


def test_rounding_does_not_depend_on_the_session_time_zone(spark):
    from adpulse.functions.timefn import round_to_second

    before = spark.conf.get("spark.sql.session.timeZone")
    found = set()
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            # This hour is skipped in New York by daylight saving.
            rows = spark.sql("SELECT explode(array(TIMESTAMP_NTZ '2024-03-10 02:30:00.6', TIMESTAMP_NTZ '2024-03-10 02:30:00.4')) AS t")
            found.add(tuple(r[0] for r in rows.select(round_to_second(rows.t).cast("string")).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {("2024-03-10 02:30:01", "2024-03-10 02:30:00")}
