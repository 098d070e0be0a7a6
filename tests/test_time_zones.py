"""Time buckets are cut on UTC epoch time, whatever the session time zone says."""

from aerofeed.plans import index_jobs, pipeline

from tests.rows import same

JOBS = [index_jobs.status_counts, index_jobs.aircraft_daily_distance, pipeline.reject_reason_counts,
        pipeline.rows_at, pipeline.topic_dedup_copy]


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = [job(spark, sf001).collect() for job in JOBS]
        for tz in ("America/New_York", "Asia/Kolkata"):
            for job, a, b in zip(JOBS, results["UTC"], results[tz]):
                assert same(a, b), (job.__name__, tz)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
