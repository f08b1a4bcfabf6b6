"""Laws that hold whatever the data: sums, partitioning independence, equivalent compositions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import norm
from tidemark.operators import analytics, bars
from tidemark.plans.jobs import REPORT_AS_OF
from tidemark.sources.tables import read_table


def _rows(df):
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_hourly_counts_sum_to_rows(spark, sf001):
    ticks = read_table(spark, sf001, "price_ticks")
    sums = bars.tumbling_bars(ticks, "1 hour").groupBy("symbol").agg(F.sum("n_ticks").alias("n"))
    counts = ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    assert _rows(sums) == _rows(counts)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    ticks = read_table(spark, sf001, "price_ticks")
    shuffled = ticks.repartition(5, "id")
    for op in (analytics.latest_price, lambda t: analytics.price_trend(t, REPORT_AS_OF, 10),
               lambda t: bars.tumbling_bars(t).drop("avg_price"), analytics.symbol_list):
        assert _rows(op(ticks)) == _rows(op(shuffled))


def test_reference_join_equals_one_pass(spark, sf001):
    ticks = read_table(spark, sf001, "price_ticks")
    joined = analytics.attach_reference(analytics.latest_price(ticks),
                                        analytics.reference_price(ticks, REPORT_AS_OF, 10))
    assert _rows(joined) == _rows(analytics.price_change(ticks, REPORT_AS_OF, 10))


def test_freshness_per_symbol_sums_to_total(spark, sf001):
    ticks = read_table(spark, sf001, "price_ticks")
    total = analytics.freshness(ticks, REPORT_AS_OF).first()["n_recent"]
    per_symbol = analytics.symbol_freshness(ticks, REPORT_AS_OF).agg(F.sum("n_recent")).first()[0]
    assert total == per_symbol


def test_store_delays_against_exact_figures(spark, sf001):
    from tests.compare import duckdb_result
    got = {r["symbol"]: r for r in analytics.store_delays(read_table(spark, sf001, "price_ticks")).collect()}
    exact = duckdb_result(sf001, """
        SELECT symbol, count(*) AS n, count(processed_at) AS stored,
               max(epoch_us(processed_at) - epoch_us(event_time)) / 1e6 AS mx,
               count(*) FILTER (WHERE (epoch_us(processed_at) - epoch_us(event_time)) / 1e6 > 60) AS late,
               quantile_disc((epoch_us(processed_at) - epoch_us(event_time)) / 1e6, 0.5) AS p50
        FROM price_ticks GROUP BY symbol""")
    assert len(got) == len(exact.rows)
    for symbol, n, stored, mx, late, p50 in exact.rows:
        r = got[symbol]
        assert (r["n_ticks"], r["n_stored"], r["n_stored_late"]) == (n, stored, late)
        assert (r["max_delay_s"] is None and mx is None) or abs(r["max_delay_s"] - mx) < 1e-6
        if p50 is not None and stored > 20:
            assert abs(r["p50_delay_s"] - p50) <= max(0.05 * abs(p50), 0.5)


def test_jobs_without_reference_sql_run_on_odd_rows(spark, odd_dir):
    """Repeated rows, nulls and repeated keys: every batch job without reference SQL still runs."""
    from tidemark.plans import jobs
    for job in (jobs.tick_decode_job, jobs.tick_clean_job, jobs.tick_rejects_job, jobs.tick_encode_job,
                jobs.quote_poll_ingest_job, jobs.bar_replay_dedup_job, jobs.store_delay_report_job):
        assert job(spark, odd_dir).count() >= 0
    valid, rejects = jobs.records.split_ticks(read_table(spark, odd_dir, "price_records"))
    assert valid.count() + rejects.count() == read_table(spark, odd_dir, "price_records").count()
