"""Long-window figures against the exact ones."""

from proclens.plans import dashboard


def test_long_window_summary_is_exact(spark, sf001):
    approx = dashboard.approx_active_procs(spark, sf001).first()
    exact = dashboard.summary(spark, sf001, window=dashboard.WEEK).first()
    assert approx.active_procs == exact.active_procs
    assert approx.total_rss == exact.total_rss
    assert abs(approx.total_cpu - exact.total_cpu) <= 1e-6 * max(1.0, exact.total_cpu)


def test_sketched_instances_within_five_percent(spark, sf001):
    approx = {(r.name, r.user_name): r for r in
              dashboard.approx_group_instances(spark, sf001).collect()}
    exact = {(r.name, r.user_name): r for r in
             dashboard.group_stats(spark, sf001, window=dashboard.WEEK).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a.avg_cpu == e.avg_cpu and a.peak_rss == e.peak_rss
        assert a.instances >= 1
        assert abs(a.instances - e.instances) <= 0.05 * e.instances
