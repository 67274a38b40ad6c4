"""Operators against plain Python models on random small inputs.

All rows here are generated for the tests."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from proclens.operators import reports, tree
from proclens.operators.scope import scope

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# A tick plan: for each tick 1..n, whether pid 7 is present and what probe it gets.
probe_kind = st.sampled_from(["none", "none", "ok", "failed"])
tick_plans = st.lists(st.tuples(st.booleans(), probe_kind), min_size=1, max_size=12)


def _carry_model(plan):
    out, current, prev = {}, None, None
    for tick, (present, probe) in enumerate(plan, start=1):
        if not present:
            continue
        if prev != tick - 1:
            current = None
        if probe == "ok":
            current = (f"/d{tick}", tick)
        elif probe == "failed":
            current = (None, None)
        out[tick] = current or (None, None)
        prev = tick
    return out


def _runs_model(plan):
    present = [t for t, (p, _) in enumerate(plan, start=1) if p]
    out, start = {}, None
    for i, t in enumerate(present):
        if i == 0 or present[i - 1] != t - 1:
            start = t
        out[t] = start
    lengths = {}
    for t, s in out.items():
        lengths[s] = lengths.get(s, 0) + 1
    return {t: (s, lengths[s]) for t, s in out.items()}


forests = st.lists(st.tuples(st.integers(1, 12), st.one_of(st.none(), st.integers(1, 12))),
                   min_size=1, max_size=14, unique_by=lambda e: e[0])


def _reach_model(edges, root):
    kids = {}
    for pid, ppid in edges:
        if ppid is not None:
            kids.setdefault(ppid, []).append(pid)
    present = {pid for pid, _ in edges}
    seen, todo = set(), [root]
    while todo:
        node = todo.pop()
        for child in kids.get(node, []):
            if child != root and child not in seen:
                seen.add(child)
                todo.append(child)
    return seen | ({root} if root in present else set())


@SETTINGS
@given(edges=forests, root=st.integers(1, 12))
def test_subtree_matches_model(spark, edges, root):
    df = spark.createDataFrame([("h", 1.0, pid, ppid) for pid, ppid in edges],
                               "host string, ts double, pid bigint, ppid bigint")
    got = {r.pid for r in tree.process_subtree(df, "h", root).collect()}
    assert got == _reach_model(edges, root)


samples = st.lists(st.tuples(st.integers(0, 3), st.integers(1, 5), st.integers(-600, 60),
                             st.integers(0, 400).map(lambda q: q / 4), st.integers(0, 10 ** 6)),
                   min_size=0, max_size=25)


@SETTINGS
@given(rows=samples, w1=st.sampled_from([60, 300, 900]), extra=st.sampled_from([0, 60, 3600]))
def test_wider_window_never_lowers_active_procs(spark, rows, w1, extra):
    data = [(f"h{h}", 1000.0 + o, pid, "n", "u", cpu, rss) for h, pid, o, cpu, rss in rows]
    df = spark.createDataFrame(data, "host string, ts double, pid bigint, name string, "
                                     "user_name string, cpu_percent double, mem_rss bigint")
    narrow = reports.summary(scope(df, 1000.0, w1)).first().active_procs
    wide = reports.summary(scope(df, 1000.0, w1 + extra)).first().active_procs
    assert wide >= narrow


@SETTINGS
@given(rows=samples, parts=st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    data = [(f"h{h}", 1000.0 + o, pid, f"n{pid % 2}", "u", cpu, rss)
            for h, pid, o, cpu, rss in rows]
    df = spark.createDataFrame(data, "host string, ts double, pid bigint, name string, "
                                     "user_name string, cpu_percent double, mem_rss bigint")
    a = reports.group_stats(scope(df, 1000.0, 900)).collect()
    b = reports.group_stats(scope(df.repartition(parts), 1000.0, 900)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
