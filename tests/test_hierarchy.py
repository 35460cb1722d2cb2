"""Reporting chains checked against a direct walk, including cycles."""

from quarry.operators.hierarchy import chain_tops, subtree_counts


def walk(rows):
    mgr = dict(rows)
    out = {}
    for e in mgr:
        chain, seen, cur = [e], {e}, e
        while True:
            m = mgr[cur]
            if m is None or m not in mgr or m in seen:
                break
            chain.append(m)
            seen.add(m)
            cur = m
        out[e] = chain
    return out


def check(spark, rows):
    df = spark.createDataFrame(rows, "empno bigint, mgr bigint")
    chains = walk(rows)
    got = {r.id: (r.depth, r.top) for r in chain_tops(df, "empno", "mgr").collect()}
    assert got == {e: (len(c) - 1, c[-1]) for e, c in chains.items()}
    direct, below = {}, {}
    for e, m in rows:
        if m is not None and m != e and m in chains:
            direct[m] = direct.get(m, 0) + 1
    for e, c in chains.items():
        for a in c[1:]:
            below[a] = below.get(a, 0) + 1
    got = {r.id: (r.n_direct, r.n_total) for r in subtree_counts(df, "empno", "mgr").collect()}
    assert got == {m: (n, below.get(m, 0)) for m, n in direct.items()}


def test_tree_with_dirty_managers(spark):
    rows = [(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 6), (7, 6), (8, 99), (9, 8), (10, 5)]
    check(spark, rows)


def test_cycles(spark):
    # 11 -> 12 -> 13 -> 11 is a cycle; 14 and 15 drain into it; 20 <-> 21 is a 2-cycle.
    rows = [(11, 12), (12, 13), (13, 11), (14, 11), (15, 14), (16, 15), (20, 21), (21, 20), (22, 21), (1, None), (2, 1)]
    check(spark, rows)


def test_long_chain(spark):
    rows = [(i, i - 1 if i > 0 else None) for i in range(70)] + [(100 + i, 100 + (i + 1) % 9) for i in range(9)]
    check(spark, rows)
