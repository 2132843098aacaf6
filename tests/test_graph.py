"""Graph walks against brute-force Python walks on small made-up graphs."""

import random

from pyspark.sql import functions as F

from revspan.operators.graph import chain_roots
from revspan.plans import identity


def brute_survivors(nodes, edges):
    out = {}
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    for n in nodes:
        dist = {n: 0}
        frontier = [n]
        while frontier:
            nxt = []
            for x in frontier:
                for y in adj.get(x, ()):
                    if y not in dist:
                        dist[y] = dist[x] + 1
                        nxt.append(y)
            frontier = nxt
        cyclic = any(z in reach_plus(z, adj) for z in dist)
        terminals = [z for z in dist if z not in adj]
        if len(terminals) == 1 and not cyclic:
            out[n] = (terminals[0], dist[terminals[0]])
        else:
            out[n] = (None, None)
    return out


def reach_plus(z, adj):
    seen, stack = set(), list(adj.get(z, ()))
    while stack:
        x = stack.pop()
        if x not in seen:
            seen.add(x)
            stack.extend(adj.get(x, ()))
    return seen


def test_merge_closure_matches_brute_force(spark):
    rng = random.Random(3)
    pairs = []
    # chains, a fan-in, an ambiguous id, a cycle and a self-map for every company
    companies = [f"c{i}" for i in range(30)]
    for c in companies:
        pairs.append((c, c))
    for i in range(1, 12):
        pairs.append((companies[i], companies[i - 1]))       # c0 merged into c1, c1 into c2, ... a chain
    for _ in range(25):
        pairs.append((rng.choice(companies), f"old{rng.randrange(15)}"))
    pairs += [("c20", "c21"), ("c21", "c20")]                  # cycle
    pairs += [("c25", "dup"), ("c26", "dup")]                  # ambiguous id
    aliases = spark.createDataFrame(pairs, "canonical_company_id string, alias_id string")
    got = {r.alias_id: (r.surviving_company_id, r.hops)
           for r in identity.company_merge_closure(aliases).collect()}
    edges = {(a, c) for c, a in pairs if a != c}
    expected = brute_survivors({a for _, a in pairs}, edges)
    assert got == expected
    assert got["c0"] == ("c11", 11)
    assert got["dup"] == (None, None)
    assert got["c20"] == (None, None)


def brute_chains(links):
    ids = set(links)
    out = {}
    for n in links:
        seen, x, depth = set(), n, 0
        while True:
            p = links[x]
            if p is None or p not in ids:
                out[n] = (x, depth)
                break
            if x in seen:
                out[n] = (None, None)
                break
            seen.add(x)
            x, depth = p, depth + 1
    return out


def test_chain_roots_match_brute_force(spark):
    links = {"r": None}
    for i in range(1, 70):                      # one long chain, longer than a few doublings
        links[f"n{i}"] = "r" if i == 1 else f"n{i - 1}"
    links.update({"b1": "n5", "b2": "n5", "b3": "b2"})        # branches sharing a root
    links.update({"x": "y", "y": "z", "z": "x", "w": "x"})    # a cycle and a node leading into it
    links.update({"self": "self", "dangling": "nowhere", "empty": ""})
    df = spark.createDataFrame(list(links.items()), "node string, parent string")
    got = {r.node: (r.root, r.depth) for r in chain_roots(df).collect()}
    assert got == brute_chains(links)
    assert got["n69"] == ("r", 69)
    assert got["w"] == (None, None) and got["self"] == (None, None)


def test_renewal_lineage_positions(spark, data_root):
    from revspan import jobs

    tables = str(data_root / "odd")
    got = jobs.renewal_chain_lineage(spark, tables)
    latest = {r.subscription_id: r.renewed_from_subscription_id
              for r in jobs.subscription_upsert(spark, tables).collect()}
    expected = brute_chains(latest)
    rows = {r.subscription_id: (r.root_subscription_id, None if r.chain_position is None else r.chain_position - 1)
            for r in got.collect()}
    assert rows == expected


def test_transitive_owners_follow_the_closure(spark, data_root):
    from revspan import jobs

    tables = str(data_root / "odd")
    owners = jobs.transitive_account_owners(spark, tables)
    assert owners.count() == jobs.clean_accounts(spark, tables).count()
    bad = owners.where(F.col("is_unmapped") != F.col("canonical_company_id").startswith("unmapped_"))
    assert bad.count() == 0
