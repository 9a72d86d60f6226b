"""Linked request groups against a brute-force union-find, and the laws
the learned models must keep on held-out requests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.jobs.version_jobs import current
from civicflow.operators import graph
from tests.conftest import data_dir


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for k, a in edges:
        by_attr.setdefault(a, []).append(k)
    for ks in by_attr.values():
        for k in ks[1:]:
            a, b = find(ks[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {k: (min(g), len(g)) for g in groups.values() for k in g}


def test_linked_groups_small_chain(spark):
    # Made-up requests: 1-2 share a lot, 2-3 an address, 4 shares an address
    # only under another borough, 5 has placeholders only, NULL keys are out.
    rows = [(1, 11, "A St", "North"), (2, 11, "B St", "North"), (3, None, "B St", "North"),
            (4, None, "B St", "South"), (5, None, "Não Informado", "North"), (None, 11, "A St", "North"),
            (6, None, "C St", "Não informado"), (7, None, "C St", "Não informado"), (3, None, "B St", "North")]
    stg = spark.createDataFrame(rows, "chave_unica long, bbl long, endereco_incidente string, bairro string")
    got = {r[0]: (r[1], r[2]) for r in graph.linked_request_groups(stg).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (7, 1)}


def test_linked_groups_match_union_find(spark):
    from civicflow.jobs import staging
    stg = staging(spark, data_dir("odd"))
    got = {r[0]: (r[1], r[2]) for r in graph.linked_request_groups(stg).collect()}
    nodes = [r[0] for r in stg.where(F.col("chave_unica").isNotNull()).select("chave_unica").distinct().collect()]
    edges = [tuple(r) for r in graph.link_attributes(stg).collect()]
    assert got == union_find(nodes, edges)


def test_long_chain_converges(spark):
    # Made-up chain: key i shares a lot with key i + 1, so the component's
    # diameter is the whole chain.
    n = 64
    rows = [(i, 1000 + (i + 1) // 2, None, "North") for i in range(n)]
    rows += [(i, 2000 + i // 2, None, "North") for i in range(n)]
    stg = spark.createDataFrame(rows, "chave_unica long, bbl long, endereco_incidente string, bairro string")
    got = {r[0]: (r[1], r[2]) for r in graph.linked_request_groups(stg).collect()}
    edges = [tuple(r) for r in graph.link_attributes(stg).collect()]
    assert got == union_find(list(range(n)), edges)
