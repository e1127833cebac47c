"""Connected components against a plain search on random graphs."""

import random

from dockflow.llm.components import connected_components


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    edges += [(100 + i, 101 + i) for i in range(30)]                 # a long chain
    edges += [(200, 201 + i) for i in range(20)] + [(5, 5), (200, 201)]  # a star, a loop, a repeated edge
    links = [(a, b) for a, b in edges if a != b]
    root = {n: n for link in links for n in link}
    for _ in range(len(root)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    df = spark.createDataFrame(edges, "a long, b long")
    got = connected_components(df).collect()
    assert {r.node: r.root for r in got} == root and len(got) == len(root)
    assert connected_components(df.limit(0)).collect() == []
