import numpy as np
from pyspark.sql import functions as F

from threadmill.functions.vectors import embed_text, trigram_vector
from threadmill.operators import entities as ent


def _brute_force(ids, types, vecs, eps):
    """Reference DBSCAN (min_pts 2) by all pairs and union-find, for small inputs."""
    n = len(ids)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    core = [False] * n
    for i in range(n):
        for j in range(i + 1, n):
            if types[i] != types[j]:
                continue
            cos = round(float(np.dot(vecs[i], vecs[j]) / (np.linalg.norm(vecs[i]) * np.linalg.norm(vecs[j]))), 9)
            if cos >= 1 - eps:
                core[i] = core[j] = True
                parent[find(i)] = find(j)
    groups = {}
    for i in range(n):
        if core[i]:
            groups.setdefault(find(i), []).append(ids[i])
    canon = {i: ids[i] for i in range(n)}
    for members in groups.values():
        for m in members:
            canon[ids.index(m)] = min(members)
    return {ids[i]: canon[i] for i in range(n)}, {ids[i]: core[i] for i in range(n)}


def _entities(spark, n=60, dim=16, seed=3):
    rng = np.random.default_rng(seed)
    centers = rng.standard_normal((6, dim))
    rows, ids, types, vecs = [], [], [], []
    for i in range(n):
        v = centers[i % 6] + 0.35 * rng.standard_normal(dim) if i % 5 else rng.standard_normal(dim)
        if i == 7:
            v = np.zeros(dim)  # a zero vector has no neighbour
        t = "A" if i % 2 else "B"
        eid = f"{t}:e{i:03d}"
        rows.append((eid, t, f"e{i:03d}", [float(x) for x in v.astype(np.float32)]))
        ids.append(eid)
        types.append(t)
        vecs.append(v.astype(np.float32).astype(np.float64))
    # A chain: each link close to the next, the ends far apart.
    base = rng.standard_normal(dim)
    step = rng.standard_normal(dim)
    for k in range(6):
        v = base + 0.25 * k * step
        eid = f"A:chain{k}"
        rows.append((eid, "A", f"chain{k}", [float(x) for x in v.astype(np.float32)]))
        ids.append(eid)
        types.append("A")
        vecs.append(v.astype(np.float32).astype(np.float64))
    df = spark.createDataFrame(rows, "entity_id string, type string, name string, vector array<float>")
    return df, ids, types, vecs


def test_exact_clusters_match_brute_force(spark):
    df, ids, types, vecs = _entities(spark)
    vecs = [np.nan_to_num(v) for v in vecs]
    expected, cores = _brute_force(ids, types, vecs, 0.35)
    got = {r.entity_id: (r.canonical_id, r.is_core) for r in ent.cluster_aliases(df, 0.35).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    assert {k: v[1] for k, v in got.items()} == cores
    assert got["A:chain5"][0] == "A:chain0"


def test_approx_clusters_refine_exact(spark):
    df, *_ = _entities(spark)
    exact = {r.entity_id: r.canonical_id for r in ent.cluster_aliases(df, 0.35).collect()}
    approx = {r.entity_id: r.canonical_id for r in ent.cluster_aliases(df, 0.35, exact=False).collect()}
    for a, ca in approx.items():
        for b, cb in approx.items():
            if ca == cb:
                assert exact[a] == exact[b]
    assert sum(exact[k] == approx[k] for k in exact) >= 0.9 * len(exact)


def test_embed_text_laws(spark):
    df = spark.createDataFrame([("Tidal Fang",), ("tidal fang",), ("",), (None,), ("é",)], "t string")
    out = [r.v for r in df.select(embed_text(F.col("t")).alias("v")).collect()]
    assert out[0] == out[1]
    assert abs(np.linalg.norm(out[0]) - 1) < 1e-6
    assert out[2] is None and out[3] is None and out[4] is not None
    assert np.allclose(trigram_vector("é", 384), trigram_vector("é", 384))
