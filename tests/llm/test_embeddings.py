"""Near embeddings against all cosines."""

import numpy as np

from jacquard.llm import embeddings


def test_links_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BUCKET", 40)
    monkeypatch.setattr(embeddings, "BLOCK", 60)
    draw = np.random.default_rng(2)
    base = draw.standard_normal((300, 24))
    near = base[:1] + 0.12 * draw.standard_normal((150, 24))
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(np.concatenate((base, near, near[:20] * 3)))]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 24, 1), (n + 2, [float("nan")] * 24, 1), (n + 3, rows[0][1], None),
             (n + 4, [None] * 24, 1), (n + 5, [], 1), (n + 6, rows[0][1][:5], 0), (n + 7, rows[0][1], 0)]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    got = {r["vec_id"]: r for r in got.collect()}
    assert len(got) == len(rows)
    sound = [r for r in rows if r[0] < n or r[0] == n + 7]
    x = np.array([r[1] for r in sound])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in sound])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    reach = linked.copy()
    while (more := reach @ linked).sum() > reach.sum():
        reach = more
    for i, r in enumerate(sound):
        row = got[r[0]]
        assert row["n_links"] == linked[i].sum() - 1
        assert row["component_id"] == sound[int(reach[i].argmax())][0]
        assert row["kept"] == (row["component_id"] == r[0])
    assert all(got[n + i]["n_links"] == 0 and got[n + i]["kept"] for i in range(7))
