"""Connected components without tables that every step sends through the driver."""

from segmint.llm import components as module


def test_steps_do_not_broadcast(spark, monkeypatch):
    plans, write = [], module.stored

    def stored(df, name):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(module, "stored", stored)
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 9)] + [(20, 21), (30, 30)], "a long, b long")
    found = {r.node: r.root for r in module.components(edges, "test-links").collect()}
    assert found == {**dict.fromkeys(range(2, 10), 1), 21: 20}
    assert len(plans) > 2
    assert not any("Broadcast" in plan for plan in plans)
