"""How iterative fits pass over their rows."""

import numpy as np

from cairn.operators import models


def test_deep_forests_keep_the_node_of_each_row(spark):
    rows = [(float(i % 17), float(i % 5), float((i * 7) % 3 == 0)) for i in range(400)]
    df = models.assemble(spark.createDataFrame(rows, "a double, b double, label double"), ["a", "b"]).persist()
    forest = models.classifier("forest", numTrees=5, maxDepth=12)
    assert forest.getCacheNodeIds()
    walked = forest.copy({forest.cacheNodeIds: False})
    kept, again = ([r["probability"].toArray() for r in f.fit(df).transform(df).collect()] for f in (forest, walked))
    assert np.array_equal(kept, again)
