import os

import pytest


@pytest.fixture(scope="session")
def word_bpe() -> str:
    """The JSON of a lower-casing BPE tokenizer with word ends."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture
def shuffled_bytes(spark):
    """Runs a query that the given function builds; returns the bytes of rows that its last job shuffles."""

    def measure(build) -> int:
        adaptive = spark.conf.get("spark.sql.adaptive.enabled")
        threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            query = build()._jdf.queryExecution()
            query.toRdd().count()
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        total, nodes = 0, [query.executedPlan()]
        while nodes:
            node = nodes.pop()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Exchange":
                total += node.metrics().apply("dataSize").value()
        return total

    return measure
