import random

from tests.llm.corpus import reference_components
from tests.support import assert_rows, make_df
from tripgauge.llm.components import connected_components


def test_connected_components_merges_long_chains_and_stars_across_tasks(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(600), 600)
    chain_edges = list(zip(nodes[:200], nodes[1:201]))
    star_edges = [(nodes[300], leaf) for leaf in nodes[301:500]]
    random_edges = [
        (rng.choice(nodes[500:]), rng.choice(nodes[500:])) for _ in range(60)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges).repartition(4), 150
    )
    roots = map(min, reference_components(600, edges))
    assert_rows(
        result_df, [(node, root) for node, root in enumerate(roots) if node > root]
    )
