import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm.components import spanning_edges, with_component_id
from tests.llm.samples import connected_component_labels, create_df
from tests.support.compare import collect_sorted_rows


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_spanning_edges_point_directly_to_smallest_node_in_component(edges):
    nodes, roots = spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = connected_component_labels(range(-20, 21), edges)
    assert dict(zip(nodes, roots)) == {
        n: root for n, root in expected.items() if n != root
    }


def test_labels_components_of_long_chain_and_large_star_graphs(spark, as_if_large):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(100, 300)),
        (100, 300),
    ]
    nodes = create_df(
        spark, "node long, first_id long", [(node, -node) for node in range(302)]
    )
    result = with_component_id(nodes, create_df(spark, "node long, other long", edges))
    expected = connected_component_labels(
        range(-301, 1), [(-src, -dst) for src, dst in edges]
    )
    assert dict(collect_sorted_rows(result, "first_id", "component_id")) == expected
