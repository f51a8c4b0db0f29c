import random
from collections import Counter
from itertools import pairwise

import pytest

from clickledger.operators import absorption, joins
from clickledger.operators.absorption import DenseMarkovChain, pay_chances
from clickledger.operators.components import find_connected_components
from clickledger.schemas import LONG, schema
from clickledger.sources.folders import materialize
from tests.support import make_df, values
from tests.test_plans import get_physical_plan


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = list(range(200))
    random.Random(5).shuffle(path_nodes)
    star_edges = [(1_500, leaf) for leaf in range(1_000, 1_300)]
    cycle_edges = [
        (2_000, 2_001),
        (2_001, 2_002),
        (2_002, 2_000),
        (2_001, 2_000),
        (3_000, 3_000),
    ]
    edges = [
        dict(a=a, b=b) for a, b in [*pairwise(path_nodes), *star_edges, *cycle_edges]
    ]
    assert values(
        find_connected_components(make_df(spark, schema(a=LONG, b=LONG), edges))
    ) == [
        *((node, 0) for node in range(1, 200)),
        *((node, 1_000) for node in [*range(1_001, 1_300), 1_500]),
        (2_001, 2_000),
        (2_002, 2_000),
    ]


def test_distributed_solver_matches_dense_solver(spark):
    rng = random.Random(6)
    transition_counts = Counter()
    for _ in range(300):
        path = [f"s{rng.randrange(40)}" for _ in range(rng.randint(1, 4))]
        paid = rng.random() < 0.4
        transition_counts.update(
            (*transition, paid) for transition in pairwise([*path, None])
        )
    # Simulate a shared login that cycles 10,000 times between two states no other user visits.
    transition_counts.update(
        {("x", "y", True): 10_000, ("y", "x", True): 10_000, ("x", "s1", True): 1}
    )
    transitions_df = spark.createDataFrame(
        [(*transition, n) for transition, n in transition_counts.items()],
        "state string, next string, paid boolean, n long",
    )
    chain = DenseMarkovChain(transitions_df)
    expected = dict(zip(chain.states, chain.pay_chances()))
    assert expected["y"] == pytest.approx(expected["s1"])
    assert dict(values(pay_chances(transitions_df))) == pytest.approx(
        expected, abs=1e-7
    )


@pytest.mark.parametrize(
    "limit, is_shuffled", [(joins.MAX_BROADCAST_BYTES, False), (0, True)]
)
def test_transitions_are_shuffled_only_if_states_exceed_broadcast_limit(
    spark, no_broadcast, monkeypatch, limit, is_shuffled
):
    plans = []
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(
        absorption,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    transitions_df = spark.createDataFrame(
        [
            ("a", "b", False, 1),
            ("a", None, True, 1),
            ("b", "a", False, 1),
            ("b", None, False, 1),
        ],
        "state string, next string, paid boolean, n long",
    )
    assert dict(values(pay_chances(transitions_df))) == pytest.approx(
        {"a": 2 / 3, "b": 1 / 3}
    )
    assert {"hashpartitioning(_rows_next" in plan for plan in plans[1:]} == {
        is_shuffled
    }
