"""Compare the journey models with brute-force implementations on the edge-case tables."""

from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, permutations

from clickledger.analysis import journeys
from clickledger.functions.labels import CHANNELS
from clickledger.statements import load_statement
from tests.support import assert_same_rows, run_sql, values, write_inputs
from tests.users import make_touch


def load_user_paths(data_dir, get_state):
    """Return each user's ordered states and whether the user converted."""
    by_user = defaultdict(set)
    for row in run_sql(load_statement("journey_touches"), data_dir).to_pylist():
        by_user[row["user_id"], row["paid_at"] is not None].add(
            (row["touched_at"], get_state(row))
        )
    return [
        ([state for _, state in sorted(steps)], paid)
        for (_, paid), steps in by_user.items()
    ]


def compute_conversion_probabilities(paths, removed_state=None):
    """Return conversion probabilities and visit counts by state. The start state is None."""
    transitions = Counter(
        step for path, paid in paths for step in pairwise([None, *path, paid])
    )
    visits = Counter(state for state, _ in transitions.elements())
    probs = {}
    for _ in range(2_000):
        prev_probs = {**probs, True: 1, removed_state: 0}
        probs = Counter()
        for (state, next_state), n in transitions.items():
            probs[state] += n / visits[state] * prev_probs.get(next_state, 0)
    return probs, visits


def test_shapley_values_average_over_all_channel_permutations(spark, odd_dir):
    users = [
        (set(path), paid)
        for path, paid in load_user_paths(odd_dir, lambda row: row["channel"])
    ]

    @cache
    def conversion_rate(coalition):
        outcomes = [paid for channels, paid in users if channels <= coalition]
        return sum(outcomes) / len(outcomes) if outcomes else 0

    orders = list(permutations(CHANNELS))
    contributions = Counter()
    for order in orders:
        for i, channel in enumerate(order):
            contributions[channel] += conversion_rate(
                frozenset(order[: i + 1])
            ) - conversion_rate(frozenset(order[:i]))
    expected = [
        (
            channel,
            sum(channel in channels for channels, _ in users),
            contributions[channel] / len(orders),
        )
        for channel in CHANNELS
    ]
    assert_same_rows(journeys.shapley_attribution(spark, odd_dir).collect(), expected)


def test_removal_effects(spark, odd_dir):
    paths = load_user_paths(odd_dir, lambda row: row["channel"])
    probs, visits = compute_conversion_probabilities(paths)
    effects = {
        channel: 1
        - compute_conversion_probabilities(paths, channel)[0][None] / probs[None]
        for channel in visits
        if channel
    }
    scale = sum(paid for _, paid in paths) / sum(effects.values())
    expected = [
        (channel, effect, effect * scale) for channel, effect in effects.items()
    ]
    assert_same_rows(journeys.markov_attribution(spark, odd_dir).collect(), expected)


def test_removal_effects_are_null_without_conversions(spark, data_path):
    data_dir = write_inputs(data_path, touches=[make_touch(1, touched_at="2018-03-01")])
    assert values(journeys.markov_attribution(spark, data_dir)) == [("cpc", None, None)]


def test_touchpoint_values(spark, odd_dir):
    def get_state(row):
        if row["engine"] is not None and row["campaign_id"] is not None:
            return f"{row['engine']}:{row['campaign_id']}"
        return "UNKNOWN" if row["medium"] is None else row["medium"]

    probs, visits = compute_conversion_probabilities(
        load_user_paths(odd_dir, get_state)
    )
    expected = [
        (state, n, probs[state]) for state, n in visits.items() if state is not None
    ]
    assert_same_rows(journeys.touchpoint_values(spark, odd_dir).collect(), expected)
