"""Tests for the actor graph and cast similarity, checked against plain Python over the full edge list."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from filmlake.analytics import casts, network
from tests.support import (
    assert_same_rows,
    make_bronze_row,
    make_df,
    collect_sorted_tuples,
)


def make_films_with_casts(cast_lists, ids=None) -> list[dict]:
    crews = (
        ", ".join(f"{actor}, Part" for actor in cast) or None for cast in cast_lists
    )
    return [
        make_bronze_row(seq, str(ids[seq] if ids else seq), crew=crew)
        for seq, crew in enumerate(crews)
    ]


@pytest.fixture(scope="module")
def cast_lists() -> list[list[str]]:
    """Return casts covering a hub, an attached chain, a large cast, small components, isolated actors and duplicates."""
    rng = random.Random(10)
    actors = [f"{initial}{i}" for initial in "aZé星" for i in range(8)]
    core_casts = [rng.sample(actors, 3) + ["Star"] * (i % 3 == 0) for i in range(30)]
    chain = [["a0", "link0"], *([f"link{i}", f"link{i + 1}"] for i in range(4))]
    large_cast = [f"extra{i}" for i in range(69)]
    edge_cases = [
        ["x", "y"],
        ["y", "x"],
        ["y", "z", "y", ""],
        ["Loner"],
        ["Star"],
        [""],
        [],
    ]
    return [
        *core_casts,
        *core_casts[:4],
        *chain,
        large_cast,
        [*large_cast, "Z1"],
        *edge_cases,
    ]


@pytest.fixture(scope="module")
def links(cast_lists) -> dict[str, Counter]:
    weights = {actor: Counter() for cast in cast_lists for actor in cast if actor}
    for cast in cast_lists:
        for src, dst in permutations(set(cast) - {""}, 2):
            weights[src][dst] += 1
    return weights


@pytest.fixture(scope="module")
def bronze(spark, cast_lists):
    return make_df(spark, "bronze_movies", make_films_with_casts(cast_lists))


def reference_hop_distances(links, source: str) -> dict[str, int]:
    hops, queue = {source: 0}, [source]
    for actor in queue:
        for neighbor in links[actor].keys() - hops.keys():
            hops[neighbor] = hops[actor] + 1
            queue.append(neighbor)
    return hops


def test_connected_components_match_reference(bronze, links):
    components = {actor: reference_hop_distances(links, actor) for actor in links}
    expected = sorted(
        (actor, min(component), len(component))
        for actor, component in components.items()
    )
    assert (
        collect_sorted_tuples(
            network.components(bronze), "actor_name", "component", "component_size"
        )
        == expected
    )


def test_long_chain_is_one_component(spark):
    chain = make_films_with_casts([f"{i:03}", f"{i + 1:03}"] for i in range(300))
    components = (
        network.components(make_df(spark, "bronze_movies", chain))
        .drop("actor_name")
        .distinct()
    )
    assert collect_sorted_tuples(components, "component", "component_size") == [
        ("000", 301)
    ]


def test_separation_matches_breadth_first_search(bronze, links):
    hops = reference_hop_distances(links, "Star")

    def get_predecessor(actor):
        return min(
            (
                neighbor
                for neighbor in links[actor]
                if actor in hops and hops[neighbor] < hops[actor]
            ),
            default=None,
        )

    expected = sorted(
        (actor, "Star", hops.get(actor), get_predecessor(actor)) for actor in links
    )
    assert (
        collect_sorted_tuples(
            network.separation(bronze), "actor_name", "source_actor", "hops", "via"
        )
        == expected
    )


def test_influence_matches_weighted_pagerank(bronze, links):
    graph = {actor: neighbors for actor, neighbors in links.items() if neighbors}
    rank = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        rank = {
            actor: 0.15 / len(graph)
            + 0.85
            * sum(
                rank[neighbor] * weight / graph[neighbor].total()
                for neighbor, weight in neighbors.items()
            )
            for actor, neighbors in graph.items()
        }
    expected = [
        {"actor_name": actor, "costars": len(graph[actor]), "influence": rank[actor]}
        for actor in graph
    ]
    assert_same_rows(network.influence(bronze), expected)


@pytest.mark.parametrize(
    "measure", [network.components, network.separation, network.influence]
)
def test_network_measures_are_empty_without_actors(spark, measure):
    assert measure(
        make_df(spark, "bronze_movies", make_films_with_casts([[], [""]]))
    ).isEmpty()


@pytest.mark.parametrize("casts_per_task", [1, 1_000])
def test_costar_pairs_match_reference_with_and_without_hot_key_splitting(
    bronze, links, monkeypatch, casts_per_task
):
    monkeypatch.setattr("filmlake.analytics.pairs.CASTS_PER_TASK", casts_per_task)
    expected = sorted(
        (a, b, film_count)
        for a in links
        for b, film_count in links[a].items()
        if a < b and film_count > 1
    )
    assert (
        collect_sorted_tuples(
            casts.get_costar_pairs(bronze), "actor_a", "actor_b", "shared_ids"
        )
        == expected
    )


def test_large_cast_yields_all_pairs_only_when_shared_by_distinct_film_ids(spark):
    shared_cast, same_id_cast = (
        [f"{prefix}{i}" for i in range(size)]
        for prefix, size in (("extra", 700), ("other", 20_000))
    )
    films = make_films_with_casts(
        [shared_cast, [*shared_cast, "Star"], same_id_cast, same_id_cast[1:]],
        ids=["one", "two", "same", "same"],
    )
    assert (
        casts.get_costar_pairs(make_df(spark, "bronze_movies", films)).count()
        == 700 * 699 // 2
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3)])
def test_similar_casts_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(11)
    cast_sets = [
        set(rng.choices("abcdefghijklmnop", range(16, 0, -1), k=rng.randrange(3, 14)))
        for _ in range(200)
    ]
    cast_sets += cast_sets[:20] * 2
    ids = defaultdict(lambda: rng.choice(["placeholder", rng.random()]))
    bronze = make_df(
        spark,
        "bronze_movies",
        make_films_with_casts(
            cast_sets, {seq: ids[seq] for seq in range(len(cast_sets))}
        ),
    )

    expected = [
        (a, b, len(cast_a & cast_b), len(cast_a & cast_b) / len(cast_a | cast_b))
        for (a, cast_a), (b, cast_b) in combinations(enumerate(cast_sets), 2)
        if ids[a] != ids[b]
        and min(len(cast_a), len(cast_b)) >= 4
        and len(cast_a & cast_b) >= threshold * len(cast_a | cast_b)
    ]
    actual = casts.find_similar_casts(bronze, threshold)
    assert (
        collect_sorted_tuples(actual, "seq_a", "seq_b", "shared_actors", "similarity")
        == expected
    )
