"""Compare the graph jobs with brute-force implementations on the archives and on adversarial graphs."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mailframe.graph import (
    brokers,
    communities,
    components,
    cores,
    network,
    overlap,
    pagerank,
    reach,
    shortest_paths,
    threads,
)
from mailframe.plans import contacts, replies
from tests.support import (
    assert_rows_equal,
    max_operator_output_rows,
    read_table,
    collect_dicts,
    settings,
    query_duckdb,
    collect_sorted_tuples,
)

DELIVERIES_SQL = """
    SELECT DISTINCT email_id, from_person_id AS src, person_id AS dst
    FROM emails JOIN email_recipients USING (email_id) WHERE from_person_id <> person_id
"""


@pytest.fixture
def weights(data_dir):
    return Counter(
        (row["src"], row["dst"]) for row in query_duckdb(data_dir, DELIVERIES_SQL)
    )


def build_adjacency(pairs):
    neighbours = defaultdict(set)
    for src, dst in pairs:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return neighbours


def make_edges_df(spark, pairs):
    return spark.createDataFrame(
        [(*pair, 1) for pair in pairs], "src long, dst long, weight long"
    )


def shortest_path_lengths(neighbours, source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def expected_components(pairs, key="node"):
    neighbours = build_adjacency(pairs)
    component_by_node = {}
    for node in neighbours:
        if node not in component_by_node:
            members = shortest_path_lengths(neighbours, node)
            component_by_node.update(
                dict.fromkeys(
                    members,
                    {"component_id": min(members), "component_size": len(members)},
                )
            )
    return [{key: node, **component} for node, component in component_by_node.items()]


def expected_cores(pairs, key="node"):
    remaining = build_adjacency(pairs)
    rows = []
    core = 0
    degrees = {node: len(neighbours) for node, neighbours in remaining.items()}
    while remaining:
        node = min(remaining, key=lambda node: len(remaining[node]))
        core = max(core, len(remaining[node]))
        rows.append({key: node, "degree": degrees[node], "core": core})
        for neighbour in remaining.pop(node):
            remaining[neighbour].remove(node)
    return rows


def expected_roots(parents):
    roots = {}
    for start in parents:
        path = [start]
        while path[-1] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        root = (
            min(path[path.index(parents[path[-1]]) :])
            if path[-1] in parents
            else path[-1]
        )
        roots[start] = (root, path.index(root))
    return roots


def exact_pagerank(weights):
    index = {node: i for i, node in enumerate(build_adjacency(weights))}
    weight_matrix = np.zeros((len(index), len(index)))
    for (src, dst), weight in weights.items():
        weight_matrix[index[dst], index[src]] = weight
    weight_matrix[:, weight_matrix.sum(0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weight_matrix / weight_matrix.sum(0),
        np.full(len(index), 0.15 / len(index)),
    )
    return dict(zip(index, scores))


def exact_betweenness(pairs):
    neighbours = build_adjacency(pairs)
    nodes, n_nodes = list(neighbours), len(neighbours)
    adjacency_matrix = np.array(
        [[other in neighbours[node] for other in nodes] for node in nodes], float
    )
    hops = np.where(np.eye(n_nodes), 0, np.nan)
    path_counts = np.eye(n_nodes)
    frontier = np.eye(n_nodes)
    for length in range(1, n_nodes):
        frontier = (frontier @ adjacency_matrix) * np.isnan(hops)
        hops[frontier > 0], path_counts = length, path_counts + frontier
        if not frontier.any():
            break
    scores = {}
    for index, node in enumerate(nodes):
        paths_via_node = np.outer(path_counts[index], path_counts[index]) * (
            np.add.outer(hops[index], hops[index]) == hops
        )
        paths_via_node[index, :] = paths_via_node[:, index] = 0
        scores[node] = (paths_via_node / np.maximum(path_counts, 1)).sum() / (
            (n_nodes - 1) * (n_nodes - 2)
        )
    return scores


def compute_modularity(community, weights):
    total_weight = sum(weights.values())
    strength = Counter()
    for pair, weight in weights.items():
        for node in pair:
            strength[community[node]] += weight
    internal_weight = sum(
        weight
        for (src, dst), weight in weights.items()
        if community[src] == community[dst]
    )
    return internal_weight / total_weight - sum(
        (value / 2 / total_weight) ** 2 for value in strength.values()
    )


def test_contact_components(spark, data_dir, weights):
    assert_rows_equal(
        contacts.contact_components(spark, data_dir),
        expected_components(weights, "person_id"),
    )


def test_components_of_long_chains_and_hub_with_small_blocks(spark, as_if_large):
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**40), 2**40), 3000)
    pairs = [(nodes[index], nodes[index + 1]) for index in range(2000) if index % 700]
    pairs += [(nodes[2500], node) for node in nodes[2400:]]
    rng.shuffle(pairs)
    assert_rows_equal(
        components.connected_components(make_edges_df(spark, pairs), block_edges=100),
        expected_components(pairs),
    )


def test_contact_cores(spark, data_dir, weights):
    assert_rows_equal(
        contacts.contact_cores(spark, data_dir), expected_cores(weights, "person_id")
    )


@pytest.mark.parametrize("block_links", [70, 1000, 1_000_000])
def test_core_numbers_of_random_graphs_are_independent_of_block_size(
    spark, block_links
):
    rng = random.Random(2)
    pairs = {(node, node + 1) for node in range(-16, 0)}
    for start in range(0, 800, 40):
        pairs |= {
            tuple(sorted(rng.sample(range(start, start + 40), 2)))
            for _ in range(rng.randrange(40, 200))
        }
    assert_rows_equal(
        cores.compute_core_numbers(
            network.symmetrize_edges(make_edges_df(spark, pairs)), block_links
        ),
        expected_cores(pairs),
    )


def test_person_pagerank(spark, data_dir, weights):
    scores = dict(collect_sorted_tuples(contacts.person_pagerank(spark, data_dir)))
    assert scores == pytest.approx(exact_pagerank(weights), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_pagerank_of_star_cycle_and_chain(spark):
    pairs = [pair for leaf in range(1, 40) for pair in ((0, leaf), (leaf, 0))]
    pairs += [(100 + step, 100 + (step + 1) % 7) for step in range(7)] + [
        (node, node + 1) for node in range(70, 100)
    ]
    scores = dict(collect_sorted_tuples(pagerank.pagerank(make_edges_df(spark, pairs))))
    assert scores == pytest.approx(exact_pagerank(Counter(pairs)), rel=0.01)


def test_broker_scores(spark, data_dir, weights):
    scores = dict(collect_sorted_tuples(contacts.broker_scores(spark, data_dir)))
    exact = exact_betweenness(weights)
    assert scores == pytest.approx(
        exact, abs=0.05 if len(exact) > brokers.compute_pivot_count(0.05) else 1e-6
    )
    assert sum(scores.values()) == pytest.approx(sum(exact.values()), rel=0.15)
    assert all(scores[node] == 0 for node, value in exact.items() if value == 0)


@pytest.mark.parametrize(
    "pairs", [[(1, 2)], [(1, 2), (3, 4)], [(1, 2), (2, 3), (1, 3)]]
)
def test_betweenness_is_zero_in_trivial_or_complete_graphs(spark, pairs):
    scores_df = brokers.betweenness(
        network.symmetrize_edges(make_edges_df(spark, pairs))
    )
    assert dict(collect_sorted_tuples(scores_df)) == dict.fromkeys(
        build_adjacency(pairs), 0
    )


def test_betweenness_is_exact_for_star_among_many_isolated_edges(spark):
    pairs = [(node, node + 1) for node in range(100, 6100, 2)] + [
        (0, leaf) for leaf in range(1, 20)
    ]
    scores_df = brokers.betweenness(
        network.symmetrize_edges(make_edges_df(spark, pairs))
    ).filter("betweenness > 0")
    assert collect_sorted_tuples(scores_df) == [
        (0, pytest.approx(19 * 18 / (6019 * 6018)))
    ]


def test_betweenness_of_tree_much_larger_than_pivot_sample(spark):
    rng, n_nodes = random.Random(8), 5000
    parents = {node: rng.randrange(math.ceil(node / 80)) for node in range(1, n_nodes)}
    subtree_sizes = Counter(range(n_nodes))
    branch_sizes = defaultdict(list)
    for node, parent in reversed(parents.items()):
        subtree_sizes[parent] += subtree_sizes[node]
        branch_sizes[parent].append(subtree_sizes[node])
        branch_sizes[node].append(n_nodes - subtree_sizes[node])
    exact = {
        node: sum(n * (n_nodes - 1 - n) for n in sizes) / (n_nodes - 1) / (n_nodes - 2)
        for node, sizes in branch_sizes.items()
    }
    scores = dict(
        collect_sorted_tuples(
            brokers.betweenness(
                network.symmetrize_edges(make_edges_df(spark, parents.items()))
            )
        )
    )
    assert scores == pytest.approx(exact, abs=0.05)
    assert sum(scores.values()) == pytest.approx(sum(exact.values()), rel=0.15)


def test_betweenness_accounts_for_single_leaf_attached_to_large_clique(spark):
    clique_df = (
        spark.range(800 * 800)
        .selectExpr("id DIV 800 AS src", "id % 800 AS dst")
        .filter("src != dst")
    )
    edges_df = clique_df.union(spark.sql("VALUES (5L, 800L), (800L, 5L)"))
    assert collect_sorted_tuples(
        brokers.betweenness(edges_df).filter("betweenness > 0")
    ) == [(5, pytest.approx(2 / 800, rel=0.01))]


def test_betweenness_of_dense_core_with_short_tails(spark):
    rng = random.Random(9)
    pairs = [
        (src, dst) for src in range(130) for dst in range(src) if rng.random() < 0.98
    ]
    for start, length in [(200, 1), (210, 2), (220, 4)]:
        pairs += zip(
            [rng.randrange(130), *range(start, start + length)],
            range(start, start + length),
        )
    exact = exact_betweenness(pairs)
    # With this per-node error tolerance, uniform sampling would select only 24 of the nodes.
    scores = dict(
        collect_sorted_tuples(
            brokers.betweenness(
                network.symmetrize_edges(make_edges_df(spark, pairs)), max_error=0.2
            )
        )
    )
    assert scores == pytest.approx(exact, abs=0.01)
    assert sum(scores.values()) == pytest.approx(sum(exact.values()), rel=0.05)


def test_betweenness_batches_pivots_into_one_row_per_edge_and_depth(spark):
    rng, n_nodes = random.Random(10), 1000
    pairs = {(0, node) for node in range(1, n_nodes)}
    pairs |= {tuple(sorted(rng.sample(range(n_nodes), 2))) for _ in range(5 * n_nodes)}
    edges_df = network.symmetrize_edges(make_edges_df(spark, pairs))
    # The hub puts every node at one of three depths from any pivot.
    assert max_operator_output_rows(
        spark, lambda: brokers.betweenness(edges_df).collect()
    ) <= 3 * 2 * len(pairs)


def test_betweenness_is_exact_across_pivot_batches_blocks_and_split_hubs(
    spark, monkeypatch
):
    for name, size in {
        "_MOST_WORDS": 1,
        "_BLOCK_NODES": 20,
        "_PART_LINKS": 4,
        "_STEPS_AT_ONCE": 7,
    }.items():
        monkeypatch.setattr(shortest_paths, name, size)
    rng = random.Random(11)
    nodes = rng.sample(range(-(2**61), 2**61), 160)
    pairs = [(nodes[0], node) for node in nodes[1:100]] + [
        rng.sample(nodes[:155], 2) for _ in range(400)
    ]
    pairs += zip(nodes[155:], nodes[156:])
    # These tolerances produce several strata, in which every node is a pivot.
    scores_df = brokers.betweenness(
        network.symmetrize_edges(make_edges_df(spark, pairs)),
        max_error=0.2,
        max_sum_error=0.001,
    )
    assert dict(collect_sorted_tuples(scores_df)) == pytest.approx(
        exact_betweenness(pairs), abs=1e-12
    )


def test_hop_distances_traverse_long_chain_and_write_one_row_per_hop(spark):
    hops_df = reach.compute_hop_distances(
        spark.range(25, numPartitions=1).selectExpr("id AS src", "id + 1 AS dst"), 0
    )
    assert collect_sorted_tuples(hops_df) == [
        (node, node, node - 1 if node else None) for node in range(26)
    ]
    assert spark.read.parquet(*hops_df.inputFiles()).count() == 26


def test_thread_reading_list(spark, data_dir):
    reply_edges = query_duckdb(
        data_dir,
        """SELECT r.email_id, min(p.email_id) AS parent FROM emails r
           JOIN emails p ON p.message_id = regexp_extract(r.in_reply_to, '<[^<>]+>') GROUP BY 1 ORDER BY 1 DESC""",
    )
    words = {
        row["email_id"]: row["body"].replace(">", " ").split()
        for row in read_table(data_dir, "emails")
    }
    covered_by = {}
    for reply, parent in map(dict.values, reply_edges):
        reply_words, parent_words = words[reply], words[parent]
        if 0 < len(parent_words) < len(reply_words) and any(
            reply_words[i : i + len(parent_words)] == parent_words
            for i in range(len(reply_words))
        ):
            covered_by[parent] = reply
    representatives = {email: email for email in words} | {
        email: root for email, (root, _) in expected_roots(covered_by).items()
    }
    represented_counts = Counter(representatives.values())
    expected = sorted(
        (
            email,
            covered_by.get(email),
            representatives[email],
            represented_counts[email],
        )
        for email in words
    )
    assert (
        collect_sorted_tuples(replies.thread_reading_list(spark, data_dir)) == expected
    )


def test_contact_distance(spark, data_dir, weights):
    sender_counts = Counter(
        row["from_person_id"] for row in read_table(data_dir, "emails")
    )
    source = min(
        sender_counts.keys() - {None},
        key=lambda person: (-sender_counts[person], person),
    )
    successors = defaultdict(set)
    for src, dst in weights:
        successors[src].add(dst)
    hops = shortest_path_lengths(successors, source)
    expected = [
        {
            "person_id": person,
            "hops": distance,
            "via_person_id": min(
                (
                    via
                    for via in hops
                    if hops[via] == distance - 1 and person in successors[via]
                ),
                default=None,
            ),
        }
        for person, distance in hops.items()
    ]
    assert_rows_equal(contacts.contact_distance(spark, data_dir), expected)


def test_keyword_spread(spark, data_dir):
    matches = [
        row
        for row in read_table(data_dir, "emails")
        if row["sent_utc"] and row["from_person_id"] is not None
        if "contract" in f"{row['subject']} {row['body']}".lower()
    ]
    sender_counts = Counter(row["from_person_id"] for row in matches)
    recipients_by_email = defaultdict(set)
    for row in read_table(data_dir, "email_recipients"):
        recipients_by_email[row["email_id"]].add(row["person_id"])
    source = min(sender_counts, key=lambda person: (-sender_counts[person], person))
    reached = {}
    for email in sorted(matches, key=lambda row: (row["sent_utc"], row["email_id"])):
        sender = email["from_person_id"]
        sent_at = email["sent_utc"]
        if sender == source or (
            sender in reached and reached[sender]["reached_at"] < sent_at
        ):
            for person in recipients_by_email[email["email_id"]] - {source}:
                reached.setdefault(
                    person,
                    {
                        "person_id": person,
                        "reached_at": sent_at,
                        "via_email_id": email["email_id"],
                    },
                )
    assert len(reached) > 5
    assert_rows_equal(contacts.keyword_spread(spark, data_dir), reached.values())


def test_contact_communities(spark, data_dir, weights):
    rows = collect_dicts(contacts.contact_communities(spark, data_dir))
    component = {
        row["node"]: row["component_id"] for row in expected_components(weights)
    }
    community = {row["person_id"]: row["community_id"] for row in rows}
    sizes = Counter(community.values())
    assert len(rows) == len(community) and community.keys() == component.keys()
    for row in rows:
        community_id = row["community_id"]
        assert community[community_id] == community_id <= row["person_id"]
        assert (
            component[community_id] == component[row["person_id"]]
            and row["community_size"] == sizes[community_id]
        )

    assert compute_modularity(community, weights) > (0.45 if len(rows) >= 300 else 0)


def test_communities_recover_planted_cliques_regardless_of_partitioning(spark):
    cliques = [range(start, start + 8) for start in range(0, 40, 10)]
    pairs = [
        (src, dst)
        for clique in cliques
        for src in clique
        for dst in clique
        if src < dst
    ] + [(0, 10), (11, 20)]
    edges_df = network.symmetrize_edges(make_edges_df(spark, pairs))
    expected = [(node, clique[0], 8) for clique in cliques for node in clique]
    assert collect_sorted_tuples(communities.detect_communities(edges_df)) == expected
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            collect_sorted_tuples(
                communities.detect_communities(edges_df.repartition(5))
            )
            == expected
        )


def test_two_hubs_do_not_merge_planted_communities(spark):
    rng, weights = random.Random(6), Counter()
    for _ in range(30_000):
        community_start = 10 * rng.randrange(1, 300)
        endpoints = [
            hub if rng.random() < 1 / 3 else community_start + offset
            for hub, offset in enumerate(rng.sample(range(10), 2))
        ]
        weights[tuple(endpoints)] += 1
    edges_df = spark.createDataFrame(
        [(*pair, weight) for pair, weight in weights.items()],
        "src long, dst long, weight long",
    )
    detected = {
        node: community
        for node, community, _ in collect_sorted_tuples(
            communities.detect_communities(network.symmetrize_edges(edges_df))
        )
    }
    assert compute_modularity(detected, weights) > 0.95 * compute_modularity(
        {node: node // 10 for node in detected}, weights
    )


def test_reply_threads(spark, data_dir):
    reply_edges = query_duckdb(
        data_dir,
        """SELECT r.email_id, p.email_id AS parent FROM emails r
           JOIN emails p ON p.message_id = regexp_extract(r.in_reply_to, '<[^<>]+>') AND p.email_id <> r.email_id""",
    )
    roots = {
        row["email_id"]: (row["email_id"], 0) for row in read_table(data_dir, "emails")
    }
    roots |= expected_roots({row["email_id"]: row["parent"] for row in reply_edges})
    sizes = Counter(root for root, _ in roots.values())
    expected = sorted(
        (email, root, depth, sizes[root]) for email, (root, depth) in roots.items()
    )
    assert collect_sorted_tuples(replies.reply_threads(spark, data_dir)) == expected


def test_find_roots_handles_deep_chains_and_cycles_of_varying_length(spark):
    node_ids = iter(random.Random(3).sample(range(10_000), 2000))
    parents = {}
    for length, cycle_length in [(600, 0), (2, 2), (40, 4), (64, 64), (150, 37)]:
        chain = [next(node_ids) for _ in range(length)]
        parents.update(zip(chain, chain[1:] + chain[length - cycle_length :][:1]))
    roots_df = threads.find_roots(
        spark.createDataFrame(list(parents.items()), "node long, parent long")
    )
    assert collect_sorted_tuples(roots_df) == sorted(
        (node, *root_and_depth)
        for node, root_and_depth in expected_roots(parents).items()
        if root_and_depth[1]
    )


def test_reference_groups(spark, data_dir):
    email_tokens = query_duckdb(
        data_dir,
        """SELECT email_id, unnest([message_id] || regexp_extract_all(in_reply_to, '<[^<>]+>')
                                   || regexp_extract_all(msg_references, '<[^<>]+>')) AS token FROM emails""",
    )
    neighbours = build_adjacency(
        (row["email_id"], row["token"]) for row in email_tokens
    )
    expected = []
    for email in sorted({row["email_id"] for row in email_tokens}):
        members = [
            node
            for node in shortest_path_lengths(neighbours, email)
            if isinstance(node, int)
        ]
        expected.append((email, min(members), len(members)))
    assert collect_sorted_tuples(replies.reference_groups(spark, data_dir)) == expected


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_co_recipients_with_recipient_lists_spanning_many_tiles(
    spark, awkward_dir, min_shared
):
    emails_by_person = defaultdict(set)
    for row in read_table(awkward_dir, "email_recipients"):
        emails_by_person[row["person_id"]].add(row["email_id"])
    expected = [
        {
            "person_a": a,
            "person_b": b,
            "n_shared": n_shared,
            "jaccard": n_shared / len(emails_by_person[a] | emails_by_person[b]),
        }
        for a in emails_by_person
        for b in emails_by_person
        if a < b
        and (n_shared := len(emails_by_person[a] & emails_by_person[b])) >= min_shared
    ]
    recipients_df = spark.read.parquet(f"{awkward_dir}/email_recipients.parquet")
    assert_rows_equal(
        overlap.find_co_recipients(recipients_df, min_shared, tile=4), expected
    )


def test_two_mass_emails_generate_no_candidate_pairs(spark):
    n_persons = 200_000
    recipients_df = spark.range(n_persons).selectExpr(
        "id AS person_id", "explode(array(-1, -2, id DIV 2)) AS email_id"
    )
    assert (
        overlap.find_co_recipients(recipients_df).count()
        == n_persons / 2
        < math.comb(n_persons, 2) / 100_000
    )


@pytest.mark.parametrize(
    "job",
    [
        contacts.contact_components,
        contacts.contact_cores,
        contacts.contact_communities,
        contacts.contact_distance,
        contacts.person_pagerank,
        contacts.broker_scores,
        contacts.keyword_spread,
        replies.reply_threads,
        replies.reference_groups,
        replies.thread_reading_list,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
