"""Check link families, graph distances and name similarity against brute force. All names and links are synthetic."""

import random
import string
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tests.builders import collect_by_key, token, write_source
from tests.comparison import assert_same_rows
from tokensieve.operators import similarity
from tokensieve.operators.graph import connected_components, find_nearest_sources
from tokensieve.operators.similarity import PAIRS_PER_SIGNATURE, find_similar_pairs
from tokensieve.plans.fraud import blacklist_proximity, link_families
from tokensieve.sources.scratch import materialize


def test_connected_components_on_long_shuffled_chain_and_star(spark):
    nodes = random.Random(0).sample(range(1000), 1000)
    chain, star = nodes[:400], nodes[400:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), leaf) for leaf in star if leaf != max(star)),
    ]
    result = connected_components(
        spark.createDataFrame([sorted(edge) for edge in edges], "low long, high long")
    )
    assert collect_by_key(result, "id", "component") == dict.fromkeys(
        chain, min(chain)
    ) | dict.fromkeys(star, min(star))


@pytest.mark.usefixtures("tiny_slices")
def test_families_and_distances_traverse_shared_placeholder_link(spark, tmp_path):
    hot_key_tokens = [
        token(f"crowd{i:03}", website="https://www.Placeholder.example/")
        for i in range(200)
    ]
    tokens = [
        token("scam-b", token_address="bad", twitter="one"),
        token("scam-a", token_address="bad", img_url="two"),
        token("between", twitter="ONE/", img_url="two", website="three"),
        token("bridge", website="three", twitter="four"),
        token("door", twitter="four", website="placeholder.example"),
        token("other kind", website="one"),
        token("lone scam", token_address="bad"),
    ]
    entry = {"id": 1, "status": "confirmed", "address": "pool", "token_address": "bad"}
    source = write_source(
        tmp_path, token_data=tokens + hot_key_tokens, blacklist=[entry]
    )
    assert collect_by_key(
        blacklist_proximity(spark, source), "id", "hops", "nearest_source"
    ) == {
        **{scam: (0, scam) for scam in ("scam-a", "scam-b", "lone scam")},
        **{
            name: (hops, "scam-a")
            for hops, name in enumerate(("between", "bridge", "door"), 1)
        },
        **{member["id"]: (4, "scam-a") for member in hot_key_tokens},
    }
    families = collect_by_key(
        link_families(spark, source), "id", "family_id", "family_size", "shared_links"
    )
    assert families == {
        member["id"]: ("between", 205, 5) for member in tokens[:5] + hot_key_tokens
    }


@pytest.mark.usefixtures("explained_writes")
def test_graph_traversal_avoids_broadcast_joins(spark, capsys):
    chain = [(link + end, link) for link in range(3) for end in (0, 1)]
    members = materialize(spark.createDataFrame(chain, "id long, link long"))
    result = find_nearest_sources(members, ["link"], spark.range(1))
    assert collect_by_key(result, "id", "hops", "nearest_source") == {
        hops: (hops, 0) for hops in range(4)
    }
    plans = capsys.readouterr().out
    assert "Join" in plans
    assert "Broadcast" not in plans


@pytest.mark.slow
def test_blacklist_proximity_has_no_hop_limit(spark, tmp_path):
    chain = [
        token(
            f"{n:03}",
            token_address=f"{n}",
            twitter=f"{n // 2}",
            website=f"{(n + 1) // 2}",
        )
        for n in range(80)
    ]
    entry = {"id": 1, "status": "confirmed", "address": "pool", "token_address": "0"}
    distances = blacklist_proximity(
        spark, write_source(tmp_path, token_data=chain, blacklist=[entry])
    )
    assert collect_by_key(distances, "id", "hops") == {
        member["id"]: hops for hops, member in enumerate(chain)
    }


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    ("threshold", "crowd_limit"),
    [(0.7, PAIRS_PER_SIGNATURE), (0.7, 0.2), (0.3, 1), (1.0, 0)],
)
def test_similarity_join_matches_brute_force(
    spark, monkeypatch, threshold, crowd_limit
):
    monkeypatch.setattr(
        "tokensieve.operators.similarity.PAIRS_PER_SIGNATURE", crowd_limit
    )
    rng = random.Random(2)
    names = {"aaa", "aaaa", "aaab", "ab", "", "🚀🚀🚀", "🚀🚀🚀🚀"}
    for length in (3, 4, 5, 7, 9, 12, 20, 60, 66, 84, 400):
        letters = rng.choices("abcdefgh犬", k=length)
        for _ in range(25):
            names.add("".join(letters))
            letters.insert(
                rng.choice([0, len(letters), rng.randrange(len(letters))]),
                rng.choice("abcdefgh犬"),
            )
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in names
        if len(name) > 2
    }
    all_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    ]
    result = find_similar_pairs(
        spark.createDataFrame([(name,) for name in names], "name string"), threshold
    )
    assert_same_rows(
        result.select("a.name", "b.name", "similarity").collect(),
        [pair for pair in all_pairs if pair[2] >= threshold],
    )


def test_candidate_pairs_scale_near_linearly_for_names_with_common_words(
    spark, monkeypatch
):
    rng, pair_counts = random.Random(0), []
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 7)))
        for _ in range(41)
    ]
    names = [(" ".join(triple),) for triple in permutations(words, 3)]

    def count_candidate_pairs(entries, threshold):
        num_pairs = count_if("is_smaller") * count_if(~col("is_smaller"))
        pair_counts[-1] += (
            entries.groupBy("signature")
            .agg(num_pairs.alias("pairs"))
            .agg(F.sum("pairs"))
            .first()[0]
            or 0
        )
        return spark.range(0)

    monkeypatch.setattr(similarity, "_verified_pairs", count_candidate_pairs)
    for size in (8000, 32_000):
        pair_counts.append(0)
        find_similar_pairs(
            spark.createDataFrame(rng.sample(names, size), "name string"), 0.7
        )
    assert pair_counts[1] < 4**1.4 * pair_counts[0], pair_counts
