import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from driftwell.llm import frames, queries
from driftwell.llm.components import connected_components
from driftwell.llm.simhash import (
    cell_masks,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from driftwell.sources.tables import load_table
from tests.helpers import assert_rows, get_executed_plan, settings, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    NO_AQE_CONF,
    create_df,
    largest_task_share,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, ids):
    fingerprints = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def expected_groups(rows):
    ids = [i for i, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return list(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            find_connected_components(fingerprints, ids),
        )
    )


def test_near_duplicate_groups_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    assert_rows(
        queries.near_duplicate_documents(spark, sample_dir), expected_groups(rows)
    )


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (3, "another text under that id")]
    docs = create_df(
        spark,
        [*rows, (None, "ONE"), (None, "alone")],
        clashing=["fingerprint", "key", "component_id"],
    )
    null_id_rows = [
        (None, f"{reference_fingerprint(text):016x}", group)
        for text, group in (("one", 3), ("alone", None))
    ]
    assert_rows(near_duplicate_groups(docs), expected_groups(rows) + null_id_rows)


def test_empty_input_returns_no_groups(spark):
    assert_rows(near_duplicate_groups(create_df(spark, [])), [])


def test_grouping_matches_brute_force_with_small_tiles_and_many_buckets(
    spark, scaled_out
):
    rng = random.Random(6)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    originals = [rng.getrandbits(64) for _ in range(300)]
    dense_cluster = [flip_bits(originals[0], rng.randint(1, 4)) for _ in range(400)]
    chain = itertools.accumulate([3] * 40, flip_bits, initial=originals[1])
    fingerprints = [
        *originals,
        *(flip_bits(value, rng.randint(2, 4)) for value in originals),
        *dense_cluster,
        *chain,
        0,
        2**64 - 1,
        2**63,
    ]
    rng.shuffle(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    groups = group_fingerprints(
        create_df(spark, list(enumerate(signed)), "key long, fingerprint long"),
        tile_size=4,
    )
    assert_rows(
        groups,
        set(
            zip(
                signed,
                find_connected_components(fingerprints, range(len(fingerprints))),
            )
        ),
    )


def test_large_near_duplicate_group_does_not_cause_skew(spark):
    fingerprints = [
        0,
        *(1 << high | 1 << low for low, high in itertools.combinations(range(40), 2)),
    ]
    with settings(spark, NO_AQE_CONF):
        groups = group_fingerprints(
            create_df(
                spark, list(enumerate(fingerprints)), "key long, fingerprint long"
            )
        )
        assert_rows(groups, [(value, 0) for value in fingerprints])
        assert largest_task_share(groups) < 0.5


@pytest.mark.parametrize("n_fingerprints", [10, 10**5, 10**8, 10**11])
def test_cell_masks_cover_hamming_distance_three_and_bound_bucket_size(n_fingerprints):
    masks = cell_masks(n_fingerprints, 3, 8_192)
    for bits in itertools.combinations([1 << bit for bit in range(64)], 3):
        assert not all(mask & sum(bits) for mask in masks)
    assert len(masks) <= 10 and all(
        n_fingerprints >> mask.bit_count() <= 4 * 8_192 for mask in masks
    )


def test_connected_components_labels_path_and_star_graphs(spark):
    path = random.Random(7).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (5, 5),
        (800, 800),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in [*range(501, 700), 999]
    ]
    assert_rows(
        connected_components(create_df(spark, edges, "a long, b long")), expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, frames.MAX_BROADCAST_BYTES])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, scaled_out, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    text = generate_text(3_000, 1)
    rows = [
        (5, text + " more"),
        (2, text),
        (2, text),
        (9, text.upper()),
        (2, "other"),
        (7, None),
        (8, ""),
        (None, "x"),
    ]
    deduplicated = drop_near_duplicates(create_df(spark, rows, clashing=["key"]))
    assert_rows(
        deduplicated,
        [
            (2, text, "extra"),
            (2, "other", "extra"),
            (7, None, "extra"),
            (None, "x", "extra"),
        ],
    )


def test_deduplication_avoids_shuffling_text_when_duplicates_are_few(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    deduplicated = drop_near_duplicates(load_table(spark, sample_dir, "documents"))
    assert "Exchange hashpartitioning" not in get_executed_plan(deduplicated)
    assert_rows(
        deduplicated.select("doc_id"), {(group,) for *_, group in expected_groups(rows)}
    )
