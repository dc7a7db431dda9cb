import random
import re
from collections import defaultdict

import pytest

from driftwell.llm import bloom, decontamination, frames, queries
from driftwell.llm.decontamination import (
    SpacedSeeds,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.helpers import assert_rows, settings, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    NO_AQE_CONF,
    create_df,
    largest_task_share,
    generate_text,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_overlaps(rows, items):
    """Yield (doc_id, contaminated), checking every document-item alignment for 10 matches in a 13-word window."""
    inverted_index = defaultdict(list)
    for item_id, text in items:
        for item_pos, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
            inverted_index[word].append((item_id, item_pos))
    for doc_id, text in rows:
        matches = defaultdict(list)
        for doc_pos, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
            for item_id, item_pos in inverted_index[word]:
                matches[item_id, doc_pos - item_pos].append(doc_pos)
        yield doc_id, any(
            last - first < 13
            for positions in matches.values()
            for first, last in zip(positions, positions[9:])
        )


def test_contamination_flags_match_brute_force(spark, sample_dir):
    rows, items = (
        [tuple(row.values())[:2] for row in table(sample_dir, name)]
        for name in ("documents", "benchmark")
    )
    expected = list(brute_force_overlaps(rows, items))
    assert 0 < sum(flag for _, flag in expected) < len(rows) / 10
    assert_rows(
        queries.contaminated_documents(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "limits",
    [
        [],
        [(bloom, "MAX_WORDS", 1)],
        [(decontamination, "SEEDS_PER_SCAN", 400), (frames, "MAX_BROADCAST_BYTES", 0)],
    ],
    ids=["usual", "full_filter", "large_benchmark"],
)
def test_detects_passages_with_substitutions_despite_bloom_filter_false_positives(
    spark, monkeypatch, limits
):
    for limit in limits:
        monkeypatch.setattr(*limit)
    rng = random.Random(8)
    items = [(i, generate_text(30, i)) for i in range(10)]
    rows = []
    for i in range(400):
        passage = rng.choice(items)[1].split()[rng.randrange(15) :][
            : rng.randint(8, 20)
        ]
        # Deliberately corrupt the benchmark passage with random word substitutions.
        passage = [word if rng.random() > 0.25 else "changed" for word in passage]
        rows.append(
            (
                i,
                " ".join(
                    generate_words(rng.randrange(4), 100 + i)
                    + passage
                    + generate_words(rng.randrange(4), 900 + i)
                ),
            )
        )
    expected = list(brute_force_overlaps(rows, items))
    assert 100 < sum(flag for _, flag in expected) < 300
    result = contamination_report(
        create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert_rows(result.select("doc_id", "contaminated"), expected)


def test_find_overlaps_ignores_case_and_punctuation(spark):
    item_words = generate_words(25, 1)
    text = (
        generate_text(100_000, 2)
        + " "
        + ",\n".join(item_words[:9] + ["other"] + item_words[10:]).upper()
        + "!"
    )
    result = find_overlaps(
        create_df(spark, [(1, text)]),
        create_df(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA),
    )
    assert_rows(
        result.select("key.id", "item_id", "start", "end"), [(1, 7, 100_000, 100_025)]
    )


def test_handles_edge_case_rows_in_documents_and_benchmark(spark, scaled_out):
    item = generate_text(20, 1)
    short_item = generate_text(8, 2)
    items = create_df(
        spark,
        [
            (1, item),
            (1, item),
            (None, short_item),
            (3, None),
            (4, ""),
            (5, "two words"),
        ],
        ITEMS_SCHEMA,
        ["key"],
    )
    contaminated_rows = [(3, item), (3, item), (None, f"x {short_item} y")]
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, short_item[4:])]
    docs = create_df(
        spark, contaminated_rows + clean_rows, clashing=["key", "contaminated"]
    )
    expected_flagged = [
        (3, True, 1, 1, 20),
        (3, True, 1, 1, 20),
        (None, True, 1, None, 8),
    ]
    assert_rows(
        contamination_report(docs, items),
        expected_flagged + [(i, False, 0, None, 0) for i, _ in clean_rows],
    )
    assert_rows(
        drop_contaminated(docs, items), [(*row, "extra", "extra") for row in clean_rows]
    )


def test_hot_seed_does_not_cause_skew_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    # Only the shortest mask fits into seven words, so all hits have the same seed.
    texts = create_df(
        spark, [(i, generate_text(7, 1)) for i in range(800)], "key long, text string"
    )
    scheme = SpacedSeeds()
    with settings(spark, NO_AQE_CONF):
        item_seeds = frames.checkpoint_and_release(
            decontamination._extract_seeds(texts.filter("key = 0"), scheme).select(
                "seed"
            )
        )
        hits = decontamination._hits(texts, item_seeds, scheme)
        assert hits.count() == 800 and largest_task_share(hits) < 0.6


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(20, 1))]
    assert_rows(
        drop_contaminated(create_df(spark, rows), create_df(spark, [], ITEMS_SCHEMA)),
        rows,
    )
    assert_rows(
        contamination_report(
            create_df(spark, []), create_df(spark, rows, ITEMS_SCHEMA)
        ),
        [],
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=SpacedSeeds().masks[:-1])
