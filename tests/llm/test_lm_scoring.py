import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from driftwell.llm import queries
from driftwell.llm.backoff_automaton import PRIOR_GROWTH, PRIOR_WEIGHT
from driftwell.llm.lm_scoring import score_documents
from tests.helpers import assert_rows, records, table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text

TRAINING_FLAG_SCHEMA = "doc_id long, text string, learn boolean"
BEGIN, END = object(), object()


class ReferenceModel:
    """Reference n-gram model that applies the production smoothing recursively over in-memory counts."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.contexts = Counter()
        for history, word in (ngram for text in texts for ngram in self.events(text)):
            for start in range(len(history) + 1):
                self.counts[history[start:], word] += 1
                self.contexts[history[start:]] += 1
        self.vocabulary = [word for history, word in self.counts if not history]

    def events(self, text):
        tokens = [BEGIN, *(text or "").encode().lower().split(), END]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, word):
        count = self.counts[history, word]
        total = self.contexts[history]
        if not history:
            return (count + 1) / (total + len(self.vocabulary) + 1)
        backoff_prob = self.probability(history[1:], word)
        prior = PRIOR_WEIGHT * total**PRIOR_GROWTH
        return (
            (count + prior * backoff_prob) / (total + prior) if total else backoff_prob
        )

    def figures(self, text):
        ngrams = self.events(text)
        unigram_score = math.fsum(
            math.log10(self.probability((), word)) for _, word in ngrams
        )
        score = math.fsum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(self.counts[(), word] > 0 for _, word in ngrams),
            self.contexts[()],
            unigram_score,
            score,
        )


def test_scores_match_reference_model_and_beat_unigram_baseline(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    held_out_ids = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    model = ReferenceModel([text for i, text in rows if i not in held_out_ids], 3)
    result = queries.document_log_probabilities(spark, sample_dir)
    assert_rows(
        result, [(i, i in held_out_ids, *model.figures(text)) for i, text in rows]
    )
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in records(result.filter("held_out"))
        )
        > 0
    )


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel(["a b c a b", "b c", "", "a a a"], 3)
    for history, _ in model.events("a b c unknown b a a"):
        assert sum(
            model.probability(history, word) for word in [*model.vocabulary, b"?"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_handles_edge_case_rows_with_small_block_size(spark, order):
    rows = [(i, generate_text(i * 7 % 400, i % 50, "ab"), i % 3 > 0) for i in range(80)]
    rows += [
        (i, text, is_training)
        for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
        for is_training in (True, None)
    ]
    rows += [(None, EDGE_CASE_TEXTS[-1], True), (None, "many words. never seen", False)]
    model = ReferenceModel(
        [text for _, text, is_training in rows if is_training], order
    )
    result = score_documents(
        create_df(spark, rows, TRAINING_FLAG_SCHEMA, ["score", "block"]),
        col("learn"),
        order,
        block_bytes=3_000,
    )
    assert_rows(
        result,
        [(i, bool(is_training), *model.figures(text)) for i, text, is_training in rows],
    )


def test_handles_empty_training_set_null_text_and_empty_input(spark):
    assert_rows(
        score_documents(create_df(spark, [(1, "a b")]), lit(False)),
        [(1, False, 3, 0, 0, 0.0, 0.0)],
    )
    assert_rows(
        score_documents(create_df(spark, [(1, None)]), lit(True)),
        [(1, True, *ReferenceModel([""], 3).figures(""))],
    )
    assert_rows(score_documents(create_df(spark, []), lit(True)), [])
