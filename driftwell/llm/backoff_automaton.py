"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a context seen in training. Its arcs are the words observed after that context, and its failure arc backs
off by dropping the context's oldest word. For a context ``h`` with backoff context ``h'``,

    P(w | h) = (c(h w) + a(h) P(w | h')) / (c(h) + a(h)),    a(h) = PRIOR_WEIGHT * c(h) ** PRIOR_GROWTH,

so the failure arc has weight a(h) / (c(h) + a(h)). This is Witten-Bell smoothing with the number of distinct successors
estimated from the context count using Heaps' law. The empty context is an add-one smoothed unigram model, with one
extra type for out-of-vocabulary words. Each state's probabilities sum to 1.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from driftwell.llm.characters import GOLDEN, mix64

PRIOR_WEIGHT = 16.0
PRIOR_GROWTH = 0.8
END = 0
ROOT = 0
LANE_LENGTH = 256


@dataclass(frozen=True)
class TokenStream:
    """Documents as indices into a local word hash vocabulary. ``END`` starts the stream and ends each document."""

    vocabulary: np.ndarray
    tokens: np.ndarray

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram end positions and hashes for each length up to ``order``. N-grams never span documents."""
        word_hashes = self.vocabulary.take(self.tokens)
        ends = np.arange(len(word_hashes))
        hashes = word_hashes
        for length in range(1, order + 1):
            yield ends, hashes
            if length < order:
                can_extend = (
                    ends < len(word_hashes) - 1
                    if length == 1
                    else self.tokens[ends] != END
                )
                ends = ends[can_extend] + 1
                hashes = mix64(hashes[can_extend] + GOLDEN) + word_hashes[ends]


class BackoffAutomaton:
    """The subset of the model's states and arcs reachable from one token stream.

    ``counts`` has one array per n-gram length, holding the training counts of the stream's distinct n-grams in order of
    first appearance. Arcs are keyed by ``source_state * n_words + word``.
    """

    def __init__(
        self,
        stream: TokenStream,
        counts: Sequence[np.ndarray],
        n_tokens: int,
        n_types: int,
    ):
        self.order = len(counts)
        self.n_words = len(stream.vocabulary)
        self.word_counts = np.zeros(self.n_words, np.int64)
        self.word_counts[pd.unique(stream.tokens)] = counts[0]
        self.unigram_weights = np.log10(
            (self.word_counts + 1) / (n_tokens + n_types + 1)
        )

        # Each n-gram defines both an arc and its target state, whose id is the arc index plus 1.
        words = np.arange(self.n_words)
        keys = words
        weights = self.unigram_weights
        context_counts = self.word_counts
        targets = np.where((context_counts > 0) & (self.order > 1), words + 1, ROOT)
        failures = np.full(self.n_words, ROOT)
        self.start = targets[END]
        arc_by_position = stream.tokens.astype(np.int64)
        for length, (ends, hashes) in enumerate(stream.ngrams(self.order), start=1):
            if length == 1:
                continue
            codes = pd.factorize(hashes)[0]
            is_observed = counts[length - 1] > 0
            positions = np.empty(len(is_observed), np.int64)
            positions[codes] = ends
            positions = positions[is_observed]
            count = counts[length - 1][is_observed]
            context = arc_by_position[positions - 1]
            suffix = arc_by_position[positions]
            word = stream.tokens[positions]
            prior = self._prior(context_counts[context])
            weight = np.log10(
                (count + prior * 10 ** weights[suffix])
                / (context_counts[context] + prior)
            )
            is_state = (word != END) & (length < self.order)
            target = np.where(
                is_state, len(keys) + 1 + np.arange(len(positions)), targets[suffix]
            )
            arc_by_position[ends] = (len(keys) + np.cumsum(is_observed) - 1)[codes]
            keys = np.append(keys, (context + 1) * self.n_words + word)
            weights = np.append(weights, weight)
            targets = np.append(targets, target)
            if length < self.order:
                context_counts = np.append(context_counts, count)
                failures = np.append(failures, suffix + 1)

        self.arcs = pd.Index(keys)
        self.weights = weights
        self.targets = targets
        prior = self._prior(np.maximum(context_counts, 1))
        self.failures = np.append(ROOT, failures)
        self.failure_weights = np.append(
            0.0, np.log10(prior / (context_counts + prior))
        )

    @staticmethod
    def _prior(context_counts: np.ndarray) -> np.ndarray:
        return PRIOR_WEIGHT * context_counts**PRIOR_GROWTH

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, backing off until an arc matches. Return the next states and log10 weights."""
        arcs = self.arcs.get_indexer(states * self.n_words + words)
        targets = self.targets[arcs]
        weights = self.weights[arcs]
        if len(unmatched := np.flatnonzero(arcs < 0)):
            targets[unmatched], weights[unmatched] = self.step(
                self.failures[states[unmatched]], words[unmatched]
            )
            weights[unmatched] += self.failure_weights[states[unmatched]]
        return targets, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The stream is split into chunks that are processed in lockstep. A state depends only on the last ``order - 1``
        tokens, so replaying that overlap starts each chunk in the previous chunk's final state.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % LANE_LENGTH), constant_values=END
        )
        chunks = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + LANE_LENGTH
        )[::LANE_LENGTH].T
        states = np.full(chunks.shape[1], self.start)
        weights = np.empty(chunks.shape)
        for position, words in enumerate(chunks):
            states, weights[position] = self.step(states, words)
        return weights[overlap:].T.ravel()[: len(tokens)]
