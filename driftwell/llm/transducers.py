"""Finite-state transducers for byte-level BPE: encoding bytes to token ids, and decoding token ids to text."""

import math
from collections.abc import Mapping, Sequence

import numpy as np

MAX_TRANSITIONS = 400_000
REPLACEMENT = "\ufffd"

# Well-formed UTF-8 (RFC 3629): the sequence length for each lead byte, and the leads that restrict the second byte.
SEQUENCE_LENGTH = {
    lead: length
    for length, leads in enumerate(
        [range(0x80), range(0xC2, 0xE0), range(0xE0, 0xF0), range(0xF0, 0xF5)], start=1
    )
    for lead in leads
}
CONTINUATION = range(0x80, 0xC0)
SECOND_BYTE = {
    b"\xe0": range(0xA0, 0xC0),
    b"\xed": range(0x80, 0xA0),
    b"\xf0": range(0x90, 0xC0),
    b"\xf4": range(0x80, 0x90),
}

Tokens = tuple[int, ...]
START = 0


class MergeTransducer:
    """Streaming BPE encoder that reads byte by byte and emits each token as soon as no later byte can change it.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to itself (Berglund,
    Martens and van der Merwe, 2024). The merges therefore define a nondeterministic transducer that reads a token's
    bytes, chooses a token boundary, and continues with any compatible token. This class determinises it lazily.

    A state is the set of active candidate tokenisations, each with its pending tokens and the prefix of its current
    token. A transition emits the leading tokens common to all candidates. Lookahead depends on the vocabulary rather
    than the text, so encoding time is linear in the input length. At ``max_transitions`` the transition table is
    cleared and rebuilt, which bounds memory without affecting results.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._histories: dict[int, list[tuple[bytes, bytes, float]]] = {}
        self._forget()

    def _forget(self) -> None:
        # State ids are multiples of 256, so state + byte uniquely identifies a transition.
        self._transitions: dict[int, tuple[Tokens, int]] = {}
        self._numbers: dict[tuple, int] = {}
        self._guesses: list[tuple[tuple[Tokens, ...], tuple[bytes, ...]]] = []
        self._spelling_steps: dict[tuple, tuple] = {}
        # Intern tuples, since many states and transitions contain identical ones.
        self._tuples: dict[tuple, tuple] = {}
        self._number(((),), (b"",))

    def _number(self, pending: tuple[Tokens, ...], prefixes: tuple[bytes, ...]) -> int:
        candidates = (pending, prefixes)
        next_state_id = len(self._guesses) << 8
        state_id = self._numbers.setdefault(candidates, next_state_id)
        if state_id == next_state_id:
            self._guesses.append(candidates)
        return state_id

    def encode(self, piece: bytes) -> list[int]:
        """Encode one match of the split pattern. A piece that is in the vocabulary always encodes to that one token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, state = [], START
        for byte in piece:
            emitted, state = self._transitions.get(state + byte) or self.transition(
                state, byte
            )
            ids += emitted
        ids += self.flush(state)
        return ids

    def flush(self, state: int) -> Tokens:
        """Return the tokens to emit at end of input: the pending tokens of the only candidate at a token boundary."""
        return self._guesses[state >> 8][0][-1]

    def transition(self, state: int, byte: int) -> tuple[Tokens, int]:
        """Compute and cache a transition, returning its emitted tokens and next state. May invalidate earlier states."""
        pending, prefixes = self._guesses[state >> 8]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state = self._number(pending, prefixes)
        continuing, completed, prefixes = self._spelling_steps.get(
            (prefixes, byte)
        ) or self._spell(prefixes, byte)
        active = [pending[candidate] for candidate in continuing]
        # Exactly one candidate validly ends a token here, so the last one needs no check.
        for candidate, token in completed:
            if token == completed[-1][1] or self._may_follow(pending[candidate], token):
                active.append((*pending[candidate], token))
                break
        common_tokens, last = min(active), max(active)
        while last[: len(common_tokens)] != common_tokens:
            common_tokens = common_tokens[:-1]
        next_pending = [tokens[len(common_tokens) :] for tokens in active]
        next_state = self._number(
            tuple(map(self._tuples.setdefault, next_pending, next_pending)), prefixes
        )
        step = self._transitions[state + byte] = (
            self._tuples.setdefault(common_tokens, common_tokens),
            next_state,
        )
        return step

    def _spell(self, prefixes: tuple[bytes, ...], byte: int) -> tuple:
        """Append a byte to each prefix. Return the continuing candidates, completed tokens and next prefixes."""
        extended = [prefix + bytes((byte,)) for prefix in prefixes]
        continuing = tuple(
            candidate
            for candidate, prefix in enumerate(extended)
            if prefix in self._prefixes
        )
        completed = tuple(
            (candidate, self._ranks[prefix])
            for candidate, prefix in enumerate(extended)
            if prefix in self._ranks
        )
        parts = (
            continuing,
            completed,
            (*(extended[candidate] for candidate in continuing), b""),
        )
        step = self._spelling_steps[prefixes, byte] = tuple(
            map(self._tuples.setdefault, parts, parts)
        )
        return step

    def _history(self, token: int) -> list[tuple[bytes, bytes, float]]:
        """Return the merge history of a token's bytes: the first part, last part and next merge rank at each step."""
        if token not in self._histories:
            parts = [bytes((byte,)) for byte in self._spelling[token]]
            steps = []
            while not steps or steps[-1][2] < math.inf:
                ranks = [
                    *(
                        self._ranks.get(left + right, math.inf)
                        for left, right in zip(parts, parts[1:])
                    ),
                    math.inf,
                ]
                merge_idx = ranks.index(min(ranks))
                steps.append((parts[0], parts[-1], ranks[merge_idx]))
                parts[merge_idx : merge_idx + 2] = [
                    b"".join(parts[merge_idx : merge_idx + 2])
                ]
            self._histories[token] = steps
        return self._histories[token]

    def _may_follow(self, tokens: Tokens, token: int) -> bool:
        """Return whether merges produce ``token`` without first crossing its boundary with the last of ``tokens``."""
        right_history = self._history(token)
        if right_history[-1][0] != self._spelling[token]:
            return False
        if not tokens:
            return True
        left_history = self._history(tokens[-1])
        i = 0
        j = 0
        while True:
            (_, left_part, left_rank), (right_part, _, right_rank) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self._ranks.get(left_part + right_part, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)


def utf8_step(buffer: bytes, byte: int) -> tuple[str, bytes]:
    """Advance the UTF-8 decoder by one byte. Return the decoded text and the bytes of any incomplete character."""
    text = ""
    if buffer and byte not in SECOND_BYTE.get(buffer, CONTINUATION):
        text, buffer = REPLACEMENT, b""
    buffer += bytes([byte])
    if buffer[0] not in SEQUENCE_LENGTH:
        return text + REPLACEMENT, b""
    return (
        (text + buffer.decode(), b"")
        if len(buffer) == SEQUENCE_LENGTH[buffer[0]]
        else (text, buffer)
    )


class StreamDecoder:
    """Incremental decoder from token ids to text that buffers a partial character until a later token completes it.

    Invalid bytes and unknown ids become U+FFFD. Most tokens start and end on character boundaries and are decoded from
    a lookup table. Byte-by-byte decoding is used only around the remaining tokens.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        # The extra entry is a sentinel for all out-of-vocabulary ids.
        self._spelling = [REPLACEMENT.encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            self._spelling[rank] = token
        self._texts = np.array(
            [token.decode(errors="ignore") for token in self._spelling], object
        )
        self._partial = np.array(
            [text.encode() != token for text, token in zip(self._texts, self._spelling)]
        )
        self._held = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode the next ids and return the characters they complete."""
        ids = np.minimum(
            np.asarray(ids, np.int64).view(np.uint64), len(self._spelling) - 1
        )
        parts = self._texts.take(ids).tolist()
        buffer = self._held
        position = 0
        for start in [0, *np.flatnonzero(self._partial.take(ids)).tolist()]:
            position = max(position, start)
            while position < len(ids) and (buffer or position == start):
                parts[position] = ""
                for byte in self._spelling[ids[position]]:
                    characters, buffer = utf8_step(buffer, byte)
                    parts[position] += characters
                position += 1
        self._held = buffer
        return "".join(parts)

    def finish(self) -> str:
        """End the stream and reset the decoder, returning U+FFFD if a partial character was buffered."""
        buffer, self._held = self._held, b""
        return REPLACEMENT if buffer else ""
