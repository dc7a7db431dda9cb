"""Secret detection using regexes for known credential formats and sliding-window Shannon entropy for unknown ones."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from driftwell.llm.batches import with_kernel_columns, sanitize_text

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
Span = tuple[str, int, int]

# Known formats: credential assignments, cloud access key ids, and long hexadecimal strings.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
MIN_ASSIGNED_LENGTH = 12
CANDIDATE_CHARACTERS = "A-Za-z0-9+/_=-"

# High-entropy false positives: UUIDs, numbers, package checksums, placeholders, alphabet or digit sequences,
# and paths, slugs or identifiers made of words.
ALLOW_LIST = (
    r"^(\w+=)?[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9+/_=-]+$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|sample|placeholder|changeme|dummy",
    r"(?i)abcdefgh|0123456789",
    r"^(?!.*[A-Za-z]{20})(?![0-9a-fA-F]+$)([/_=+-]|([A-Z]?[a-z]+|[A-Z]+|[0-9])[0-9]*(?![A-Za-z0-9]))+$",
    r"^[a-z]*([A-Z][a-z]{2,})+$",
)


@dataclass(frozen=True)
class CharacterClass:
    """Entropy detection settings for one character set.

    A run of ``characters`` is flagged if any substring of length ``window`` has an entropy of at least ``min_bits``
    per character.
    """

    name: str
    characters: str
    window: int
    min_bits: float


CHARACTER_CLASSES = (
    CharacterClass("base64", "A-Za-z0-9+/_-", 24, 4.0),
    CharacterClass("base36", "A-Z0-9", 20, 3.7),
    CharacterClass("hex", "0-9a-fA-F", 20, 3.0),
)


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, in bits per character. Each step updates only two counts."""
    n_log_n = [n * math.log2(n) if n else 0.0 for n in range(window_size + 1)]
    counts, total = Counter(), 0.0
    for position, new_char in enumerate(text):
        if position >= window_size:
            old_char = text[position - window_size]
            counts[old_char] -= 1
            total += n_log_n[counts[old_char]] - n_log_n[counts[old_char] + 1]
        counts[new_char] += 1
        total += n_log_n[counts[new_char]] - n_log_n[counts[new_char] - 1]
        if position >= window_size - 1:
            yield (n_log_n[window_size] - total) / window_size


class SecretScanner:
    """Scans text for secrets using precompiled patterns, character classes and an allow-list."""

    def __init__(
        self,
        classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        allow_list: Sequence[str] = ALLOW_LIST,
    ):
        candidate_pattern = (
            f"[{CANDIDATE_CHARACTERS}]{{{min(c.window for c in classes)},}}"
        )
        self._anything = "|".join([*PATTERNS.values(), candidate_pattern])
        self._patterns = {
            kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
        }
        self._candidate = re.compile(candidate_pattern)
        self._classes = [
            (c, re.compile(f"[{c.characters}]{{{c.window},}}")) for c in classes
        ]
        self._allowed = [re.compile(pattern) for pattern in allow_list]

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's secret spans, sorted by start. A linear-time prefilter skips texts that cannot match."""
        candidate_mask = pc.match_substring_regex(texts, self._anything).to_pylist()
        return [
            self._scan(texts[i].as_py()) if has_candidate else []
            for i, has_candidate in enumerate(candidate_mask)
        ]

    def _scan(self, text: str) -> list[Span]:
        spans = [
            (kind, *match.span())
            for kind, pattern in self._patterns.items()
            for match in pattern.finditer(text)
            if kind != "assign" or len(match[1]) >= MIN_ASSIGNED_LENGTH
        ]
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        for kind, start, end in self._random_runs(text):
            if 0 in covered[start:end]:
                spans.append((kind, start, end))
                covered[start:end] = b"\1" * (end - start)
        return sorted(spans, key=lambda span: span[1])

    def _random_runs(self, text: str) -> Iterator[Span]:
        for candidate in self._candidate.finditer(text):
            if any(
                allow_pattern.search(candidate[0]) for allow_pattern in self._allowed
            ):
                continue
            for char_class, pattern in self._classes:
                for match in pattern.finditer(text, *candidate.span()):
                    if any(
                        bits >= char_class.min_bits - 1e-9
                        for bits in window_entropies(match[0], char_class.window)
                    ):
                        yield f"entropy_{char_class.name}", *match.span()


def find_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of (kind, start, end) spans sorted by start. Offsets are in code points, end exclusive.

    Matches of ``PATTERNS`` are always reported, leftmost and non-overlapping within a kind. The entropy scan reports
    each character class run with a high-entropy window as ``entropy_<class>``, unless the enclosing candidate string
    matches the allow-list or other findings already cover the run. Null and empty texts have no findings, texts are
    never truncated, and duplicate rows get identical results. An existing ``secrets`` column is overwritten.
    """
    scanner = scanner or SecretScanner()
    return with_kernel_columns(
        docs,
        sanitize_text(text_col),
        f"secrets {SPANS_TYPE}",
        lambda: lambda texts: [scanner.spans(texts)],
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, position = [], 0
    for _, start, end in spans:
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner | None = None,
    mask: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``redacted`` column containing the text with secrets replaced by ``mask``, or null if none are found.

    Overlapping findings share a single mask. Edge cases are handled as in :func:`find_secrets`.
    """
    scanner = scanner or SecretScanner()

    def kernel(texts: pa.Array) -> list:
        findings = scanner.spans(texts)
        return [
            [
                _mask_spans(texts[i].as_py(), spans, mask) if spans else None
                for i, spans in enumerate(findings)
            ]
        ]

    return with_kernel_columns(
        docs, sanitize_text(text_col), "redacted string", lambda: kernel
    )
