"""Detect and redact credentials using regex rules and formats inferred from known credentials.

The rules match values assigned to sensitive names, cloud access keys and long hexadecimal strings.
One automaton per credential kind is inferred from labelled credentials, which may be the rule
matches themselves. Long tokens, and tokens whose length and part count fit a kind's examples, are
then scored by the likelihood ratio of that format against ordinary words or uniform noise. This
detects keys that appear in the text without a variable name.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.llm import automata
from stakewatch.operators.lineage import cached

SAMPLE_ROWS = 1_000
MAX_KINDS = 100
# Minimum log-likelihood ratio for a token to be reported.
THRESHOLD = 8.0
PLACEHOLDER = "[REDACTED]"
RULE_KINDS = ("assign", "access", "hex")
INFERRED_KIND = "format"

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 12
_STANDALONE_RULES = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
# A text that does not match this pattern cannot match any rule.
_PREFILTER_PATTERN = "|".join(
    ["[:=]", *(rule.pattern for rule in _STANDALONE_RULES.values())]
)
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
# Dots and equals signs may belong to a credential or to the surrounding text, so tokens are split
# on them and each part boundary is a candidate credential boundary.
_TOKEN_PART_PATTERN = re.compile(r"[A-Za-z0-9+/_-]++(?:={1,2}(?![A-Za-z0-9]))?")
# Tokens of at least this length are scored even by formats whose examples are all longer.
_LONG_TOKEN_LENGTH = 16
_MAX_EXAMPLE_LENGTH = 256
_UNIFORM_LOG_PROB = -math.log(len(automata.ALPHABET))

_SPANS_SCHEMA = "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT, score DOUBLE>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


class Span(NamedTuple):
    """A finding with code point offsets (end exclusive) and an optional log-likelihood ratio."""

    kind: str
    start: int
    end: int
    score: float | None = None


class CredentialFormats(NamedTuple):
    """One automaton per credential kind, plus a background automaton for long ordinary words.

    ``shapes`` maps each kind to the minimum length and maximum part count of its candidates.
    """

    credentials: dict[str, automata.Automaton]
    words: automata.Automaton
    shapes: dict[str, tuple[int, int]]

    def score(self, token: str, kinds: Iterable[str] | None = None) -> float | None:
        """Return the log-likelihood ratio of the best match in ``kinds`` against words or noise."""
        kinds = list(self.credentials if kinds is None else kinds)
        if not kinds:
            return None
        best = max(
            automata.log_likelihood(self.credentials[kind], token) for kind in kinds
        )
        return best - max(
            automata.log_likelihood(self.words, token),
            (len(token) + 1) * _UNIFORM_LOG_PROB,
        )

    def kinds_for(self, length: int, is_multipart: bool) -> Iterator[str]:
        """Yield the kinds whose shape allows a single-part or multipart token of this length."""
        for kind, (min_length, max_parts) in self.shapes.items():
            if length >= min_length and (max_parts > 1 or not is_multipart):
                yield kind


def _infer_shape(examples: list[str]) -> tuple[int, int]:
    part_counts = (len(_TOKEN_PART_PATTERN.findall(example)) for example in examples)
    return min(_LONG_TOKEN_LENGTH, *map(len, examples)), max(1, *part_counts)


def _build_token_pattern(shapes: Iterable[tuple[int, int]] = ()) -> str:
    """Build a regex for tokens long enough to match a standalone rule or one of ``shapes``."""
    min_length = min((length for length, _ in shapes), default=_LONG_TOKEN_LENGTH)
    return f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{min_length},}}+"


def find_rule_spans(text: str, tokens: Iterable[re.Match]) -> list[Span]:
    """Return all rule matches. Access keys and hex strings are only matched within ``tokens``."""
    assignments = _ASSIGNMENT.finditer(text) if "=" in text or ":" in text else ()
    spans = [
        Span("assign", *m.span())
        for m in assignments
        if len(m[1]) >= _MIN_ASSIGNED_LENGTH
    ]
    for token in tokens:
        for kind, rule in _STANDALONE_RULES.items():
            spans += [
                Span(kind, *match.span())
                for match in rule.finditer(text, *token.span())
            ]
    return spans


def _credential_slice(text: str, span: Span) -> slice:
    """Return the slice containing a span's credential. For assignments, this is only the value."""
    assignment = span.kind == "assign" and _ASSIGNMENT.fullmatch(
        text, span.start, span.end
    )
    return slice(assignment.start(1) if assignment else span.start, span.end)


def _find_inferred_spans(
    token: re.Match, formats: CredentialFormats, threshold: float
) -> list[Span]:
    """Find the leftmost-longest runs of token parts that score at least ``threshold``."""

    def match_candidate(start: int, end: int, is_multipart: bool) -> list[Span]:
        score = formats.score(
            token.string[start:end], formats.kinds_for(end - start, is_multipart)
        )
        return (
            []
            if score is None or score < threshold
            else [Span(INFERRED_KIND, start, end, score)]
        )

    parts = [
        part.span()
        for part in _TOKEN_PART_PATTERN.finditer(token.string, *token.span())
    ]
    max_parts = max(part_count for _, part_count in formats.shapes.values())
    spans, covered_parts = [], 0
    for first, (start, _) in enumerate(parts):
        last_indices = set(
            range(max(first, covered_parts), min(first + max_parts, len(parts)))
        )
        for last in sorted(
            last_indices if first else {*last_indices, len(parts) - 1}, reverse=True
        ):
            if matches := match_candidate(start, parts[last][1], last > first):
                spans += matches
                covered_parts = last + 1
                break
    if spans or parts == [token.span()]:
        return spans
    # Leading or trailing separators may be part of the format, so try the whole token.
    return match_candidate(*token.span(), len(parts) > 1)


def find_spans(
    text: str, formats: CredentialFormats, threshold: float = THRESHOLD
) -> list[Span]:
    """Return findings sorted by start and kind, omitting tokens inside a rule-matched value."""
    tokens = list(re.finditer(_build_token_pattern(formats.shapes.values()), text))
    rule_slices = {
        span: _credential_slice(text, span) for span in find_rule_spans(text, tokens)
    }
    spans = [
        span._replace(score=formats.score(text[bounds]))
        for span, bounds in rule_slices.items()
    ]
    sorted_slices = sorted(rule_slices.values())
    starts = np.array([bounds.start for bounds in sorted_slices])
    running_max_end = np.maximum.accumulate(
        [0, *(bounds.stop for bounds in sorted_slices)]
    )
    for token in tokens if formats.credentials else ():
        for span in _find_inferred_spans(token, formats, threshold):
            if running_max_end[starts.searchsorted(span.start, "right")] < span.end:
                spans.append(span)
    return sorted(spans, key=lambda span: span.start)


def extract_rule_credentials(documents: DataFrame) -> DataFrame:
    """Extract ``kind, value`` for each rule match, as training data when there are no labels."""

    def extract_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            if rows := [
                {"kind": span.kind, "value": text[_credential_slice(text, span)]}
                for text in texts.filter(
                    pc.match_substring_regex(texts, _PREFILTER_PATTERN)
                ).to_pylist()
                for span in find_rule_spans(
                    text, re.finditer(_build_token_pattern(), text)
                )
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    return documents.select("text").mapInArrow(
        extract_matches, "kind STRING, value STRING"
    )


def _sample_examples(values: DataFrame, sample_rows: int) -> dict[str, list[str]]:
    """Sample up to ``sample_rows`` distinct values per kind by hash.

    Values are hashed into ``sample_rows`` buckets and one is kept per bucket, so no single task
    has to process every value of a kind.
    """
    is_valid = F.col("value").rlike(
        rf"\A{_TOKEN_CHAR_PATTERN}{{1,{_MAX_EXAMPLE_LENGTH}}}\z"
    )
    sample = (
        values.filter(is_valid & F.col("kind").isNotNull())
        .groupBy("kind", F.pmod(F.hash("value"), sample_rows))
        .agg(F.min_by("value", F.xxhash64("value")))
    )
    examples = defaultdict(list)
    for kind, _, value in sample.take(MAX_KINDS * sample_rows + 1):
        examples[kind].append(value)
    if len(examples) > MAX_KINDS:
        raise ValueError(f"Credentials may be of {MAX_KINDS} kinds at most.")
    return examples


def fit_formats(
    documents: DataFrame,
    credentials: DataFrame | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> CredentialFormats:
    """Infer formats from ``credentials`` (``kind, value``), or from rule matches if omitted.

    Each automaton is fitted on at most ``sample_rows`` distinct examples of up to 256 characters.
    The background word model uses tokens from ``documents`` that contain no digits and are not
    known credentials. The automata contain statistics of real secrets, so treat them as secret too.
    """
    labelled = (
        extract_rule_credentials(documents) if credentials is None else credentials
    )
    with cached(labelled.select("kind", "value").dropna()) as known_credentials:
        examples_by_kind = _sample_examples(known_credentials, sample_rows)
        shapes = {
            kind: _infer_shape(examples) for kind, examples in examples_by_kind.items()
        }
        tokens = documents.select(
            F.lit("word"),
            F.explode(
                F.regexp_extract_all(
                    "text", F.lit(_build_token_pattern(shapes.values())), 0
                )
            ),
        ).toDF("kind", "value")
        sampled_words = _sample_examples(
            tokens.filter("value NOT RLIKE '[0-9]'"), sample_rows
        ).get("word", [])
        overlap = (
            known_credentials.select("value")
            .filter(F.col("value").isin(sampled_words))
            .distinct()
        )
        words = set(sampled_words) - {row.value for row in overlap.collect()}
    automata_by_kind = {
        kind: automata.infer_automaton(examples)
        for kind, examples in examples_by_kind.items()
    }
    return CredentialFormats(automata_by_kind, automata.infer_automaton(words), shapes)


def scan_secrets(
    documents: DataFrame, formats: CredentialFormats, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind, start, end, score`` of every finding in the text.

    Rule matches have kind ``assign``, ``access`` or ``hex`` and are reported regardless of score.
    An assignment span covers both the name and the value, but only the value is scored. Other
    tokens are reported as ``format`` if they score at least ``threshold``. A format scores tokens
    of at least 16 characters (or the length of its shortest example, if shorter), and matches
    across dots and equals signs if its examples contain them. Findings with the same start are
    ordered by kind, as listed above. Scores are null if there are no formats.

    Null and empty texts have no findings. Results depend only on the text, so ids may be null and
    duplicate rows get the same findings. Empty input returns no rows. No shuffle is required. An
    existing ``secrets`` column is overwritten, and all other columns pass through.
    """
    broadcast_formats = documents.sparkSession.sparkContext.broadcast(tuple(formats))

    @F.arrow_udf(_SPANS_SCHEMA)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        local_formats = CredentialFormats(*broadcast_formats.value)
        spans = [
            find_spans(text.as_py() or "", local_formats, threshold) for text in texts
        ]
        return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))

    return documents.withColumn("secrets", find_spans_udf("text"))


def redact(text: str, spans: Iterable[Span], placeholder: str = PLACEHOLDER) -> str:
    """Replace each credential in ``spans`` with ``placeholder``, merging overlapping ranges."""
    pieces, cursor = [], 0
    for bounds in sorted(_credential_slice(text, span) for span in spans):
        if bounds.start >= cursor:
            pieces += [text[cursor : bounds.start], placeholder]
        cursor = max(cursor, bounds.stop)
    return "".join(pieces) + text[cursor:]


def redact_secrets(
    documents: DataFrame,
    formats: CredentialFormats,
    threshold: float = THRESHOLD,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Redact the credentials that :func:`scan_secrets` detects in the ``text`` column.

    All rows are kept and null texts stay null. For assignments, only the value is redacted.
    """
    broadcast_formats = documents.sparkSession.sparkContext.broadcast(tuple(formats))

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        local_formats = CredentialFormats(*broadcast_formats.value)
        redacted_texts = (
            text
            and redact(text, find_spans(text, local_formats, threshold), placeholder)
            for text in (scalar.as_py() for scalar in texts)
        )
        return pa.array(redacted_texts, pa.string())

    return documents.withColumn("text", redact_udf("text"))
