"""Secret detection in text: regex patterns for known credential formats and a CRF tagger for the rest."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, pmod, regexp_instr, substring, xxhash64

from wakeline.llm import crf
from wakeline.llm.secret_examples import inject_secret
from wakeline.llm.secret_features import FEATURE_COUNT, tokenize
from wakeline.llm.steps import text_or_empty
from wakeline.llm.texts import offsets, make_text_udf

# Secret kind -> (regex whose last group captures the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
TAGGED_KIND = "tagged"
MIN_TAGGED_CHARS = 8
EXCERPT_CHARS = 160

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def fit_tagger(docs: DataFrame, num_examples: int = 3000) -> crf.LinearChainCRF:
    """Train the tagger on ``num_examples`` short excerpts of ``docs``, sampled by hash.

    No labels are needed: ``PATTERNS`` matches are labelled as secrets, and a random secret and a hard negative
    are injected into each excerpt. Excerpts are reused if the corpus is small; an empty corpus uses empty text.
    """
    text = text_or_empty()
    sampled_docs = docs.filter(
        pmod(xxhash64(text), lit(max(docs.count(), 1))) < 2 * num_examples
    )
    # Take the excerpt around the first digit, if any, since the hard cases occur near digits.
    excerpt = substring(
        text, greatest(regexp_instr(text, lit("[0-9]")) - 40, lit(1)), EXCERPT_CHARS
    )
    sample = (
        sampled_docs.select(excerpt.alias("excerpt"))
        .distinct()
        .orderBy(xxhash64("excerpt"))
        .limit(num_examples)
    )
    excerpts = [row.excerpt for row in sample.collect()] or [""]
    rng = random.Random(0)
    examples = [
        inject_secret(excerpts[i % len(excerpts)], rng) for i in range(num_examples)
    ]

    tokens = tokenize(pa.array([example for example, _, _ in examples]))
    bounds = offsets(np.bincount(tokens.owners, minlength=num_examples))
    tags = np.full(len(tokens.starts), crf.OUTSIDE)
    for (example, *secret_span), low, high in zip(examples, bounds, bounds[1:]):
        # Label only the value of an assignment as secret; the tagger uses the name as context.
        value_spans = [
            match.span(match.lastindex)
            for kind in PATTERNS
            for match in _matches(example, kind)
        ]
        for span in [*value_spans, secret_span]:
            start, end = low + np.searchsorted(tokens.starts[low:high], span)
            tags[start:end] = [crf.BEGIN, *[crf.INSIDE] * (end - start)][: end - start]
    return crf.train(tokens.features, tags, tokens.line_lengths, FEATURE_COUNT)


def find_secret_spans(text: Column | str, tagger: crf.LinearChainCRF) -> Column:
    """Return secret spans (``kind``, ``start``, exclusive ``end``, in code points), sorted by start and then kind.

    Every ``PATTERNS`` match is included in full, so an assignment's span runs from its keyword to the end
    of its value. Spans predicted by the tagger are added unless a match already covers them.
    """
    return make_text_udf(
        lambda texts: _scan(texts, tagger),
        "array<struct<kind: string, start: long, end: long>>",
    )(text)


def scan_for_secrets(
    docs: DataFrame, tagger: crf.LinearChainCRF | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see ``find_secret_spans``) for each row.

    If no ``tagger`` is given, one is fitted on ``docs``. Texts are never truncated; null and empty texts have
    no spans. Rows are processed independently, so duplicate rows and null ids are preserved. Other columns
    are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", find_secret_spans("text", tagger or fit_tagger(docs)).alias("spans")
    )


def _matches(text: str, kind: str) -> list[re.Match[str]]:
    pattern, min_length = PATTERNS[kind]
    return [
        match
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]


def _scan(texts: pa.Array, tagger: crf.LinearChainCRF) -> pa.Array:
    spans_by_row: list[list[Span]] = [[] for _ in texts]
    for kind, (pattern, _) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            spans_by_row[row] += [
                (kind, *match.span()) for match in _matches(texts[row].as_py(), kind)
            ]

    tokens = tokenize(texts)
    tags = tagger.decode(tokens.features, tokens.line_lengths)
    first_idx = np.flatnonzero(tags == crf.BEGIN)
    last_idx = np.flatnonzero((tags != crf.OUTSIDE) & (np.roll(tags, -1) != crf.INSIDE))
    for row, start, end in zip(
        tokens.owners[first_idx],
        tokens.starts[first_idx].tolist(),
        tokens.ends[last_idx].tolist(),
    ):
        if end - start >= MIN_TAGGED_CHARS:
            spans_by_row[row].append((TAGGED_KIND, start, end))
    return pa.array([_drop_covered_spans(spans) for spans in spans_by_row], _SPANS_TYPE)


def _drop_covered_spans(spans: list[Span]) -> list[Span]:
    filtered_spans, max_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGED_KIND or end > max_end:
            filtered_spans.append((kind, start, end))
        max_end = max(max_end, end)
    return filtered_spans
