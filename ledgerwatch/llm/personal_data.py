"""Detect and redact PII in Spark SQL using candidate generators and gradient-boosted trees.

The generators in :mod:`span_generators` extract candidate spans. Base spans (email, ip, card,
phone) are accepted if they pass validation. Every other candidate is scored by trees compiled into
the same expression, and accepted if its calibrated probability meets the threshold for its kind.
A corpus is processed in a single scan, with no shuffle and no Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.boosted_trees import (
    Tree,
    fit_calibration,
    fit_trees,
    logistic,
    predict_margins,
)
from ledgerwatch.llm.expressions import let, quote_identifier, prefix_scan
from ledgerwatch.llm.personal_data_examples import generate_synthetic_examples
from ledgerwatch.llm.span_generators import (
    BASE_SPANS,
    CANDIDATE_SPANS,
    FEATURE_ARRAY,
    FEATURES,
    LEARNED_GENERATORS,
    bind_text,
)

UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class Detector:
    """A boosted tree ensemble with calibration parameters and per-kind probability thresholds."""

    trees: Sequence[Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def spans(self) -> str:
        """Return SQL for the PII spans in ``content``, ordered by start, then longest first."""
        margin = " + ".join(tree.sql("features") for tree in self.trees)
        probability = let(
            f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))",
            features=FEATURE_ARRAY,
        )
        threshold_cases = " ".join(
            f"WHEN '{kind}' THEN {p!r}D" for kind, p in self.thresholds.items()
        )

        def with_sort_keys(spans: str, is_base: bool, probability_sql: str) -> str:
            return f"""transform({spans}, span -> struct(
                span.start AS start, -span.end AS shortness, {not is_base} AS learned,
                1 - {probability_sql} AS doubt, span.kind AS kind, span.end AS end))"""

        accepted = f"""filter({with_sort_keys(CANDIDATE_SPANS, False, probability)},
            span -> 1 - span.doubt >= CASE span.kind {threshold_cases} END)"""
        # Drop learned spans that are fully contained in an earlier span, as they are redundant.
        return let(
            """transform(
                filter(ordered, (span, at) ->
                    at = 0 OR NOT span.learned OR span.end > reach[at - 1]),
                span -> struct(span.kind AS kind, span.start AS start, span.end AS end,
                               1 - span.doubt AS probability))""",
            ordered=f"sort_array(concat({with_sort_keys(BASE_SPANS, True, '1D')}, {accepted}))",
            limits="ordered.end",
            reach=prefix_scan("limits", "greatest({}, {})"),
        )


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, counts: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold, starting from 0.5, that achieves ``min_precision``."""
    for threshold in np.arange(50, 100) / 100:
        accepted = counts * (probs >= threshold)
        if accepted.any() and accepted @ labels >= min_precision * accepted.sum():
            return float(threshold)
    return UNREACHABLE_THRESHOLD


def fit_detector(
    labelled_df: DataFrame, min_precision: float = 0.9, max_examples: int = 200_000
) -> Detector:
    """Train a detector on texts labelled with PII ``spans`` (kind, start, end).

    A third of the texts is held out to calibrate the probabilities and tune each kind's threshold
    for ``min_precision``. A kind that cannot reach it is never accepted. Candidates with identical
    features are aggregated into counts first, and ``max_examples`` caps the aggregated rows.
    """
    overlaps = (
        "known.kind = span.kind AND known.start < span.end AND span.start < known.end"
    )
    candidates = bind_text(CANDIDATE_SPANS, "text")
    examples = (
        labelled_df.selectExpr(
            "spans", "xxhash64(text) % 3 = 0 held", f"explode({candidates}) span"
        )
        .selectExpr(
            f"{FEATURE_ARRAY} AS features",
            f"coalesce(exists(spans, known -> {overlaps}), false) AS label",
            "held",
        )
        .groupBy("features", "label", "held")
        .count()
        .orderBy(F.xxhash64("features", "label", "held"))
        .take(max_examples)
    )
    matrix = np.array([[*row[0], *row[1:]] for row in examples], int).reshape(
        -1, len(FEATURES) + 3
    )
    features, (labels, is_holdout, counts) = matrix[:, :-3], matrix[:, -3:].T
    trees = fit_trees(features, labels, counts * (1 - is_holdout))
    margins = predict_margins(trees, features)
    slope, intercept = fit_calibration(margins, labels, counts * is_holdout)
    probs = logistic(slope * margins + intercept)
    thresholds = {
        generator.kind: _select_threshold(
            probs, labels, counts * is_holdout * is_kind, min_precision
        )
        for generator, is_kind in zip(LEARNED_GENERATORS, features.T)
    }
    return Detector(trees, slope, intercept, thresholds)


@lru_cache(1)
def default_detector(spark: SparkSession) -> Detector:
    """Return a detector trained on synthetic sentences, for corpora without labelled spans."""
    return fit_detector(generate_synthetic_examples(spark))


def find_personal_data(
    docs: DataFrame, detector: Detector, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with the kind, start, end and probability of each PII span.

    Offsets are zero-based code points with an exclusive end. Spans may overlap; if two learned
    spans have the same offsets, the more probable one is kept. Null or empty texts have no spans,
    and long texts are not truncated. All rows and columns are preserved, except that an existing
    ``spans`` column is replaced.
    """
    return docs.withColumn(
        "spans", F.expr(bind_text(detector.spans(), quote_identifier(text_col)))
    )


def redact(docs: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """Replace the spans from :func:`find_personal_data` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null, and
    the rows are otherwise unchanged.
    """

    # UTF-32 is fixed-width, so the cost of a substring does not depend on its offset in the text.
    def substring_sql(start: str, end: str) -> str:
        utf32_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {utf32_slice}), 'UTF-32')"

    segment = (
        f"concat({substring_sql('done[at]', 'span.start')}, '[', upper(span.kind), ']')"
    )
    redacted = let(
        f"""concat(
            array_join(transform(found, (span, at) -> IF(span.start < done[at], '', {segment})), ''),
            {substring_sql('done[size(found)]', 'length(content)')})""",
        wide="encode(content, 'UTF-32')",
        limits="array_prepend(found.end, 0)",
        done=prefix_scan("limits", "greatest({}, {})"),
    )
    redacted_or_null = let(
        f"IF(size(found) > 0, {redacted}, NULL)", found=detector.spans()
    )
    return docs.withColumn(
        text_col,
        F.coalesce(
            F.expr(bind_text(redacted_or_null, quote_identifier(text_col))),
            quote_identifier(text_col),
        ),
    )
