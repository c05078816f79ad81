"""Detect and redact PII using weak supervision, with no labelled examples and no Python on executors.

Detectors propose candidate spans, and regex, gazetteer and context labelers (`pii_labelers`) vote for or
against each, or abstain. Spark counts the vote patterns over the whole corpus; the number of distinct patterns is
bounded by the labelers. From those counts, expectation-maximisation estimates each labeler's reliability, and its
posteriors train a logistic span classifier that is applied as a column expression. The classifier also uses
hashed features of a candidate's shape, words and context. These are trained with the votes masked and applied only
when all labelers abstain, so the model generalises from names in the gazetteers to other names in similar contexts.

Valid matches of the four base patterns are always reported and anchor the estimate as known positives. Each document
is processed within its own row, so no text is shuffled. Offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    count,
    decode,
    encode,
    explode,
    flatten,
    forall,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from mailframe.functions.text import let
from mailframe.llm.logistic import fit_logistic, logit, sigmoid
from mailframe.llm.pii_labelers import (
    DETECTORS,
    KINDS,
    LABELERS,
    FEATURE_SIGNALS,
    Detector,
    Signal,
    build_hashed_features,
    is_valid,
)
from mailframe.llm.tasks import text_or_empty
from mailframe.sources.scratch import discard, materialize_with_metrics

LABELER_NAMES = ("valid", *(labeler.name for labeler in LABELERS))

MAX_TRAINING_SPANS = 50_000

_CONTEXT_CHARACTERS = 48

# Each hashed feature has its own range of slots. Weights are quantised to one byte, with scale 1/16 and zero point 128.
_SLOTS = 1 << 14
_WEIGHT_STEP = 1 / 16
_ZERO_WEIGHT = 128
_SLOT_PENALTY, _SWEEPS = 2.0, 25

# Priors, and their strength expressed as a pseudocount of candidates.
_PRIOR_RELIABILITY = np.array([0.97, *[0.9] * len(LABELERS)])
_PRIOR_POSITIVE_RATE = 0.25
_PRIOR_PSEUDOCOUNT = 20
# Assume every labeler is better than chance, and that a candidate with no positive votes is probably not PII.
_RELIABILITY_RANGE = (0.55, 0.995)
_POSITIVE_RATE_RANGE = (0.15, 0.35)


class SpanModel(NamedTuple):
    """Estimated labeler reliabilities and classifier parameters: a bias per kind, a weight per signal and hash slot."""

    reliabilities: dict[str, float]
    biases: list[float]
    weights: list[float]
    slot_weights: bytes


def fit_span_model(
    docs: DataFrame, max_training_spans: int = MAX_TRAINING_SPANS
) -> SpanModel:
    """Fit the model on all candidates in `text`. With few or no candidates, it stays close to its prior.

    Only the hashed feature weights are fitted on a sample, of at most `max_training_spans` distinct candidates.
    """
    candidates_df = docs.select(
        explode(_extract_candidates(text_or_empty())).alias("found")
    )
    features_df = candidates_df.select(
        "found.kind",
        "found.base",
        "found.signals",
        _get_feature_indices(col("found")).alias("slots"),
    )
    distinct_df, metrics = materialize_with_metrics(
        features_df.groupBy(features_df.columns).count(), rows=count("*")
    )
    patterns = sorted(
        distinct_df.groupBy("kind", "base", "signals")
        .agg(F.sum("count").alias("count"))
        .collect()
    )
    # Filter by hash bucket first; otherwise every partition would send as many rows as the whole sample.
    bucket = pmod(xxhash64(*features_df.columns), max(1, metrics["rows"]))
    sample = (
        distinct_df.filter(bucket < max_training_spans)
        .orderBy(bucket, *features_df.columns)
        .take(max_training_spans)
    )
    discard(distinct_df)
    kinds = np.array([row.kind for row in patterns], int)
    signals = np.array([row.signals for row in patterns], float).reshape(
        -1, len(LABELER_NAMES) + len(FEATURE_SIGNALS)
    )
    counts = np.array([row["count"] for row in patterns], float)
    is_known_positive = np.array([row.base for row in patterns], bool)

    reliabilities, positive_rates, posteriors = estimate_reliabilities(
        signals[:, : len(LABELER_NAMES)], kinds, is_known_positive, counts
    )
    # Use the label model's weights as the prior, so the classifier can also score patterns absent from the corpus.
    prior = np.concatenate(
        [logit(positive_rates), logit(reliabilities), np.zeros(len(FEATURE_SIGNALS))]
    )
    design_matrix = np.hstack([np.eye(len(KINDS))[kinds], signals])
    biases, weights = np.split(
        fit_logistic(design_matrix, posteriors, prior, _PRIOR_PSEUDOCOUNT, counts),
        [len(KINDS)],
    )

    index_by_pattern = {
        (row.kind, row.base, *row.signals): index for index, row in enumerate(patterns)
    }
    sample_indices = [
        index_by_pattern[row.kind, row.base, *row.signals] for row in sample
    ]
    log_odds_without_votes = (
        biases[kinds] + signals[:, len(LABELER_NAMES) :] @ weights[len(LABELER_NAMES) :]
    )
    slot_weights = _fit_hashed_weights(
        np.array([row.slots for row in sample], int),
        log_odds_without_votes[sample_indices],
        posteriors[sample_indices],
    )
    return SpanModel(
        dict(zip(LABELER_NAMES, reliabilities.tolist())),
        biases.tolist(),
        weights.tolist(),
        slot_weights,
    )


def estimate_reliabilities(
    votes: np.ndarray,
    kinds: np.ndarray,
    is_known_positive: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run expectation-maximisation on vote patterns (1, 0 or -1) observed `counts` times.

    Returns each labeler's accuracy when it does not abstain, the positive rate of each kind, and each pattern's
    posterior probability of being PII. Labeler errors are assumed independent. A single vote on a candidate that
    is not a known positive cannot be verified, so it does not count toward that labeler's reliability.
    """
    reliabilities = _PRIOR_RELIABILITY
    positive_rates = np.full(len(KINDS), _PRIOR_POSITIVE_RATE)
    verifiable_counts = counts * (is_known_positive | (np.abs(votes).sum(axis=1) > 1))
    while True:
        posteriors = np.where(
            is_known_positive,
            1.0,
            sigmoid(logit(positive_rates)[kinds] + votes @ logit(reliabilities)),
        )
        correct_votes = (verifiable_counts * posteriors) @ (votes > 0) + (
            verifiable_counts * (1 - posteriors)
        ) @ (votes < 0)
        positive_counts, total_counts = (
            np.bincount(kinds, weights, len(KINDS))
            for weights in (counts * posteriors, counts)
        )
        previous_params = np.concatenate([reliabilities, positive_rates])
        reliabilities = _smooth_rate(
            correct_votes, verifiable_counts @ np.abs(votes), _PRIOR_RELIABILITY
        ).clip(*_RELIABILITY_RANGE)
        positive_rates = _smooth_rate(
            positive_counts, total_counts, _PRIOR_POSITIVE_RATE
        ).clip(*_POSITIVE_RATE_RANGE)
        if np.allclose(
            np.concatenate([reliabilities, positive_rates]),
            previous_params,
            rtol=0,
            atol=1e-7,
        ):
            return reliabilities, positive_rates, posteriors


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace `spans`, an array of (kind, start, end, base) sorted by start, then kind. Other columns are kept.

    Null or empty text has no spans, and long text is searched in full. Base spans of different kinds may overlap;
    a span added by the classifier is dropped if another span contains it.
    """
    return docs.withColumn("spans", _detect_spans(text_or_empty(), model))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span in `text` with a tag such as `[EMAIL]`. Overlapping spans merge under the first span's tag.

    Null texts, texts without PII and all other columns are unchanged.
    """
    text = col("text")

    def replace_spans(inputs: Column) -> Column:
        spans = inputs["spans"]
        max_ends = inputs["reached"]

        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing needs no scan. The decoder strips the byte order mark.
            encoded_slice = substring(inputs["wide"], 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\0\0\xfe\xff"), encoded_slice), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            previous_end = _get_previous_total(max_ends, index)
            tag = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= previous_end,
                concat(slice_text(previous_end, span.start), tag),
            )

        trailing_text = slice_text(array_max(max_ends), length(text))
        return concat(array_join(transform(spans, render_segment), ""), trailing_text)

    def redact_text(spans: Column) -> Column:
        inputs = _record(
            spans=spans,
            reached=_prefix_scan(spans["end"], greatest),
            wide=encode(text, "UTF-32"),
        )
        return when(size(spans) > 0, let(inputs, replace_spans)).otherwise(text)

    return docs.withColumn(
        "text", let(_detect_spans(text_or_empty(), model), redact_text)
    )


def _fit_hashed_weights(
    slots: np.ndarray, log_odds: np.ndarray, targets: np.ndarray
) -> bytes:
    """Fit quantised logistic weights to `targets`, offset by `log_odds`, using clipped Newton steps per feature."""
    weights = np.zeros((len(slots.T), _SLOTS))
    for feature_slots, feature_weights in (
        list(zip(slots.T % _SLOTS, weights)) * _SWEEPS
    ):
        predicted = sigmoid(log_odds)
        gradient = (
            np.bincount(feature_slots, targets - predicted, _SLOTS)
            - _SLOT_PENALTY * feature_weights
        )
        step = (
            gradient
            / (
                np.bincount(feature_slots, predicted * (1 - predicted), _SLOTS)
                + _SLOT_PENALTY
            )
        ).clip(-1, 1)
        feature_weights += step
        log_odds = log_odds + step[feature_slots]
    return (
        (np.rint(weights / _WEIGHT_STEP) + _ZERO_WEIGHT)
        .clip(0, 255)
        .astype(np.uint8)
        .tobytes()
    )


def _smooth_rate(
    successes: np.ndarray, trials: np.ndarray, prior: np.ndarray | float
) -> np.ndarray:
    return (successes + _PRIOR_PSEUDOCOUNT * prior) / (trials + _PRIOR_PSEUDOCOUNT)


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def is_pii(candidate: Column) -> Column:
        terms = zip_with(
            candidate.signals,
            lit(model.weights),
            lambda signal, weight: signal * weight,
        )
        log_odds = aggregate(
            terms, lit(model.biases)[candidate.kind], lambda acc, term: acc + term
        )
        all_abstained = forall(
            F.slice(candidate.signals, 1, len(LABELER_NAMES)), lambda vote: vote == 0
        )
        hashed_score = aggregate(
            _get_feature_indices(candidate),
            lit(0.0),
            lambda acc, slot: acc + get_slot_weight(slot),
        )
        return candidate.base | (
            log_odds + when(all_abstained, hashed_score).otherwise(0) > 0
        )

    def get_slot_weight(slot: Column) -> Column:
        quantised = conv(
            F.hex(substring(lit(model.slot_weights), slot + 1, lit(1))), 16, 10
        )
        return coalesce(quantised.try_cast("int") - _ZERO_WEIGHT, lit(0)) * _WEIGHT_STEP

    def to_longest_first_key(candidate: Column) -> Column:
        return _record(
            start=candidate.start,
            order=-candidate.end,
            added=~candidate.base,
            kind=candidate.kind,
            end=candidate.end,
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _prefix_scan(spans["end"], greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, index: ~span.added
                | (span.end > _get_previous_total(max_ends, index)),
            ),
        )

    def to_start_kind_key(span: Column) -> Column:
        return _record(start=span.start, kind=span.kind, end=span.end, base=~span.added)

    def to_output_span(span: Column) -> Column:
        return _record(
            kind=lit(list(KINDS))[span.kind],
            start=span.start,
            end=span.end,
            base=span.base,
        )

    accepted_spans = sort_array(
        transform(F.filter(_extract_candidates(text), is_pii), to_longest_first_key)
    )
    return transform(
        sort_array(
            transform(let(accepted_spans, drop_nested_spans), to_start_kind_key)
        ),
        to_output_span,
    )


def _extract_candidates(text: Column) -> Column:
    """Return an array of (kind, start, end, base, signals, seen) candidates, where `kind` is an index into `KINDS`."""

    def find_matches(detector: Detector) -> Column:
        def with_gaps(values: Column) -> Column:
            kind = lit(KINDS.index(detector.kind))
            base = lit(detector.base)
            matches = _record(
                kind=kind, base=base, values=values, gaps=split(text, detector.pattern)
            )
            return when(size(values) > 0, matches)

        return let(regexp_extract_all(text, lit(detector.pattern), 0), with_gaps)

    def run_detectors(prefilter: str | None) -> Column:
        results = array(
            *(
                find_matches(detector)
                for detector in DETECTORS
                if detector.needs == prefilter
            )
        )
        return (
            when(text.rlike(prefilter), results).otherwise(array())
            if prefilter
            else results
        )

    prefilters = dict.fromkeys(detector.needs for detector in DETECTORS)
    return flatten(
        transform(
            array_compact(concat(*map(run_detectors, prefilters))), _label_matches
        )
    )


def _label_matches(matches: Column) -> Column:
    """Build one detector's labelled candidates, deriving offsets and context from the matches and the gaps between."""
    values = matches["values"]
    gaps = matches["gaps"]
    kind = lit(list(KINDS))[matches.kind]

    def build_candidate(end: Column, index: Column) -> Column:
        context_width = lit(_CONTEXT_CHARACTERS)
        value = values[index]
        context = _record(
            value=value,
            before=right(gaps[index], context_width),
            after=left(gaps[index + 1], context_width),
            valid=coalesce(2 * is_valid(kind, value).cast("int") - 1, lit(0)),
        )
        return let(
            context,
            lambda ctx: _record(
                kind=matches.kind,
                start=end - length(value),
                end=end,
                base=matches.base & (ctx.valid > 0),
                signals=let(
                    array(
                        ctx.valid,
                        *(
                            _evaluate_signal(signal, kind, ctx)
                            for signal in LABELERS + FEATURE_SIGNALS
                        ),
                    ),
                    _suppress_weak_signals,
                ),
                seen=ctx,
            ),
        )

    segment_lengths = transform(
        values, lambda value, index: length(gaps[index]) + length(value)
    )
    return transform(_prefix_scan(segment_lengths, operator.add), build_candidate)


def _evaluate_signal(signal: Signal, kind: Column, context: Column) -> Column:
    vote = lit(0)
    for kinds, pattern in signal.patterns.items():
        vote = when(
            kind.isin(*kinds) & context[signal.part].rlike(pattern), signal.vote
        ).otherwise(vote)
    return vote


def _suppress_weak_signals(signals: Column) -> Column:
    """Zero out the votes of weak (`timid`) labelers if any labeler casts a negative vote."""
    weak_indices = [
        LABELER_NAMES.index(labeler.name) for labeler in LABELERS if labeler.timid
    ]
    masked_signals = transform(
        signals,
        lambda signal, index: when(index.isin(weak_indices), 0).otherwise(signal),
    )
    return when(array_min(signals) < 0, masked_signals).otherwise(signals)


def _get_feature_indices(candidate: Column) -> Column:
    features = build_hashed_features(
        *(candidate.seen[part] for part in ("value", "before", "after"))
    )
    slots = (pmod(F.hash(candidate.kind, feature), _SLOTS) for feature in features)
    return array(*(index * _SLOTS + slot for index, slot in enumerate(slots)))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of non-negative numbers. Stride doubling is O(n log n); appending would be O(n^2)."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda total, index: combine(
                total, _get_previous_total(totals, index + 1 - stride)
            ),
        )

    def scan(elements: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(elements) + 1).cast("int")), elements, scan_step
        )

    return let(values, scan)


def _get_previous_total(totals: Column, index: Column) -> Column:
    return coalesce(get(totals, index - 1), lit(0))


def _record(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
