"""Distinguish random strings from ordinary identifiers with two character-level Markov chains, using Spark built-ins."""

import math
from collections import Counter
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.llm.columns import array_literal, let

# Covers hex, Base32, and standard and URL-safe Base64. State 0 represents the start of a string.
ALPHABET = ascii_letters + digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1

# Log-likelihood ratios are summed as integer thousandths of a nat to avoid floating-point rounding in sums.
_UNITS_PER_NAT = 1000

# Weights for interpolating the bigram, unigram and uniform probabilities. With this smoothing, a single
# unseen transition is only weak evidence, regardless of the training set size.
_INTERPOLATION_WEIGHTS = (0.85, 0.12, 0.03)


@dataclass(frozen=True)
class MarkovModels:
    """Per-transition log-likelihood ratios of random versus ordinary strings."""

    evidence: tuple[int, ...]

    def log_likelihood_ratio(self, text: Column) -> Column:
        """Return the random-versus-ordinary log-likelihood ratio in nats, skipping characters outside `ALPHABET`."""
        log_ratios = array_literal(self.evidence, "array<bigint>")
        total = F.aggregate(
            _transitions(text),
            F.lit(0).cast("bigint"),
            lambda acc, transition: acc + log_ratios[transition],
        )
        return total / _UNITS_PER_NAT


def fit_markov_models(samples: DataFrame) -> MarkovModels:
    """Fit both chains from the transition counts of `text`, labelled by `is_random`. Rows with a null are ignored.

    Only the two fixed-size count tables are collected to the driver. A chain without samples is uniform.
    """
    transitions = samples.select(
        "is_random", F.explode(_transitions(F.col("text"))).alias("step")
    )
    counts = (
        transitions.filter("is_random IS NOT NULL")
        .groupBy("is_random", "step")
        .count()
        .collect()
    )
    random_log_probs, ordinary_log_probs = (
        _log_probabilities(
            Counter(
                {
                    transition: count
                    for label, transition, count in counts
                    if label == target_label
                }
            )
        )
        for target_label in (True, False)
    )
    return MarkovModels(
        tuple(
            round(_UNITS_PER_NAT * (log_p - log_q))
            for log_p, log_q in zip(random_log_probs, ordinary_log_probs, strict=True)
        )
    )


def _transitions(text: Column) -> Column:
    """Encode each pair of consecutive states as a single integer."""
    characters = F.regexp_extract_all(text, F.lit(f"[{ALPHABET}]"), 0)
    states = F.transform(
        characters, lambda character: F.position(character, F.lit(ALPHABET))
    )

    def encode_pairs(state_array: Column) -> Column:
        return F.transform(
            state_array,
            lambda state, i: F.coalesce(F.get(state_array, i - 1), F.lit(0))
            * _NUM_STATES
            + state,
        )

    return let(states, encode_pairs)


def _log_probabilities(counts: Counter) -> list[float]:
    from_counts = Counter()
    to_counts = Counter()
    total_count = counts.total()
    for transition, count in counts.items():
        from_counts[transition // _NUM_STATES] += count
        to_counts[transition % _NUM_STATES] += count

    def estimate_probability(transition: int) -> float:
        uniform = 1 / len(ALPHABET)
        unigram = (
            to_counts[transition % _NUM_STATES] / total_count
            if total_count
            else uniform
        )
        bigram = (
            counts[transition] / from_counts[transition // _NUM_STATES]
            if from_counts[transition // _NUM_STATES]
            else unigram
        )
        return sum(
            weight * prob
            for weight, prob in zip(
                _INTERPOLATION_WEIGHTS, (bigram, unigram, uniform), strict=True
            )
        )

    return [
        math.log(estimate_probability(transition))
        for transition in range(_NUM_STATES**2)
    ]
