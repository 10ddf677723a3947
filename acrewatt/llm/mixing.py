"""Sample a corpus so that its tokens match target proportions along several margins at once.

Sampling rates are computed by iterative proportional fitting, or raking (Deming and Stephan, 1940), on a table
with one row per combination of levels. Only built-in Spark functions are used, and the documents are
shuffled only if that table is too large to broadcast.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acrewatt.llm.columns import with_lookup_column, array_literal, sanitize_text
from acrewatt.operators.keyed import lookup_join
from acrewatt.sources.workspace import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

# Tables with at most this many cells are raked in a single task, which avoids a shuffle at each step.
CELLS_PER_TASK = 100_000

_SWEEPS_PER_CHECK = 4
_UNLIMITED = 1e12


@dataclass(frozen=True)
class Margin:
    """A column and the target share of the mixture's tokens for each of its values, including null.

    `weights` maps values, as strings, to relative shares; unlisted values are excluded.
    If it is omitted, each value is weighted by its current token count raised to `exponent`: 1 preserves
    the existing distribution, and 0 makes it uniform.
    """

    by: Column | str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.7

    def __post_init__(self):
        if self.weights and not all(
            0 <= weight < float("inf") for weight in self.weights.values()
        ):
            raise ValueError("A weight must be finite and not negative.")

    def weight(self, level: Column, token_count: Column) -> Column:
        """Return the weight of a level given its current token count."""
        if self.weights is None:
            return F.pow(token_count, self.exponent)
        level_weights = {
            str(name): weight
            for name, weight in self.weights.items()
            if name is not None
        }
        weight_map = F.map_from_arrays(
            array_literal([*level_weights], "array<string>"),
            array_literal([*level_weights.values()], "array<double>"),
        )
        return F.when(level.isNull(), float(self.weights.get(None, 0))).otherwise(
            F.coalesce(weight_map[level], F.lit(0.0))
        )


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-delimited words as a cheap approximation of the token count."""
    return F.regexp_count(sanitize_text(text), F.lit(r"\S+")).cast("bigint")


def lexical_topic(num_topics: int, text: Column | str = "text") -> Column:
    """Assign a coarse topic id in [0, `num_topics`), for corpora without topic labels.

    The id is a MinHash of the text's words of eight or more letters, or null if there are none. The more
    of those words two documents share, the more likely they are to get the same topic.
    """
    words = F.regexp_extract_all(text, F.lit(r"\p{L}{8,}"), 0)
    return F.pmod(
        F.array_min(F.transform(words, lambda word: F.xxhash64(word))),
        F.lit(num_topics),
    ).cast("int")


def rake(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_count: Column | str,
    sample_fraction: float,
    tolerance: float = 1e-4,
    most_sweeps: int = 40,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Compute the `tokens` and document sampling `probability` of each `cell`, an array of one level per margin.

    In expectation, the sample holds `sample_fraction` of the tokens that no margin excludes and matches each
    margin within the relative `tolerance`. Probabilities are capped at 1: a level with too few tokens is kept
    in full, and its shortfall is redistributed proportionally over the margin's other levels. Conflicting
    margins are fitted as closely as `most_sweeps` allows, and a warning reports the remaining error.

    Null and negative token counts are treated as 0. Cells that are excluded or have no tokens are omitted.
    """
    if not margins or not 0 < sample_fraction <= 1:
        raise ValueError(
            "There must be a margin, and the share to keep must be above 0 and at most 1."
        )
    level_cols = [f"level_{i}" for i in range(len(margins))]
    doc_token_counts = docs.select(
        *_levels(margins), F.greatest(token_count, F.lit(0))
    ).toDF(*level_cols, "tokens")
    cells = (
        doc_token_counts.groupBy(*level_cols)
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    for level, margin in zip(level_cols, margins, strict=True):
        cells = cells.filter(margin.weight(F.col(level), F.lit(1)) > 0)
    cells, cell_metrics = checkpoint_with_metrics(cells, tokens=F.sum("tokens"))
    with_total = (
        _with_total_by_window
        if cell_metrics.rows <= cells_per_task
        else _with_total_by_join
    )
    cells = _with_targets(
        cells,
        dict(zip(level_cols, margins, strict=True)),
        sample_fraction * (cell_metrics.tokens or 0),
        with_total,
    )

    is_saturated = " OR ".join(
        f"{level}_target >= {level}_tokens" for level in level_cols
    )
    cells = cells.withColumn(
        "weight", F.expr(f"if({is_saturated}, {_UNLIMITED}D, {sample_fraction}D)")
    )
    for _ in range(0, most_sweeps, _SWEEPS_PER_CHECK):
        for _ in range(_SWEEPS_PER_CHECK):
            cells = _run_raking_sweep(cells, level_cols, with_total)
        cells, fit_metrics = checkpoint_with_metrics(cells, gap=F.max("gap"))
        if (fit_metrics.gap or 0) <= tolerance:
            break
    else:
        log.warning(
            "The margins could not all be met: one level is off by %.2g of its target",
            fit_metrics.gap,
        )
    return cells.select(
        F.array(*level_cols).alias("cell"),
        "tokens",
        F.least("weight", F.lit(1.0)).alias("probability"),
    )


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    rates: DataFrame,
    seed: int = 0,
    output: str = "probability",
) -> DataFrame:
    """Sample each document with its cell's probability from `rake`, and add that probability as column `output`.

    Sampling uses a hash of the id, text and seed, so it is deterministic across partitionings and retries,
    and duplicate rows are kept or dropped together. Documents whose cell has no rate are dropped.
    """
    docs_with_rates = with_lookup_column(
        docs, output, F.array(*_levels(margins)), rates.select("cell", "probability")
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / 2**53
    )
    return docs_with_rates.filter(uniform_hash < F.col(output))


def _levels(margins: Sequence[Margin]) -> list[Column]:
    return [
        (F.col(margin.by) if isinstance(margin.by, str) else margin.by).cast("string")
        for margin in margins
    ]


GroupTotalFn = Callable[[DataFrame, str, str, str], DataFrame]


def _with_total_by_window(
    cells: DataFrame, level: str, value: str, name: str
) -> DataFrame:
    return cells.coalesce(1).withColumn(
        name, F.sum(F.expr(value)).over(Window.partitionBy(level))
    )


def _with_total_by_join(
    cells: DataFrame, level: str, value: str, name: str
) -> DataFrame:
    return checkpoint(
        lookup_join(
            cells, cells.groupBy(level).agg(F.sum(F.expr(value)).alias(name)), [level]
        )
    )


def _with_targets(
    cells: DataFrame,
    margins: dict[str, Margin],
    token_budget: float,
    with_total: GroupTotalFn,
) -> DataFrame:
    """Add `_tokens` and `_target` columns for the cell's level in each margin.

    A target is the level's weight times a scale factor, capped at its token count. The factor is increased until
    the margin's targets sum to the budget, which takes another pass whenever more levels reach their cap.
    """
    for level, margin in margins.items():
        cells = with_total(cells, level, "tokens", f"{level}_tokens")
        cells = cells.withColumn(
            f"{level}_weight", margin.weight(F.col(level), F.col(f"{level}_tokens"))
        )
    cells = checkpoint(cells)

    def compute_next_scale(level: str, scale: float) -> Column:
        is_uncapped = F.col(f"{level}_tokens") > scale * F.col(f"{level}_weight")
        remaining_budget = token_budget - F.sum(
            F.when(~is_uncapped, F.col("tokens")).otherwise(0)
        )
        uncapped_weight = F.sum(
            F.when(is_uncapped, F.expr(f"{level}_weight * tokens / {level}_tokens"))
        )
        return F.greatest(remaining_budget / uncapped_weight, F.lit(scale)).alias(level)

    scales, prev_scales = dict.fromkeys(margins, 0.0), dict.fromkeys(margins, -1.0)
    while any(scales[level] > prev_scales[level] * (1 + 1e-9) for level in margins):
        prev_scales, scales = (
            scales,
            cells.agg(*map(compute_next_scale, scales, scales.values()))
            .first()
            .asDict(),
        )
    targets = {
        f"{level}_target": F.least(
            f"{level}_tokens", scale * (1 + 1e-12) * F.col(f"{level}_weight")
        )
        for level, scale in scales.items()
    }
    return cells.withColumns(targets)


def _run_raking_sweep(
    cells: DataFrame, level_cols: Sequence[str], with_total: GroupTotalFn
) -> DataFrame:
    """Rescale the weights to each margin in turn. `gap` is the maximum relative error seen across a cell's levels."""
    cells = cells.withColumn("gap", F.lit(0.0))
    for level in level_cols:
        updated_cols = {
            "weight": F.expr(f"least(weight * {level}_target / kept, {_UNLIMITED}D)"),
            "gap": F.expr(f"greatest(gap, abs(kept / {level}_target - 1))"),
        }
        cells = (
            with_total(cells, level, "tokens * least(weight, 1)", "kept")
            .withColumns(updated_cols)
            .drop("kept")
        )
    return cells
