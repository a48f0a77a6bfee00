"""Sample a corpus to match target token proportions by source, language and topic simultaneously.

Documents are aggregated into contingency table *cells*, one per combination of levels. Iterative proportional
fitting (raking) then scales the cells' sampling rates to each margin in turn until convergence. Documents are
scanned twice and are only shuffled when the number of cells is very large.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    create_map,
    greatest,
    least,
    lit,
    lower,
    md5,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillbook.llm.words import WORD
from tillbook.operators.joins import salted_join
from tillbook.storage import stored

# This many cells take a few megabytes, small enough to fit in one task and to broadcast.
FEW_CELLS = 200_000


@dataclass(frozen=True)
class Margin:
    """A stratification variable and the target token share for each of its categories, or *levels*.

    ``weights`` maps levels, compared as strings, to relative shares; unlisted levels get zero. If it is omitted,
    a level's share is proportional to its token count raised to ``exponent``: 1 preserves the corpus distribution
    and 0 makes it uniform. Null is treated as a regular level.
    """

    level: Column
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def weight(self, level: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        entries = [
            (str(name), float(weight))
            for name, weight in self.weights.items()
            if name is not None
        ]
        weight_map = create_map(
            *(lit(item) for entry in entries for item in entry)
        ).cast("map<string, double>")
        level_weight = coalesce(try_element_at(weight_map, level), lit(0.0))
        return when(level.isNull(), float(self.weights.get(None, 0))).otherwise(
            level_weight
        )


@dataclass(frozen=True)
class MixingRecipe:
    """Configuration for sampling an expected ``fraction`` of all ``tokens``, in the margins' target proportions.

    Fitting stops when a sweep over the margins changes less than ``tolerance`` of the sample, or after
    ``max_sweeps``. If margins conflict, the last one takes precedence.
    """

    margins: Sequence[Margin]
    tokens: Column
    fraction: float
    seed: int = 0
    tolerance: float = 1e-3
    max_sweeps: int = 30

    def __post_init__(self) -> None:
        if not self.margins or not 0 < self.fraction <= 1:
            raise ValueError(
                "A recipe needs a margin, and a fraction above 0 and at most 1"
            )


def word_count(text: Column) -> Column:
    """Count words to approximate the token count without a tokenizer."""
    return regexp_count(text, lit(WORD)).cast("long")


def vocabulary_topic(text: Column, n_topics: int) -> Column:
    """Derive a topic id for corpora without topic labels, or null if the text has no long words.

    The id is a MinHash of the long words, so texts with more overlap are more likely to share a topic.
    """
    long_words = regexp_extract_all(lower(text), lit(r"[^\s\p{Punct}]{7,}+"), 0)
    return pmod(
        array_min(transform(long_words, lambda word: xxhash64(word))), n_topics
    ).cast("int")


def assign_mix(docs: DataFrame, recipe: MixingRecipe) -> DataFrame:
    """Add or replace each document's calibrated sampling ``probability`` and ``selected`` flag.

    Sampling is without replacement: a level with too few tokens is fully selected and falls short of its target.
    Null or negative token counts are treated as zero, and cells with no tokens, such as those with only empty
    texts, are not sampled. The random draw is a hash of ``doc_id`` and the seed, so it is deterministic across task
    retries, and rows with the same id, including null, get the same draw. Empty input returns no rows.
    """
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("probability", "selected")
    ]
    return _draw_sample(docs, recipe).select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "probability",
        "selected",
    )


def sample_mix(docs: DataFrame, recipe: MixingRecipe) -> DataFrame:
    """Return the rows that ``assign_mix`` selects, with exactly the input columns, regardless of their names."""
    return _draw_sample(docs, recipe).where("selected").select("row.*")


def _draw_sample(docs: DataFrame, recipe: MixingRecipe) -> DataFrame:
    # Wrap levels in arrays for null-safe grouping and joins: arrays containing a null compare equal.
    levels = {
        f"level_{i}": array(margin.level.cast("string"))
        for i, margin in enumerate(recipe.margins)
    }
    cells = docs.select(
        *(level.alias(name) for name, level in levels.items()),
        recipe.tokens.alias("tokens"),
    )
    cells = cells.groupBy(*levels).agg(
        F.sum(greatest("tokens", lit(0))).cast("double").alias("tokens")
    )
    cells, totals = _materialize_with_metrics(
        cells.where(col("tokens") > 0), size=count("*"), tokens=F.sum("tokens")
    )
    fits_in_memory = totals["size"] <= FEW_CELLS
    cells = _with_targets(
        cells,
        dict(zip(levels, recipe.margins)),
        recipe.fraction * totals["tokens"],
        fits_in_memory,
    )
    rates = _rake_rates(cells, list(levels), recipe, fits_in_memory)
    rates = rates.select(
        _cell_key(map(col, levels)), least("rate", lit(1.0)).alias("probability")
    )

    uniform_draw = shiftrightunsigned(xxhash64("doc_id", lit(recipe.seed)), 11) / float(
        1 << 53
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), _cell_key(levels.values()), uniform_draw.alias("draw")
    )
    if fits_in_memory:
        docs_with_rates = keyed_docs.join(broadcast(rates), "cell", "left")
    else:
        docs_with_rates = salted_join(keyed_docs, rates, ["cell"], ["draw"], "left")
    return docs_with_rates.fillna({"probability": 0.0}).withColumn(
        "selected", col("draw") < col("probability")
    )


def _cell_key(levels: Iterable[Column]) -> Column:
    return md5(to_json(concat(*levels))).alias("cell")


def _with_targets(
    cells: DataFrame,
    margins: Mapping[str, Margin],
    token_budget: float,
    fits_in_memory: bool,
) -> DataFrame:
    """Add a ``<level>_target`` column per margin with the target token count for the cell's level."""
    level_tokens, weight_sums = col("level_sum"), {}
    for level, margin in margins.items():
        weight = margin.weight(col(level)[0], level_tokens)
        cells = _with_level_sum(cells, level, col("tokens"), fits_in_memory).withColumn(
            f"{level}_target", weight
        )
        # Prorate each level's weight across its cells so the level is counted only once in the sum.
        cells = cells.withColumn(
            f"{level}_share", weight * col("tokens") / level_tokens
        ).drop("level_sum")
        weight_sums[f"{level}_target"] = F.sum(f"{level}_share")
    cells, totals = _materialize_with_metrics(cells, **weight_sums)
    return cells.withColumns(
        {
            name: col(name) * token_budget / (total or 1)
            for name, total in totals.items()
        }
    )


def _rake_rates(
    cells: DataFrame, levels: Sequence[str], recipe: MixingRecipe, fits_in_memory: bool
) -> DataFrame:
    """Iteratively scale each cell's ``rate`` by its level's ratio of target to expected tokens, margin by margin."""
    expected_tokens = col("tokens") * least("rate", lit(1.0))
    cells = cells.withColumn("rate", lit(float(recipe.fraction)))
    for _ in range(recipe.max_sweeps):
        cells = cells.withColumn("before", expected_tokens)
        for level in levels:
            rate = col("rate") * coalesce(
                try_divide(f"{level}_target", "level_sum"), lit(0.0)
            )
            cells = (
                _with_level_sum(cells, level, expected_tokens, fits_in_memory)
                .withColumn("rate", rate)
                .drop("level_sum")
            )
        cells, metrics = _materialize_with_metrics(
            cells,
            moved=F.sum(F.abs(expected_tokens - col("before"))),
            sample=F.sum(expected_tokens),
        )
        if metrics["moved"] <= recipe.tolerance * metrics["sample"]:
            break
    return cells


def _with_level_sum(
    cells: DataFrame, level: str, value: Column, fits_in_memory: bool
) -> DataFrame:
    """Add ``level_sum``, the sum of ``value`` per level. Large inputs use a join to avoid overloading one task."""
    if fits_in_memory:
        return cells.withColumn(
            "level_sum", F.sum(value).over(Window.partitionBy(level))
        )
    return cells.join(
        stored(cells.groupBy(level).agg(F.sum(value).alias("level_sum")), "margin"),
        level,
    )


def _materialize_with_metrics(
    cells: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, float]]:
    """Materialize ``cells`` and collect aggregate metrics in the same pass. Metrics default to 0 for empty input."""
    observation = Observation()
    cells = stored(
        cells.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        "cells",
    )
    return cells, {name: observation.get.get(name) or 0 for name in metrics}
