"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), in built-in functions only.

A source first gets the whole copies of itself that fit into its target. The words still missing come from one
more copy of some documents. Their chances are proportional to a preference and add up to those words; a
document whose chance would pass one is certain. The others are ranked by random odds divided by inclusion
odds, and the sample is the fixed number of best ranks whose words come nearest to what is missing. So a
source misses its target by at most half a document.

Only ids, sizes and ranks are shuffled, by range, so a hot source is spread over many tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    when,
)

from treelens.functions.draws import SEED, uniform
from treelens.llm.words import WORD_PATTERN, sanitize_text
from treelens.operators.frames import aggregate
from treelens.operators.joins import lookup_join
from treelens.operators.ordering import running_totals
from treelens.workspace import Measured, ScratchScope, measure, store

# Preferences are rounded to a scale of this many steps per doubling, which bounds their number in a source.
STEPS_PER_DOUBLING = 16

Weights = Callable[[Column, Column], Column]
"""A source's weight from its name and its position among all sources: by code point, null last, from 0."""


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Weights by source name. A source that is not named gets nothing."""
    return lambda source, _: coalesce(
        *(when(source.eqNullSafe(name), weight) for name, weight in weights.items()),
        lit(0),
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """The given weights, dealt to the sources in turn."""
    return lambda _, position: lit([float(weight) for weight in weights])[
        (position % len(weights)).cast("int")
    ]


class SourceMixture:
    """How often each document is to be used, so that the sources' words follow their weights.

    The mix has `budget` times the words of the corpus. No document is used more than `most_copies` times; what
    a source cannot supply is shared among the others by weight. `preference` is a positive SQL expression over
    the documents' columns and `size`, the number of words. The default favours long documents mildly; a
    constant leaves the lengths as they are, and null or less than a millionth counts as a millionth.

    Null is a source like any other. A document without words is never used. Draws are hashes of seed, id and
    text, so reruns agree and repeated rows are used equally often.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        most_copies: int = 3,
        preference: str = "sqrt(size)",
        seed: int = SEED,
    ):
        if budget < 0 or most_copies < 1:
            raise ValueError(
                "The budget cannot be negative, and most_copies must be at least 1"
            )
        self._docs = docs
        self._preference = preference
        self._seed = seed
        self._sized = store(self._with_draws(docs).drop("row"))
        with ScratchScope() as scratch:
            steps = store(
                aggregate(self._sized, ["stratum", "step"], "sum(size) AS size")
            )
            plan = measure(
                _with_probability_scale(
                    _targets(steps, weights, budget, most_copies), steps
                )
            )
            self._plan = scratch.keep_measured(_with_cutoff_rank(plan, self._sized))

    def allocation(self) -> DataFrame:
        """For every row: doc_id, source, size, source_size, target, the `chance` of one more copy, and `copies`."""
        return self._with_copies(self._sized).select(
            "doc_id",
            "stratum.source",
            "size",
            "source_size",
            "target",
            "chance",
            "copies",
        )

    def documents(self) -> DataFrame:
        """The mix itself: every row as often as it is used, with its columns unchanged."""
        counted = self._with_copies(self._with_draws(self._docs))
        return counted.select("row", expr("explode(array_repeat(0, copies))")).select(
            "row.*"
        )

    def _with_draws(self, docs: DataFrame) -> DataFrame:
        size = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")
        return docs.withColumns({"size": size, "row": struct("*")}).selectExpr(
            "row",
            "doc_id",
            # As a struct, the null source sorts last and is equal to itself in joins.
            "struct(source IS NULL AS unnamed, source) AS stratum",
            "size",
            f"CAST(rint(log2(greatest({self._preference}, 1e-6)) * {STEPS_PER_DOUBLING}) AS INT) AS step",
            f"{uniform(str(self._seed), 'doc_id', 'text')} AS draw",
        )

    def _with_copies(self, sized: DataFrame) -> DataFrame:
        copies = (
            "IF(size = 0, 0, whole_copies + IF(chance = 1 OR rank <= last_rank, 1, 0))"
        )
        return _with_sampling_rank(sized, self._plan).withColumn("copies", expr(copies))


_SAMPLING_WEIGHT = f"pow(2, step / {STEPS_PER_DOUBLING})"


def _targets(
    steps: DataFrame, weights: Weights, budget: float, most_copies: int
) -> DataFrame:
    """Each source's size, target, whole copies and the words `missing` after those.

    Sources fill up in the order of capacity per weight. Whichever of them are taken to be full, sharing the
    rest gives at most the true words per weight, and the right choice gives exactly that: so it is a maximum.
    """
    sizes = aggregate(steps, ["stratum"], "sum(size) AS source_size", "1L AS sources")
    numbered, corpus = running_totals(sizes, ["stratum"], ["sources", "source_size"])
    weight = greatest(
        weights(col("stratum.source"), col("sources_before")).cast("double"), lit(0.0)
    )
    sources = numbered.select("stratum", "source_size", weight.alias("weight"))

    wanted = sources.filter("weight > 0").selectExpr(
        "*", "source_size / weight AS room"
    )
    filling, totals = running_totals(
        wanted, ["room", "stratum"], ["source_size", "weight"]
    )
    words_left = budget * corpus["source_size"] - most_copies * col(
        "source_size_before"
    )
    weight_left = greatest(totals["weight"] - col("weight_before"), "weight")
    words_per_weight = filling.agg(F.max(words_left / weight_left)).first()[0] or 0.0

    target = least(most_copies * col("source_size"), words_per_weight * col("weight"))
    return (
        sources.select("stratum", "source_size", target.alias("target"))
        .selectExpr(
            "*", "CAST(floor(target / greatest(source_size, 1)) AS INT) AS whole_copies"
        )
        .selectExpr("*", "target - whole_copies * source_size AS missing")
    )


def _with_probability_scale(targets: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the factor that turns preferences into chances. Documents become certain as sources become full."""
    in_source = "OVER (PARTITION BY stratum ORDER BY step)"
    sums = steps.filter("size > 0").selectExpr(
        "stratum",
        f"sum(size) {in_source} AS uncertain",
        f"sum(size * {_SAMPLING_WEIGHT}) {in_source} AS preferred",
    )
    scale = (
        "coalesce(max((missing - (source_size - uncertain)) / preferred), 0) AS scale"
    )
    return aggregate(targets.join(sums, "stratum", "left"), targets.columns, scale)


def _with_sampling_rank(sized: DataFrame, plan: Measured) -> DataFrame:
    chances = lookup_join(sized, plan, ["stratum"]).selectExpr(
        "*", f"least(scale * {_SAMPLING_WEIGHT}, 1) AS chance"
    )
    return chances.selectExpr(
        "*", "try_divide(draw / (1 - draw), try_divide(chance, 1 - chance)) AS rank"
    )


def _with_cutoff_rank(plan: Measured, sized: DataFrame) -> DataFrame:
    """Add the worst rank that is still in each source's sample. Certain documents come first, with rank 0."""
    drawn = (
        _with_sampling_rank(sized, plan)
        .filter("chance > 0 AND size > 0")
        .fillna(0, ["rank"])
    )
    ranks = store(aggregate(drawn, ["stratum", "missing", "rank"], "sum(size) AS size"))
    running, _ = running_totals(ranks, ["stratum", "rank"], ["size"])
    origins = measure(aggregate(running, ["stratum"], "min(size_before) AS origin"))
    sample = lookup_join(running, origins, ["stratum"]).filter(
        "size_before - origin + size / 2 <= missing"
    )
    return plan.rows.join(
        aggregate(sample, ["stratum"], "max(rank) AS last_rank"), "stratum", "left"
    )
