"""Temperature mixing of sources, in built-in functions only.

A source with the share p of all tokens gets a weight in proportion to p ** exponent: 1 keeps the corpus as it is and
0 treats all sources alike. The exponent is bisected to meet a target. Each source then spends its part of the token
budget on passes over its documents, which are dealt into blocks that every pass visits in a new order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clipyard.llm.frames import wrap_rows, checkpoint_and_free_shuffle, unwrap_rows
from clipyard.llm.text import count_words

# One aggregation tries all midpoints that so many halvings can reach. Three of them fix 21 bits of the exponent.
_HALVINGS_PER_JOB, _JOBS = 7, 3
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """What a mixture should be like.

    The weights are flattened until their entropy reaches `entropy`, as a share of that of equal weights, but no
    further than keeps every source within `max_epochs` passes. The mixture holds `budget` times the corpus's tokens.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "entropy must lie between 0 and 1, and budget above 0 and within max_epochs"
            )


@dataclass(frozen=True)
class Mixture:
    """The exponent that was found, a row for each source, and a row for each use of a document."""

    exponent: float
    sources: DataFrame
    rows: DataFrame


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Weigh the values of `source`, and draw documents until each source has spent its budget.

    `tokens` is a document's size, by default the words of `text`; null and negative sizes count as 0. The mixture's
    `sources` have source, documents, tokens, weight and budget. Its `rows` are the input's, once for each use, with
    `n_tokens`, `epoch` from 0 and `position` from 0 to 1, which replace input columns of those names. Sorted by
    position, every stretch of the rows holds the sources at their weights.

    A source overshoots its budget by less than one document, and uses no document again before it has used all. Null
    is a source like any other. A source without tokens has no weight and no rows. Repeated rows count one by one,
    and the order depends only on `doc_id` and the seed; a null id is drawn like any other. A document is never cut,
    however long it is. An empty table gives an empty mixture with the exponent 1.
    """
    size = (
        count_words(F.col("text"))
        if tokens is None
        else F.greatest(tokens.cast("bigint"), F.lit(0))
    )
    # Inside a struct, a null source joins like any other.
    sized = wrap_rows(
        documents,
        owner=F.struct("source"),
        draw=F.xxhash64("doc_id", F.lit(seed)),
        n_tokens=size,
    )
    sizes = checkpoint_and_free_shuffle(sized.drop("row"))
    totals = sizes.groupBy("owner").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    totals = checkpoint_and_free_shuffle(totals.filter(F.col("tokens") > 0))
    exponent = _bisect_exponent(totals, target)
    mass = F.pow("tokens", F.lit(exponent))
    all_mass, all_tokens, most_documents = totals.agg(
        F.sum(mass), F.sum("tokens"), F.max("documents")
    ).first()
    weight = mass / (all_mass or 1.0)
    budget = F.least(
        F.round(weight * target.budget * (all_tokens or 0)),
        F.ceil(F.col("tokens") * target.max_epochs),
    )
    sources = totals.withColumns({"weight": weight, "budget": budget.cast("bigint")})

    # With √n blocks, neither a source's list of blocks nor a block's list of documents is too long for one task.
    block = F.pmod("draw", F.lit(math.isqrt(most_documents or 1)))
    rows = _select_within_budget(
        sized.withColumn("block", block),
        _schedule_blocks(sizes.withColumn("block", block), sources, seed),
    )
    return Mixture(exponent, sources.select("owner.source", "*").drop("owner"), rows)


def _bisect_exponent(totals: DataFrame, target: MixTarget) -> float:
    """The smallest exponent at which the entropy is not above its target and no source is repeated too often.

    Both fall as the exponent rises. If the corpus is more even than the target already, the answer is 1.
    """
    low, high, parts = 0.0, 1.0, 2**_HALVINGS_PER_JOB
    mass = F.pow("tokens", "exponent")
    entropy = F.log(F.sum(mass)) - F.sum(mass * F.log(mass)) / F.sum(mass)
    most_epochs = (
        target.budget * F.sum("tokens") * F.max(mass / F.col("tokens")) / F.sum(mass)
    )
    even_enough = entropy <= target.entropy * F.log(F.count("*")) + _ROUNDING_TOLERANCE
    allowed = even_enough & (most_epochs <= target.max_epochs + _ROUNDING_TOLERANCE)
    for _ in range(_JOBS):
        step = (high - low) / parts
        trials = totals.select(
            "tokens", F.explode(F.sequence(F.lit(0), F.lit(parts))).alias("part")
        )
        verdicts = trials.withColumn("exponent", low + F.col("part") * step).groupBy(
            "exponent"
        )
        (smallest,) = (
            verdicts.agg(allowed.alias("ok"))
            .filter("ok")
            .agg(F.min("exponent"))
            .first()
        )
        if smallest is None or smallest == low:
            return high if smallest is None else low
        low, high = smallest - step, smallest
    return high


def _schedule_blocks(dealt: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Each visit to a block that begins within its source's budget, with the tokens `spent` before it."""
    blocks = dealt.groupBy("owner", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    epochs = F.sequence(F.lit(0), F.expr("(budget - 1) DIV tokens").cast("int"))
    visits = blocks.join(sources.filter(F.col("budget") > 0), "owner").withColumn(
        "epoch", F.explode(epochs)
    )
    order = Window.partitionBy("owner", "epoch").orderBy(
        F.xxhash64("owner", "block", "epoch", F.lit(seed)), "block"
    )
    spent = F.col("epoch") * F.col("tokens") + _exclusive_cumsum("block_tokens", order)
    planned = visits.select("owner", "block", "epoch", "budget", spent.alias("spent"))
    return planned.filter(F.col("spent") <= F.col("budget"))


def _select_within_budget(dealt: DataFrame, schedule: DataFrame) -> DataFrame:
    """The documents of each visit that begin within the budget. The window and the join share one shuffle."""
    in_block = Window.partitionBy("owner", "block").orderBy("draw", "n_tokens")
    uses = dealt.withColumn("ahead", _exclusive_cumsum("n_tokens", in_block)).join(
        schedule, ["owner", "block"]
    )
    start = F.col("spent") + F.col("ahead")
    afforded = uses.filter(start + F.least("n_tokens", F.lit(1)) <= F.col("budget"))
    return unwrap_rows(
        afforded,
        n_tokens=F.col("n_tokens"),
        epoch=F.col("epoch"),
        position=start / F.col("budget"),
    )


def _exclusive_cumsum(column: str, order: WindowSpec) -> Column:
    return F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )
