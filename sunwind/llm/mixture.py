"""Mixing sources to target weights along a training curriculum.

Each source gets a target in words from its weight, and its documents fill the
target in whole passes over the source and one part pass.  A schedule says how
a source's share of training varies over time.  Its integral is the source's
cumulative demand; inverting the demand at a document's place in what is taken
of the source gives the document's training position, from 0 to 1, for each pass.

All steps are DataFrame operations.  Running totals over a source go through
small sums per slot of a hash, so a source with a third of all documents is
spread over as many tasks as any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sunwind.llm.common import WORD, beside, stored

#: Relative share of a source at times from 0 to 1; straight lines join the points.
Schedule = Sequence[tuple[float, float]]
STEADY: Schedule = ((0.0, 1.0), (1.0, 1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size`` and ``weight`` turn.

    The targets share ``share`` times the sum of all sizes by weight.  None
    exceeds ``most`` times its source's size; what is above goes to the other
    sources by weight.  Sources in order of size for weight reach their limit
    first, so running sums over that order tell which do.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = F.lit(float(most)) * F.col("source_size")
    ranked = sizes.withColumn("turn", turn).withColumns(
        {"weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1), "limit": limit}
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.lit(float(share)) * F.sum("source_size").over(everything)
    level = F.col("limit") / F.col("weight")
    capped = ranked.withColumn("total", total).withColumn(
        "full",
        F.sum("limit").over(before) + level * F.coalesce(F.sum("weight").over(after), F.lit(0.0)) <= F.col("total"),
    )
    spent = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise((F.col("total") - spent) * F.col("weight") / open_weight)
    return capped.withColumn("target", F.least(target, "limit")).select("source", "source_size", "turn", "target")


def position(place: Column, turn: Column, schedules: Sequence[Schedule]) -> Column:
    """The time at which a source's cumulative demand reaches ``place``, a share of its target from 0 to 1.

    The demand is quadratic between the points of a schedule, so its inverse
    has a closed form there.
    """
    out = F.lit(None).cast("double")
    for number, schedule in enumerate(schedules):
        areas = [(b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(schedule, schedule[1:])]
        if min(areas, default=0) < 0 or sum(areas) <= 0:
            raise ValueError("a schedule needs rising times and a share above zero")
        found, passed = F.lit(1.0), sum(areas)
        for (start, low), (end, high), area in reversed(list(zip(schedule, schedule[1:], areas))):
            passed -= area
            rest = F.greatest(place * sum(areas) - passed, F.lit(0.0))
            slope = (high - low) / (end - start) if end > start else 0.0
            root = F.sqrt(F.greatest(F.lit(low * low) + 2 * slope * rest, F.lit(0.0)))
            # This form of the quadratic's solution also holds for a level stretch.
            step = F.when(rest > 0, F.lit(start) + 2 * rest / (F.lit(low) + root)).otherwise(F.lit(start))
            found = F.when(place * sum(areas) >= passed, F.least(step, F.lit(end))).otherwise(found)
        out = F.when(turn % len(schedules) == number, found).otherwise(out)
    return out


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    schedules: Sequence[Schedule] = (STEADY,),
    slots: int = 4096,
) -> DataFrame:
    """One row per document, by training position: how many of its words the mix takes, and when.

    ``weights`` and ``schedules`` go round over the sources in code-point order, a null
    source last.  The result has ``key``, ``source``, ``size`` in words,
    ``source_size``, ``target``, ``taken``, ``position`` and ``positions``.
    ``positions`` has one for each pass that takes of the document, and
    ``position`` is the first, or 1 for a document that comes after the
    target is met.  A source's
    documents stand in a fixed random order.  Each is taken whole once for
    every full pass that the target holds; the last pass ends within a
    document, which is taken in part, so ``taken`` adds up to the target to
    within a word.  Documents without a word, a null text included, take
    part with size 0.  Repeated rows count as documents of their own.
    """
    slot = F.pmod(F.xxhash64("key", F.lit("slot")), F.lit(slots))
    measured = stored(
        docs.select(
            F.col(key).alias("key"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("slot", slot),
        "sizes",
    )
    sums = measured.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("slot_start", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
    targets = source_targets(measured.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    starts = (
        sums.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "slot", "slot_start", "source_size", "turn", "target")
    )
    placed = measured.alias("m").join(
        starts.alias("p"), (F.col("m.slot") == F.col("p.slot")) & F.col("m.source").eqNullSafe(F.col("p.source"))
    ).select("key", "m.source", "size", "m.slot", "slot_start", "source_size", "turn", "target")
    within = (
        Window.partitionBy("source", "slot")
        .orderBy(F.xxhash64("key", F.lit("place")), "key", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = F.col("slot_start") + F.sum("size").over(within) - F.col("size")
    goal, whole = F.round("target").cast("long"), F.col("source_size")
    passes = F.when(whole > 0, F.floor(goal / whole)).otherwise(0)
    taken = F.col("size") * passes + F.greatest(F.lit(0), F.least(F.col("size"), goal - passes * whole - F.col("start")))
    times = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")

    def when(number: Column) -> Column:
        place = F.when(F.col("target") > 0, (number * whole + F.col("start")) / F.col("target")).otherwise(0.0)
        return position(F.least(place, F.lit(1.0)), F.col("turn"), schedules)

    passes_taken = F.when(times > 0, F.sequence(F.lit(0), times - 1)).otherwise(F.array().cast("array<int>"))
    return (
        placed.withColumn("start", start)
        .withColumn("taken", taken.cast("long"))
        .select(
            F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
            "taken", when(F.lit(0)).alias("position"), F.transform(passes_taken, when).alias("positions"),
        )
        .repartitionByRange("position", key)
        .sortWithinPartitions("position", key)
    )


def take_mixture(docs: DataFrame, mixture: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents as a mixture of ``mix_sources`` takes them, with the columns of ``docs``.

    A document comes once for each whole time it is taken.  One taken in
    part comes with the words that are taken; one not taken at all is left
    out.  Of rows that share a key, each comes as often as the one taken least.
    With ``positions`` in the mixture, the rows are in their order.
    """
    ordered = "positions" in mixture.columns
    columns = ["taken", "size", *["positions"] * ordered]
    times = mixture.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*columns)).alias("_mix"))
    times = beside(stored(times, "times"))
    size, taken = F.col("_mix.size"), F.col("_mix.taken")
    whole = F.when(size > 0, F.floor(taken / size)).otherwise(0).cast("int")
    rest = taken - whole * size
    turns = F.concat(F.array_repeat(size, whole), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<long>")))
    first_words = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.col("_words").cast("string"), F.lit("}+"))
    cut = F.when(F.col("_words") < size, F.regexp_substr(F.col(f"_doc.`{text}`"), first_words))
    rows = docs.select(F.struct("*").alias("_doc")).join(times, F.col(f"_doc.`{key}`").eqNullSafe(F.col("_key")))
    rows = rows.select("*", F.posexplode(turns).alias("_pass", "_words"))
    if ordered:
        rows = rows.withColumn("_position", F.col("_mix.positions")[F.col("_pass")])
        rows = rows.repartitionByRange("_position", "_key").sortWithinPartitions("_position", "_key")
    return rows.select(
        *[cut.otherwise(F.col(f"_doc.`{c}`")).alias(c) if c == text else F.col(f"_doc.`{c}`") for c in docs.columns]
    )
