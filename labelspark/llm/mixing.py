"""Mix the sources of a corpus to target weights by entropy balancing.

Each source has a target number of words.  Among all ways to take every
document between 0 and ``most`` times on average that meet the targets, the
rates closest to even ones (in relative entropy) are exponentially tilted:
``most / (1 + (most - 1) * exp(-tilt * size))`` with one tilt for each source.  The
tilts solve a convex dual problem, one equation for each source, by Newton steps;
each step is one aggregation over the counts of documents by source and size.

Rates then become whole copies.  A document draws a number from its own content,
and its source's cut-off on those draws is placed where the words taken come
nearest to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelspark.llm.frames import fresh
from labelspark.sources.stages import StageWriter

WORD = r"[^\x20\x09-\x0D]+"
# Draws are first counted in this many equal steps for each source.
STEPS = 1 << 16
# A source is balanced when its expected words miss the target by at most this share.
TOLERANCE = 1e-6


def word_count(text: Column) -> Column:
    """Words of a text, cut at ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words of every source: ``source, source_size, target``.

    Sources take ``weights`` in turn in the order of their names, NULL last.
    Together they get ``share`` of all words; none gets more than ``most`` times
    its own, and what that leaves over goes to the others by weight.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    rank = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
               .withColumn("full", most * F.col("source_size") / F.col("weight")))
    # In the order in which sources fill up, each is full if an even level of what is left would exceed it.
    earlier = Window.orderBy("full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(
        F.sum(most * F.col("source_size")).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = F.max(F.when(F.col("full") > F.col("level"), F.col("level"))).over(everything)
    return (sources.withColumn("level", left / weight_left).withColumn("level", level)
            .select("source", "source_size", F.least(
                most * F.col("source_size"),
                F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf")))).alias("target")))


def rate(size: Column, tilt: Column, most: float) -> Column:
    """Expected copies of a document; 1 at a tilt of 0."""
    return most / (1 + (most - 1) * F.exp(-tilt * size))


def balance(sizes: DataFrame, targets: DataFrame, stages: StageWriter, most: float) -> DataFrame:
    """``targets`` with the ``tilt`` of each source, by Newton steps kept within a bracket."""
    counts = stages.write(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    scale = counts.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("scale"))
    state = (targets.join(scale, targets.source.eqNullSafe(scale.source), "left").drop(scale.source)
             .select("source", "source_size", "target", F.coalesce("scale", F.lit(1.0)).alias("scale"),
                     F.when(F.col("target") >= most * F.col("source_size"), F.lit(float("inf")))
                     .otherwise(0.0).alias("tilt"),
                     F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"),
                     (F.col("target") >= most * F.col("source_size")).alias("done")))
    state, step = stages.write(state, "tilts-0"), 0
    while state.where("not done").limit(1).count():
        step += 1
        open_, c = state.where("not done").select(F.col("source").alias("own"), "tilt"), F.col("n") * F.col("size")
        r = rate(F.col("size"), F.col("tilt"), most)
        sums = counts.join(open_, counts.source.eqNullSafe(open_.own)).groupBy("own").agg(
            F.sum(c * r).alias("words"), F.sum(c * F.col("size") * r * (1 - r / most)).alias("slope"))
        miss = F.col("words") - F.col("target")
        low = F.when(miss < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(miss >= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - miss / F.col("slope")
        inside = (F.col("slope") > 0) & (newton > low) & (newton < high)
        wider = 2 * F.col("tilt") - F.signum(miss) / F.col("scale")
        middle = F.when((low > float("-inf")) & (high < float("inf")), (low + high) / 2).otherwise(wider)
        done = F.abs(miss) <= TOLERANCE * F.col("target")
        stepped = state.join(sums, state.source.eqNullSafe(sums.own), "left").select(
            "source", "source_size", "target", "scale",
            F.when(F.col("done") | done, F.col("tilt")).when(inside, newton).otherwise(middle).alias("tilt"),
            F.when(F.col("done"), F.col("low")).otherwise(low).alias("low"),
            F.when(F.col("done"), F.col("high")).otherwise(high).alias("high"),
            (F.col("done") | done | (low >= high) | (middle == F.col("tilt"))).alias("done"))
        state = stages.write(stepped, f"tilts-{step}")
    return state.select("source", "source_size", "target", "tilt")


def _rounding(size: Column, draw: Column, tilt: Column, most: float) -> tuple[Column, Column, Column]:
    """Sure copies of a document, its place in the queue for one more, and that place's step."""
    expected = F.when(size > 0, rate(size, tilt, most)).otherwise(0.0)
    place = draw - (expected - F.floor(expected))
    return F.floor(expected), place, F.floor((place + 1) * (STEPS // 2))


def cut_offs(sizes: DataFrame, tilts: DataFrame, stages: StageWriter, most: float) -> DataFrame:
    """``tilts`` with the place in the queue (``step``, ``cut``) up to which a source's documents get one more copy."""
    own = tilts.select(F.col("source").alias("own"), "target", "tilt")
    sure, place, step = _rounding(F.col("size"), F.col("draw"), F.col("tilt"), most)
    queue = (sizes.where("size > 0").join(own, sizes.source.eqNullSafe(own.own))
             .select("source", "size", "target", sure.alias("sure"), place.alias("place"), step.alias("step")))
    steps = stages.write(queue.groupBy("source", "step").agg(
        F.sum("size").alias("more"), F.sum(F.col("sure") * F.col("size")).alias("sure"),
        F.first("target").alias("target")), "queue-steps")
    whole, so_far = Window.partitionBy("source"), Window.partitionBy("source").orderBy("step")
    crossing = (steps.withColumn("missing", F.col("target") - F.sum("sure").over(whole))
                .withColumn("reached", F.sum("more").over(so_far))
                .where("reached >= missing").groupBy("source")
                .agg(F.min_by(F.struct("step", (F.col("missing") - F.col("reached") + F.col("more")).alias("missing")),
                              "step").alias("at")).select(F.col("source").alias("own"), "at.*"))
    crossing = stages.write(crossing, "queue-crossing")
    # Only the documents in one step of 65,536 are put in order.
    last = queue.join(crossing, queue.source.eqNullSafe(crossing.own) & (queue.step == crossing.step)).select(
        "source", "place", "size", "missing")
    near = (last.groupBy("source", "place").agg(F.sum("size").alias("size"), F.first("missing").alias("missing"))
            .withColumn("reached", F.sum("size").over(Window.partitionBy("source").orderBy("place")))
            .where("abs(reached - missing) < abs(missing)").groupBy("source")
            .agg(F.min_by("place", F.struct(F.abs(F.col("reached") - F.col("missing")), "place")).alias("cut")))
    near = near.select(F.col("source").alias("near"), "cut")
    return stages.write(
        tilts.join(crossing.select("own", "step"), tilts.source.eqNullSafe(F.col("own")), "left")
        .join(near, tilts.source.eqNullSafe(F.col("near")), "left")
        .select("source", "source_size", "target", "tilt",
                F.coalesce("step", F.lit(STEPS + 1)).alias("step"), F.coalesce("cut", F.lit(-2.0)).alias("cut")), "mix")


def mix_sources(docs: DataFrame, stages: StageWriter, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """``docs`` with how often the mix takes each document.

    Adds ``size`` (words), ``source_size`` and ``target`` (words of its source and
    how many the mix wants) and ``copies`` (0 to ``most``), with a leading
    underscore where ``docs`` has such columns.  See ``source_targets`` for the
    targets.  Texts without words have size 0 and no copies.  A NULL source is a
    source of its own.  The choice depends on ids and texts alone, so reruns
    agree; rows that repeat in full are taken alike.
    """
    size = word_count(F.col(text))
    draw = (F.xxhash64(F.lit("mix"), F.col(doc_id), F.col(text)).bitwiseAND(F.lit((1 << 52) - 1))) / float(1 << 52)
    sizes = stages.write(docs.select(F.col(source).alias("source"), size.alias("size"), draw.alias("draw")), "sizes")
    targets = stages.write(source_targets(sizes, weights, share, most), "targets")
    plan = cut_offs(sizes, balance(sizes, targets, stages, most), stages, most)
    names = fresh(docs, "size", "source_size", "target", "copies", "own_source", "tilt", "step", "cut", "draw")
    n_size, n_source_size, n_target, n_copies, own, tilt, step, cut, n_draw = names
    plan = plan.toDF(own, n_source_size, n_target, tilt, step, cut)
    sure, place, at = _rounding(F.col(n_size), F.col(n_draw), F.col(tilt), most)
    more = (at < F.col(step)) | ((at == F.col(step)) & (place <= F.col(cut)))
    copies = F.when(F.col(n_size) > 0, F.least(sure + more.cast("long"), F.lit(int(most)))).otherwise(0)
    return (docs.withColumn(n_size, size).withColumn(n_draw, draw)
            .join(plan, docs[source].eqNullSafe(plan[own]))
            .select(*(docs[f"`{c}`"] for c in docs.columns), n_size, n_source_size, n_target, copies.alias(n_copies)))


def take_copies(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """The mix itself: each row as often as ``copies`` says."""
    return mixed.select("*", F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int")))).drop("col")
