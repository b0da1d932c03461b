"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis), so better documents tend to come first. A source
whose target exceeds its size is taken in whole epochs; what remains of the
target is filled from the front of its key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.columns import read_table, word_count
from orderlake.session import materialize

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
# Keys are first summed in bins, so only a bin's rows are ever sorted together.
ROWS_PER_BIN = 200
# Weights that stand for all of a source's when its keys are dealt to bins of like size.
TYPICAL_WEIGHTS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target size of each source from rows (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn and share
    the size of all. A target stops at ``max_epochs`` times its source's size;
    the excess goes to the others by weight. Works on one row per source.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_epochs)
    ranked = sizes.withColumn("_weight", weight).withColumn("_cap", cap).withColumn("_full_at", F.col("_cap") / F.col("_weight"))
    everything = Window.partitionBy()
    fuller = Window.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    # With the sources that fill up first at their caps, the rest share by weight
    # at this level; the first source that does not fill up there fixes it.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(fuller), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(fuller), F.lit(0.0))
    )
    levels = ranked.withColumn("_level", level)
    fixed = F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything)
    target = F.least(F.col("_cap"), F.coalesce(fixed * F.col("_weight"), F.col("_cap")))
    return levels.select("source", "source_size", target.alias("target"))


def sampling_key(key: Column, weight: Column, seed: int) -> Column:
    """The document's draw, an exponential one divided by its weight; a larger weight makes a small value likelier."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(uniform) / weight


def share_before(key: Column, weights: Column) -> Column:
    """Which share of the keys to expect below ``key``, for documents with the given typical weights."""
    above = F.aggregate(weights, F.lit(0.0), lambda total, w: total + F.exp(-w * key))
    return 1 - above / F.size(weights)


def take_by_target(spark: SparkSession, sized: DataFrame, seed: int = 11, rows_per_bin: int = ROWS_PER_BIN) -> DataFrame:
    """How much of every document the mix takes.

    ``sized`` has doc_id, source, size (0 or more) and weight (above 0). Adds
    source_size, target and ``taken``: the size times the number of copies. The
    result follows from ids and ``seed``, so reruns agree; rows with one id and
    equal keys are told apart by size only.
    """
    typical = F.percentile_approx("weight", [(i + 0.5) / TYPICAL_WEIGHTS for i in range(TYPICAL_WEIGHTS)])
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"), typical.alias("_weights"))
    plan = materialize(
        spark,
        source_targets(sources.select("source", "source_size")).join(
            sources.select(F.col("source").alias("_s"), (F.col("_rows") / rows_per_bin + 1).cast("long").alias("_bins"), "_weights"),
            F.col("source").eqNullSafe(F.col("_s")),
        ).drop("_s"),
        "source_targets",
    )
    plan = plan.withColumns({
        "_epochs": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
    }).withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")).withColumnRenamed("source", "_source")
    keyed = sized.withColumn("_key", sampling_key(F.col("doc_id"), F.col("weight"), seed)).join(
        plan, F.col("source").eqNullSafe(F.col("_source"))
    ).withColumn("_bin", F.floor(share_before(F.col("_key"), F.col("_weights")) * F.col("_bins")))
    binned = keyed.groupBy("_source", "_bin").agg(F.sum("size").alias("_bin_size"))
    # Bins of a source are added up in two steps, so no task gets all of them.
    group = F.floor(F.col("_bin") / 1000)
    binned = binned.withColumn("_group", group)
    groups = binned.groupBy("_source", "_group").agg(F.sum("_bin_size").alias("_group_size"))
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(
        F.col("_source").alias("_gs"), F.col("_group").alias("_g"),
        F.coalesce(F.sum("_group_size").over(earlier("_source").orderBy("_group")), F.lit(0)).alias("_group_before"),
    )
    bins = binned.join(groups, F.col("_source").eqNullSafe(F.col("_gs")) & (F.col("_group") == F.col("_g"))).select(
        F.col("_source").alias("_bs"), F.col("_bin").alias("_b"),
        (F.col("_group_before") + F.coalesce(F.sum("_bin_size").over(earlier("_source", "_group").orderBy("_bin")), F.lit(0))).alias("_bin_before"),
    )
    placed = keyed.join(bins, F.col("_source").eqNullSafe(F.col("_bs")) & (F.col("_bin") == F.col("_b")))
    within = earlier("_source", "_bin").orderBy("_key", "doc_id", "size")
    before = F.col("_bin_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    # The document that straddles the target is taken if that ends nearer to it.
    chosen = (before + F.col("size") / 2 <= F.col("_rest")) & (F.col("_rest") > 0)
    copies = F.col("_epochs") + chosen.cast("long")
    return placed.withColumn("copies", copies.cast("long")).select(
        *sized.columns, "source_size", "target", "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )


def quality_weight(text: Column) -> Column:
    """A weight from 0.1 to 1 that falls with the share of symbols in a text; 1 if it is empty."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>!]"))
    share = F.coalesce(symbols / F.greatest(F.length(text), F.lit(1)), F.lit(0.0))
    return F.greatest(F.lit(0.1), 1 - 10 * share)


def sized_documents(docs: DataFrame) -> DataFrame:
    """Id, source, size in words and quality weight of each document."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), quality_weight(F.col("text")).alias("weight"))


def mix_documents(spark: SparkSession, docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it."""
    own = docs.withColumn("_row", F.struct(*[F.col(c) for c in docs.columns]))
    sized = own.select("doc_id", "source", word_count(F.col("text")).alias("size"), quality_weight(F.col("text")).alias("weight"), "_row")
    taken = take_by_target(spark, sized, seed)
    return taken.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document the target mix of sources takes."""
    sized = materialize(spark, sized_documents(read_table(spark, location, "documents")), "sized_documents")
    return take_by_target(spark, sized).select("doc_id", "size", "source_size", "target", "taken")
