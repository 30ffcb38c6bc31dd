"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled, laid end to end and cut into blocks of
equally many words.  The mix is a sequence of slots.  Slot i stands at the
point frac(i * golden ratio); the source whose stretch of the cumulated
weights holds that point fills it, so each prefix of the mix keeps close to
the weights.  The n-th slot of a source takes its n-th block, beginning again
once all are used.

Running positions are built in two steps, totals of bounded chunks and then
rows within a chunk, so a source may hold most of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import row_id, shown_id, stored, table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 64
CHUNKS = 4096
CELLS = 4096
GOLDEN = 0.6180339887498949
HIGH = 2**20
GOLDEN_HIGH = 0.6077874097403510  # frac(HIGH * GOLDEN)


def before(df: DataFrame, group: str, chunk: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of `value` over the group's rows that come earlier by (chunk, order)."""
    chunks = df.groupBy(group, chunk).agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(group, chunk, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(chunks, [group, chunk])
        .withColumn(name, (F.col(name) + F.col("__before")).cast("long"))
        .drop("__before")
    )


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("s"), "source"), F.lit("~none"))


def _size() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")


def _copy_number(*columns: str) -> Column:
    """Tells rows apart that agree in the columns."""
    return F.row_number().over(Window.partitionBy(*columns).orderBy(columns[0]))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words each source should give: one row per source.

    Sources in code point order, a missing one last, take the weights in turn
    and share the words of all.  A target stops at `most` times its source's
    size; what is over is shared by weight among the rest.  In the order of
    (limit / weight) the limited sources come first, and the common level of
    the others is the highest that any prefix leaves.
    """
    by_source = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy("source_key"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    in_turn = Window.orderBy(limit / F.col("weight"), "source_key")
    rest = in_turn.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.sum(limit).over(in_turn) + limit) / F.sum("weight").over(rest)
    return (
        by_source.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source_key",
            "source_size",
            F.least(limit.cast("double"), F.col("weight") * F.col("level")).alias("target"),
        )
    )


def _schedule(spark: SparkSession, plan: DataFrame) -> DataFrame:
    """The slots of the mix in order: slot, source_key, block, pass."""
    slots = int(plan.agg(F.sum("slots")).first()[0] or 0)
    upto = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high = F.sum("slots").over(upto) / F.lit(float(max(slots, 1)))
    stretches = (
        plan.withColumn("high", high)
        .withColumn("low", F.col("high") - F.col("slots") / F.lit(float(max(slots, 1))))
        .withColumn("cell", F.explode(F.sequence(*[F.floor(F.col(c) * CELLS).cast("int") for c in ("low", "high")])))
    )
    upper, lower = F.floor(F.col("id") / HIGH), F.col("id") % HIGH
    point = upper * F.lit(GOLDEN_HIGH) - F.floor(upper * F.lit(GOLDEN_HIGH)) + lower * F.lit(GOLDEN)
    filled = (
        spark.range(slots)
        .select(F.col("id").alias("slot"), (point - F.floor(point)).alias("point"))
        .withColumn("cell", F.floor(F.col("point") * CELLS).cast("int"))
        .join(stretches, "cell")
        .filter("point >= low and point < high")
        .withColumn("chunk", F.floor(F.col("slot") / 65536))
        .select("slot", "source_key", "chunk", "blocks")
    )
    turn = before(filled, "source_key", "chunk", ["slot"], F.lit(1), "turn")
    return turn.select(
        "slot",
        "source_key",
        (F.col("turn") % F.col("blocks")).alias("block"),
        F.floor(F.col("turn") / F.col("blocks")).alias("pass"),
    )


def mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, block_words: int = BLOCK_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Mix the documents; returns what the mix takes, and the documents' sizes and targets.

    The first table has a row for each slot and document in it: slot, pass,
    source_key, doc_key, from_word and to_word of the document.  The second
    has a row per document: doc_key, doc_id, size, source_size, target.
    A missing source is a source of its own; documents without words are in no
    slot.  Rows that repeat a doc_id stand side by side and count each.
    """
    spark = docs.sparkSession
    sizes = docs.select(
        row_id().alias("doc_id"), _source_key().alias("source_key"), _size().alias("size")
    ).withColumns({"shuffled": F.xxhash64("doc_id", F.lit(7)), "copy": _copy_number("doc_id", "source_key", "size")})
    sizes = stored(sizes, "document_sizes")
    targets = source_targets(sizes, weights, most)
    # Blocks of one source are equally long; each holds about block_words.
    blocks = F.greatest(F.lit(1), F.round(F.col("source_size") / block_words)).cast("long")
    slots = F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long")
    plan = targets.withColumn("blocks", blocks).withColumn(
        "slots", F.when(F.col("source_size") > 0, slots).otherwise(0)
    )
    plan = stored(plan, "source_plan")

    chunk = F.shiftrightunsigned("shuffled", 64 - CHUNKS.bit_length() + 1).cast("int")
    placed = before(
        sizes.withColumn("chunk", chunk), "source_key", "chunk", ["shuffled", "doc_id", "copy"], F.col("size"), "begins"
    )
    placed = placed.join(plan.drop("slots"), "source_key").withColumn("doc_key", F.struct("doc_id", "source_key", "size", "copy"))
    placed = stored(placed, "placed_documents")
    width = F.col("source_size") / F.col("blocks")
    held = placed.filter("size > 0").withColumn(
        "block",
        F.explode(
            F.sequence(
                F.floor(F.col("begins") / width).cast("long"),
                F.least(F.floor((F.col("begins") + F.col("size") - 1) / width).cast("long"), F.col("blocks") - 1),
            )
        ),
    )
    first = F.ceil(F.col("block") * F.col("source_size") / F.col("blocks"))
    last = F.ceil((F.col("block") + 1) * F.col("source_size") / F.col("blocks"))
    held = held.select(
        "source_key",
        "block",
        "doc_key",
        F.greatest(F.lit(0), first - F.col("begins")).cast("long").alias("from_word"),
        F.least(F.col("size"), last - F.col("begins")).cast("long").alias("to_word"),
    ).filter("from_word < to_word")
    taken = _schedule(spark, plan).filter(F.col("pass") < most).join(held, ["source_key", "block"])
    return taken, placed.select("doc_key", "doc_id", "size", "source_size", "target")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns.

    A document taken twice is there twice.  Where a source's last pass ends
    inside a document, that copy has only the words taken, joined by spaces.
    """
    taken, _ = mix(docs)
    spans = taken.groupBy("doc_key", "pass").agg(
        F.min("from_word").alias("__from"), F.sum(F.col("to_word") - F.col("from_word")).cast("int").alias("__words")
    )
    keys = ["__id", "__source", "__size", "__copy"]
    spans = spans.select(
        *[F.col(f"doc_key.{c}").alias(k) for c, k in zip(("doc_id", "source_key", "size", "copy"), keys, strict=True)],
        "__from",
        "__words",
    )
    words = F.regexp_extract_all(F.col("text"), F.lit(WORD), F.lit(0))
    part = F.array_join(F.slice(words, F.col("__from").cast("int") + 1, F.col("__words")), " ")
    text = F.when(F.col("__words") < F.col("__size"), part).otherwise(F.col("text"))
    rows = docs.withColumns({"__id": row_id(), "__source": _source_key(), "__size": _size()})
    rows = rows.withColumn("__copy", _copy_number(*keys[:3]))
    return rows.join(spans, keys).select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's size and target."""
    taken, documents = mix(table(spark, root, "documents"))
    words = taken.groupBy("doc_key").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return documents.join(words, "doc_key", "left").select(
        shown_id().alias("doc_id"),
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )
