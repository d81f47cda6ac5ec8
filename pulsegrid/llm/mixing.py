"""Mix sources to target weights in fixed-length blocks, with DataFrame operations only.

Each source's documents form one stream of words, cut into blocks of
``block_words``. A source gets a number of slots for its target; slots map
to blocks through a pseudorandom permutation, one for each pass over the
source, and all slots are dealt to output shards by one permutation of the
whole output. A shard's counts per source are thus a multinomial draw whose
totals over all shards are fixed, so that no source drifts from its target.
Slots and blocks then meet in an equi-join on (source, block), whose keys are
even however large a source is.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.text import WORD
from pulsegrid.session import materialize

ROUNDS = 24
SLOTS_PER_ROW = 4096
SLOTS_PER_TASK = 1 << 17


def permuted(x: Column, n: Column, key: Column) -> Column:
    """Place of ``x`` in a pseudorandom permutation of ``0 .. n-1`` chosen by ``key``.

    A swap-or-not shuffle: each round pairs every x with (k - x) mod n and
    swaps the pair on one hashed bit, which is a bijection for any n.
    """

    def one_round(at: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, i), n) - at, n)
        swap = F.xxhash64(F.greatest(at, other), key, i).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), one_round)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_passes: int) -> DataFrame:
    """Target of each source, from (source, size) rows of its documents.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words. A target stops at ``max_passes`` times its
    source; what it leaves is shared by weight among the others. The windows
    run over one row for each source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_room = Window.orderBy("room", "source_no")
    per_source = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(ordered) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(max_passes)))
        .withColumn("room", F.col("most") / F.col("weight"))
    )
    # Level at which all sources from this one on share what the fuller ones leave; the highest such level holds.
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(
        F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    level = left / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (
        per_source.withColumn("level", level)
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def _slots(targets: DataFrame, block_words: int, shard_slots: int) -> DataFrame:
    """Every output slot: shard, place in it, source, block, pass and words taken from the block's start.

    The source's short last block comes last in each pass and the last slot is
    cut, so a source gives exactly its rounded target.
    """
    b = F.lit(block_words)
    take, size = F.round("target").cast("long"), F.col("source_size")
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    counted = (
        targets.where(size > 0)
        .select("source_no", "source_size", take.alias("take"))
        .withColumn("per_pass", F.ceil(size / b))
        .withColumn("slots", F.expr("take div source_size") * F.col("per_pass") + F.ceil(F.col("take") % size / b))
        .withColumn("first_slot", F.coalesce(F.sum("slots").over(before), F.lit(0)))
        .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
        .where("slots > 0")
    )
    # Two steps, so that the slots of one large source are made by many tasks. Their number is set because the rows before look few.
    n_slots = counted.agg(F.sum("slots")).first()[0] or 0
    spread = counted.withColumn("from_slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(SLOTS_PER_ROW)))).repartition(
        n_slots // SLOTS_PER_TASK + 1, "source_no", "from_slot"
    )
    each = spread.withColumn(
        "slot", F.explode(F.sequence(F.col("from_slot"), F.least(F.col("from_slot") + SLOTS_PER_ROW, F.col("slots")) - 1))
    )
    whole = F.expr(f"source_size div {block_words}")
    nth = F.col("slot") % F.col("per_pass")
    pass_no = F.expr("slot div per_pass")
    place = permuted(F.col("first_slot") + F.col("slot"), F.col("all_slots"), F.lit("output"))
    return (
        each.withColumn("pass_no", pass_no)
        .withColumn(
            "block",
            F.when(nth < whole, permuted(nth, whole, F.struct("source_no", "pass_no"))).otherwise(whole),
        )
        .withColumn("words", F.least(b, size - nth * b, F.col("take") - F.col("pass_no") * size - nth * b))
        .withColumn("place", place)
        .select(
            "source_no", "block", "pass_no", "words",
            F.expr(f"place div {shard_slots}").alias("shard"), (F.col("place") % shard_slots).alias("shard_slot"),
        )
    )


def _positions(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows with ``starts``: words of the same source before the document.

    Running sums go by (source, hash bucket) and then over the buckets' sums;
    with about sqrt(rows) buckets, neither step gathers a large source.
    """
    buckets = max(1, isqrt(sizes.count()))
    rows = sizes.join(targets, F.expr("sizes.source <=> targets.source")).select(
        "row_id", "doc_id", "size", "source_no", "source_size", "target",
        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket"),
    )
    within = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "size", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
    sums = sums.select("source_no", "bucket", F.coalesce(F.sum("n").over(across), F.lit(0)).alias("bucket_starts"))
    return (
        rows.withColumn("starts", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(sums, ["source_no", "bucket"])
        .withColumn("starts", F.col("starts") + F.col("bucket_starts"))
        .drop("bucket", "bucket_starts")
    )


def sized_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words; 0 for a null text) and a ``row_id``, as a written table: ids are fixed by the write."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return materialize(docs.withColumn("size", words).withColumn("row_id", F.monotonically_increasing_id()))


def mix(
    sizes: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    max_passes: int = 2,
    block_words: int = 128,
    shard_slots: int = 16384,
) -> DataFrame:
    """The mix: one row for each piece of a document and each time a slot takes it.

    ``sizes`` has row_id, doc_id, source and size (see :func:`sized_rows`).
    Returned are its row_id, doc_id, size, source_size and target with shard,
    shard_slot, pass_no, first_word and n_words of the piece. A document that
    no slot takes has one row with n_words 0, and so has an empty one. A null
    source is a source; repeated rows are documents of their own; an empty
    table gives an empty mix.
    """
    sizes = sizes.select("row_id", "doc_id", "source", "size").alias("sizes")
    targets = materialize(source_targets(sizes, weights, share, max_passes)).alias("targets")
    b = F.lit(block_words)
    pieces = (
        _positions(sizes, targets)
        .withColumn("ends", F.col("starts") + F.col("size"))
        .withColumn(
            "block",
            F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.expr(f"starts div {block_words}"), F.expr(f"(ends - 1) div {block_words}")))),
        )
        .withColumn("piece_from", F.greatest(F.col("starts") - F.col("block") * b, F.lit(0)))
        .withColumn("piece_to", F.least(F.col("ends") - F.col("block") * b, b))
    )
    slots = _slots(targets, block_words, shard_slots)
    taken = F.greatest(F.least(F.col("piece_to"), F.coalesce("words", F.lit(0))) - F.col("piece_from"), F.lit(0))
    return pieces.join(slots.hint("merge"), ["source_no", "block"], "left").select(
        "row_id", "doc_id", "size", "source_size", "target", "shard", "shard_slot", "pass_no",
        (F.col("block") * b + F.col("piece_from") - F.col("starts")).alias("first_word"),
        F.coalesce(taken, F.lit(0)).alias("n_words"),
    )


def taken_words(mixed: DataFrame) -> DataFrame:
    """Words that the mix takes from each document, repeats counted."""
    return (
        mixed.groupBy("row_id", "doc_id", "size", "source_size", "target")
        .agg(F.sum("n_words").cast("long").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame, **mix_options) -> DataFrame:
    """The mixed corpus with the columns of ``docs``.

    One row for each document and pass over its source, holding the words that
    the mix takes in that pass, in order and with the white space after them.
    Other columns stay as they are, whatever their names, but ``n_chars`` becomes the new length.
    """
    own = ("doc_id", "source", "text")
    rows = sized_rows(docs.select(*own, F.struct(F.lit(0).alias(" "), *[c for c in docs.columns if c not in own]).alias("others")))
    pieces = mix(rows, **mix_options).where("n_words > 0")
    passes = pieces.groupBy("row_id", "pass_no").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("pieces"), F.sum("n_words").alias("n_taken")
    )
    # A one-element array binds the words, which are then split once and not for each piece.
    words = F.array(F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)))
    cut = F.transform(
        words,
        lambda w: F.array_join(
            F.flatten(F.transform("pieces", lambda p: F.slice(w, (p.first_word + 1).cast("int"), p.n_words.cast("int")))), ""
        ),
    )[0]
    text = F.when(F.col("n_taken") == F.col("size"), F.col("text")).otherwise(cut)
    out = rows.join(passes, "row_id").withColumn("text", text)
    kept = {c: F.col(c) if c in own else F.col("others")[c] for c in docs.columns} | {"n_chars": F.length("text").cast("long")}
    return out.select(*[kept[c].alias(c) for c in docs.columns])
