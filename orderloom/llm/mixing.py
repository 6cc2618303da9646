"""Mix sources to target weights, in fixed-length blocks of words.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. For each output shard, sample the number of slots allocated to each source.
3. Map a source's n-th slot to a block through a permutation of its block indexes, using a
   different permutation for each epoch.
4. Join slots to blocks on source and block index.

Only sizes and positions are shuffled until ``with_piece_text`` joins the text. All randomness comes
from seeded hashes, so reruns and task retries are deterministic. Only built-in Spark functions are
used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.corpus import KEY, WORD, document_key, text_or_empty
from orderloom.llm.expressions import let
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import with_row_number
from orderloom.operators.slices import SLICE_COLUMN, assign_range_slices, running_totals
from orderloom.runtime.scratch import materialize, materialize_measuring

_SWAP_ROUNDS = 40
# Regardless of size, each source is packed in 2 ** _SLICE_BITS slices and sampled in bounded runs.
_SLICE_BITS = 10
_RUN_LENGTH = 4096


@dataclass(frozen=True)
class Mix:
    """A mix plan. ``stream`` wraps the source in a struct to make it a null-safe join key."""

    #: One row per input row: doc_id, stream, size and the ``offset`` of its first word.
    documents: DataFrame
    #: One row per source: stream, source_size and target.
    sources: DataFrame
    #: One row per document piece in an output block: shard, slot, ``position`` in the block,
    #: doc_id, ``first_word`` in the document and ``n_words``.
    pieces: DataFrame


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin in code point order, null last."""
    sources = docs.select("source").distinct()
    ranked = with_row_number(sources, [], [asc_nulls_last("source")], "place")
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 256,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the corpus word count, split across sources by ``weights``.

    Each source, and therefore each document, is used at most ``max_epochs`` times; any shortfall
    is redistributed to the other sources by weight. Each source contributes its target rounded to
    whole words, so the last block of an epoch or a target may be partial. Null is treated as a
    regular source, and sources without a positive weight contribute nothing. Duplicate rows and
    null ids are packed like any other row. Texts without words have size 0 and produce no pieces.
    """
    documents = _pack_documents(docs, seed)
    targets = _compute_source_targets(documents, weights, share, max_epochs)
    sources, n_slots = _with_quotas(targets, block_words)
    shard_counts = sample_shard_counts(sources, n_slots, shard_blocks, seed)
    slots = _assign_blocks(shard_counts, sources, block_words, seed)

    block_range = expr(
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    blocks = documents.filter("size > 0").withColumn("block", explode(block_range))
    block_start = col("block") * block_words
    start = greatest("offset", block_start)
    end = least(col("offset") + col("size"), block_start + col("room"))
    pieces = blocks.join(slots, ["stream", "block"]).select(
        "shard",
        "slot",
        (start - block_start).alias("position"),
        "stream",
        "doc_id",
        *KEY,
        "offset",
        (start - col("offset")).alias("first_word"),
        (end - start).alias("n_words"),
    )
    return Mix(
        documents,
        sources.select("stream", "source_size", "target"),
        pieces.filter("n_words > 0"),
    )


def summarize_usage(mix: Mix) -> DataFrame:
    """Return doc_id, size, source_size, target, ``taken`` (words used) and source per input row."""
    words_used = mix.pieces.groupBy("stream", "offset", *KEY).agg(
        F.sum("n_words").alias("taken")
    )
    usage = mix.documents.join(words_used, ["stream", "offset", *KEY], "left").fillna(
        {"taken": 0}
    )
    return lookup_join(usage, mix.sources, "stream").select(
        "doc_id", "size", "source_size", "target", "taken", "stream.source"
    )


def with_piece_text(mix: Mix, docs: DataFrame) -> DataFrame:
    """Return the pieces with their ``text``. Sort by shard, slot and position to get mix order."""
    piece = struct(
        "shard", "slot", "position", "stream.source", "doc_id", "first_word", "n_words"
    )
    pieces_by_doc = mix.pieces.groupBy(*KEY, "stream", "offset").agg(
        collect_list(piece).alias("pieces")
    )
    texts = docs.select(*document_key(), text_or_empty().alias("text")).distinct()

    def extract_pieces(words: Column) -> Column:
        def add_text(p: Column) -> Column:
            piece_words = F.slice(
                words, (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")
            )
            return p.withField("text", array_join(piece_words, " "))

        return transform("pieces", add_text)

    words = regexp_extract_all("text", lit(WORD), 0)
    return pieces_by_doc.join(texts, KEY).select(inline(let(words, extract_pieces)))


def assemble_blocks(pieces: DataFrame) -> DataFrame:
    """Concatenate ``with_piece_text`` output into one row per block: shard, slot, source, text."""
    sorted_pieces = sort_array(collect_list(struct("position", "text")))
    return pieces.groupBy("shard", "slot", "source").agg(
        array_join(sorted_pieces["text"], " ").alias("text")
    )


def sample_shard_counts(
    sources: DataFrame, n_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample multinomial ``(stream, shard, count)`` rows, conditioned on each source's ``quota``.

    Independent draws could miss a small source's target by a wide margin. Conditioning on the
    totals is equivalent to giving each source ``quota`` consecutive indexes (``ticket``) and
    randomly permuting all of them across the slots, which is how it is implemented here.
    """
    runs = sources.filter("quota > 0").select(
        "stream",
        "last_ticket",
        explode(
            expr(f"sequence(last_ticket - quota, last_ticket - 1, {_RUN_LENGTH})")
        ).alias("run"),
    )
    sample_indices = _repartition_for_explode(runs, "run").selectExpr(
        "stream",
        f"explode(sequence(run, least(run + {_RUN_LENGTH}, last_ticket) - 1)) AS ticket",
    )
    global_slot = permute_index(col("ticket"), lit(n_slots), lit(seed))
    assignments = sample_indices.select("stream", global_slot.alias("place"))
    return assignments.groupBy(
        "stream", expr(f"place div {shard_blocks}").alias("shard")
    ).count()


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(size)`` defined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table.
    """

    def swap_or_not(value: Column, round_key: Column) -> Column:
        partner = pmod(shiftright(round_key, 1) - value, size)
        should_swap = xxhash64(round_key, greatest(value, partner)) < 0
        return when(should_swap, partner).otherwise(value)

    rounds = sequence(lit(1), lit(_SWAP_ROUNDS))
    round_keys = transform(rounds, lambda round_number: xxhash64(key, round_number))
    return aggregate(round_keys, index.cast("long"), swap_or_not)


def _repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition before an explode; Spark would otherwise run the small input in a single task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _pack_documents(docs: DataFrame, seed: int) -> DataFrame:
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            *document_key(),
            struct("source").alias("stream"),
            regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size"),
        )
    )
    sort_hash = xxhash64(*KEY, lit(seed))
    sliced = doc_sizes.withColumn(SLICE_COLUMN, shiftright(sort_hash, 64 - _SLICE_BITS))
    end_offsets = running_totals(
        sliced, ["stream"], [sort_hash, *KEY], {"offset": col("size")}
    )
    return materialize(
        end_offsets.withColumn("offset", col("offset") - col("size")).drop(SLICE_COLUMN)
    )


def _compute_source_targets(
    documents: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``: its weight times a common scale, capped at its supply.

    This is water-filling: sources are exhausted in ascending order of supply / weight. Assuming
    any prefix of that order is exhausted gives a lower bound on the scale for the remaining
    sources, and the bound is exact for the correct prefix.
    """
    stream_weights = weights.groupBy(struct("source").alias("stream")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = documents.groupBy("stream").agg(F.sum("size").alias("source_size"))
    sources, totals = materialize_measuring(
        source_sizes.join(stream_weights, "stream", "left").withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "supply": col("source_size") * max_epochs,
            }
        ),
        words=F.sum("source_size"),
        supply=F.sum(when(col("weight") > 0, col("supply"))),
    )
    supply_ratio_desc = [desc(col("supply") / col("weight")), "stream"]
    cumulative = running_totals(
        assign_range_slices(sources.filter("weight > 0"), [], supply_ratio_desc),
        [],
        supply_ratio_desc,
        {"lasting_supply": col("supply"), "lasting_weight": col("weight")},
    )
    exhausted_supply = (totals["supply"] or 0) - col("lasting_supply")
    candidate_scales = (share * (totals["words"] or 0) - exhausted_supply) / col(
        "lasting_weight"
    )
    scale = cumulative.agg(F.max(candidate_scales)).first()[0] or 0.0
    return sources.withColumn("target", least("supply", col("weight") * scale))


def _with_quotas(targets: DataFrame, block_words: int) -> tuple[DataFrame, int]:
    """Return the sources with their block ``quota`` and its running total, plus the slot count."""
    quotas = targets.withColumns(
        {
            "words": F.round("target").cast("long"),
            "n_blocks": ceil(col("source_size") / block_words),
            SLICE_COLUMN: shiftright(xxhash64("stream"), 64 - _SLICE_BITS),
        }
    ).withColumn(
        "quota",
        expr(
            "IF(words = 0, 0, "
            f"(words div source_size) * n_blocks + ceil(words % source_size / {block_words}))"
        ),
    )
    cumulative = running_totals(quotas, [], ["stream"], {"last_ticket": col("quota")})
    sources, totals = materialize_measuring(
        cumulative.drop(SLICE_COLUMN), slots=F.sum("quota")
    )
    return sources, totals["slots"] or 0


def _assign_blocks(
    shard_counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return one row per slot: shard, slot, stream, source ``block`` and ``room`` (word limit)."""
    sliced = materialize(shard_counts).withColumn(
        SLICE_COLUMN, expr(f"shard div {_RUN_LENGTH}")
    )
    cumulative = running_totals(
        sliced, ["stream"], ["shard"], {"reached": col("count")}
    )
    draws = (
        _repartition_for_explode(lookup_join(cumulative, sources, "stream"), "shard")
        .withColumn("draw", explode(expr("sequence(reached - count, reached - 1)")))
        .withColumns(
            {"epoch": expr("draw div n_blocks"), "turn": expr("draw % n_blocks")}
        )
    )
    # Keep a source's partial block last in every epoch so each draw's word offset can be computed.
    index_in_epoch = col("turn")
    n_full_blocks = expr(f"source_size div {block_words}")
    permuted_index = permute_index(
        index_in_epoch, n_full_blocks, xxhash64("stream", "epoch", lit(seed))
    )
    word_offset = col("epoch") * col("source_size") + index_in_epoch * block_words
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("stream", "draw", lit(seed)), "stream", "draw"
    )
    return draws.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "stream",
        when(index_in_epoch < n_full_blocks, permuted_index)
        .otherwise(index_in_epoch)
        .alias("block"),
        least(lit(block_words), col("words") - word_offset).alias("room"),
    )
