"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source is shuffled, concatenated and split into blocks with a fixed word count. The mix is a
sequence of slots. A slot's van der Corput point, mapped through the cumulative weights, selects its
source, and a source's n-th slot is assigned its n-th block. Any contiguous range of the mix
therefore matches the target proportions to within a few blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    getbit,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from loanlens.functions.columns import bind_once
from loanlens.llm.corpus import deduplicate_by_key, materialize
from loanlens.llm.texts import WORD_PATTERN, null_to_empty
from loanlens.operators.joins import lookup_join
from loanlens.operators.ordered import (
    WindowMetric,
    preceding_frame,
    key_total,
    position,
    running_sum,
    scan_in_order,
)

# Weights keyed by source name, or a sequence assigned round-robin to the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]


def _with_running_aggregates(
    sources: DataFrame, order_by: list, **metrics: WindowMetric
) -> DataFrame:
    """Add running aggregates across all sources. Scales to any number of sources."""
    return scan_in_order(
        sources.withColumn("all", lit(0)), ["all"], order_by, **metrics
    ).drop("all")


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        ]
        return coalesce(*cases, lit(0.0))
    weight_index = (col("source_no") - 1) % len(weights)
    return lit([float(weight) for weight in weights])[weight_index]


def _with_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Allocate the budget by weight, capping each source and redistributing the excess.

    This is water-filling: sources reach their caps in order of cap / weight. For each source,
    capping all preceding sources leaves a number of words per unit of weight for the rest. The
    maximum of these values is the level at which redistribution converges.
    """
    cap = when(col("weight") > 0, col("source_size") * float(max_repeats)).otherwise(
        0.0
    )
    sources = sources.withColumn("cap", cap)
    running_totals = _with_running_aggregates(
        sources,
        [try_divide("cap", "weight"), "source_no"],
        caps=running_sum("cap"),
        weights=running_sum("weight"),
        all_weights=key_total("weight"),
        all_words=key_total("source_size"),
    )
    remaining_words = col("all_words") * budget - (col("caps") - col("cap"))
    remaining_weight = col("all_weights") - (col("weights") - col("weight"))
    level = (
        running_totals.agg(
            F.max(try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn("target", least("cap", col("weight") * level)).drop("cap")


def _plan_sources(
    sizes: DataFrame,
    weights: Weights,
    budget: float,
    max_repeats: float,
    block_words: int,
) -> DataFrame:
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    numbered = _with_running_aggregates(
        materialize(totals, "sources"),
        [isnull("source"), "source"],
        source_no=position(),
    )
    targets = _with_targets(
        numbered.withColumn("weight", _source_weight(weights)), budget, max_repeats
    )
    quota = least(F.round("target"), floor(col("source_size") * max_repeats)).cast(
        "long"
    )
    quotas = targets.withColumns({"quota": quota, "blocks": ceil(quota / block_words)})
    return materialize(
        _with_running_aggregates(
            quotas, ["source_no"], blocks_so_far=running_sum("blocks")
        ),
        "targets",
    )


def _with_offsets(df: DataFrame, order_by: list[str], amount: Column) -> DataFrame:
    """Add ``offset``, the per-source exclusive prefix sum of ``amount`` by ``part``, ``order_by``.

    Splitting a source of n rows into about sqrt(n) parts keeps window partitions near sqrt(n) rows.
    """
    partition_cols = ["source_no", "part"]
    preceding_parts = preceding_frame(Window.partitionBy("source_no").orderBy("part"))
    part_offsets = (
        df.groupBy(partition_cols)
        .agg(F.sum(amount).alias("amount"))
        .select(*partition_cols, F.sum("amount").over(preceding_parts).alias("carried"))
    )
    local_offset = F.sum(amount).over(
        preceding_frame(Window.partitionBy(partition_cols).orderBy(order_by))
    )
    offset = zeroifnull("carried") + zeroifnull(local_offset)
    return (
        df.join(part_offsets, partition_cols)
        .withColumn("offset", offset)
        .drop("part", "carried")
    )


def _van_der_corput(index: Column, bits: int) -> Column:
    """Return the base-2 radical inverse of ``index``, scaled by 2^bits."""
    digits = [getbit(index, lit(bit)).cast("long") for bit in range(bits)]
    reversed_bits = (
        shiftleft(digit, shift) for shift, digit in enumerate(reversed(digits))
    )
    return sum(reversed_bits, lit(0).cast("long"))


def _slots(sources: DataFrame) -> DataFrame:
    """Build the schedule as rows of (slot, source_no, block).

    The first 2^k points hit each multiple of 2^-k once, so assigning a source one multiple per
    block gives it exactly one slot per block. Points past the last source's range are unused.
    """
    num_blocks, num_sources = sources.agg(F.sum("blocks"), count("*")).first()
    bits = max((num_blocks or 0) - 1, 0).bit_length()
    points = sources.sparkSession.range(1 << bits).select(
        col("id").alias("slot"), _van_der_corput(col("id"), bits).alias("point")
    )

    def to_bin(point: Column) -> Column:
        """Return a point's range-join bin. Bins are sized to hold few points and few sources."""
        return shiftright(
            point, max(min(bits // 2, bits - num_sources.bit_length() + 3), 0)
        )

    low = col("blocks_so_far") - col("blocks")
    high = col("blocks_so_far") - 1
    source_ranges = sources.where("blocks > 0").withColumn(
        "cell", explode(sequence(to_bin(low), to_bin(high)))
    )
    part = floor(col("slot") / (1 << bits) * sqrt("blocks"))
    assigned = (
        points.withColumn("cell", to_bin(col("point")))
        .join(source_ranges, "cell")
        .where(col("point").between(low, high))
        .select("slot", "source_no", part.alias("part"))
    )
    return _with_offsets(assigned, ["slot"], lit(1)).withColumnRenamed(
        "offset", "block"
    )


def _with_source(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    join_key = struct("source")
    keyed_sources = sources.withColumn("name", join_key).drop("source")
    return lookup_join(sizes.withColumn("name", join_key), keyed_sources, "name").drop(
        "name"
    )


def _assign_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents into pieces at block boundaries. Each epoch has its own random order."""
    num_parts = ceil(sqrt("documents"))
    epochs = sequence(lit(0), ceil(col("quota") / col("source_size")).cast("int") - 1)
    shuffled = (
        _with_source(sizes, sources)
        .where("size > 0 AND quota > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))
        .withColumn("part", col("epoch") * num_parts + pmod("lot", num_parts))
    )
    start = col("offset")
    end = least(col("offset") + col("size"), "quota")
    spanned_blocks = sequence(
        floor(start / block_words), floor((end - 1) / block_words)
    )
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    return (
        _with_offsets(shuffled, ["lot", "doc_id"], col("size"))
        .where(start < end)
        .withColumn("block", explode(spanned_blocks))
        .select(
            "source_no",
            "block",
            (piece_start - block_start).alias("position"),
            "doc_id",
            "source",
            "epoch",
            (piece_start - start).alias("first_word"),
            (least(end, block_start + block_words) - piece_start).alias("words"),
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """The plan for a weighted mix of sources.

    Each row of ``pieces`` places ``words`` words of ``doc_id``, starting at ``first_word``, at word
    offset ``position`` in ``slot``, for pass ``epoch`` over ``source``. Indices are zero-based.
    Sort by (slot, position) to read the mix in order. Slot numbers are not contiguous.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (words, including repeats) and source."""
        words_used = self.pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
        return (
            _with_source(self.sizes, self.sources)
            .join(words_used, "doc_id", "left")
            .withColumn("taken", zeroifnull("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def texts(self) -> DataFrame:
        """Return the pieces with their ``text``, preserving whitespace between words."""

        def with_text(words: Column, piece: Column) -> Column:
            piece_words = F.slice(
                words, piece.first_word.cast("int") + 1, piece.words.cast("int")
            )
            return piece.withField("text", array_join(piece_words, ""))

        pieces_by_doc = self.pieces.groupBy("doc_id").agg(
            collect_list(struct(self.pieces.columns)).alias("pieces")
        )
        words_with_whitespace = regexp_extract_all(
            "text", lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )
        pieces_with_text = bind_once(
            words_with_whitespace,
            lambda words: transform("pieces", lambda piece: with_text(words, piece)),
        )
        return self.docs.join(pieces_by_doc, "doc_id").select(inline(pieces_with_text))


def mix_sources(
    docs: DataFrame,
    weights: Weights = (3, 1, 2),
    *,
    budget: float = 1.5,
    max_repeats: float = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with ``budget`` times the word count of ``docs`` (doc_id, text, source).

    Each source is capped at ``max_repeats`` epochs; any shortfall is redistributed to the others by
    weight. Targets are rounded to whole words, so a source's last document may be truncated and its
    last block may be partial. The mix is deterministic given the rows and the seed.

    A null source is treated as a separate source and sorts last. Sources missing from a ``weights``
    mapping are excluded. Null or blank texts have size 0 and are excluded. Rows with a null doc_id
    are dropped, and the rest are deduplicated by doc_id. Empty input produces an empty mix.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text", "source")
    word_count = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("long")
    sizes = materialize(
        docs.select("doc_id", "source", word_count.alias("size")), "sizes"
    )
    sources = _plan_sources(sizes, weights, budget, max_repeats, block_words)
    join_keys = ["source_no", "block"]
    pieces = (
        _slots(sources)
        .join(_assign_blocks(sizes, sources, block_words, seed), join_keys)
        .drop(*join_keys)
    )
    return MixPlan(docs, sizes, sources, pieces)
