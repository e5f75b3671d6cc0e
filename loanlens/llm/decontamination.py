"""Detect benchmark contamination in training documents, including reordered or edited items.

Documents are matched to items on seeds (short word n-grams). When the shared seeds could cover
enough of an item, greedy string tiling computes its actual coverage in the document.

The benchmark is sent to the executors in size-bounded blocks, and the documents are scanned once
per block. Documents are never shuffled, so a very common passage cannot cause data skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    inline,
    isnotnull,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from loanlens.llm.arrays import (
    KeyIndex,
    Ragged,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from loanlens.llm.corpus import materialize
from loanlens.llm.texts import map_texts, term_hashes
from loanlens.llm.tiling import Tile, greedy_tiles
from loanlens.operators.frames import union_all
from loanlens.operators.joins import lookup_join
from loanlens.operators.ordered import position, running_sum, scan_in_order

_TILE_TYPE = pa.struct([(name, pa.int32()) for name in Tile._fields])
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("item_no", pa.int64()),
            ("coverage", pa.float64()),
            ("tiles", pa.list_(_TILE_TYPE)),
        ]
    )
)
_MATCHES_DDL = (
    "array<struct<item_no: long, coverage: double,"
    " tiles: array<struct<item_start: int, doc_start: int, length: int>>>>"
)


class _SeedIndex:
    """Inverted index from seed hashes to word positions for one block of benchmark items."""

    def __init__(self, items: pa.Table, seed_words: int, min_coverage: float):
        self._seed_words = seed_words
        self._min_coverage = min_coverage
        self._item_nos = items["item_no"].to_numpy()
        self._words = term_hashes(items["text"].combine_chunks())
        seeds = window_hashes(self._words, seed_words)
        order = np.argsort(seeds.values)
        positions = concat_ranges(self._words.starts, seeds.sizes)[order]
        self._places = Ragged(positions, run_offsets(seeds.values[order]))
        self._seeds = KeyIndex(seeds.values[order][self._places.starts])

    def _candidates(self, seed_ids: np.ndarray) -> np.ndarray:
        """Return items whose seed coverage, an upper bound on tile coverage, meets the threshold."""
        starts = self._places.offsets[seed_ids]
        ends = self._places.offsets[seed_ids + 1]
        positions = np.sort(self._places.values[concat_ranges(starts, ends - starts)])
        item_indices = np.searchsorted(self._words.offsets, positions, side="right") - 1
        by_item = Ragged(positions, run_offsets(item_indices))
        newly_covered = np.diff(positions, prepend=-self._seed_words).clip(
            max=self._seed_words
        )
        items = item_indices[by_item.starts]
        word_counts = self._words.offsets[items + 1] - self._words.offsets[items]
        return items[by_item.sum(newly_covered) / word_counts >= self._min_coverage]

    def _tile(self, doc_words: np.ndarray, seed_ids: np.ndarray) -> Iterator[tuple]:
        for item in self._candidates(np.unique(seed_ids)):
            item_words = self._words[item]
            tiles = greedy_tiles(
                item_words, doc_words, min(self._seed_words, len(item_words))
            )
            coverage = sum(tile.length for tile in tiles) / len(item_words)
            if coverage >= self._min_coverage:
                yield self._item_nos[item], coverage, tiles

    def match(self, texts: pa.Array) -> pa.Array:
        words = term_hashes(texts)
        seeds = window_hashes(words, self._seed_words)
        hits, seed_ids = self._seeds.find(seeds.values)
        shared_seeds = Ragged(seed_ids, np.searchsorted(hits, seeds.offsets))
        matches = [[]] * len(texts)
        for row in np.flatnonzero(shared_seeds.sizes):
            matches[row] = list(self._tile(words[row], shared_seeds[row]))
        return pa.array(matches, _MATCHES_TYPE)


def _split_into_blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Number the distinct items and split them into blocks of at most ``block_bytes`` plus one item."""
    items = benchmark.where(isnotnull("text")).select("item_id", "text").distinct()
    text_bytes = octet_length("text")
    numbered = scan_in_order(
        items.withColumn("all", lit(0)),
        ["all"],
        ["item_id", "text"],
        item_no=position(),
        end=running_sum(text_bytes),
    )
    block = floor((col("end") - text_bytes) / block_bytes)
    return materialize(
        numbered.select("item_no", "item_id", "text", block.alias("block")), "benchmark"
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    seed_words: int = 4,
    min_coverage: float = 0.5,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Match ``docs`` (doc_id, text) to the ``benchmark`` items (item_id, text) they contain.

    Returns doc_id, item_id, ``coverage`` and ``tiles`` for each pair where tiles of ``seed_words``
    or more words cover at least ``min_coverage`` of the item's words, with no false negatives.
    Case and punctuation are ignored, and tile positions are zero-based word offsets.

    An item shorter than a seed could appear by chance, so it only matches a document consisting of
    that item alone. Null and blank texts never match. Duplicate items count once. Each row of
    ``docs`` is matched independently, and null ids are preserved. Empty input returns no rows.
    """
    items = _split_into_blocks(benchmark, block_bytes)
    blocks = sorted(row.block for row in items.select("block").distinct().collect())
    block_leaks = []
    for block in blocks or [0]:
        index = _SeedIndex(
            items.where(col("block") == block).toArrow(), seed_words, min_coverage
        )
        matched = docs.select(
            "doc_id", map_texts(index.match, _MATCHES_DDL, "text").alias("all")
        )
        block_leaks.append(
            materialize(matched.select("doc_id", inline("all")), "leaks")
        )
    leaks = lookup_join(
        union_all(block_leaks), items.select("item_no", "item_id"), "item_no"
    )
    return leaks.select("doc_id", "item_id", "coverage", "tiles")


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Flag contaminated documents using ``find_leaks`` with the given ``options``.

    Returns one row per non-null doc_id with ``contaminated``, ``n_items``, and the item_id, coverage
    and tiles of the highest-coverage item (null for clean documents). Ties go to the smaller item_id.
    """
    top_match = F.min(struct(-col("coverage"), "item_id", "coverage", "tiles"))
    leaks = (
        find_leaks(docs, benchmark, **options)
        .groupBy("doc_id")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"), top_match.alias("worst")
        )
    )
    doc_ids = docs.select("doc_id").where(isnotnull("doc_id")).distinct()
    return doc_ids.join(leaks, "doc_id", "left").select(
        "doc_id",
        isnotnull("worst").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "worst.item_id",
        "worst.coverage",
        "worst.tiles",
    )
