"""Group the rare spellings in a corpus under common words at edit distance 1.

Matching scans sorted blocks of words (:mod:`vouchlens.llm.edit_scan`), so no task loads the whole
vocabulary. A single edit leaves either the first or the second half of the shorter word unchanged,
so each half serves as a blocking key. Oversized blocks, such as those for a very common stem, are
split recursively in the same way without losing any matching pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.llm.arrays import find_runs, rebatch_by_group
from vouchlens.llm.corpus import settle, text_or_empty
from vouchlens.llm.edit_scan import SortedWords
from vouchlens.llm.expressions import ascii_lower
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.graph.forest import trace_to_roots
from vouchlens.operators.joins import lookup_join
from vouchlens.operators.sizing import ensure_parallelism
from vouchlens.workspace import pin_and_count

LETTERS = "[A-Za-z\u00c0-\u00ff]+"

# Blocks with more letters than this are split again.
_LIST_LETTERS = 1 << 16
# Words in a block share a prefix (``head``) and a suffix (``tail``). The edit falls in the ``core``
# between them, which has ``width`` or ``width + 1`` letters.
_BLOCK_KEY = ("head", "tail", "width")
_NEIGHBOUR_SCHEMA = "word string, n_near long, best string, best_n long"


def extract_words(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each match of ``letters``, lowercasing ASCII only.

    Texts are never truncated. Null or empty texts produce no rows.
    """
    words = F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(letters), 0)
    return ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", F.explode(words).alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
) -> DataFrame:
    """Map each distinct ``word`` that meets the length and count minimums to its canonical form.

    ``n`` is the word's row count in ``occurrences``, including duplicates. Two words are neighbours
    if they differ by one inserted, deleted or substituted code point, and ``n_near`` counts a
    word's neighbours. ``form`` is the most frequent neighbour (the first in code point order on
    ties), provided its count ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are
    null. ``root`` is the end of the chain of ``form`` links, which may be the word itself.

    Null words and other columns are ignored, words are compared in full regardless of length, and
    empty input gives an empty result.
    """
    if min_length < 1 or min_ratio <= 1:
        raise ValueError(
            "Words have at least one letter, and the ratio must be above 1."
        )
    vocabulary = settle(
        occurrences.select(
            F.make_valid_utf8(F.col("word").cast("string")).alias("word")
        )
        .filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    blocks = _build_candidate_blocks(vocabulary, min_length).repartition(*_BLOCK_KEY)
    neighbour_stats = blocks.sortWithinPartitions(*_BLOCK_KEY, "core").mapInArrow(
        _scan_blocks, _NEIGHBOUR_SCHEMA
    )

    meets_min_ratio = F.col("best_n") >= min_ratio * F.col("n")
    word_forms = settle(
        union_by_name([vocabulary, neighbour_stats])
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.expr("coalesce(sum(n_near), 0) AS n_near"),
            F.expr(
                "min_by(best, if(best IS NULL, NULL, struct(-best_n, best))) AS best"
            ),
            F.max("best_n").alias("best_n"),
        )
        .select(
            "word",
            F.when(meets_min_ratio, F.col("best")).alias("form"),
            "n",
            "n_near",
            F.when(meets_min_ratio, F.col("best_n")).alias("form_n"),
        )
    )
    roots = trace_to_roots(word_forms.selectExpr("word AS node", "form AS parent"))
    return word_forms.join(roots.selectExpr("node AS word", "root"), "word").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _build_candidate_blocks(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """Assign words to size-bounded blocks so that every pair at edit distance 1 shares a block."""
    length = F.length("word")
    by_length = (
        vocabulary.withColumn("width", F.explode(F.array(length, length - 1)))
        .filter(F.col("width") >= min_length)
        .selectExpr("'' AS head", "'' AS tail", "width", "word AS core", "n")
    )
    entries, finished_blocks = _split_entries(by_length), []
    while True:
        block_sizes = entries.groupBy(*_BLOCK_KEY).agg(
            F.sum(F.length("core")).alias("letters")
        )
        # Blocks of width 1 are already bounded by the alphabet size.
        oversized = block_sizes.filter(
            (F.col("letters") > _LIST_LETTERS) & (F.col("width") > 1)
        )
        oversized_keys, num_oversized = pin_and_count(oversized.select(*_BLOCK_KEY))
        if not num_oversized:
            return union_by_name([*finished_blocks, entries])
        small_blocks, large_blocks = (
            lookup_join(
                entries, oversized_keys, _BLOCK_KEY, spread_by=["core"], how=how
            )
            for how in ("left_anti", "left_semi")
        )
        finished_blocks.append(small_blocks)
        entries = settle(_split_entries(large_blocks))


def _split_entries(entries: DataFrame) -> DataFrame:
    """Emit two rows per entry, one for an edit in each half of its core."""
    width, core = F.col("width"), F.col("core")
    left_width = F.shiftright(width, 1)
    right_width = width - left_width
    extra_length = F.length(core) - width

    def build_entry(
        head: Column, tail: Column, new_width: Column, new_core: Column
    ) -> Column:
        fields = zip((head, tail, new_width, new_core), (*_BLOCK_KEY, "core"))
        return F.struct(*(value.alias(name) for value, name in fields))

    extended_tail = F.concat(F.right(core, right_width), "tail")
    extended_head = F.concat("head", F.left(core, left_width))
    halves = F.array(
        build_entry(
            F.col("head"),
            extended_tail,
            left_width,
            F.left(core, left_width + extra_length),
        ),
        build_entry(
            extended_head,
            F.col("tail"),
            right_width,
            F.right(core, right_width + extra_length),
        ),
    )
    return entries.select(F.inline(halves), "n").filter("width > 0")


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and ``best`` neighbour for each entry with a match in its block."""
    for entries, block_sizes in rebatch_by_group(batches, _BLOCK_KEY):
        cores = SortedWords(entries["core"], block_sizes)
        is_short = cores.lengths == entries["width"].to_numpy()
        matches = cores.scan(np.flatnonzero(is_short))
        # Skip insertions just before the tail: they also match at the start of another block's core.
        has_tail = pc.binary_length(entries["tail"]).to_numpy()[matches.queries] > 0
        is_first_match = ~is_short[matches.words] | (matches.queries < matches.words)
        pairs = np.stack([matches.queries, matches.words])
        pairs = pairs[:, is_first_match & ~(matches.is_extension & has_tail)]
        word_idx, neighbour_idx = np.concatenate([pairs, pairs[::-1]], axis=1)

        words = pc.binary_join_element_wise(
            entries["head"], entries["core"], entries["tail"], ""
        )
        counts = entries["n"].to_numpy()
        order = np.lexsort(
            (pc.rank(words).to_numpy()[neighbour_idx], -counts[neighbour_idx], word_idx)
        )
        starts, neighbour_counts = find_runs(word_idx[order])
        word_idx = word_idx[order[starts]]
        best_idx = neighbour_idx[order[starts]]
        columns = [
            words.take(word_idx),
            neighbour_counts,
            words.take(best_idx),
            counts[best_idx],
        ]
        yield pa.record_batch(columns, ["word", "n_near", "best", "best_n"])
