"""Fuzzy name matching: find the exact nearest known name by edit distance, without a cross join.

Names are split into eight chunks. Two edits affect at most two of them, so a name and a value within two
edits of it match once the right two chunks are masked. Each name is indexed in a bucket for each of its 28
masks, and a value is compared only with the names that share one of its buckets.

Near-identical names, such as serial numbers, produce oversized buckets, which are not compared pairwise.
Instead, their two masked chunks are split into eight again, and so on down to single characters, where a match
proves the distance and only the first name needs to be kept. A text is therefore expanded further only at
positions where many names differ from it, and its rows carry an id and a hash instead of the text.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec
from dealwake.operators.joins import deduplicate_by_name, lookup, union_by_name
from dealwake.operators.star import Replicas
from dealwake.session import get_shuffle_partitions
from dealwake.workspace import materialize

MAX_EDIT_DISTANCE = 2
_MAX_NAMES_COMPARED = 64

# Each of the two masked spans is split into this many chunks.
_NUM_SPLITS = 4


def suggest_repairs(replicas: Replicas, table: TableSpec) -> DataFrame:
    """Return the row count and nearest parent name for every foreign key value that has no parent row."""
    parent_names = union_by_name(
        deduplicate_by_name(replicas[parent.name], parent.natural_key)
        .toDF("text")
        .withColumn("scope", F.lit(column))
        for column, parent in table.parents.items()
    )
    fk_values = (
        replicas[table.name].unpivot([], list(table.parents), "scope", "text").dropna()
    )
    unmatched = materialize(
        fk_values.groupBy("scope", "text")
        .count()
        .join(parent_names, ["scope", "text"], "left_anti")
    )
    suggestions = unmatched.join(
        find_nearest_names(unmatched.drop("count"), parent_names),
        ["scope", "text"],
        "left",
    )
    return suggestions.toDF(
        "column_name", "value", "row_count", "suggestion", "distance"
    )


def find_nearest_names(
    values: DataFrame, names: DataFrame, max_bucket_size: int = _MAX_NAMES_COMPARED
) -> DataFrame:
    """Find each value's nearest ``name`` in the same scope and its Levenshtein ``distance``, if that is at most 2.

    Both inputs hold distinct pairs of ``scope`` and ``text``. Ties go to the first name in code point
    order. ``max_bucket_size`` only sets when a bucket is oversized; the result does not depend on it.
    """
    masked_values = _MaskedTexts(values, MAX_EDIT_DISTANCE)
    masked_names = _MaskedTexts(names, 0)
    pairs = (
        _generate_candidate_pairs(masked_values, masked_names, max_bucket_size)
        .distinct()
        .join(masked_values.rows, "id")
    )
    text_pairs = lookup(
        pairs, masked_names.rows.selectExpr("id AS name_id", "text AS name"), "name_id"
    )
    scored_pairs = text_pairs.withColumn(
        "distance", F.levenshtein("text", "name", MAX_EDIT_DISTANCE)
    )
    nearest = (
        scored_pairs.where(F.col("distance") >= 0)
        .groupBy("scope", "text")
        .agg(F.min(F.struct("distance", "name")).alias("nearest"))
    )
    return nearest.select("scope", "text", "nearest.name", "nearest.distance")


def _generate_candidate_pairs(
    values: _MaskedTexts, names: _MaskedTexts, max_bucket_size: int
) -> DataFrame:
    """Generate candidate pairs of a value's ``id`` and a ``name_id`` that include each value's nearest name."""
    value_masks = values.uncut()
    name_masks = names.uncut()
    candidates = []
    while True:
        value_masks = materialize(values.cut(value_masks))
        name_masks = names.cut(name_masks)
        buckets = materialize(
            lookup(
                name_masks,
                value_masks.select("blanking").distinct(),
                "blanking",
                "left_semi",
            )
        )
        bucket_sizes = buckets.groupBy("blanking").agg(
            F.count("*").alias("names"), F.max(_is_fully_split()).alias("finest")
        )
        oversized = materialize(
            bucket_sizes.where(F.col("names") > max_bucket_size).drop("names")
        )
        small_buckets = lookup(buckets, oversized, "blanking", "left_anti").selectExpr(
            "blanking", "id AS name_id"
        )
        candidates.append(lookup(value_masks, small_buckets, "blanking"))

        value_masks = lookup(value_masks, oversized, "blanking")
        name_masks = lookup(buckets, oversized, "blanking")
        any_fully_split, any_splittable = oversized.selectExpr(
            "any(finest)", "any(NOT finest)"
        ).first()
        if any_fully_split:
            patterns = names.patterns(name_masks.where("finest"))
            first_per_pattern = patterns.groupBy("pattern").agg(
                F.min_by("id", "text").alias("name_id")
            )
            candidates.append(
                lookup(
                    values.patterns(value_masks.where("finest")),
                    first_per_pattern,
                    "pattern",
                )
            )
        if not any_splittable:
            return union_by_name(pairs.select("id", "name_id") for pairs in candidates)
        value_masks = value_masks.where("NOT finest")
        name_masks = name_masks.where("NOT finest")


class _MaskedTexts:
    """Assigns ids to texts and generates the masks that match them to names within ``max_edits`` edits.

    A mask assumes a ``name_length``. The start and end offsets of its two masked spans are ``borders`` in such a
    name, and ``blanks`` in the text itself, where edits may have shifted them.
    """

    def __init__(self, texts: DataFrame, max_edits: int) -> None:
        self.rows = materialize(
            texts.select("scope", "text", F.monotonically_increasing_id().alias("id"))
        )
        self._edits = max_edits

    def uncut(self) -> DataFrame:
        """Return the initial masks, covering both halves of each text, for every possible name length."""
        name_lengths = self.rows.withColumn("growth", self._growths()).selectExpr(
            "id", "length(text) - growth AS name_length"
        )
        halves = F.expr(
            "array(0, int(name_length / 2), int(name_length / 2), name_length)"
        )
        return name_lengths.where("name_length >= 0").withColumn("borders", halves)

    def cut(self, masks: DataFrame) -> DataFrame:
        """Split the masked spans into chunks and emit a mask per chunk pair. ``blanking`` hashes the unmasked text."""
        chunk_pairs = F.array(
            *(
                F.struct(*map(F.lit, pair))
                for pair in combinations(range(2 * _NUM_SPLITS), 2)
            )
        )
        boundaries = F.array(
            *(
                _chunk_boundary(chunk_column, side)
                for chunk_column in ("first", "second")
                for side in (0, 1)
            )
        )
        # Repartition to use all cores before exploding; adaptive execution sees only the pre-explode size.
        repartitioned = masks.repartition(
            get_shuffle_partitions(masks.sparkSession), "id"
        )
        exploded = repartitioned.select(
            "*", F.inline(chunk_pairs).alias("first", "second")
        )
        refined_masks = exploded.select(
            "id", "name_length", boundaries.alias("borders")
        ).distinct()

        first_delta = F.col("growth")
        total_delta = F.length("text") - F.col("name_length")
        shifts = (0, first_delta, first_delta, total_delta)
        offsets = [
            F.col("borders")[index] + shift for index, shift in enumerate(shifts)
        ]
        unmasked = (
            _substring_between(F.lit(0), offsets[0]),
            _substring_between(offsets[1], offsets[2]),
            _substring_between(offsets[3], F.length("text")),
        )
        bucket_key = F.xxhash64("scope", "name_length", "borders", *unmasked)
        return (
            refined_masks.join(self.rows, "id")
            .withColumn("growth", self._growths())
            .where(F.abs(first_delta) + F.abs(total_delta - first_delta) <= self._edits)
            .where((offsets[0] <= offsets[1]) & (offsets[2] <= offsets[3]))
            .select(
                *refined_masks.columns,
                F.array(*offsets).alias("blanks"),
                bucket_key.alias("blanking"),
            )
        )

    def patterns(self, masks: DataFrame) -> DataFrame:
        """Hash each mask with one character from each masked span, or with an empty string as a wildcard.

        When a span covers one character of the name, the distance depends only on whether the value's span contains it.
        """
        rows = masks.join(self.rows, "id")
        offsets = F.col("blanks")
        for column, start, end in (
            ("first", offsets[0], offsets[1]),
            ("second", offsets[2], offsets[3]),
        ):
            character = _substring_between(
                F.col(column), F.least(F.col(column) + 1, end)
            )
            rows = rows.withColumn(
                column, F.explode(F.sequence(start, end))
            ).withColumn(column, character)
        return rows.select(
            "id", "text", F.xxhash64("blanking", "first", "second").alias("pattern")
        )

    def _growths(self) -> Column:
        return F.explode(F.sequence(F.lit(-self._edits), F.lit(self._edits)))


def _chunk_boundary(chunk_column: str, side: int) -> Column:
    """Return a chunk's start (side 0) or end (side 1) offset. Chunks are numbered across both masked spans."""
    start, end = (
        f"borders[int({chunk_column} DIV {_NUM_SPLITS}) * 2 + {index}]"
        for index in (0, 1)
    )
    return F.expr(
        f"int({start} + ({end} - {start}) * ({chunk_column} % {_NUM_SPLITS} + {side}) DIV {_NUM_SPLITS})"
    )


def _is_fully_split() -> Column:
    return F.expr("borders[1] - borders[0] <= 1 AND borders[3] - borders[2] <= 1")


def _substring_between(start: Column, end: Column) -> Column:
    return F.substring("text", start + 1, end - start)
