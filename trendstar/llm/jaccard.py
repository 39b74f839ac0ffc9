"""An exact Jaccard self-join on word shingles, using grouped prefix filtering.

Follows Bouros, Ge and Mamoulis (PVLDB 2012). With shingles sorted by ascending frequency, two
similar sets must share a shingle in their prefixes. Sets with the same size and prefix form a
group. The filters run on group pairs, and only those that pass are expanded into candidate member
pairs, which are verified against their full sets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstar.errors import SettingError
from trendstar.llm.blocks import BLOCK_BYTES, DocumentBlocks
from trendstar.llm.corpus import filter_documents_by_id, store
from trendstar.llm.shingles import SKETCH_WORDS, build_ordered_sets
from trendstar.operators.components import connected_components
from trendstar.operators.joins import lookup_join, skew_join
from trendstar.storage import frees_scratch

SHINGLE_WORDS = 5
THRESHOLD = Fraction(4, 5)


class JaccardJoin:
    """A self-join linking documents whose shingle sets have Jaccard similarity >= `threshold`.

    ASCII letters are lowercased, and a text with fewer than `width` words is a single shingle. A
    null or blank text has an empty set and matches nothing. Texts are never truncated, and
    shingles are compared as 64-bit hashes. The threshold is inclusive.
    Null and duplicate ids are handled as in `deduplicate_by_id`, and other columns are not read.
    An empty corpus returns empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        threshold: Fraction = THRESHOLD,
        block_bytes: int = BLOCK_BYTES,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise SettingError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )
        self._threshold = threshold = Fraction(threshold).limit_denominator(10**6)
        self._documents = store(
            build_ordered_sets(DocumentBlocks(docs, block_bytes), width, threshold)
        )
        candidate_docs = self._documents.filter("set_key IS NOT NULL")
        self._classes = store(
            candidate_docs.groupBy("set_key", "group_key").agg(
                F.min("doc_id").alias("set_id")
            )
        )
        self._sets = self._grouped_sets()
        self._postings = self._prefix_postings()

    def membership(self) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `set_id`, the smallest id with an equal set."""
        documents = self._documents.select("doc_id", "size", "set_key")
        set_ids = self._classes.select("set_key", "set_id")
        return lookup_join(documents, set_ids, ["set_key"], "left").selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(set_id, doc_id) AS set_id"
        )

    @frees_scratch
    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets, as ids `a` < `b` with their `similarity`.

        Near-duplicates of one text produce quadratically many pairs; `components` avoids listing them.
        """
        members = _to_group_members(self._sets, F.lit(None).cast("long"))
        return self._verified(self._candidates(members))

    @frees_scratch
    def link_counts(self) -> DataFrame:
        """Return each `doc_id` with `n_links`, the number of other documents it matches.

        This costs as much as `links`. Identical sets are counted without enumerating their pairs.
        """
        members = store(self.membership().select("doc_id", "set_id"))
        doc_counts = store(members.groupBy("set_id").agg(F.count("*").alias("copies")))
        edges = self.links().selectExpr("stack(2, a, b, b, a) AS (set_id, partner)")
        neighbours = lookup_join(
            edges, doc_counts.withColumnRenamed("set_id", "partner"), ["partner"]
        )
        counts = doc_counts.union(neighbours.select("set_id", "copies")).groupBy(
            "set_id"
        )
        counts = store(counts.agg(F.expr("sum(copies) - 1 AS n_links")))
        return lookup_join(members, counts, ["set_id"]).select("doc_id", "n_links")

    @frees_scratch
    def components(self) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `component_id`, its component's smallest id.

        A linear number of likely pairs is verified first. The full join then skips pairs that are
        already connected, which is nearly all of them in a large cluster of near-duplicates.
        """
        seed_links = self._verified(self._likely_pairs())
        components = connected_components(seed_links)
        members = self._sets.join(components, F.col("set_id") == F.col("node"), "left")
        members = store(_to_group_members(members, F.col("component")))
        new_links = self._verified(self._candidates(members))
        if not new_links.isEmpty():
            known_links = components.selectExpr("node AS a", "component AS b")
            components = connected_components(
                new_links.select("a", "b").union(known_links)
            )
        min_ids = components.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        labels = lookup_join(components, min_ids, ["component"])
        labels = store(labels.selectExpr("node AS set_id", "component_id"))
        return lookup_join(self.membership(), labels, ["set_id"], "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, set_id) AS component_id"
        )

    def _grouped_sets(self) -> DataFrame:
        """Return each distinct set with its `group_id`, the smallest `set_id` in its group."""
        groups = self._classes.groupBy("group_key").agg(
            F.min("set_id").alias("group_id"), F.count("*").alias("members")
        )
        grouped = lookup_join(self._classes, groups, ["group_key"])
        shingles = self._documents.filter("size(shared) > 0")
        return store(
            shingles.selectExpr("doc_id AS set_id", "size", "shared", "sketch").join(
                grouped.select("set_id", "group_id", "members"), "set_id"
            )
        )

    @frees_scratch
    def _prefix_postings(self) -> DataFrame:
        """Build an inverted index of each group's prefix shingles that could be a first match.

        `rest` counts the group's shingles from that position on, an upper bound on the overlap.
        Sizes are bucketed so that matches occur only in the same or adjacent size classes. For each
        of those classes, `pivots` holds the group in which the shingle appears earliest.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        prefix_size = f"size(shared) - (size * {numerator} + {denominator - 1}) DIV {denominator} + 1"
        postings = (
            self._sets.filter("set_id = group_id")
            .selectExpr(
                "group_id",
                "members",
                "size",
                "bigint(size(shared)) AS n_shared",
                f"posexplode(slice(shared, 1, {prefix_size})) AS (place, shingle)",
            )
            .selectExpr(
                "shingle", "group_id", "members", "size", "n_shared - place AS rest"
            )
            .withColumn(
                "size_class", F.floor(F.log(1.01 * denominator / numerator, "size"))
            )
        )
        size_window = (
            Window.partitionBy("shingle").orderBy("size_class").rangeBetween(-1, 1)
        )
        pivot = F.expr("struct(rest / size AS share, group_id, size, rest)")
        shingle_stats = postings.groupBy("shingle", "size_class").agg(
            F.sum(F.sum("members")).over(size_window).alias("holders"),
            F.min(F.min("size")).over(size_window).alias("smallest"),
            F.collect_list(F.max(pivot)).over(size_window).alias("pivots"),
        )
        shingle_stats = store(shingle_stats.filter("holders > 1").drop("holders"))
        return store(
            lookup_join(postings, shingle_stats, ["shingle", "size_class"])
            .filter(self._suffices(F.col("rest"), F.col("size"), F.col("smallest")))
            .select("shingle", "group_id", "size", "rest", "pivots")
        )

    def _likely_pairs(self) -> DataFrame:
        """Pair each group's members with the representative of each of its shingles' pivot groups."""
        can_match = self._suffices(
            F.least("rest", "pivot.rest"), F.col("size"), F.col("pivot.size")
        )
        pivots = self._postings.withColumn("pivot", F.explode("pivots")).filter(
            can_match
        )
        pivots = pivots.selectExpr("group_id", "pivot.group_id AS b")
        members = self._sets.selectExpr("set_id AS a", "group_id")
        return lookup_join(members, store(pivots.distinct()), ["group_id"]).select(
            "a", "b"
        )

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Return the set pairs that pass the filters and are not yet known to be connected."""
        pairs = self._part_pairs(members.select("part").distinct())
        a, b = (
            members.toDF(side, *_add_suffix(members.columns[1:], side)) for side in "ab"
        )
        left_expanded = skew_join(a, pairs, ["part_a"], spread_by="a")
        # The sketches' Hamming distance is a lower bound on the number of differing shared shingles.
        hamming_distance = "+".join(
            f"bit_count(sketch_a[{n}] ^ sketch_b[{n}])" for n in range(SKETCH_WORDS)
        )
        max_overlap = F.expr(f"(n_shared_a + n_shared_b - ({hamming_distance})) DIV 2")
        return (
            skew_join(left_expanded, b, ["part_b"], spread_by="a")
            .filter("part_a <> part_b OR a < b")
            .filter(self._suffices(max_overlap, F.col("size_a"), F.col("size_b")))
            .select("a", "b")
        )

    def _part_pairs(self, parts: DataFrame) -> DataFrame:
        """Return the part pairs that share a prefix shingle and pass the positional filter.

        Each shingle is assigned a `main` component. Every pair must have one side outside it,
        so pairs within that component are never enumerated.
        """
        parts = store(parts.select("part", "part.*"))
        postings = lookup_join(self._postings.drop("pivots"), parts, ["group_id"])
        shingle_stats = postings.groupBy("shingle").agg(
            F.expr(
                "max_by(component, if(component IS NULL, NULL, rest / size)) AS main"
            ),
            F.expr(
                "bool_or(component IS NULL) OR min(component) < max(component) AS is_mixed"
            ),
        )
        shingle_stats = store(shingle_stats.filter("is_mixed").drop("is_mixed"))
        in_main_component = F.expr("coalesce(component = main, false)").alias("inside")
        mixed_postings = lookup_join(
            postings, shingle_stats, ["shingle"], keys_from=self._postings
        )
        mixed_postings = store(
            mixed_postings.select("shingle", "part", "size", "rest", in_main_component)
        )
        a, b = (
            mixed_postings.toDF(
                "shingle", *_add_suffix(mixed_postings.columns[1:], side)
            )
            for side in "ab"
        )
        return store(
            skew_join(a.filter("NOT inside_a"), b, ["shingle"], spread_by="part_a")
            .filter("inside_b OR part_a <= part_b")
            .filter("coalesce(part_a.component <> part_b.component, true)")
            .filter(
                self._suffices(
                    F.least("rest_a", "rest_b"), F.col("size_a"), F.col("size_b")
                )
            )
            .select("part_a", "part_b")
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Materialize the distinct candidate pairs (`a`, `b`) that meet the similarity threshold."""
        ordered = candidates.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        joined = pairs = store(ordered.distinct())
        for side in "ab":
            sets = self._sets.select("set_id", "size", "shared")
            sets = sets.toDF(side, f"size_{side}", f"shared_{side}")
            joined = lookup_join(joined, sets, [side], keys_from=pairs)
        overlap = F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
        return store(
            joined.withColumn("overlap", overlap)
            .filter(self._suffices(F.col("overlap"), F.col("size_a"), F.col("size_b")))
            .selectExpr("a", "b", "overlap / (size_a + size_b - overlap) AS similarity")
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether `overlap` meets the threshold for these set sizes, in integer arithmetic."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= (size + other_size) * numerator


def _to_group_members(sets: DataFrame, component: Column) -> DataFrame:
    """Key each set by `part`: its group and its connected component (null if not yet known)."""
    part = F.struct("group_id", component.alias("component")).alias("part")
    return sets.select(
        "set_id", part, "size", F.size("shared").alias("n_shared"), "sketch"
    )


def _add_suffix(names: list[str], suffix: str) -> list[str]:
    return [f"{name}_{suffix}" for name in names]


@frees_scratch
def drop_near_copies(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each `JaccardJoin` component, with all columns."""
    components = JaccardJoin(docs, width, threshold).components()
    keep_ids = components.filter("doc_id = component_id").select("component_id")
    return filter_documents_by_id(docs, store(keep_ids))
