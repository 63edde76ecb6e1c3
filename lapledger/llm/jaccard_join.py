"""Document similarity self-join on word n-gram Jaccard similarity, using MinHash LSH."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    max_by,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from lapledger.llm.minhash import Banding, jaccard_matrix, hash_word_ngrams
from lapledger.llm.texts import limit_arrow_batch_size, sliced_udf, sanitize_text
from lapledger.operators.execution import build_id_prefilter
from lapledger.operators.graphs import connected_components
from lapledger.operators.groups import with_group_totals
from lapledger.operators.joins import lookup_join
from lapledger.operators.pairs import generate_member_pairs
from lapledger.workspace import materialize


class JaccardJoin:
    """Match texts whose sets of lowercased word n-grams have a Jaccard similarity of at least ``threshold``.

    Exact duplicates are collapsed to one representative, the smallest id. Candidate pairs are representatives that
    share a band hash: a pair at the threshold is found with probability ``recall``, and more similar pairs almost
    surely. Candidates are then verified against their full n-gram sets, so there are no false positives.

    LSH buckets are never exploded into document pairs or truncated. Their members are packed into blocks of up to
    roughly ``block_texts`` texts and ``block_bytes`` bytes. Each pair of blocks sharing a bucket forms a tile, which
    one task verifies with a matrix product, so a very large group of near-duplicates is spread across the cluster.
    The group's *core* (the texts close to its most central one) needs no internal tiles and takes only linear time.

    A text with fewer than ``n`` words is a single n-gram, so null, empty and blank texts are duplicates of each other.
    Rows with the same id are treated as duplicates. Rows with a null id match nothing. Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        n: int = 5,
        threshold: float = 0.8,
        recall: float = 0.999,
        *,
        block_texts: int = 512,
        block_bytes: int = 2 << 20,
    ) -> None:
        limit_arrow_batch_size(docs.sparkSession)
        self.banding = Banding.for_recall(threshold, recall)
        self._texts = docs.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        self._n, self._threshold = n, threshold
        self._block_bytes = block_bytes
        self._room = greatest("size", lit(block_bytes // block_texts + 1))

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, the ``representative`` of its text and that text's number of ``copies``."""
        representatives = self._distinct.select("digest", "representative", "copies")
        return lookup_join(
            self._signed.select("doc_id", "digest"), representatives, "digest", "left"
        ).drop("digest")

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives once, as ``left_id`` < ``right_id`` with their ``jaccard``."""
        candidates = self._candidates.withColumn("in_core", lit(False))
        return self._verify(
            candidates, _pairs, "left_id long, right_id long, jaccard double"
        )

    def classes(self, count_links: bool = True) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` and, if ``count_links`` is set, ``n_links``.

        ``class_id`` is the smallest id in the row's connected component. ``n_links`` counts the other rows similar to
        it, including exact duplicates. Tiles emit counts and a spanning forest rather than individual pairs.
        """
        # Jaccard distance is a metric, so all texts within half the maximum distance of a centre match each other.
        # If only the components are needed, matching the centre is sufficient.
        core = materialize(
            self._cores((1 + self._threshold) / 2 if count_links else self._threshold)
        )
        core = with_group_totals(core, ["root"], F.sum("copies").alias("in_all"))
        core_flags = core.select("representative", lit(True).alias("in_core"))
        candidates = self._candidates.join(core_flags, "representative", "left").fillna(
            {"in_core": False}
        )
        edges = self._verify(
            candidates, _forest, "representative long, root long, links long"
        )
        edges = materialize(
            edges.union(
                core.select("representative", "root", col("in_all") - col("copies"))
            )
        )

        components = connected_components(edges, ["root"], "representative")
        components = with_group_totals(
            components, ["component"], F.min("representative").alias("class_id")
        )
        linked = components.join(
            edges.groupBy("representative").agg(F.sum("links").alias("links")),
            "representative",
        )
        result = lookup_join(
            self.membership(), linked, "representative", "left"
        ).select(
            "doc_id",
            coalesce("class_id", "representative").alias("class_id"),
            (zeroifnull("links") + coalesce("copies", lit(1)) - 1).alias("n_links"),
        )
        return result if count_links else result.drop("n_links")

    @cached_property
    def _signed(self) -> DataFrame:
        banding, n = self.banding, self._n
        bands_udf = sliced_udf(
            lambda texts: banding.band_hashes(*hash_word_ngrams(texts, n)),
            "array<long>",
        )
        digest = when(isnotnull("doc_id"), unhex(sha2("text", 256)))
        columns = {
            "digest": digest,
            "size": octet_length("text"),
            "bands": bands_udf(col("text")),
        }
        return materialize(self._texts.withColumns(columns).drop("text"))

    @cached_property
    def _distinct(self) -> DataFrame:
        by_digest = self._signed.filter(isnotnull("digest")).groupBy(
            "digest", "size", "bands"
        )
        return materialize(
            by_digest.agg(
                F.min("doc_id").alias("representative"), count("*").alias("copies")
            )
        )

    @cached_property
    def _met(self) -> DataFrame:
        """One row per ``representative`` and non-singleton LSH ``bucket``, with the bucket size as ``members``."""
        banded = self._distinct.select(
            "representative", explode("bands").alias("bucket")
        )
        return materialize(
            with_group_totals(banded, ["bucket"], count("*").alias("members")).filter(
                "members > 1"
            )
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """Texts that share an LSH bucket with another text.

        ``home`` is the text's largest bucket, and ``region`` is the largest ``home`` among the texts in its buckets.
        """
        homes = with_group_totals(
            self._met,
            ["representative"],
            F.max(struct("members", "bucket")).alias("home"),
        )
        regions = with_group_totals(
            homes, ["bucket"], F.max("home").alias("region")
        ).groupBy("representative", "home")
        metadata = regions.agg(
            F.max("region")["bucket"].alias("region"),
            F.sum("members").alias("meetings"),
        )
        metadata = materialize(
            metadata.join(
                self._distinct.select("representative", "copies", "size"),
                "representative",
            )
        )
        texts = build_id_prefilter(metadata.select("representative"))(
            self._texts.toDF("representative", "text")
        )
        return materialize(
            texts.join(metadata, "representative").dropDuplicates(["representative"])
        )

    def _cores(self, threshold: float) -> DataFrame:
        """For each multi-block region, return the texts above ``threshold`` similarity to its centre (``root``)."""
        root = max_by("representative", struct("meetings", "representative")).alias(
            "root"
        )
        num_blocks = ceil(F.sum(self._room) / self._block_bytes).alias("blocks")
        large_regions = (
            self._candidates.groupBy("region")
            .agg(root, num_blocks)
            .filter(col("blocks") > 1)
        )
        members = lookup_join(self._candidates, large_regions, "region").select(
            "root",
            pmod(xxhash64("representative"), "blocks").alias("part"),
            "representative",
            "copies",
            "text",
        )
        texts = self._candidates.select("representative", "text").toDF("centre", "text")
        centres = lookup_join(
            members.select("root", "part").distinct().toDF("centre", "for_part"),
            texts,
            "centre",
        )
        cogrouped = members.groupBy("root", "part").cogroup(
            centres.groupBy("centre", "for_part")
        )
        n = self._n
        schema = "representative long, root long, copies long"
        return cogrouped.applyInArrow(
            lambda group, centre: _filter_near_centre(group, centre, n, threshold),
            schema,
        )

    def _verify(
        self, candidates: DataFrame, report: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Compute exact similarities in each tile and pass the matching pairs to ``report`` to build the output."""
        assignments = materialize(self._in_blocks(candidates))
        n = self._n
        threshold = self._threshold
        texts = self._candidates.select("representative", "copies", "text").join(
            assignments, "representative"
        )
        tiles = texts.join(
            self._tiles(assignments).withColumn("block", explode("tile")), "block"
        ).groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: report(tile, *_find_similar_pairs(tile, n, threshold)), schema
        )

    def _in_blocks(self, candidates: DataFrame) -> DataFrame:
        """Pack each region's texts into full blocks, ordered by ``home`` so that few block pairs share a bucket.

        All blocks of a core share one ``party`` id; every other block has its own.
        """
        keys = ["region", "in_core"]
        ranges = candidates.groupBy(*keys, "home").agg(F.sum(self._room).alias("room"))
        ranges = ranges.withColumn(
            "end", F.sum("room").over(Window.partitionBy(keys).orderBy("home"))
        )
        offset = col("end") - 1 - pmod(xxhash64("representative"), col("room"))
        block_id = xxhash64(*keys, floor(offset / self._block_bytes))
        group_id = when(col("in_core"), col("region")).otherwise(block_id)
        with_ranges = lookup_join(candidates, ranges, [*keys, "home"])
        return with_ranges.select(
            "representative",
            "in_core",
            block_id.alias("block"),
            group_id.alias("party"),
        )

    def _tiles(self, assignments: DataFrame) -> DataFrame:
        """Return each ``tile``: one non-core block, or two blocks with different ``party`` ids that share a bucket."""
        buckets = (
            self._met.join(assignments, "representative")
            .select("bucket", "party", "block")
            .distinct()
        )
        is_shared = (F.min("party") < F.max("party")).alias("is_shared")
        buckets = materialize(
            with_group_totals(buckets, ["bucket"], is_shared)
            .filter("is_shared")
            .drop("is_shared")
        )
        block_pairs = generate_member_pairs(
            buckets.drop("block").distinct(), ["bucket"], "party"
        )
        for side in ("a", "b"):
            blocks = buckets.toDF("bucket", side, f"block_{side}")
            block_pairs = block_pairs.withColumn(side, col(f"{side}.party")).join(
                blocks, ["bucket", side]
            )
        single_blocks = assignments.filter(~col("in_core")).select(
            array("block").alias("tile")
        )
        return single_blocks.union(
            block_pairs.select(array("block_a", "block_b"))
        ).distinct()


def drop_near_duplicates(docs: DataFrame, **join_options: float) -> DataFrame:
    """Keep the row with the smallest id in each class found by ``JaccardJoin(docs, **join_options)``.

    All columns are preserved. Rows with a null id are kept, and rows with the same id and text are deduplicated.
    """
    duplicates = (
        JaccardJoin(docs, **join_options)
        .classes(count_links=False)
        .filter(col("doc_id") != col("class_id"))
    )
    return (
        docs.join(duplicates, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "text"])
        .to(docs.schema)
    )


def _filter_near_centre(
    group: pa.Table, centre: pa.Table, n: int, threshold: float
) -> pa.Table:
    texts = pa.concat_arrays([*centre["text"].chunks, *group["text"].chunks])
    jaccard = jaccard_matrix(
        *hash_word_ngrams(texts, n), np.arange(1), np.arange(1, len(texts))
    )
    return group.select(["representative", "root", "copies"]).filter(
        jaccard[0] > threshold
    )


def _pairs(
    tile: pa.Table, one: np.ndarray, other: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    ids = np.sort(tile["representative"].to_numpy()[np.stack([one, other])], axis=0)
    return pa.table({"left_id": ids[0], "right_id": ids[1], "jaccard": jaccard})


def _forest(
    tile: pa.Table, one: np.ndarray, other: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each matched text with its link count and the root of its connected component within the tile."""
    one, other = np.append(one, other), np.append(other, one)
    link_counts = np.bincount(one, tile["copies"].to_numpy()[other], len(tile)).astype(
        np.int64
    )
    roots = np.arange(len(tile))
    while (roots[one] != roots[other]).any():
        np.minimum.at(roots, one, roots[other])
        roots = roots[roots]
    ids = tile["representative"].to_numpy()
    return pa.table(
        {"representative": ids, "root": ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _find_similar_pairs(
    tile: pa.Table, n: int, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices and similarities of the matches within a tile's single block or between its two blocks."""
    block_ids = tile["block"].to_numpy()
    tile_blocks = tile["tile"][0].as_py()
    left = np.flatnonzero(block_ids == tile_blocks[0])
    right = np.flatnonzero(block_ids == tile_blocks[-1])
    jaccard = jaccard_matrix(
        *hash_word_ngrams(tile["text"].combine_chunks(), n), left, right
    )
    if len(tile_blocks) == 1:
        jaccard = np.triu(jaccard, 1)
    rows, columns = np.nonzero(jaccard >= threshold)
    return left[rows], right[columns], jaccard[rows, columns]
