"""Main-content extraction for web pages, using the most common content paths of each host."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lapledger.llm.page_layout import BODY_KEY, PageLayout
from lapledger.llm.texts import slice_batches, sliced_udf, sanitize_text
from lapledger.operators.groups import with_group_totals
from lapledger.operators.joins import lookup_join
from lapledger.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
_ARTICLES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "path": pa.string(),
    }
)


def extract_articles(
    pages_df: DataFrame, paths_df: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and the ``path`` of the container it was extracted from.

    Extraction uses the host's highest-ranked content path present in the page, even if comments or a sidebar are
    longer. A page with no matching path or no host falls back to its own best path. ``paths_df`` can be a
    precomputed result of ``rank_content_paths``; by default it is computed from ``pages_df``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines. Null or empty HTML and pages without an article yield an empty string. Long pages are not
    truncated, duplicate rows are preserved, null ids and URLs pass through, and other columns are ignored.
    """
    prepared_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        _extract_host(),
        sanitize_text("html").alias("html"),
    )
    joined_df = lookup_join(
        prepared_df,
        rank_content_paths(pages_df) if paths_df is None else paths_df,
        "host",
        "left",
    )
    return joined_df.drop("host").mapInArrow(
        _extract, from_arrow_schema(_ARTICLES_SCHEMA)
    )


def rank_content_paths(
    pages_df: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return each ``host`` with the keys of its content ``paths``, ordered by descending vote count, then by key.

    Each page votes for its best container. A host may have several templates, so every path with at least
    ``min_votes`` and ``min_share`` of the host's votes is kept. The page body is excluded, as every template has one.
    """
    best_paths_df = pages_df.select(
        _extract_host(),
        sliced_udf(_find_best_paths, "long")(sanitize_text("html")).alias("path"),
    )
    votes_df = materialize(
        best_paths_df.groupBy("host", "path").agg(count("*").alias("votes"))
    ).dropna()
    votes_df = with_group_totals(votes_df, ["host"], F.sum("votes").alias("cast"))
    vote_threshold = greatest(min_share * col("cast"), lit(min_votes))
    qualified_df = votes_df.where(
        (col("votes") >= vote_threshold) & (col("path") != BODY_KEY)
    )
    ranked_paths = array_sort(collect_list(struct(-col("votes"), "path")))["path"]
    # Materialize so Spark can use the table's actual size to choose between a broadcast join and a shuffle join.
    return materialize(qualified_df.groupBy("host").agg(ranked_paths.alias("paths")))


def _extract_host() -> Column:
    return nullif(
        regexp_extract(lower(col("url").cast("string")), _HOST_PATTERN, 1), lit("")
    ).alias("host")


def _find_best_paths(htmls: pa.Array) -> pa.Array:
    best_containers = (PageLayout(html).best() for html in htmls.to_pylist())
    return pa.array(
        [container and container.key for container in best_containers], pa.int64()
    )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        pages = batch.to_pylist()
        for page in pages:
            layout = PageLayout(page["html"])
            article = layout.choose(page["paths"] or ())
            page.update(
                text=layout.text_of(article) if article else "",
                path=article and article.path,
            )
        yield pa.RecordBatch.from_pylist(pages, _ARTICLES_SCHEMA)
