"""Extract the main text of web pages using DOM paths selected by per-host voting."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lower,
    min_by,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from spokewise.llm.page import Page
from spokewise.llm.rows import unwrap_rows, wide_hash, wrap_rows
from spokewise.llm.words import iter_decoded, text_or_empty
from spokewise.operators.changes import deduplicate_by_key
from spokewise.operators.joins import join_skewed
from spokewise.sources.scratch import materialize

# Captures the host of a URL, after the optional scheme and userinfo.
_HOST_PATTERN = r"^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)?([^/?#:\s]*+)"


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host, or an empty string if there is none."""
    return regexp_extract(lower(text_or_empty(url)), _HOST_PATTERN, 1)


def select_content_paths(pages: DataFrame) -> DataFrame:
    """Return each `host`'s article `paths` (tags and classes), ordered by descending vote count.

    Each page votes for its top-scoring container. A path is selected if at least half the pages
    containing it vote for it, or if it has the most votes on its host, so each of a host's layouts
    can have its own path. Votes are partially aggregated before the shuffle, so skew towards one
    host is safe.
    """
    sorted_paths = array_sort(collect_list("rank"))["path"]
    return (
        _rank_host_paths(_parse_layouts(pages))
        .groupBy("host")
        .agg(sorted_paths.alias("paths"))
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add the article `text` extracted from each row's `html`, and the DOM `path` it came from.

    Uses the host's highest-ranked content path present in the page, even if a comment or sidebar
    is longer, and falls back to the page's top-scoring container. `paths` are computed from `pages`
    unless supplied from an earlier crawl. Blocks are joined with two newlines, with character
    references decoded and whitespace collapsed to single spaces.

    Null, empty or boilerplate-only HTML yields an empty string. Pages whose `url` is null or has no
    host use their own scores. Duplicate rows all vote and are all returned. Existing `text` and
    `path` columns are overwritten. Empty input produces empty output.
    """
    layouts = _parse_layouts(pages)
    if paths is None:
        layouts = materialize(layouts)
        ranked_paths = materialize(_rank_host_paths(layouts))
    else:
        ranked_paths = paths.select("host", posexplode("paths").alias("rank", "path"))
    overrides = materialize(_find_path_overrides(layouts, ranked_paths))

    @arrow_udf("text string, path string")
    def extract_batch(htmls: pa.Array, chosen: pa.Array) -> pa.Array:
        results = list(map(_extract_page_text, iter_decoded(htmls), chosen.to_pylist()))
        return pa.array(
            results, pa.struct([("text", pa.string()), ("path", pa.string())])
        )

    # Salt the join on the whole row, since duplicate pages may share both their URL and HTML.
    keyed = wrap_rows(pages, _page_key()).withColumn("draw", col("row").cast("string"))
    extracted = join_skewed(keyed, overrides, ["page_key"], "draw", "left").select(
        "row", extract_batch("row.html", "path").alias("found")
    )
    return unwrap_rows(extracted, text=col("found.text"), path=col("found.path"))


def _page_key() -> Column:
    return wide_hash(extract_host("url"), "html").alias("page_key")


def _parse_layouts(pages: DataFrame) -> DataFrame:
    """Parse each page that has a `host` into its `paths`, `best_path` and that path's `score`."""
    fields = {
        "paths": pa.list_(pa.string()),
        "best_path": pa.string(),
        "score": pa.int64(),
    }

    @arrow_udf("paths array<string>, best_path string, score long")
    def parse_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_parse_layout, iter_decoded(htmls))), pa.struct(fields)
        )

    return (
        pages.where((extract_host("url") != "") & isnotnull("html"))
        .select(
            extract_host("url").alias("host"),
            _page_key(),
            parse_batch("html").alias("layout"),
        )
        .select("host", "page_key", "layout.*")
    )


def _rank_host_paths(layouts: DataFrame) -> DataFrame:
    """Return one row per `host` and selected `path`. The lowest `rank` has the highest priority."""
    is_best = col("path") == col("best_path")
    votes = materialize(
        layouts.select("host", "best_path", "score", explode("paths").alias("path"))
        .groupBy("host", "path")
        .agg(
            count("*").alias("pages"),
            count_if(is_best).alias("votes"),
            F.sum(when(is_best, col("score"))).alias("score"),
        )
        .where("votes > 0")
    )
    descending_keys = ((-col(metric)).alias(metric) for metric in ("votes", "score"))
    ranked = votes.withColumn("rank", struct(*descending_keys, "path"))
    meets_threshold = 2 * col("votes") >= col("pages")
    top_paths = deduplicate_by_key(ranked, ["host"], min_by, col("rank")).where(
        ~meets_threshold
    )
    return (
        ranked.where(meets_threshold)
        .unionByName(top_paths)
        .select("host", "path", "rank")
    )


def _find_path_overrides(layouts: DataFrame, ranked_paths: DataFrame) -> DataFrame:
    """Return the top-ranked `path` per `page_key` where it differs from the page's `best_path`."""
    page_paths = layouts.distinct().withColumn("path", explode("paths"))
    return (
        join_skewed(page_paths, ranked_paths, ["host", "path"], "page_key")
        .groupBy("page_key", "best_path")
        .agg(min_by("path", "rank").alias("path"))
        .where(~col("path").eqNullSafe(col("best_path")))
        .drop("best_path")
    )


def _parse_layout(html: str) -> tuple[list[str], str | None, int]:
    page = Page(html)
    return list(page.scores), page.best_path, round(page.scores.get(page.best_path, 0))


def _extract_page_text(html: str, chosen: str | None) -> tuple[str, str | None]:
    page = Page(html)
    path = page.best_path if chosen is None else chosen
    return "" if path is None else page.text(path), path
