"""Main text extraction from web pages, using per-host consensus on container paths."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pulcro.functions.columns import ColumnOrName, as_column
from pulcro.llm.frames import unnest_rows, join_key_attributes
from pulcro.llm.page_outline import Element, Outline, parse_outline
from pulcro.llm.urls import url_host
from pulcro.llm.workers import prepare_workers
from pulcro.operators.lookup import join_lookup
from pulcro.session import materialize

# Text has full weight in its nearest container and decays by this factor for each ancestor container.
_SCORE_DECAY = 0.6
_ARTICLE_BONUS = 3


def vote_host_paths(
    pages: DataFrame,
    *,
    min_share: float = 0.1,
    min_votes: int = 2,
    url: ColumnOrName = "url",
    html: ColumnOrName = "html",
) -> DataFrame:
    """Find each host's consensus paths, with every page voting for the path of its best container.

    A path is the sequence of tags and classes from the root to a container, ignoring numeric IDs and
    state classes. Returns ``host``, ``n_pages`` and ``paths``, an array of (``votes``, ``path_id``,
    ``path``) structs in descending vote order. A path needs at least ``min_votes`` votes and
    ``min_share`` of the host's pages, so a host can have up to ``1 / min_share`` templates. Pages with
    no host, text or container do not vote, and pages are not deduplicated. Votes are partially
    aggregated before the shuffle, so a large host does not cause skew.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie in (0, 1]")
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("struct<path_id: bigint, path: string>")
    def find_best_path(html_batch: pa.Array) -> pa.Array:
        path_ids, paths = zip(
            *(_vote_for_path(parse_outline(page.as_py() or "")) for page in html_batch)
        )
        columns = [pa.array(path_ids, pa.int64()), pa.array(paths, pa.string())]
        return pa.StructArray.from_arrays(columns, ["path_id", "path"])

    page_votes = pages.select(
        url_host(as_column(url)).alias("host"),
        find_best_path(as_column(html)).alias("vote"),
    )
    vote_counts = materialize(
        page_votes.where("host IS NOT NULL")
        .groupBy("host", "vote")
        .agg(F.expr("count(*) AS votes"))
    )
    host_totals = vote_counts.groupBy("host").agg(
        F.sum("votes").alias("n_pages"), F.expr("count(*) AS n_paths")
    )
    candidates = vote_counts.where(
        F.col("vote.path").isNotNull() & (F.col("votes") >= min_votes)
    )
    with_totals = join_lookup(
        candidates, host_totals, ["host"], weight="n_paths", spread_by=["vote"]
    )
    consensus_paths = with_totals.where(F.col("votes") >= min_share * F.col("n_pages"))
    sorted_paths = F.expr(
        "sort_array(collect_list(struct(votes, vote.*)), false) AS paths"
    )
    return consensus_paths.groupBy("host", "n_pages").agg(sorted_paths)


def extract_main_text(
    pages: DataFrame,
    host_paths: DataFrame | None = None,
    *,
    url: ColumnOrName = "url",
    html: str = "html",
) -> DataFrame:
    """Add each page's main ``text`` and a ``by_consensus`` flag, set if one of its host's paths matched.

    ``host_paths`` is the output of :func:`vote_host_paths`, computed from ``pages`` by default. Uses
    the highest-voted path that contains text on the page, falling back to the page's best container
    if none does or the URL is null. Menus, headers, footers, sidebars, notices, adverts, forms,
    comments and hidden elements are removed. HTML entities are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines. Null or empty HTML yields an empty string. Text
    is never truncated.
    """
    prepare_workers(pages.sparkSession)
    host_paths = (
        vote_host_paths(pages, url=url, html=html) if host_paths is None else host_paths
    )

    @F.arrow_udf("struct<text: string, by_consensus: boolean>")
    def extract_text(html_batch: pa.Array, path_ids: pa.Array) -> pa.Array:
        results = (
            _extract_page_text(parse_outline(page.as_py() or ""), ids.as_py() or [])
            for page, ids in zip(html_batch, path_ids)
        )
        texts, by_consensus = zip(*results)
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(by_consensus)],
            ["text", "by_consensus"],
        )

    host_attributes = host_paths.selectExpr(
        "host AS key", "n_pages AS n_rows", "paths.path_id AS winners"
    )
    joined = join_key_attributes(pages, url_host(as_column(url)), host_attributes)
    extracted = joined.withColumn("main", extract_text(F.col("row")[html], "winners"))
    return unnest_rows(
        extracted, text=F.col("main.text"), by_consensus=F.col("main.by_consensus")
    )


def _scores(outline: Outline) -> Counter[Element]:
    """Score each container that has content by its non-link text length, with a bonus for articles."""
    weights: Counter[Element] = Counter()
    for block in outline.blocks:
        if block.is_content:
            weights[block.element] += len(block.text) - block.n_link_chars + 1
    scores: Counter[Element] = Counter()
    for element in reversed(outline.elements):
        weight = weights[element]
        if weight and element.is_container:
            scores[element] = weight * (_ARTICLE_BONUS if element.traits.article else 1)
        weights[element.parent] += weight * (
            _SCORE_DECAY if element.is_container else 1
        )
    return scores


def _select_best_container(outline: Outline) -> Element:
    """Return the top-scoring container, expanded to its enclosing article or, failing that, to include the title."""
    scores = _scores(outline)
    best = max(scores, key=scores.get, default=outline.elements[0])
    if article := next(
        (element for element in best.lineage() if element.tag == "article"), None
    ):
        return article
    blocks = outline.blocks[: best.stop]
    title_index = max(
        (
            i
            for i, block in enumerate(blocks)
            if block.element.tag == "h1" and block.is_content
        ),
        default=-1,
    )
    return next(
        (
            element
            for element in best.lineage()
            if element.is_container and element.first <= title_index
        ),
        best,
    )


def _compute_path_ids(outline: Outline) -> dict[Element, int]:
    root, *elements = outline.elements
    path_ids = {root: 0}
    for element in elements:
        path_ids[element] = (
            xxh64_intdigest(element.traits.step.encode(), path_ids[element.parent]) >> 1
        )
    return path_ids


def _vote_for_path(outline: Outline) -> tuple[int | None, str | None]:
    best = _select_best_container(outline)
    steps = [element.traits.step for element in best.lineage()]
    return (
        (_compute_path_ids(outline)[best], " > ".join(reversed(steps)))
        if steps
        else (None, None)
    )


def _extract_page_text(outline: Outline, consensus_ids: list[int]) -> tuple[str, bool]:
    scores = _scores(outline)
    path_ids = _compute_path_ids(outline)
    matches_by_path = (
        [element for element in reversed(scores) if path_ids[element] == path_id]
        for path_id in consensus_ids
    )
    matches = next(filter(None, matches_by_path), [])
    # A tag with no class or id can also match unrelated siblings, so keep only the best match.
    if matches and matches[0].traits.step == matches[0].tag:
        matches = [
            max(matches, key=lambda element: (element.holds_title, scores[element]))
        ]
    containers = matches or [_select_best_container(outline)]
    blocks = (
        block
        for container in containers
        for block in outline.blocks[container.first : container.stop]
    )
    return "\n".join(block.text for block in blocks if block.is_content), bool(matches)
