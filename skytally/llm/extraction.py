"""Extract the main text of web pages by diffing each against the nearest URL on the same host.

Pages with neighbouring paths share a template. Each page's lines are therefore aligned with those
of a reference page by longest common subsequence, and the shared lines are removed. Diffing alone
has three failure modes, which are corrected using the markup where possible:

- A neighbour may contain the same article. It is skipped for the next nearest, at any distance.
- Two articles may have a sentence in common. Prose inside ``<article>`` or ``<main>`` is kept.
- Ads and comments differ between pages, and some pages have no reference page. Text that the markup
  marks as boilerplate is removed even if it is not shared. However, a form, sidebar or similar
  element containing most of the text left after diffing is treated as an article wrapper and kept.

A neighbour is a duplicate if diffing against it leaves less than ``MIN_UNIQUE_FRACTION`` of the
page's non-template text, or less than half of what another neighbour leaves. The template consists
of the lines shared by nearby pages with different articles. Two pages qualify if each has more than
that fraction of unique text or, when their addresses differ, unique text over twice the length of
their longest common line. Menus have short lines, whereas near-duplicates share whole paragraphs.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import combinations, count, repeat
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from skytally.llm.alignment import longest_common_subsequence
from skytally.llm.frames import column, row_key, salted_join, settled, to_utf8_bytes
from skytally.llm.html_lines import Line, parse_html_lines
from skytally.operators.groups import number_large_groups, spread
from skytally.sources.blobs import expand_rows

MIN_UNIQUE_FRACTION = 0.1

# Sentinel wrapper id for non-prose text outside a page's ``<article>`` or ``<main>``.
_OUTSIDE = -1

_URL_PATTERN = r"(?s)\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^#]*)"
_PAGE_SIGNATURE_SCHEMA = "struct<pos: long, key: binary, path: string, hashes: array<int>, sizes: array<int>>"


class _PageSignature(NamedTuple):
    """A page summary for diffing: each line's hash and length (0 if not a content candidate)."""

    pos: int
    key: bytes
    path: str
    hashes: list[int]
    sizes: list[int]

    @property
    def address(self) -> str:
        return self.path.partition("?")[0]


def extract_main_text(
    pages: DataFrame,
    search_radius: int = 3,
    block_pages: int = 16,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's id, URL, ``text`` and ``n_shared`` (lines removed by diffing alone).

    The reference page is the non-duplicate with the longest common path prefix. Ties go to the
    nearer page in path order, then to the earlier one. The search starts with ``search_radius``
    pages on either side and continues past runs of duplicates until it finds a reference page or
    exhausts the host.

    A page whose URL is null or has no host has no reference page. Null HTML gives empty text, and
    duplicate rows get identical results. Other columns are ignored, and empty input gives empty
    output. ``block_pages`` only affects performance.
    """
    url = column(url_col).cast("string")
    html = to_utf8_bytes(html_col)
    keyed_df = pages.select(
        column(id_col).alias("id"),
        url.alias("url"),
        html.alias("html"),
        row_key(url, html).alias("key"),
    )
    shared_df = settled(
        _find_shared_lines(keyed_df, search_radius, block_pages).filter(
            F.size("shared") > 0
        )
    )

    # Reparsing is cheaper than storing all lines, and only candidate text has to be shuffled.
    input_cols = ["lines", "spared", "wrappers"]
    added_schema = "lines string, spared binary, wrappers array<int>"
    lines_df = expand_rows(
        keyed_df, _extract_candidate_lines, ["html"], added_schema, ["html"]
    )
    extracted_df = expand_rows(
        lines_df.join(shared_df.hint("merge"), "key", "left"),
        _remove_boilerplate_lines,
        [*input_cols, "shared"],
        "text string, n_shared long",
        drop=["key", *input_cols, "shared"],
    )
    return extracted_df.toDF(id_col, url_col, "text", "n_shared")


def _find_shared_lines(
    df: DataFrame, search_radius: int, block_pages: int
) -> DataFrame:
    """Return, per ``key``, the indices of the lines a page shares with its reference page.

    To handle hosts of any size, pages are numbered in path order and split into blocks that overlap
    by ``search_radius``. Most pages are resolved within their block. Pages in a run of
    near-duplicates, or without a reference page, fall back to a wider search.
    """
    parsed_urls_df = df.select(
        "key",
        "html",
        F.lower(F.regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract("url", _URL_PATTERN, 2).alias("path"),
    ).filter("host != ''")
    signatures_df = expand_rows(
        parsed_urls_df,
        _compute_page_signature,
        ["html"],
        "hashes array<int>, sizes array<int>",
        ["html"],
    ).filter(F.size("hashes") > 0)
    numbered_df = number_large_groups(
        settled(signatures_df.distinct()), ["host"], ["path", "key"]
    )

    def get_block_id(pos: Column) -> Column:
        return F.floor(pos / block_pages)

    def diff_block(block: int, members: list[dict]) -> Iterator[tuple]:
        pages = sorted(_PageSignature(**member) for member in members)
        for i, page in enumerate(pages):
            if page.pos // block_pages == block:
                neighbours = (
                    pages[max(0, i - search_radius) : i]
                    + pages[i + 1 : i + search_radius + 1]
                )
                num_adjacent_duplicates = sum(
                    _are_near_duplicates(page, other)
                    for other in neighbours
                    if abs(other.pos - page.pos) == 1
                )
                shared = (
                    None
                    if num_adjacent_duplicates
                    else _diff_with_nearest_page(
                        page, _exclude_error_pages(page, neighbours)
                    )
                )
                yield page, num_adjacent_duplicates < 2, shared, (
                    neighbours if shared is None else None
                )

    block_ids = F.sequence(
        get_block_id(F.col("pos") - search_radius),
        get_block_id(F.col("pos") + search_radius),
    )
    partitioned_df = spread(
        numbered_df.withColumn("block", F.explode(block_ids)), "host", "block"
    )
    members = F.collect_list(F.struct(*_PageSignature._fields)).alias("members")
    blocks_df = partitioned_df.groupBy("host", "block").agg(members)
    input_cols = ["block", "members"]
    added_schema = f"page {_PAGE_SIGNATURE_SCHEMA}, is_end boolean, shared array<int>, near array<{_PAGE_SIGNATURE_SCHEMA}>"
    compared_df = settled(
        expand_rows(blocks_df, diff_block, input_cols, added_schema, drop=input_cols)
    )
    shared_df = compared_df.filter("shared IS NOT NULL").select("page.key", "shared")
    for resolved_df in _search_unresolved_pages(compared_df, 2 * search_radius):
        shared_df = shared_df.union(resolved_df)
    return shared_df


def _search_unresolved_pages(
    compared_df: DataFrame, ring_width: int
) -> Iterator[DataFrame]:
    """Yield, per pass, the ``key`` and ``shared`` lines of pages not resolved within their block.

    A run of near-duplicates is represented by its first and last pages, so a run of any length is
    skipped in one step. These endpoints are indexed by ``slot``. Each page is compared with them in
    rings of ``ring_width`` slots on either side, and the innermost ring containing a reference page
    is used. Each pass quadruples the search radius.
    """
    if compared_df.filter("shared IS NULL").isEmpty():
        return
    ranked_df = number_large_groups(
        compared_df.withColumn("at", F.col("page.pos")), ["host", "is_end"], ["at"]
    ).withColumn("slot", F.expr("IF(is_end, pos, at - pos)"))
    endpoints_df = ranked_df.filter("is_end")
    lookup_df = endpoints_df.select(
        row_key(F.col("host"), F.col("slot")).alias("place"), "page"
    )
    hosts_df = endpoints_df.filter("slot = 0").selectExpr(
        "host", "group_size - 1 AS last_slot"
    )
    unresolved_df = ranked_df.filter("shared IS NULL").select(
        "host", "slot", "page.key", "page", "near"
    )
    unresolved_df = settled(salted_join(unresolved_df, hosts_df, "host", "key"))

    inner_radius, outer_radius = -1, ring_width
    while not unresolved_df.isEmpty():
        slot_range = f"sequence(greatest(slot - {outer_radius}, 0), least(slot + {outer_radius}, last_slot))"
        probes_df = unresolved_df.selectExpr(
            "key", "host", "slot", f"explode({slot_range}) AS other"
        )
        distance = F.abs(F.col("other") - F.col("slot"))
        probes_df = probes_df.filter(distance > inner_radius).select(
            "key",
            F.greatest(F.ceil(distance / ring_width), F.lit(1)).alias("ring"),
            row_key(F.col("host"), F.col("other")).alias("place"),
        )
        candidates_df = salted_join(probes_df, lookup_df, "place", "key")
        rings_df = candidates_df.groupBy("key", "ring").agg(
            F.collect_list("page").alias("far")
        )
        rings_df = spread(
            rings_df.join(unresolved_df.select("key", "page", "near"), "key"),
            "key",
            "ring",
        )
        input_cols = ["page", "near", "far"]
        matches_df = expand_rows(
            rings_df, _match_in_ring, input_cols, "shared array<int>", drop=input_cols
        )
        resolved_df = settled(
            matches_df.groupBy("key").agg(F.min_by("shared", "ring").alias("shared"))
        )
        yield resolved_df
        unresolved_df = unresolved_df.filter(
            f"greatest(slot, last_slot - slot) > {outer_radius}"
        )
        unresolved_df = settled(unresolved_df.join(resolved_df, "key", "left_anti"))
        inner_radius = outer_radius
        outer_radius = 4 * outer_radius


def _match_in_ring(page: dict, near: list[dict], far: list[dict]) -> Iterator[tuple]:
    """Yield the shared lines if the ring has a reference page, preferring one with common lines."""
    signature = _PageSignature(**page)
    line_hashes = set(page["hashes"])
    pages_by_pos = {
        other["pos"]: _PageSignature(**other)
        for other in near + far
        if other["pos"] != signature.pos
    }
    candidates = _exclude_error_pages(signature, list(pages_by_pos.values()))
    overlapping = [
        other for other in candidates if not line_hashes.isdisjoint(other.hashes)
    ]
    shared = _diff_with_nearest_page(signature, overlapping)
    if shared is not None or len(overlapping) < len(candidates):
        yield (shared or [],)


def _exclude_error_pages(
    page: _PageSignature, candidates: list[_PageSignature]
) -> list[_PageSignature]:
    """If the page has a near-duplicate, drop error pages: its URL variants with no common lines."""
    if not any(_are_near_duplicates(page, other) for other in candidates):
        return candidates
    line_hashes = set(page.hashes)
    return [
        other
        for other in candidates
        if other.address != page.address or not line_hashes.isdisjoint(other.hashes)
    ]


def _compute_page_signature(html: bytes) -> Iterator[tuple]:
    lines = _parse_and_mark_lines(html)
    hashes = [xxh32_intdigest(line.text.encode()) - 2**31 for line in lines]
    yield hashes, [
        len(line.text) if _is_content_candidate(line) else 0 for line in lines
    ]


def _size_excluding_lines(page: _PageSignature, lines: set[int]) -> int:
    return sum(
        size
        for line_hash, size in zip(page.hashes, page.sizes)
        if line_hash not in lines
    )


def _are_near_duplicates(a: _PageSignature, b: _PageSignature) -> bool:
    """Return whether at most ``MIN_UNIQUE_FRACTION`` of each page's text is unique to it."""
    return all(
        _size_excluding_lines(page, set(other.hashes))
        <= sum(page.sizes) * MIN_UNIQUE_FRACTION
        for page, other in ((a, b), (b, a))
    )


def _has_substantial_unique_text(page: _PageSignature, other: _PageSignature) -> bool:
    """Return whether a page's unique text is over twice the length of its longest shared line."""
    other_hashes = set(other.hashes)
    shared_sizes = (
        size
        for line_hash, size in zip(page.hashes, page.sizes)
        if line_hash in other_hashes
    )
    return _size_excluding_lines(page, other_hashes) > 2 * max(shared_sizes, default=0)


def _has_distinct_article(page: _PageSignature, other: _PageSignature) -> bool:
    """Return whether a page has an article the other lacks, not just a timestamp or teaser."""
    exceeds_unique_fraction = (
        _size_excluding_lines(page, set(other.hashes))
        > sum(page.sizes) * MIN_UNIQUE_FRACTION
    )
    return exceeds_unique_fraction or (
        page.address != other.address and _has_substantial_unique_text(page, other)
    )


def _find_template_lines(pages: list[_PageSignature]) -> set[int]:
    """Return the hashes of lines that occur in two pages with different articles."""
    template = set()
    for a, b in combinations(pages, 2):
        common = set(a.hashes).intersection(b.hashes)
        if (
            common - template
            and _has_distinct_article(a, b)
            and _has_distinct_article(b, a)
        ):
            template |= common
    return template


def _diff_with_nearest_page(
    page: _PageSignature, neighbours: list[_PageSignature]
) -> list[int] | None:
    """Return the line indices shared with the nearest non-duplicate page, or None without one."""

    def distance_key(other: _PageSignature) -> tuple:
        return (
            -len(commonprefix([page.path, other.path])),
            abs(other.pos - page.pos),
            other.pos,
        )

    candidates = sorted(neighbours, key=distance_key)
    alignments = [
        longest_common_subsequence(page.hashes, other.hashes) for other in candidates
    ]
    remaining_sizes = [
        sum(page.sizes) - sum(page.sizes[i] for i in shared) for shared in alignments
    ]
    content_size = sum(page.sizes)
    max_remaining = max(remaining_sizes, default=0)
    if max_remaining / 2 < content_size * MIN_UNIQUE_FRACTION:
        # Exclude URL variants that only add comments, or the article would be taken for template.
        template_pages = [
            other
            for other in candidates
            if other.address != page.address
            or _has_substantial_unique_text(page, other)
        ]
        content_size = _size_excluding_lines(
            page, _find_template_lines([page, *template_pages])
        )
    # Diffing against a duplicate leaves almost no content, or far less than another neighbour does.
    min_required = max(content_size * MIN_UNIQUE_FRACTION, max_remaining / 2)
    return next(
        (
            shared
            for shared, remaining in zip(alignments, remaining_sizes)
            if remaining >= min_required
        ),
        None,
    )


def _parse_and_mark_lines(html: bytes) -> list[Line]:
    """Parse the lines, also marking link lists and non-prose text outside a declared article."""
    lines = parse_html_lines(html.decode("utf-8-sig", "replace"))
    has_article = any(line.in_article and not line.marked for line in lines)

    def mark_boilerplate(line: Line) -> Line:
        if (line.link and not line.in_article) or (line.marked and has_article):
            return line._replace(marked=True, wrapper=0)
        if has_article and not (line.in_article or line.prose):
            return line._replace(marked=True, wrapper=_OUTSIDE)
        return line

    return list(map(mark_boilerplate, lines))


def _is_content_candidate(line: Line) -> bool:
    return not line.marked or line.wrapper != 0


def _extract_candidate_lines(html: bytes) -> Iterator[tuple]:
    lines = _parse_and_mark_lines(html)
    protected_mask = bytes(
        line.in_article and line.prose and not (line.marked or line.link)
        for line in lines
    )
    wrappers = [line.wrapper * line.marked for line in lines]
    candidate_text = "\n".join(
        line.text if _is_content_candidate(line) else "" for line in lines
    )
    yield candidate_text, protected_mask, wrappers if any(wrappers) else None


def _remove_boilerplate_lines(
    lines: str, spared: bytes, wrappers: list[int] | None, shared: list[int] | None
) -> Iterator[tuple]:
    """Remove shared lines not protected by ``spared``, then lines marked as boilerplate.

    A wrapper that contains more than half of the text left after diffing is kept.
    """
    removed_indices = {i for i in shared or () if not spared[i]}
    candidates = [
        entry
        for entry in zip(count(), lines.split("\n"), wrappers or repeat(0))
        if entry[1]
    ]
    remaining_sizes = Counter()
    for i, text, wrapper in candidates:
        remaining_sizes[wrapper] += len(text) * (i not in removed_indices)
    content_wrappers = {
        0,
        *(
            wrapper
            for wrapper, size in remaining_sizes.most_common(1)
            if 2 * size > remaining_sizes.total()
        ),
    }
    content_lines = [
        (i, text) for i, text, wrapper in candidates if wrapper in content_wrappers
    ]
    output_lines = [text for i, text in content_lines if i not in removed_indices]
    yield "\n".join(output_lines), len(content_lines) - len(output_lines)
