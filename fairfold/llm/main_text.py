"""Main text extraction from web pages, using a wrapper (page template) inferred from all pages of each host."""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fairfold.functions.columns import named_exprs
from fairfold.llm.corpus import materialize_stage
from fairfold.llm.html_blocks import (
    HEADING_TAGS,
    HINTED,
    NAMED,
    ElementLabel,
    parse_html,
)
from fairfold.llm.texts import to_byte_strings, iter_text_batches
from fairfold.llm.wrappers import (
    GROUP_TAG,
    VARIABLE_CHECKSUM,
    TemplateSlot,
    Term,
    align_terms,
    any_depth,
    term_from_plain,
    generalize,
    map_slots,
    page_expression,
)
from fairfold.operators.batches import spread
from fairfold.operators.lookup import LookupTable
from fairfold.sources.scratch import materialize

HOST_SQL = r"lower(regexp_extract(nvl(string(url), ''), '^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)'))"
WRAPPER_ARROW_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shape": pa.int64(),
        "wrapper": pa.string(),
        "whole": pa.bool_(),
    }
)
WRAPPER_SCHEMA = "host string, shape bigint, wrapper string, whole boolean"
SLOT_LIST_TYPE = pa.list_(pa.list_(pa.int64()))
BATCH_BYTES = 2**22
MAX_BUFFERED_SHAPES = 2000
# Number of salt buckets per host. Page shapes are merged within each bucket, then across buckets.
N_SALTS = 64
# A wrapper that would exceed this size is stored as a partial wrapper plus slot statistics aggregated over all pages.
MAX_TERMS = 1000
# Text that never varies and appears on at least this many distinct pages is treated as template text.
MIN_TEMPLATE_PAGES = 4
DOMINANT_FRACTION = 0.6
# Content elements within an article, as opposed to containers that may hold an entire article.
PROSE_TAGS = HEADING_TAGS | {
    "#text",
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "figure",
}
CELLS = {"caption", "td", "th"}
# Link density above which a slot is treated as a link list: by default, and inside an article.
LINK_SHARE, ARTICLE_LINK_SHARE = 0.5, 0.9
# Name keywords and text pattern that distinguish bylines from the title and lead in an article header.
BYLINE_WORDS = {"author", "byline", "date", "meta"}
BYLINE_PATTERN = re.compile(
    r"(by|posted|published|updated)\b.{0,80}[^.!?]", re.IGNORECASE
)


class Region(NamedTuple):
    """A term of a single page, annotated with statistics from the host's wrapper."""

    label: ElementLabel
    repeated: bool
    parts: list["Region"]
    slot: TemplateSlot | None
    texts: tuple[int, ...]
    # Average number of non-link characters per page in the region's slots, with constant text heavily downweighted.
    weight: float
    has_article: bool


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a JSON ``wrapper`` for each ``host`` in the ``url`` column from the ``html`` of all its pages.

    Pages are deduplicated first, shuffling only those that have duplicates. Pages with the same shape differ only in
    their slot statistics, which can be summed in any order, so each task pre-aggregates them. Each host's shapes are
    then merged in hash order within salted buckets. This avoids skew from large hosts and makes the wrapper independent
    of input order.

    If a host's layouts exceed ``MAX_TERMS`` terms, its row holds a partial wrapper used only for aligning pages. All
    slots of its pages, whether in the partial wrapper or not, are then aggregated into additional rows whose ``host``
    is ``host/place``, where ``place`` is the slot id.
    """

    def aggregate_by_shape(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = {}
        for batch in batches:
            for host, html in zip(
                batch["host"].to_pylist(), _decode_pages(batch["html"])
            ):
                page, _ = page_expression(parse_html(html))
                key = host, xxh3_64_intdigest(page.pattern()) >> 1
                buffer[key] = generalize(buffer[key], page) if key in buffer else page
                if len(buffer) >= MAX_BUFFERED_SHAPES:
                    yield _wrappers_to_batch(
                        (*key, term, True) for key, term in buffer.items()
                    )
                    buffer = {}
        yield _wrappers_to_batch((*key, term, True) for key, term in buffer.items())

    unique_pages = _deduplicate_pages(
        spread(
            pages.selectExpr(f"{HOST_SQL} AS host", "string(html) AS html").filter(
                "html != ''"
            )
        )
    )
    shapes = _merge_wrappers(
        unique_pages.mapInArrow(aggregate_by_shape, WRAPPER_SCHEMA), "shape"
    )
    merged = materialize(
        _merge_wrappers(_merge_wrappers(shapes, f"shape % {N_SALTS}"), "0L")
    )
    wrappers = merged.select("host", "wrapper")
    partial_wrappers = merged.filter("NOT whole").select("host", "wrapper")
    if partial_wrappers.isEmpty():
        return wrappers
    return wrappers.unionByName(
        materialize_stage(
            _aggregate_slots(
                LookupTable(partial_wrappers, ["host"]).attach(unique_pages)
            )
        )
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with the main content of each row's ``html``, with boilerplate removed.

    Each page is aligned with its host's wrapper, which defaults to :func:`infer_wrappers` on the same pages. The main
    region is found by descending towards the slots that hold most of the host's prose. Template text, link lists and
    elements marked as boilerplate (menus, adverts, notices, forms, comments) are dropped from it. Headings, prose and
    tables in an ``article`` are kept even if identical on every page. Character references are decoded, whitespace is
    collapsed within each block, and blocks are joined with newlines in document order.

    Null or empty pages produce an empty string, and pages are never truncated by size or depth. Pages without a ``url``
    are grouped as one host, and a page whose host has no wrapper serves as its own wrapper. Ties in region weight go to
    the first region. Duplicate rows do not affect the extracted text, and empty input returns no rows. An existing
    ``text`` column is replaced, and all other columns are preserved.
    """

    @F.arrow_udf("string")
    def extract(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for htmls, wrapper_jsons, totals in batches:
            texts = [""] * len(htmls)
            for row, html, wrapper in _iter_pages_by_wrapper(htmls, wrapper_jsons):
                slots = {
                    slot_id: TemplateSlot(*slot)
                    for slot_id, slot in json.loads(totals[row].as_py() or "[]")
                }
                texts[row] = main_text(html, wrapper, slots)
            yield pa.array(texts, pa.string())

    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    wrapper_lookup = LookupTable(wrappers.filter("host NOT LIKE '%/%'"), ["host"])
    rows = wrapper_lookup.attach(
        spread(pages.drop("text")).selectExpr(
            "struct(*) AS row", f"{HOST_SQL} AS host"
        ),
        "left",
    )
    rows = _with_slot_totals(rows, wrappers.filter("host LIKE '%/%'"))
    return rows.select(
        "row.*",
        extract(F.col("row.html").cast("string"), "wrapper", "totals").alias("text"),
    )


@any_depth
def main_text(
    html: str, wrapper: Term | None = None, slots: dict[int, TemplateSlot] | None = None
) -> str:
    """Extract the main text of one page. For a partial ``wrapper``, pass the host's ``slots`` keyed by slot id."""
    page, texts = page_expression(parse_html(html))
    if slots:
        wrapper = map_slots(page, wrapper, slots.get)
    path = [_build_region(page, wrapper)]
    while child := _find_dominant_child(path[-1]):
        path.append(child)
    for depth, (parent, child) in enumerate(pairwise(path)):
        if (
            _continues_prose(parent, child)
            and path[-1].weight <= DOMINANT_FRACTION * parent.weight
        ):
            del path[depth + 1 :]
            break
    drop_constants = any(_iter_slot_variability(path[-1]))
    text_indices = {
        index
        for region in (path[-1], *_iter_sibling_prose(path))
        for index in _select_content_texts(region, texts, drop_constants)
    }
    return "\n".join(
        texts[index]
        for index in sorted(text_indices.union(_find_title_texts(path, texts)))
    )


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    keyed = pages.selectExpr("*", "xxhash64(host, html) AS page")
    duplicate_keys = LookupTable(
        keyed.groupBy("page").count().filter("count > 1").select("page"), ["page"]
    )
    if duplicate_keys.table.isEmpty():
        return pages
    return (
        duplicate_keys.attach(keyed, "left_anti")
        .union(duplicate_keys.attach(keyed, "left_semi").distinct())
        .drop("page")
    )


def _decode_pages(column: pa.Array) -> Iterator[str]:
    chunks = iter_text_batches(column, BATCH_BYTES)
    return (
        html.decode(errors="replace")
        for chunk in chunks
        for html in to_byte_strings(chunk)
    )


def _iter_pages_by_wrapper(
    htmls: pa.Array, wrapper_jsons: pa.Array
) -> Iterator[tuple[int, str, Term | None]]:
    """Yield each row's index, HTML and wrapper, grouped by wrapper so that each is deserialized only once."""
    encoded = wrapper_jsons.fill_null("null").dictionary_encode()
    order = pc.sort_indices(encoded.indices)
    for code, group in groupby(
        zip(encoded.indices.take(order).to_pylist(), order.to_pylist()), itemgetter(0)
    ):
        parsed, rows = json.loads(encoded.dictionary[code].as_py()), [
            row for _, row in group
        ]
        wrapper = parsed and term_from_plain(parsed)
        yield from (
            (row, html, wrapper)
            for row, html in zip(rows, _decode_pages(htmls.take(rows)))
        )


def _align_slots(html: Column) -> Column:
    """Align each page with its partial ``wrapper``, returning each slot as its id followed by its ``TemplateSlot`` fields."""

    def extract_slots(html: str, partial_wrapper: Term) -> list[list[int]]:
        slots = {}
        map_slots(
            page_expression(parse_html(html))[0], partial_wrapper, slots.setdefault
        )
        return [[slot_id, *slot] for slot_id, slot in slots.items()]

    @F.arrow_udf("array<array<bigint>>")
    def align_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for htmls, wrapper_jsons in batches:
            slots_by_row = {
                row: pa.array([extract_slots(*page)], SLOT_LIST_TYPE)
                for row, *page in _iter_pages_by_wrapper(htmls, wrapper_jsons)
            }
            yield pa.concat_arrays([slots_by_row[row] for row in range(len(htmls))])

    return align_batches(html, "wrapper")


def _aggregate_slots(pages: DataFrame) -> DataFrame:
    """Aggregate the slot statistics of pages joined with their partial wrapper into one JSON row per ``host/place``."""
    slots = pages.select("host", F.explode(_align_slots(F.col("html"))).alias("slot"))
    checksum_sql = f"if(min(slot[4]) = max(slot[4]), min(slot[4]), {VARIABLE_CHECKSUM})"
    totals_sql = (
        f"to_json(array(sum(slot[1]), sum(slot[2]), sum(slot[3]), {checksum_sql}))"
    )
    totals = slots.groupBy("host", *named_exprs(place="slot[0]")).agg(
        *named_exprs(wrapper=totals_sql)
    )
    return totals.selectExpr("concat(host, '/', place) AS host", "wrapper")


def _with_slot_totals(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``totals``, a JSON list of the page's slot ids and host-level statistics. Null unless the wrapper is partial."""
    with_null_totals = rows.selectExpr("*", "string(NULL) AS totals")
    if slots.isEmpty():
        return with_null_totals
    hosts = LookupTable(
        slots.selectExpr("substring_index(host, '/', 1) AS host").distinct(), ["host"]
    )
    aligned = (
        hosts.attach(rows, "left_semi")
        .withColumn("places", _align_slots(F.col("row.html").cast("string")))
        .withColumn("places", F.expr("transform(places, slot -> slot[0])"))
        .withColumn("layout", F.xxhash64("places"))
    )
    layout_totals = (
        aligned.select("host", "layout", "places")
        .distinct()
        .selectExpr("host", "layout", "explode(places) AS place")
        .join(
            slots.selectExpr("host AS key", "wrapper AS slot"),
            F.expr("key = concat(host, '/', place)"),
        )
        .groupBy("host", "layout")
        .agg(
            *named_exprs(
                totals="concat('[', listagg(concat('[', place, ',', slot, ']'), ','), ']')"
            )
        )
    )
    with_totals = aligned.drop("places").join(layout_totals, ["host", "layout"], "left")
    return hosts.attach(with_null_totals, "left_anti").unionByName(
        with_totals.drop("layout")
    )


def _wrappers_to_batch(
    wrappers: Iterable[tuple[str, int, Term, bool]],
) -> pa.RecordBatch:
    rows = [
        {
            "host": host,
            "shape": shape,
            "wrapper": json.dumps(term.to_plain()),
            "whole": is_complete,
        }
        for host, shape, term, is_complete in wrappers
    ]
    return pa.RecordBatch.from_pylist(rows, WRAPPER_ARROW_SCHEMA)


def _merge_wrappers(wrappers: DataFrame, bucket_sql: str) -> DataFrame:
    """Merge the wrappers of each host and bucket in a streaming pass. ``bucket_sql`` is an expression over ``shape``.

    If any wrapper is skipped because of the size limit, ``whole`` is false and the result is a partial wrapper.
    """

    def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer = []
        for key, group in groupby(rows, itemgetter("host", "part")):
            terms = (
                (term_from_plain(json.loads(row["wrapper"])), row["whole"])
                for row in group
            )
            wrapper, is_complete = next(terms)
            for term, term_is_complete in terms:
                merged = generalize(wrapper, term)
                within_limit = _count_terms(merged) <= max(
                    MAX_TERMS, _count_terms(wrapper)
                )
                wrapper = merged if within_limit else wrapper
                is_complete = is_complete and term_is_complete and within_limit
            buffer.append((*key, wrapper, is_complete))
            if len(buffer) >= MAX_BUFFERED_SHAPES:
                yield _wrappers_to_batch(buffer)
                buffer = []
        yield _wrappers_to_batch(buffer)

    partitioned = wrappers.selectExpr("*", f"{bucket_sql} AS part").repartition(
        "host", "part"
    )
    return partitioned.sortWithinPartitions("host", "part", "shape").mapInArrow(
        merge_sorted, WRAPPER_SCHEMA
    )


def _count_terms(term: Term) -> int:
    return len(term.walk())


def _build_region(term: Term, wrapper_term: Term | None) -> Region:
    wrapper_term = wrapper_term or term
    if term.slot:
        slot = wrapper_term.slot
        weight = (
            (slot.n_chars - slot.link_chars)
            / slot.n_pages
            * (0.001 if _is_constant(slot) else 1)
        )
        return Region(
            term.label, wrapper_term.repeated, [], slot, term.texts, weight, False
        )
    children = [
        _build_region(child, wrapper_child)
        for child, wrapper_child in align_terms(term.parts, wrapper_term.parts)
        if child
    ]
    weight = sum(map(_weight_within_parent, children))
    has_article = (
        weight > 0
        and term.label.tag == "article"
        or any(map(_leads_to_article, children))
    )
    return Region(term.label, term.repeated, children, None, (), weight, has_article)


def _is_constant(slot: TemplateSlot) -> bool:
    return slot.checksum != VARIABLE_CHECKSUM and slot.n_pages >= MIN_TEMPLATE_PAGES


def _is_record(region: Region) -> bool:
    """Return whether the region is a repeated container with multiple fields, such as a comment or teaser."""
    return (
        region.repeated
        and len(region.parts) > 1
        and region.label.tag not in (GROUP_TAG, "section", "tr")
    )


def _leads_to_article(region: Region) -> bool:
    return region.has_article and not region.repeated and not region.label.furniture


def _weight_within_parent(region: Region) -> float:
    return (
        region.weight
        * (1, 0.0001, 0.0001, 0)[region.label.furniture]
        * (0.1 if _is_record(region) else 1)
    )


def _find_dominant_child(region: Region) -> Region | None:
    """Return the child container that holds the article, or None if the region itself is the article."""
    if region.label.tag == "article":
        return None
    if region.has_article:
        return max(filter(_leads_to_article, region.parts), key=_weight_within_parent)
    tags = {child.label.tag for child in region.parts if child.weight}
    if {"h1", "p"} <= tags:
        return None
    containers = [
        child
        for child in region.parts
        if child.label.tag not in PROSE_TAGS and not child.repeated
    ]
    best = max(containers, key=_weight_within_parent, default=None)
    return (
        best
        if best and _weight_within_parent(best) > DOMINANT_FRACTION * region.weight
        else None
    )


def _continues_prose(parent: Region, child: Region) -> bool:
    """Return whether the parent's prose continues in a child with the same structure, as when end tags are missing."""
    return (
        parent.label == child.label
        and [part.label for part in parent.parts]
        == [part.label for part in child.parts]
        and any(part.weight and part.label.tag in PROSE_TAGS for part in parent.parts)
    )


def _iter_sibling_prose(path: list[Region]) -> Iterator[Region]:
    """Yield sibling prose when the main region is only one section of an article or one part of a ``main`` element."""
    in_main = False
    for parent, child in pairwise(path) if path[-1].label.tag != "article" else ():
        in_main |= parent.label.tag == "main"
        siblings = (
            part
            for part in parent.parts
            if in_main or part.label.tag == child.label.tag == "section"
        )
        yield parent._replace(
            parts=[part for part in siblings if part is not child and _is_prose(part)]
        )


def _is_prose(region: Region) -> bool:
    """Return whether the region has non-template paragraphs or headings and no repeated records, such as comments."""
    has_prose, stack = False, [(region, False)]
    while stack:
        region, in_prose = stack.pop()
        if _is_record(region) and not in_prose:
            return False
        if slot := region.slot:
            has_prose |= (
                in_prose
                and not _is_constant(slot)
                and slot.link_chars <= LINK_SHARE * slot.n_chars
            )
        stack += [
            (child, in_prose or region.label.tag in PROSE_TAGS)
            for child in region.parts
            if child.label.furniture < NAMED
        ]
    return has_prose


def _find_title_texts(path: list[Region], texts: list[str]) -> list[int]:
    """Return the text indices of any ``h1`` siblings of the main region."""
    headings = [
        child
        for parent, _ in list(pairwise(path))[-1:]
        for child in parent.parts
        if child.label.tag == "h1"
    ]
    return [
        index
        for heading in headings
        for index in _select_content_texts(heading, texts, drop_constants=True)
    ]


def _iter_slot_variability(region: Region) -> Iterator[bool]:
    stack = [region]
    while stack:
        region = stack.pop()
        if region.slot:
            yield region.slot.checksum == VARIABLE_CHECKSUM
        stack += [child for child in region.parts if not child.label.furniture]


def _select_content_texts(
    root: Region, texts: list[str], drop_constants: bool
) -> list[int]:
    """Return the indices of the texts under ``root`` that are article content, in no particular order."""
    in_article = root.label.tag == "article"
    text_indices = []
    stack = [(root, not drop_constants, False)]
    while stack:
        region, keep_constants, in_header = stack.pop()
        tag = region.label.tag
        for child, next_sibling in pairwise([*region.parts, None]):
            if child.slot:
                is_content = (
                    keep_constants
                    or in_article
                    and region is root
                    or not _is_constant(child.slot)
                )
                if is_content and not _is_link_list(child.slot, tag, in_article):
                    may_be_byline = in_header and tag not in HEADING_TAGS
                    text_indices += [
                        index
                        for index in child.texts
                        if not (
                            may_be_byline and BYLINE_PATTERN.fullmatch(texts[index])
                        )
                    ]
            elif (
                child.label.tag == "header"
                and tag in ("article", "section")
                and child.label.furniture == NAMED
            ):
                stack.append((child, keep_constants, True))
            elif not _is_boilerplate(child, in_header):
                is_prose = in_article and (
                    child.label.tag in PROSE_TAGS or child.label.tag == "table"
                )
                stack.append(
                    (
                        child,
                        keep_constants
                        or is_prose
                        or _is_content_subheading(child, next_sibling),
                        in_header,
                    )
                )
    return text_indices


def _is_link_list(slot: TemplateSlot, tag: str, in_article: bool) -> bool:
    if tag in CELLS:
        return slot.link_chars == slot.n_chars and not in_article
    return (
        tag not in PROSE_TAGS
        and slot.link_chars
        > (ARTICLE_LINK_SHARE if in_article else LINK_SHARE) * slot.n_chars
    )


def _is_boilerplate(region: Region, in_header: bool) -> bool:
    """Return whether a part of the main region is boilerplate. A weak name hint counts only if it has no prose."""
    tag, names, boilerplate_level = region.label
    if in_header and (tag == "address" or not BYLINE_WORDS.isdisjoint(names.split())):
        return True
    return (
        tag not in HEADING_TAGS and not _is_prose(region)
        if boilerplate_level == HINTED
        else bool(boilerplate_level)
    )


def _is_content_subheading(region: Region, next_sibling: Region | None) -> bool:
    """Return whether the region is a subheading followed by prose. These are kept even if identical on every page."""
    return (
        region.label.tag in HEADING_TAGS
        and region.label.tag != "h1"
        and bool(next_sibling)
        and _is_prose(next_sibling)
    )
