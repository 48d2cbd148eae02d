"""Extract the main text of web pages by wrapper induction, learning one wrapper per host from all of its pages.

Each page is parsed once into a layout and a list of texts. Each distinct layout of a host is aligned once, and Spark
counts text hashes per slot. These counts determine an extraction rule for each layout, which is joined back to the
pages. No step collects a whole host in one task: its pages, layouts and texts are only aggregated or joined on salted
keys.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from closebell.llm.columns import sanitize_text
from closebell.llm.dom import parse_html
from closebell.llm.tasks import Batches, slice_batches_by_size, map_batches
from closebell.llm.tree_matching import layout_of
from closebell.llm.wrapper import (
    MIN_CONSTANT_TEXT_RATIO,
    ConstantText,
    Slot,
    build_extraction_rule,
    assign_slot_ids,
)
from closebell.operators.skew import join_lookup
from closebell.sources.scratch import write_scratch_table

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for every row, with blocks joined by single spaces.

    Removes template text, scripts and styles. Slots marked up as menus, headers, footers, sidebars, notices, adverts,
    forms or comments are also removed, even if their text varies between pages. The result depends only on pages from
    the same host, regardless of order or partitioning. Duplicates and pages that differ only in digits count once.

    Null HTML or a page without an article yields an empty string. Pages are never truncated, whatever their length or
    nesting depth. If two blocks tie as the main content, both are kept. A page whose URL is null or has no host is
    treated as its own site, so extraction relies only on its markup and text distribution. Null ids and duplicate rows
    are preserved.
    """
    parsed = write_scratch_table(
        _parse_pages(pages), "parsed-pages", compression="zstd"
    )
    layouts = write_scratch_table(_align_layouts(parsed), "layouts")
    rules = write_scratch_table(
        _build_extractions(layouts, _compute_slot_stats(parsed, layouts)), "extractions"
    )
    content_expr = "filter(texts, (text, n) -> content[blocks[n]] and not array_contains(template, xxhash64(text)))"
    texts = parsed.select("page_id", "url", "layout_key", "blocks", "texts", "row")
    matched = join_lookup(texts, rules, ["layout_key"], "left", row_id="row")
    return matched.selectExpr(
        "page_id", "url", f"array_join({content_expr}, ' ') as text"
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``layout``, ``texts``, ``blocks``, ``links`` and a ``version`` hash that ignores digits."""
    host = F.nullif(
        F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)), F.lit("")
    )
    sanitized = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.xxhash64(F.coalesce(host, sanitize_text("html"))).alias("site"),
        sanitize_text("html").alias("html"),
    )

    def parse_page(page: dict) -> dict:
        nodes = parse_html(page["html"])
        layout, blocks = layout_of(nodes)
        texts, links = (
            [getattr(node, name) for node in nodes if node.text]
            for name in ("text", "link_chars")
        )
        version = (
            xxh64_intdigest("\n".join(texts).encode().translate(None, b"0123456789"))
            >> 1
        )
        return page | {
            "layout": layout,
            "version": version,
            "texts": texts,
            "blocks": blocks,
            "links": links,
        }

    schema_ddl = """page_id long, url string, site long, layout string, version long, texts array<string>,
        blocks array<int>, links array<int>"""
    key_columns = {
        "layout_key": F.xxhash64("site", "layout"),
        "row": F.monotonically_increasing_id(),
    }
    return _map_rows(sanitized, parse_page, "html", schema_ddl).withColumns(key_columns)


def _align_layouts(parsed: DataFrame) -> DataFrame:
    """Align each distinct ``layout`` with its site's most common layout to assign ``slots`` to its blocks."""
    layouts = parsed.groupBy("site", "layout_key", "layout").count()
    sort_key = F.struct("count", F.length("layout"), "layout")
    most_common = layouts.groupBy("site").agg(
        F.max(sort_key)["layout"].alias("commonest")
    )
    paired = join_lookup(
        layouts,
        write_scratch_table(most_common, "commonest-layouts"),
        ["site"],
        row_id="layout_key",
    )

    def align_layout(row: dict) -> dict:
        return row | {
            "slots": assign_slot_ids(row["layout"], row["commonest"], row["site"])
        }

    return _map_rows(
        paired,
        align_layout,
        "layout",
        "layout_key long, layout string, slots array<long>",
    )


def _compute_slot_stats(parsed: DataFrame, layouts: DataFrame) -> DataFrame:
    """Compute the :class:`Slot` fields for each ``slot``, using one page per version."""
    texts_expr = """array_distinct(transform(texts, (text, n) ->
        struct(blocks[n] as block, xxhash64(text) as text, length(text) as chars, links[n] as link_chars)))"""
    versions = parsed.groupBy("layout_key", "version").agg(
        F.expr(f"min({texts_expr}) as entries")
    )
    with_slots = join_lookup(
        versions,
        layouts.select("layout_key", "slots"),
        ["layout_key"],
        row_id="version",
    )
    # Add a null-text marker entry so that the page itself is counted in each slot it fills.
    markers_expr = "transform(array_distinct(entries.block), n -> struct(n block, bigint(null) text, 0 chars, 0 link_chars))"
    entries = with_slots.selectExpr(
        "slots", f"inline(concat(entries, {markers_expr}))"
    ).selectExpr(
        "slots[block] as slot", "text", "chars", "link_chars", "text is null as fills"
    )
    aggregated = entries.groupingSets([["slot", "text"], ["slot"]], "slot", "text").agg(
        F.expr("grouping(text) = 1 as whole_slot"),
        F.expr("if(grouping(text) = 1, count_if(fills), count_if(not fills)) as pages"),
        *(F.sum(name).alias(name) for name in ("chars", "link_chars")),
    )
    counts = write_scratch_table(
        aggregated.where("whole_slot or pages > 1"), "slot-counts"
    )
    slot_totals = counts.where("whole_slot").select(
        "slot", "pages", "chars", "link_chars"
    )
    repeated_texts = counts.where("not whole_slot")
    constants = (
        join_lookup(
            repeated_texts,
            slot_totals.selectExpr("slot", "pages as slot_pages"),
            ["slot"],
            row_id="text",
        )
        .where(F.col("pages") >= MIN_CONSTANT_TEXT_RATIO * F.col("slot_pages"))
        .groupBy("slot")
        .agg(F.collect_list(F.struct(*ConstantText._fields)).alias("constants"))
    )
    return write_scratch_table(
        slot_totals.join(constants.hint("merge"), "slot", "left"), "slots"
    )


def _build_extractions(layouts: DataFrame, slot_stats: DataFrame) -> DataFrame:
    """Build the :class:`ExtractionRule` fields per ``layout_key``. Each layout collects only its own slots' stats."""
    layout_slots = layouts.selectExpr(
        "layout_key", "posexplode(slots) as (block, slot)"
    )
    grouped = join_lookup(
        layout_slots, slot_stats, ["slot"], row_id="layout_key"
    ).groupBy("layout_key")
    layout_stats = grouped.agg(
        F.collect_list(F.struct("block", *Slot._fields)).alias("counted")
    )

    def to_slot(
        block: int, constants: list[dict] | None, **totals: int
    ) -> tuple[int, Slot]:
        return block, Slot(
            **totals, constants=sorted(ConstantText(**text) for text in constants or ())
        )

    def build_rule(row: dict) -> dict:
        return (
            row
            | build_extraction_rule(
                row["layout"], dict(to_slot(**slot) for slot in row["counted"])
            )._asdict()
        )

    joined = layout_stats.join(
        layouts.select("layout_key", "layout").hint("merge"), "layout_key"
    )
    return _map_rows(
        joined,
        build_rule,
        "layout",
        "layout_key long, content array<boolean>, template array<long>",
    )


def _map_rows(
    df: DataFrame, func: Callable[[dict], dict], largest_column: str, schema_ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Batches) -> Batches:
        for batch in slice_batches_by_size(batches, largest_column):
            yield pa.RecordBatch.from_pylist(list(map(func, batch.to_pylist())), schema)

    return map_batches(df, map_partition, schema_ddl)
