"""Extract the main text of web pages by detecting and removing each site's shared template."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    col,
    collect_list,
    exists,
    explode,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from remitflow.llm.batches import map_text_chunks
from remitflow.llm.page_outline import OUTLINE_SCHEMA, outline
from remitflow.operators.keyed import skew_safe_join
from remitflow.session import stored

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"


@dataclass(frozen=True)
class TemplateDetectionConfig:
    """Thresholds for detecting a site's template.

    A subtree is part of the template if it appears on at least `min_pages` pages and a `min_share` fraction of the
    site's pages. The fraction is low because menus vary by section and ads rotate. Articles can also share sentences,
    so prose subtrees must meet the higher `min_prose_*` thresholds. Pages with the same article count once.
    With `trust_markup`, blocks that the markup identifies as boilerplate are also removed. Frequency alone cannot
    detect reader comments or the template of a single-page host.
    """

    min_pages: int = 3
    min_share: float = 0.01
    min_prose_pages: int = 5
    min_prose_share: float = 0.8
    trust_markup: bool = True


def extract_main_text(
    pages: DataFrame, rule: TemplateDetectionConfig = TemplateDetectionConfig()
) -> DataFrame:
    """Extract the article text from each row of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `url`, `text`, `n_chars` and `n_template_blocks`, the number of template blocks removed.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines in document order. Null, empty or textless HTML produces empty text, and malformed HTML is parsed
    on a best-effort basis. A page whose URL has no host has no template. Duplicate rows get the same result.

    Each page is parsed once. The text is shuffled only if Spark finds the templates too large to broadcast,
    in which case skewed hosts are split.
    """
    outlines = stored(page_outlines(pages), "page-outlines")
    templates = stored(
        site_templates(outlines, rule).hint("rebalance"), "site-templates"
    )

    def remove_blocks(spans: Column) -> Column:
        def is_outside_spans(_, index: Column) -> Column:
            return ~exists(
                spans, lambda span: (span["first"] <= index) & (index < span["end"])
            )

        return F.filter(arrays_zip("blocks", "aside"), is_outside_spans)

    template_subtrees = F.filter(
        "subtrees", lambda subtree: array_contains("template", subtree["hash"])
    )
    # Pass the template subtrees as an argument so they are evaluated once per page instead of once per block.
    stripped = skew_safe_join(outlines, templates, ["host"]).withColumn(
        "left", transform(array(template_subtrees), remove_blocks)[0]
    )
    text = array_join(
        _article_blocks(col("left")) if rule.trust_markup else col("left.blocks"), "\n"
    )
    n_template_blocks = (
        (size("blocks") - size("left")).cast("long").alias("n_template_blocks")
    )
    extracted = stripped.select("page_id", "url", text.alias("text"), n_template_blocks)
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def _article_blocks(blocks: Column) -> Column:
    return F.filter(blocks, lambda block: ~block["aside"])["blocks"]


def page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page and return its `page_id`, `url`, `host`, `outline` fields and article hash (`content`)."""
    arrow_type = to_arrow_type(DataType.fromDDL(OUTLINE_SCHEMA))
    parsed = map_text_chunks(
        pages,
        lambda html: pa.array(list(map(outline, html.to_pylist())), arrow_type),
        OUTLINE_SCHEMA,
        "html",
    )
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    outlines = pages.select(
        "page_id", "url", host.alias("host"), parsed.alias("outline")
    )
    content_hash = xxhash64(_article_blocks(arrays_zip("blocks", "aside")))
    return outlines.select("page_id", "url", "host", "outline.*").withColumn(
        "content", content_hash
    )


def site_templates(
    outlines: DataFrame, rule: TemplateDetectionConfig = TemplateDetectionConfig()
) -> DataFrame:
    """Return the `template` (an array of recurring subtree hashes) for each `host` that has one.

    Template size is bounded by the host's mean number of subtrees per page divided by `min_share`.
    Counts are aggregated map-side, so neither a large host nor a very common subtree becomes a hot key.
    """
    hashes = array_distinct("subtrees.hash")
    prose_hashes = array_distinct(
        F.filter("subtrees", lambda subtree: subtree["prose"])["hash"]
    )
    hashes_by_kind = array(array_except(hashes, prose_hashes), prose_hashes)
    distinct_pages = (
        outlines.where(col("host").isNotNull())
        .groupBy("host", "content")
        .agg(F.min(hashes_by_kind).alias("kinds"))
    )
    page_counts = distinct_pages.groupBy("host").agg(
        F.count("kinds").alias("site_pages")
    )
    by_kind = distinct_pages.select(
        "host", posexplode("kinds").alias("prose", "hashes")
    )
    subtree_counts = (
        by_kind.select("host", "prose", explode("hashes").alias("hash"))
        .groupBy("host", "prose", "hash")
        .count()
    )

    is_prose = col("prose") == 1
    count = col("count")
    candidates = subtree_counts.where(
        count >= when(is_prose, rule.min_prose_pages).otherwise(rule.min_pages)
    )
    min_share = when(is_prose, rule.min_prose_share).otherwise(rule.min_share)
    template_subtrees = skew_safe_join(
        candidates, page_counts, ["host"], "inner"
    ).where(count / col("site_pages") >= min_share)
    return template_subtrees.groupBy("host").agg(collect_list("hash").alias("template"))
