"""Main text extraction with a site style tree (Yi, Liu and Li, "Eliminating Noisy Information in Web Pages").

The DOM trees of all pages on a host are merged node by node. Two entropy measures separate boilerplate, which repeats
across pages, from content, which varies. A node's *presentation* importance is the entropy of its layouts across pages.
A branch's *content* importance is one minus the entropy of each block's distribution across pages, as a length-weighted
average. Low-importance branches are pruned from each page.

Content importance includes two priors so that hosts with few pages are also cleaned: link text is uninformative, and so
is anything the page's markup identifies as a menu, advert, comment or similar.

The merge is a series of aggregations over hashes, so it tolerates host skew and does not shuffle text. Pages are parsed
twice: once to build the trees and once to produce the output.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from jetwake.functions import exprs
from jetwake.llm.batches import split_batches
from jetwake.llm.outline import Block, Outline
from jetwake.operators.lookup import Lookup
from jetwake.sources.scratch import materialize

_HOST = r"nullif(lower(regexp_extract(url, r'^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)', 1)), '')"
_NUMBER = re.compile(rb"\d+")
# Numbers are normalized in short blocks, as template lines may vary by a date or counter. Longer blocks compare exactly.
_TEMPLATE_LINE_BYTES = 120

_NODE_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "content": pa.int64(),
        "branch": pa.list_(pa.int64()),
        "style": pa.int64(),
        "blocks": pa.list_(
            pa.struct(
                {"feature": pa.int64(), "chars": pa.int32(), "plain_chars": pa.int32()}
            )
        ),
    }
)


def extract_main_text(
    pages_df: DataFrame,
    min_importance: float = 0.5,
    presentation_weight: float = 0.2,
    trust_markup: bool = True,
) -> DataFrame:
    """Remove boilerplate from each page's ``html`` and return ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in document order. The
    branch with a page's most informative text is never pruned. Pages with identical text are counted once, so
    duplicates keep their article. Numbers inside the marked-up article are not normalized, and a table in the article
    is boilerplate only if all its text is repeated. If ``trust_markup`` is false, only entropy and links are used.

    Null or empty HTML yields empty text, and long or malformed HTML is parsed in full. A page whose URL has no host is
    treated as its own site. ``min_importance`` is inclusive. Duplicate rows and null ids are preserved. Empty input
    returns no rows. Other columns are ignored.
    """
    input_df = pages_df.selectExpr("page_id", "url", "nvl(html, '') AS html")
    input_df = input_df.selectExpr(
        "*", f"xxhash64(nvl({_HOST}, html)) AS site"
    ).selectExpr("*", "xxhash64(site, html) AS page")
    parse_pages = partial(_outline_pages, trust_markup=trust_markup)
    nodes_df = materialize(
        input_df.select("site", "page", "html").mapInArrow(
            parse_pages, from_arrow_schema(_NODE_SCHEMA)
        )
    )
    nodes_df = nodes_df.selectExpr("*", "element_at(branch, -1) AS node")

    # The small constant makes text length the tiebreaker when all of a page's text is repeated.
    information_expr = "aggregate(blocks.plain_chars, 0L, (sum, chars) -> sum + chars) * (content_importance + 0.01)"
    pruned_nodes_df = (
        Lookup(build_style_tree(nodes_df, presentation_weight), ["node"])
        .join(nodes_df, spread_by=["page"])
        .groupBy("page")
        .agg(
            *exprs(
                f"collect_set(node) FILTER (WHERE importance < {min_importance}) AS unimportant",
                f"max(struct({information_expr} AS information, branch)) AS trunk",
            )
        )
        .selectExpr(
            "page",
            "array_except(unimportant, if(trunk.information > 0, trunk.branch, array())) AS pruned",
        )
    )

    @arrow_udf("string")
    def extract_text(
        sites: pa.Array, html_docs: pa.Array, pruned_nodes: pa.Array
    ) -> pa.Array:
        texts = []
        for site, html, pruned_ids in zip(
            sites.to_pylist(), html_docs, map(set, pruned_nodes.to_pylist())
        ):
            blocks = Outline(site, html.as_py(), trust_markup).blocks
            texts.append(
                " ".join(
                    block.text
                    for block in blocks
                    if pruned_ids.isdisjoint(block.leaf.branch)
                )
            )
        return pa.array(texts, pa.string())

    return (
        Lookup(pruned_nodes_df, ["page"])
        .join(input_df, spread_by=["page_id"])
        .select("page_id", "url", extract_text("site", "html", "pruned").alias("text"))
        .selectExpr("*", "bigint(length(text)) AS n_chars")
    )


def build_style_tree(nodes_df: DataFrame, presentation_weight: float) -> DataFrame:
    """Compute ``content_importance`` and overall ``importance``, both from 0 to 1, for each merged ``node``.

    Entropies use the node's page count as the log base. A node that appears on only one page gets full importance.
    """
    style_stats_df = (
        nodes_df.groupBy("node", "style")
        .agg(*exprs("count(DISTINCT content) AS uses", "any_value(branch) AS branch"))
        .groupBy("node")
        .agg(
            *exprs(
                "sum(uses) AS pages",
                "sum(uses * ln(uses)) AS repetition",
                "any_value(branch) AS branch",
            )
        )
    )
    feature_stats_df = (
        nodes_df.selectExpr("node", "content", "inline(blocks)")
        .groupBy("node", "feature")
        .agg(
            *exprs(
                "count(DISTINCT content) AS uses",
                "max(chars) AS chars",
                "max(plain_chars) AS plain",
            )
        )
        .groupBy("node")
        .agg(
            *exprs(
                "sum(uses * chars) AS chars",
                "sum(uses * plain) AS plain",
                "sum(uses * plain * ln(uses)) AS spread",
            )
        )
    )
    descendant_scores_df = style_stats_df.join(
        feature_stats_df, "node", "left"
    ).selectExpr(
        "node AS descendant",
        "explode(branch) AS node",
        "chars",
        "plain - nvl(try_divide(spread, ln(pages)), 0) AS informative",
        "1 - nvl(try_divide(repetition, pages * ln(pages)), 0) AS presentation",
    )
    branch_scores_df = descendant_scores_df.groupBy("node").agg(
        *exprs(
            "round(nvl(sum(informative) / sum(chars), 0), 9) AS content_importance",
            "max(presentation) FILTER (WHERE descendant = node) AS presentation",
        )
    )
    importance_expr = f"{presentation_weight} * presentation + (1 - {presentation_weight}) * content_importance"
    return branch_scores_df.selectExpr(
        "node", "content_importance", f"round({importance_expr}, 9) AS importance"
    )


def _hash(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - 2**63


def _hash_block_features(blocks: list[Block]) -> Iterator[int]:
    """Yield a feature hash per block. Cells include their table's hash, since headings and values repeat by chance."""
    table_hashers = defaultdict(xxhash.xxh64)
    for block in blocks:
        if block.leaf.table:
            table_hashers[block.leaf.table].update(f"{block.text}\n".encode())
    for block in blocks:
        text = block.text.encode()
        if block.leaf.table:
            text += table_hashers[block.leaf.table].digest()
        elif len(text) <= _TEMPLATE_LINE_BYTES and not block.leaf.parent.in_article:
            text = _NUMBER.sub(b"0", text)
        yield _hash(text)


def _outline_pages(batches, trust_markup: bool) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        rows = []
        for site, page, html in zip(*batch.to_pydict().values()):
            outline, blocks_by_node, content_hasher = (
                Outline(site, html, trust_markup),
                defaultdict(list),
                xxhash.xxh64(),
            )
            content_blocks = [
                block for block in outline.blocks if not block.leaf.furniture
            ]
            for block, feature in zip(
                content_blocks, _hash_block_features(content_blocks)
            ):
                blocks_by_node[block.leaf].append(
                    (feature, len(block.text), len(block.text) - block.link_chars)
                )
                content_hasher.update(block.text.encode())
            page_keys = page, _hash(content_hasher.digest())
            rows += [
                (
                    *page_keys,
                    node.branch,
                    _hash(" ".join(node.style).encode()),
                    blocks_by_node[node],
                )
                for node in outline.nodes
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_NODE_SCHEMA)))
