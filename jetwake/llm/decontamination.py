"""Finding benchmark items inside documents, with built-in functions only.

An item is short and a document may be thousands of times longer, so their resemblance is near zero even when the item
is there in full. What counts is containment: the share of the item's shingles that the document has.

Items are partitioned by size. An item's MinHash signature is its smallest shingle hashes, and the share of them found
in a document estimates its containment. Each partition has its own signature length, long enough that a document with
the required containment cannot lack it all, so the search misses nothing. It also has a ceiling, its largest signature
value, and a least document size. A document is searched only in the partitions whose items it is large enough to hold,
and only with its hashes below their ceilings. The candidates are then verified on the shingles themselves.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.llm.documents import (
    KEY_COLUMNS,
    ROW_KEY,
    join_on_row_key,
    anti_join_on_row_key,
)
from jetwake.llm.expressions import split_words
from jetwake.operators.lookup import Lookup
from jetwake.sources.scratch import materialize

# Signatures are this much longer than the number of shingles that may be missing, so a candidate needs as many hits.
_MIN_HITS = 4


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Every ``doc_id`` and ``item_id`` whose exact ``containment`` is at least ``min_containment``.

    Words are lower-case runs of letters and digits, and long texts are searched whole. An item with fewer words than a
    shingle must occur as a whole phrase. Null texts and those without words match nothing.

    Rows that are equal in id and text count once, on either side, and null ids are reported as they are. If either
    table is empty, so is the result. Other columns are ignored.
    """
    leaks = _find_leak_pairs(documents, benchmark, shingle_words, min_containment)
    return leaks.select("doc_id", "item_id", "containment")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """The documents, with all their columns, in which ``find_leaks`` finds no item."""
    return anti_join_on_row_key(
        documents,
        _find_leak_pairs(documents, benchmark, shingle_words, min_containment),
    )


def _shingles_expr(width: int, combine: str) -> str:
    """One value for every run of ``width`` of the column ``words``. ``combine`` is a call with a gap for the words."""
    arguments = ", ".join(f"words[first + {step}]" for step in range(width))
    each = f"transform(sequence(0, size(words) - {width}), first -> {combine.format(arguments)})"
    return f"if(size(words) < {width}, array(), {each})"


def _build_benchmark_signatures(
    benchmark: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Each item's shingles and signature. A partition holds the sizes up to a power of two."""
    joined = "concat_ws(' ', {})"
    may_lack = f"int(floor(partition * (1 - {min_containment}BD)))"
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .selectExpr(
            "xxhash64(item_id, text) AS item",
            "item_id",
            f"{split_words('text')} AS words",
        )
        .filter("size(words) > 0")
        .selectExpr(
            "item",
            "item_id",
            f"least(size(words), {shingle_words}) AS width",
            f"""if(size(words) < {shingle_words}, array({joined.format("words")}),
                   array_distinct({_shingles_expr(shingle_words, joined)})) AS shingles""",
        )
        .selectExpr(
            "*",
            f"int(ceil(size(shingles) * {min_containment}BD)) AS needed",
            "shiftleft(1L, length(bin(size(shingles) - 1))) AS partition",
            "sort_array(transform(shingles, shingle -> xxhash64(split(shingle, ' ')))) AS hashes",
        )
        .selectExpr(
            "* EXCEPT (hashes)",
            f"slice(hashes, 1, {may_lack} + {_MIN_HITS}) AS signature",
        )
        .selectExpr("*", "size(signature) - (size(shingles) - needed) AS needed_hits")
    )


def _build_document_sketches(
    documents: DataFrame, partitions: list[Row], widths: list[int]
) -> DataFrame:
    """Each document's shingle hashes up to the highest ceiling of the partitions for which it is large enough."""
    ceilings = ", ".join(
        f"if(size(words) >= {row.least_words}, {row.ceiling}L, NULL)"
        for row in partitions
    )
    hashes = ", ".join(_shingles_expr(width, "xxhash64({})") for width in widths)
    return (
        documents.selectExpr(*KEY_COLUMNS, f"{split_words('text')} AS words")
        .selectExpr(
            "*",
            "size(words) AS n_words",
            f"bigint(array_max(array({ceilings}))) AS ceiling",
        )
        .selectExpr("* EXCEPT (words)", f"explode(concat({hashes})) AS hash")
        .filter("hash <= ceiling")
    )


def _find_leak_pairs(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = materialize(
        _build_benchmark_signatures(benchmark, shingle_words, min_containment)
    )
    bounds = exprs(
        "min(needed + width - 1) AS least_words", "max(array_max(signature)) AS ceiling"
    )
    partitions = items.groupBy("width", "partition").agg(*bounds).collect()
    widths = sorted({row.width for row in partitions} or {shingle_words})

    index = items.selectExpr(
        "item", "needed", "needed_hits", "explode(signature) AS hash"
    )
    candidates = (
        Lookup(index, ["hash"])
        .join(
            _build_document_sketches(documents, partitions, widths), spread_by=ROW_KEY
        )
        .filter("n_words >= needed")
        .groupBy(*ROW_KEY, "item", "needed_hits")
        .agg(expr("size(collect_set(hash)) AS hits"))
        .filter("hits >= needed_hits")
        .select(*ROW_KEY)
        .distinct()
    )
    return _verify_containment(
        join_on_row_key(documents.select("doc_id", "text"), candidates, "inner"),
        items,
        widths,
    )


def _verify_containment(
    candidates: DataFrame, items: DataFrame, widths: list[int]
) -> DataFrame:
    """Count the shared shingles by their text. A document is shingled once, however many items it holds."""
    shingles = ", ".join(
        _shingles_expr(width, "concat_ws(' ', {})") for width in widths
    )
    own = candidates.selectExpr(
        *ROW_KEY, "row.doc_id AS doc_id", f"{split_words('row.text')} AS words"
    ).selectExpr("* EXCEPT (words)", f"explode(concat({shingles})) AS shingle")
    wanted = items.selectExpr(
        "item", "item_id", "needed", "size(shingles) AS total", "posexplode(shingles)"
    )
    return (
        Lookup(wanted.withColumnRenamed("col", "shingle"), ["shingle"])
        .join(own, spread_by=ROW_KEY)
        .groupBy(*ROW_KEY, "doc_id", "item", "item_id", "needed", "total")
        .agg(expr("size(collect_set(pos)) AS found"))
        .filter("found >= needed")
        .selectExpr("*", "found / total AS containment")
    )
