"""Corpus-wide exact and near-duplicate line removal using only built-in Spark functions.

Each line is normalised to lower-case words and fingerprinted with a SimHash of its distinct words. Lines are compared
if their lengths are similar and their fingerprints match under one of several LSH masks. By the pigeonhole principle,
such a mask exists for every pair within the Hamming distance threshold. Candidate pairs are verified by edit
similarity, and the first occurrence in each connected component is kept.

Lines in dense fingerprint buckets are first verified against a few leaders, which clusters near-duplicates using only a
few pairs per line. A large cluster is called a family. The exhaustive search then compares buckets as arrays, skips
pairs within a family, and pairs a line with only the closest member of a family. For any two groups, the closest pair
is verified first. If it fails, the remaining pairs are checked, and a line's scan of a family stops at the first match.
This produces the same groups as an all-pairs comparison.
"""

from dataclasses import dataclass
from functools import cache, reduce
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from jetwake.functions import exprs
from jetwake.llm.components import find_component_roots
from jetwake.llm.documents import KEY_COLUMNS, ROW_KEY, join_on_row_key
from jetwake.llm.edit_distance import within_edit_distance
from jetwake.llm.expressions import split_words
from jetwake.operators.lookup import Lookup
from jetwake.sources.scratch import materialize, shuffles_released

_BITS = 64
# SimHash vote counters are bit-packed into longs: 4 bits each for a batch of words, and 32 bits each for a whole line.
_WORDS_PER_ROW, _HALF, _TOP_BIT = 7, 32, 30
_IN_EVERY_NIBBLE = f"{0x1111_1111_1111_1111}L"
_IN_BOTH_HALVES = f"{0x1_0000_0001}L"
_LINE_POSITION = "struct(row_id, version, line_number)"
# Fingerprints per tile, which is bucketed as a single array. A sort key's low bits store the index into that array.
_TILE_SIDE, _POSITION_BITS = 2**18, 24
# The remaining bits store the masked fingerprint modulo this prime. Colliding buckets are simply compared together.
_BUCKET_PRIME = 2**38 - 45
# Step size of the initial coarse search for bucket boundaries in the sorted keys.
_STRIDE = 6
_MASKS_PER_BATCH = 24
# Number of fingerprints from one block compared in a single pass over another block.
_LANES = 8
# Maximum number of length bands between two lines that meet the similarity threshold.
_BAND_SEARCH_RANGE = 3
# Cost of adding a line to a bucket, expressed as a roughly equivalent number of extra lines in that bucket.
_LINES_PER_ENTRY = 6000
_RUN_STARTS = (0, 21, 43)
_SHORTEST_RUN = 10
_SMALLEST_CROWD = 4
# Below this size, comparing the pairs within a group is cheaper than building separate arrays for it.
_MIN_FAMILY_SIZE = 16
# A leader of at least this many lines is a hub, and is also compared with lines that share no bit run with it.
_MIN_HUB_SIZE = 64
# Families are split into parts of about this many members when scanned for a match.
_MEMBERS_PER_PART = 4096
_LINES_PER_PAIR, _FEW_PAIRS = 3, 20_000
_GROUP_COLUMNS = ["group", "other_group"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Thresholds for treating two lines as near-duplicates.

    Lines match if their fingerprints differ in at most ``max_distance`` bits and their normalised texts have an edit
    similarity (1 - Levenshtein distance / longer length) of at least ``min_similarity``. Every such pair is found.
    """

    max_distance: int = 10
    min_similarity: float = 0.8

    def masks(self, num_lines: int) -> list[int]:
        """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

        A larger ``num_lines`` selects more and wider masks. It affects performance only, not the matches found.
        """

        def estimate_cost(masks: list[int]) -> float:
            return sum(
                _LINES_PER_ENTRY + num_lines / 2 ** mask.bit_count() for mask in masks
            )

        unsigned = min(
            (_covering_masks(self.max_distance, rank) for rank in range(1, 7)),
            key=estimate_cost,
        )
        return [mask - (mask >> (_BITS - 1) << _BITS) for mask in unsigned]

    def band(self, length: str) -> str:
        """Return SQL for the log-scale length band. Bands are widened slightly to allow for rounding error."""
        band_width = (1e-9 - log(max(self.min_similarity, 1e-12))) / _BAND_SEARCH_RANGE
        return f"floor(ln({length}) / {band_width}D)"

    def allowed_edits(self, length: str, other_length: str) -> str:
        """Return SQL for the maximum edit distance that meets ``min_similarity``, using exact decimal arithmetic."""
        return f"int(floor(greatest({length}, {other_length}) * (1 - {self.min_similarity}BD)))"


def deduplicate_lines(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``lines_kept`` and ``lines_removed`` for each row.

    Each group of duplicates keeps the line with the smallest ``doc_id``, then the earliest position. Text is split on
    line feeds. Lines without a letter or digit are always kept, and long lines are compared in full. Null text stays
    null and counts as zero lines. Text with every line removed becomes an empty string.

    Rows with a null id pass through unchanged and do not affect other rows. Rows with the same id and text count as one
    document and get the same result. Empty input produces empty output. Other columns are ignored.
    """
    return _rewrite_documents(documents.select("doc_id", "text"), likeness).select(
        "row.doc_id", "text", "lines_kept", "lines_removed"
    )


def drop_repeated_lines(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in ``deduplicate_lines``, preserving all input columns.

    ``n_chars`` is recomputed if present. Rows are never dropped, even if all their lines are removed.
    """
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
        )
    return (
        _rewrite_documents(documents, likeness).select(row.alias("row")).select("row.*")
    )


def line_fingerprints(documents: DataFrame) -> DataFrame:
    """Return the position, ``line`` hash, ``length`` and SimHash ``fingerprint`` of each non-empty normalised line."""
    line_cols = [*ROW_KEY, "line_number", "line", "length"]
    word_offsets = range(_WORDS_PER_ROW)
    hash_exprs = (
        f"if({i} < voters, xxhash64(get(words, first + {i})), 0) AS hash_{i}"
        for i in word_offsets
    )
    partial_sum_exprs = (
        " + ".join(
            f"(shiftright(hash_{i}, {bit}) & {_IN_EVERY_NIBBLE})" for i in word_offsets
        )
        + f" AS tally_{bit}"
        for bit in range(4)
    )
    sum_exprs = (
        f"sum(shiftright(tally_{bit % 4}, {bit - bit % 4}) & 15 * {_IN_BOTH_HALVES}) AS votes_{bit}"
        for bit in range(_HALF)
    )
    votes = (
        documents.filter("doc_id IS NOT NULL")
        .selectExpr(*KEY_COLUMNS, "text")
        .selectExpr(*ROW_KEY, r"posexplode(split(text, '\n')) AS (line_number, raw)")
        .selectExpr(*ROW_KEY, "line_number", f"{split_words('raw')} AS words")
        .selectExpr(
            "* EXCEPT (words)",
            "concat_ws(' ', words) AS normalised",
            "array_distinct(words) AS words",
        )
        .selectExpr("*", "xxhash64(normalised) AS line", "length(normalised) AS length")
        .selectExpr(
            *line_cols,
            "words",
            f"explode(sequence(0, size(words), {_WORDS_PER_ROW})) AS first",
        )
        .selectExpr("*", f"least(size(words) - first, {_WORDS_PER_ROW}) AS voters")
        .filter("voters > 0")
        .selectExpr(*line_cols, "voters", *hash_exprs)
        .selectExpr(*line_cols, "voters", *partial_sum_exprs)
        .groupBy(*line_cols)
        .agg(*exprs("sum(voters) AS voters", *sum_exprs))
    )
    # Adding this bias sets a counter's top bit if and only if the count is a majority.
    bias_expr = f"({2**_TOP_BIT - 1} - voters DIV 2) * {_IN_BOTH_HALVES} AS shortfall"
    bit_exprs = (
        f"shiftleft(shiftright(votes_{bit} + shortfall, {_TOP_BIT}) & {_IN_BOTH_HALVES}, {bit})"
        for bit in range(_HALF)
    )
    return votes.selectExpr("*", bias_expr).selectExpr(
        *ROW_KEY,
        "line_number",
        "line",
        "length",
        f"{' | '.join(bit_exprs)} AS fingerprint",
    )


def _find_duplicate_lines(
    documents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    occurrences = materialize(line_fingerprints(documents))
    line_counts = materialize(
        occurrences.groupBy("line", "fingerprint", "length").count()
    )
    roots = _find_line_roots(
        documents, occurrences, line_counts.drop("count"), likeness
    ).table
    duplicate_groups = (
        roots.selectExpr("explode(array(node, root)) AS line", "root")
        .union(line_counts.filter("count > 1").selectExpr("line", "line AS root"))
        .groupBy("line")
        .agg(F.min("root").alias("group"))
    )
    grouped = Lookup(duplicate_groups, ["line"]).join(
        occurrences, spread_by=["row_id", "line_number"]
    )
    first_occurrences = grouped.groupBy("group").agg(
        expr(f"min({_LINE_POSITION}) AS first")
    )
    return (
        Lookup(first_occurrences, ["group"])
        .join(grouped, spread_by=["row_id", "line_number"])
        .filter(f"{_LINE_POSITION} != first")
        .groupBy(*ROW_KEY)
        .agg(expr("sort_array(collect_set(line_number)) AS removed"))
    )


def _rewrite_documents(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    with shuffles_released(documents.sparkSession):
        joined = join_on_row_key(
            documents, _find_duplicate_lines(documents, likeness), "left"
        )
    retained_lines_expr = """flatten(zip_with(array_prepend(removed, -1), array_append(removed, size(lines)),
        (after, until) -> slice(lines, after + 2, until - after - 1)))"""
    with_lines = joined.selectExpr(
        "*",
        r"split(row.text, '\n') AS lines",
        "nvl(array_size(removed), 0) AS lines_removed",
    )
    return with_lines.selectExpr(
        "row",
        rf"if(removed IS NULL, row.text, concat_ws('\n', {retained_lines_expr})) AS text",
        "nvl(array_size(lines), 0) - lines_removed AS lines_kept",
        "lines_removed",
    )


@cache
def _covering_masks(max_distance: int, rank: int) -> list[int]:
    """Build covering LSH masks such that any set of ``max_distance`` bits is excluded by at least one mask.

    See Pagh, "Locality-sensitive Hashing without False Negatives". The bits are partitioned into parts with a total of
    ``max_distance + 1`` dimensions, at most ``rank`` each, so some part has fewer differing bits than dimensions. Each
    bit is labelled with a binary vector in its part's space. The labels of the differing bits are too few to span that
    space, so some vector is orthogonal to all of them, and its mask excludes those bits.

    The narrowest masks cause the most comparisons, so each bit is greedily assigned the part and label that eliminate
    the most comparisons.
    """
    num_dims = max_distance + 1
    parts = [
        range(1, 2 ** min(rank, num_dims - start)) for start in range(0, num_dims, rank)
    ]
    masks = {
        (part, vector): 0 for part, vectors in enumerate(parts) for vector in vectors
    }
    choices = [
        [(part, vector) for vector in parts[part] if (label & vector).bit_count() % 2]
        for part, label in masks
    ]
    for bit in range(_BITS):
        for mask_key in max(
            choices,
            key=lambda choice: sum(0.5 ** masks[key].bit_count() for key in choice),
        ):
            masks[mask_key] |= 1 << bit
    return list(masks.values())


def _find_line_roots(
    documents: DataFrame,
    occurrences: DataFrame,
    lines: DataFrame,
    likeness: SimilarityConfig,
) -> Lookup:
    nodes = lines.withColumnRenamed("line", "node")
    num_lines = lines.count()
    batch_size = max(num_lines // _LINES_PER_PAIR, _FEW_PAIRS)
    seed_pairs = _add_hub_pairs(
        materialize(_with_leaders(nodes, num_lines, likeness)), nodes, likeness
    )
    seed_texts = _texts(seed_pairs, documents, occurrences)
    seed_roots = find_component_roots(
        _verify_pairs(seed_pairs, seed_texts, batch_size, likeness)
    )

    grouped = _assign_groups(nodes, seed_roots, likeness)
    pairs = materialize(_find_cross_group_candidates(grouped, num_lines, likeness))
    texts = _texts(pairs, documents, occurrences)
    closest = materialize(
        pairs.groupBy(*_GROUP_COLUMNS)
        .agg(
            *exprs(
                "min(struct(distance, node, neighbour)) AS tried",
                "count(*) > 1 OR any(family != 0) AS has_more",
            )
        )
        .select("*", "tried.node", "tried.neighbour")
    )
    edges = _verify_pairs(closest, texts, batch_size, likeness)
    unmatched = (
        closest.filter("has_more")
        .join(edges, ["node", "neighbour"], "left_anti")
        .select(*_GROUP_COLUMNS, "tried")
    )
    remaining_pairs = materialize(
        Lookup(unmatched, _GROUP_COLUMNS)
        .join(pairs, spread_by=["node", "neighbour"])
        .filter("family != 0 OR node != tried.node OR neighbour != tried.neighbour")
        .select("node", "neighbour", "family")
    )
    line_edges = _verify_pairs(
        remaining_pairs.filter("family = 0"), texts, batch_size, likeness
    )
    family_edges = _verify_family_pairs(
        remaining_pairs.filter("family != 0"), texts, grouped, seed_texts, likeness
    )
    return find_component_roots(
        reduce(DataFrame.union, [edges, line_edges, family_edges, seed_roots.table])
    )


def _is_candidate_pair(likeness: SimilarityConfig) -> str:
    """Return a SQL predicate for whether lines ``one`` and ``other`` pass the fingerprint and length filters."""
    return f"""bit_count(one.fingerprint ^ other.fingerprint) <= {likeness.max_distance}
        AND abs(one.length - other.length) <= {likeness.allowed_edits("one.length", "other.length")}"""


def _with_leaders(
    nodes: DataFrame, num_lines: int, likeness: SimilarityConfig
) -> DataFrame:
    """Bucket lines by runs of bits and return candidate pairs of ``node`` and dense-bucket leader (``neighbour``)."""
    # Use bit runs long enough to make chance collisions rare.
    shift = _BITS - max(num_lines.bit_length() - 2, _SHORTEST_RUN)
    rotated = (
        f"shiftleft(fingerprint, {n}) | shiftrightunsigned(fingerprint, {_BITS - n})"
        for n in _RUN_STARTS
    )
    bit_runs = ", ".join(f"shiftright({bits}, {shift})" for bits in rotated)
    lines = nodes.selectExpr(
        "*",
        "struct(node, fingerprint, length) AS one",
        f"{likeness.band('length')} AS band",
    )
    bucketed_lines = lines.selectExpr(
        "one", "band", f"posexplode(array({bit_runs})) AS (run, bits)"
    ).selectExpr(
        "one",
        f"xxhash64(run, bits, (band + run) DIV {2 * _BAND_SEARCH_RANGE}) AS crowd",
    )
    buckets = bucketed_lines.groupBy("crowd").agg(
        *exprs("min(one.node) AS node", "count(*) AS lines")
    )
    dense_buckets = Lookup(
        buckets.filter(f"lines >= {_SMALLEST_CROWD}").drop("lines"), ["node"]
    )
    leaders = dense_buckets.join(lines).selectExpr("crowd", "one AS other")
    return (
        Lookup(leaders, ["crowd"])
        .join(bucketed_lines, spread_by=["one"])
        .filter(f"one.node != other.node AND {_is_candidate_pair(likeness)}")
        .selectExpr("one.node AS node", "other.node AS neighbour")
        .distinct()
    )


def _add_hub_pairs(
    leader_pairs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Extend the materialized leader pairs by pairing each ``node`` that has no hub with its closest candidate hub."""
    lines = nodes.selectExpr(
        "node",
        "struct(node, fingerprint, length) AS one",
        f"{likeness.band('length')} AS band",
    )
    hubs = Lookup(
        leader_pairs.groupBy("neighbour").count().filter(f"count >= {_MIN_HUB_SIZE}"),
        ["neighbour"],
    )
    if not hubs.size.rows:
        return leader_pairs
    hubs_by_band = hubs.join(lines.toDF("neighbour", "other", "band")).selectExpr(
        "other",
        f"explode(sequence(band - {_BAND_SEARCH_RANGE}, band + {_BAND_SEARCH_RANGE})) AS band",
    )
    nodes_with_hub = Lookup(
        hubs.join(leader_pairs, spread_by=["node"]).select("node"), ["node"]
    )
    return leader_pairs.union(
        materialize(
            Lookup(hubs_by_band, ["band"])
            .join(nodes_with_hub.join(lines, how="left_anti"), spread_by=["node"])
            .filter(f"node != other.node AND {_is_candidate_pair(likeness)}")
            .groupBy("node")
            .agg(
                expr(
                    "min_by(other.node, bit_count(one.fingerprint ^ other.fingerprint)) AS neighbour"
                )
            )
        )
    )


def _assign_groups(
    nodes: DataFrame, roots: Lookup, likeness: SimilarityConfig
) -> DataFrame:
    """Add ``band``, ``group`` and ``family`` columns. ``family`` is the group id for large groups and 0 otherwise."""
    members = roots.table.union(
        roots.table.selectExpr("root AS node", "root").distinct()
    )
    large_groups = (
        members.groupBy("root").count().filter(f"count >= {_MIN_FAMILY_SIZE}")
    )
    families = Lookup(large_groups.selectExpr("root", "root AS family"), ["root"])
    return materialize(
        Lookup(families.join(members, spread_by=["node"], how="left"), ["node"])
        .join(nodes, how="left")
        .selectExpr(
            *nodes.columns,
            f"{likeness.band('length')} AS band",
            "nvl(root, node) AS group",
            "nvl(family, 0) AS family",
        )
    )


def _find_cross_group_candidates(
    grouped: DataFrame, num_lines: int, likeness: SimilarityConfig
) -> DataFrame:
    """Return all cross-group candidate pairs (``node``, ``neighbour``) with their groups and Hamming ``distance``.

    A neighbour with a non-zero ``family`` represents that entire family, so the length filter does not apply to it.

    The search shuffles only fingerprints. It pairs *points*: sets of lines with the same band, family and fingerprint.
    """
    tiles = materialize(_build_tiles(grouped, num_lines))
    masks = likeness.masks(num_lines)
    num_batches = -(-len(masks) // _MASKS_PER_BATCH)
    batch_matches = [
        materialize(
            _find_similar_fingerprints(
                _build_bucket_blocks(tiles, masks[i::num_batches]), likeness
            )
        )
        for i in range(num_batches)
    ]
    point_expr = "xxhash64(band, family, fingerprint) AS point"
    keyed_lines = grouped.selectExpr(point_expr, "*")
    shared_points = (
        tiles.filter("family = 0")
        .selectExpr("*", "explode(shared) AS fingerprint")
        .selectExpr(point_expr)
    )
    matches = reduce(
        DataFrame.union,
        [*batch_matches, shared_points.selectExpr("point", "point", "point", "0")],
    )
    point_pairs = materialize(
        _closest_per_target(matches).select("point", "other_point")
    )
    matched_points = Lookup(
        point_pairs.selectExpr(
            "explode(array(point, other_point)) AS point"
        ).distinct(),
        ["point"],
    )
    lines = materialize(
        matched_points.join(keyed_lines, spread_by=["node"]).drop("band")
    )
    representatives = (
        lines.filter("family != 0")
        .groupBy("point", "fingerprint", "group", "family")
        .agg(*exprs("min(node) AS node", "min_by(length, node) AS length"))
    )
    neighbours = lines.filter("family = 0").unionByName(representatives)
    line_expr = "struct(node, fingerprint, length, group, family)"
    return (
        point_pairs.join(lines.selectExpr("point", f"{line_expr} AS one"), "point")
        .join(
            neighbours.selectExpr("point AS other_point", f"{line_expr} AS other"),
            "other_point",
        )
        .filter(
            "one.group != other.group AND (point != other_point OR one.node < other.node)"
        )
        .filter(f"other.family != 0 OR {_is_candidate_pair(likeness)}")
        .selectExpr(
            "one.node AS node",
            "other.node AS neighbour",
            "other.family AS family",
            "least(one.group, other.group) AS group",
            "greatest(one.group, other.group) AS other_group",
            "bit_count(one.fingerprint ^ other.fingerprint) AS distance",
        )
    )


def _build_tiles(grouped: DataFrame, num_lines: int) -> DataFrame:
    """Collect the distinct ``fingerprints`` per ``band`` and ``family`` into numbered, size-bounded arrays (tiles).

    Fingerprints that belong to more than one line are also listed in ``shared``.
    """
    key_cols = ["band", "family"]
    tile_counts = (
        grouped.groupBy(*key_cols)
        .agg(expr(f"ceil(count(*) / {_TILE_SIDE}) AS tiles"))
        .filter("tiles > 1")
    )
    num_partitions = max(_get_shuffle_partitions(grouped), num_lines // _TILE_SIDE)
    shared_expr = "collect_list(fingerprint) FILTER (WHERE count > 1) AS shared"
    return (
        Lookup(tile_counts, key_cols)
        .join(grouped, spread_by=["node"], how="left")
        .selectExpr(
            *key_cols,
            "pmod(xxhash64(fingerprint), nvl(tiles, 1)) AS tile",
            "fingerprint",
        )
        .groupBy(*key_cols, "tile", "fingerprint")
        .count()
        .repartition(num_partitions, *key_cols, "tile")
        .groupBy(*key_cols, "tile")
        .agg(collect_list("fingerprint").alias("fingerprints"), expr(shared_expr))
    )


def _build_bucket_blocks(tiles: DataFrame, masks: list[int]) -> DataFrame:
    """Split each tile into one ``block`` per ``bucket``. Sorting the array avoids creating a row per line and mask."""
    # Non-nullable keys are sorted as primitives rather than boxed objects.
    sort_key = (
        f"nvl(shiftleft((value & mask) % {_BUCKET_PRIME}, {_POSITION_BITS}) | place, 0)"
    )

    def buckets_differ(index: str, other_index: str) -> str:
        return f"nvl(shiftright(get(keys, {index}) ^ get(keys, {other_index}), {_POSITION_BITS}) != 0, true)"

    strides = f"filter(sequence(-1, size(keys) - 1, {_STRIDE}), last -> {buckets_differ('last', f'last + {_STRIDE}')})"
    indices = f"sequence(last + 1, least(last + {_STRIDE}, size(keys)))"
    starts = f"flatten(transform({strides}, last -> filter({indices}, place -> {buckets_differ('place', 'place - 1')})))"
    sorted_fingerprints = (
        f"transform(keys, key -> fingerprints[key & {2**_POSITION_BITS - 1}])"
    )
    bucket = f"xxhash64(mask, shiftright(keys[start], {_POSITION_BITS}))"
    block = "slice(ordered, start + 1, starts[number + 1] - start)"
    return (
        tiles.selectExpr(
            "*", f"explode(array({', '.join(f'{mask}L' for mask in masks)})) AS mask"
        )
        .selectExpr(
            "*",
            f"sort_array(transform(fingerprints, (value, place) -> {sort_key})) AS keys",
        )
        .selectExpr("*", f"{starts} AS starts", f"{sorted_fingerprints} AS ordered")
        .selectExpr(
            "*", "posexplode(slice(starts, 1, size(starts) - 1)) AS (number, start)"
        )
        .selectExpr(
            "band", "family", "tile", f"{bucket} AS bucket", f"{block} AS block"
        )
    )


def _find_similar_fingerprints(
    blocks: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return (``point``, ``other_point``) pairs in the same bucket with similar lengths and fingerprints.

    Pairs within a family are excluded. For each point, only the closest ``other_point`` per family is returned.
    """
    left_key, right_key = (
        f"struct({side}.band, {side}.family, {side}.tile)"
        for side in ("ours", "theirs")
    )
    lane_cols = [f"one_{lane}" for lane in range(_LANES)]
    lane_exprs = (
        f"get(ours.block, least(first + {lane}, size(ours.block) - 1)) AS {col}"
        for lane, col in enumerate(lane_cols)
    )
    # This field order makes points without a family sort first.
    endpoints = ", ".join(
        f"struct({side}.family != 0 AS related, {side}.family, xxhash64({side}.band, {side}.family, {value}) AS point)"
        for side, value in (("ours", "one"), ("theirs", "other"))
    )
    # The aggregate consumes pairs one at a time. A writer or sketch would receive all pairs from two blocks at once.
    return _closest_per_target(
        blocks.alias("ours")
        .join(blocks.alias("theirs").hint("merge"), "bucket")
        .filter(f"theirs.band - ours.band BETWEEN 0 AND {_BAND_SEARCH_RANGE}")
        .filter(
            f"(ours.band < theirs.band OR {left_key} <= {right_key}) AND (ours.family = 0 OR ours.family != theirs.family)"
        )
        .selectExpr(
            "*", f"explode(sequence(0, size(ours.block) - 1, {_LANES})) AS first"
        )
        .selectExpr("*", f"inline(array(struct({', '.join(lane_exprs)})))")
        # Lanes are never null, but the check evaluates them once here instead of in every inner loop iteration.
        .filter(" AND ".join(f"{col} IS NOT NULL" for col in lane_cols))
        # Exploding the bare column would add a filter to one side of the join, which would then need its own shuffle.
        .selectExpr("*", "explode(nvl(theirs.block, array())) AS other")
        .filter(
            " OR ".join(
                f"bit_count({col} ^ other) <= {likeness.max_distance}"
                for col in lane_cols
            )
        )
        .selectExpr("*", f"explode(array({', '.join(lane_cols)})) AS one")
        .filter(
            f"bit_count(one ^ other) <= {likeness.max_distance} AND (one < other OR {left_key} != {right_key})"
        )
        .selectExpr(
            f"least({endpoints}) AS near",
            f"greatest({endpoints}) AS far",
            "bit_count(one ^ other) AS distance",
        )
        .selectExpr(
            "near.point",
            "if(far.related, far.family, far.point) AS target",
            "far.point AS other_point",
            "distance",
        )
    )


def _closest_per_target(matches: DataFrame) -> DataFrame:
    """Return the closest ``other_point`` per ``point`` and ``target`` (a family, or a point without a family)."""
    agg_exprs = exprs(
        "min_by(other_point, distance) AS other_point", "min(distance) AS distance"
    )
    return matches.groupBy("point", "target").agg(*agg_exprs)


def _texts(pairs: DataFrame, documents: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the ``normalised`` text of each ``line`` in ``pairs``, re-read from its first occurrence."""
    first_positions = (
        Lookup(
            pairs.selectExpr("explode(array(node, neighbour)) AS line").distinct(),
            ["line"],
        )
        .join(occurrences, spread_by=["row_id", "line_number"])
        .groupBy("line")
        .agg(expr(f"min({_LINE_POSITION}) AS place"))
        .select("line", "place.*")
        .groupBy(*ROW_KEY)
        .agg(expr("collect_list(struct(line, line_number)) AS wanted"))
    )
    return materialize(
        join_on_row_key(documents.select("doc_id", "text"), first_positions, "inner")
        .selectExpr("wanted", r"explode(array(split(row.text, '\n'))) AS lines")
        .selectExpr(
            "inline(transform(wanted, it -> struct(it.line AS line, lines[it.line_number] AS raw)))"
        )
        .dropDuplicates(["line"])
        .selectExpr("line", f"concat_ws(' ', {split_words('raw')}) AS normalised")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, batch_size: int, likeness: SimilarityConfig
) -> DataFrame:
    """Verify the materialized pairs in batches to limit the number of texts shuffled at once."""
    pairs = pairs.select("node", "neighbour")
    num_batches = -(-pairs.count() // batch_size)
    batches = (
        pairs.filter(f"pmod(xxhash64(node, neighbour), {num_batches}) = {i}")
        for i in range(num_batches)
    )
    return reduce(
        DataFrame.union,
        (materialize(_verified(batch, texts, likeness)) for batch in batches),
        pairs.limit(0),
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose texts meet the edit similarity threshold."""
    max_edits = likeness.allowed_edits("length(one)", "length(other)")
    return (
        pairs.join(texts.toDF("neighbour", "other"), "neighbour")
        .join(texts.toDF("node", "one"), "node")
        .filter(within_edit_distance("one", "other", max_edits))
        .select("node", "neighbour")
    )


def _verify_family_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    grouped: DataFrame,
    member_texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return each ``node`` in the materialized pairs that matches any member of the paired ``family``.

    The family id is returned as ``neighbour``. A semi join stops at the first match and produces no intermediate rows
    for the members it checks.
    """
    families = Lookup(pairs.select("family").distinct(), ["family"])
    if not families.size.rows:
        return pairs.select("node", "neighbour")
    members = families.join(grouped, spread_by=["node"])
    part_counts = Lookup(
        members.groupBy("family").agg(
            expr(f"ceil(count(*) / {_MEMBERS_PER_PART}) AS parts")
        ),
        ["family"],
    )

    def build_join_side(
        lines: DataFrame, texts: DataFrame, part_expr: str, alias: str
    ) -> DataFrame:
        with_text = part_counts.join(lines, spread_by=["node"]).join(
            texts.withColumnRenamed("line", "node"), "node"
        )
        line_expr = "struct(node, fingerprint, length, normalised)"
        return with_text.selectExpr(
            "family", f"{part_expr} AS part", f"{line_expr} AS {alias}"
        )

    candidates = pairs.select("node", "family").join(grouped.drop("family"), "node")
    probe_side = build_join_side(
        candidates, texts, "explode(sequence(0L, parts - 1))", "one"
    ).repartition(_get_shuffle_partitions(pairs))
    member_lookup = Lookup(
        build_join_side(members, member_texts, "pmod(node, parts)", "other"),
        ["family", "part"],
    )
    is_similar = within_edit_distance(
        "one.normalised",
        "other.normalised",
        likeness.allowed_edits("one.length", "other.length"),
    )
    matched = member_lookup.join(
        probe_side,
        ["one.node"],
        "left_semi",
        condition=f"{_is_candidate_pair(likeness)} AND {is_similar}",
    )
    return materialize(matched.selectExpr("one.node AS node", "family AS neighbour"))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
