"""Spark SQL expressions that check whether two normalised lines are within a maximum edit distance.

Levenshtein distance takes quadratic time, so cheaper bounds are checked first. They never change the result. Any word
alignment gives an upper bound, and two simple alignments accept most near-duplicates among lines that share a
substring (an anchor). Counting the segments of one line missing from the other gives a lower bound, which rejects most
unrelated lines. For unrelated lines that share an anchor, usually only the surrounding text needs comparing. The exact
computation exits early once it exceeds the threshold, so it starts from the end where the lines differ more.
"""

from itertools import permutations

_MAX_INSERTION_LENGTH = 64
_PASSAGES, _PASSAGE_LENGTH = 6, 14
# Above this edit threshold, three-character segments match by chance too often, so four characters are used.
_SHORT_SEGMENT_EDIT_THRESHOLD = 110
_SECTIONS, _EDITS_FOR_SECTIONS = 32, 128
# Below this length, the exact distance is cheaper than extending an anchor. In longer texts, no anchor is truncated.
_ANCHOR_LENGTH_THRESHOLD = 200
# Earliest position in ``cut.theirs`` where the segment at ``start`` could match within the edit threshold.
_SEARCH_START = "greatest(start - cut.behind, 1)"


def within_edit_distance(left: str, right: str, max_edits: str) -> str:
    """Check that the character edit distance is at most ``max_edits``. Words must be separated by single spaces."""
    orderings = (
        f"named_struct('longer', {a}, 'shorter', {b}, 'edits', {max_edits})"
        for a, b in permutations((left, right))
    )
    pair = f"if(length({left}) >= length({right}), {', '.join(orderings)})"
    return f"exists(array({pair}), pair -> {_check_edit_distance('pair.longer', 'pair.shorter', 'pair.edits')})"


def _check_edit_distance(longer: str, shorter: str, max_edits: str) -> str:
    matches = _anchor_matches(longer, shorter)
    mid = _PASSAGES // 2
    front_hits, back_hits = (
        " + ".join(f"int({match})" for match in half)
        for half in (matches[:mid], matches[mid:])
    )
    stripped = f"transform({_strip_common_affixes(longer, shorter)}, middle -> concat_ws(' ', middle, ''))"
    oriented = f"if({front_hits} > {back_hits}, transform({stripped}, middle -> reverse(middle)), {stripped})"
    is_candidate = (
        f"{_count_missing_segments(longer, shorter, max_edits)} <= {max_edits}"
    )
    return f"""CASE
        WHEN NOT ({" OR ".join(matches)}) THEN {is_candidate} AND {_within_exact_distance(longer, shorter, max_edits)}
        WHEN {_has_cheap_alignment(longer, shorter, max_edits)} THEN true
        WHEN {_exceeds_anchored_bound(longer, shorter, max_edits)} THEN false
        ELSE {is_candidate} AND exists(array({oriented}), two -> {_within_exact_distance("two[0]", "two[1]", max_edits)}) END"""


def _has_cheap_alignment(left: str, right: str, max_edits: str) -> str:
    """Check whether the positional or greedy word alignment costs at most ``max_edits``."""
    return f"""zip_with(array(split({left}, ' ')), array(split({right}, ' ')), (ours, theirs) ->
        {_substitution_cost()} <= {max_edits} OR {_edits_with_shifts(max_edits)} <= {max_edits})[0]"""


def _within_exact_distance(left: str, right: str, max_edits: str) -> str:
    """Check the exact distance against ``max_edits``, first trying a section-by-section upper bound for long texts.

    Sections split by word count stay aligned when word lengths change. Sections split by character count stay aligned
    when words are split or merged.
    """

    def sum_section_distances(
        left_seq: str, right_seq: str, size_func: str, slice_template: str
    ) -> str:
        def slice_section(text: str, size: str) -> str:
            start, end = (
                f"int({size} * {index} DIV {_SECTIONS})"
                for index in ("number", "(number + 1)")
            )
            return slice_template.format(f"{text}, {start} + 1, {end} - {start}")

        distance = f"levenshtein({slice_section('ours', 'our_size')}, {slice_section('theirs', 'their_size')})"
        return f"""zip_with(array({left_seq}), array({right_seq}), (ours, theirs) ->
            zip_with(array({size_func}(ours)), array({size_func}(theirs)), (our_size, their_size) -> aggregate(
                sequence(0L, {_SECTIONS - 1}), 0, (sum, number) -> if(sum > {max_edits}, sum, sum + {distance}))))[0][0]"""

    word_bound = sum_section_distances(
        f"split({left}, ' ')",
        f"split({right}, ' ')",
        "size",
        "concat_ws(' ', slice({}), '')",
    )
    char_bound = sum_section_distances(left, right, "length", "substr({})")
    return f"""({max_edits} > {_EDITS_FOR_SECTIONS} AND ({word_bound} <= {max_edits} OR {char_bound} <= {max_edits})
        OR {_exactly(left, right, max_edits)})"""


def _exactly(left: str, right: str, max_edits: str) -> str:
    return f"levenshtein({left}, {right}, {max_edits}) >= 0"


def _anchor_matches(left: str, right: str) -> list[str]:
    """Return one predicate per evenly spaced byte substring of ``left``, testing whether ``right`` contains it."""
    starts = (
        f"1 + int(octet_length({left}) / {_PASSAGES} * {index})"
        for index in range(_PASSAGES)
    )
    return [
        f"contains({right}, string(substr(binary({left}), {start}, {_PASSAGE_LENGTH})))"
        for start in starts
    ]


def _count_missing_segments(longer: str, shorter: str, max_edits: str) -> str:
    """Count the consecutive segments of ``longer`` with no match in ``shorter`` at any offset ``max_edits`` allows.

    Each missing segment requires a separate edit, so the count is a lower bound on the distance.
    """
    starts = "sequence(1, greatest(length(cut.ours), 1), cut.size)"
    missing_count = f"size(filter({starts}, start -> {_is_segment_missing(_SEARCH_START, f'{max_edits} + cut.size')}))"
    return f"transform(array({_segment_params(longer, shorter, max_edits)}), cut -> {missing_count})[0]"


def _exceeds_anchored_bound(longer: str, shorter: str, max_edits: str) -> str:
    """Return true only if the texts need more than ``max_edits`` whether or not a shared anchor is aligned.

    An alignment that matches up any part of the anchor costs at least the prefix distance plus the suffix distance.
    Any other alignment must match the anchor's segments elsewhere, and needs one edit per unmatched segment.
    """
    anchor_starts = ", ".join(
        f"1 + int(length(cut.ours) / {_PASSAGES} * {index})"
        for index in range(_PASSAGES)
    )
    match_pos = (
        f"instr(string(cut.theirs), string(substr(cut.ours, here, {_PASSAGE_LENGTH})))"
    )
    seed = f"""aggregate(array({anchor_starts}), named_struct('here', 0, 'there', 0),
        (seed, here) -> if(seed.there > 0, seed, named_struct('here', here, 'there', {match_pos})))"""
    shift = "(seed.there - seed.here)"

    def find_first_mismatch(stop: str, step: str) -> str:
        is_mismatch = f"""least(start, start + {shift}) < 1 OR start + cut.size > length(cut.ours) + 1
            OR substr(cut.ours, start, cut.size) != substr(cut.theirs, start + {shift}, cut.size)"""
        return f"filter(sequence(seed.here, {stop}, {step}), start -> {is_mismatch})[0]"

    anchor_span = f"""named_struct('first', {find_first_mismatch("-cut.size", "-cut.size")} + cut.size,
        'after', {find_first_mismatch("length(cut.ours) + cut.size", "cut.size")})"""
    missing_before = _is_segment_missing(
        _SEARCH_START, f"greatest(start + {shift} + cut.size - 1 - {_SEARCH_START}, 0)"
    )
    missing_after = _is_segment_missing(
        f"start + {shift} + 1",
        f"greatest({_SEARCH_START} + {max_edits} + cut.size - start - {shift} - 1, 0)",
    )
    segment_starts = (
        "sequence((seed.here - 1) % cut.size + 1, length(cut.ours), cut.size)"
    )
    missing_count = f"""size(filter({segment_starts}, start -> if(start >= passage.first AND start < passage.after,
        {missing_before} AND {missing_after}, {_is_segment_missing(_SEARCH_START, f"{max_edits} + cut.size")})))"""
    text_offsets = (("cut.ours", "0"), ("cut.theirs", shift))
    prefixes = ", ".join(
        f"string(substr({text}, 1, passage.first + {offset} - 1))"
        for text, offset in text_offsets
    )
    suffixes = ", ".join(
        f"string(substr({text}, passage.after + {offset}))"
        for text, offset in text_offsets
    )
    affixes_exceed_limit = f"""exists(array(levenshtein({prefixes}, {max_edits})),
        spent -> spent < 0 OR levenshtein({suffixes}, {max_edits} - spent) < 0)"""
    return f"""length({longer}) >= {_ANCHOR_LENGTH_THRESHOLD} AND exists(array({_segment_params(longer, shorter, max_edits)}),
        cut -> exists(array({seed}), seed -> seed.there > 0
            AND exists(array({anchor_span}), passage -> {missing_count} > {max_edits} AND {affixes_exceed_limit})))"""


def _segment_params(longer: str, shorter: str, max_edits: str) -> str:
    """Build a struct of both texts (``ours``, ``theirs``), the segment ``size`` and the maximum lookback (``behind``).

    Non-ASCII characters map to one placeholder, which can only lower the distance and allows indexing by byte.
    """
    longer_bytes, shorter_bytes = (
        f"binary({_mask_non_ascii(text)})" for text in (longer, shorter)
    )
    segment_size = f"if({max_edits} > {_SHORT_SEGMENT_EDIT_THRESHOLD}, 4, 3)"
    lookback = f"int(({max_edits} + length(ours) - length(theirs)) DIV 2)"
    return f"""zip_with(array({longer_bytes}), array({shorter_bytes}),
        (ours, theirs) -> named_struct('ours', ours, 'theirs', theirs, 'size', {segment_size}, 'behind', {lookback}))[0]"""


def _mask_non_ascii(text: str) -> str:
    return f"if(octet_length({text}) = length({text}), {text}, regexp_replace({text}, '[^ -~]', '?'))"


def _is_segment_missing(window_start: str, window_length: str) -> str:
    """Check whether the segment of ``cut.ours`` at ``start`` is absent from the given window of ``cut.theirs``."""
    return f"NOT contains(string(substr(cut.theirs, {window_start}, {window_length})), string(substr(cut.ours, start, cut.size)))"


def _strip_common_affixes(left: str, right: str) -> str:
    """Split both texts into words and strip their common prefix and suffix, which do not affect the distance."""
    first_mismatch = "int(greatest(array_position(zip_with(two[0], two[1], (a, b) -> a <=> b), false), 1))"
    return f"""aggregate(array('front', 'back'), array(split({left}, ' '), split({right}, ' ')),
        (two, side) -> transform(two, own -> reverse(slice(own, {first_mismatch}, size(own)))))"""


def _substitution_cost() -> str:
    """Return the cost of replacing each word in ``ours`` that differs from the word at its position in ``theirs``."""
    word_cost = (
        "if(a = b, 0, greatest(length(a), length(b)) + int(a IS NULL OR b IS NULL))"
    )
    return f"aggregate(array_remove(zip_with(ours, theirs, (a, b) -> {word_cost}), 0), 0, (sum, edits) -> sum + edits)"


def _edits_with_shifts(max_edits: str) -> str:
    """Sum the gap costs of a greedy alignment of ``ours`` and ``theirs`` that resyncs on two consecutive word matches.

    A gap costs its edit distance, or its length if it is so long that the total is unlikely to fit in ``max_edits``.
    """

    def compute_gap_cost(left_pos: str, right_pos: str) -> str:
        left_gap = f"concat_ws(' ', slice(ours, done.here + 1, {left_pos} - done.here))"
        right_gap = (
            f"concat_ws(' ', slice(theirs, done.there + 1, {right_pos} - done.there))"
        )
        max_length = "greatest(length(a), length(b))"
        edits = f"if({max_length} <= 2 * ({max_edits} - done.edits), levenshtein(a, b), {max_length})"
        return f"zip_with(array({left_gap}), array({right_gap}), (a, b) -> {edits} + int((a = '') != (b = '')))[0]"

    def build_state(left_pos: str, right_pos: str, edits: str) -> str:
        return (
            f"named_struct('here', {left_pos}, 'there', {right_pos}, 'edits', {edits})"
        )

    search_window = f"sequence(done.there, done.there + least(2 * (here - done.here + 1), {_MAX_INSERTION_LENGTH}))"
    is_bigram_match = "get(theirs, there) = ours[here] AND get(theirs, there + 1) <=> get(ours, here + 1)"
    resynced_state = build_state(
        "here + 1", "there + 1", f"done.edits + {compute_gap_cost('here', 'there')}"
    )
    next_state = f"""if(here = done.here AND ours[here] = get(theirs, done.there),
        {build_state("here + 1", "done.there + 1", "done.edits")},
        nvl(get(transform(filter({search_window}, there -> {is_bigram_match}), there -> {resynced_state}), 0), done))"""
    return f"""aggregate(sequence(0, size(ours) - 1), {build_state("0", "0", "0")}, (done, here) -> {next_state},
        done -> done.edits + {compute_gap_cost("size(ours)", "size(theirs)")})"""
