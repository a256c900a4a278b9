"""Threading conversations by what their messages quote, with built-in functions only.

Each ``>`` at the start of a line is one level of quotation. The lines and the sentences of every level are normalised
and hashed, so a quotation is recognised when it is partial, wrapped anew or changed in case. Quoted passages are joined
to the message that first had them in its own words, and a message replies to the original of its shallowest linked
level. No step gathers a conversation in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from jetwake.functions import exprs
from jetwake.llm.expressions import split_words
from jetwake.operators.lookup import Lookup
from jetwake.operators.ordered import with_running_total
from jetwake.sources.scratch import materialize

_QUOTE_PREFIX = r"r'^[ \t]*>[> \t]*'"
# A line such as "On Monday, Ann wrote:" that directly introduces a quotation.
_ATTRIBUTION = r"r'(?md)^.*\b(?:wrote|writes|said):[ \t\r]*\n(?=[ \t\r\n]*>)'"
_QUOTED_LINE = r"r'(?md)^[ \t]*>.*(?:\n(?:[ \t\r]*\n)?)?'"
_SENTENCE_BOUNDARY = r"r'(?<=[.!?。])\s+'"


def thread_conversations(messages: DataFrame) -> DataFrame:
    """The rows of ``conv_id``, ``turn``, ``role`` and ``text`` without their quotations, numbered in reply order.

    ``position`` counts from 0 in each conversation: every message is followed by its replies, each with its own
    replies, and messages that reply to the same one or to none keep the order of their turns. ``reply_to`` is the turn
    replied to, ``depth`` the number of such steps, and ``quotes`` lists the ``level`` and ``turn`` of every original.
    Of several originals at one level, the one with the most quoted text is replied to, and then the latest.

    A quotation without an earlier original is removed and links to nothing. A null text stays null, one that only
    quotes becomes empty, and long ones are read whole. Null turns come last, and equal turns are ordered by a hash of
    their rows. Repeated rows count once. Rows without a ``conv_id`` form one conversation without links. No rows give
    no rows. Other columns are ignored.
    """
    rows = messages.selectExpr("conv_id", "turn", "role", "text").selectExpr(
        "*", "unhex(md5(to_json(struct(conv_id, turn, role, text)))) AS message"
    )
    rows = rows.selectExpr(
        "*", "struct(turn IS NULL AS undated, turn, message) AS sent"
    )
    links = materialize(_find_reply_links(rows))
    parents = links.select("message", "parent")
    tree = materialize(
        rows.select("message", "conv_id", "sent")
        .distinct()
        .join(parents, "message", "left")
    )
    unquoted = rf"""if(text NOT RLIKE {_QUOTED_LINE}, text, regexp_replace(
        regexp_replace(regexp_replace(text, {_ATTRIBUTION}, ''), {_QUOTED_LINE}, ''), r'\A[\r\n]+|(?<!\s)\s+\z', ''))"""
    return (
        rows.selectExpr("message", "conv_id", "turn", "role", f"{unquoted} AS text")
        .dropDuplicates(["message"])
        .join(_compute_reply_order(tree), "message")
        .join(links, "message", "left")
        .selectExpr(
            "conv_id",
            "position",
            "turn",
            "role",
            "text",
            "reply_to",
            "depth",
            "nvl(quotes, array()) AS quotes",
        )
    )


def build_transcripts(threaded: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Threaded messages as one ``text`` per conversation, a long one continuing over several ``part``s.

    A null role is shown as ``unknown`` and a null text as empty.
    """
    shown = r"concat('<|', nvl(role, 'unknown'), '|>\n', nvl(text, ''), '\n')"
    return threaded.groupBy(
        "conv_id", expr(f"position DIV {messages_per_part} AS part")
    ).agg(
        *exprs(
            "count(*) AS n_messages",
            f"listagg({shown}) WITHIN GROUP (ORDER BY position) AS text",
        )
    )


def _hash_passages(rows: DataFrame, wanted_levels: str) -> DataFrame:
    """The hash and length of each distinct normalised line and sentence, at the levels that meet a condition."""
    parsed = rf"""transform(split(text, '\n'), line -> struct(
        regexp_count(regexp_extract(line, {_QUOTE_PREFIX}, 0), '>') AS level,
        regexp_replace(line, {_QUOTE_PREFIX}, '') AS body))"""
    levels = f"""transform(filter(array_distinct(parsed.level), level -> {wanted_levels}),
        level -> struct(level AS level, filter(parsed, line -> line.level = level).body AS lines))"""
    passages = f"array_union(lines, split(concat_ws(' ', lines), {_SENTENCE_BOUNDARY}))"
    return (
        rows.selectExpr("conv_id", "sent", f"{parsed} AS parsed")
        .selectExpr("conv_id", "sent", f"inline({levels})")
        .selectExpr(
            "* EXCEPT (lines)",
            f"explode(transform({passages}, it -> concat_ws(' ', {split_words('it')}))) AS words",
        )
        .filter("words != ''")
        .selectExpr(
            "* EXCEPT (words)", "xxhash64(words) AS passage", "length(words) AS length"
        )
    )


def _find_reply_links(rows: DataFrame) -> DataFrame:
    """For each ``message`` that quotes an earlier one: its ``parent``, the turn of that, and all its ``quotes``."""
    quoted = materialize(
        _hash_passages(rows.filter("contains(text, '>')"), "level > 0")
    )
    originals = (
        Lookup(quoted.select("conv_id", "passage").distinct(), ["conv_id", "passage"])
        .join(_hash_passages(rows, "level = 0"), spread_by=["sent"])
        .groupBy("conv_id", "passage")
        .agg(F.min("sent").alias("original"))
    )
    return (
        Lookup(originals, ["conv_id", "passage"])
        .join(quoted, spread_by=["sent"])
        .filter("original < sent")
        .groupBy(col("sent.message").alias("message"), "level", "original")
        .agg(F.sum("length").alias("length"))
        .groupBy("message")
        .agg(
            *exprs(
                "max(struct(-level, length, original)).original AS best",
                "sort_array(collect_set(struct(level, original.turn AS turn))) AS quotes",
            )
        )
        .selectExpr(
            "message", "best.message AS parent", "best.turn AS reply_to", "quotes"
        )
    )


def _compute_reply_order(tree: DataFrame) -> DataFrame:
    """The ``position`` of each message in a depth-first walk of the replies, and its ``depth``.

    A message comes right after its parent and the whole threads of its earlier siblings. Thread sizes are summed up the
    tree and those distances down it, both over jumps of 1, 2, 4, ... replies, so a deep thread needs few joins.
    """
    jumps = []
    jump = Lookup(
        tree.filter("parent IS NOT NULL").selectExpr("message", "parent AS ancestor"),
        ["message"],
    )
    while jump.size.rows:
        jumps.append(jump)
        twice = jump.join(jump.table.toDF("start", "message"), spread_by=["start"])
        jump = Lookup(twice.selectExpr("start AS message", "ancestor"), ["message"])

    sized = tree.selectExpr("*", "1L AS size")
    for jump in jumps:
        below = (
            jump.join(sized)
            .groupBy(col("ancestor").alias("message"))
            .agg(F.sum("size").alias("below"))
        )
        grown = sized.join(below, "message", "left").withColumn(
            "size", expr("size + nvl(below, 0)")
        )
        sized = materialize(grown.drop("below"))

    placed = with_running_total(
        sized, ["conv_id", "parent"], ["sent"], "size"
    ).selectExpr(
        "message",
        "before + nvl2(parent, 1, 0) AS position",
        "nvl2(parent, 1, 0) AS depth",
    )
    for jump in jumps:
        placed = materialize(placed)
        above = Lookup(placed.toDF("ancestor", "start", "steps"), ["ancestor"]).join(
            jump.table, spread_by=["message"]
        )
        placed = placed.join(above, "message", "left").selectExpr(
            "message",
            "position + nvl(start, 0) AS position",
            "depth + nvl(steps, 0) AS depth",
        )
    return placed
