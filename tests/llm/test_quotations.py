"""Tests for quote-based conversation threading. All messages are synthetic."""

import random
import re
import textwrap

from jetwake.llm.quotations import thread_conversations, build_transcripts
from jetwake.sources.scratch import materialize
from tests.llm.corpus import random_text, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_resolves_nested_partial_and_rewrapped_quotations(spark, written_plans):
    texts = [
        "Is the runway open? We land at noon.\nPlease advise",
        "Lunch, anyone?",
        "On Monday, Ann wrote:\n> IS THE RUNWAY\n> open?\n\nYes, since ten.",
        "> > We land at noon.\n> Yes, since ten.\nThanks, 3 > 2.",
        "Count me in.\n\n  >Lunch, anyone?",
        "> Please advise\nWill do.\n> Nobody said this\nReally.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)] + [
        (2, 9, "user", "> Lunch, anyone?\nWho?")
    ]
    threaded_df = materialize(thread_conversations(table(spark, rows, TURN_SCHEMA)))
    assert threaded_df.orderBy("conv_id", "position").drop(
        "conv_id", "role"
    ).collect() == [
        (0, 0, texts[0], None, 0, []),
        (1, 2, "Yes, since ten.", 0, 1, [(1, 0)]),
        (2, 3, "Thanks, 3 > 2.", 2, 2, [(1, 2), (2, 0)]),
        (3, 5, "Will do.\nReally.", 0, 1, [(1, 0)]),
        (4, 1, "Lunch, anyone?", None, 0, []),
        (5, 4, "Count me in.", 1, 1, [(1, 1)]),
        (0, 9, "Who?", None, 0, []),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )
    assert build_transcripts(threaded_df, 4).orderBy("conv_id", "part").collect()[
        1:
    ] == [
        (1, 1, 2, "<|user|>\nLunch, anyone?\n<|user|>\nCount me in.\n"),
        (2, 0, 1, "<|user|>\nWho?\n"),
    ]


def test_reply_order_matches_depth_first_traversal(spark):
    rng = random.Random(14)
    bodies = [random_text(rng, 12) + "." for _ in range(200)]
    parents = [None] + [
        rng.choice([None, 0, rng.randrange(turn), *[turn - 1] * 5])
        for turn in range(1, 200)
    ]
    texts = [
        (
            text
            if parent is None
            else f"{textwrap.indent(textwrap.fill(bodies[parent], 30), '> ')}\n{text}"
        )
        for text, parent in zip(bodies, parents)
    ]

    def traverse_replies(parent, depth):
        for turn in range(200):
            if parents[turn] == parent:
                yield turn, bodies[turn], parent, depth
                yield from traverse_replies(turn, depth + 1)

    threaded_df = thread_conversations(
        table(
            spark,
            [(7, turn, "user", text) for turn, text in enumerate(texts)],
            TURN_SCHEMA,
        )
    )
    actual = threaded_df.select(
        "position", "turn", "text", "reply_to", "depth"
    ).collect()
    assert sorted(actual) == [
        (position, *message)
        for position, message in enumerate(traverse_replies(None, 0))
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(random_text(random.Random(seed), 10) for seed in range(3000))
    rows = [
        (1, 0, None, "Hi"),
        (1, 0, None, "Hi"),
        (1, None, "user", "> Hi"),
        (1, 1, "user", None),
        (1, 2, "user", ""),
    ]
    rows += [
        (None, 0, "user", "Hi"),
        (None, 1, "user", "> Hi\nLost"),
        (2, 0, "a", "Tie"),
        (2, 0, "b", "Tie"),
    ]
    rows += [
        (3, 0, "user", long_text),
        (3, 1, "user", textwrap.indent(long_text, ">") + "\nToo long"),
    ]
    threaded_df = thread_conversations(table(spark, rows, TURN_SCHEMA)).orderBy(
        "conv_id", "position"
    )
    assert threaded_df.select(
        "conv_id", "position", "turn", "text", "reply_to"
    ).collect() == [
        (None, 0, 0, "Hi", None),
        (None, 1, 1, "Lost", None),
        (1, 0, 0, "Hi", None),
        (1, 1, None, "", 0),
        (1, 2, 1, None, None),
        (1, 3, 2, "", None),
        (2, 0, 0, "Tie", None),
        (2, 1, 0, "Tie", None),
        (3, 0, 0, long_text, None),
        (3, 1, 1, "Too long", 0),
    ]


def test_handles_empty_input(spark):
    assert (
        build_transcripts(thread_conversations(table(spark, [], TURN_SCHEMA))).collect()
        == []
    )
