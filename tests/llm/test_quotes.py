"""All messages in this file are synthetic."""

import random
import re
from collections import Counter
from itertools import groupby

from pyspark.sql import functions as F

from grantscope.llm import quotes
from grantscope.llm.quotes import group_into_conversations, thread_messages
from grantscope.operators import ordering
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support.results import to_multiset, get_physical_plan, rows

SCHEMA = "conv_id long, turn long, role string, text string"
QUESTION = "Which printer should we buy? The old one jams\nevery single day."
ANSWER = "Take the laser model, it is cheaper to run."


def test_links_replies_to_quoted_messages_and_strips_quotes(spark):
    long_text = "\n".join(generate_text(line, 8) for line in range(20_000))
    messages = [
        (1, 0, "ann", QUESTION),
        (
            1,
            1,
            "bo",
            f"On Monday, Ann wrote:\r\n> WHICH printer\r\n> should we buy?\r\n\r\n{ANSWER}",
        ),
        (
            1,
            2,
            "cy",
            "> The old one jams every single day.\nIt only needs cleaning.\n>\nif a > b",
        ),
        (
            1,
            3,
            "di",
            f">> Which printer should we buy?\n> > The old one jams every single day.\n> {ANSWER}\nAgreed.",
        ),
        (
            1,
            4,
            "ed",
            "> This was never said here.\n>> It only needs cleaning.\nWho did?",
        ),
        (2, 0, "fay", "> Which printer should we buy?\nAnother thread."),
        *[(3, 0, None, None)] * 2,
        (3, None, "gus", "> all quote, from nowhere"),
        (3, 5, "gus", ""),
        (None, 0, "hal", long_text),
        (None, 1, "ida", "Unrelated."),
        (None, 2, "jo", f"> {generate_text(19_999, 8)}\nYes."),
    ]
    threaded_df = thread_messages(
        create_documents_df(spark, messages, SCHEMA), keep_unlinked=False
    )
    assert rows(
        threaded_df,
        "conv_id",
        "position",
        "turn",
        "parent",
        "depth",
        "quote_level",
        "text",
    ) == {
        (1, 0, 0, None, 0, None, QUESTION),
        (1, 1, 1, 1, 1, 1, ANSWER),
        (1, 2, 3, 2, 2, 1, "Agreed."),
        (1, 3, 2, 1, 1, 1, "It only needs cleaning.\nif a > b"),
        (1, 4, 4, 3, 2, 2, "Who did?"),
        (2, 0, 0, None, 0, None, "Another thread."),
        (3, 0, 0, None, 0, None, ""),
        (3, 1, 5, 1, 1, None, ""),
        (3, 2, None, 2, 2, None, ""),
        (None, 0, 0, None, 0, None, long_text),
        (None, 1, 1, 1, 1, None, "Unrelated."),
        (None, 2, 2, 1, 1, 1, "Yes."),
    }
    parts_df = group_into_conversations(threaded_df, messages_per_part=3).filter(
        "conv_id = 1"
    )
    assert rows(parts_df.select("part", "n_linked_by_quote", "messages.role")) == {
        (0, 2, ("ann", "bo", "di")),
        (1, 2, ("cy", "ed")),
    }
    assert "Python" not in get_physical_plan(parts_df)


def test_orders_large_thread_depth_first(either_spark):
    rng = random.Random(5)
    parents = {
        turn: rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, 60)
    }
    quote_by_turn = {
        turn: f"> {generate_text(parent, 9)}\n" for turn, parent in parents.items()
    }
    messages = [
        (1, turn * 1000, "user", quote_by_turn.get(turn, "") + generate_text(turn, 9))
        for turn in range(60)
    ]

    def traverse_preorder(turn, depth):
        yield turn * 1000, depth
        for reply in (reply for reply, parent in parents.items() if parent == turn):
            yield from traverse_preorder(reply, depth + 1)

    actual = rows(
        thread_messages(create_documents_df(either_spark, messages, SCHEMA)),
        "position",
        "turn",
        "depth",
    )
    assert actual == {
        (position, *node) for position, node in enumerate(traverse_preorder(0, 0))
    }


def test_traverses_chain_star_and_random_trees_across_blocks(spark, monkeypatch):
    rng = random.Random(7)
    original_prefix_sum = quotes._summed_from_start
    boundary_counts = Counter()
    parent_selectors = [
        lambda turn: turn - 1,
        lambda turn: 0,
        rng.randrange,
        lambda turn: max(turn - rng.randint(1, 3), 0),
    ]
    trees = [
        [None, *map(select_parent, range(1, size))]
        for size in (700, 128, 127)
        for select_parent in parent_selectors
    ]

    def traverse_preorder(parents):
        paths = []
        for turn, parent in enumerate(parents):
            paths.append([*(paths[parent] if turn else []), turn])
        return [
            (position, path[-1], len(path) - 1)
            for position, path in enumerate(sorted(paths))
        ]

    def prefix_sum_spy(steps):
        boundary_counts.update(to_multiset(steps, "conv_id"))
        return original_prefix_sum(steps)

    monkeypatch.setattr(quotes, "_summed_from_start", prefix_sum_spy)
    messages = [
        (conv_id, turn, "user", f"> This is message {parent}\nThis is message {turn}")
        for conv_id, parents in enumerate(trees)
        for turn, parent in enumerate(parents)
    ]
    actual = rows(
        thread_messages(create_documents_df(spark, messages, SCHEMA)),
        "conv_id",
        "position",
        "turn",
        "depth",
    )
    assert actual == {
        (conv_id, *node)
        for conv_id, parents in enumerate(trees)
        for node in traverse_preorder(parents)
    }
    assert max(boundary_counts[0,], boundary_counts[1,]) <= 10 and max(
        boundary_counts
    ) == (7,)


def test_positions_of_tied_turns_are_independent_of_input_order(spark):
    messages = [(1, 0, "user", text) for text in "abc"]
    first, second = (
        rows(thread_messages(create_documents_df(spark, records, SCHEMA)))
        for records in (messages, messages[::-1])
    )
    assert first == second
    assert sorted(row[1] for row in first) == [0, 1, 2]


def test_empty_input_returns_no_conversations(spark):
    assert (
        group_into_conversations(
            thread_messages(create_documents_df(spark, [], SCHEMA))
        ).count()
        == 0
    )


def test_preserves_code_blocks_and_unlinked_lines_with_quote_markers(spark):
    code = f"```python\n>>> sorted([3, 1, 2])\n> {ANSWER}\n```"
    note = "As Sam wrote:\n> Note: never run\n> this as root."
    texts = [
        f"{ANSWER}\nOK.",
        f"> {ANSWER}\n{code}\n{note}\nSo\n> ok\nit is.",
        f"~~~\n> {ANSWER}",
    ]
    threaded_df = thread_messages(
        create_documents_df(
            spark, [(1, turn, "user", text) for turn, text in enumerate(texts)], SCHEMA
        )
    )
    assert rows(
        threaded_df, "turn", "parent", "quote_level", "n_unlinked_lines", "text"
    ) == {
        (0, None, None, 0, texts[0]),
        (1, 1, 1, 2, f"{code}\n{note}\nSo\nit is."),
        (2, 2, None, 0, texts[2]),
    }


def reference_sections(text):
    """Split text into runs of quoted or unquoted lines, each line as (quote level, content, raw line)."""
    lines, in_code_fence = [], False
    for line in re.findall(r"[^\n]*\n|[^\n]+", text or ""):
        quote_prefix = (
            "" if in_code_fence else re.match(r"(?:[ \t]*>[> \t]*)?", line)[0]
        )
        in_code_fence ^= line.strip() == "```"
        lines.append((quote_prefix.count(">"), line.removeprefix(quote_prefix), line))
    return [
        (is_quoted, list(group))
        for is_quoted, group in groupby(lines, lambda line: line[0] > 0)
    ]


def reference_passages(lines):
    for level, group in groupby(lines, lambda line: line[0]):
        content = "".join(line[1] for line in group)
        parts = content.split("\n") + re.split(r"(?<=[.!?])\s|\n\n", content)
        yield from (
            (level, normalized)
            for normalized in {
                "".join(filter(str.isalnum, part.lower())) for part in parts
            }
            if normalized
        )


def reference_threading(texts):
    source_by_passage = {}
    for message_number, text in enumerate(texts, 1):
        matched_chars, retained_lines, n_unlinked_lines, unquoted_passages = (
            Counter(),
            [],
            0,
            [],
        )
        for is_quoted, lines in reference_sections(text):
            matches = [
                (level, passage)
                for level, passage in reference_passages(lines)
                if is_quoted and passage in source_by_passage
            ]
            for level, passage in matches:
                matched_chars[level, source_by_passage[passage]] += len(passage) * (
                    len(passage) >= 10
                )
            if not matches:
                retained_lines += [line[2] for line in lines]
                n_unlinked_lines += is_quoted * len(lines)
            unquoted_passages += [
                passage for level, passage in reference_passages(lines) if not level
            ]
        candidates = sorted(
            (level, -chars, -parent)
            for (level, parent), chars in matched_chars.items()
            if chars
        )
        level, parent = (
            (candidates[0][0], -candidates[0][2])
            if candidates
            else (None, message_number - 1 or None)
        )
        yield message_number, parent, level, n_unlinked_lines, "".join(
            retained_lines
        ).strip("\r\n")
        source_by_passage = (
            dict.fromkeys(unquoted_passages, message_number) | source_by_passage
        )


def test_threading_matches_reference_on_random_threads(spark):
    rng = random.Random(6)
    contents = [
        "",
        "ok",
        *(generate_text(seed, 3) + suffix for seed in range(8) for suffix in ("", ".")),
    ]

    def generate_line():
        content = " ".join(rng.choices(contents, k=rng.choice([1, 1, 2])))
        quote_prefix = rng.choice(["", "", "", "> ", ">", ">> ", " > > "])
        return (
            "```"
            if rng.random() < 0.05
            else quote_prefix + rng.choice([content, content.upper()])
        )

    threads = [
        ["\n".join(generate_line() for _ in range(rng.randrange(9))) for _ in range(8)]
        for _ in range(60)
    ]
    threads.append(EDGE_CASE_TEXTS)
    messages = [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(threads)
        for turn, text in enumerate(texts)
    ]
    actual = thread_messages(create_documents_df(spark, messages, SCHEMA))
    assert rows(
        actual,
        "conv_id",
        "message",
        "parent",
        "quote_level",
        "n_unlinked_lines",
        "text",
    ) == {
        (conv_id, *message)
        for conv_id, texts in enumerate(threads)
        for message in reference_threading(texts)
    }


def test_sorts_large_conversation_with_null_id_and_turns_in_multiple_buckets(
    splitting_spark, monkeypatch
):
    original_in_sequence = ordering.in_sequence
    bucket_sizes = []

    def in_sequence_spy(df, *args, stretch, **kwargs):
        bucket_sizes.extend(to_multiset(df.select(stretch)).values())
        return original_in_sequence(df, *args, stretch=stretch, **kwargs)

    monkeypatch.setattr(ordering, "in_sequence", in_sequence_spy)
    messages = create_documents_df(
        splitting_spark, [(None, None, "user", str(i)) for i in range(64)], SCHEMA
    )
    actual = thread_messages(messages).select("position", F.col("message") - 1)
    assert rows(actual) == {(position, position) for position in range(64)}
    assert len(bucket_sizes) == 8 and max(bucket_sizes) <= 16
