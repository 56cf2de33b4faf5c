"""Reconstruct conversations in reply order from threads with quoted replies, and strip the quotes.

Messages have `conv_id`, `turn`, `role` and `text`. Linking and ordering use only hashes and numbers, and
distribute a conversation of any size across many tasks. Texts are joined back only at the end.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.columns import let, make_struct
from grantscope.llm.columns import text_or_empty
from grantscope.operators.joins import semi_join, null_safe_join, union_by_name
from grantscope.operators.ordering import add_row_positions, in_sequence
from grantscope.operators.skew import find_hot_keys
from grantscope.session import materialize_with_counts, materialize_table

_QUOTE_PREFIX = r"[\x20\t]*+>[>\x20\t]*+"
# An attribution line such as "Sam wrote:" directly above a quote, in English, French, German or Spanish.
_ATTRIBUTION = r".*+(?<=(?:wrote|writes|écrit|écrit\x20|schrieb|escribió):\r?)\n(?:[^\S\n]*+\n)*+(?=[\x20\t]*+>)"
# A code block fenced by backticks or tildes. An unclosed fence extends to the end of the text.
_CODE_FENCE = r"\x20{0,3}(?<fence>`{3,}+(?!.*`)|~{3,}+)(?s:.*?)(?:\n\x20{0,3}\k<fence>[`~]*+[^\S\n]*+$\n?|\z)"
# Group 1 captures the author's own lines. Group 3 captures the quoted lines that follow, with their attribution.
_SECTION = (
    rf"(?md)\G(?!\z)((?:{_CODE_FENCE}|(?!{_QUOTE_PREFIX}|{_ATTRIBUTION})(?:.++\n?|\n))*+)"
    rf"((?:{_ATTRIBUTION})?+(?:{_QUOTE_PREFIX}.*+\n?)*+)"
)
_OWN, _QUOTED = 1, 3
# Sentence-ending punctuation before whitespace, or a newline before an empty line. Removing it never merges lines.
_SENTENCE_BREAK = r"[.!?\n](?=(?<!\n)\s|\r?\n)"
_STRETCH = 4096
_BLOCK_STEPS = 256


def _extract_sections(text: Column, group: int) -> Column:
    return F.regexp_extract_all(text, F.lit(_SECTION), group)


def strip_quotes(text: Column, keep_indices: Column) -> Column:
    """Remove all quotes except those at the zero-based `keep_indices`, and trim leading and trailing blank lines.

    A quote is a run of lines starting with `>` outside any code fence, together with its attribution.
    """

    def with_position(position: Column, section: Column) -> Column:
        return make_struct(place=position, part=section)

    own_sections = F.transform(
        _extract_sections(text, _OWN),
        lambda section, idx: with_position(2 * idx, section),
    )
    kept_quotes = let(
        _extract_sections(text, _QUOTED),
        lambda quotes: F.transform(
            keep_indices, lambda idx: with_position(2 * idx + 1, quotes[idx])
        ),
    )
    sections = F.when(
        F.size(keep_indices) > 0,
        F.sort_array(F.concat(own_sections, kept_quotes))["part"],
    ).otherwise(_extract_sections(text, _OWN))
    return F.btrim(F.array_join(sections, ""), F.lit("\r\n"))


def _extract_quotes(text: Column) -> Column:
    return F.array_remove(_extract_sections(text, _QUOTED), "")


def passages(text: Column, quotes: Column | None = None) -> Column:
    """Return a text's lines and sentences as (quote, level, hash, chars). `quotes` is extracted if not provided.

    `level` is the number of quote markers, and `quote` is the index of the quote, or null for the author's own
    text. Case, punctuation and whitespace are ignored. Sentences can span lines of the same level, so a
    quote still matches after being rewrapped or trimmed.
    """

    def hash_passages(content: Column, quote_idx: Column, level: Column) -> Column:
        def collect_lines_and_sentences(sentences: Column) -> Column:
            unwrapped = F.transform(
                sentences, lambda sentence: F.replace(sentence, F.lit("\n"))
            )
            return F.concat(F.split(F.array_join(sentences, ""), "\n"), unwrapped)

        raw_sentences = F.split(F.lower(content), _SENTENCE_BREAK)
        normalized_sentences = F.transform(
            raw_sentences,
            lambda sentence: F.regexp_replace(sentence, r"[^\p{L}\p{N}\n]++", ""),
        )
        passage_texts = let(normalized_sentences, collect_lines_and_sentences)
        return F.transform(
            F.array_except(passage_texts, F.lit([""])),
            lambda passage: make_struct(
                quote=quote_idx,
                level=level,
                hash=F.xxhash64(passage),
                chars=F.length(passage),
            ),
        )

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, f"^{_QUOTE_PREFIX}", 0), F.lit(">")
        )
        return make_struct(
            level=level, content=F.regexp_replace(line, f"^{_QUOTE_PREFIX}", "")
        )

    def hash_quoted_lines(lines: Column, quote_idx: Column) -> Column:
        def get_level(idx: Column) -> Column:
            return F.get(lines, idx)["level"]

        def hash_runs(boundaries: Column) -> Column:
            def hash_run(start: Column, idx: Column) -> Column:
                content = F.array_join(
                    F.slice(lines, start + 1, boundaries[idx + 1] - start)["content"],
                    "\n",
                )
                return hash_passages(content, quote_idx, get_level(start))

            return F.flatten(
                F.transform(F.slice(boundaries, 1, F.size(boundaries) - 1), hash_run)
            )

        level_boundaries = F.filter(
            F.sequence(F.lit(0), F.size(lines)),
            lambda idx: ~get_level(idx).eqNullSafe(get_level(idx - 1)),
        )
        return let(level_boundaries, hash_runs)

    def hash_quote(quote: Column, quote_idx: Column) -> Column:
        quoted_lines = F.regexp_extract_all(
            quote, F.lit(f"(?md)^{_QUOTE_PREFIX}.*+"), 0
        )
        return let(
            F.transform(quoted_lines, parse_line),
            lambda lines: hash_quoted_lines(lines, quote_idx),
        )

    own_passages = F.transform(
        _extract_sections(text, _OWN),
        lambda section: hash_passages(section, F.lit(None).cast("int"), F.lit(0)),
    )
    return F.flatten(
        F.concat(
            own_passages,
            F.transform(
                _extract_quotes(text) if quotes is None else quotes, hash_quote
            ),
        )
    )


def _find_quoted_parents(message_passages: DataFrame, min_chars: int) -> DataFrame:
    """Return the `linked` quotes, `parent` and `quote_level` of each message that quotes an earlier one.

    A passage is attributed to the first message that contains it unquoted, so common passages don't fan out
    the join. Candidate parents are ranked by outermost level, then most quoted characters, then latest message.
    Passages shorter than `min_chars` mark a quote as linked but are ignored when choosing the parent.
    """
    passages_df = message_passages.select("conv_id", "message", F.inline("passages"))
    originals = (
        passages_df.filter("level = 0")
        .groupBy("conv_id", "hash")
        .agg(F.min("message").alias("parent"))
    )
    links = null_safe_join(
        passages_df.filter("level > 0"), originals, ["conv_id", "hash"]
    ).filter("parent < message")
    candidates = links.groupBy("conv_id", "message", "parent", "level").agg(
        F.expr(f"sum(chars) FILTER (WHERE chars >= {min_chars}) AS chars"),
        F.collect_set("quote").alias("quotes"),
    )
    best_candidates = candidates.groupBy("conv_id", "message").agg(
        F.expr(
            "max((-level AS outer, chars, parent)) FILTER (WHERE chars IS NOT NULL) AS best"
        ),
        F.flatten(F.collect_list("quotes")).alias("linked"),
    )
    return best_candidates.selectExpr(
        "conv_id", "message", "linked", "best.parent", "-best.outer AS quote_level"
    )


def _compute_block_prefix_sums(steps: DataFrame) -> DataFrame:
    """Point each step's `before` at its nearest predecessor outside its block, summing `entered` and `walked` on the way.

    A block is a small array of consecutively numbered steps, so pointer jumping within it needs no shuffle.
    """

    def jump_pointers(block: Column, _: Column) -> Column:
        def advance_pointer(step: Column) -> Column:
            predecessor = F.get(
                block, (step["before"] - block[0]["step"]).try_cast("int")
            )
            sums = {
                name: step[name] + predecessor[name] for name in ("entered", "walked")
            }
            return F.when(predecessor.isNull(), step).otherwise(
                make_struct(step=step["step"], before=predecessor["before"], **sums)
            )

        return F.transform(block, advance_pointer)

    blocks = steps.groupBy("conv_id", F.expr(f"step DIV {_BLOCK_STEPS}"))
    blocks = blocks.agg(
        F.expr("sort_array(collect_list((step, before, entered, walked))) AS block")
    )
    iterations = F.expr("sequence(1, length(bin(size(block) - 1)))")
    return blocks.select(
        "conv_id", F.inline(F.aggregate(iterations, "block", jump_pointers))
    )


def _summed_from_start(steps: DataFrame) -> DataFrame:
    """Compute each step's prefix sums of `entered` and `walked`, using a logarithmic number of one-to-one joins."""
    resolved_dfs = []
    for iteration in count():
        steps, num_pending = materialize_with_counts(
            steps, "before IS NOT NULL", number=iteration
        )
        resolved_dfs.append(steps.filter("before IS NULL"))
        if not num_pending:
            return union_by_name(*resolved_dfs)
        pending_df = steps.filter("before IS NOT NULL")
        predecessors = union_by_name(pending_df, *resolved_dfs).selectExpr(
            "conv_id", "step AS before", "(before, entered, walked) AS rest"
        )
        steps = null_safe_join(
            pending_df, predecessors, ["conv_id", "before"]
        ).selectExpr(
            "conv_id",
            "step",
            "rest.before",
            "entered + rest.entered AS entered",
            "walked + rest.walked AS walked",
        )


def _compute_reply_order(replies: DataFrame) -> DataFrame:
    """Compute each message's zero-based `position` and `depth` in a depth-first traversal of its reply tree.

    The traversal is an Euler tour that enters message m at step 2m and exits it at step 2m + 1. Each step
    points to its predecessor in `before`. Pointer jumping computes prefix sums along this linked list: first
    within blocks, then over only the boundary steps whose successor is in another block.
    """
    sibling_keys = ["conv_id", "parent"]
    message_bucket = F.expr(f"message DIV {_STRETCH}")
    siblings = in_sequence(
        replies,
        sibling_keys,
        ["message"],
        hot=find_hot_keys(replies, sibling_keys),
        stretch=message_bucket,
    )
    entry_steps = siblings.selectExpr(
        "conv_id",
        "2 * message AS step",
        "coalesce(2 * previous.message + 1, 2 * parent) AS before",
        "1L AS entered",
    )
    # A message's exit step follows the exit of its last reply, or its own entry if it has no replies.
    exit_expr = "stack(2, 2 * message + 1, 2 * message, 2 * parent + 1, 2 * message + 1) AS (step, before)"
    exit_steps = (
        replies.selectExpr("conv_id", exit_expr)
        .filter("step IS NOT NULL")
        .groupBy("conv_id", "step")
    )
    exit_steps = exit_steps.agg(
        F.max("before").alias("before"), F.expr("0L AS entered")
    )

    steps = materialize_table(
        _compute_block_prefix_sums(
            union_by_name(entry_steps, exit_steps).selectExpr("*", "1L AS walked")
        )
    )
    boundary_keys = steps.filter("before IS NOT NULL").selectExpr(
        "conv_id", "before AS step"
    )
    boundary_sums = _summed_from_start(
        semi_join(steps, boundary_keys, boundary_keys.columns)
    )
    predecessors = boundary_sums.selectExpr(
        "conv_id", "step AS before", "(entered, walked) AS rest"
    )
    totals = {
        name: F.expr(f"{name} + coalesce(rest.{name}, 0)")
        for name in ("entered", "walked")
    }
    entry_sums = null_safe_join(
        steps.filter("step % 2 = 0"), predecessors, ["conv_id", "before"], "left"
    ).withColumns(totals)
    return entry_sums.selectExpr(
        "conv_id",
        "step DIV 2 AS message",
        "entered - 1 AS position",
        "2 * entered - walked - 1 AS depth",
    )


def thread_messages(
    messages: DataFrame, *, min_chars: int = 10, keep_unlinked: bool = True
) -> DataFrame:
    """Return one row per message, with quotes stripped from its `text` and its position in reply order.

    `message` numbers a conversation's messages from 1 in turn order. `parent` is the message being replied
    to: the one quoted at `quote_level`, falling back to the previous message. `position` is depth-first,
    placing each message after its parent and after the subtrees of its earlier siblings.

    A quote is removed if any of its passages appears in an earlier message. Otherwise it may be the author's own
    text, so it is kept unless `keep_unlinked` is false. Either way, its lines count toward `n_unlinked_lines`.

    Rows are deduplicated. Messages with a null turn sort last, and ties are broken by a row hash.
    Messages with a null `conv_id` form one conversation. Null roles are preserved. A message that
    is null, empty or entirely quoted is kept with an empty text.
    """
    input_df = messages.select("conv_id", "turn", "role", text_or_empty().alias("text"))
    text = F.col("text")
    keyed_df = input_df.withColumn(
        "key", F.unhex(F.md5(F.to_json(F.struct(*input_df.columns))))
    )
    keyed_df = materialize_table(keyed_df.dropDuplicates(["key"]))
    sort_keys_df = keyed_df.select(
        "key",
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("sent"),
    )
    message_numbers = add_row_positions(
        sort_keys_df, ["conv_id"], ["sent", "key"]
    ).select("key", F.col("position").alias("message"))
    quote_line_counts = F.transform(
        "quotes", lambda quote: F.regexp_count(quote, F.lit(f"(?md)^{_QUOTE_PREFIX}"))
    )
    parsed_df = keyed_df.withColumn("quotes", _extract_quotes(text))
    parsed_df = parsed_df.select(
        "key",
        "conv_id",
        passages(text, F.col("quotes")).alias("passages"),
        quote_line_counts.alias("sizes"),
    )
    message_passages = materialize_table(parsed_df.join(message_numbers, "key"))

    join_keys = ["conv_id", "message"]
    replies = null_safe_join(
        message_passages.drop("passages"),
        _find_quoted_parents(message_passages, min_chars),
        join_keys,
        "left",
    ).selectExpr(
        "key",
        *join_keys,
        "quote_level",
        "coalesce(parent, nullif(message - 1, 0)) AS parent",
        "array_except(transform(sizes, (size, at) -> at), coalesce(linked, array())) AS unlinked",
        "aggregate(unlinked, 0L, (total, at) -> total + sizes[at]) AS n_unlinked_lines",
    )
    replies = materialize_table(replies)
    positioned_df = null_safe_join(
        replies, _compute_reply_order(replies.select(*join_keys, "parent")), join_keys
    )
    cleaned_text = strip_quotes(
        text, F.col("unlinked") if keep_unlinked else F.array().cast("array<int>")
    )
    columns = [
        "conv_id",
        "position",
        "message",
        "parent",
        "depth",
        "quote_level",
        "n_unlinked_lines",
        "turn",
        "role",
    ]
    return positioned_df.join(keyed_df.drop("conv_id"), "key").select(
        *columns, cleaned_text.alias("text")
    )


def group_into_conversations(
    threaded_df: DataFrame, *, messages_per_part: int = 256
) -> DataFrame:
    """Aggregate the output of `thread_messages` into one row per conversation, with `messages` in reply order.

    To bound row size, long conversations are split across multiple rows with a zero-based `part` number.
    """
    part = F.expr(f"position DIV {messages_per_part}").alias("part")
    return threaded_df.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.count("quote_level").alias("n_linked_by_quote"),
        F.sum("n_unlinked_lines").alias("n_unlinked_lines"),
        F.sort_array(
            F.collect_list(F.struct(*threaded_df.drop("conv_id").columns))
        ).alias("messages"),
    )
