r"""Build chat training examples by prefix-target expansion, in pure Spark SQL.

A turn is formatted as ``<|im_start|>ROLE\nTEXT<|im_end|>\n``. Within a text, any ``<`` followed by zero or more
backslashes and a ``|`` is escaped with one extra backslash, so no text can inject a turn delimiter. All other text is
unchanged. Roles are percent-encoded, which leaves ordinary role names unchanged.
"""

from pyspark.sql import DataFrame

from quotemill.functions.text import aliased_columns

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """Escape any sequence in ``text`` that could be parsed as a special token."""
    return rf"regexp_replace({text}, r'<(\\*\|)', r'<\\$1')"


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return rf"regexp_replace({text}, r'<\\(\\*\|)', r'<$1')"


def parse_turns(formatted: str) -> str:
    """Parse a formatted conversation into an array of (role, text) structs."""
    body = f"substring(left(turn, length(turn) - {len(TURN_END) + 1}), instr(turn, '\\n') + 1)"
    fields = (
        f"url_decode(substring_index(turn, '\\n', 1)) AS role, {unescape(body)} AS text"
    )
    turns = (
        rf"filter(split({formatted}, r'\Q{TURN_START}\E'), (turn, place) -> place > 0)"
    )
    return f"transform({turns}, turn -> struct({fields}))"


def extract_trained_text(formatted: str = "text") -> str:
    """Extract and unescape the text covered by an example's loss mask."""
    return unescape(f"substring({formatted}, loss_start + 1, loss_end - loss_start)")


def build_reply_examples(
    turns: DataFrame, keep_unanswered: bool = False, block_turns: int = 64
) -> DataFrame:
    """Build one example per assistant row of ``turns`` (conv_id, turn, role, text): all prior turns plus that reply.

    Returns ``conv_id``, the example's ``n_turns``, its formatted ``text``, and its loss mask as the code point range
    [``loss_start``, ``loss_end``), which covers only the last reply's text. With ``keep_unanswered``, a conversation
    that does not end with a reply also yields one full-length example with an empty mask, so no turn is dropped.

    Each conversation is rendered once, into a row no larger than its last example. The total size of its examples is
    quadratic in its length, so turns beyond the first ``block_turns`` are repartitioned in blocks before expansion.

    Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is treated as empty,
    duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation. Empty input
    yields no examples.
    """
    formatted_turn = (
        f"concat('{TURN_START}', url_encode(role), '\\n', body, '{TURN_END}\\n')"
    )
    running_window = "OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING)"
    turns_with_offsets = (
        turns.selectExpr(
            "conv_id",
            "turn",
            "coalesce(role, '') AS role",
            "coalesce(text, '') AS text",
        )
        .repartition("conv_id")
        .selectExpr(
            "*", f"{escape('text')} AS body", f"role = '{TRAINED_ROLE}' AS is_reply"
        )
        .selectExpr(
            "*",
            f"{formatted_turn} AS written",
            "if(is_reply, length(body), 0) AS trained",
        )
        .selectExpr(
            "*",
            f"count(*) {running_window} AS n_turns",
            f"int(sum(length(written)) {running_window}) AS stop",
        )
    )
    rendered = turns_with_offsets.groupBy("conv_id").agg(
        *aliased_columns(
            whole="array_join(sort_array(collect_list(struct(n_turns, written))).written, '')",
            ends="sort_array(collect_list(struct(n_turns, stop, trained, is_reply)))",
            last_turn="count(*)",
        )
    )

    def explode_blocks(conversations: DataFrame, block_starts: str) -> DataFrame:
        exploded = conversations.selectExpr("*", f"explode({block_starts}) AS first")
        return exploded.selectExpr(
            "* EXCEPT (ends)", f"slice(ends, first, {block_turns:d}) AS ends"
        )

    long_conversations = rendered.filter(f"last_turn > {block_turns:d}")
    remaining_blocks = explode_blocks(
        long_conversations,
        f"sequence({block_turns + 1:d}, size(ends), {block_turns:d})",
    )
    return (
        explode_blocks(rendered, "array(1)")
        .unionByName(remaining_blocks.repartition("conv_id", "first"))
        .selectExpr("conv_id", "whole", "last_turn", "inline(ends)")
        .filter("is_reply OR n_turns = last_turn" if keep_unanswered else "is_reply")
        .selectExpr(
            "conv_id",
            "n_turns",
            "left(whole, stop) AS text",
            f"stop - {len(TURN_END) + 1} - trained AS loss_start",
            f"stop - {len(TURN_END) + 1} AS loss_end",
        )
    )
