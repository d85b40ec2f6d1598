"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only
the reply itself is trained on.  Turns are marked with control strings; where a text contains
one, a backslash breaks it up, and taking that backslash out again restores the text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks of this template, and those of other common ones that a tokenizer may know.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
EXAMPLES = ("conv_id long, example long, text string, loss_start long, loss_end long, "
            "first_new long")

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_BROKEN = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")


def escape(text: str) -> str:
    """Break up control strings: one more backslash after their first character."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The inverse of :func:`escape`, for any text."""
    return _BROKEN.sub(r"\1\2", text)


def _one_line(role: str) -> str:
    """A role without line ends, which would end the role's line in a turn."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _with_lines(role: str) -> str:
    """The inverse of :func:`_one_line`."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def format_turn(role: str, text: str) -> str:
    return f"{OPEN}{escape(_one_line(role))}\n{escape(text)}{CLOSE}"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a formatted conversation was made of."""
    turns = []
    for part in formatted.split(OPEN)[1:]:
        role, _, text = part.removesuffix(CLOSE).partition("\n")
        turns.append((_with_lines(unescape(role)), unescape(text)))
    return turns


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` -> one training example per assistant turn.

    ``text[loss_start:loss_end]`` is the reply to train on, in code points.  Turns after the
    last reply, or a conversation without one, give a last example with an empty loss span, so
    no turn is lost.  ``first_new`` is where the example goes on from the one before it.

    Turns are ordered by ``turn``; ties by role and text, so repeated rows stay and follow
    one another.  NULL text or role is empty, a NULL ``turn`` comes last, and rows without
    ``conv_id`` form one conversation.  Line ends in a role are written as ``\\n``.  Other columns
    are ignored.

    Conversations are dealt over tasks by ``conv_id`` and sorted there; a task streams through
    its rows and holds one conversation's prefix, which is the size of one example.  The
    examples of a conversation come out together and in order.
    """
    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text"))

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, prefix, done, example = None, None, 0, 0
        columns = [c.split()[0] for c in EXAMPLES.split(", ")]

        def rest() -> list[tuple]:
            return [(conv, example, prefix, len(prefix), len(prefix), done)] \
                if prefix is not None and done < len(prefix) else []

        for batch in batches:
            out: list[tuple] = []
            held = 0
            for key, role, text in zip(batch["conv_id"].astype("Int64"), batch["role"],
                                       batch["text"]):
                key = None if pd.isna(key) else int(key)
                if prefix is None or key != conv:
                    out += rest()
                    conv, prefix, done, example = key, "", 0, 0
                prefix += format_turn(role, text)
                if role == "assistant":
                    end = len(prefix) - len(CLOSE)
                    out.append((conv, example, prefix, end - len(escape(text)), end, done))
                    done, example = len(prefix), example + 1
                    held += len(prefix)
                if held > 1 << 22:  # long conversations repeat their prefix in every example
                    yield pd.DataFrame(out, columns=columns).astype({"conv_id": "Int64"})
                    out, held = [], 0
            yield pd.DataFrame(out, columns=columns).astype({"conv_id": "Int64"})
        yield pd.DataFrame(rest(), columns=columns).astype({"conv_id": "Int64"})

    return ordered.mapInPandas(expand, EXAMPLES)
