"""Format conversations for training, with a loss flag for each piece of text.

A template says how turns are marked, which roles the model learns from, and which role may
follow which.  Everything runs as column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around a turn and its role.  ``begin`` and ``end`` start with ``<``, which no text keeps."""

    begin: str = "<|im_start|>"
    between: str = "\n"
    end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: Roles that may follow a role; "" is the start of a conversation.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not self.begin.startswith("<") or not self.end.startswith("<") or self.between != "\n":
            raise ValueError("a turn's marks must start with '<', and its role must end in a line end")


#: What a text or role must not hold, and what stands for it.  Backslashes come first.
_ESCAPES = (("\\", "\\0"), ("<", "\\1"))
_ROLE_ESCAPES = (*_ESCAPES, ("\n", "\\2"))


def _escape(text: Column, pairs: tuple = _ESCAPES) -> Column:
    for plain, code in pairs:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, pairs: tuple = _ESCAPES) -> Column:
    for plain, code in reversed(pairs):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, template: Template = Template(), id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``segments`` (text and loss flag) and ``valid``.

    Turns are in ascending order, equal ones in the order of role and text; null roles and texts
    count as empty.  A machine whose states are the roles reads the turns: ``valid`` says that it
    found each role allowed after the one before, and the last one allowed at the end.  Texts
    that hold control strings are escaped (see ``read_turns``).  Rows with a null id make one
    conversation; other columns are not kept.  A conversation must fit in one row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    chats = turns.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after])
    state = F.aggregate("turns", F.lit(""), lambda s, t: F.when(
        F.array_contains(allowed, F.concat(s, F.lit("\n"), t["role"])), t["role"]).otherwise(F.lit("\n")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.begin), _escape(t["role"], _ROLE_ESCAPES), F.lit(template.between))
        return F.array(segment(head, F.lit(False)), segment(_escape(t["text"]), t["role"].isin(*template.learned)),
                       segment(F.lit(template.end), F.lit(False)))

    return chats.select(id_col, F.flatten(F.transform("turns", segments)).alias("segments"),
                        state.isin(*template.last).alias("valid"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return unescape(F.array_join(F.filter(segments, lambda s: s["loss"])["text"], ""))


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made from."""
    pattern = "".join([re.escape(template.begin), r"([^\n]*+)\n([^<]*+)", re.escape(template.end)])
    roles, texts = (F.regexp_extract_all(text, F.lit(pattern), F.lit(k)) for k in (1, 2))
    return F.zip_with(roles, texts, lambda role, said: F.struct(unescape(role, _ROLE_ESCAPES).alias("role"),
                                                                unescape(said).alias("text")))
