"""Formatting conversations as training text, with a loss flag for each segment.

A ``Template`` declares the roles that may follow each other and the control
strings around a turn.  The output of a conversation is a list of segments, each
text or control string with a flag whether the model is trained on it; joined,
they are the training text.

Control strings inside a role or text are broken up: every character that starts a
control string gets the ``escape`` after it, which the reader takes out again, so
that no text can end its turn or open another.

Turns are ordered by ``turn``, then role and text; NULL turns come first.  NULL text
and roles count as empty.  A conversation whose roles break the order is formatted
all the same and has ``valid`` false.  Only built-in functions run, and a conversation
is gathered in one row, as its training text is one string.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Control strings are ``begin`` role ``says`` text ``end``; ``next_roles`` maps a role to those after it."""

    begin: str = "<|turn|>"
    says: str = "<|says|>"
    end: str = "<|end|>"
    escape: str = "\\"
    trained: tuple[str, ...] = ("assistant",)
    #: The state before the first turn is ``""``.
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = (self.begin, self.says, self.end)
        if len(set(controls)) < 3 or any(len(c) < 2 or c[1] == self.escape for c in controls) \
                or len(self.escape) != 1 or self.escape in self.starts:
            raise ValueError("control strings must differ, have two characters or more, and not start "
                             "with the escape or have it second")

    @property
    def starts(self) -> str:
        """The characters that start a control string."""
        return "".join(dict.fromkeys((self.begin[0], self.says[0], self.end[0])))

    def escaped(self, text: Column) -> Column:
        for start in self.starts:
            text = F.replace(text, F.lit(start), F.lit(start + self.escape))
        return text

    def unescaped(self, text: Column) -> Column:
        for start in self.starts:
            text = F.replace(text, F.lit(start + self.escape), F.lit(start))
        return text


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """A row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``segments`` is a list of ``text`` and ``trained``; ``valid`` says whether the roles
    followed the template's order to a final role.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    gathered = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-(2**63))).alias("turn"), role, text)))
        .alias("turns"))

    def segment(content: Column | str, trained: Column | bool = False) -> Column:
        return F.struct((F.lit(content) if isinstance(content, str) else content).alias("text"),
                        (F.lit(trained) if isinstance(trained, bool) else trained).alias("trained"))

    def step(state: Column, turn: Column) -> Column:
        """The state after a turn: its role, or NULL for good once the order is broken."""
        allowed = F.lit(False)
        for before, after in template.next_roles.items():
            allowed = allowed | ((state == before) & turn["role"].isin(*after))
        return F.when(allowed, turn["role"])

    last = F.aggregate("turns", F.lit(""), step)
    return gathered.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(
            segment(F.concat(F.lit(template.begin), template.escaped(t["role"]), F.lit(template.says))),
            segment(template.escaped(t["text"]), t["role"].isin(*template.trained)),
            segment(template.end)))).alias("segments"),
        F.coalesce(last.isin(*template.final_roles), F.lit(False)).alias("valid"))


def joined(segments: Column) -> Column:
    """The training text of a list of segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (``role``, ``text``) in a training text."""
    pieces = F.split(formatted, "\\Q" + template.begin + "\\E")

    def turn(piece: Column) -> Column:
        inside = F.split(piece, "\\Q" + template.says + "\\E")
        return F.struct(template.unescaped(inside[0]).alias("role"),
                        template.unescaped(F.substring_index(inside[1], template.end, 1)).alias("text"))

    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def read_trained(segments: Column, template: Template = Template()) -> Column:
    """All text that the model is trained on, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]),
                                    lambda s: template.unescaped(s["text"])), "")
