"""Turning dialogues of any number of speakers into chat examples, with built-in functions only.

Every participant gets an example of their own. In it they are the assistant, everyone else is a
named user, and only what they said is trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.llm.text import array_indexes, let, sanitize_text
from siltworks.operators.ordered import number_rows

TURNS_PER_PART = 512
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """A message is ``start``, its role and any name, a line break, its content and ``end``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    separator: str = "\n"

    def header(self, message: Column) -> Column:
        speaker = F.concat_ws(" name=", message["role"], message["name"])
        return F.concat(F.lit(self.start), speaker, F.lit("\n"))

    def render(self, message: Column) -> Column:
        return F.concat(
            self.header(message), message["content"], F.lit(self.end + self.separator)
        )

    def defuse(self, text: Column) -> Column:
        """Break up markers with a space, so that a speaker cannot forge another's turn."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def build_participant_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """One example per participant of each dialogue in ``turns(conv_id, turn, role, text)``.

    ``role`` names the speaker. The result has ``conv_id``, ``part``, the participant as
    ``speaker``, the ``messages`` with their role, name and content, the rendered ``text``, and
    ``loss_spans``. Those are the ``start`` and exclusive ``end``, in code points from 0, of each
    assistant message's content and end marker; everything else is masked.

    A dialogue of more than ``turns_per_part`` turns continues in further parts, numbered from 0,
    each with an example for those who speak in it. No turn and no text is cut.

    System turns keep their role. Turns without a speaker are those of a user named ``unknown``.
    Neither is a participant, so a part with only such turns gives no example. Turns are ordered by
    number with null last, and ties by speaker and text; a repeated row is rendered each time. A
    null text is empty, and turns without a ``conv_id`` form one dialogue. White space in a name
    becomes ``_``. Other columns are ignored, and an empty table gives an empty result.
    """
    said = turns.select("conv_id", "turn", "role", sanitize_text().alias("text"))
    order = [F.col("turn").isNull(), "turn", "role", "text"]
    numbered = number_rows(said, ["conv_id"], order, "position")
    name = template.defuse(F.regexp_replace("role", r"(?U)\s+", "_"))
    entry = F.struct(
        "position",
        F.col("role").alias("speaker"),
        F.coalesce(name, F.lit(UNKNOWN_SPEAKER)).alias("name"),
        template.defuse(F.col("text")).alias("content"),
    )
    part = F.floor((F.col("position") - 1) / turns_per_part).alias("part")
    in_order = F.sort_array(F.collect_list(entry)).alias("turns")
    parts = numbered.groupBy("conv_id", part).agg(in_order)

    speakers = F.filter(
        F.array_distinct("turns.speaker"), lambda speaker: speaker != SYSTEM
    )
    rotated = parts.select("*", F.explode(speakers).alias("speaker"))
    messages = F.transform(
        "turns", lambda turn: _turn_to_message(F.col("speaker"), turn)
    )
    example = F.inline(
        F.transform(F.array(messages), lambda own: _render_example(own, template))
    )
    return rotated.select("conv_id", "part", "speaker", example)


def _turn_to_message(participant: Column, turn: Column) -> Column:
    speaker = turn["speaker"]
    own_role = F.when(speaker == participant, "assistant").when(
        speaker == SYSTEM, SYSTEM
    )
    return F.struct(
        F.coalesce(own_role, F.lit("user")).alias("role"),
        F.when(own_role.isNull(), turn["name"]).alias("name"),
        turn["content"].alias("content"),
    )


def _render_example(messages: Column, template: ChatTemplate) -> Column:
    rendered = F.transform(messages, template.render)
    starts = F.aggregate(
        rendered,
        F.array(F.lit(0).cast("long")),
        lambda so_far, text: F.array_append(
            so_far, F.element_at(so_far, -1) + F.length(text)
        ),
    )

    def loss_spans(bounds: Column) -> Column:
        trained = F.filter(
            array_indexes(messages), lambda at: messages[at]["role"] == "assistant"
        )
        return F.transform(
            trained,
            lambda at: F.struct(
                (bounds[at] + F.length(template.header(messages[at]))).alias("start"),
                (bounds[at + 1] - len(template.separator)).alias("end"),
            ),
        )

    return F.struct(
        messages.alias("messages"),
        F.array_join(rendered, "").alias("text"),
        let(starts, loss_spans).alias("loss_spans"),
    )
