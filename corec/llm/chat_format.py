"""Render conversations for training with a template, and read turns back from the result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corec.llm.chat_template import Escaper, compile_template, sections
from corec.llm.rows import map_rows

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Escaped inside texts: this template's own marks, and those of other common chat formats.
CONTROLS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

TEMPLATE = (
    "{% for turn in turns %}" + TURN + "{{ turn.role | escape }}" + TEXT
    + "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    + "{% else %}{{ turn.text | escape }}{% endif %}" + END + "{% endfor %}"
)


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``learned``, the parts that
    a model is trained to write.

    ``turns`` has conv_id, turn, role and text. Turns go by number, those without one
    first; equal numbers go by role and text, and repeated rows are repeated turns. A null
    role or text counts as empty. Turns without a conv_id form one conversation. The
    formatted text is one string, so a conversation has to fit into a task.
    """
    parts = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("turns"))

    def make():
        render = compile_template(template, {"escape": Escaper(controls).escape})
        return lambda conv_id, rows: (conv_id, *render(turns=rows))

    return map_rows(whole, make, "conv_id long, formatted string, learned array<struct<start:int,end:int>>")


def read_turns(formatted: DataFrame) -> DataFrame:
    """(conv_id, formatted, turns, learned_text) read back from conversations in the default
    template: each turn's role and text, and all text that a model learns, in order."""
    escaper = Escaper(CONTROLS)

    def read(conv_id: int, text: str, learned: list[dict]) -> tuple:
        found = [escaper.unescape(part) for mark, part in sections(text, (TURN, TEXT, END)) if mark != END]
        return (conv_id, text, list(zip(found[::2], found[1::2], strict=True)),
                "".join(escaper.unescape(text[part["start"]:part["end"]]) for part in learned))

    return map_rows(formatted.select("conv_id", "formatted", "learned"), lambda: read,
                    "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned_text string")
