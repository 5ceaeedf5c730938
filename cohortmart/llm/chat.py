"""Conversations as one training text each, with typed parts, reversible escapes and a mask of what to learn.

A turn becomes `<|role|>`, its content and `<|end|>`. Texts may hold such control strings themselves: each `<|` in a
text gets a backslash between its signs, one more than it may already have there, so texts come back as they were.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmart.llm.tokens import token_counter, whole_tokens

END = "<|end|>"
LEARNED_ROLE = "assistant"
FORMATTED = ("formatted string, loss_spans array<struct<start:long,end:long>>, n_tokens long, "
             "attachments array<struct<turn:int,kind:string,ref:string,start:long,n_tokens:long>>")
PARTS = "array<struct<kind:string,text:string,ref:string,n_tokens:long>>"


@dataclass
class Formatter:
    """A visitor over typed parts that writes one text.

    Text parts are written escaped. Images, audio and documents become placeholders such as `<|image|>`, in order;
    each is recorded with its reference and the tokens it expands to. `count` gives the tokens of a written text.
    """

    count: Callable[[str], int] = lambda text: 0
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    n_tokens: int = 0
    attachments: list[dict] = field(default_factory=list)
    loss_spans: list[dict] = field(default_factory=list)

    def visit_turn(self, turn: int, role: str | None, parts: list[Mapping]) -> None:
        self._write(f"<|{escape_role(role or '')}|>")
        for kind, run in groupby(parts, key=lambda part: part["kind"]):
            if kind == "text":
                self.visit_text("".join(part["text"] or "" for part in run), learn=role == LEARNED_ROLE)
            else:
                for part in run:
                    getattr(self, f"visit_{kind}")(turn, part)
        self._write(END)

    def visit_text(self, text: str, learn: bool) -> None:
        start = self.length
        self._write(escape(text))
        if learn:
            self.loss_spans.append({"start": start, "end": self.length})

    def visit_attachment(self, turn: int, part: Mapping) -> None:
        n_tokens = int(part["n_tokens"] or 0)
        self.attachments.append(
            {"turn": turn, "kind": part["kind"], "ref": part["ref"], "start": self.length, "n_tokens": n_tokens})
        self._write(f"<|{part['kind']}|>", n_tokens)

    visit_image = visit_audio = visit_document = visit_attachment

    def _write(self, text: str, n_tokens: int | None = None) -> None:
        self.pieces.append(text)
        self.length += len(text)
        self.n_tokens += self.count(text) if n_tokens is None else n_tokens


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def escape_role(role: str) -> str:
    return re.sub(r"\|(\\*)>", r"|\1\\>", escape(role))


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\|(\\*)\\>", r"|\1>", role))


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text: role and content, with texts unescaped and placeholders as they are."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, content = turn.removeprefix("<|").split("|>", 1)
        turns.append((unescape_role(role), unescape(content)))
    return turns


def learned_text(formatted: str, spans: list[Mapping]) -> str:
    """All text that the model learns to write, without escapes."""
    return "".join(unescape(formatted[s["start"]:s["end"]]) for s in spans)


def text_part(text: Column) -> Column:
    """The parts of a turn that has nothing but a text."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("n_tokens")))


def format_conversations(turns: DataFrame, tokenizer_json: str | None = None) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, parts): its text, loss spans, tokens and attachments.

    `parts` is an array of (kind, text, ref, n_tokens) with kind text, image, audio or document. Texts are counted with
    the tokenizer if one is given. Turns go by number, equal ones by role and content; repeated rows stay. A NULL role
    or text is empty, and NULL is a conversation id like any other. A conversation must fit into a task's memory.
    """
    definition = None
    if tokenizer_json:
        with open(tokenizer_json, encoding="utf-8") as file:
            text = file.read()
        definition = turns.sparkSession.sparkContext.broadcast((text, whole_tokens(text)))

    def format_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = token_counter(*definition.value) if definition else lambda text: 0
        for batch in batches:
            rows = []
            for turns in batch["turns"]:
                formatter = Formatter(count)
                for turn in turns:
                    formatter.visit_turn(turn["turn"], turn["role"], turn["parts"])
                rows.append(("".join(formatter.pieces), formatter.loss_spans, formatter.n_tokens, formatter.attachments))
            columns = pd.DataFrame(rows, columns=["formatted", "loss_spans", "n_tokens", "attachments"])
            yield pd.concat([batch["conv_id"].reset_index(drop=True), columns], axis=1)

    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct(F.col("turn").cast("int").alias("turn"), "role", F.col("parts").cast(PARTS).alias("parts")))).alias("turns"))
    return ordered.mapInPandas(format_batch, f"conv_id {kind}, {FORMATTED}")
