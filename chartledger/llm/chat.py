"""Formatting conversations as token sequences with a loss mask.

A turn is written as `<turn>` role `<says>` text `</turn>`. The three control
strings are reserved token ids behind the vocabulary; role and text are
encoded apart from them and from each other, so no text can produce a
reserved id or merge with one. Where a text holds a control string or a
backslash, a backslash is put before it; reading back takes it off again, so
the template is also unambiguous as plain text. The loss mask covers the text
of assistant turns: its borders are the prefix sums of the segments' lengths.

The turns of a conversation, in order, make up its sequence. Equal turn
numbers are ordered by role and text, null turns come first. Null texts and
roles are empty. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("<turn>", "<says>", "</turn>")
LEARNT_ROLE = "assistant"
VOCABULARY = "byte_bpe_50k.tiktoken"
# Where the vocabulary's merges may not cross: contractions, words, numbers, signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ESCAPE = re.compile("|".join(map(re.escape, ("\\", *CONTROLS))))
_ESCAPED = re.compile(r"\\(" + _ESCAPE.pattern + ")")


def escape(text: str) -> str:
    return _ESCAPE.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Template:
    """Turns to token ids and back, with the ranks of a `.tiktoken` file."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.codec = tiktoken.Encoding("turns", pat_str=PIECES, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        self.turn, self.says, self.end = (self.codec.n_vocab + k for k in range(len(CONTROLS)))

    def write(self, role: str, text: str) -> tuple[list[int], int, int]:
        """Ids of a turn, and the borders of the loss mask in them."""
        encode = self.codec.encode_ordinary
        parts = [[self.turn], encode(escape(role)), [self.says], encode(escape(text)), [self.end]]
        border = [0, *accumulate(map(len, parts))]
        return [k for part in parts for k in part], border[3], border[4] if role == LEARNT_ROLE else border[3]

    def read(self, ids: list[int]) -> tuple[str, str, int]:
        """Role, text, and the length of the turn as plain text."""
        says = ids.index(self.says)
        role, text = self.codec.decode(ids[1:says]), self.codec.decode(ids[says + 1 : -1])
        return unescape(role), unescape(text), len(role) + len(text) + sum(map(len, CONTROLS))

    def plain(self, ids: list[int]) -> str:
        """The text that some ids inside a segment stand for."""
        return unescape(self.codec.decode(ids))


def vocabulary(folder: str | None = None) -> bytes:
    """The ranks file from ``folder``, or from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def format_turns(turns: DataFrame, ranks: bytes) -> DataFrame:
    """``turns`` with a struct ``tokens``: ids, and the borders of the loss mask in them."""
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("struct<ids: array<int>, loss_start: int, loss_end: int>")
    def tokens(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        template = Template(shared.value)
        for roles, texts in parts:
            yield pd.DataFrame([template.write(r, t) for r, t in zip(roles, texts)], columns=["ids", "loss_start", "loss_end"])

    empty = F.lit("")
    return turns.withColumn("tokens", tokens(F.coalesce("role", empty), F.coalesce("text", empty)))


def read_turns(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """``formatted`` with a struct ``said``: role, text, text under the loss mask and length, all from the ids."""
    shared = formatted.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("struct<role: string, text: string, learnt: string, chars: long>")
    def said(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        template = Template(shared.value)
        for tokens in parts:
            rows = []
            for ids, start, end in zip(tokens["ids"], tokens["loss_start"], tokens["loss_end"]):
                ids = list(ids)
                role, text, chars = template.read(ids)
                rows.append((role, text, template.plain(ids[start:end]), chars))
            yield pd.DataFrame(rows, columns=["role", "text", "learnt", "chars"])

    return formatted.withColumn("said", said("tokens"))


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from turns in order; holds one batch and two running digests."""
    names = [part.split()[0] for part in _DIGESTS.split(", ")]
    types = [pa.string() if part.endswith("string") else pa.int64() for part in _DIGESTS.split(", ")]
    done: list[tuple] = []
    state: list | None = None

    def close():
        conv, turns, every, chars, learnt, length, tokens = state
        done.append((conv, turns, every.hexdigest(), chars, learnt.hexdigest(), length, tokens))

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

    for part in batches:
        for row in part.to_pylist():
            if state is None or state[0] != row["conv_id"]:
                if state:
                    close()
                state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
            state[1] += 1
            state[2].update(f"{row['role']}\n{row['text']}\n".encode())
            state[3] += len(row["learnt"])
            state[4].update(row["learnt"].encode())
            state[5] += row["chars"]
            state[6] += row["n_tokens"]
        if done:
            yield batch()
            done = []
    if state:
        close()
        yield batch()


def conversation_digests(turns: DataFrame, folder: str | None = None) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text), reads them back and sums up what was read.

    Turns are encoded and decoded wherever they lie. Only the digests, which
    need the order, run conversation by conversation.
    """
    ranks = vocabulary(folder)
    read = read_turns(format_turns(turns.select("conv_id", "turn", "role", "text"), ranks), ranks)
    flat = read.select("conv_id", "turn", "said.*", F.size("tokens.ids").alias("n_tokens"))
    return flat.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_digest, _DIGESTS)
