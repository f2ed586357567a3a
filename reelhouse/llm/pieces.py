"""Cutting texts into pre-tokens that a SentencePiece BPE model encodes independently.

A merge can only join neighbours into a piece of the vocabulary. Where no piece
spans a place, the encoding left and right of it does not depend on the other
side, so the token count of a text is the sum over its pre-tokens.
"""

from __future__ import annotations

import re

import sentencepiece

SPACE = "▁"  # how the model writes a space
# A run of line feeds; spaces with the characters after them; characters at the start of a line.
PRE_TOKEN = re.compile(f"\n+|[ {SPACE}]+[^ {SPACE}\n]*|[^ {SPACE}\n]+")


def load_model(proto: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model, after checking that no piece spans a cut between pre-tokens."""
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    spanning = [p for p in pieces if "\n" in p or re.search(f"[^{SPACE}]{SPACE}", p)]
    if spanning:
        raise ValueError(f"the vocabulary has pieces that span pre-tokens, such as {spanning[0]!r}")
    return model


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, whose first one has the space that the model puts there."""
    return PRE_TOKEN.findall(" " + text) if text else []


def encode_pre_tokens(model: sentencepiece.SentencePieceProcessor, tokens: list[str]) -> list[list[int]]:
    """The piece ids of each pre-token by itself.

    The model puts a space before any text. A line feed in front of the
    pre-token keeps the two apart; the ids of both are cut off again.
    """
    head = len(model.encode("\n"))
    return [ids[head:] for ids in model.encode(["\n" + t for t in tokens], num_threads=1)]
