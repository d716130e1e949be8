"""The pieces of a SentencePiece model, read once on the driver and shipped as plain values."""

from __future__ import annotations

import re
from dataclasses import dataclass

SPACE = "▁"


@dataclass(frozen=True)
class Pieces:
    """Ids, strings and scores of a model's ordinary pieces, and the first id of its 256 byte pieces."""

    ids: list[int]
    texts: list[str]
    scores: list[float]
    first_byte: int


def load_pieces(model_file: str) -> Pieces:
    """Read a byte-fallback model whose normaliser only marks spaces.

    Such a model leaves every other character alone and has no piece that runs
    from a letter into a following space or across a line break, so a text can
    be cut there and its parts tokenised on their own. Other models are refused.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.vocab_size())
    byte_ids = [i for i in every if model.is_byte(i)]
    ids = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    texts = [model.id_to_piece(i) for i in ids]
    probe = " ａ  b\t\nﬁ "
    if len(byte_ids) != 256 or any(model.is_unused(i) for i in ids):
        raise ValueError("the model needs byte fallback and no unused pieces")
    if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError("the model's normaliser changes more than spaces")
    if any("\n" in text or re.search(f"[^{SPACE}]{SPACE}", text) for text in texts):
        raise ValueError("the model has pieces that run across words or lines")
    return Pieces(ids, texts, [model.get_score(i) for i in ids], byte_ids[0])
