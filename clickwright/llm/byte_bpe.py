"""Byte-level BPE encoding and decoding through a sentencepiece model.

The model is written straight from a vocabulary of ranks, without training: each
token's bytes are mapped to one character each and scored by the negative
rank, so that the pair merged first is the one of the lowest rank.  Texts are
split into pre-tokens, which are encoded one by one; decoding looks up the bytes
of each id.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.llm.token_counts import PATTERN, RANKS, SAFE
from clickwright.llm.words import blocks

# One character for each byte, none of them white space or a control character.
FIRST_CHARACTER = 0x100
CHARACTER_OF = {b: chr(FIRST_CHARACTER + b) for b in range(256)}
PIECE_CHARACTERS = 1 << 20
REMEMBERED = 1 << 18  # pre-tokens of up to 64 characters whose ids a task remembers


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, rank), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def characters(token: bytes) -> str:
    """``token`` with one character for each byte."""
    return token.decode("latin-1").translate(CHARACTER_OF)


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose ids are the ranks of ``tokens``."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=characters(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


@cache
def encoder(model: bytes, pattern: str) -> Callable[[str], list[int]]:
    """The function that gives a text's ids, built once per worker."""
    import regex
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    split, unknown = regex.compile(pattern), processor.unk_id()
    known: dict[str, list[int]] = {}

    def encode(text: str) -> list[int]:
        ids: list[int] = []
        start = 0
        while start < len(text):
            cut = SAFE.search(text, start + PIECE_CHARACTERS)
            end = cut.start() if cut else len(text)
            pre_tokens = split.findall(text[start:end])
            new = list({t for t in pre_tokens if t not in known})
            mapped = [characters(t.encode()) for t in new]
            # A pre-token that is a token itself is never split.
            whole = processor.piece_to_id(mapped) if new else []
            parts = processor.encode(mapped, num_threads=1) if new else []
            fresh = {t: [w] if w != unknown else p for t, w, p in zip(new, whole, parts)}
            for t in pre_tokens:
                ids += known.get(t) or fresh[t]
            if len(known) < REMEMBERED:
                known.update((t, x) for t, x in fresh.items() if len(t) <= 64)
            start = end
        return ids

    return encode


def encode_texts(documents: DataFrame, tokens: list[bytes], pattern: str = PATTERN, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, ids) for every row of ``documents``: the token ids of its whole text.

    ``tokens`` are the vocabulary's tokens by rank, among them all 256 single
    bytes.  Text that looks like a special token is ordinary text.  A null or
    empty text has no ids.  What counts as a letter or digit follows the Unicode
    version of the ``regex`` package."""
    model = build_model(tokens)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = encoder(model, pattern)
        for batch in batches:
            for part in blocks(batch["text"]):
                rows = batch.iloc[part]
                yield pd.DataFrame({"id": rows["id"], "ids": [ids_of(t) if isinstance(t, str) else [] for t in rows["text"]]})

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(encode, f"id {dict(rows.dtypes)['id']}, ids array<int>")


def decode_ids(encoded: DataFrame, tokens: list[bytes], ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ids stand for.  Null counts as no ids."""

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: b"" if x is None else b"".join(map(tokens.__getitem__, x.tolist())))

    return encoded.withColumn("decoded", decode(ids_col))


def default_vocabulary() -> list[bytes]:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
