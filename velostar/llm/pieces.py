"""SentencePiece encoding and decoding by a table of last tokens.

Byte-pair merging has a useful property: a token sequence is the encoding of
its text exactly when every two neighbouring tokens are the encoding of theirs.
So each prefix of a text has one last token, and one pass finds them all: an
automaton lists the pieces that end at each position, and the one that is
compatible with the last token of the prefix before it is kept.  Walking back
from the end of the text gives the ids, with no priority queue of merges.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from math import inf

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from velostar.llm.text import read_table, slices

SPACE = "▁"
CACHED_CHUNKS = 200_000
CACHED_PAIRS = 300_000
MODEL = "piece_bpe_32k.model"


class PieceEncoder:
    """Encodes texts as the byte-pair model in ``model`` (the bytes of its file) does."""

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        special = (processor.is_control, processor.is_unknown, processor.is_byte, processor.is_unused)
        self.ids = {
            processor.id_to_piece(i): i
            for i in range(processor.get_piece_size())
            if not any(kind(i) for kind in special)
        }
        self.scores = {piece: processor.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        # No piece reaches over these borders, so what lies between them can be encoded, and remembered, alone.
        bordered = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        self.chunk = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+" if bordered else r"(?s).+")
        self.compatible: dict[tuple[str, str], bool] = {}
        self.edges: tuple[dict, dict] = {}, {}
        self.known: dict[str, bytes] = {}

    def split(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge makes a piece; None if merging never makes it.

        The best-scored neighbours merge first, the leftmost first among equals.
        """
        parts = list(piece)
        while len(parts) > 2:
            merges = [(-self.scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not merges:
                return None
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one side (0 left, 1 right) of a token while it is merged.

        Each comes with the score of the merge that absorbs it; a better-scored
        merge with a neighbour outside the token would come first.
        """
        found = self.edges[side].get(token)
        if found is None:
            found, absorbed, part = [(token, -inf)], -inf, token
            while len(part) > 1:
                parts = self.split(part)
                if parts is None:
                    found = []
                    break
                absorbed, part = self.scores[part], parts[side]
                found.append((part, absorbed))
            self.edges[side][token] = found
        return found

    def fits(self, before: str, token: str) -> bool:
        """Whether ``token`` can follow ``before`` (empty: can start a text) in an encoding."""
        key = before, token
        fits = self.compatible.get(key)
        if fits is None:
            right, left, score = self.edge(before, 1), self.edge(token, 0), self.scores.get
            fits = bool(left) and not any(
                (s := score(a + b)) is not None and s > a_gone and s >= b_gone for a, a_gone in right if a for b, b_gone in left
            )
            if len(self.compatible) < CACHED_PAIRS:
                self.compatible[key] = fits
        return fits

    def encode_chunk(self, text: str) -> array:
        """Ids of a text without borders."""
        last = [""] + list(text)  # the last token of each prefix; a character without a piece stands for itself
        compatible, found_at = self.compatible, -1
        for at, (token, length) in self.automaton.iter(text):
            if at == found_at:
                continue
            pair = last[at + 1 - length], token
            fits = compatible.get(pair)
            if fits or fits is None and self.fits(*pair):
                last[at + 1], found_at = token, at
        ids, end = array("i"), len(text)
        while end:
            token = last[end]
            end -= len(token)
            if token in self.ids:
                ids.append(self.ids[token])
            else:
                ids.extend(self.bytes[b] for b in reversed(token.encode()))
        ids.reverse()
        return ids

    def encode(self, text: str | None) -> array:
        """Ids of a text; none for an empty or null one."""
        ids, known = array("i"), self.known
        if text:
            for chunk in self.chunk.findall(SPACE + text.replace(" ", SPACE)):
                found = known.get(chunk)
                if found is None:
                    found = self.encode_chunk(chunk).tobytes()
                    if len(known) < CACHED_CHUNKS and len(chunk) < 100:
                        known[chunk] = found
                ids.frombytes(found)
        return ids

    def decode(self, ids: array) -> str:
        return self.processor.decode(ids.tolist())


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs (doc_id, text)``.

    ``ids`` has no begin or end id; ``decoded`` is the text that the ids give
    back.  A null or empty text has no ids and decodes to an empty text.
    Repeated rows stay repeated.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceEncoder(model)  # for this task alone: Spark keeps the process, and would keep its memory
        for part in slices(batches):
            ends, values, decoded = array("i", [0]), array("i"), []
            for text in part["text"]:
                ids = own.encode(text.as_py())
                values += ids
                ends.append(len(values))
                decoded.append(own.decode(ids))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, "doc_id long, ids array<int>, decoded string")


def default_model() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded texts for the ``documents`` table."""
    encoded = encode_texts(read_table(spark, folder, "documents"), model_file or default_model())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
