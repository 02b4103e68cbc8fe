"""Merge-based sentence pieces by a table of each prefix's last piece.

Merging the best-scored neighbours again and again gives every prefix of a text one last
piece, and two pieces stand side by side in the result exactly if they do so when merged
alone. So one pass over an automaton's matches fills the table: among the pieces that end
at a position, the one compatible with the last piece of the prefix before it is that
position's last piece. The ids are then read from the end backwards.

Models with user-defined or unused pieces, or with a normalisation table, are refused.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from quiverlake.llm.words import text_chunks

SPACE = "▁"
#: Entries of a worker's memory of words and of piece pairs; a full memory starts anew.
MEMORY = 400_000


class PieceEncoder(dict):
    """Encodes and decodes texts; itself the memory of encoded words (int32 ids as bytes)."""

    def __init__(self, model: bytes):
        super().__init__()
        source = SentencePieceProcessor(model_proto=model)
        self.ids, self.scores, self.bytes = {}, {}, {}
        self.outputs = []
        for k in range(source.piece_size()):
            piece = source.id_to_piece(k)
            if source.is_byte(k):
                self.bytes[int(piece[3:-1], 16)] = k
                self.outputs.append(bytes([int(piece[3:-1], 16)]))
            elif source.is_control(k) or source.is_unknown(k):
                self.outputs.append(b"" if source.is_control(k) else " ⁇ ".encode())
            elif source.is_unused(k):
                raise ValueError("models with unused pieces are not supported")
            else:
                self.ids[piece] = k
                self.scores[piece] = source.get_score(k)
                self.outputs.append(piece.replace(SPACE, " ").encode())
        if len(self.bytes) < 256 or source.encode("ﬁ  x", out_type=str)[-3:] == source.encode("fi x", out_type=str)[-3:]:
            raise ValueError("only models with byte pieces and without normalisation are supported")
        joined = [p for p in self.ids if len(p) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) or "\n" in p for p in joined):
            self.words = re.compile("(?s).+")
        else:  # no piece spans these cuts
            self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.histories: dict[str, tuple] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def history(self, piece: str) -> tuple[list[float], list[str], list[str], bool]:
        """How merging builds a piece by itself: scores in turn, the first and last part after
        each merge, and whether one part is left."""
        if found := self.histories.get(piece):
            return found
        parts, scores, firsts, lasts = list(piece), [], [piece[0]], [piece[-1]]
        while True:
            best = max(((s, -k) for k in range(len(parts) - 1) if (s := self.scores.get(parts[k] + parts[k + 1])) is not None), default=None)
            if best is None:
                break
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            scores.append(best[0])
            firsts.append(parts[0])
            lasts.append(parts[-1])
        self.histories[piece] = found = (scores, firsts, lasts, len(parts) == 1)
        return found

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with just these two pieces."""
        one, _, lasts, whole = self.history(left)
        two, firsts, _, other = self.history(right)
        i = j = 0
        while whole and other:
            across = self.scores.get(lasts[i] + firsts[j])
            a = one[i] if i < len(one) else None
            b = two[j] if j < len(two) else None
            if across is not None and (a is None or across > a) and (b is None or across >= b):
                return False
            if a is None and b is None:
                return True
            if b is None or a is not None and a >= b:
                i += 1
            else:
                j += 1
        return False

    def __missing__(self, word: str) -> bytes:
        last = list(word)  # a character that no piece covers stands alone
        done, known_pair = -1, self.pairs.get
        for end, piece in self.automaton.iter(word):
            if end == done:  # only one piece fits
                continue
            start = end - len(piece)
            if start < 0:
                if self.history(piece)[3]:
                    last[end] = piece
                    done = end
                continue
            pair = last[start], piece
            fits = known_pair(pair)
            if fits is None:
                if len(self.pairs) >= MEMORY:
                    self.pairs.clear()
                self.pairs[pair] = fits = self.compatible(*pair)
            if fits:
                last[end] = piece
                done = end
        ids, end = array("i"), len(word) - 1
        while end >= 0:
            piece = last[end]
            if (known := self.ids.get(piece)) is None:
                ids.extend(self.bytes[b] for b in reversed(piece.encode("utf-8", "surrogatepass")))
            else:
                ids.append(known)
            end -= len(piece)
        found = ids[::-1].tobytes()
        if len(self) >= MEMORY:
            self.clear()
        if len(word) < 100:
            self[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, without begin or end ids."""
        words = self.words.findall((SPACE + text).replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        text = b"".join(map(self.outputs.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The process's encoder for a model file's content."""
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode whole texts and decode them again.

    ``model`` is the content of a sentence-piece model file. Returns ``doc_id, ids, decoded``,
    one row per row of ``docs``. A null or empty text has no ids and decodes to an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for batch, texts in text_chunks(batches):
            ids = [pieces.encode(t) for t in texts]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                    pa.array([pieces.decode(x) for x in ids], pa.string()),
                ],
                ["doc_id", "ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")
