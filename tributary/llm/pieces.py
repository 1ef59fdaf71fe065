"""SentencePiece byte-pair encoding and decoding of whole documents.

Byte-pair encoding joins the best-ranked adjacent pieces again and again.  The
same result is found here without joining from single characters: an
Aho-Corasick automaton lists the vocabulary pieces that start at each position,
the longest is tried first, and a piece is accepted after its left neighbour
only if joining the two pieces' characters from scratch gives exactly these two
pieces again.  Where nothing fits, the last piece is taken back and its end is
marked in a bitfield, so no position is tried in vain twice.  The running time
stays in proportion to the text even for words of many thousand characters.

No piece of the vocabulary continues past a space, so texts are encoded word by
word.  The different words of many texts take their steps together, as arrays;
words of unusual length or with several spaces go one by one and are remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tributary.llm.texts import map_texts, read_table

SPACE = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words encoded one by one that a worker process remembers, 190 MB at most; fewer only cost time.
REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 64
#: Characters of the texts that are encoded together; more only take memory.
CHARS_TOGETHER = 1_000_000
#: Pairs of pieces that a worker process remembers, about 40 MB; to try one again costs far more than to encode a known word.
REMEMBERED_PAIRS = 200_000
LONGEST_PIECE = 64
LAST_LATIN = "\u024f"  # last letter of the Latin blocks that alphabets of living languages use
NO_PIECE = float("-inf")  # score of a pair that is not in the vocabulary
CODE_BITS = 21  # bits of a Unicode code point
PAIR_BITS = 20  # bits of a place in the table of pairs


def _ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of many ranges, one after the other."""
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class PieceEncoder:
    """Encoder and decoder for one SentencePiece model of merge type with byte fallback.

    The model must leave text as it is, put a space before it and keep repeated spaces.
    """

    def __init__(self, model: bytes, remembered: int = REMEMBERED_WORDS):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end_id = library.eos_id()
        self.byte_ids = [library.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        for i in range(library.get_piece_size()):
            if not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i) or library.is_byte(i)):
                piece = library.id_to_piece(i)
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
        self.by_id = {i: piece.replace(SPACE, " ") for piece, i in self.ids.items()}
        self.byte_of = {i: value for value, i in enumerate(self.byte_ids)}
        longest = max(map(len, self.ids))
        if longest > LONGEST_PIECE:
            raise ValueError(f"a piece has {longest} characters")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if SPACE * 2 not in piece:
                self.automaton.add_word(piece, piece)
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} continues past a space")
        self.automaton.make_automaton()
        self.shorter = {piece: self._prefix(piece[:-1]) for piece in self.ids}
        self.neighbours = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.fits = lru_cache(REMEMBERED_PAIRS)(self._fits)
        self.word = lru_cache(remembered)(self._word)
        self._index(library.get_piece_size())

    def _index(self, size: int) -> None:
        """The vocabulary as arrays by id; ``size`` stands for a character outside it, and -1 for no piece at all."""
        self.unknown = size
        pieces = {i: piece for piece, i in self.ids.items()}
        self.pieces_by_id = [pieces.get(i, "") for i in range(size + 1)]
        self.lengths, self.next_shorter = np.zeros(size + 2, dtype=np.int64), np.full(size + 2, -1)
        self.lengths[size] = 1
        nodes, steps, longest = {"": 0}, [], [size]
        for piece, i in self.ids.items():
            self.lengths[i], self.next_shorter[i] = len(piece), self.ids.get(self.shorter[piece], -1)
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    steps.append(nodes[piece[: end - 1]] << CODE_BITS | ord(piece[end - 1]))
                    nodes[piece[:end]] = len(nodes)
        for start in list(nodes)[1:]:
            longest.append(self.ids.get(start, longest[nodes[start[:-1]]]))
        order = np.argsort(steps)
        self.steps, self.step_to = np.append(np.array(steps)[order], np.iinfo(np.int64).max), np.append(order + 1, 0)
        self.longest = np.array(longest)
        self.pairs = np.full(1 << PAIR_BITS, -1)
        self.decimals = [str(i) for i in range(size)]
        encoded = [bytes([self.byte_of[i]]) if i in self.byte_of else self.by_id.get(i, "").encode() for i in range(size)]
        self.bytes, self.byte_sizes = np.frombuffer(b"".join(encoded), dtype=np.uint8), np.array([len(x) for x in encoded])
        self.byte_starts = np.cumsum(self.byte_sizes) - self.byte_sizes

    def join(self, pieces: list[str]) -> list[str]:
        """Join the adjacent pair with the best score, the leftmost of equals, until none is in the vocabulary."""
        pieces, score = list(pieces), self.scores.get
        scores = [score(a + b, NO_PIECE) for a, b in zip(pieces, pieces[1:])]
        while scores and (best := max(scores)) != NO_PIECE:
            i = scores.index(best)
            joined = pieces[i] + pieces[i + 1]
            pieces[i : i + 2] = [joined]
            del scores[i]
            if i < len(scores):
                scores[i] = score(joined + pieces[i + 1], NO_PIECE)
            if i:
                scores[i - 1] = score(pieces[i - 1] + joined, NO_PIECE)
        return pieces

    def _fits(self, left: str, right: str) -> bool:
        return self.join(list(left + right)) == ([left, right] if left else [right])

    def _prefix(self, text: str) -> str:
        """Longest piece that the text starts with, or "" if there is none."""
        while text and text not in self.ids:
            text = text[:-1]
        return text

    def _known(self, text: str) -> list[str]:
        """Pieces of a text without repeated spaces; a character outside the vocabulary stands alone."""
        ids, fits, shorter, reach = self.ids, self.fits, self.shorter, self.automaton.longest_prefix
        length = len(text)
        failed = bytearray(length // 8 + 1)
        found: list[str] = []
        at, left = 0, ""
        piece = self._prefix(text[: reach(text[:LONGEST_PIECE])]) or text[0]
        while True:
            while piece:
                end = at + len(piece)
                if (piece not in ids or fits(left, piece)) and not failed[end >> 3] >> (end & 7) & 1:
                    break
                piece = shorter.get(piece, "")
            if piece:
                found.append(piece)
                if end == length:
                    return found
                at, left = end, piece if piece in ids else ""
                ahead = text[at : at + LONGEST_PIECE]
                piece = self._prefix(ahead[: reach(ahead)]) or text[at]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                taken = found.pop()
                at -= len(taken)
                left = found[-1] if found and found[-1] in ids else ""
                piece = shorter.get(taken, "")

    def pieces(self, word: str) -> list[str]:
        """Pieces of a run of spaces and the word after it."""
        bare = word.lstrip(SPACE)
        spaces = len(word) - len(bare)
        if not bare:
            return self.join([SPACE] * spaces)
        found = self._known(SPACE + bare if spaces else bare)
        if spaces > 1:
            own = found[0] == SPACE  # the word's own space is free to join the run before it
            found = self.join([SPACE] * (spaces - 1 + own)) + found[own:]
        return found

    def _word(self, word: str) -> tuple[str, int, str]:
        """Ids as text, their number, and what they decode to.

        Two characters that are neighbours in no piece part a word in two that
        are encoded on their own, so a word with a comma is mostly looked up.
        """
        neighbours, rest = self.neighbours, word[1:]
        plain = rest.isalpha() and max(rest) <= LAST_LATIN  # such words hardly ever part, and to look for it takes time
        cuts = [] if plain else [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in neighbours]
        if cuts:
            parts = [self.word(word[i:j]) for i, j in zip([0, *cuts], [*cuts, len(word)])]
            ids_of, counts, texts = zip(*parts)
            return " ".join(ids_of), sum(counts), "".join(texts)
        ids: list[int] = []
        for piece in self.pieces(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.byte_ids[b] for b in piece.encode()]
        return " ".join(map(str, ids)), len(ids), self.decode_ids(ids)

    def decode_ids(self, ids: list[int]) -> str:
        """Text of ids from the middle of a text; byte pieces join to characters."""
        by_id, byte_of = self.by_id, self.byte_of
        if byte_of.keys().isdisjoint(ids):
            return "".join([by_id.get(i, "") for i in ids])
        out, waiting = [], bytearray()
        for i in [*ids, self.end_id]:
            if i in byte_of:
                waiting.append(byte_of[i])
                continue
            out.append(waiting.decode("utf-8", "replace"))
            waiting.clear()
            out.append(by_id.get(i, ""))
        return "".join(out)

    def _longest_at(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Longest piece that starts at each place."""
        node, going = np.zeros(len(at), dtype=np.int64), np.arange(len(at))
        while len(going):
            step = node[going] << CODE_BITS | codes[at]
            found = np.searchsorted(self.steps, step)
            known = self.steps[found] == step
            going, at = going[known], at[known] + 1
            node[going] = self.step_to[found[known]]
        return self.longest[node]

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_fits`` for many pairs; a table keeps the last answer of each of its places."""
        pair = left * (self.unknown + 1) + right
        place = (pair * 0x9E3779B1 >> 12) & ((1 << PAIR_BITS) - 1)
        kept = self.pairs[place]
        new = np.flatnonzero(kept >> 1 != pair)
        if len(new):
            asked, first, same = np.unique(pair[new], return_index=True, return_inverse=True)
            names = self.pieces_by_id
            answers = [self._fits(names[a], names[b]) for a, b in zip(left[new[first]].tolist(), right[new[first]].tolist())]
            kept[new] = (asked << 1 | np.array(answers))[same]
            self.pairs[place[new]] = kept[new]
        return (kept & 1).astype(bool)

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that start with their only space, one after the other, and the number of each word's ids.

        All words take a step at a time: accept a piece, try a shorter one or take the last one back.
        """
        space = ord(SPACE)
        codes = np.frombuffer(("".join(words) + SPACE).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        ended = np.full(len(codes), -1)  # the piece that ends before each place
        failed = np.zeros(len(codes), dtype=bool)
        starts = np.flatnonzero(codes == space)
        at = starts[:-1]
        piece = self._longest_at(codes, at)
        while len(at):
            end = at + self.lengths[piece]
            good = (piece >= 0) & ~failed[end]
            asked = np.flatnonzero(good & (piece != self.unknown))
            left = np.where(codes[at[asked]] == space, self.unknown, ended[at[asked]])
            good[asked] = self._fit(left, piece[asked])
            ended[end[good]] = piece[good]

            piece = np.where(good, piece, self.next_shorter[piece])
            back = np.flatnonzero(piece < 0)
            failed[at[back]] = True
            taken = ended[at[back]]
            ended[at[back]] = -1
            at = np.where(good, end, at)
            at[back] -= self.lengths[taken]
            piece[back] = self.next_shorter[taken]

            going = ~good | (codes[at] != space)
            at, piece, good = at[going], piece[going], good[going]
            piece[good] = self._longest_at(codes, at[good])
        ends = np.flatnonzero(ended >= 0)
        ids = ended[ends]
        alone = codes[ends - 1]
        sizes = np.where(ids == self.unknown, 1 + (alone > 0x7F) + (alone > 0x7FF) + (alone > 0xFFFF), 1)
        outside = alone[ids == self.unknown].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        ids = np.repeat(ids, sizes)
        ids[ids == self.unknown] = np.array(self.byte_ids)[np.frombuffer(outside, dtype=np.uint8)]
        before = np.append(0, np.cumsum(sizes))[np.searchsorted(ends, starts, side="right")]
        return ids, np.diff(before)

    def encode_all(self, texts: Sequence[str]) -> list[tuple[np.ndarray, str]]:
        """Ids of each whole text with the end id, and the decoded text."""
        words = [[*WORD.findall(SPACE + text.replace(" ", SPACE)), ""] if text else [""] for text in texts]
        different = set(chain.from_iterable(words))
        usual = [w for w in different if 1 < len(w) <= REMEMBERED_LENGTH and w[1] != SPACE]
        others = list(different.difference(usual, [""]))
        remembered, long = self.word, self._word
        ids, sizes = self._encode_words(usual)
        own = [np.array((remembered(w) if len(w) <= REMEMBERED_LENGTH else long(w))[0].split(), dtype=np.int64) for w in others]
        ids = np.concatenate([ids, *own, [self.end_id]])
        sizes = np.concatenate([sizes, [len(x) for x in own], [1]]).astype(np.int64)

        places = dict(zip([*usual, *others, ""], range(len(sizes))))
        order = np.fromiter(map(places.__getitem__, chain.from_iterable(words)), dtype=np.int64)
        ids = _ranges(ids, (np.cumsum(sizes) - sizes)[order], sizes[order])
        ends = np.cumsum(sizes[order])[np.cumsum([len(x) for x in words]) - 1].tolist()
        decoded = _ranges(self.bytes, self.byte_starts[ids], self.byte_sizes[ids]).tobytes()
        byte_ends = np.cumsum(self.byte_sizes[ids])[np.array(ends) - 1].tolist()
        return [
            (ids[start:end], decoded[first:last].decode("utf-8", "replace")[1:])
            for start, end, first, last in zip([0, *ends], ends, [0, *byte_ends], byte_ends)
        ]

    def encode(self, text: str) -> tuple[str, int, str]:
        """Ids of a whole text with the end id, as decimal text; their number; the decoded text."""
        ids, decoded = self.encode_all([text])[0]
        return self.as_text(ids), len(ids), decoded

    def as_text(self, ids: np.ndarray) -> str:
        """Decimal ids joined by one space."""
        return " ".join(map(self.decimals.__getitem__, ids.tolist()))


@lru_cache(1)
def encoder_of(model: bytes, remembered: int) -> PieceEncoder:
    """The encoder that a worker process builds once and keeps, with the words it remembers, for its later tasks."""
    return PieceEncoder(model, remembered)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(
    documents: DataFrame,
    model_file: str | None = None,
    outputs: str = "digests",
    keep: tuple[str, ...] = ("doc_id",),
    remembered: int = REMEMBERED_WORDS,
) -> DataFrame:
    """Encode the whole text of every document and decode it again.

    ``outputs`` is "digests" (``n_tokens``, ``ids_sha256``, ``decoded_sha256``)
    or "ids" (``n_tokens``, ``ids``, ``decoded``).  A missing text counts as
    empty and gives the end id alone.  Repeated rows stay repeated; columns
    beyond ``keep`` are left out.  The model file is read by the caller and sent
    to the tasks, which need no access to it.  Worker processes keep up to ``remembered`` of the words
    that are encoded one by one after their tasks, so a job with further stages may want fewer.
    """
    with open(model_file or default_model(), "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def digests() -> Callable[[list[str]], list[tuple]]:
        encoder = encoder_of(model.value, remembered)

        def of_texts(texts: list[str]) -> list[tuple]:
            return [
                (len(ids), hashlib.sha256(encoder.as_text(ids).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                for ids, decoded in encoder.encode_all(texts)
            ]

        return of_texts

    def whole() -> Callable[[list[str]], list[tuple]]:
        encoder = encoder_of(model.value, remembered)
        return lambda texts: [(len(ids), ids, decoded) for ids, decoded in encoder.encode_all(texts)]

    if outputs == "digests":
        kinds = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
        return map_texts(documents, digests, kinds, keep, chars_together=CHARS_TOGETHER)
    kinds = [("n_tokens", pa.int64()), ("ids", pa.list_(pa.int64())), ("decoded", pa.string())]
    return map_texts(documents, whole, kinds, keep, chars_together=CHARS_TOGETHER)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return encode_documents(read_table(spark, folder, "documents"))
