"""Exact SentencePiece encoding of merge-type (BPE) models, and decoding.

Merging a text pair by pair is slow and its result depends on the whole word.
But it is the only split into pieces in which every two neighbours, merged anew
from their characters, come out as the same two pieces. So a word is encoded by
walking over it: an Aho-Corasick automaton gives the longest piece at each
position, the piece must fit the one before it, and where no piece fits, the
walk backs up and marks the position as failed, so that no position is tried
twice from the same side.

Words repeat, so each task remembers the ids of those it has met.

Defined cases: a NULL text counts as empty; an empty text has the end id alone;
characters without a piece become byte pieces.
"""

from __future__ import annotations

from array import array
import os

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

SPACE = "▁"
#: Words whose ids a task remembers before it lets go of those not met lately; long words count as several.
REMEMBERED_WORDS = 500_000


NONE = -1


class _Characters(dict):
    """Ids of single characters. One without a piece gets a new id when it is first met, and is spelt in byte pieces."""

    def __init__(self, encoder: PieceEncoder, known: dict[str, int]):
        super().__init__(known)
        self.encoder = encoder
        self.spelt: dict[int, list[int]] = {}

    def __missing__(self, character: str) -> int:
        new = self[character] = len(self.encoder.texts)
        self.encoder.texts.append(character)
        self.encoder.lengths.append(1)
        self.encoder.shorter.append(NONE)
        self.spelt[new] = [self.encoder.bytes[b] for b in character.encode()]
        return new


class PieceEncoder:
    """Ids of texts under one model; exactly the library's, which also normalises and decodes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = self.library.eos_id()
        runs = [p for p in self.ids if not p.strip(SPACE)]
        self.longest_run = max(map(len, runs), default=1)
        words = [p for p in self.ids if p.strip(SPACE)]
        rarest = min((self.scores[p] for p in words if len(p) > 1), default=0.0)
        if any(SPACE in p[1:] or "\n" in p for p in words) or any(self.scores[p] >= rarest for p in runs if len(p) > 1):
            raise ValueError("only models whose pieces stay within words and lines, with runs of spaces merged last, can be encoded word by word")
        halves: dict[str, tuple[str, str]] = {}
        reached = [piece for piece in words if len(piece) > 1 and self.merge(piece, halves) == [piece]]
        #: By id: the text, its length, what the last merge joined, and the next shorter piece with which it begins.
        self.texts = [self.library.id_to_piece(i) for i in range(size)]
        self.lengths = [len(text) for text in self.texts]
        self.halves, self.shorter = halves, [NONE] * size
        self.characters = _Characters(self, {piece: i for piece, i in self.ids.items() if len(piece) == 1})
        self.pieces = ahocorasick.Automaton()
        starts = set(reached)
        for piece in reached:
            self.pieces.add_word(piece, self.ids[piece])
            begin = next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in starts), None)
            self.shorter[self.ids[piece]] = self.ids[begin] if begin else self.characters[piece[0]]
        self.pieces.make_automaton()
        #: Characters that stand side by side in some piece; between any others a word can be cut.
        self.adjacent = {piece[i : i + 2] for piece in reached for i in range(len(piece) - 1)}
        self.fitting: dict[int, bool] = {}
        self.remembered: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.room = REMEMBERED_WORDS

    def merge(self, text: str, halves: dict[str, tuple[str, str]] | None = None) -> list[str]:
        """Merge characters pair by pair, best score first, then leftmost; for short texts.

        If the text becomes one piece, ``halves`` gets what the last merge joined.
        """
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            found = [scores.get(a + b, -float("inf")) for a, b in zip(parts, parts[1:])]
            best = max(found)
            if best == -float("inf"):
                break
            at = found.index(best)
            if len(parts) == 2 and halves is not None:
                halves[text] = parts[0], parts[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, first: int, second: int) -> bool:
        """True if merging both pieces' characters anew gives the two pieces again.

        Undoes the merges beside the seam, latest first: what meets at the seam must not have merged before them.
        """
        left, right = self.texts[first], self.texts[second]
        scores, halves = self.scores, self.halves
        fit = left + right not in scores
        while fit and (len(left) > 1 or len(right) > 1):
            if len(right) == 1 or (len(left) > 1 and scores[left] < scores[right]):
                undone, left = scores[left], halves[left][1]
                across = scores.get(left + right)
                fit = across is None or across <= undone  # of equal scores, the leftmost merges first
            else:
                undone, right = scores[right], halves[right][0]
                across = scores.get(left + right)
                fit = across is None or across < undone
        if len(self.fitting) > 2 * REMEMBERED_WORDS:
            self.fitting.clear()
        self.fitting[first << 32 | second] = fit
        return fit

    def split(self, word: str) -> list[int]:
        """The pieces of a word by id; characters without a piece have ids beyond the model's."""
        lengths, shorter, fitting = self.lengths, self.shorter, self.fitting
        longest = list(map(self.characters.__getitem__, word))
        for last, piece in self.pieces.iter(word):
            longest[last - lengths[piece] + 1] = piece  # matches of one start come in order of length
        end = len(word)
        failed = bytearray(end + 1)
        found: list[int] = []
        at, piece = 0, longest[0]
        before = NONE
        while True:
            while piece != NONE:
                if not failed[at + lengths[piece]]:
                    if before == NONE:
                        break
                    fit = fitting.get(before << 32 | piece)
                    if fit or (fit is None and self.fits(before, piece)):
                        break
                piece = shorter[piece]
            if piece == NONE:
                failed[at] = 1
                piece = found.pop()
                at -= lengths[piece]
                before = found[-1] if found else NONE
            else:
                found.append(piece)
                at += lengths[piece]
                if at == end:
                    return found
                before, piece = piece, longest[at]

    def word_ids(self, segment: str) -> bytes:
        """Ids, as 32-bit integers, of what follows a space, or of a line break and what follows it."""
        found = self.split(segment if segment[:1] == "\n" else SPACE + segment)
        if max(found) >= len(self.shorter) - len(self.characters.spelt):
            spelt = self.characters.spelt
            found = [i for piece in found for i in spelt.get(piece, (piece,))]
        return array("i", found).tobytes()

    def character_ids(self, character: str) -> bytes:
        piece = self.characters[character]
        return array("i", self.characters.spelt.get(piece, (piece,))).tobytes()

    def learn(self, segments: list[str]) -> dict[str, bytes]:
        """The ids of at least these segments. Those met lately are kept; the rest goes when there is no room."""
        if self.room < 0:
            self.earlier, self.remembered, self.room = self.remembered, {}, REMEMBERED_WORDS
        known, earlier, adjacent = self.remembered, self.earlier, self.adjacent
        for segment in set(segments).difference(known):
            ids = earlier.get(segment)
            if ids is None:
                stem, mark = segment[:-1], segment[-1:]
                if len(stem) > 1 and segment[-2:] not in adjacent:  # mostly a word and its full stop or comma
                    ids = known.get(stem) or earlier.get(stem)
                    if ids is None:
                        ids = known[stem] = self.word_ids(stem)
                        self.room -= 1 + len(stem) // 48
                    ids += self.character_ids(mark)
                else:
                    ids = self.word_ids(segment)
            known[segment] = ids
            self.room -= 1 + len(segment) // 48
        return known

    def run_ids(self, length: int) -> bytes:
        """Ids of a run of spaces. The longest run piece merges with nothing more, so it repeats in long runs."""
        whole = max(0, length // self.longest_run - 1)
        rest = self.merge(SPACE * (length - whole * self.longest_run))
        return array("i", [self.ids[SPACE * self.longest_run]] * whole + [self.ids[p] for p in rest]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """All ids of a text and the end id, as 32-bit integers."""
        end = array("i", [self.end]).tobytes()
        if not text:
            return end
        # Each segment begins with the space before it, or with a line break, which joins no piece.
        head, *segments = self.library.normalize(text).replace("\n", SPACE + "\n").split(SPACE)
        if head:
            raise ValueError("only models that put a space before the text can be encoded")
        known = self.learn(segments)
        if "" not in segments:
            return b"".join(map(known.__getitem__, segments)) + end
        found, run, alone = [], 0, array("i", [self.ids[SPACE]]).tobytes()
        for segment in segments:
            ids = known[segment]
            if segment[:1] != "\n" and ids.startswith(alone):  # a space that joins no word joins the spaces before it
                run, ids = run + 1, ids[4:]
            if ids and run:
                found.append(self.run_ids(run))
                run = 0
            found.append(ids)
        return b"".join(found) + (self.run_ids(run) if run else b"") + end


class PieceCodec:
    """Columns of ids from texts and back, for the model in a file that the driver reads."""

    def __init__(self, spark: SparkSession, model_path: str):
        with open(model_path, "rb") as file:
            self.model = spark.sparkContext.broadcast(_Shared(file.read()))  # the model file: a vocabulary, fixed in size

    def encode(self, text: Column) -> Column:
        model = self.model

        @F.arrow_udf(ArrayType(IntegerType(), False))
        def encoded(texts: pa.Array) -> pa.Array:
            return _id_lists([model.value.encoder.encode(t.as_py()) for t in texts])

        return encoded(text)

    def round_trip(self, text: Column) -> Column:
        """The text's ``ids`` and what they decode to, so that neither is worked out twice."""
        model = self.model

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def both(texts: pa.Array) -> pa.Array:
            encoder = model.value.encoder
            encoded = [encoder.encode(t.as_py()) for t in texts]
            decoded = [encoder.library.decode(memoryview(ids).cast("i").tolist()) for ids in encoded]
            return pa.StructArray.from_arrays([_id_lists(encoded), pa.array(decoded, pa.string())], ["ids", "decoded"])

        return both(text)

    def count(self, text: Column) -> Column:
        """How many ids the text has, the end id included."""
        model = self.model

        @F.arrow_udf(IntegerType())
        def counted(texts: pa.Array) -> pa.Array:
            return pa.array([len(model.value.encoder.encode(t.as_py())) // 4 for t in texts], pa.int32())

        return counted(text)

    def decode(self, ids: Column) -> Column:
        """The library's text of a list of ids; NULL for NULL."""
        model = self.model

        @F.arrow_udf(StringType())
        def decoded(lists: pa.Array) -> pa.Array:
            library = model.value.encoder.library
            return pa.array([None if not x.is_valid else library.decode(x.values.to_numpy(zero_copy_only=False).tolist()) for x in lists], pa.string())

        return decoded(ids)


class _Shared:
    """The model's bytes; a task's first use makes the encoder, which its Python worker keeps."""

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @property
    def encoder(self) -> PieceEncoder:
        if "made" not in self.__dict__:
            self.made = PieceEncoder(self.model)
        return self.made


def _id_lists(encoded: list[bytes]) -> pa.Array:
    ends = array("i", [0])
    for ids in encoded:
        ends.append(ends[-1] + len(ids) // 4)
    joined = pa.py_buffer(b"".join(encoded))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), ends[-1], [None, joined]))


def model_file(folder: str | None = None) -> str:
    """The merge-type model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: its number of ids, and digests of the ids and of the decoded text."""
    codec = PieceCodec(spark, model_file())
    found = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", codec.round_trip(F.col("text")).alias("found"))
    return found.select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's id, source and piece ids, ready to be packed for training."""
    return docs.select("doc_id", "source", PieceCodec(spark, model_file()).encode(F.col("text")).alias("ids"))
