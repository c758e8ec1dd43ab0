"""Encoding with a SentencePiece model, keeping for every piece the bytes of the original text it stands for.

A text is first normalised: at each position the longest entry of the
model's compiled character map is replaced, and every byte written remembers
where it came from. Pieces are looked up on the normalised text, stretch by
stretch between white space, and their ends are projected back.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
CUT = "\0"
CACHED_STRINGS = 50_000
BATCH_BYTES = 1 << 19


class CharacterMap:
    """The replacements that a model's normaliser compiled: a trie of byte strings in one integer array."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[bytes, int]:
        """(replacement, bytes replaced) of the longest entry that begins at ``at``; without one, the character there."""
        units, best = self.units, None
        node = _child(units[0]) if units else 0
        for end in range(at, len(text) if units else at):
            node ^= text[end]
            unit = units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= _child(unit)
            if unit >> 8 & 1:
                best = units[node] & 0x7FFFFFFF, end + 1 - at
        if best:
            return self.replacements[best[0] : self.replacements.index(0, best[0])], best[1]
        lead = text[at]
        size = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return text[at : at + size], size


def _child(unit: int) -> int:
    return unit >> 10 << ((unit & 0x200) >> 6)


def _stretches(names: list[str]) -> re.Pattern:
    """Stretches of text that no piece crosses, so that each can be encoded by itself.

    White space goes with what follows it. Words and marks are parted; a
    character that some piece joins to a mark counts as a mark.
    """
    marks, size = {"_"}, 0
    while size < len(marks):
        size, word = len(marks), rf"[^\W{re.escape(''.join(sorted(marks)))}]"
        joint = re.compile(rf"({word})(?!{word}|{SPACE}|$)|(?<!{word})(?<!{SPACE})(?<!^)({word})", re.DOTALL)
        marks |= {mark for name in names for found in joint.findall(name) for mark in found if mark}
    return re.compile(rf"{SPACE}*{word}+|{SPACE}*(?:(?!{word})[^{SPACE}])+|{SPACE}+", re.DOTALL)


class Seen:
    """What was last found for strings, up to about twice CACHED_STRINGS of them.

    It doesn't refer to its owner, so both are freed as soon as a task ends.
    """

    def __init__(self):
        self.known, self.older = {}, {}

    def look_up(self, strings: set[str], find: Callable[[list[str]], Iterable[bytes]]) -> dict[str, bytes]:
        """A mapping that holds all of ``strings``; ``find`` handles those not seen lately together."""
        if len(self.known) > CACHED_STRINGS:
            self.known, self.older = {}, self.known
        new = strings.difference(self.known)
        seen = new.intersection(self.older)
        self.known.update(zip(seen, map(self.older.__getitem__, seen)))
        new = list(new - seen)
        self.known.update(zip(new, find(new)))
        return self.known


class PieceCodec:
    """Encoder and decoder for one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [p.piece for p in proto.pieces]
        self.sizes = np.array([1 if self.whole.is_byte(i) else len(name.encode()) for i, name in enumerate(names)])
        plain = [n for i, n in enumerate(names) if not (self.whole.is_byte(i) or self.whole.is_control(i) or self.whole.is_unknown(i))]
        self.apart = proto.trainer_spec.byte_fallback and not any(re.search(f"[^{SPACE}]{SPACE}", name) for name in plain)
        self.stretch = _stretches(plain) if self.apart else re.compile(".+", re.DOTALL)
        spoken = [name.replace(SPACE, " ").encode() for name in names]
        for i in range(len(names)):
            if not self.whole.is_unused(i) and (self.whole.is_byte(i) or self.whole.is_control(i) or self.whole.is_unknown(i)):
                spoken[i] = bytes([int(names[i][3:5], 16)]) if self.whole.is_byte(i) else b"" if self.whole.is_control(i) else proto.trainer_spec.unk_surface.encode()
        self.spoken = np.frombuffer(b"".join(spoken), np.uint8)
        self.spoken_ends = np.cumsum([0, *map(len, spoken)])
        spec.Clear()
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces = "identity", False, False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.stretches, self.words = Seen(), Seen()

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the byte offset in ``text`` it comes from."""
        source = text.encode()
        if self.map.units or self.squeeze:
            return self._normalise_mapped(source)
        if not source:
            return "", np.zeros(1, np.int64)
        wide = np.where(np.frombuffer(source, np.uint8) == 32, 3, 1)
        origin = np.append(np.repeat(np.arange(len(source)), wide), len(source))
        if self.prefix:
            origin = np.concatenate([np.zeros(3, np.int64), origin])
        return SPACE * self.prefix + text.replace(" ", SPACE), origin

    def _normalise_mapped(self, source: bytes) -> tuple[str, np.ndarray]:
        written, origin, at = bytearray(), [], 0
        if self.prefix:
            written += b" "
            origin.append(0)
        while at < len(source):
            new, size = self.map.longest(source, at)
            for byte in new:
                if not (self.squeeze and byte == 32 and (not written or written[-1] == 32)):
                    written.append(byte)
                    origin.append(at)
            at += size
        while self.squeeze and written.endswith(b" "):
            written.pop()
            origin.pop()
        wide = np.where(np.frombuffer(bytes(written), np.uint8) == 32, 3, 1)
        if not written:
            return "", np.zeros(1, np.int64)
        return written.decode().replace(" ", SPACE), np.append(np.repeat(np.array(origin), wide), len(source))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, ends) of each text: piece k stands for the bytes from ends[k - 1], or 0, to ends[k].

        Pieces that spell one replaced character all end where it began, but for the last.
        """
        normal = [self.normalise(text) for text in texts]
        words = [self._words(text) for text, _ in normal]
        known, found = self.words.look_up(set().union(*words), self._encode_words), []
        for own, (_, origin) in zip(words, normal):
            ids = np.frombuffer(b"".join([known[w] for w in own]), np.int32)
            found.append((ids, origin[np.minimum(np.cumsum(self.sizes[ids]), len(origin) - 1)]))
        return found

    def _words(self, normal: str) -> list[str]:
        """The normalised text cut before white space, where pieces allow that."""
        return normal.replace(SPACE, CUT + SPACE).split(CUT) if self.apart and CUT not in normal and SPACE * 2 not in normal else [normal]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        parts = [self.stretch.findall(word) for word in words]
        known = self.stretches.look_up(set().union(*parts), self._encode_stretches)
        return [b"".join([known[p] for p in own]) for own in parts]

    def _encode_stretches(self, stretches: list[str]) -> list[bytes]:
        return [array("i", ids).tobytes() for ids in self.plain.encode(stretches, num_threads=1)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, as the library spells it."""
        sizes = self.spoken_ends[ids + 1] - self.spoken_ends[ids]
        ends = np.cumsum(sizes)
        spoken = self.spoken[np.repeat(self.spoken_ends[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()
        try:
            text = spoken.decode()
        except UnicodeDecodeError:
            return self.whole.decode(ids.tolist())
        return text[1:] if self.prefix and text.startswith(" ") else text


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, ends, decoded) for every row of ``docs``; a null text is empty and has no pieces.

    ``ids`` are the library's ids without begin, end or sampling; ``ends`` are
    byte offsets in the original text at which the pieces end; ``decoded`` is
    the text that the ids decode to. The model is read once, here, and sent
    along with the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            sizes = np.cumsum(pc.coalesce(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1 if len(sizes) else []
            for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(first, last - first)
                rows = codec.encode([text or "" for text in part.column(1).to_pylist()])
                yield _as_batch(part.column(0), rows, [codec.decode(ids) for ids, _ in rows])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, ends array<int>, decoded string").withColumnRenamed("id", id_col)


def _as_batch(keys: pa.Array, rows: list[tuple[np.ndarray, np.ndarray]], decoded: list[str]) -> pa.RecordBatch:
    starts = pa.array(np.cumsum([0, *(len(ids) for ids, _ in rows)]), pa.int32())
    lists = [
        pa.ListArray.from_arrays(starts, pa.array(np.concatenate([np.empty(0, np.int32), *(r[k] for r in rows)]).astype(np.int32)))
        for k in (0, 1)
    ]
    return pa.record_batch([keys, *lists, pa.array(decoded, pa.string())], ["id", "ids", "ends", "decoded"])
