"""SentencePiece encoding that keeps the source position of every piece, and decoding.

The text is normalised by longest-prefix lookups in the model's compiled character
map. Each replacement records which source bytes it stands for, so every piece can
be projected back to the bytes of the original text. The normalised text is cut
where no merge can cross, and the library merges each distinct segment once.
"""

from __future__ import annotations

import hashlib
import re
import struct
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from areaweave.llm.tables import lots

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
#: Segments whose pieces are remembered per task; a full memory is emptied.
REMEMBERED_SEGMENTS = 700_000


class CharacterMap:
    """The compiled map of a model: a double-array trie from byte strings to replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, dtype="<u4", count=size // 4, offset=4).tolist() if size else []
        self.texts = blob[4 + size:]
        self.starts: dict[str, bool] = {}

    def longest(self, source: bytes, at: int) -> tuple[int, str] | None:
        """Length in bytes and replacement of the longest key that starts at ``at``."""
        units, found = self.units, None
        node = self._children(0)
        for end in range(at, len(source)):
            node ^= source[end]
            unit = units[node] if node < len(units) else 0
            if unit & 0x800000FF != source[end]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                text_at = units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.texts[text_at:self.texts.index(b"\0", text_at)].decode()
        return found

    def _children(self, node: int) -> int:
        return node ^ self._offset(self.units[node])

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceCodec:
    """Encoder and decoder for one byte-pair model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.trainer_spec.model_type != 2 or any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("only byte-pair models without user-defined pieces are supported")
        self.rules = sentencepiece_model_pb2.NormalizerSpec()
        self.rules.CopyFrom(proto.normalizer_spec)
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.end_id = next(i for i, p in enumerate(proto.pieces) if p.piece == (proto.trainer_spec.eos_piece or "</s>"))
        unknown_text = (proto.trainer_spec.unk_surface or " ⁇ ").encode()
        self.surface = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else b"" if p.type == CONTROL
                        else unknown_text if p.type == UNKNOWN else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        self.numbers = [str(i) for i in range(len(proto.pieces))]
        self.lengths = np.array([len(s) for s in self.surface], dtype=np.int64)
        # Without a piece that has a space after another character, no merge crosses such a place.
        apart = not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces if p.type == NORMAL)
        self.segments = re.compile(r" *[^ ]+| +" if apart else r"(?s).+")
        self.known: dict[str, bytes] = {}
        # The merges run on text that is normalised already, so their model leaves it as it is.
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = False
        self.merger = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and (start, end, source start, source end) in bytes of each replaced part."""
        if not text:
            return "", np.zeros((0, 4), dtype=np.int64)
        out: list[str] = []
        replaced: list[tuple[int, int, int, int]] = []
        at = source_at = 0

        def put(new: str, taken: int) -> None:
            nonlocal at, source_at
            size = len(new.encode())
            if new or taken:
                replaced.append((at, at + size, source_at, source_at + taken))
            out.append(new)
            at, source_at = at + size, source_at + taken

        trim = self.rules.remove_extra_whitespaces
        units = list(self._units(text))
        if trim:
            units = self._trimmed(units)
        if self.rules.add_dummy_prefix and any(new for new, _ in units):
            put(" ", 0)
        for new, taken in units:
            if taken is None:
                out.append(new)
                size = len(new.encode())
                at, source_at = at + size, source_at + size
            else:
                put(new, taken)
        return "".join(out), np.array(replaced, dtype=np.int64).reshape(-1, 4)

    def _units(self, text: str) -> Iterator[tuple[str, int | None]]:
        """Parts of the text: unchanged (no length), or a replacement with the source length in bytes."""
        if not self.map.units:
            first = True
            for part in text.split(SPACE):
                if not first:
                    yield " ", len(SPACE.encode())
                if part:
                    yield part, None
                first = False
            return
        source, at = text.encode(), 0
        while at < len(source):
            hit = self.map.longest(source, at)
            if hit:
                taken, new = hit
                yield new.replace(SPACE, " "), taken
            else:
                taken = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                char = source[at:at + taken].decode()
                yield (" ", taken) if char == SPACE else (char, None)
            at += taken

    @staticmethod
    def _trimmed(units: list[tuple[str, int | None]]) -> list[tuple[str, int | None]]:
        """Spaces at both ends removed and runs of spaces made one, each removal keeping its source length."""
        out: list[tuple[str, int | None]] = []
        after_space = True
        for new, taken in units:
            for part in re.findall(" |[^ ]+", new) if taken is None else [new]:
                size = len(part.encode()) if taken is None else taken
                kept = part.lstrip(" ") if after_space else part
                out.append((kept, taken if kept == part else size))
                after_space = kept.endswith(" ") if kept else after_space
        for k in range(len(out) - 1, -1, -1):
            new, taken = out[k]
            kept = new.rstrip(" ")
            if kept != new:
                out[k] = kept, len(new.encode()) if taken is None else taken
            if kept:
                break
        return out

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its piece ids, and the parts of its normalised form that differ from the source."""
        normal = [self.normalise(text) for text in texts]
        segments = [self.segments.findall(text) for text, _ in normal]
        known = self.known
        if len(known) >= REMEMBERED_SEGMENTS:
            known.clear()
        new = [x for x in set(chain.from_iterable(segments)) if x not in known]
        known.update((x, array("i", ids).tobytes()) for x, ids in zip(new, self.merger.encode(new, num_threads=1)))
        return [(np.frombuffer(b"".join(map(known.__getitem__, found)), dtype=np.int32), replaced)
                for found, (_, replaced) in zip(segments, normal)]

    def spans(self, ids: np.ndarray, replaced: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every piece in bytes of the original text; a piece inside a
        replaced part covers all source bytes of that part."""
        bounds = np.concatenate(([0], np.cumsum(self.lengths[ids])))
        starts, ends = bounds[:-1], bounds[1:]
        if not len(replaced):
            return starts, ends
        before, after, source_before, source_after = replaced.T
        done = np.searchsorted(after, bounds, "right")
        part = np.minimum(done, len(replaced) - 1)
        inside = (done < len(replaced)) & (before[part] < bounds)
        shifted = bounds + np.where(done > 0, (source_after - after)[done - 1], 0)
        return (np.where(inside, source_before[part], shifted)[:-1],
                np.where(inside, source_after[part], shifted)[1:])

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids, without the space that the encoder puts in front."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.rules.add_dummy_prefix and text.startswith(" ") else text


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode the whole ``text`` of every document, with a closing end id, and decode it again.

    Returns ``doc_id``, ``ids``, ``starts`` (the source byte at which each piece starts; it ends where the
    next one starts, and the end id starts at the end) and ``decoded``. A null text counts as empty and
    gives the end id alone; repeated rows give repeated results. Other columns are left out.
    """
    return _over_texts(documents, model_path, _whole, "ids array<int>, starts array<int>, decoded string")


def digest_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """As ``encode_pieces``, with ``n_tokens`` and SHA-256 digests in place of the long columns: of the ids
    in decimal, of the decoded text and of the starts (32-bit little-endian numbers)."""
    return _over_texts(documents, model_path, _digests,
                       "n_tokens bigint, ids_sha256 string, decoded_sha256 string, starts_sha256 string")


def _whole(codec: PieceCodec, ids: list[np.ndarray], starts: list[np.ndarray]) -> list[pa.Array]:
    bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
    return [*(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(values), pa.int32())) for values in (ids, starts)),
            pa.array([codec.decode(i.tolist()) for i in ids], pa.string())]


def _digests(codec: PieceCodec, ids: list[np.ndarray], starts: list[np.ndarray]) -> list[pa.Array]:
    lists = [i.tolist() for i in ids]
    sha256 = lambda data: pa.array([hashlib.sha256(x).hexdigest() for x in data], pa.string())
    return [pa.array([len(i) for i in lists], pa.int64()),
            sha256(" ".join(map(codec.numbers.__getitem__, i)).encode() for i in lists),
            sha256(codec.decode(i).encode() for i in lists), sha256(s.astype("<i4").tobytes() for s in starts)]


def _over_texts(documents: DataFrame, model_path: str, columns: Callable[..., list[pa.Array]], schema: str) -> DataFrame:
    """Encode in lots; the model's bytes travel with the function, so executors need no file."""
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch, raw in lots(batches):
            texts = [text.decode("utf-8", "replace") for text in raw]
            ids, starts = [], []
            for text, (found, replaced) in zip(raw, codec.encode(texts)):
                ids.append(np.append(found, np.int32(codec.end_id)))
                starts.append(np.append(codec.spans(found, replaced)[0], len(text)))
            made = columns(codec, ids, starts)
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=[str(k) for k in range(1 + len(made))])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {schema}")
