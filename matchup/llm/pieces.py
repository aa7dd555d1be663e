"""SentencePiece encoding that keeps where every piece came from, and decoding.

Texts are first normalised: the longest entry of the model's compiled
character map that starts at a position replaces it, and every byte written
remembers the byte it was read from. Pieces cover the normalised text without
gaps, so their lengths, added up, give each one's span in the original bytes.

A piece of the supported models holds spaces only at its start. Merges then
never reach across the start of a word, and words can be encoded one by one
and remembered, with the same result as encoding the whole text. A batch of texts
is cut into words at once, and only its different words are encoded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from matchup.llm.words import parts, utf8
from matchup.session import join_path

SPACE = "▁"
#: Words whose pieces a task remembers before it starts afresh.
REMEMBERED = 200_000


class CharacterMap:
    """A compiled character map: a double-array trie of source strings and the texts that replace them."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], dtype="<u4").tolist()
        self.texts = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        if not self.units:
            return None
        found, node = None, self._children(0)
        for length, byte in enumerate(text[at:at + 64], start=1):
            node ^= byte
            if node >= len(self.units) or self.units[node] & 0x800000FF != byte:
                break
            leaf, node = self.units[node] >> 8 & 1, node ^ self._children(node)
            if leaf:
                found = length, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1]:self.texts.index(0, found[1])]

    def _children(self, node: int) -> int:
        unit = self.units[node]
        return unit >> 10 << ((unit & 512) >> 6)


class Encoder:
    """A model with its own normalisation, whose pieces carry byte spans of the source."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.prefix, self.trim, self.map = spec.add_dummy_prefix, spec.remove_extra_whitespaces, CharacterMap(spec.precompiled_charsmap)
        if proto.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model must mark spaces at the start of words and fall back to bytes")
        texts = [p.piece for p in proto.pieces if p.type == p.NORMAL]
        if any(SPACE in t.lstrip(SPACE) or "\n" in t[1:] or "\n" in t[:-1] for t in texts):
            raise ValueError("the model has pieces that reach into the next word")
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        spec.precompiled_charsmap = b""
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.end_id = self.plain.eos_id()
        lengths = np.array([1 if p.type in (p.BYTE, p.CONTROL) else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces])
        lengths[self.end_id] = 0
        self.lengths = lengths
        self.remembered: dict[str, list[int]] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text that pieces cover, and the source byte behind each of its bytes and its end.

        The source bytes are None where the only change is a space put in front.
        """
        if not text:
            return "", None
        if not self.trim and not self.map.units and SPACE not in text:
            return " " * self.prefix + text, None
        source, out, origin, at = text.encode(), bytearray(), [], 0
        if self.trim:
            while (step := self._step(source, at))[1] in (b" ", b"") and at < len(source):
                at += step[0]
        if self.prefix and at < len(source):
            out += b" "
            origin.append(at)
        after_space = self.trim
        while at < len(source):
            length, new = self._step(source, at)
            while after_space and new.startswith(b" "):
                new = new[1:]
            written = new.replace(SPACE.encode(), b" ")
            out += written
            origin += [at] * len(written)
            if new:
                after_space = self.trim and new.endswith(b" ")
            at += length
        while self.trim and out.endswith(b" "):
            out.pop()
            at = origin.pop()
        return out.decode(), np.array([*origin, at])

    def _step(self, source: bytes, at: int) -> tuple[int, bytes]:
        if at >= len(source):
            return 0, b""
        found = self.map.longest(source, at)
        if found is None:
            length = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
            found = length, source[at:at + length]
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of normalised texts one after another, each text's with the end id behind them, and how many each text has."""
        data, at = utf8(pa.array(texts, pa.string()))
        newline, space = data == 10, data == 32
        # A word starts at the first of its spaces. A line break is a word of its own.
        starts = newline | space
        starts[1:] &= newline[1:] | ~space[:-1]
        starts[1:] |= newline[:-1]
        starts[at[:-1][np.diff(at) > 0]] = True
        starts = np.flatnonzero(starts)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)).dictionary_encode()

        known, different = self.remembered, words.dictionary.to_pylist()
        if new := [w for w in different if w not in known]:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = different
            known.update(zip(new, self.plain.encode([w.replace(" ", SPACE) for w in new], num_threads=1), strict=True))
        found = [*(known[w] for w in different), [self.end_id]]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        pieces = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(np.fromiter(chain.from_iterable(found), np.int32)))
        last = np.searchsorted(starts, at[1:])
        order = np.insert(words.indices.to_numpy(), last, len(different))
        ends = np.append(0, np.cumsum(sizes[order]))[np.append(0, last + np.arange(1, len(texts) + 1))]
        return pieces.take(pa.array(order)).flatten().to_numpy(), np.diff(ends)

    def spans(self, ids: np.ndarray, counts: np.ndarray, sources: np.ndarray, origins: list[np.ndarray | None]) -> tuple[np.ndarray, np.ndarray]:
        """Source bytes (start, end) of what ``encode`` returns, for texts of ``sources`` bytes; an end id has none, at its text's end."""
        first = np.append(0, np.cumsum(counts))
        reach = np.append(0, np.cumsum(self.lengths[ids]))
        before = np.repeat(reach[first[:-1]], counts)
        starts, ends = reach[:-1] - before, reach[1:] - before
        for i, origin in enumerate(origins):
            if origin is not None:
                own = slice(first[i], first[i + 1])
                starts[own], ends[own] = origin[starts[own]] + self.prefix, origin[ends[own]] + self.prefix
        starts, ends = np.maximum(starts - self.prefix, 0), np.maximum(ends - self.prefix, 0)
        starts[first[1:] - 1] = ends[first[1:] - 1] = sources
        return starts, ends


def _share(spark: SparkSession, model_file: str):
    """The model's bytes for all tasks: executors need not have the file."""
    return spark.sparkContext.broadcast(Path(model_file).read_bytes())


def encode_texts(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text", end: bool = True,
                 spans: bool = True, decoded: bool = False) -> DataFrame:
    """(doc_id, ids, starts, ends, decoded), one row for each row of ``docs``.

    ``ids`` are what the library gives for the whole text, then the end id if
    ``end``; a null text counts as empty. ``starts`` and ``ends`` hold each
    piece's bytes in the source; the end id has an empty span there.
    ``decoded`` is the text that the ids stand for. Spans and decoded text are
    there only if asked for.
    """
    shared = _share(docs.sparkSession, model_file)
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    names = ["ids", *(["starts", "ends"] if spans else [])]
    schema = T.StructType([T.StructField("doc_id", source.schema["id"].dataType),
                           *(T.StructField(name, T.ArrayType(T.IntegerType())) for name in names),
                           *([T.StructField("decoded", T.StringType())] if decoded else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in (part for whole in batches for part in parts(whole, "text")):
            normal, origins = zip(*(encoder.normalise(text or "") for text in batch.column("text").to_pylist()), strict=True)
            ids, counts = encoder.encode(list(normal))
            found = [ids, *(encoder.spans(ids, counts, np.diff(utf8(batch.column("text"))[1]), origins) if spans else ())]
            if not end:
                inside = np.ones(len(ids), bool)
                inside[np.cumsum(counts) - 1] = False
                found, counts = [values[inside] for values in found], counts - 1
            offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            columns = [pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in found]
            if decoded:
                flat, at = found[0].tolist(), np.cumsum(counts).tolist()
                texts = [flat[first:last] for first, last in zip([0, *at], at, strict=False)]
                columns.append(pa.array(processor.decode(texts, num_threads=1), pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=schema.names)

    return source.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``, the text that its column of ids stands for; null ids have none."""
    shared = _share(encoded.sparkSession, model_file)

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            yield pa.array([processor.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in batch], pa.string())
    return encoded.withColumn("decoded", decode(ids))


def piece_digests(spark: SparkSession, data_dir: str, model_file: str) -> DataFrame:
    """Per document: its number of ids, and digests of the ids, of the text they decode to and of their source bytes."""
    encoded = encode_texts(spark.read.parquet(join_path(data_dir, "documents.parquet")), model_file, decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), F.xxhash64("starts", "ends").alias("spans_xxhash64"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """``piece_digests`` with the model ``piece_bpe_32k.model`` of the folder that TOKENIZER_DIR names."""
    return piece_digests(spark, data_dir, default_model())


def default_model() -> str:
    """The model file that jobs use unless they are given another."""
    return join_path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
