"""Token ids of texts in flat binary files.

Each part has three files: `.tokens`, little-endian unsigned 16- or 32-bit ids of all its texts in a row; `.offsets`, where
each text starts, as 64-bit integers with the end of the last one behind them; `.docs`, the texts' ids. Parts are in
ascending order of document id. A part's place in the whole corpus is the sum of the parts before it.
"""

from __future__ import annotations

import posixpath
import re
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as files
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prognos.llm.storage import new_folder, stored

#: Words, and pieces of words, whose ids a task remembers.
REMEMBERED = 600_000
#: The letters of Western European languages.
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
#: Every ASCII mark but the apostrophe, which tokenizers may keep with the letters behind it.
MARKS = string.punctuation.replace("'", "")
#: Letters, then marks; either may be missing.
PLAIN_WORD = re.compile(f"([{LETTERS}]*)([{re.escape(MARKS)}]*)")


class Remembered(dict):
    """The result of `find` for each key, worked out when first asked for."""

    def __init__(self, find: Callable[[bytes], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[key] = self.find(key)
        return found


class WordEncoder:
    """Encodes texts word by word, for tokenizers that never join characters across white space.

    Most words of a corpus repeat, so their ids are looked up, in the bytes that files hold; a new word goes through the
    tokenizer's own normalizer, splitter and model. Normalizing and splitting take far longer than the model, so for plain
    words they are replaced by what they make of each letter and of each run of marks. `largest` is an id that has to fit
    besides the tokenizer's own.
    """

    def __init__(self, path: str, largest: int = 0):
        self.tokenizer = Tokenizer.from_file(path)
        self.id_type = np.dtype("<u2" if max(largest, self.tokenizer.get_vocab_size()) <= 0xFFFF else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.words, self.pieces, self.marks = Remembered(self._word), Remembered(self._piece), Remembered(self._in_pieces)
        self.letters = {ord(letter): "".join(self._split(letter)) for letter in LETTERS}
        # Whether letters stay together and change one by one, marks split off, and no special string hides in such a word.
        self.plain = (
            self._split(LETTERS) == [LETTERS.translate(self.letters)]
            and all(self._split(f"Ab{mark}") == self._split("Ab") + self._split(mark) for mark in MARKS)
            and not any(PLAIN_WORD.fullmatch(special) for special in self.special)
        )

    def _bytes(self, ids: list[int]) -> bytes:
        return np.array(ids, self.id_type).tobytes()

    def _piece(self, piece: str) -> bytes:
        return self._bytes([token.id for token in self.model.tokenize(piece)])

    def _split(self, text: str) -> list[str]:
        own = self.tokenizer
        return [piece for piece, _ in own.pre_tokenizer.pre_tokenize_str(own.normalizer.normalize_str(text))]

    def _in_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self._split(text)))

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.plain and (found := PLAIN_WORD.fullmatch(text)):
            letters, marks = found.groups()
            ids = self.pieces[letters.translate(self.letters)] if letters else b""
            return ids + self.marks[marks] if marks else ids
        if any(s in text for s in self.special):
            return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return self._in_pieces(text)

    def encoded(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned integers of `id_type`."""
        return b"".join(map(self.words.__getitem__, text.encode().split()))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encoded(text), self.id_type).tolist()


@lru_cache(maxsize=1)
def _encoder(path: str, largest: int) -> WordEncoder:
    """One encoder for all tasks that a worker process runs, so that each starts with the words of those before."""
    return WordEncoder(path, largest)


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Write one part under a name of its own, so that a repeated or doubled task never touches another's files."""
    encoder = _encoder(tokenizer, end_id)
    width = encoder.id_type.itemsize
    end = end_id.to_bytes(width, "little")
    place, root = files.FileSystem.from_uri(folder)
    part = TaskContext.get().partitionId()
    name = posixpath.join(root, f"part-{part:06d}-{uuid.uuid4().hex}")
    starts, ids = [0], []
    with place.open_output_stream(f"{name}.tokens") as out:
        for batch in batches:
            for text in batch["text"]:
                own = encoder.encoded(text.as_py() or "") + end
                out.write(own)
                starts.append(starts[-1] + len(own) // width)
            ids.append(batch["doc_id"])
    if not ids:
        place.delete_file(f"{name}.tokens")
        return
    with place.open_output_stream(f"{name}.offsets") as out:
        out.write(np.array(starts, "<i8").tobytes())
    table = pa.table({"doc_id": pa.chunked_array(ids)})
    with place.open_output_stream(f"{name}.docs") as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)
    yield pa.RecordBatch.from_pylist(
        [{"part": part, "name": name, "width": width, "n_docs": len(starts) - 1, "n_tokens": starts[-1]}]
    )


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Write the ids of every whole text, each followed by `end_id`, and return a table of the parts.

    The table has part, name, width (bytes an id), n_docs, n_tokens and base, the tokens in all parts before. A null text
    has only the end id. Rows are in ascending order of doc_id, nulls first, repeated ids by the hash of their text.
    `folder` is a path or URI that all machines reach; `tokenizer` a tokenizer file that all machines have.
    """
    place, root = files.FileSystem.from_uri(folder)
    place.create_dir(root)
    tie = F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    schema = "part bigint, name string, width bigint, n_docs bigint, n_tokens bigint"
    written = ordered.mapInArrow(lambda batches: _write_part(batches, folder, tokenizer, end_id), schema)
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return stored(written, "token-parts").withColumn("base", F.coalesce(before, F.lit(0)))


def open_part(folder: str, name: str, width: int) -> tuple[np.ndarray, np.ndarray, pa.ChunkedArray]:
    """The ids, offsets and document ids of a part; local ids are mapped into memory, others are read."""
    place, _ = files.FileSystem.from_uri(folder)
    if isinstance(place, files.LocalFileSystem):
        ids = np.memmap(f"{name}.tokens", f"<u{width}", "r")
    else:
        ids = np.frombuffer(place.open_input_stream(f"{name}.tokens").read(), f"<u{width}")
    starts = np.frombuffer(place.open_input_stream(f"{name}.offsets").read(), "<i8")
    docs = pa.ipc.open_file(place.open_input_file(f"{name}.docs")).read_all()["doc_id"]
    return ids, starts, docs


def _read_parts(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, starts, docs = open_part(folder, row["name"], row["width"])
            sums = [
                zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts[:-1], starts[1:], strict=True)
            ]
            columns = {"doc_id": docs, "start": starts[:-1] + row["base"], "n_tokens": np.diff(starts), "ids_crc32": sums}
            yield from pa.table(columns).to_batches()


def token_checksums(parts: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each text, read back from the files of `parts`.

    The checksum is that of the ids as little-endian unsigned 32-bit integers, whatever the files' width.
    """
    schema = f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint"
    spread = parts.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(lambda batches: _read_parts(batches, folder), schema)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the token files of `docs` to a new shared folder and read back each text's place and checksum."""
    folder = new_folder(docs.sparkSession, "tokens")
    return token_checksums(write_tokens(docs, tokenizer, folder, end_id), folder, dict(docs.dtypes)["doc_id"])
