"""Cut documents into token pieces and pack them into sequences of a fixed capacity.

Packing is a tree of best-fit rounds. Each group of bins is packed on its own; full and
nearly full bins are done, and the others meet in fewer groups as single items of the next
round, until one group is left or a round no longer saves bins.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.rows import carried, quoted, restored, with_results, written

#: Encoded words kept by a Python worker; encoding is the same with an empty store.
STORED_WORDS = 700_000
#: Bins that one task packs at a time.
GROUP_BINS = 20_000
PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


# A word of Latin letters, perhaps with ASCII punctuation (but no apostrophe) after it, is one
# or two units of the tokenizer's splitting and can go straight to its merges.
_LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
# A space that white space or the end of the text follows.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)").search
# The tokenizer's printable stand-ins: other bytes count up from code point 256.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_STAND_IN = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}


class WordEncoder:
    """Encode texts with a byte-level BPE tokenizer file, word by word.

    The tokenizer splits before every space that a non-space follows, so the parts between
    such spaces can be encoded on their own and reused.
    """

    loaded: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.first: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The process's encoder for a file, loaded once."""
        if path not in cls.loaded:
            cls.loaded[path] = cls(path)
        return cls.loaded[path]

    @staticmethod
    def parts(text: str) -> list[str]:
        """Cut a text at each space that a non-space follows; the space is left out."""
        out = text.split(" ")
        if _LOOSE_SPACE(text):
            joined = [out[0]]
            for part in out[1:]:
                if part and not part[0].isspace():
                    joined.append(part)
                else:
                    joined[-1] += " " + part
            return joined
        return out

    def _plain(self, known: dict[str, bytes], text: str, space: str) -> bytes | None:
        """The ids of a Latin word with its punctuation, or None for other texts."""
        found = _LATIN_WORD(text)
        if not found:
            return None
        word, mark = found.groups()
        ids = known.get(word)
        if ids is None:
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(_STAND_IN)
            ids = known[word] = array("I", [t.id for t in self.tokenizer.model.tokenize(space + shown)]).tobytes()
        return ids + self._mark(mark) if mark else ids

    def _mark(self, mark: str) -> bytes:
        if mark not in self.marks:
            if len(self.marks) > STORED_WORDS:
                self.marks.clear()
            self.marks[mark] = array("I", self.tokenizer.encode(mark, add_special_tokens=False).ids).tobytes()
        return self.marks[mark]

    def _latin(self, words: set[str]) -> None:
        """Encode Latin words that follow a space, also two with a line break between them."""
        space = chr(_STAND_IN[32])
        for text in words:
            ids = self._plain(self.spaced, text, space)
            if ids is None and text.count("\n") == 1:
                above, below = text.split("\n")
                left, right = self._plain(self.spaced, above, space), self._plain(self.first, below, "")
                if left and right:
                    ids = left + self._mark("\n") + right
            if ids is not None:
                self.spaced[text] = ids

    def _store(self, known: dict[str, bytes], words: set[str], prefix: str) -> None:
        words = sorted(words)
        for low in range(0, len(words), 10_000):
            part = words[low:low + 10_000]
            encoded = self.tokenizer.encode_batch_fast([prefix + w for w in part], add_special_tokens=False)
            known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, encoded))

    def _make_room(self, most: int | None = None) -> None:
        """Forget the newest half of a full store; frequent words are met early and stay."""
        most = STORED_WORDS if most is None else most
        for known in (self.first, self.spaced):
            if len(known) > most:
                while len(known) > most // 2:
                    known.popitem()

    def words(self, wanted: set[str], most: int | None = None) -> dict[str, bytes]:
        """Ids of words as they stand after a space; up to ``most`` words are kept from earlier calls."""
        self._make_room(most)
        self._latin(wanted.difference(self.spaced))
        self._store(self.spaced, wanted.difference(self.spaced), " ")
        return self.spaced

    def boundary(self) -> int:
        """The id that separates texts, the last of the vocabulary."""
        return self.tokenizer.get_vocab_size() - 1

    def starts(self) -> np.ndarray:
        """Which ids can follow a complete word: those that begin with a space, and the boundary."""
        out = np.zeros(self.tokenizer.get_vocab_size(), bool)
        out[[i for t, i in self.tokenizer.get_vocab().items() if t.startswith(chr(_STAND_IN[32]))]] = True
        out[self.boundary()] = True
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.parts(t) for t in texts]
        self._make_room()
        self._store(self.first, {p[0] for p in split}.difference(self.first), "")
        new: set[str] = set()
        for p in split:
            new.update(p[1:])
        self._latin(new.difference(self.spaced))
        self._store(self.spaced, new.difference(self.spaced), " ")
        get = self.spaced.__getitem__
        return [self.first[p[0]] + b"".join(map(get, p[1:])) for p in split]


def token_pieces(docs: DataFrame, tokenizer_path: str, text_col: str = "text", end_id: int = 2, capacity: int = 1024,
                 with_ids: bool = False) -> DataFrame:
    """Encode every text, add an end token, and cut what is longer than ``capacity``.

    Returns the input's other columns and, per piece: ``piece`` (from 0), ``start`` (ids of
    its text before it), ``length``, ``ids_crc32`` (of little-endian 32-bit ids) and, if
    ``with_ids``, ``ids``. Pieces of a cut text are full but for the first. A null or empty
    text is its end token.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder = WordEncoder.of(tokenizer_path)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                owner, piece, start, length, crc, ids = [], [], [], [], [], []
                for i, encoded in enumerate(encoder.encode([t or "" for t in part["text"].to_pylist()])):
                    encoded += end
                    count = len(encoded) // 4
                    cuts = [0, *range(count % capacity or capacity, count + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        span = encoded[4 * a:4 * b]
                        owner.append(i), piece.append(k), start.append(a), length.append(b - a), crc.append(zlib.crc32(span))
                        if with_ids:
                            ids.append(np.frombuffer(span, "<u4").astype(np.int32))
                columns = {"row": part["row"].take(pa.array(owner, pa.int64())), "piece": pa.array(piece, pa.int32()),
                           "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    results = PIECES + (", ids array<int>" if with_ids else "")
    rows = carried(docs, text_col)
    result = rows.mapInArrow(run, with_results(rows.schema, results))
    return restored(result, docs, text_col, [r.split()[0] for r in results.split(", ")])


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put items, longest first, where the least room stays; the bin and offset of each item."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some bin has room for exactly r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets


def pack_sequences(pieces: DataFrame, capacity: int = 1024, slack: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` tokens, 1 to ``capacity``.

    Pieces of a sequence lie side by side from offset 0. A bin is nearly full, and done,
    with ``slack`` or fewer tokens of room (one in 128 by default). Groups hold a bounded
    number of bins in every round. Repeated rows are packed one by one. A null length or
    one out of range raises an error.
    """
    slack = capacity // 128 if slack is None else slack
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    valid = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(F.raise_error(F.lit("length out of range")).cast("bigint"))
    items = written(pieces.select(F.struct(*map(quoted, names)).alias("row"), valid.alias("length"),
                                  F.monotonically_increasing_id().alias("bin"), F.lit(0).cast("bigint").alias("offset")), "pieces")
    full = F.col("length") >= capacity - slack
    done, open_bins = [items.where(full)], items.where(~full)
    left = open_bins.count()
    while left:
        groups = -(-left // GROUP_BINS)

        def pack(table: pa.Table) -> pa.Table:
            old, at = np.unique(np.asarray(table["bin"]), return_inverse=True)
            fill = np.bincount(at, np.asarray(table["length"]), len(old)).astype(np.int64)
            new, offset = best_fit(fill, capacity)
            total = np.bincount(new, fill).astype(np.int64)
            name = np.full(len(total), np.iinfo(np.int64).max)
            np.minimum.at(name, new, old)
            table = table.set_column(table.schema.get_field_index("bin"), "bin", pa.array(name[new[at]]))
            table = table.set_column(table.schema.get_field_index("offset"), "offset", pa.array(np.asarray(table["offset"]) + offset[at]))
            return table.append_column("fill", pa.array(total[new[at]]))

        packed = written(open_bins.groupBy(F.pmod(F.xxhash64("bin"), F.lit(groups)).alias("part"))
                         .applyInArrow(pack, T.StructType(open_bins.schema.fields + [T.StructField("fill", T.LongType())])), "packed")
        full = F.col("fill") >= capacity - slack
        still = packed.where(~full).agg(F.count_distinct("bin")).first()[0]
        if groups == 1 or still > 0.98 * left:
            done.append(packed.drop("fill"))
            break
        done.append(packed.where(full).drop("fill"))
        open_bins, left = packed.where(~full).drop("fill"), still
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select(*[F.col("row").getField(c).alias(c) for c in names], F.col("bin").alias("sequence_id"), "offset")
