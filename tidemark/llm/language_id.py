"""Language identification with bit-sliced Bloom filters over letter n-grams.

One filter answers for every language at once: each slot holds a bitmask of languages,
and the bitwise and of an n-gram's slots is the set of languages that contain it. A
text's n-grams are counted per language, each count is corrected for the false positives
that the filter's density predicts, and the highest count decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.keyed_groups import occurrences
from tidemark.llm.rows import carried, restored, with_results
from tidemark.llm.words import mix, text_buffer

UNDETERMINED = "und"
SIZES = (3, 5)
RESULTS = "lang_pred string, score double, evidence double"
PIECE_BYTES = 1 << 20
_SPACE = 32
_LETTERS = np.full(256, _SPACE, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageFilter:
    """Learned languages (most text first), the sliced filter, and each language's share of set slots."""

    languages: tuple[str, ...]
    slots: np.ndarray
    density: np.ndarray
    hashes: int

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the bitmask of languages that contain it (false positives included)."""
        found = None
        for place in slot_places(grams, self.hashes, len(self.slots)):
            found = self.slots[place] if found is None else found & self.slots[place]
        return found


def slot_places(grams: np.ndarray, hashes: int, slots: int):
    """The filter places of each n-gram, one array per hash function; ``slots`` is a power of two."""
    step = mix(grams * np.uint64(0x9E3779B97F4A7C15))
    for i in range(hashes):
        yield (step >> np.uint64(i * 20)) & np.uint64(slots - 1)


def letter_grams(texts: pa.Array, sizes=SIZES) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of lower-cased letters, and the text each belongs to.

    Everything that is no letter reads as a space, texts are padded with one, and an
    n-gram may touch a space only at its ends.
    """
    data, offsets = text_buffer(pc.binary_join_element_wise("", pc.utf8_lower(texts.fill_null("")), "", " "))
    codes = _LETTERS[data].astype(np.uint64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    grams, owners = [], []
    for size in sizes:
        count = len(codes) - size + 1
        if count <= 0:
            continue
        gram = np.full(count, size, np.uint64)
        inner = np.ones(count, bool)
        for k in range(size):
            part = codes[k:k + count]
            gram = (gram << np.uint64(8)) | part
            if 0 < k < size - 1:
                inner &= part != _SPACE
        inner &= owner[:count] == owner[size - 1:size - 1 + count]
        grams.append(gram[inner])
        owners.append(owner[:count][inner])
    return np.concatenate(grams or [codes[:0]]), np.concatenate(owners or [owner[:0]])


def pieces(texts: pa.Array):
    """Slices of a batch with about ``PIECE_BYTES`` of text each."""
    lengths = np.asarray(pc.binary_length(texts).fill_null(0), np.int64)
    part = np.cumsum(lengths) // PIECE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    for low, high in zip(cuts[:-1], cuts[1:]):
        if high > low:
            yield int(low), int(high)


def train_filter(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_share: float = 2e-5,
                 dominance: float = 0.1, hashes: int = 3, slots: int = 1 << 20) -> LanguageFilter:
    """Learn a filter from all labelled texts; rows with a null label or text are left out.

    An n-gram joins a language if it makes up at least ``min_share`` of that language's
    text and at least ``dominance`` of its share in the language that uses it most. So at
    most ``1 / min_share`` n-grams of each size pass per language, whatever the corpus
    size, and the filter that is built from them and broadcast has a fixed size. Up to 64
    languages; more raise ValueError.
    """
    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length("text") + 1).alias("n")).orderBy(F.desc("n"), "lang").take(65)
    if len(sizes) > 64:
        raise ValueError("more than 64 languages")
    languages = tuple(r.lang for r in sizes)
    totals = np.array([max(r.n, 1) for r in sizes], float)
    parts = 64

    def count(batches):
        for batch in batches:
            tongue = np.asarray(pc.index_in(batch["lang"], pa.array(languages, pa.string())), np.int64)
            keys, tongues, counts = [], [], []
            for low, high in pieces(batch["text"]):
                grams, owner = letter_grams(batch["text"].slice(low, high - low))
                for k in np.unique(tongue[low:high]):
                    own, n = np.unique(grams[tongue[low:high][owner] == k], return_counts=True)
                    keys.append(own), counts.append(n), tongues.append(np.full(len(own), k))
            if not keys:
                continue
            keys, tongues, counts = map(np.concatenate, (keys, tongues, counts))
            part = mix(keys) % np.uint64(parts)
            for p in range(parts):
                own = part == p
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([p], pa.int32()), "grams": pa.array([keys[own].tobytes()], pa.binary()),
                    "langs": pa.array([tongues[own].astype(np.uint8).tobytes()], pa.binary()),
                    "counts": pa.array([counts[own].astype(np.uint32).tobytes()], pa.binary())})

    def select(table: pa.Table) -> pa.Table:
        whole = {c: b"".join(table[c].to_pylist()) for c in ("grams", "langs", "counts")}
        order, begin, _ = occurrences(np.frombuffer(whole["grams"], np.uint64))
        if not len(order):
            return pa.table({"gram": pa.array([], pa.int64()), "mask": pa.array([], pa.int64())})
        langs = np.frombuffer(whole["langs"], np.uint8)[order]
        counts = np.frombuffer(whole["counts"], np.uint32)[order]
        shares = np.stack([np.add.reduceat(np.where(langs == k, counts, 0).astype(float), begin) / totals[k]
                           for k in range(len(languages))], axis=1)
        member = (shares >= min_share) & (shares >= dominance * shares.max(axis=1, keepdims=True))
        mask = (member * (np.uint64(1) << np.arange(len(languages), dtype=np.uint64))).sum(axis=1, dtype=np.uint64)
        grams = np.frombuffer(whole["grams"], np.uint64)[order][begin]
        return pa.table({"gram": pa.array(grams[mask > 0].view(np.int64)), "mask": pa.array(mask[mask > 0].view(np.int64))})

    chosen = (labelled.mapInArrow(count, "part int, grams binary, langs binary, counts binary")
              .groupBy("part").applyInArrow(select, "gram long, mask long").toArrow())
    kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if np.dtype(k).itemsize * 8 >= len(languages))
    table = np.zeros(slots, kind)
    grams, masks = (np.asarray(chosen[c].combine_chunks()).view(np.uint64) for c in ("gram", "mask"))
    for place in slot_places(grams, hashes, slots):
        np.bitwise_or.at(table, place, masks.astype(kind))
    density = np.array([((table >> kind(k)) & kind(1)).mean() for k in range(len(languages))])
    return LanguageFilter(languages, table, density, hashes)


def has_letter(text: str | None) -> bool:
    """Whether any character of a text is a letter."""
    return text is not None and any(map(str.isalpha, text))


def predict(texts: pa.Array, model: LanguageFilter) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and evidence of each text; see :func:`identify_languages`."""
    count = len(texts)
    hits = np.zeros((len(model.languages), count))
    total = np.zeros(count)
    for low, high in pieces(texts) if model.languages else ():
        grams, owner = letter_grams(texts.slice(low, high - low))
        masks = model.containing(grams)
        total[low:high] = np.bincount(owner, minlength=high - low)
        for k in range(len(model.languages)):
            hits[k, low:high] = np.bincount(owner, (masks >> masks.dtype.type(k)) & masks.dtype.type(1), high - low)
    false = (model.density ** model.hashes)[:, None]
    hits = np.maximum((hits - total * false) / np.maximum(1 - false, 1e-9), 0)
    found = hits.sum(axis=0)
    best = hits.argmax(axis=0) if model.languages else np.zeros(count, int)
    top = hits.max(axis=0, initial=0)
    known = np.array([bool(model.languages) and has_letter(t) for t in texts.to_pylist()], bool)
    names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
    score = np.where(known & (found > 0), top / np.maximum(found, 1e-9), 0.0)
    return names, np.clip(score, 0, 1), np.clip(np.where(known, top / np.maximum(total, 1), 0.0), 0, 1)


def identify_languages(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Predict each text's language from its letters alone.

    Adds ``lang_pred`` (a learned language, or ``und`` if the text is null or has no
    letter), ``score`` (the language's share of all languages' counts, 0 to 1) and
    ``evidence`` (the share of the text's n-grams that the language contains, 0 to 1). On
    ties, and where no n-gram is known, the language with the most training text wins.
    Without a labelled text every prediction is ``und``. Input columns are kept; repeated
    rows are predicted alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            names, score, evidence = predict(batch["text"], sent.value)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], pa.array(names, pa.string()), pa.array(score), pa.array(evidence)],
                                             names=["row", "text", "lang_pred", "score", "evidence"])

    rows = carried(docs, text_col)
    result = rows.mapInArrow(run, with_results(rows.schema, f"text string, {RESULTS}"))
    return restored(result, docs, text_col, ["lang_pred", "score", "evidence"], text="text")
