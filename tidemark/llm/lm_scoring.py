"""Score texts with a language model learned from the same corpus.

An attention model learns to predict every subword id of every training text from the ids
before it, and scores texts id by id. How a word goes on after its first id is a mix of two
estimates: the model's, and the word's share of the training words with that beginning. Counts stay distributed: each chunk of documents asks the
buckets of the vocabulary for the words it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import keyed_groups as kg
from tidemark.llm.attention import AttentionModel
from tidemark.llm.packing import WordEncoder
from tidemark.llm.rows import carried, restored, with_results, written
from tidemark.llm.words import Words, spelled, split_words

#: Rounds of training, slices in which weights are averaged, and how many copies of one meet in a task.
ROUNDS, SLICES, COPIES = 3, 8, 64
#: Encoded words that a task keeps at hand, beside the texts that it reads or scores, and those kept as text.
STORED_WORDS, RECENT_WORDS = 800_000, 100_000
#: A corpus of fewer subword ids is read several times in training.
FEW_IDS = 10_000_000
LESSONS = "turn int, ids array<int>, bucket bigint, keys binary, marks binary"
RESULTS = "n_tokens bigint, n_known bigint, base_sum double, score double"


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and the place of every hash among them."""
    coded = pa.array(hashes, pa.uint64()).dictionary_encode()
    keys = coded.dictionary.to_numpy()
    order = np.argsort(keys)
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    return keys[order], place[coded.indices.to_numpy()]


class WordStore:
    """Subword ids of words that were met before, found by the words' hashes.

    Everything is in arrays, which take a fraction of a dictionary's memory and time.
    """

    loaded: dict[str, WordStore] = {}

    def __init__(self, path: str):
        self.encoder = WordEncoder.of(path)
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # in order of the hashes
        self.ids, self.begins = np.zeros(0, "<i4"), np.zeros(1, np.int64)  # in the order in which words were met

    @classmethod
    def of(cls, path: str) -> WordStore:
        """The process's store for a tokenizer file."""
        if path not in cls.loaded:
            cls.loaded[path] = cls(path)
        return cls.loaded[path]

    def _make_room(self) -> None:
        """Forget the newest half of a full store; frequent words are met early and stay."""
        if len(self.rows) > STORED_WORDS:
            old = self.rows < STORED_WORDS // 2
            self.hashes, self.rows = self.hashes[old], self.rows[old]
            self.begins = self.begins[:len(self.rows) + 1].copy()
            self.ids = self.ids[:self.begins[-1]].copy()

    def _add(self, words: Words, hashes: np.ndarray, at: np.ndarray) -> None:
        """Encode new words, given by their hashes in order and a place of each in ``words``."""
        raw = words.data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
        known = self.encoder.words(set(texts), RECENT_WORDS)
        found = [known[t] for t in texts]
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.rows = np.insert(self.rows, place, len(self.rows) + np.arange(len(hashes)))
        self.ids = np.append(self.ids, np.frombuffer(b"".join(found), "<i4"))
        self.begins = np.append(self.begins, self.begins[-1] + np.cumsum([len(f) // 4 for f in found]))

    def spell(self, words: Words, keys: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of all words, joined, and where each one's begin, closed by their number.

        ``place`` tells which of the distinct hashes ``keys`` each word has.
        """
        self._make_room()
        new = ~kg.among(keys, self.hashes)
        if new.any():
            at = np.zeros(len(keys), np.int64)
            at[place] = np.arange(len(place))
            self._add(words, keys[new], at[new])
        return spelled(self.ids, self.begins, self.rows[np.searchsorted(self.hashes, keys)][place])


def stream(ids: np.ndarray, first: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts with a boundary before, between and after them, and the places of the boundaries."""
    return np.insert(ids, first, boundary), first + np.arange(len(first))


def read_lessons(docs: DataFrame, text_col: str, buckets: int, tokenizer_path: str) -> DataFrame:
    """Encode every text once, for the model and for the word counts.

    A text's row has its round of training as ``turn`` and all its subword ids. Rows without
    ``turn`` hold word counts for a bucket of the vocabulary.
    """
    def read(batches):
        store, rng = WordStore.of(tokenizer_path), np.random.default_rng(1)
        for batch in batches:
            seen = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for low in range(0, len(batch), 500):
                words = split_words(batch["text"].slice(low, 500), lower=True)
                keys, place = distinct(words.hashes())
                seen.append((keys, np.bincount(place, minlength=len(keys))))
                ids, begins = store.spell(words, keys, place)
                texts = pa.ListArray.from_arrays(pa.array(begins[words.first], pa.int32()), pa.array(ids, pa.int32()))
                none = pa.nulls(len(texts), pa.binary())
                yield pa.RecordBatch.from_pydict({"turn": pa.array(rng.integers(0, ROUNDS, len(texts)), pa.int32()), "ids": texts,
                                                  "bucket": pa.nulls(len(texts), pa.int64()), "keys": none, "marks": none})
            found, times = map(np.concatenate, zip(*seen))
            keys, place = distinct(found)
            counts = kg.packed(0, keys, np.bincount(place, times, len(keys)).astype("<u4"), buckets)
            yield from pa.table({"turn": pa.nulls(len(counts), pa.int32()), "ids": pa.nulls(len(counts), pa.list_(pa.int32())),
                                 **{n: counts[n] for n in ("bucket", "keys", "marks")}}).to_batches()

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(read, LESSONS)


def total_counts(lessons: DataFrame) -> DataFrame:
    """One packed row per bucket of the vocabulary, with its numbers of distinct words and of all."""
    def total(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), "<u4")
        order, begin, _ = kg.occurrences(keys)
        counts = np.add.reduceat(marks[order], begin, dtype=np.int64)
        return pa.table({"bucket": table["bucket"][:1], "keys": pa.array([keys[order][begin].tobytes()], pa.binary()),
                         "marks": pa.array([counts.tobytes()], pa.binary()), "words": [len(begin)], "tokens": [int(counts.sum())]})

    return (lessons.where("turn is null").select("bucket", "keys", "marks").groupBy("bucket")
            .applyInArrow(total, "bucket bigint, keys binary, marks binary, words bigint, tokens bigint"))


def id_uses(lessons: DataFrame, symbols: int) -> np.ndarray:
    """How often the texts of :func:`read_lessons` use each subword id."""
    def count(batches):
        uses = np.zeros(symbols, np.int64)
        for batch in batches:
            for low in range(0, len(batch), 500):
                uses += np.bincount(batch["ids"].slice(low, 500).flatten().to_numpy(), minlength=symbols)
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_pydict({"id": used, "n": uses[used]})

    found = lessons.where("turn is not null").select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    uses = np.zeros(symbols)
    uses[np.asarray(found["id"])] = np.asarray(found["n"])
    return uses


def train_model(lessons: DataFrame, uses: np.ndarray, boundary: int) -> AttentionModel:
    """Train the attention model on every subword id of every text of :func:`read_lessons`.

    Texts are dealt at random to rounds. In a round each task trains its own copy of the
    weights on its texts, batch by batch, and the next round starts from their mean. So
    more text means more tasks, not longer ones. ``uses`` tells how often each id occurs.
    """
    model = AttentionModel.fresh(uses)
    times = int(FEW_IDS // max(uses.sum(), 1)) + 1

    def average(table: pa.Table) -> pa.Table:
        seen = table["seen"].to_pylist()
        mean = sum(np.frombuffer(part.as_py(), np.float16) * np.float32(n / sum(seen)) for n, part in zip(seen, table["weights"]))
        return pa.table({"part": [table["part"][0].as_py() // COPIES], "slice": table["slice"][:1], "seen": [sum(seen)],
                         "weights": pa.array([mean.astype(np.float16).tobytes()], pa.binary())})

    for turn in range(ROUNDS):
        sent = lessons.sparkSession.sparkContext.broadcast(model)

        def fit(batches):
            own = sent.value.holding(sent.value.flat())
            texts = (stream(b["ids"].flatten().to_numpy(), np.append(0, np.cumsum(pc.list_value_length(b["ids"]))), boundary) for b in batches if len(b))
            seen = own.train(texts if times == 1 else min(times, 100) * list(texts))
            if seen:
                parts = np.array_split(own.flat(), SLICES)
                yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()] * SLICES, "slice": range(SLICES), "seen": [seen] * SLICES,
                                                  "weights": pa.array([p.tobytes() for p in parts], pa.binary())})

        schema = "part bigint, slice bigint, seen bigint, weights binary"
        texts = lessons.where(F.col("turn") == turn).select("ids")
        copies, means = texts.rdd.getNumPartitions(), texts.mapInArrow(fit, schema)
        while copies > 0:
            means = means.groupBy("slice", F.floor(F.col("part") / COPIES)).applyInArrow(average, schema)
            copies //= COPIES
        means = means.toArrow().sort_by("slice")
        if len(means):
            model = model.holding(np.frombuffer(b"".join(means["weights"].to_pylist()), np.float16))
    return model


def score_texts(docs: DataFrame, training: DataFrame, tokenizer_path: str, text_col: str = "text", plain_share: float = 0.05,
                count_share: float = 0.7) -> DataFrame:
    """Score every text of ``docs`` with what the texts of ``training`` teach.

    A-Z are lower-cased. Tokens are words and one end per text. Adds ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (log10
    probability by add-one word counts) and ``score``, the model's log10 probability of the
    text, whose word probabilities sum to at most one after any context. ``plain_share`` of
    each is the word's relative frequency in training, and ``count_share`` of how it goes on after
    its first id follows the counts of words that begin so. A null text is empty and consists of its end. Repeated rows are scored
    alike, each in its own row, and teach as often as they occur. Texts may be of any length
    that fits a row. The text column is left out.
    """
    size = kg.layout(docs, text_col)
    encoder = WordEncoder.of(tokenizer_path)
    boundary, symbols = encoder.boundary(), encoder.tokenizer.get_vocab_size()
    lessons = written(read_lessons(training, text_col, size.buckets, tokenizer_path), "lessons")
    vocabulary = written(total_counts(lessons), "vocabulary")
    texts = lessons.where("turn >= 0").count()
    words, tokens = (n or 0 for n in vocabulary.agg(F.sum("words"), F.sum("tokens")).first())
    total, kinds = tokens + texts, words + (texts > 0)
    uses = id_uses(lessons, symbols)
    uses[boundary] += texts
    model = train_model(lessons, uses, boundary)
    sent = docs.sparkSession.sparkContext.broadcast((model, uses))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = carried(docs, text_col).withColumn("chunk", F.pmod(F.xxhash64("row", "text"), F.lit(size.chunks))).repartition(partitions, "chunk")

    def ask(table: pa.Table) -> pa.Table:
        keys = distinct(split_words(table["text"], lower=True).hashes())[0]
        return kg.packed(table["chunk"][0].as_py(), keys, np.zeros(len(keys), np.uint8), size.buckets).drop_columns(["marks"])

    def look_up(requests: pa.Table, counted: pa.Table) -> pa.Table:
        """The count of each asked word, in the order asked."""
        known = np.frombuffer(b"".join(counted["keys"].to_pylist()), np.uint64)
        marks = np.frombuffer(b"".join(counted["marks"].to_pylist()), np.int64)
        found = []
        for blob in requests["keys"].to_pylist():
            own = np.frombuffer(blob, np.uint64)
            there = kg.among(own, known)
            answer = np.zeros(len(own), np.int64)
            answer[there] = marks[np.searchsorted(known, own[there])]
            found.append(answer.tobytes())
        return pa.table({"chunk": requests["chunk"], "bucket": requests["bucket"], "marks": pa.array(found, pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        (model, uses), store = sent.value, WordStore.of(tokenizer_path)
        split = split_words(table["text"], lower=True)
        keys, place = distinct(split.hashes())
        known = np.frombuffer(b"".join(answers.sort_by("bucket")["marks"].to_pylist()), np.int64)  # buckets follow the order of the hashes
        ids, begins = store.spell(split, keys, place)
        ids, ends = stream(ids, begins[split.first], boundary)
        text = np.repeat(np.arange(len(table)), np.diff(split.first))
        at = np.insert(begins[:-1] + text + 1, split.first[1:], ends[1:])  # each text's words, then its end
        chosen, fresh = model.chances(ids, ends, model.mixtures(), store.encoder.starts())
        chosen, fresh = (np.log(np.maximum(p, 1e-30), dtype=float) for p in (chosen, fresh[at]))
        # A word's first id, given that a word or the end begins; then its other ids, and that the word ends there.
        further = np.add.reduceat(chosen, at) - chosen[at]
        further[:-1] += np.where(ids[at[:-1]] == boundary, 0, fresh[1:])
        counts = np.insert(known[place], split.first[1:], texts)
        goes_on = count_share * counts / np.maximum(uses[ids[at]], 1) + (1 - count_share) * np.exp(further)
        mixed = plain_share * counts / max(total, 1) + (1 - plain_share) * np.exp(chosen[at] - fresh) * goes_on
        first = split.first[:-1] + np.arange(len(table))
        by_text = lambda x: np.add.reduceat(x, first)
        columns = (np.diff(split.first) + 1, by_text((counts > 0).astype(np.int64)), by_text(np.log10(counts + 1.0)), by_text(np.log10(np.maximum(mixed, 1e-300))))
        return pa.table({"row": table["row"], **{n.split()[0]: c for n, c in zip(RESULTS.split(", "), columns)}})

    requests = chunks.groupBy("chunk").applyInArrow(ask, "chunk bigint, bucket bigint, keys binary")
    answers = requests.groupBy("bucket").cogroup(vocabulary.groupBy("bucket")).applyInArrow(look_up, "chunk bigint, bucket bigint, marks binary")
    result = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, with_results(chunks.schema, RESULTS))
    scored = restored(result, docs, text_col, ["n_tokens", "n_known", "base_sum", "score"])
    base = F.col("base_sum") - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))
    return scored.withColumn("train_tokens", F.lit(total).cast("bigint")).withColumn("base_score", base).drop("base_sum")
