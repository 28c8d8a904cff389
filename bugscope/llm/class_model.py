"""Scores of texts under a class-based bigram model (Brown clusters).

Words are assigned to classes by exchange: a word moves to the class in which the
class bigrams of the corpus become likeliest. A text's probability is that of each class
after the class before it times that of each word within its class.

Exchange runs in two steps. Frequent words and word endings, whose number is bounded by
their share of the corpus, are moved one by one on the driver; that gives each word a class
by which it is known to its follower. Then all rarer words of the training texts are moved
in Spark, each by its own counts of the classes before it, until the corpus gains little.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.components import stored
from bugscope.llm.languages import is_held_out

#: A word or an ending that makes up at least one in so many tokens is moved on the driver; there are at most twice as many.
ONE_IN = 20_000
ENDING_BYTES = 3
CLASSES, EXCHANGES, WORD_EXCHANGES = 64, 12, 4
#: Log-likelihood for each pair of neighbours that another exchange must gain.
LEAST_GAIN = 0.001
#: Weight of the overall class shares against a class's own followers, in tokens.
PRIOR_TOKENS = 50.0
#: Distinct words and neighbours that a task gathers before it hands on their counts, and tokens of texts scored with one dictionary.
COUNTED_WORDS, COUNTED_PAIRS, GROUP_TOKENS = 500_000, 8_000_000, 2_000_000
#: The token that ends every text; no word is empty.
END = b""


def tokens(text: str | None) -> list[bytes]:
    """Words between blanks with A-Z in lower case, then the end."""
    return [*(text or "").encode().lower().split(), END]


def count_tokens(texts: DataFrame) -> DataFrame:
    """word binary and n long for every distinct token of column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column("text"):
                found.update(tokens(text.as_py()))
                if len(found) > COUNTED_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Units(NamedTuple):
    """Numbers of the frequent words and, after them, of the frequent endings; the last is for all other words."""

    words: dict[bytes, int]
    endings: dict[bytes, int]

    @property
    def count(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, words: list[bytes]) -> np.ndarray:
        other, word, ending = self.count - 1, self.words.get, self.endings.get
        return np.array([u if (u := word(w)) is not None else ending(w[-ENDING_BYTES:], other) for w in words], dtype=np.int64)


def frequent_units(vocabulary: DataFrame, total: int) -> Units:
    """Words and endings that make up at least one in ONE_IN of ``total`` tokens, so at most ONE_IN of each."""
    often = F.col("n") * ONE_IN >= total
    words = [bytes(r.word) for r in vocabulary.where(often).orderBy(F.desc("n"), "word").collect()]
    rare = vocabulary.where(~often).groupBy(F.substring("word", -ENDING_BYTES, ENDING_BYTES).alias("word"))
    endings = [bytes(r.word) for r in rare.agg(F.sum("n").alias("n")).where(often).orderBy(F.desc("n"), "word").collect()]
    return Units({w: i for i, w in enumerate(words)}, {w: i for i, w in enumerate(endings, len(words))})


def count_unit_pairs(texts: DataFrame, units: Units) -> DataFrame:
    """a, b and n for neighbouring units of all texts; a text's first word follows an end."""
    shared = texts.sparkSession.sparkContext.broadcast(units)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, width = shared.value.of, shared.value.count
        end = int(of([END])[0])
        met: list[np.ndarray] = []
        waiting = 0

        def rows() -> Iterator[pa.RecordBatch]:
            pairs, times = np.unique(np.concatenate(met), return_counts=True)
            a, b = np.divmod(pairs, width)
            for i in range(0, len(pairs), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[i : i + 100_000]) for x in (a.astype(np.int32), b.astype(np.int32), times)], names=["a", "b", "n"])

        for batch in batches:
            for text in batch.column("text"):
                unit = of(tokens(text.as_py()))
                met.append(np.append(end, unit[:-1]) * width + unit)
                waiting += len(unit)
                if waiting > COUNTED_PAIRS:
                    yield from rows()
                    met, waiting = [], 0
        if met:
            yield from rows()

    return texts.select("text").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def class_neighbours(pairs: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each unit stands before (first) and after (second) each class: an array of 2 x units x CLASSES."""
    shape = (2, len(classes), CLASSES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * len(classes) * CLASSES)
        for batch in batches:
            a, b, n = (batch.column(c).to_numpy().astype(np.int64) for c in ("a", "b", "n"))
            places = np.append(a * CLASSES + classes[b], (len(classes) + b) * CLASSES + classes[a])
            sums += np.bincount(places, weights=np.append(n, n), minlength=len(sums))
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[seen])], names=["place", "n"])

    rows = pairs.mapInArrow(count, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(2 * len(classes) * CLASSES)
    found[rows["place"]] = rows["n"]
    return found.reshape(shape)


def class_pairs(before: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each class."""
    found = np.zeros((CLASSES, CLASSES))
    np.add.at(found, classes, before)
    return found


def exchange(neighbours: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Move each unit in turn to the class in which the class bigrams become likeliest.

    Counts between classes follow every move; those between a unit and the classes of
    its neighbours are of the start.
    """
    before, after = neighbours
    classes, pairs = classes.copy(), class_pairs(before, classes)
    part = lambda x: x * np.log(np.maximum(x, 1))
    for unit in range(len(classes)):
        out, into, n = before[unit], after[unit], np.array([before[unit].sum(), after[unit].sum()])
        own = classes[unit]
        pairs[own] -= out
        pairs[:, own] -= into
        np.maximum(pairs, 0, out=pairs)  # neighbours may have moved since they were counted
        sizes = np.stack([pairs.sum(axis=1), pairs.sum(axis=0)])
        gain = (part(pairs + out) - part(pairs)).sum(axis=1) + (part(pairs.T + into) - part(pairs.T)).sum(axis=1)
        gain -= (part(sizes + n[:, None]) - part(sizes)).sum(axis=0)
        best = int(gain.argmax())
        pairs[best] += out
        pairs[:, best] += into
        classes[unit] = best
    return classes


def class_likelihood(pairs: np.ndarray) -> float:
    """Log-likelihood of the class bigrams, up to a part that no exchange changes."""
    part = lambda x: float((x[x > 0] * np.log(x[x > 0])).sum())
    return part(pairs) - part(pairs.sum(axis=1)) - part(pairs.sum(axis=0))


def exchange_classes(pairs: DataFrame, units: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of each unit and the class bigrams of the best assignment found.

    Each step is one pass over the unit pairs; the driver holds CLASSES numbers for each
    unit. It ends when two steps in a row gain less than LEAST_GAIN for each pair.
    """
    classes = np.arange(units) % CLASSES
    best = (-np.inf, classes, np.zeros((CLASSES, CLASSES)))
    idle = 0
    for _ in range(EXCHANGES + 1):
        neighbours = class_neighbours(pairs, classes)
        found = class_pairs(neighbours[0], classes)
        reached = class_likelihood(found)
        idle = 0 if reached - best[0] > LEAST_GAIN * found.sum() else idle + 1
        if reached > best[0]:
            best = (reached, classes, found)
        if idle == 2:
            break
        classes = exchange(neighbours, classes)
    return best[1], best[2]


def count_predecessors(texts: DataFrame, units: Units, classes: np.ndarray) -> DataFrame:
    """For each word that is no unit of its own, how often it follows each class: word, before (classes) and n (as many counts)."""
    shared = texts.sparkSession.sparkContext.broadcast((units, classes))
    width = CLASSES

    def sparse(words: pa.Array, met: np.ndarray) -> pa.RecordBatch:
        row, before = np.nonzero(met)
        offsets = pa.array(np.searchsorted(row, np.arange(len(met) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (before.astype(np.int8), met[row, before].astype(np.int64))]
        return pa.RecordBatch.from_arrays([words, *lists], names=["word", "before", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, classes = shared.value
        index: defaultdict[bytes, int] = defaultdict(lambda: len(index))
        met: list[np.ndarray] = []
        waiting = 0

        def rows() -> Iterator[pa.RecordBatch]:
            words = list(index)
            known = classes[units.of(words)]
            rare = np.array([w not in units.words for w in words])
            places = np.concatenate(met)
            before = known[np.append(index[END], places[:-1])]  # every text ends in an end, so the next one follows it
            kept = rare[places]
            pairs, times = np.unique(places[kept] * width + before[kept], return_counts=True)
            word, before = np.divmod(pairs, width)
            named = pa.array(words, pa.binary())
            for start in range(0, len(words), 50_000):
                a, b = np.searchsorted(word, [start, start + 50_000])
                counts = np.zeros((min(50_000, len(words) - start), width))
                counts[word[a:b] - start, before[a:b]] = times[a:b]
                chosen = np.flatnonzero(rare[start : start + 50_000])
                yield sparse(named.take(pa.array(chosen + start)), counts[chosen])

        for batch in batches:
            for text in batch.column("text"):
                found = tokens(text.as_py())
                met.append(np.fromiter(map(index.__getitem__, found), dtype=np.int64, count=len(found)))
                waiting += len(found)
                if waiting > COUNTED_PAIRS or len(index) > COUNTED_WORDS:
                    yield from rows()
                    index.clear()
                    met, waiting = [], 0
        if met:
            yield from rows()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the rows of each word, which come one after the other."""
        last, held = None, np.zeros(width)
        for batch in batches:
            if not batch.num_rows:
                continue
            words = batch.column("word")
            new = np.append(words[0].as_py() != last, pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False))
            group = np.cumsum(new)  # from 1, or from 0 if the last word goes on
            row, before, n = _flat(batch)
            met = np.bincount(group[row] * width + before, weights=n, minlength=(group[-1] + 1) * width).reshape(-1, width)
            met[0] += held
            names = pa.concat_arrays([pa.array([last], pa.binary()), words.filter(pa.array(new))])
            done = slice(0 if last is not None else 1, group[-1])
            yield sparse(names[done], met[done])
            last, held = names[-1].as_py(), met[-1]
        if last is not None:
            yield sparse(pa.array([last], pa.binary()), held[None])

    schema = "word binary, before array<tinyint>, n array<long>"
    return texts.select("text").mapInArrow(count, schema).repartition("word").sortWithinPartitions("word").mapInArrow(add_up, schema)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, class before and count of every entry of a batch of predecessors."""
    lists = batch.column("before")
    rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
    return rows, lists.flatten().to_numpy().astype(np.int64), batch.column("n").flatten().to_numpy()


def best_classes(batch: pa.RecordBatch, follow: np.ndarray | None, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Likeliest class of each word of a batch of predecessors, and how often it follows each class.

    ``follow`` tells how often each class follows each; without it words begin in the class that most often stands before them.
    """
    row, before, n = _flat(batch)
    met = np.bincount(row * width + before, weights=n, minlength=batch.num_rows * width).reshape(-1, width)
    if follow is None:
        return met.argmax(axis=1), met
    gain = met @ np.log(follow + 0.1) - met.sum(axis=1, keepdims=True) * np.log(follow.sum(axis=0) + 1)
    return gain.argmax(axis=1), met


def exchange_words(predecessors: DataFrame, fixed: np.ndarray) -> tuple[np.ndarray | None, np.ndarray]:
    """Class bigrams by which each rarer word picks its class, and those that result.

    In each pass every word moves to the class that is likeliest after the classes before
    it; ``fixed`` has the bigrams that end in a frequent word. That never makes the corpus
    less likely. It ends when a pass gains less than LEAST_GAIN a token. Only the counts
    between classes are gathered.
    """
    width = len(fixed)
    before, reached = None, -np.inf
    for _ in range(WORD_EXCHANGES):
        follow = before

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((width, width))
            for batch in batches:
                chosen, met = best_classes(batch, follow, width)
                sums += met.T @ np.eye(width)[chosen]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "n"])

        rows = predecessors.mapInArrow(count, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        after = fixed.copy().ravel()
        after[rows["place"]] += rows["n"]
        after = after.reshape(fixed.shape)
        now = class_likelihood(after)
        if now - reached <= LEAST_GAIN * after.sum():
            break
        reached, before = now, after
    return follow, after


class ClassModel(NamedTuple):
    """Everything but the word counts: sizes of the corpus, classes of the units, and log10 probabilities."""

    tokens: int
    words: int
    units: Units
    classes: np.ndarray
    follow: np.ndarray  # of a class after a class
    class_total: np.ndarray  # what a word's count + 1 is divided by within its class
    unknown: np.ndarray  # of a word that training never met, after a class


def learn_classes(texts: DataFrame, vocabulary: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Fit the model to column ``text``, whose token counts ``vocabulary`` holds.

    Returns it with the table of all words: word, n and class.
    """
    total, words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    units = frequent_units(vocabulary, total)
    pairs = stored(count_unit_pairs(texts, units), "pairs")
    classes, _ = exchange_classes(pairs, units.count)
    frequent = class_neighbours(pairs.where(F.col("b") < len(units.words)), classes)[1]
    fixed = class_pairs(frequent, classes).T  # how often each class precedes the frequent words of each
    predecessors = stored(count_predecessors(texts, units, classes), "predecessors")
    follow, found = exchange_words(predecessors, fixed)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, met = best_classes(batch, follow, len(fixed))
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(met.sum(axis=1).astype(np.int64)), pa.array(chosen.astype(np.int32))], names=["word", "n", "class"])

    own = texts.sparkSession.createDataFrame([(w, int(classes[i])) for w, i in units.words.items()], "word binary, class int")
    chosen = predecessors.mapInArrow(choose, "word binary, n long, class int").union(vocabulary.join(own, "word").select("word", "n", "class"))
    chosen = stored(chosen, "classes")
    sizes = np.ones(CLASSES)  # each class keeps room for one unknown word
    for row in chosen.groupBy("class").agg(F.count("*") + F.sum("n")).collect():
        sizes[row[0]] += row[1]
    share = sizes / sizes.sum()
    likely = (found + PRIOR_TOKENS * share) / (found.sum(axis=1, keepdims=True) + PRIOR_TOKENS)
    return ClassModel(total, words, units, classes, np.log10(likely), np.log10(sizes), np.log10(likely @ (1 / sizes))), chosen


def score_texts(docs: DataFrame, vocabulary: DataFrame, model: ClassModel) -> DataFrame:
    """Log10 probabilities of every row's whole text.

    ``docs`` has doc_id, held_out and text; null texts count as empty ones, which are only
    an end. Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (single words with one added to every count) and score (the
    class model). ``vocabulary`` has word, n and class. Texts are dealt to groups of bounded length, each of which is scored
    with the counts of just its own words.
    """
    words = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] / 6
    count = F.lit(int(words // GROUP_TOKENS) + 1)
    rows = docs.select("doc_id", "held_out", "text", F.pmod(F.xxhash64("doc_id", "text"), count).alias("part"))

    def distinct(group: pa.Table) -> pa.Table:
        found: set[bytes] = set()
        for text in group["text"]:
            found.update(tokens(text.as_py()))
        return pa.table({"part": pa.repeat(group["part"][0], len(found)), "word": pa.array(list(found), pa.binary())})

    sought = rows.groupBy("part").applyInArrow(distinct, "part long, word binary")
    counted = sought.join(vocabulary, "word", "left").select("part", "word", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("class", F.lit(0)).alias("class"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(group: pa.Table, counts: pa.Table) -> pa.Table:
        model = shared.value
        words, n = counts["word"].to_pylist(), counts["n"].to_numpy()
        place = {w: i for i, w in enumerate(words)}.__getitem__
        known, kind = model.classes[model.units.of(words)], counts["class"].to_numpy()
        base = np.log10(n + 1) - np.log10(model.tokens + model.words + 1)
        inside = np.log10(n + 1) - model.class_total[kind]
        end = known[place(END)]
        found = []
        for text in group["text"]:
            at = np.fromiter(map(place, tokens(text.as_py())), dtype=np.int64)
            before = np.append(end, known[at[:-1]])
            steps = np.where(n[at] > 0, inside[at] + model.follow[before, kind[at]], model.unknown[before])
            found.append((len(at), int((n[at] > 0).sum()), float(base[at].sum()), float(steps.sum())))
        columns = list(zip(*found))
        return pa.table({
            "doc_id": group["doc_id"], "held_out": group["held_out"], "n_tokens": pa.array(columns[0], pa.int64()), "n_known": pa.array(columns[1], pa.int64()),
            "train_tokens": pa.array([model.tokens] * len(found), pa.int64()), "base_score": columns[2], "score": columns[3],
        })

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("part").cogroup(counted.groupBy("part")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents`` under a model learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", is_held_out(7, 2).alias("held_out"))
    training = docs.where("not held_out")
    vocabulary = stored(count_tokens(training), "vocabulary")
    model, words = learn_classes(training, vocabulary)
    return score_texts(docs, words, model)
