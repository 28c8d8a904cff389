"""Help for people who sort bug reports: common crashes, repeated reports and likely owners."""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugscope import rules
from bugscope.functions import function_mentions, is_fixed, is_open, summary_text, summary_words
from bugscope.operators.ranking import top_per_group
from bugscope.session import fresh_dir
from bugscope.sources.writers import stage

#: Texts of up to SHORT words meet by what is left when a few words are left out, longer ones by single words.
SHORT = 12

#: Sets of words left from short texts that one task makes and sorts.
LEFT = 200_000

#: Entries of points that one task takes at a time when it adds up points, and a quarter of the asked functions.
CELLS = 100_000


def crash_stacks(rows: DataFrame, pattern: str = rules.FRAME_PATTERN) -> DataFrame:
    """Distinct call stacks pasted into summaries, with the bugs and datasets that show them.

    A stack is the function names of all frames in order, joined by spaces; summaries without
    frames are left out. Rows are first reduced to bugs, then to datasets, so that a crash
    which everybody reports is counted by many tasks.
    """
    frames = F.regexp_extract_all(summary_text("summary"), F.lit(pattern), 1)
    seen = [F.min("first_changed").alias("first_changed"), F.max("last_changed").alias("last_changed")]
    bugs = (
        rows.select("dataset", "bug_id", F.array_join(frames, " ").alias("stack"), F.col("changed").alias("first_changed"), F.col("changed").alias("last_changed"))
        .where("stack <> ''")
        .groupBy("stack", "dataset", "bug_id").agg(*seen)
    )
    datasets = bugs.groupBy("stack", "dataset").agg(F.count(F.lit(1)).alias("bugs"), *seen)
    stacks = datasets.groupBy("stack").agg(F.sum("bugs").alias("bugs"), F.count(F.lit(1)).alias("datasets"), *seen)
    return stacks.select("stack", F.size(F.split("stack", " ")).alias("frames"), "bugs", "datasets", "first_changed", "last_changed")


def worded_bugs(states: DataFrame) -> DataFrame:
    """Current bugs of named datasets whose summary has words: whether they are open, and hashes of
    their distinct words, which differ from dataset to dataset."""
    words = F.array_sort(F.array_distinct(F.transform(summary_words("summary"), lambda w: F.xxhash64("dataset", w))))
    bugs = states.where("dataset is not null").select("dataset", "bug_id", is_open("status").alias("open"), words.alias("words"))
    return bugs.where(F.size("words") > 0)


def distinct_texts(bugs: DataFrame) -> DataFrame:
    """One row per dataset and set of words, under the first bug that has it, with the number of its words.

    Words that stand in exactly the same texts, like the addresses of one call stack, are kept as
    one ``mark`` with their ``number``; marks of the rarest words come first."""
    first = F.min(F.struct("bug_id", "open")).alias("first")
    texts = bugs.groupBy("dataset", "words").agg(first).select("dataset", "first.*", F.explode("words").alias("word"))
    users = [F.bit_xor(F.xxhash64("dataset", "bug_id", F.lit(i))) for i in range(2)]
    uses = texts.groupBy("word").agg(F.count(F.lit(1)).alias("uses"), F.xxhash64(F.count(F.lit(1)), *users).alias("mark"))
    # One word stands for all with its mark, so that a text gathers each mark once.
    marks = uses.groupBy("mark").agg(F.min("uses").alias("uses"), F.count(F.lit(1)).cast("int").alias("number"), F.min("word").alias("word"))
    ordered = F.array_sort(F.collect_list(F.struct("uses", "mark", "number")))
    return texts.join(marks, "word").groupBy("dataset", "bug_id", "open").agg(F.sum("number").cast("int").alias("size"), ordered.alias("marks"))


def spare_words(size: Column, percent: int) -> Column:
    """How many words a text of ``size`` words can have that one ``percent`` alike lacks."""
    return size - F.ceil(size * percent / 100).cast("int")


def shortened(words: Column, spare: Column, most: int) -> Column:
    """What is left of an array of hashes without up to ``spare`` of them, ``most`` at most: ``(key, last, out)``."""
    whole = F.aggregate(words, F.lit(0).cast("long"), lambda a, w: a.bitwiseXOR(w))
    levels = [F.array(F.struct(whole.alias("key"), F.lit(0).alias("last"), F.lit(0).alias("out")))]

    def without_one_more(c):
        later = F.slice(words, c["last"] + 1, F.size(words))
        return F.transform(later, lambda w, i: F.struct(c["key"].bitwiseXOR(w).alias("key"), (c["last"] + i + 1).alias("last"), (c["out"] + 1).alias("out")))

    for out in range(1, most + 1):
        levels.append(F.flatten(F.transform(F.when(spare >= out, levels[-1]).otherwise(F.slice(levels[-1], 1, 0)), without_one_more)))
    return F.concat(*levels)


def nearest_short_texts(texts: DataFrame, percent: int) -> DataFrame:
    """``(dataset, bug_id, best)`` from short texts, ``best`` being the distance and the earlier bug.

    Two texts that are alike become equal when each leaves out its few other words. Of all texts
    that leave the same words, only the first of each size can be the answer, so no pairs are made.
    What a text leaves is made in the task that has all texts with the same rarest word left.
    """
    longest = SHORT * 100 // percent
    most = longest - -(-longest * percent // 100)
    out = F.col("out")
    hashes = F.flatten(F.transform("marks", lambda m: F.transform(F.sequence(F.lit(1), m["number"]), lambda i: F.xxhash64(m["mark"], i))))
    short = texts.where(F.col("size") <= longest).select("dataset", "bug_id", "open", "size", spare_words(F.col("size"), percent).alias("spare"), hashes.alias("hashes"))
    heads = short.select("*", F.posexplode(F.slice("hashes", 1, F.col("spare") + 1)).alias("before", "head"))
    heads = heads.select("dataset", "head", "bug_id", "open", "size", "before", (F.col("spare") - F.col("before")).alias("spare"), F.slice("hashes", F.col("before") + 2, F.col("size")).alias("rest"))
    # Many rows are made from each one exchanged. Counted before, they are dealt so that tasks can sort them in memory.
    sizes = texts.where(F.col("size") <= longest).groupBy("size").count().collect()
    made = sum(n * comb(size, less) for size, n in sizes for less in range(size - -(-size * percent // 100) + 1))
    partitions = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), made // LEFT)
    heads = heads.repartition(partitions, "dataset", "head")
    left = heads.select("dataset", "head", "bug_id", "open", "size", "before", F.inline(shortened(F.col("rest"), F.col("spare"), most)))
    left = left.select("dataset", "head", "key", "bug_id", "open", "size", (F.col("size") - F.col("before") - out).alias("kept"))
    earlier = Window.partitionBy("dataset", "head", "kept", "key").orderBy("bug_id").rowsBetween(Window.unboundedPreceding, -1)
    firsts = [F.min(F.when(F.col("size") - F.col("kept") == more, F.col("bug_id"))).over(earlier).alias(f"first{more}") for more in range(most + 1)]
    found = F.array(*[F.struct((-F.col("kept") / (F.col("size") + more)).alias("distance"), F.col(f"first{more}").alias("original")) for more in range(most + 1)])
    alike = F.filter(found, lambda f: f["original"].isNotNull() & (-f["distance"] >= percent / 100))
    return left.select("*", *firsts).where("open").select("dataset", "bug_id", F.array_min(alike).alias("best")).where("best is not null")


def nearest_long_texts(texts: DataFrame, percent: int) -> DataFrame:
    """The same from long texts, which meet by one of their rarest words and are compared in the
    task that has all texts with it. Words with the same mark are sent and compared as one."""
    words = F.flatten(F.transform("marks", lambda m: F.array_repeat(m, m["number"])))
    rarest = F.filter(F.slice(words, 1, spare_words(F.col("size"), percent) + 1), lambda m: m["uses"] > 1)
    keys = F.array_distinct(F.transform(rarest, lambda m: m["mark"]))
    long = texts.where(F.col("size") > SHORT)
    met = long.select("dataset", "bug_id", "open", "size", F.col("marks.mark").alias("marks"), F.col("marks.number").alias("weights"), F.explode(keys).alias("key"))
    found = met.groupBy("dataset", "key").applyInPandas(lambda some: nearest_of_group(some, percent), "dataset string, bug_id long, distance double, original long")
    return found.select("dataset", "bug_id", F.struct("distance", "original").alias("best"))


def nearest_of_group(texts: pd.DataFrame, percent: int, rows: int = 500, columns: int = 500) -> pd.DataFrame:
    """For each open text the most similar earlier one, if alike enough; compared ``rows`` at a time."""
    texts = texts.sort_values("bug_id", ignore_index=True)
    sizes, bugs = texts["size"].to_numpy(), texts["bug_id"].to_numpy()
    owner = np.repeat(np.arange(len(texts)), texts["marks"].str.len())
    _, first, mark, uses = np.unique(np.concatenate(texts["marks"].to_numpy()), return_index=True, return_inverse=True, return_counts=True)
    weight = np.concatenate(texts["weights"].to_numpy())[first].astype("float32")
    common = np.flatnonzero(uses > 1)
    asked = np.flatnonzero(texts["open"].to_numpy(bool))
    found = []
    for start in range(0, len(asked), rows):
        mine = asked[start:start + rows]
        shared = np.zeros((len(mine), mine[-1] + 1), "float32")
        for at in range(0, len(common), columns):
            some = common[at:at + columns]
            place = np.full(len(uses), -1)
            place[some] = np.arange(len(some))
            has = np.zeros((mine[-1] + 1, len(some)), "float32")
            here = (place[mark] >= 0) & (owner <= mine[-1])
            has[owner[here], place[mark[here]]] = 1
            shared += (has[mine] * weight[some]) @ has.T
        shared = shared.astype(float)
        similarity = shared / (sizes[mine][:, None] + sizes[None, :mine[-1] + 1] - shared)
        similarity[np.arange(mine[-1] + 1)[None, :] >= mine[:, None]] = 0
        best = similarity.argmax(axis=1)
        score = similarity[np.arange(len(mine)), best]
        alike = score >= percent / 100
        found.append(pd.DataFrame({"bug_id": bugs[mine[alike]], "distance": -score[alike], "original": bugs[best[alike]]}))
    found = pd.concat(found) if found else pd.DataFrame({"bug_id": [], "distance": [], "original": []})
    return found.assign(dataset=texts["dataset"][0])[["dataset", "bug_id", "distance", "original"]]


def likely_duplicates(bugs: DataFrame, texts: DataFrame, percent: int = 80) -> DataFrame:
    """The earlier bug of its dataset that each open bug most resembles, if they share enough words.

    ``bugs`` come from :func:`worded_bugs`, ``texts`` from :func:`distinct_texts`. Similarity is
    the number of words both summaries have over that of all words of either, ``percent`` of a
    hundred at least, which must be above 75. Ties go to the smallest bug_id.
    A bug whose words an earlier one has too repeats the first of those. So only the first bug
    of each text is compared with others, and only with their first bugs. Long texts that are
    nearly all alike are compared pair by pair, inside a task.
    """
    if not 75 < percent <= 100:
        raise ValueError("percent must be above 75 and at most 100")
    firsts = bugs.groupBy("dataset", "words").agg(F.min("bug_id").alias("original"))
    copies = bugs.where("open").join(firsts, ["dataset", "words"]).where("bug_id > original")
    copies = copies.select("dataset", "bug_id", "original", F.lit(1.0).alias("similarity"))

    found = nearest_short_texts(texts, percent).unionByName(nearest_long_texts(texts, percent))
    best = found.groupBy("dataset", "bug_id").agg(F.min("best").alias("best"))
    return best.select("dataset", "bug_id", "best.original", (-F.col("best.distance")).alias("similarity")).unionByName(copies)


def suggest_assignees(states: DataFrame, k: int = rules.REPORT_TOP_K, cells: int = CELLS) -> DataFrame:
    """For each open bug, the ``k`` assignees who fixed most bugs that mention the same functions.

    Each fixed bug of the dataset gives its assignee one point for every function it shares with
    the open one. Open bugs that mention the same functions are answered together. Pasted call
    stacks make long lists of functions that thousands of assignees share in part, so the sums of
    all assignees are never kept: the assignees of a dataset are dealt into blocks of about
    ``cells`` entries and the lists into larger tiles, one task adds up the points of a block for
    one list after the other, and only its ``k`` best go on. The result names no functions, so they
    are exchanged as hashes that differ from dataset to dataset, and what is found for a list has its hash.
    """
    spark = states.sparkSession
    work = fresh_dir(spark, "suggested-assignees")
    functions = F.array_sort(F.array_distinct(F.transform(function_mentions(summary_text("summary")), lambda f: F.xxhash64("dataset", f))))
    bugs = states.where("dataset is not null").select("dataset", "bug_id", "assignee", is_open("status").alias("open"), is_fixed("resolution").alias("fixed"), functions.alias("functions"))
    bugs = stage(spark, bugs.where((F.size("functions") > 0) & F.expr("open or fixed and assignee is not null")), f"{work}/bugs")
    fixed = bugs.where("not open").select("dataset", "assignee", F.explode("functions").alias("function"))
    points = stage(spark, fixed.groupBy("dataset", "function", "assignee").agg(F.count(F.lit(1)).alias("points")), f"{work}/points")
    waiting = bugs.where("open").withColumn("list", F.xxhash64("functions"))
    asked = stage(spark, waiting.select("dataset", "list", "functions").distinct(), f"{work}/asked")

    blocks = points.groupBy("dataset").agg(F.ceil(F.count(F.lit(1)) / cells).cast("int").alias("blocks"))
    # Points go to every tile of their dataset. Entries of lists are bare numbers, so a tile can take more of them.
    tiles = asked.groupBy("dataset").agg(F.ceil(F.sum(F.size("functions")) / (4 * cells)).cast("int").alias("tiles"))
    shape = F.broadcast(blocks.join(tiles, "dataset"))
    block, tile = F.expr("pmod(xxhash64(assignee), blocks)").cast("int"), F.expr("pmod(list, tiles)").cast("int")
    points = points.join(shape, "dataset").select("dataset", block.alias("block"), F.explode(F.expr("sequence(0, tiles - 1)")).alias("tile"), "function", "assignee", "points")
    asked = asked.join(shape, "dataset").select("dataset", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), tile.alias("tile"), "list", "functions")
    cell = ["dataset", "block", "tile"]
    best = asked.groupBy(*cell).cogroup(points.groupBy(*cell)).applyInPandas(
        lambda lists, given: best_in_block(lists, given, k), "list long, assignee string, score long",
    )
    top = top_per_group(best, ["list"], [F.desc("score"), F.asc("assignee")], k)
    return waiting.select("dataset", "bug_id", "list").join(top, "list").select("dataset", "bug_id", "rank", "assignee", "score")


def best_in_block(lists: pd.DataFrame, given: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each list of functions, the ``k`` assignees of ``given`` with most points, ties by name."""
    names, who = np.unique(given["assignee"].to_numpy(object), return_inverse=True)
    points = given["points"].to_numpy()
    places = given.groupby("function").indices
    found = []
    for row, functions in enumerate(lists["functions"]):
        at = [places[f] for f in functions if f in places]
        if at:
            at = np.concatenate(at)
            scores = np.bincount(who[at], points[at], len(names)).astype("int64")
            some = np.flatnonzero(scores)
            # One number orders by score, then by place among the sorted names.
            order = scores[some] * len(names) - some
            best = some[np.argpartition(-order, k - 1)[:k]] if len(some) > k else some
            found.append((np.full(len(best), row), best, scores[best]))
    rows, best, scores = map(np.concatenate, zip(*found)) if found else (np.empty(0, int),) * 3
    return pd.DataFrame({"list": lists["list"].to_numpy()[rows], "assignee": names[best], "score": scores})
