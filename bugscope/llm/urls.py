"""URL filters: every rule is tested at once by one bit-parallel automaton.

Glob rules are packed side by side into the bits of a few 64-bit words. Reading
a character shifts all states on by one and masks those whose next character
differs (Shift-And); states behind a wildcard also keep themselves. A batch of
URLs is read column by column, so each step is a handful of array operations
whatever the number of rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


class SiteRule(NamedTuple):
    """A decision for a host with its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: Sites named by the crawl policy; the longest rule that fits decides.
SITE_RULES = (
    SiteRule("com", "/", "allow"),
    SiteRule("example.com", "/en/", "block"),
    SiteRule("www.example.com", "/en/", "allow"),
    SiteRule("net", "/es/", "block"),
    SiteRule("net", "/fr/", "block"),
)

#: Pages blocked when no site rule fits. ``*`` stands for characters other than "/", ``**`` for any.
BLOCKED_PAGES = (
    "*casino*/**", "*poker*/**", "*betting*/**", "*porn*/**", "*xxx*/**", "*escort*/**", "*viagra*/**", "*payday-loan*/**",
    "*.ads.*/**", "*.adserver.*/**", "*.doubleclick.*/**", "*.tracking.*/**",
    "**/login", "**/signup", "**/cart", "**/checkout", "**/wp-admin/**", "**/cgi-bin/**",
    "**.jpg", "**.jpeg", "**.png", "**.gif", "**.mp3", "**.mp4", "**.zip", "**.gz", "**.exe", "**.css", "**.js",
)


class GlobAutomaton:
    """All globs in one set of state words; each must match a whole text."""

    def __init__(self, globs: Sequence[str]):
        starts, ends, steps, loops = [], [], [], []
        bit = 0
        for glob in globs:
            starts.append(bit)
            i = 0
            while i < len(raw := glob.encode()):
                if raw[i : i + 1] == b"*":
                    deep = raw[i : i + 2] == b"**"
                    loops.append((bit, deep))
                    i += 1 + deep
                else:
                    bit += 1
                    steps.append((bit, raw[i]))
                    i += 1
            ends.append(bit)
            bit += 1
        self.words = bit // 64 + 1
        self.start = self._mask(starts)
        self.ends = ends
        self.step = np.zeros((256, self.words), dtype=np.uint64)
        self.stay = np.zeros((256, self.words), dtype=np.uint64)
        for b, char in steps:
            self.step[char] |= self._mask([b])
        for b, deep in loops:
            kept = self.stay[ord("/")].copy()
            self.stay |= self._mask([b])
            if not deep:
                self.stay[ord("/")] = kept

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, dtype=np.uint64)
        for b in bits:
            mask[b // 64] |= np.uint64(1) << np.uint64(b % 64)
        return mask

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """One row per text, one column per glob."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")  # texts still being read stay in front
        chars = np.frombuffer(b"".join(texts), dtype=np.uint8)
        first = (np.cumsum(lengths) - lengths)[order]
        reading = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        state = np.tile(self.start, (len(texts), 1))
        one, top = np.uint64(1), np.uint64(63)
        for at, n in enumerate(reading):
            char = chars[first[:n] + at]
            now = state[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:n] = (moved & self.step[char]) | (now & self.stay[char])
        found = np.empty((len(texts), len(self.ends)), dtype=bool)
        for k, b in enumerate(self.ends):
            found[order, k] = (state[:, b // 64] >> np.uint64(b % 64)) & one != 0
        return found


def judge_urls(
    pages: DataFrame, rules: Sequence[SiteRule] = SITE_RULES, blocked: Sequence[str] = BLOCKED_PAGES, url: str = "url"
) -> DataFrame:
    """Every row of ``pages`` with host, path, rule and verdict of its URL.

    The host follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; the path goes on from there up to ``?``, ``#`` or the end.
    Both are empty where the URL is null or has no ``://``. A rule fits its host and
    the subdomains where the path starts with the rule's path; the longest decides,
    the first listed among equals. Without one, rule is null and the verdict is
    block if a glob of ``blocked`` matches host and path, else allow. Columns of
    ``pages`` named like the four results are replaced.
    """
    results = ("host", "path", "rule", "verdict")
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url), parts, i), F.lit(""))
    lower = F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase)
    others = [c for c in pages.columns if c not in results]
    split = pages.select(*others, lower.alias("host"), part(2).alias("path"))
    by_length = sorted(rules, key=lambda r: -len(r.name))
    # Hosts get a leading dot, so that a rule's host matches itself and subdomains alike.
    automaton = GlobAutomaton([f"*.{r.host}{r.path}**" for r in by_length] + list(blocked))
    names, verdicts = [r.name for r in by_length], [r.verdict for r in by_length]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [f".{h}{p}".encode() for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            found = automaton.matches(texts)
            fits, bad = found[:, : len(names)], found[:, len(names) :].any(axis=1)
            best = np.where(fits.any(axis=1), fits.argmax(axis=1) if names else 0, -1)
            rule = [names[i] if i >= 0 else None for i in best]
            verdict = [verdicts[i] if i >= 0 else "block" if b else "allow" for i, b in zip(best, bad)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())], names=[*batch.schema.names, "rule", "verdict"]
            )

    return split.mapInArrow(judge, StructType([*split.schema, StructField("rule", StringType()), StructField("verdict", StringType())]))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page; page texts are not read."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")).drop("url")
