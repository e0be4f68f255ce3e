"""URL filters: all wildcard rules matched at once by a bit-parallel automaton.

Every rule is a glob over the canonical URL ``.host/path``.  The literals of
all globs are packed into one row of 64-bit words, one bit for a state, and
the whole rule set advances by a few word operations for each byte of the URL
(extended Shift-And).  A ``*`` keeps the state before it alive: in the host
over any byte but ``/``, in the path over any byte.  URLs of a batch advance
side by side, so Python runs per byte position, not per URL.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubfolio.llm.textbytes import text_slices

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for URLs that fit a glob; ``name`` is the rule as its author wrote it."""

    glob: str
    verdict: str
    name: str | None


def site_rule(site: str, verdict: str) -> Rule:
    """Rule for a host with its subdomains and the paths that begin as given, such as ``example.org/es/``."""
    return Rule(f"*.{site}*", verdict, site)


class Automaton:
    """Shift-And masks of a rule list; the first rule of the list that fits a URL wins."""

    def __init__(self, globs: list[str]):
        keep_bits, host_bits, accept, literals = [], [], [], []
        owners: list[int] = []
        begins: list[int] = []
        state = 0
        for number, glob in enumerate(globs):
            begins.append(state)
            literals.append(None)
            in_host = True
            text = glob.encode()
            for at, byte in enumerate(text):
                if byte == ord("*"):
                    (host_bits if in_host and at + 1 < len(text) else keep_bits).append(state)
                    continue
                in_host = in_host and byte != ord("/")
                state += 1
                literals.append(byte)
            accept.append(state)
            owners += [number] * (state + 1 - len(owners))
            state += 1
        words = state // 64 + 1
        self.owners = np.array(owners, np.int64)
        self.begin, self.accept = self._mask(begins, words), self._mask(accept, words)
        self.enter = np.zeros((256, words), np.uint64)
        for bit, byte in enumerate(literals):
            if byte is not None:
                self.enter[byte, bit // 64] |= np.uint64(1) << np.uint64(bit % 64)
        self.stay = np.tile(self._mask(keep_bits + host_bits, words), (256, 1))
        self.stay[ord("/")] = self._mask(keep_bits, words)

    @staticmethod
    def _mask(bits: list[int], words: int) -> np.ndarray:
        out = np.zeros(words, np.uint64)
        for bit in bits:
            out[bit // 64] |= np.uint64(1) << np.uint64(bit % 64)
        return out

    def first_match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of the first rule that fits each text, or -1."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = offsets[:-1][order], lengths[order]
        states = np.tile(self.begin, (len(order), 1))
        one, carry = np.uint64(1), np.uint64(63)
        for at in range(int(lengths[0]) if len(order) else 0):
            running = int(np.searchsorted(-lengths, -at, "left"))
            byte = data[starts[:running] + at]
            now = states[:running]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> carry
            states[:running] = (moved & self.enter[byte]) | (now & self.stay[byte])
        found = states & self.accept
        word = (found != 0).argmax(axis=1)
        bits = found[np.arange(len(order)), word]
        lowest = bits & (~bits + one)
        place = np.zeros(len(order), np.int64)
        place[bits != 0] = np.log2(lowest[bits != 0].astype(np.float64)).astype(np.int64)
        out = np.empty(len(order), np.int64)
        out[order] = np.where(bits != 0, self.owners[np.minimum(word * 64 + place, len(self.owners) - 1)], -1)
        return out


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(_after_scheme(url), "/", 1)).otherwise("")
    return F.translate(F.substring_index(F.substring_index(rest, "?", 1), "#", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    rest = F.substring_index(F.substring_index(_after_scheme(url), "?", 1), "#", 1)
    slash = F.instr(rest, "/")
    return F.when((F.instr(url, "://") > 0) & (slash > 0), F.substr(rest, slash)).otherwise("")


def _after_scheme(url: Column) -> Column:
    return F.substr(url, F.instr(url, "://") + F.lit(3))


def judge_urls(pages: DataFrame, url: str, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row; other columns stay, unless they have these names.

    Where several rules fit a URL, one with a name wins over one without, then
    the longer glob, then the earlier.  A row that no rule fits gets the
    ``default`` verdict and a null rule.  Null URLs and URLs without ``://``
    have an empty host and path and fit no named rule.  Equal URLs get equal
    verdicts; an empty table gives an empty result.
    """
    ranked = sorted(rules, key=lambda r: (r.name is None, -len(r.glob)))
    automaton = Automaton([r.glob for r in ranked])

    @F.pandas_udf(T.IntegerType())
    def winner(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.string())
        found = [automaton.first_match(x.data, x.offsets) for x in text_slices(column)]
        return pd.Series(np.concatenate(found) if found else np.zeros(0), dtype="int32")

    names = F.array(*[F.lit(r.name).cast("string") for r in ranked], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked], F.lit(default))
    link = F.col(f"`{url}`")
    rows = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict") or c == url],
                        host_of(F.coalesce(link, F.lit(""))).alias("_host"),
                        path_of(F.coalesce(link, F.lit(""))).alias("_path"))
    rows = rows.withColumn("_won", winner(F.concat(F.lit("."), "_host", "_path")))
    place = F.when(F.col("_won") < 0, F.lit(len(ranked))).otherwise(F.col("_won"))
    return (rows.withColumn("_rule", F.get(names, place)).withColumn("_verdict", F.get(verdicts, place))
            .select(*[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                    F.col("_host").alias("host"), F.col("_path").alias("path"),
                    F.col("_rule").alias("rule"), F.col("_verdict").alias("verdict")))
