"""Best-fit packing of pieces into sequences, planned on their length histogram.

The configuration linear program has a variable for each way to fill a
sequence with lengths and asks that every length be covered.  It is solved by
multiplicative weights: the price of a length falls with each filling that
holds it, and a knapsack over the capacity finds the dearest filling at these
prices.  The fractional amounts of the fillings are scaled to the histogram and
rounded down, and what they leave is packed by best fit, longest first.  The
histogram has at most ``capacity`` rows, so planning costs the same for any
number of pieces; Spark then only numbers the pieces of each length and looks
up their places.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfolio.llm.ranks import rank_within
from clubfolio.llm.tokens import token_pieces
from clubfolio.sources.sinks import materialize

Pattern = tuple[tuple[int, int], ...]


def dearest_filling(lengths: np.ndarray, prices: np.ndarray, supply: np.ndarray, capacity: int) -> Pattern:
    """The filling of highest total price, as (length, copies), by dynamic programming over the room used.

    The table allows any number of copies; copies beyond the supply are left out.
    """
    best = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = int(np.searchsorted(lengths, room, "right"))
        gain = best[room - lengths[:fits]] + prices[:fits]
        top = int(gain.argmax())
        if gain[top] > best[room - 1]:
            best[room], chosen[room] = gain[top], top
        else:
            best[room] = best[room - 1]
    copies: dict[int, int] = {}
    room = capacity
    while room > 0:
        if chosen[room] < 0 or best[room] == best[room - 1]:
            room -= 1
            continue
        item = int(chosen[room])
        copies[item] = copies.get(item, 0) + 1
        room -= int(lengths[item])
    return tuple((int(lengths[i]), min(n, int(supply[i]))) for i, n in sorted(copies.items(), reverse=True) if supply[i])


def solve_configurations(histogram: dict[int, int], capacity: int, steps: int = 250, rate: float = 1.0) -> dict[Pattern, float]:
    """Fillings and the fractional number of sequences that use each; together they hold as much as the histogram.

    A length's weight is multiplied by exp(-rate * gain) whenever a filling
    covers more of it, measured in average coverages.  Long pieces start with a
    higher price for their length, since they leave fewer choices.
    """
    if not histogram:
        return {}
    lengths = np.array(sorted(histogram), np.int64)
    supply = np.array([histogram[x] for x in lengths], np.int64)
    value = np.log(lengths * (1 + lengths / capacity))
    covered = np.zeros(len(lengths))
    used: dict[Pattern, int] = {}
    for _ in range(steps):
        weight = value - rate * covered / supply * supply.sum() / max(covered.sum(), 1)
        filling = dearest_filling(lengths, np.exp(weight - weight.max()), supply, capacity)
        used[filling] = used.get(filling, 0) + 1
        covered[np.searchsorted(lengths, [x for x, _ in filling])] += [n for _, n in filling]
    scale = (lengths * supply).sum() / (lengths * covered).sum()
    return {filling: times * scale for filling, times in used.items()}


def round_down(fillings: dict[Pattern, float], histogram: dict[int, int]) -> list[tuple[Pattern, int]]:
    """Whole numbers of sequences for each filling, most used first; no length is used beyond its count."""
    left = dict(histogram)
    plan = []
    for filling, amount in sorted(fillings.items(), key=lambda f: (-f[1], f[0])):
        times = min(int(amount), *[left[x] // n for x, n in filling])
        if times > 0:
            plan.append((filling, times))
            for x, n in filling:
                left[x] -= n * times
    return plan


def best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Pack every piece, longest first, into the fullest open sequence that has room; equal sequences are one entry."""
    rooms: dict[int, dict[Pattern, int]] = {capacity: {}}
    done: dict[Pattern, int] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = min((r for r in rooms if r >= length and rooms[r]), default=None)
            if room is None:
                each = min(capacity // length, left)
                opened = left // each
                rooms.setdefault(capacity - each * length, {})
                filling = ((length, each),)
                target = rooms[capacity - each * length]
                target[filling] = target.get(filling, 0) + opened
                left -= opened * each
                continue
            filling, many = next(iter(rooms[room].items()))
            each = min(room // length, left)
            taken = min(many, left // each)
            if taken == many:
                del rooms[room][filling]
            else:
                rooms[room][filling] = many - taken
            joined = (*filling, (length, each))
            target = rooms.setdefault(room - each * length, {})
            target[joined] = target.get(joined, 0) + taken
            left -= taken * each
    for fillings in rooms.values():
        for filling, many in fillings.items():
            done[filling] = done.get(filling, 0) + many
    return list(done.items())


def plan_packing(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Fillings and how many sequences use each; together they hold every piece exactly once."""
    left = {x: n for x, n in histogram.items() if n and x < capacity}
    plan = [(((capacity, 1),), histogram[capacity])] if histogram.get(capacity) else []
    for filling, many in round_down(solve_configurations(left, capacity), left):
        plan.append((filling, many))
        for x, n in filling:
            left[x] -= n * many
    return plan + best_fit({x: n for x, n in left.items() if n}, capacity)


def pack_pieces(pieces: DataFrame, key: list[str], capacity: int = 1024, rows_per_task: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    ``key`` identifies a row.  Sequences have no gaps from offset 0 on.  A
    length that most pieces share is numbered in parts, so no task holds all
    of its rows.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(not 1 <= x <= capacity for x in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    rows = []
    next_rank = dict.fromkeys(histogram, 0)
    sequence = 0
    for filling, many in plan_packing(histogram, capacity):
        offset = 0
        for length, each in filling:
            rows.append((length, next_rank[length], each, sequence, offset))
            next_rank[length] += each * many
            offset += length * each
        sequence += many
    table = np.array(sorted(rows) or [(0, 0, 1, 0, 0)], np.int64)
    places = spark.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = places.value
        bits = 40
        row = np.searchsorted((table[:, 0] << bits) + table[:, 1], (length.to_numpy() << bits) + rank.to_numpy(), "right") - 1
        _, first, each, sequence, offset = table[row].T
        turn = rank.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + turn // each, "offset": offset + turn % each * length.to_numpy()})

    parts = max(1, -(-max(histogram.values(), default=0) // rows_per_task))
    ranked = rank_within(pieces, ["length"], key, parts, "_rank").withColumn("_place", place("length", "_rank"))
    return ranked.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Pack whole documents as token pieces; see ``token_pieces`` and ``pack_pieces``.

    Returns doc_id, piece, start, length, ids, sequence_id and offset.  The ids
    of a sequence's pieces, joined in the order of ``offset``, are the sequence.
    """
    return pack_pieces(materialize(token_pieces(docs, capacity, end_id, folder)), ["doc_id", "piece"], capacity)


def packing_digest(docs: DataFrame, capacity: int = 1024, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Where ``pack_documents`` puts every piece, with the checksum ``ids_crc32`` in place of the ids."""
    pieces = token_pieces(docs, capacity, end_id, folder).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(materialize(pieces), ["doc_id", "piece"], capacity)
