"""Character n-gram models: distributed counts, Kneser-Ney estimates, scoring.

A model is a DataFrame with one row per n-gram of one to ``order`` characters:
``gram``, ``value`` (what a text gains where this n-gram ends, usually a log
probability), ``backoff`` (added when this n-gram is the context of an unseen
longer one) and ``n`` (how often it was seen). Texts are scored by the usual
back-off rule: the longest known n-gram ending at a character decides.

The frequent n-grams of a model, at most ``HEAD_GRAMS``, are sent to every
task. Rarer ones stay distributed: a bit table of fixed size tells a task which
n-grams of a text may be among them, and only those are looked up with joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.tables import SENT_IDS, map_texts, stored

HEAD_GRAMS = 1 << 19   # n-grams sent to every task: 8 MB
RARE_BITS = 26         # log2 of the bits that mark the other n-grams: 8 MB
BLOCK = 1 << 19        # characters whose n-grams a task counts at once
SCORE_BLOCK = 1 << 17  # characters that a task scores at once
UNKNOWN = np.array([np.nan, 0], np.float32)
START = "\x02"         # stands before the first character of a text
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def blocks(texts, order: int, size: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (code points, text number, positions where an n-gram ends) per block.

    Every character ends exactly one n-gram. A text longer than a block goes on
    in the next one, which repeats the ``order - 1`` characters before the cut.
    """
    lead = np.full(order - 1, ord(START), np.uint32)
    parts, owners, held = [], [], 0
    for number, text in enumerate(texts):
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
        before = lead
        for at in range(0, len(codes), size):
            part = np.concatenate([before, codes[at:at + size]])
            parts.append(part)
            owners.append(number)
            held += len(part)
            before = part[len(part) - order + 1:]
            if held >= size:
                yield _joined(parts, owners, order)
                parts, owners, held = [], [], 0
    if parts:
        yield _joined(parts, owners, order)


def _joined(parts, owners, order):
    lengths = np.array([len(p) for p in parts])
    ends = np.ones(lengths.sum(), bool)
    starts = np.cumsum(lengths) - lengths
    for j in range(order - 1):
        ends[starts + j] = False
    return np.concatenate(parts), np.repeat(np.array(owners), lengths), np.flatnonzero(ends)


def keys(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """64-bit keys of the n-grams that end at each position, for lengths 1 to ``order``."""
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    found, power = [mixed], FACTOR
    for k in range(1, order):
        longer = found[-1].copy()
        longer[k:] += mixed[:-k] * power
        found.append(longer)
        with np.errstate(over="ignore"):
            power = power * FACTOR
    return found


def gram_keys(grams) -> np.ndarray:
    """The same keys for separate n-grams."""
    lengths = np.array([len(g) for g in grams], np.int64)
    codes = np.frombuffer("".join(grams).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(lengths) - 1
    out = np.zeros(len(lengths), np.uint64)
    for k, key in enumerate(keys(codes, int(lengths.max(initial=1))), 1):
        out[lengths == k] = key[ends[lengths == k]]
    return out


def count_grams(texts: DataFrame, order: int, by: tuple[str, ...] = ()) -> DataFrame:
    """How often each n-gram of ``order`` characters occurs in ``text``, per value of ``by``.

    Null texts count as empty. Each task adds up its own counts first.
    """
    def count(batches):
        for batch in batches:
            groups = batch.groupby(list(by), dropna=False) if by else [((), batch)]
            for values, rows in groups:
                for codes, _, ends in blocks(rows["text"], order):
                    key = keys(codes, order)[-1][ends]
                    _, first, n = np.unique(key, return_index=True, return_counts=True)
                    at = ends[first][:, None] + np.arange(1 - order, 1)
                    grams = codes[at].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
                    out = pd.DataFrame({"gram": [grams[i:i + order] for i in range(0, len(grams), order)], "n": n})
                    yield out.assign(**dict(zip(by, values)))

    kinds = dict(texts.dtypes)
    schema = ", ".join(["gram string", "n long", *(f"`{c}` {kinds[c]}" for c in by)])
    return (texts.select("text", *by).mapInPandas(count, schema)
            .groupBy("gram", *by).agg(F.sum("n").alias("n")))


def shorter(counts: DataFrame) -> DataFrame:
    """Continuation counts: how many different characters precede each n-gram one shorter."""
    return counts.groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))


def discounts(counts: DataFrame) -> dict[int, list[float]]:
    """Per n-gram length the modified Kneser-Ney discounts of n-grams seen once, twice and more often."""
    found = {}
    seen = [F.count(F.when(F.col("n") == i, 1)).alias(f"n{i}") for i in (1, 2, 3, 4)]
    for length, *n in counts.groupBy(F.length("gram")).agg(*seen).collect():
        n = [max(1, x) for x in n]
        y = n[0] / (n[0] + 2 * n[1])
        found[length] = [min(i + 1 - 1e-3, max(0.1, i + 1 - (i + 2) * y * n[i + 1] / n[i])) for i in range(3)]
    return found


def discounted(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per n-gram its discounted share of its context, and the context's left-over weight.

    Adds ``context`` (the n-gram without its last character), ``share`` and
    ``left``; the shares of a context and its left-over weight sum to 1.
    """
    off = F.lit(None).cast("double")
    for length, d in discounts(counts).items():
        by_count = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        off = F.when(F.length("gram") == length, by_count).otherwise(off)
    grams = counts.withColumn("context", F.expr("substring(gram, 1, length(gram) - 1)")).withColumn("off", off)
    contexts = grams.groupBy("context", *by).agg(F.sum("n").alias("total"), F.sum("off").alias("taken"))
    return (grams.join(contexts, ["context", *by])
            .select("gram", "n", "context", *by, ((F.col("n") - F.col("off")) / F.col("total")).alias("share"),
                    (F.col("taken") / F.col("total")).alias("left")))


def kneser_ney(counts: DataFrame, order: int) -> DataFrame:
    """Interpolated modified Kneser-Ney model of ``counts``, n-grams of ``order`` characters.

    Every length is joined with the next shorter one by its last characters, so
    no task needs the whole model. An empty table of counts gives an empty model.
    """
    levels = [counts.select("gram", "n")]
    for _ in range(order - 1):
        levels.append(shorter(levels[-1]))
    shares = stored(discounted(stored(reduce(DataFrame.unionByName, levels), "gram_counts")), "gram_shares")
    kinds = 1 + shares.where(F.length("gram") == 1).count()
    values, below = [], None
    for k in range(1, order + 1):
        here, p = shares.where(F.length("gram") == k), F.lit(1.0 / kinds)
        if below is not None:
            here, p = here.join(below, F.expr("substring(gram, 2)") == F.col("end")), F.col("p_end")
        level = stored(here.select("gram", "n", (F.col("share") + F.col("left") * p).alias("p")), "gram_chances")
        values.append(level.select("gram", "n", F.log("p").alias("value")))
        below = level.select(F.col("gram").alias("end"), F.col("p").alias("p_end"))
    contexts = (shares.where("context <> ''").groupBy(F.col("context").alias("gram"))
                .agg(F.first(F.log("left")).alias("backoff")))
    # Only the starts of texts are contexts without a count of their own, and every text has them.
    return (reduce(DataFrame.unionByName, values).join(contexts, "gram", "full")
            .select("gram", "value", F.coalesce("backoff", F.lit(0.0)).alias("backoff"),
                    F.coalesce("n", F.lit(1 << 40)).alias("n")))


class Lookup:
    """A hash table from n-gram keys to (value, backoff) in numpy arrays.

    An n-gram that has no value of its own has NaN there, as unknown ones do.
    The table is built where it is first used, so only its entries travel.
    """

    def __init__(self, key: np.ndarray, value: np.ndarray, backoff: np.ndarray):
        self.entries = key, value, backoff

    @cached_property
    def levels(self) -> list[tuple]:
        (key, value, backoff), levels = self.entries, []
        left, turn = np.arange(len(key)), FACTOR
        while len(left):
            bits = max(4, int(len(left) * 1.5).bit_length())
            slot = ((key[left] * turn) >> np.uint64(64 - bits)).astype(np.int64)
            _, first = np.unique(slot, return_index=True)
            table = np.zeros(1 << bits, np.uint64), np.tile(UNKNOWN, (1 << bits, 1))
            table[0][slot[first]] = key[left[first]]
            table[1][slot[first], 0] = value[left[first]]
            table[1][slot[first], 1] = backoff[left[first]]
            levels.append((turn, np.uint64(64 - bits), *table))
            left = np.delete(left, first)
            with np.errstate(over="ignore"):
                turn = turn * FACTOR | np.uint64(1)
        return levels

    def get(self, key: np.ndarray) -> np.ndarray:
        """A row (value, backoff) for each key."""
        found = np.tile(UNKNOWN, (len(key), 1))
        left = np.arange(len(key))
        for turn, shift, held, pairs in self.levels:
            slot = (key[left] * turn) >> shift
            same = held[slot] == key[left]
            found[left[same]] = pairs[slot[same]]
            left = left[~same]
            if not len(left):
                break
        return found


def frequent_grams(model: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """The frequent n-grams, at most ``most``, and the others if there are any."""
    # Half-octave classes of the counts: a few hundred rows however large the model.
    octave = F.floor(2 * F.log2(F.col("n") + 1.0))
    sizes = sorted(((r[0], r[1]) for r in model.groupBy(octave).count().collect()), reverse=True)
    taken, least = 0, None
    for size, n in sizes:
        if taken + n > most:
            return (model.where(octave >= least) if least is not None else model.limit(0),
                    model.where(octave < least) if least is not None else model)
        taken, least = taken + n, size
    return model, None


def score_texts(texts: DataFrame, model: DataFrame, order: int, floor: float = 0.0, keep_text: bool = False,
                head_grams: int = HEAD_GRAMS) -> DataFrame:
    """Add ``total`` (summed values of the n-grams) and ``symbols`` (characters) to each text.

    ``floor`` is the value of a character that the model has never seen. The
    column ``text`` only stays if asked for; the other columns do. Null texts count as
    empty: total 0, symbols 0.
    """
    spark = texts.sparkSession
    head, rare = frequent_grams(model, head_grams)
    known, marks = lookup(head), None if rare is None else rare_marks(stored(rare, "rare_grams"))
    shared = spark.sparkContext.broadcast((known, marks))
    texts = texts.drop("total", "symbols", "row", "rare")
    kept = [c for c in texts.columns if keep_text or c != "text"]

    def score(part):
        table, marked = shared.value
        n = part.num_rows
        total, symbols = np.zeros(n), np.zeros(n, np.int64)
        unsure = [[] for _ in range(n)]
        for codes, owner, ends in blocks(part.column("text").to_pylist(), order, SCORE_BLOCK):
            key = keys(codes, order)
            gain, open_ = _back_off(table, marked, key, ends, order, floor)
            for end in ends[open_]:
                gram = codes[end + 1 - order:end + 1].tobytes()
                unsure[owner[end]].append(gram.decode("utf-32-le", "surrogatepass"))
            total += np.bincount(owner[ends], gain, n)
            symbols += np.bincount(owner[ends], minlength=n)
        return [total, symbols, pa.array(unsure, pa.list_(pa.string()))]

    scored = map_texts(texts, score, kept, "total double, symbols long, rare array<string>")
    if rare is None:
        return scored.drop("rare")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    grams = scored.select("row", F.explode("rare").alias("gram")).groupBy("row", "gram").count()
    values = _joined_values(grams.select("gram").distinct(), model, order, floor)
    extra = stored(grams.join(values, "gram").groupBy("row").agg(F.sum(F.col("count") * F.col("gain")).alias("extra")), "rare_values")
    # A number per text is sent to the texts while there are few, so that the texts stay where they are.
    return (scored.join(F.broadcast(extra) if extra.count() <= SENT_IDS else extra, "row", "left")
            .withColumn("total", F.col("total") + F.coalesce("extra", F.lit(0.0))).drop("row", "rare", "extra"))


def lookup(grams: DataFrame) -> Lookup:
    """The table of ``grams``; the tasks turn the n-grams into keys, so only numbers travel."""
    def number(batches):
        for batch in batches:
            yield batch[["value", "backoff"]].assign(key=gram_keys(batch["gram"]).view(np.int64))

    backoff = "backoff" if "backoff" in grams.columns else F.lit(0.0).alias("backoff")
    rows = (grams.select("gram", "value", backoff).mapInPandas(number, "key long, value float, backoff float")
            .toArrow())     # no Python object per row
    return Lookup(rows["key"].to_numpy().view(np.uint64), rows["value"].to_numpy(), rows["backoff"].to_numpy())


def _back_off(table: Lookup, marks: np.ndarray | None, key: list[np.ndarray], ends: np.ndarray, order: int,
              floor: float) -> tuple[np.ndarray, np.ndarray]:
    """The gain at each of ``ends``, and which of them depend on n-grams that may be among the rare ones."""
    gain, open_, left = np.zeros(len(ends)), np.zeros(len(ends), bool), np.arange(len(ends))
    for k in range(order, 0, -1):
        here = key[k - 1][ends[left]]
        value = table.get(here)[:, 0]
        unknown = np.isnan(value)
        gain[left[~unknown]] += value[~unknown]
        left, here = left[unknown], here[unknown]
        lent = table.get(key[k - 2][ends[left] - 1])[:, 1] if k > 1 else np.full(len(left), floor)
        gain[left] += lent
        if marks is not None:
            rare = is_marked(marks, here)
            if k > 1:
                rare |= (lent == 0) & is_marked(marks, key[k - 2][ends[left] - 1])
            open_[left[rare]] = True
            left = left[~rare]
        if not len(left):
            break
    gain[open_] = 0
    return gain, open_


def rare_marks(rare: DataFrame) -> np.ndarray:
    """One bit for each rare n-gram, in a table of ``2 ** RARE_BITS`` bits."""
    def slots(batches):
        for batch in batches:
            slot = (gram_keys(batch["gram"]) * FACTOR >> np.uint64(64 - RARE_BITS)).astype(np.int64)
            yield pd.DataFrame({"word": slot >> 6, "bit": slot & 63})

    words = (rare.select("gram").mapInPandas(slots, "word long, bit int")
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
    marks = np.zeros(1 << RARE_BITS - 6, np.uint64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return marks


def is_marked(marks: np.ndarray, key: np.ndarray) -> np.ndarray:
    slot = key * FACTOR >> np.uint64(64 - RARE_BITS)
    return (marks[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _joined_values(grams: DataFrame, model: DataFrame, order: int, floor: float) -> DataFrame:
    """The back-off rule as joins, for n-grams that a task could not settle by itself."""
    gain = F.lit(float(floor))
    for k in range(1, order + 1):
        suffix = F.expr(f"substring(gram, {order + 1 - k})")
        values = model.select(F.col("gram").alias("key"), F.col("value").alias(f"value{k}"))
        grams = grams.join(values, suffix == F.col("key"), "left").drop("key")
        if k > 1:
            context = F.expr(f"substring(gram, {order + 1 - k}, {k - 1})")
            lent = model.select(F.col("gram").alias("key"), F.col("backoff").alias(f"backoff{k}"))
            grams = grams.join(lent, context == F.col("key"), "left").drop("key")
            gain = F.coalesce(f"backoff{k}", F.lit(0.0)) + gain
        gain = F.coalesce(f"value{k}", gain)
    return grams.select("gram", gain.alias("gain"))
