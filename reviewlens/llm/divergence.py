"""How far the sources of a language differ in their words.

The terms that enough documents of a language hold are sorted and built into
minimal acyclic transducers: automata that share the beginnings and endings of
terms and give each term its rank in the sorted list. The texts are streamed
through them once more, which counts terms by rank instead of by string. Long
vocabularies are cut into volumes, and as many volumes as fit a fixed size take
part in one reading of the texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import saved
from reviewlens.operators.bounded import collect_bounded

#: ASCII letters and all characters beyond ASCII, in UTF-8 with A-Z lower-cased.
WORD = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCALE = 1_000_000_000
#: Distinct terms that a task counts before it hands the counts on.
MOST_COUNTED = 500_000
VOLUME_BYTES = 1 << 22
READING_BYTES = 1 << 26
#: Sources times terms that are compared at once.
CELLS = 1 << 16
MOST_GROUPS = 100_000
VOLUME = "lang string, low binary, terms long, arcs binary, targets binary, skipped binary, final binary"


def words(text: str) -> list[bytes]:
    return WORD.findall(text.encode("utf-8", "replace").lower())


class Transducer:
    """A set of byte strings as a minimal acyclic automaton whose paths add up to the rank of a string.

    ``arcs`` holds state times 256 plus byte, sorted; ``targets`` the states they lead to; ``skipped`` how
    many strings of the state come before those that take the arc; ``final`` the states where a string ends.
    """

    def __init__(self, arcs: bytes, targets: bytes, skipped: bytes, final: bytes):
        self.arcs, self.targets = np.frombuffer(arcs, np.int64), np.frombuffer(targets, np.int32)
        self.skipped, self.final = np.frombuffer(skipped, np.int64), np.frombuffer(final, bool)

    @staticmethod
    def build(terms: list[bytes]) -> tuple[bytes, bytes, bytes, bytes]:
        """The four tables for sorted, distinct terms. States with the same continuations are one state."""
        known: dict[tuple, int] = {}
        arcs, targets, skipped, final, sizes = [], [], [], [], []

        def settle(ends: bool, labels: list[int], states: list[int]) -> int:
            state = known.get(key := (ends, tuple(labels), tuple(states)))
            if state is None:
                state = known[key] = len(final)
                passed = int(ends)
                for label, target in zip(labels, states):
                    arcs.append(state << 8 | label)
                    targets.append(target)
                    skipped.append(passed)
                    passed += sizes[target]
                final.append(ends)
                sizes.append(passed)
            return state

        path: list[list] = [[False, [], []]]  # states that may still grow, along the last term
        last = b""
        for term in [*terms, b""]:
            shared = 0
            while shared < min(len(last), len(term)) and last[shared] == term[shared]:
                shared += 1
            while len(path) > shared + 1:
                done = settle(*path.pop())
                path[-1][2].append(done)
            for label in term[shared:]:
                path[-1][1].append(label)
                path.append([False, [], []])
            if term:
                path[-1][0] = True
            last = term
        settle(*path[0])
        return (np.array(arcs, np.int64).tobytes(), np.array(targets, np.int32).tobytes(),
                np.array(skipped, np.int64).tobytes(), np.array(final, bool).tobytes())

    def ranks(self, terms: list[bytes]) -> np.ndarray:
        """The rank of each term, -1 if it is not in the set. All terms take their next byte together."""
        found = np.full(len(terms), -1, dtype=np.int64)
        if not len(self.arcs):
            return found
        text = np.frombuffer(b"".join(terms), np.uint8)
        ends = np.cumsum([len(term) for term in terms])
        live = np.arange(len(terms))
        at = np.concatenate(([0], ends[:-1])) if len(terms) else ends
        state, passed = np.full(len(terms), len(self.final) - 1), np.zeros(len(terms), dtype=np.int64)
        while len(live):
            over = at == ends[live]
            ended = over & self.final[state]
            found[live[ended]] = passed[ended]
            live, at, state, passed = live[~over], at[~over], state[~over], passed[~over]
            wanted = state.astype(np.int64) << 8 | text[at]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            on = self.arcs[arc] == wanted
            live, at, arc = live[on], at[on] + 1, arc[on]
            state, passed = self.targets[arc], passed[on] + self.skipped[arc]
        return found

    def term(self, rank: int) -> bytes:
        """The term of a rank."""
        state, out = len(self.final) - 1, bytearray()
        while rank or not self.final[state]:
            begin, end = np.searchsorted(self.arcs, (state << 8, (state + 1) << 8))
            arc = begin + int(np.searchsorted(self.skipped[begin:end], rank, side="right")) - 1
            out.append(int(self.arcs[arc]) & 255)
            rank -= int(self.skipped[arc])
            state = int(self.targets[arc])
        return bytes(out)


def document_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many of a task's documents hold each term, by language."""
    held: dict[str, Counter] = defaultdict(Counter)

    def rows() -> pd.DataFrame:
        found = [(lang, term, n) for lang, terms in held.items() for term, n in terms.items()]
        held.clear()
        return pd.DataFrame(found, columns=["lang", "term", "docs"])

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held[lang].update(set(words(text)))
            if len(held[lang]) > MOST_COUNTED:
                yield rows()
    yield rows()


def volumes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Build sorted terms into transducers of at most ``VOLUME_BYTES`` of text and one language each."""
    names = [field.split()[0] for field in VOLUME.split(", ")]
    lang, terms, size = None, [], 0

    def volume() -> pd.DataFrame:
        return pd.DataFrame([(lang, terms[0], len(terms), *Transducer.build(terms))] if terms else [], columns=names)

    for batch in batches:
        for own, term in zip(batch["lang"], batch["term"]):
            if own != lang or size + len(term) > VOLUME_BYTES:
                yield volume()
                lang, terms, size = own, [], 0
            terms.append(bytes(term))
            size += len(term)
    yield volume()


def vocabulary(texts: DataFrame, least_docs: int) -> DataFrame:
    """Transducers of the terms in at least ``least_docs`` documents of a language; ``first`` is the rank of their first term."""
    terms = texts.mapInPandas(document_terms, "lang string, term binary, docs long").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).select("lang", "term")
    terms = saved(terms, "kept-terms")
    built = saved(terms.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term").mapInPandas(volumes, VOLUME), "term-volumes")
    # One row for each volume, without its tables.
    before = Window.partitionBy("lang").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    all_before = Window.orderBy("lang", "low").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("arcs") + F.length("targets") + F.length("skipped") + F.length("final")
    places = built.select("lang", "low", "terms", size.alias("size")).select(
        "lang", "low", F.coalesce(F.sum("terms").over(before), F.lit(0)).alias("first"),
        F.floor(F.coalesce(F.sum("size").over(all_before), F.lit(0)) / READING_BYTES).alias("reading"))
    return saved(built.join(places, ["lang", "low"]), "vocabulary")


def term_counts(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Occurrences of each kept term by ``lang``, ``source`` and ``rank``."""
    context, found = texts.sparkSession.sparkContext, []
    for reading in range((vocabulary.agg(F.max("reading")).first()[0] or 0) + 1):
        rows = vocabulary.where(F.col("reading") == reading).select("lang", "first", "arcs", "targets", "skipped", "final").collect()
        known = context.broadcast([(row[0], row[1], [bytes(table) for table in row[2:]]) for row in rows])
        found.append(saved(texts.mapInPandas(counter(known), "lang string, source string, rank long, count long"), "term-counts"))
    together = found[0]
    for more in found[1:]:
        together = together.union(more)
    return together.groupBy("lang", "source", "rank").agg(F.sum("count").alias("count"))


def counter(known):
    """A function that streams the texts of a task through the broadcast transducers."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducers = defaultdict(list)
        for lang, first, tables in known.value:
            transducers[lang].append((first, Transducer(*tables)))
        seen: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, source), counts in seen.items():
                terms, numbers = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                for first, transducer in transducers[lang]:
                    ranks = transducer.ranks(terms)
                    kept = ranks >= 0
                    yield pd.DataFrame({"lang": lang, "source": source, "rank": ranks[kept] + first, "count": numbers[kept]})
            seen.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                seen[lang, source].update(words(text))
                if len(seen[lang, source]) > MOST_COUNTED:
                    yield from rows()
        yield from rows()

    return count


def likelihood(counts, total: int, terms: int) -> np.ndarray:
    """Smoothed shares of terms in billionths, as exact integers however large the counts."""
    return (1 + SCALE * (np.asarray(counts).astype(object) + 2) // (total + 2 * terms)).astype(np.int64)


def compare_block(rows: pd.DataFrame, sources: dict[str, int], terms: int, width: int, most: int) -> pd.DataFrame:
    """Compare all sources of a language over a block of terms: sums for pairs of sources, and the ``most`` telling terms of each."""
    begin = int(rows["block"].iloc[0]) * width
    wide = min(width, terms - begin)
    names = list(sources)
    place = {name: i for i, name in enumerate(names)}
    shares = np.empty((len(names), max(0, wide)), dtype=np.int64)
    for i, total in enumerate(sources.values()):
        shares[i] = likelihood([0], total, terms)[0] if terms else 0
    counted = rows[rows["rank"] >= 0]
    row, column = counted["source"].map(place).to_numpy(dtype=np.int64), counted["rank"].to_numpy() - begin
    numbers = counted["count"].to_numpy()
    for i in np.unique(row):
        own = row == i
        shares[i, column[own]] = likelihood(numbers[own], sources[names[i]], terms)
    found = []
    for i, name in enumerate(names):
        apart = shares - shares[i]
        sums = (apart * apart // np.maximum(shares + shares[i], 1)).sum(axis=1)
        found += [(name, other, -1, int(value)) for j, (other, value) in enumerate(zip(names, sums)) if j != i]
    if len(counted):
        together = np.zeros(wide, dtype=np.int64)
        np.add.at(together, column, numbers)
        usual = likelihood(together, sum(sources.values()), terms)
        own, base = shares[row, column], usual[column]
        value = (own - base) * (own - base) // (own + base)
        telling = pd.DataFrame({"source": counted["source"].to_numpy(), "rank": counted["rank"].to_numpy(), "value": value})[own > base]
        best = telling.sort_values(["value", "rank"], ascending=[False, True]).groupby("source").head(most)
        found += [(name, None, rank, value) for name, rank, value in best.itertuples(index=False)]
    out = pd.DataFrame(found, columns=["source", "other", "rank", "value"])
    return out.assign(lang=rows["lang"].iloc[0])[["lang", "source", "other", "rank", "value"]]


def source_divergence(docs: DataFrame, least_docs: int = 10, most_terms: int = 10,
                      text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare the word use of every two sources of a language, and of each source with its whole language.

    Shares of terms are smoothed and held in billionths; two shares p and q differ by (p - q)^2 / (p + q), rounded down.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first, ties by item). Part
    ``pair`` has every other source of the language with the differences of all kept terms summed up; part ``term`` has the
    ``most_terms`` terms that the source uses more than its language, by difference. A null text, language or
    source counts as an empty string; a language without kept terms has pairs of value 0. Repeated rows count
    each time. There may be 100,000 pairs of language and source at most.
    """
    def filled(name: str):
        return F.coalesce(F.col(name), F.lit(""))

    texts = docs.select(filled(lang_col).alias("lang"), filled(source_col).alias("source"), filled(text_col).alias("text"))
    known = vocabulary(texts.select("lang", "text"), least_docs)
    counts = saved(term_counts(texts, known), "counted-terms")
    groups = saved(texts.select("lang", "source").distinct(), "source-groups")
    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
    sources: dict[str, dict[str, int]] = defaultdict(dict)
    for lang, source, total in sorted(collect_bounded(totals, MOST_GROUPS), key=lambda row: (row[0], row[1])):
        sources[lang][source] = total or 0
    terms = {row[0]: row[1] for row in known.groupBy("lang").agg(F.sum("terms")).collect()}
    width = max(1, CELLS // max(map(len, sources.values()), default=1))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return compare_block(rows, sources[key[0]], terms.get(key[0], 0), width, most_terms)

    every = counts.union(groups.select("lang", "source", F.lit(-1).cast("long"), F.lit(0).cast("long")))
    blocks = every.withColumn("block", F.greatest(F.floor(F.col("rank") / width), F.lit(0)))
    compared = saved(blocks.groupBy("lang", "block").applyInPandas(compare, "lang string, source string, other string, rank long, value long"), "compared-sources")

    pairs = compared.where("other IS NOT NULL").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("place", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "rank")
    telling = saved(compared.where("other IS NULL").withColumn("place", F.row_number().over(best)).where(F.col("place") <= most_terms), "telling-terms")
    named = telling.join(term_names(known, telling), ["lang", "rank"])
    columns = ["lang", "source", "part", "item", "value", F.col("place").alias("rank")]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(named.withColumn("part", F.lit("term")).select(*columns))


def term_names(vocabulary: DataFrame, ranked: DataFrame) -> DataFrame:
    """The term of each ``lang`` and ``rank`` in ``ranked``, read from the transducers."""
    wanted = defaultdict(list)
    for lang, rank in collect_bounded(ranked.select("lang", "rank").distinct(), 10 * MOST_GROUPS):
        wanted[lang].append(rank)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, first, terms, *tables in batch.itertuples(index=False):
                transducer = Transducer(*tables)
                own = [(lang, rank, transducer.term(rank - first).decode()) for rank in wanted[lang] if first <= rank < first + terms]
                yield pd.DataFrame(own, columns=["lang", "rank", "item"])

    return vocabulary.select("lang", "first", "terms", "arcs", "targets", "skipped", "final").mapInPandas(read, "lang string, rank long, item string")
