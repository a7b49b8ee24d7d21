"""Secret scan: known credential patterns, and formats learned from what those patterns find.

Credentials found by pattern are labelled examples. For each kind of them a prefix tree is built and
its statistically compatible states are merged, which leaves a probabilistic automaton of the format.
Every other long token is then scored by how much likelier it is under the automata than as an ordinary
word, so that credentials without a telling keyword or prefix are found too.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import names_besides, stored

#: Kinds in the order in which spans with one start are listed. "format" spans come from the automata.
KINDS = ["assign", "access", "hex", "format"]
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
# A run that is long enough starts where the run of any length starts, so the length can be asked for here.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: As long as an assigned credential, of the same characters; a full stop at the end belongs to the sentence.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{11,}[A-Za-z0-9+/_=-]")
#: Equally likely symbols of a token without a format: 68 characters, and its end.
SYMBOLS = 69
END = ""


class Automaton:
    """Probabilistic automaton over characters, merged from the prefix tree of ``examples``."""

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.arcs: list[dict[str, list[int]]] = [{}]  # of each state: symbol -> [target, count]
        self.bound = sqrt(0.5 * log(2 / alpha))
        for example in examples:
            state = 0
            for symbol in example:
                arc = self.arcs[state].setdefault(symbol, [len(self.arcs), 0])
                if arc[0] == len(self.arcs):
                    self.arcs.append({})
                arc[1] += 1
                state = arc[0]
            self.arcs[state].setdefault(END, [-1, 0])[1] += 1
        self._merge()
        self.totals = [sum(n for _, n in arcs.values()) for arcs in self.arcs]

    def _merge(self) -> None:
        settled, waiting = [0], deque(arc for s, arc in self.arcs[0].items() if s != END)
        while waiting:
            arc = waiting.popleft()
            if arc[0] in settled:
                continue
            same = next((s for s in settled if self._alike(s, arc[0])), None)
            if same is None:
                settled.append(arc[0])
                waiting.extend(a for s, a in self.arcs[arc[0]].items() if s != END)
            else:
                joined, arc[0] = arc[0], same
                waiting.extend(self._fold(same, joined, settled))

    def _alike(self, a: int, b: int) -> bool:
        """Whether the two states, and those that follow them, may have the same probabilities."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            one, two = self.arcs[a], self.arcs[b]
            n, m = (sum(c for _, c in arcs.values()) for arcs in (one, two))
            if not n or not m:
                continue
            allowed = self.bound * (1 / sqrt(n) + 1 / sqrt(m))
            for symbol in one.keys() | two.keys():
                p, q = one.get(symbol), two.get(symbol)
                if abs((p[1] if p else 0) / n - (q[1] if q else 0) / m) > allowed:
                    return False
                if p and q and symbol != END:
                    pairs.append((p[0], q[0]))
        return True

    def _fold(self, into: int, tree: int, settled: list[int]) -> list[list[int]]:
        """Add the counts of the tree below ``tree`` to ``into``; returns new arcs of settled states."""
        new, pairs = [], [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            for symbol, (target, count) in self.arcs[tree].items():
                arc = self.arcs[into].get(symbol)
                if arc is None:
                    self.arcs[into][symbol] = arc = [target, count]
                    if symbol != END and into in settled:
                        new.append(arc)
                else:
                    arc[1] += count
                    if symbol != END:
                        pairs.append((arc[0], target))
        return new

    def score(self, token: str) -> float:
        """Log-likelihood of ``token`` for each character, above that of random characters."""
        state, total = 0, 0.0
        for symbol in [*token, END]:
            arc, n = self.arcs[state].get(symbol), self.totals[state]
            total += log((arc[1] if arc else 0) + 1 / SYMBOLS) - log(n + 1) + log(SYMBOLS)
            state = arc[0] if arc else state
        return total / (len(token) + 1)


class Words:
    """How often characters follow each other in ordinary long tokens. A line break stands for either end."""

    def __init__(self, pairs: dict[str, int]):
        self.pairs, self.total = pairs, sum(pairs.values())

    def score(self, token: str, learned: bool = False) -> float:
        """Log-likelihood of ``token`` for each character, above that of random characters.

        If it is one of the tokens that were ``learned``, its own pairs are left out of the counts.
        """
        marked = f"\n{token}\n"
        own = Counter(map("".join, zip(marked, marked[1:])))
        n = len(token) + 1
        rest = self.total - n * learned + SYMBOLS ** 2
        # The likelihood of a pair covers two characters.
        return sum(times * log((self.pairs.get(pair, 0) - times * learned + 1) / rest * SYMBOLS ** 2) for pair, times in own.items()) / (2 * n)


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and credential of every pattern match in ``text``."""
    found = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]


def candidates(text: str, known: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Long tokens that no known span touches."""
    return [("format", m.start(), m.end(), m[0]) for m in CANDIDATE.finditer(text)
            if all(m.end() <= start or end <= m.start() for _, start, end, _ in known)]


def learn_words(tokens: DataFrame) -> Words:
    """Pairs of neighbouring characters in all distinct ``tokens`` (column value); there are few different pairs."""
    pairs = tokens.distinct().select(F.explode(F.expr(
        r"transform(sequence(1, length(value) + 1), i -> substring(concat('\n', value, '\n'), i, 2))")).alias("pair"))
    return Words({r["pair"]: r["count"] for r in pairs.groupBy("pair").count().collect()})


def learn_formats(found: DataFrame, words: Words, examples: int = 1_000, longest: int = 200, least: int = 20) -> dict[str, tuple[Automaton, float]]:
    """An automaton for each kind with ``least`` distinct credentials, and the score above ``words`` that 95% of them reach.

    ``found`` has columns kind and value. At most ``examples`` distinct credentials of a kind, none
    over ``longest`` characters, are chosen by hash.
    """
    by_hash = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    rows = (
        found.where(F.length("value") <= longest).distinct()
        .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= examples)
        .orderBy("kind", "place").collect()
    )
    formats = {}
    for kind in KINDS:
        values = [r["value"] for r in rows if r["kind"] == kind]
        if len(values) >= least:
            automaton = Automaton(values)
            above = sorted(automaton.score(v) - words.score(v) for v in values)
            formats[kind] = automaton, max(0.0, above[len(values) // 20])
    return formats


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text of every row by ``secrets``: kind, start and end of each span, in order.

    Offsets count code points; the end is exclusive. Pattern matches of the kinds assign, access and
    hex are always there; "format" spans are tokens that stand out from ordinary words as much as labelled
    credentials do. Null and empty texts have no spans; a text of any length is searched whole by one task; a row that
    is there twice is returned twice. A column of ``df`` named secrets is replaced.

    The texts are read once. What the patterns and the candidate rule find is written, without the
    texts, and the formats are learned from that.
    """
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, value: string>>")
    def scan(texts: pa.Array) -> pa.Array:
        names, out = ("kind", "start", "end", "value"), []
        for t in texts:
            value = t.as_py() or ""
            known = base_spans(value)
            out.append([dict(zip(names, x)) for x in known + candidates(value, known)])
        return pa.array(out, span_type)

    rest = names_besides(df, "secrets", text.lower())
    found = stored(df.select(*rest, scan.asNondeterministic()(F.col(text)).alias("secrets")), "secrets")
    spans = found.select(F.explode("secrets").alias("s")).select("s.kind", "s.value")
    words = learn_words(spans.where("kind = 'format'").select("value"))
    formats = learn_formats(spans.where("kind != 'format'"), words)

    def stands_out(token: str) -> bool:
        ordinary = words.score(token, learned=True)
        return any(a.score(token) - ordinary >= least for a, least in formats.values())

    @F.arrow_udf("array<boolean>")
    def fits(tokens: pa.Array) -> pa.Array:
        return pa.array([[stands_out(v) for v in t.as_py()] for t in tokens], pa.list_(pa.bool_()))

    tokens = F.expr("transform(filter(secrets, s -> s.kind = 'format'), s -> s.value)")
    rank = "array_position(array('assign', 'access', 'hex', 'format'), s.kind)"
    return (
        found.withColumn("tokens", tokens)
        .withColumn("fits", F.when(F.size("tokens") > 0, fits("tokens")))
        .withColumn("secrets", F.expr(f"""transform(array_sort(transform(
            filter(secrets, s -> s.kind != 'format' or element_at(fits, int(array_position(tokens, s.value)))),
            s -> struct(s.start as start, {rank} as rank, s.end as end, s.kind as kind))),
            s -> struct(s.kind as kind, s.start as start, s.end as end))"""))
        .select(*rest, "secrets")
    )
