"""Spelling variants: words of a vocabulary that are one edit apart.

The vocabulary is an acceptor, an automaton that reads exactly its words.  Composed
with a transducer that makes one edit, and with the acceptor again, it reads exactly
the pairs of words that differ by one inserted, deleted or replaced character.

Up to the edit both words are read by the same states, and after it by states that
accept the same rest.  The composition therefore falls into parts by the state in
which the edit may first happen.  A part holds the words that agree outside a window
of characters: what comes before the window leads to its initial state, what comes
after is the rest.  Every word is first put into two parts, with a window over either
half, as one edit leaves the other half alone.  Parts with too many words, or with
long windows, are halved again.  Spark groups the words into parts, and each part
gets its own small minimised acceptor.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Parts with more words, or with windows of more characters, are halved.
PART_WORDS = 1000
WINDOW = 16


def lower_ascii(text: str | None) -> str:
    """``text`` with A-Z, and no other letters, in lower case."""
    return (text or "").encode("utf-8", "replace").lower().decode("utf-8")


def vocabulary(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The words of at least ``min_length`` letters and their counts ``n``, if at least ``min_count``.

    Words are runs of Latin letters.  Null texts have none; repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column("text"):
                counts.update(LETTERS.findall(lower_ascii(text.as_py())))
            found = [(w, n) for w, n in counts.items() if len(w) >= min_length]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"])

    words = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class Acceptor:
    """The minimal automaton of some distinct words; states that accept the same rests are one.

    ``arcs[s]`` maps the characters that lead on from state ``s``, ``final[s]`` tells
    whether a word may end there.
    """

    def __init__(self, words: Sequence[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._shared: dict[tuple[int, int], list[str]] = {}
        self._pairs: dict[int, set[tuple[str, str]]] = {}
        self.start = self._state(sorted(words), 0)

    def _state(self, words: list[str], depth: int) -> int:
        final, arcs = len(words[0]) == depth, {}
        i = int(final)
        while i < len(words):
            char, j = words[i][depth], i + 1
            while j < len(words) and words[j][depth] == char:
                j += 1
            arcs[char] = self._state(words[i:j], depth + 1)
            i = j
        key = (final, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self._known[key]

    def shared_rests(self, p: int, q: int) -> list[str]:
        """What both states accept."""
        key = (min(p, q), max(p, q))
        if key not in self._shared:
            found = [""] if self.final[p] and self.final[q] else []
            for char, to in self.arcs[p].items():
                if char in self.arcs[q]:
                    found += [char + rest for rest in self.shared_rests(to, self.arcs[q][char])]
            self._shared[key] = found
        return self._shared[key]

    def one_edit_pairs(self, state: int | None = None) -> set[tuple[str, str]]:
        """The pairs that the composition reads from a state (the start) in which no edit was made yet."""
        state = self.start if state is None else state
        if state not in self._pairs:
            arcs, found = list(self.arcs[state].items()), set()
            for i, (char, to) in enumerate(arcs):
                found |= {(char + a, char + b) for a, b in self.one_edit_pairs(to)}
                found |= {(char + rest, rest) for rest in self.shared_rests(to, state)}
                for other, other_to in arcs[:i]:
                    found |= {(char + rest, other + rest) for rest in self.shared_rests(to, other_to)}
            self._pairs[state] = found
        return self._pairs[state]


def _halves(parts: DataFrame) -> DataFrame:
    """Each row twice, with the first and with the second half of its window.

    ``least`` is the length of the shorter word of the pairs that are looked for, and
    the window runs from ``low`` to ``high`` as counted in that word.
    """
    middle = F.ceil((F.col("low") + F.col("high")) / 2).cast("int")
    windows = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high").alias("high")))
    rows = parts.select("word", "n", "least", F.explode(windows).alias("window")).select("word", "n", "least", "window.*")
    after = F.col("least") - F.col("high")
    return rows.select(
        "*",
        F.substring("word", F.lit(1), F.col("low")).alias("before"),
        F.substring("word", F.length("word") - after + 1, after).alias("after"),
    )


PART = ["least", "low", "high", "before", "after"]


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of words one edit apart: ``word``, ``n``, ``near``, ``near_n``.

    ``words`` has distinct ``word`` and ``n``.
    """
    # a word meets words of its own length or longer by one, and as the longer one those shorter by one
    least = F.explode(F.array(F.length("word"), F.length("word") - 1))
    todo = words.filter(F.length("word") > 0).select("word", "n", least.alias("least")).select("*", F.lit(0).alias("low"), F.col("least").alias("high"))
    found = None
    while found is None or not todo.isEmpty():
        rows = cut_lineage(_halves(todo))
        sizes = rows.groupBy(*PART).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        split = (F.col("high") - F.col("low") > 1) & ((F.col("size") > PART_WORDS) | (F.col("high") - F.col("low") > WINDOW))
        sizes = cut_lineage(sizes.select(*PART, split.alias("split")))
        small = rows.join(sizes.filter(~F.col("split")), PART, "left_semi")
        pairs = cut_lineage(_pairs_of(small.groupBy(*PART).agg(F.collect_list(F.struct("word", "n")).alias("words"))))
        found = pairs if found is None else found.unionByName(pairs)
        todo = rows.join(sizes.filter("split"), PART, "left_semi")
    return found.distinct()


def _pairs_of(parts: DataFrame) -> DataFrame:
    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for before, after, members in zip(*(batch.column(c) for c in ("before", "after", "words"))):
                head, tail, rows = len(before.as_py()), len(after.as_py()), [(m["word"], m["n"]) for m in members.as_py()]
                inner = {w[head : len(w) - tail]: (w, n) for w, n in rows}
                for a, b in Acceptor(list(inner)).one_edit_pairs():
                    out += [(*inner[a], *inner[b]), (*inner[b], *inner[a])]
            columns = list(zip(*out)) or [()] * 4
            types = [pa.string(), pa.int64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n", "near", "near_n"])

    return parts.select("before", "after", "words").mapInArrow(compose, "word string, n long, near string, near_n long")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The likely right spelling of every word of a vocabulary (``word``, ``n``).

    Words are near if one edit apart, and ``n_near`` counts them.  The ``form`` of a
    word is its most frequent near word (ties: the first in code-point order), if that
    is at least ``ratio`` times as frequent; ``form_n`` is its count.  ``root`` is
    where following the forms ends, the word itself if it has none.  Null words are
    left out, an empty word has no near words, and repeated words count as one with the
    sum of their counts.
    """
    words = cut_lineage(words.filter(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    accepted = -F.col("best.order") >= ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(accepted, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(accepted, -F.col("best.order")).alias("form_n"),
    )
    forms = cut_lineage(forms)
    # each round follows twice as many forms; counts grow along them, so they never lead back
    steps = cut_lineage(forms.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = cut_lineage(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.filter("moved").isEmpty():
            break
    return forms.join(steps.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of ``docs`` that have five letters or more and occur three times."""
    return spelling_variants(vocabulary(docs))
