"""Personal data and secrets in texts, with labels from weak supervision.

Four kinds have exact rules: e-mail addresses, IP addresses, payment cards and phone
numbers.  Beyond them, long tokens may be keys or passwords, and groups of digits may
be phone numbers without a country code.  Several weak labelers vote on these
candidates: the form of the value, a gazetteer of known key prefixes, and the words
before it.  No votes are checked by hand; expectation-maximisation estimates from all
candidates how reliable each labeler is and how likely each combination of votes is
right.  With these likelihoods as labels a naive Bayes classifier is trained on the
shape and surroundings of the spans, and it decides which candidates are added.

Everything runs as Spark expressions.  What comes to the Spark driver are counts for
each combination of votes and each feature, whose number is fixed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.session import cut_lineage
from citeweave.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("local_phone", "secret")

# A match begins where the one before ended or outside a run of characters that could begin it: the same matches as
# trying every place, without trying each place of a long run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![+0-9(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+",
}
# A text without this character or class has no match.  Secrets may be letters only.
NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "+", "local_phone": "[0-9]", "secret": "[A-Za-z0-9_+/-]{16}"}

# Beginnings of keys that services issue.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "glpat-", "sk_live_", "sk_test_", "xoxb-", "xoxp-", "AIza")
SECRET_WORDS = "token|password|passwd|pwd|secret|key|credential|auth"
PHONE_WORDS = "phone|tel|call|mobile|cell|fax|contact"
CONTEXT_CHARS = 24
ACCEPT_AT = 0.5

SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def matches(text: Column, kind: str) -> Column:
    """All leftmost matches of a kind's pattern, with their places in characters and the text just before them."""
    need = NEEDS[kind]
    possible = text.contains(need) if len(need) == 1 else text.rlike(need)
    pattern = F.lit(PATTERNS[kind])
    parts = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))
    empty = F.array().cast(SPAN)

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["hit"]), F.lit(0))
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["hit"].alias("value"), F.right(part["gap"], F.lit(CONTEXT_CHARS)).alias("before")
        )
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), state["spans"]).otherwise(F.array_append(state["spans"], span)).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]
    return F.when(possible, found).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True when the check digit of a number is right."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1))
    return F.aggregate(F.filter(places, lambda x: x.isNotNull()), F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def valid(span: Column, kind: str) -> Column:
    """Whether a match of an exact kind holds what the kind requires."""
    value = span["value"]
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        digits = _digits(value)
        return F.char_length(digits).between(13, 19) & luhn(digits)
    if kind == "phone":
        return F.char_length(_digits(value)).between(9, 15)
    return F.lit(True)


def valid_spans(kind: str) -> Column:
    """The valid ones of the matches in the column named for ``kind``."""
    return F.filter(kind, lambda span: valid(span, kind))


def votes(span: Column) -> list[Column]:
    """What each labeler says of a candidate: 1 for, -1 against, 0 for nothing."""
    value, before, secret = span["value"], F.lower(span["before"]), span["kind"] == "secret"
    digits = F.char_length(_digits(value)) / F.char_length(value)
    prefix = F.lit(False)
    for known in KEY_PREFIXES:
        prefix |= value.startswith(known)
    form = F.when(secret, F.when(value.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|[A-Z0-9]{16,})$") & value.rlike("[A-Za-z]"), 1).when(value.rlike("^[0-9]+$"), -1).otherwise(0)).otherwise(
        F.when(value.rlike(r"^\(?[2-9]"), 1).otherwise(-1)
    )
    gazetteer = F.when(prefix, 1).otherwise(0)
    context = F.when(
        F.when(secret, before.rlike(rf"(?:{SECRET_WORDS})\W{{0,6}}$")).otherwise(before.rlike(rf"(?:{PHONE_WORDS})\W{{0,6}}$")), 1
    ).otherwise(0)
    mixture = F.when(secret, F.when(digits.between(0.1, 0.9), 1).otherwise(-1)).otherwise(0)
    wordlike = F.when(secret & value.rlike("^[A-Za-z]?[a-z]+(?:[_/+-][A-Za-z]?[a-z]+)*[0-9]{0,4}$"), -1).otherwise(0)
    return [form, gazetteer, context, mixture, wordlike]


def features(span: Column) -> Column:
    """Shape and surroundings of a candidate, as names with few different values."""
    value, before = span["value"], span["before"]
    kind = F.concat(span["kind"], F.lit(" "))
    length = F.least(F.floor(F.char_length(value) / 4), F.lit(12)).cast("string")
    share = F.floor(F.char_length(_digits(value)) / F.char_length(value) * 5).cast("string")
    case = F.when(value.rlike("[a-z]") & value.rlike("[A-Z]"), "mixed").when(value.rlike("[a-z]"), "lower").when(value.rlike("[A-Z]"), "upper").otherwise("none")
    mark = F.when(before.rlike(r"[=:]\s*[\"']?$"), "assigned").when(before.rlike(r"[\"'(]$"), "quoted").when(before.rlike(r"\s$"), "spaced").otherwise("other")
    signs = F.when(value.rlike("[_/+-]"), "signs").otherwise("plain")
    return F.array(*[F.concat(kind, F.lit(name), x) for name, x in (("length ", length), ("digits ", share), ("case ", case), ("before ", mark), ("", signs))])


def vote_likelihoods(counts: dict[tuple[int, ...], int], rounds: int = 60) -> dict[tuple[int, ...], float]:
    """For each combination of votes, how likely its candidates are right, by expectation-maximisation.

    Labelers err independently, each with its own rates for right and wrong
    candidates; the first guess is the majority of votes.
    """
    right = {v: 1 / (1 + math.exp(-2.0 * sum(v))) for v in counts}
    for _ in range(rounds):
        total = [sum(n * (right[v] if y else 1 - right[v]) for v, n in counts.items()) + 1 for y in (0, 1)]
        rates = [
            [{s: (sum(n * (right[v] if y else 1 - right[v]) for v, n in counts.items() if v[i] == s) + 1 / 3) / total[y] for s in (-1, 0, 1)} for y in (0, 1)]
            for i in range(len(next(iter(counts))))
        ]
        for v in counts:
            odds = math.log(total[1] / total[0]) + sum(math.log(r[1][s] / r[0][s]) for r, s in zip(rates, v))
            right[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return right


def classifier(candidates: DataFrame) -> dict[str, float] | None:
    """Weight of each feature, and under "" the prior odds, learned from a table with the column ``span``; None without rows."""
    voted = candidates.select(F.array(*votes(F.col("span"))).alias("votes"), features(F.col("span")).alias("features"))
    counts = {tuple(r.votes): r.n for r in voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    right = vote_likelihoods(counts)
    by_votes = F.create_map(*[x for v, p in right.items() for x in (F.lit(",".join(map(str, v))), F.lit(p))])
    labelled = voted.select(by_votes[F.array_join(F.col("votes").cast("array<string>"), ",")].alias("p"), F.explode("features").alias("feature"))
    sums = labelled.groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    yes, no = (sum(n * (p if y else 1 - p) for n, p in ((counts[v], right[v]) for v in counts)) + 1 for y in (1, 0))
    weights = {r.feature: math.log((r.yes + 0.5) / yes) - math.log((r.no + 0.5) / no) for r in sums}
    return weights | {"": math.log(yes / no)}


def _chance(span: Column, weights: dict[str, float]) -> Column:
    table = F.create_map(*[x for name, w in weights.items() for x in (F.lit(name), F.lit(w))])
    odds = F.aggregate(features(span), F.lit(weights[""]), lambda total, x: total + F.coalesce(table[x], F.lit(0.0)))
    return 1 / (1 + F.exp(-odds))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: the id, ``base`` and ``added`` spans.

    Spans have ``kind``, ``start`` and ``end`` (characters, end exclusive), ``value``
    and ``before``; ``base`` has the exact kinds in the order of KINDS, ``added`` what
    the trained classifier accepts and no base span overlaps.  Null and empty texts
    have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = docs.select(F.col(id_col).alias("id"), *[matches(text, kind).alias(kind) for kind in (*KINDS, *ADDED_KINDS)])
    checked = F.concat(*[valid_spans(kind) for kind in KINDS])
    found = cut_lineage(narrow.select("id", checked.alias("base"), F.concat(*ADDED_KINDS).alias("candidates")))
    free = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    found = found.select("id", "base", free.alias("candidates"))
    weights = classifier(found.select(F.explode("candidates").alias("span")))
    added = F.array().cast(SPAN) if weights is None else F.filter("candidates", lambda span: _chance(span, weights) >= ACCEPT_AT)
    return found.select(F.col("id").alias(id_col), "base", added.alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.array_append(kinds, F.lit("")), kind)) for kind in KINDS]
    counts = [(F.size("base") + 1 - n).cast("long").alias(f"n_{kind}") for n, kind in zip(counts, KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.concat("base", "added")).alias("spans"))


def masked_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, and ``n_chars`` to match.

    Overlapping spans are replaced together, under the kind of the first.
    """
    text_hash = F.xxhash64("text")
    row = F.struct(F.col("doc_id").alias("id"), text_hash.alias("text"))
    found = find_personal_data(docs.select(row.alias("row"), "text"), "row").filter(F.size("base") + F.size("added") > 0)
    spans = found.dropDuplicates(["row"]).select(
        F.col("row").alias("__row"),
        F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("__spans"),
    )
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("__row.id")) & (text_hash == F.col("__row.text")), "left")

    def step(state: Column, span: Column) -> Column:
        kept = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        inside = span["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(inside, state["text"]).otherwise(F.concat(state["text"], kept, F.lit("["), span["kind"], F.lit("]"))).alias("text"),
        )

    done = F.aggregate("__spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step)
    rest = F.substring("text", done["at"] + 1, F.char_length("text"))
    masked = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(F.concat(done["text"], rest))
    return joined.withColumn("__masked", masked).select(
        *[F.col("__masked").alias(c) if c == "text" else F.char_length("__masked").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    )
