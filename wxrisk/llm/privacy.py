"""Personal data in texts: exact rules, and a classifier taught by weak labelers.

Email and IP addresses, payment cards and international phone numbers follow
strict formats and are always taken. Names, local phone numbers and access
keys don't: for each candidate, three labelers vote (a strict pattern, a word
list, the words before it). None is reliable alone. Expectation-maximisation
estimates from the candidates of the whole corpus how far to trust each, and its
beliefs train a logistic classifier that has the last word.

Everything that touches a text is a DataFrame expression. Only vote counts, at
most one row for each combination of votes, reach the driver.

All repetitions in the patterns are possessive or single characters, so that a
long text can neither exhaust the stack nor take quadratic time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxrisk.llm.storage import stored

STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A whole chain of digits, with at most one space or hyphen between two.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A sign that every match of a kind contains, to pass over most texts quickly.
SIGNS = {"email": "@", "phone": "+"}

#: Forms of address and frequent given names.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")
GIVEN_NAMES = (
    "Alice", "Andrea", "Anna", "Antonio", "Carlos", "Carmen", "Charles", "Claire", "David", "Elena", "Emma", "Hans", "James", "Jean",
    "John", "José", "Juan", "Julia", "Karl", "Laura", "Louis", "Lucía", "Maria", "María", "Marie", "Mary", "Michael", "Paul", "Peter",
    "Pierre", "Robert", "Sarah", "Sophie", "Stefan", "Susan", "Thomas", "William",
)
LOOSE = {
    "name": rf"(?<![\p{{L}}])(?:{'|'.join(TITLES + GIVEN_NAMES)})\.? \p{{Lu}}\p{{Ll}}++",
    "local": r"(?<![0-9+(.-])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "key": r"(?<![0-9A-Za-z])[0-9a-f]{32,128}+(?![0-9A-Za-z])",
}
#: What a strict pattern asks of a candidate, and words that come before one.
SHAPES = {"name": r" \p{Lu}\p{Ll}{2,20}$", "local": r"^(?:\([0-9]{3}\) |[0-9]{3}([ .-])[0-9]{3}\1)", "key": r"[0-9][a-f]|[a-f][0-9]"}
CUES = {
    "name": r"(?i)(?:dear|contact|name|by|from|signed|regards)[ :,]*$",
    "local": r"(?i)(?:tel|phone|call|fax|mobile|cell)[a-z]*[ .:]*$",
    "key": r"(?i)(?:token|key|secret|password|pwd)[\"' ]*[:=][\"' ]*$",
}
KINDS = (*STRICT, *LOOSE)
_CONTEXT = 24
_BLOCK = 128


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit is
    doubled, and 9 taken off what exceeds it."""
    back = F.reverse(digits)
    doubled = F.translate(back, "0123456789", "0246813579")
    digit = lambda i: F.substr(F.when(i % 2 == 0, doubled).otherwise(back), i, F.lit(1)).cast("int")
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + digit(i)) % 10 == 0


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of a strict kind's pattern is one."""
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return _luhn(F.regexp_replace(match, "[ -]", ""))
    if kind == "phone":
        return F.length(F.regexp_replace(match, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _votes(kind: str, match: Column, before: Column) -> list[Column]:
    """Of the pattern, the word list and the context."""
    listed = match.rlike(rf"^(?:{'|'.join(GIVEN_NAMES)}) ") if kind == "name" else F.lit(False)
    if kind in STRICT:
        return [F.lit(True), listed, before.rlike(r"(?i)(?:mail|ip|card|phone|tel|call|contact)[a-z]*[ .:]*$")]
    return [match.rlike(SHAPES[kind]), listed, before.rlike(CUES[kind])]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def with_spans(documents: DataFrame, column: str = "text", spans: str = "spans") -> DataFrame:
    """Add every candidate of every kind: an array of (start, end, kind, sure,
    votes), in code points, end exclusive."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    steps = [_search(kind, pattern, text) for kind, pattern in (STRICT | LOOSE).items()]
    added = []
    for stage in zip(*(s[:-1] for s in steps)):
        named = {name: column for part in stage for name, column in part.items()}
        documents = documents.withColumns(named)
        added += named
    return documents.withColumn(spans, F.concat(*(s[-1] for s in steps))).drop(*added)


def _search(kind: str, pattern: str, text: Column) -> tuple[dict[str, Column], dict[str, Column], dict[str, Column], Column]:
    """Columns to add one after the other, and the spans that follow from them."""
    hits, gaps, steps, blocks = (F.col(f"_{kind}_{x}") for x in ("hits", "gaps", "steps", "blocks"))
    has = text.rlike(pattern)
    if kind in SIGNS:
        has = text.contains(SIGNS[kind]) & has
    gap = lambda x: F.struct(F.length(x).alias("length"), F.right(x, F.lit(_CONTEXT)).alias("tail"))
    found = {
        f"_{kind}_hits": F.when(has, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>")),
        f"_{kind}_gaps": F.when(has, F.transform(F.split(text, pattern, -1), gap)),
    }
    # A match starts where all gaps up to it and all matches before it end: a
    # running sum, taken in blocks so that many matches stay cheap.
    step = F.transform(hits, lambda _, i: F.get(gaps, i).getField("length") + F.coalesce(F.length(F.get(hits, i - 1)), F.lit(0)))
    of_blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / _BLOCK).cast("int")), lambda b: _sum(F.slice(steps, b * _BLOCK + 1, F.lit(_BLOCK))))

    def span(match, i):
        block = F.floor(i / _BLOCK).cast("int")
        start = _sum(F.slice(blocks, F.lit(1), block)) + _sum(F.slice(steps, block * _BLOCK + 1, i % _BLOCK + 1))
        sure = _holds(kind, match) if kind in STRICT else F.lit(False)
        votes = F.array(*_votes(kind, match, F.get(gaps, i).getField("tail")))
        return F.struct(start.alias("start"), (start + F.length(match)).alias("end"), F.lit(KINDS.index(kind)).alias("kind"), sure.alias("sure"), votes.alias("votes"))

    spans = F.transform(hits, span)
    if kind in STRICT:
        spans = F.filter(spans, lambda s: s.getField("sure"))
    return found, {f"_{kind}_steps": step}, {f"_{kind}_blocks": of_blocks}, spans


#: Before any data: how often a labeler votes yes on personal data and on other
#: candidates, and how many candidates that opinion weighs.
PRIOR_RATES, PRIOR_WEIGHT = (0.7, 0.2), 10


def classifier(votes: list[tuple[tuple[bool, ...], int]], steps: int = 300) -> list[float]:
    """Weights (bias first) of the span classifier, from (votes, count) rows.

    Each labeler votes yes with one chance on personal data and another on the
    rest; both, and every row's chance to be personal, are estimated in turn.
    """
    belief = [min(0.9, 0.1 + 0.4 * sum(v)) for v, _ in votes]
    total = sum(n for _, n in votes)
    for _ in range(50):
        chance = []
        for j in range(3):
            chance.append([])
            for rate, weight in zip(PRIOR_RATES, (belief, [1 - b for b in belief])):
                yes = sum(w * n for w, (v, n) in zip(weight, votes) if v[j])
                chance[j].append((rate * PRIOR_WEIGHT + yes) / (PRIOR_WEIGHT + sum(w * n for w, (_, n) in zip(weight, votes))))
        prior = (1 + sum(b * n for b, (_, n) in zip(belief, votes))) / (2 + total)
        for i, (v, _) in enumerate(votes):
            odds = math.log(prior / (1 - prior)) + sum(math.log((p if x else 1 - p) / (q if x else 1 - q)) for x, (p, q) in zip(v, chance))
            belief[i] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    weights = [0.0] * 4
    for _ in range(steps if votes else 0):
        slope = [0.001 * w for w in weights]
        for b, (v, n) in zip(belief, votes):
            x = (1.0, *map(float, v))
            error = 1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, x)))) - b
            slope = [s + error * f * n / total for s, f in zip(slope, x)]
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def _taught(rows: DataFrame) -> list[float]:
    counted = rows.select(F.explode("spans").alias("s")).where("not s.sure").groupBy("s.votes").agg(F.count("*").alias("n")).orderBy("votes").collect()
    return classifier([(tuple(r["votes"]), r["n"]) for r in counted])


def _taken(weights: list[float]) -> Column:
    """The spans that are sure or that at least two votes and the classifier accept."""
    def accepted(span):
        votes = span.getField("votes")
        score = sum((F.when(votes[j], F.lit(w)).otherwise(F.lit(0.0)) for j, w in enumerate(weights[1:])), F.lit(weights[0]))
        return span.getField("sure") | ((F.size(F.filter(votes, lambda v: v)) >= 2) & (score > 0))
    return F.array_sort(F.transform(F.filter("spans", accepted), lambda s: F.struct(s.getField("start").alias("start"), s.getField("kind").alias("kind"), s.getField("end").alias("end"))))


def _spelled(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.getField("kind")), s.getField("start").cast("string"), s.getField("end").cast("string"))), ",")


def personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data in every row of ``documents`` (doc_id, text).

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the strict
    kinds' spans) and spans (of all kinds): ``kind:start:end``, by start and then
    kind, comma-joined. A null text counts as empty; repeated rows are searched
    each; other columns are ignored; no rows give no rows.
    """
    rows = stored(with_spans(documents.select("doc_id", "text")).drop("text"), "spans")
    rows = rows.withColumn("taken", _taken(_taught(rows)))
    strict = F.filter("taken", lambda s: s.getField("kind") < len(STRICT))
    count = lambda k: F.size(F.filter("taken", lambda s: s.getField("kind") == k)).cast("long")
    return rows.select("doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(STRICT)), F.sha2(_spelled(strict), 256).alias("base_sha256"), _spelled(F.col("taken")).alias("spans"))


def _replaced(kind: str, weights: list[float]):
    def run(before: Column, match: Column) -> Column:
        if kind in STRICT:
            personal = _holds(kind, match)
        else:
            votes = [v.cast("int") for v in _votes(kind, match, F.right(before, F.lit(_CONTEXT)))]
            personal = (sum(votes, F.lit(0)) >= 2) & (sum((v * F.lit(w) for v, w in zip(votes, weights[1:])), F.lit(weights[0])) > 0)
        return F.when(match.isNull(), before).otherwise(F.concat(before, F.when(personal, F.lit(f"[{kind}]")).otherwise(match)))

    return run


def masked(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its
    kind in brackets. Null texts stay null."""
    weights = _taught(stored(with_spans(documents.select("text")).drop("text"), "spans"))
    for kind, pattern in (STRICT | LOOSE).items():
        text = F.col("text")

        gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        has = text.contains(SIGNS[kind]) & text.rlike(pattern) if kind in SIGNS else text.rlike(pattern)
        joined = F.array_join(F.zip_with(gaps, hits, _replaced(kind, weights)), "")
        documents = documents.withColumn("text", F.when(has, joined).otherwise(text))
    return documents
