"""Search for credentials in texts through a trigram index, with DataFrame functions only.

Each rule is a regular expression.  From it follows which trigrams a text must
hold to match at all.  The index lists the documents of each such trigram; a
rule's lists are intersected and only the documents left are searched with the
expression.  Rules from which no trigram follows are searched in every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.line_dedup import ascii_lower


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: What may stand between a private key's lines: white space, escaped line ends, and the marks of quotes and comments.
_BETWEEN = r"""(?:\\[nrt]|[\s!-,./:-@\[-`{|}~])*+"""
#: A private key with all up to its END line.  Without one, its headers, its lines and a shorter last line.
#: No repeated group gives back what it took, so long texts need no deep recursion.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:{_BETWEEN}(?:Proc-Type|DEK-Info):\s*+[A-Za-z0-9,-]++)*+(?:{_BETWEEN}[A-Za-z0-9+/]{{16,}}+=*+)*+"
    r"""(?:(?:\\[nr]|[\s>])++[A-Za-z0-9+/]++(?:=++|(?![^"'\\<\r\n])))?+)"""
)

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("hosting", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", _PRIVATE_KEY),
)

#: An expression's literal part may stand for so many strings before it is closed.
_MOST_STRINGS = 64
_MOST_CHOICES = 8

#: AND over groups, OR over a group's sets, AND over a set's trigrams.
Query = list[set[frozenset[str]]]


def _strings(items) -> tuple[set[str] | None, Query]:
    """All strings a parsed expression can match, if they are few, or else what its parts require."""
    parser = re._parser
    run: set[str] = {""}
    needed: Query = []
    exact = True

    def close() -> None:
        nonlocal run
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if all(sets):
            needed.append({s for s in sets if not any(o < s for o in sets)})
        run = {""}

    for op, value in items:
        found: set[str] | None = None
        if op is parser.LITERAL:
            found = {chr(value).lower()}
        elif op is parser.IN and len(value) <= _MOST_CHOICES and all(o is parser.LITERAL for o, _ in value):
            found = {chr(c).lower() for _, c in value}
        elif op is parser.SUBPATTERN:
            found, inner = _strings(value[3])
            needed += inner
        elif op is parser.BRANCH:
            each = [_strings(branch)[0] for branch in value[1]]
            found = None if None in each else set().union(*each)
        elif op is parser.MAX_REPEAT and value[:2] == (0, 1):
            found = _strings(value[2])[0]
            found = None if found is None else found | {""}
        elif op is parser.MAX_REPEAT and value[0] == value[1] and value[0] <= _MOST_CHOICES:
            found = _strings(value[2])[0]
            found = None if found is None else {"".join(p) for p in product(found, repeat=value[0])} if len(found) == 1 else None
        if found is not None and len(run) * len(found) <= _MOST_STRINGS:
            run = {a + b for a in run for b in found}
            continue
        exact = False
        close()
        if found is not None:
            run = found
    if exact:
        return run, needed
    close()
    return None, needed


def trigram_query(pattern: str) -> Query:
    """What lower-cased trigrams a text needs to match ``pattern``; empty if none are certain."""
    run, needed = _strings(re._parser.parse(pattern))
    if run is not None:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        needed = needed + ([sets] if all(sets) else [])
    return needed


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram``, ``doc_id`` of the given trigrams in lower-cased texts."""
    wanted = F.array(*[F.lit(t) for t in sorted(trigrams)])
    low = docs.select(F.col("doc_id").cast("long"), ascii_lower(F.col("text")).alias("low")).where("text is not null and doc_id is not null")
    return low.select("doc_id", F.explode(F.filter(wanted, lambda t: F.contains(F.col("low"), t))).alias("trigram"))


def candidates(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """doc_id and ``rules``: the numbers of the rules whose trigram queries a document meets."""
    rows = [
        (t, rule, g, a, len(option))
        for rule, query in queries.items()
        for g, group in enumerate(query)
        for a, option in enumerate(sorted(map(sorted, group)))
        for t in option
    ]
    # A few rows per rule, whatever the data.
    terms = F.broadcast(index.sparkSession.createDataFrame(rows, "trigram string, rule int, part int, option int, size int"))
    groups = F.broadcast(index.sparkSession.createDataFrame([(r, len(q)) for r, q in queries.items()], "rule int, parts int"))
    return (
        index.distinct()
        .join(terms, "trigram")
        .groupBy("doc_id", "rule", "part", "option", "size")
        .count()
        .where("count = size")
        .groupBy("doc_id", "rule")
        .agg(F.count_distinct("part").alias("met"))
        .join(groups, "rule")
        .where("met = parts")
        .groupBy("doc_id")
        .agg(F.collect_set("rule").alias("rules"))
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and ``spans`` of every document with a secret.

    ``spans`` is an array of (start, rule, end), sorted: character positions from 0,
    ``end`` exclusive, and the rule's number in ``rules``.  Matches of one rule are
    leftmost and do not overlap.  Null and empty texts hold none, rows without a
    doc_id are left out, and rows that repeat one with the same text count once.
    """
    queries = {i: trigram_query(r.pattern) for i, r in enumerate(rules)}
    everywhere = [i for i, q in queries.items() if not q]
    indexed = {i: q for i, q in queries.items() if q}
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text <> ''")
    always = F.array(*[F.lit(i) for i in everywhere]).cast("array<int>")
    if indexed:
        terms = {t for q in indexed.values() for group in q for option in group for t in option}
        met = candidates(trigram_index(docs, sorted(terms)), indexed)
        texts = texts.join(met, "doc_id", "left").withColumn("rules", F.concat(always, F.coalesce("rules", F.array().cast("array<int>"))))
    else:
        texts = texts.withColumn("rules", always)

    def by_rule(make) -> Column:
        chosen = F.when(F.col("rule") == 0, make(rules[0]))
        for i, rule in enumerate(rules[1:], 1):
            chosen = chosen.when(F.col("rule") == i, make(rule))
        return chosen

    def long_enough(rule: Rule) -> str:
        """The expression, or a shorter way to skip texts in which only short matches exist."""
        plain = rule.group == 0 and rule.pattern.endswith("]+")
        fixed = len(rule.pattern.partition("[")[0]) if plain else 0
        return f"{rule.pattern[:-1]}{{{rule.least - fixed},}}" if plain and rule.least > fixed else rule.pattern

    hits = texts.select("doc_id", "text", F.explode("rules").alias("rule")).where(by_rule(lambda r: F.rlike("text", F.lit(long_enough(r)))))
    parts = hits.select(
        "doc_id",
        "rule",
        F.posexplode(
            F.arrays_zip(
                by_rule(lambda r: F.split("text", r.pattern, -1)).alias("gap"),
                by_rule(lambda r: F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))).alias("all"),
                by_rule(lambda r: F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group))).alias("value"),
            )
        ).alias("pos", "m"),
    ).where("m.all is not null")
    sized = parts.select(
        "doc_id", "rule", "pos", F.char_length("m.gap").alias("gap"), F.char_length("m.all").alias("size"), F.char_length("m.value").alias("value")
    ).dropDuplicates(["doc_id", "rule", "pos"])
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("doc_id", "rule").orderBy("pos"))
    return (
        sized.withColumn("end", end)
        .where(by_rule(lambda r: F.col("value") >= r.least))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"), "rule", "end"))).alias("spans"))
    )


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans share one end to end."""
    plain = F.array_distinct(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    outer = F.filter(
        plain,
        lambda s: ~F.exists(plain, lambda o: (o["start"] <= s["start"]) & (o["end"] >= s["end"]) & (o != s)),
    )

    def piece(s: Column, i: Column) -> Column:
        before = F.coalesce(F.get(outer, i - 1)["end"], F.lit(0))
        return F.concat(F.substring(text, (before + 1).cast("int"), F.greatest(s["start"] - before, F.lit(0)).cast("int")), F.lit(mask))

    tail = F.substring(text, (F.element_at(outer, -1)["end"] + 1).cast("int"), F.char_length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(outer, piece), ""), tail)).otherwise(text)
