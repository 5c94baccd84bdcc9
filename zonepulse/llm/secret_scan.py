"""Secrets in documents, found through an inverted index of letter trigrams.

Each rule is a regular expression. The trigrams that any match must contain
are derived from it; only documents in the intersection of their postings are
searched with the expression. Rules without such trigrams search every text.
"""

from __future__ import annotations

from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import corpus_table


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int
    group: int = 0


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
]
BASE_KINDS = ["assign", "access", "hex"]


def _runs(nodes) -> list[list[str]]:
    """Alternatives of a parsed expression, each a list of strings that must occur.

    A gap between two strings of the list stands for text that is not fixed.
    """
    found = [[""]]
    for kind, value in nodes:
        kind = str(kind)
        if kind == "LITERAL":
            found = [[*run[:-1], run[-1] + chr(value).lower()] for run in found]
            continue
        if kind == "SUBPATTERN":
            parts = _runs(value[-1])
        elif kind == "BRANCH":
            parts = [run for branch in value[1] for run in _runs(branch)]
        elif kind == "MAX_REPEAT" and value[0]:
            parts = [[*run, ""] for run in _runs(value[2])]
        elif kind == "AT":
            continue
        else:
            parts = [["", ""]]
        if len(found) * len(parts) > 200:
            parts = [["", ""]]
        found = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in found for b in parts]
    return found


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of lower-case trigrams, one of which is complete in every text with a match.

    Empty if some match may lack any trigram.
    """
    query = [{run[i:i + 3] for run in runs for i in range(len(run) - 2)} for runs in _runs(regex_parser.parse(pattern))]
    return query if all(query) else []


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Rows (id, trigram) of the given lower-case trigrams that a text contains."""
    lowered = docs.select("id", F.lower("text").alias("text"))
    return lowered.select("id", F.explode(F.filter(
        F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("text"), t))).alias("trigram"))


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """For each id, the kinds of rules whose trigram query its text fulfils."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    wanted = sorted({t for q in queries.values() for terms in q for t in terms})
    found = postings(docs, wanted).groupBy("id").agg(F.collect_set("trigram").alias("trigrams"))
    has = lambda terms: F.size(F.array_intersect("trigrams", F.array(*map(F.lit, sorted(terms))))) == len(terms)
    kinds = []
    for kind, query in queries.items():
        fulfilled = F.lit(False)
        for terms in query:
            fulfilled = fulfilled | has(terms)
        if query:
            kinds.append(F.when(fulfilled, F.lit(kind)))
    return found.select("id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, number: int) -> Column:
    """Leftmost non-overlapping matches of a rule as (start, number, end) in code points."""
    pattern, empty = rule.pattern, F.array().cast("array<struct<start:int,number:int,end:int>>")
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(found, F.length).alias("size"),
                         F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(rule.group)), F.length).alias("kept"))
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def add(state: Column, part: Column) -> Column:
        at = state["at"] + part["gap"]
        span = F.struct(at.alias("start"), F.lit(number).alias("number"), (at + part["size"]).alias("end"))
        return F.struct((at + F.coalesce(part["size"], F.lit(0))).alias("at"),
                        F.when(part["kept"] >= rule.least, F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda s: s["found"])).otherwise(empty)


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Add ``secrets`` to every row of ``docs``: an array of (start, number, end).

    ``number`` is the rule's place in ``rules``; spans are in code points and
    sorted. Texts are searched whole; null texts have no secrets. Rows with
    equal or null ids are kept and searched each on their own. A column named
    ``secrets`` is replaced.
    """
    rules = rules or RULES
    docs = docs.drop("secrets")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    hits = candidates(rows, rules).select(F.col("id").alias("_hit_id"), F.col("kinds").alias("_hit_kinds"))
    joined = docs.join(hits, docs[id_column].eqNullSafe(hits["_hit_id"]), "left")
    text = F.coalesce(text_column, F.lit(""))
    found = []
    for number, rule in enumerate(rules):
        each = spans(text, rule, number)
        if trigram_query(rule.pattern):
            each = F.when(F.array_contains("_hit_kinds", rule.kind), each).otherwise(
                F.array().cast("array<struct<start:int,number:int,end:int>>"))
        found.append(each)
    return joined.select(*[docs[c] for c in docs.columns], F.sort_array(F.concat(*found)).alias("secrets"))


def redact(found: DataFrame, rules: list[Rule] | None = None, text_column: str = "text") -> DataFrame:
    """Replace each secret in the text by its kind in angle brackets; overlapping ones become one.

    Takes rows with ``secrets``, drops that column and leaves all others alone.
    """
    rules = rules or RULES
    names = F.array(*[F.lit(f"<{r.kind}>") for r in rules])
    text = F.col(text_column)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            s["start"] >= state["at"], F.concat(state["parts"], F.array(gap, F.get(names, s["number"]))))
            .otherwise(state["parts"]).alias("parts"))

    clean = F.aggregate("secrets", start, add, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return found.withColumn(text_column, F.when(F.size("secrets") > 0, clean).otherwise(text)).drop("secrets")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds and all spans."""
    found = find_secrets(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(r.kind) for r in RULES])
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["number"]), s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["number"] < len(BASE_KINDS))
    count = lambda number: F.size(F.filter("secrets", lambda s: s["number"] == number)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)], F.sha2(line(base).cast("binary"), 256).alias("base_sha256"),
                        line(F.col("secrets")).alias("spans"))
