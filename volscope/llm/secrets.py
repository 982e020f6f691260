"""Secrets in texts, found by way of a trigram index.

Every rule is a regular expression. From its parse tree comes a Boolean query
over the trigrams that any match must contain, in lower case. The index holds
the documents of each of these trigrams; intersecting and uniting its postings
gives the few documents in which a rule can match at all, and only those are
searched. A rule without mandatory trigrams searches every text.

All work on rows is done by Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volscope.llm.store import stored


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern`, without overlap from the left; those whose `group`
    has under `least` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: What follows the header of a private key: anything up to its END line or, if
#: that is missing, encryption headers, long words and whole lines of base64
#: (also with quotes or written-out line breaks). Possessive, so that a long
#: text can't exhaust the stack.
KEY_BODY = (
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    r"|(?:[\s>]*+(?:Proc-Type|DEK-Info):[^\r\n]*+)*+"
    r"(?:[\s\"'>\\]*+[A-Za-z0-9+/=]{20,}+"
    r"|[\x20\t\"']*+(?:[\r\n]|\\++[rn])[\s\"'>\\]*+[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\"'\\]|--|$)))*+)"
)

RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----" + KEY_BODY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"(?<![A-Za-z0-9+.-])[A-Za-z0-9+.-]++://[^\s/:@]*+:[^\s/:@]++@"),
]

#: A query is None (anything can match), a trigram, or ("and" | "or", queries).
Query = None | str | tuple
MOST_STRINGS = 16


def both(kind: str, parts: list[Query]) -> Query:
    if kind == "or" and None in parts:
        return None
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return parts[0] if len(parts) == 1 else (kind, tuple(parts)) if parts else None


def of_strings(strings: set[str]) -> Query:
    """One of the strings occurs."""
    grams = [both("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)]
    return both("or", grams)


def analyse(nodes) -> tuple[set[str] | None, Query]:
    """All strings that a part of a pattern can match, or else (None and) what
    every match needs. Neighbouring parts with few strings are joined, so that
    trigrams across them are found."""
    known, exact, needs = {""}, True, []
    for op, value in nodes:
        strings, need = None, None
        match str(op):
            case "LITERAL":
                strings = {chr(value).lower()}
            case "AT":
                strings = {""}
            case "IN" if all(str(o) == "LITERAL" for o, _ in value):
                strings = {chr(v).lower() for _, v in value}
            case "SUBPATTERN":
                strings, need = analyse(value[-1])
            case "BRANCH":
                found = [analyse(x) for x in value[1]]
                if all(s is not None for s, _ in found):
                    strings = set().union(*(s for s, _ in found))
                else:
                    need = both("or", [q if s is None else of_strings(s) for s, q in found])
            case "MAX_REPEAT" | "MIN_REPEAT":
                low, high, inner = value
                inside, need = analyse(inner)
                if inside is not None:
                    strings, need = (inside | {""}, None) if (low, high) == (0, 1) else (None, of_strings(inside))
                need = need if low else None
        joined = {a + b for a in known for b in strings} if strings is not None else None
        if joined is None or len(joined) > MOST_STRINGS:
            needs += [of_strings(known), need]
            joined, exact = {""}, False
            if strings is not None and len(strings) <= MOST_STRINGS:
                joined = strings
        known = joined
    return (known, None) if exact else (None, both("and", [*needs, of_strings(known)]))


def trigram_query(pattern: str) -> Query:
    """What the lower-case form of any text with a match contains."""
    strings, query = analyse(parser.parse(pattern))
    return of_strings(strings) if strings is not None else query


def grams_of(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*map(grams_of, query[1]))
    return {query} - {None}


def holds(query: Query, grams: Column) -> Column:
    """Whether a document with these trigrams satisfies the query."""
    if isinstance(query, str):
        return F.array_contains(grams, query)
    parts = [holds(q, grams) for q in query[1]]
    out = parts[0]
    for part in parts[1:]:
        out = out & part if query[0] == "and" else out | part
    return out


def trigram_index(docs: DataFrame, grams: set[str]) -> DataFrame:
    """Postings (gram, doc_id) for the given lower-case trigrams, stored in
    order of gram within each file so that a lookup reads a part of it."""
    low = docs.select("doc_id", F.lower("text").alias("text"))
    has = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(g)), F.lit(g)) for g in sorted(grams)]))
    return stored(low.select("doc_id", F.explode(has).alias("gram")).sortWithinPartitions("gram", "doc_id"), "trigrams")


def candidates(index: DataFrame, query: Query) -> DataFrame:
    """doc_id of the documents whose trigrams satisfy the query."""
    held = index.where(F.col("gram").isin(sorted(grams_of(query)))).groupBy("doc_id").agg(F.collect_set("gram").alias("g"))
    return held.where(holds(query, F.col("g"))).select("doc_id")


def matches(docs: DataFrame, rule: Rule, number: int) -> DataFrame:
    """The matches of one rule as rows: doc_id, rule (its number), kind, at (the
    match's place among them), size and step (its characters, without and with
    those since the last match) and fits (whether it is long enough). A row
    without a match stands for what follows the last one."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )

    def sizes(x: Column) -> Column:
        size = F.coalesce(F.char_length(x["all"]), F.lit(0))
        fits = F.char_length(x["part"]) >= max(rule.least, 1)
        return F.struct(size.alias("size"), (F.char_length(x["gap"]) + size).alias("step"), fits.alias("fits"))

    found = docs.where(text.rlike(rule.pattern)).select("doc_id", F.posexplode(F.transform(parts, sizes)).alias("at", "x"))
    return found.select("doc_id", F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"), "at", "x.*")


def secret_spans(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """One row per document: doc_id and spans, an array of (start, rule, end,
    kind) in order of start, then of the rules; positions count characters, the
    end is exclusive. Spans of different rules may overlap. Null and empty
    texts have none. doc_id must be unique; a row without one has no spans."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    needed = set().union(*map(grams_of, queries))
    index = trigram_index(docs, needed) if needed else None
    text, found = docs.select("doc_id", "text"), None
    likely = None
    for query in filter(None, queries):
        some = candidates(index, query)
        likely = some if likely is None else likely.union(some)
    some = text.join(likely.distinct(), "doc_id", "left_semi") if likely is not None else None
    if some is not None:
        some = stored(some, "likely-texts")
    for number, (rule, query) in enumerate(zip(rules, queries)):
        here = matches(text if query is None else some, rule, number)
        found = here if found is None else found.union(here)
    # Steps add up to places in the text. Dealt by document once, for this and for the arrays.
    upto = F.sum("step").over(Window.partitionBy("doc_id", "rule").orderBy("at")).cast("int")
    placed = found.repartition("doc_id").withColumn("end", upto).withColumn("start", F.col("end") - F.col("size"))
    merged = placed.where("fits").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "rule", "end", "kind"))).alias("spans")
    )
    none = F.array().cast(merged.schema["spans"].dataType)
    return docs.select("doc_id").join(merged, "doc_id", "left").withColumn("spans", F.coalesce("spans", none))


#: Characters in a block. A place in a text is looked up by its block instead of
#: being counted off from the start of the text.
BLOCK = 1000


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """`docs` with every secret in a text replaced by `mark`, overlapping ones by
    a single one. A null or empty text stays as it is. The time taken grows with
    the text and the number of its secrets, not with their product."""
    spans = secret_spans(docs).select("doc_id", F.explode("spans").alias("x")).select("doc_id", "x.*")
    earlier = Window.partitionBy("doc_id").orderBy("start", "rule").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("from", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    between = F.when(F.col("start") >= F.col("from"), F.struct("from", F.col("start").alias("to")))
    rest = F.struct(F.max("end").alias("from"), F.lit(2**31 - 1).alias("to"))
    clean = spans.groupBy("doc_id").agg(F.array_append(F.array_sort(F.collect_list(between)), rest).alias("_clean"))

    def joined(blocks: Column) -> Column:
        def part(x: Column) -> Column:
            first, last = (F.floor(x[c] / BLOCK).cast("int") for c in ("from", "to"))
            near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return near.substr(x["from"] - first * BLOCK + 1, x["to"] - x["from"])

        return F.array_join(F.transform("_clean", part), mark)

    # A lambda's argument is worked out once, a repeated expression each time.
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    text = F.when(F.col("_clean").isNull(), F.col("text")).otherwise(F.get(F.transform(F.array(blocks), joined), F.lit(0)))
    return docs.join(clean, "doc_id", "left").withColumn("text", text).select(docs.columns)
