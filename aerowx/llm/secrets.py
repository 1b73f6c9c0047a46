"""Finding secrets with a trigram index.

Every rule is a regular expression. From each the job derives which trigrams a
match must contain: a list of alternatives, each a set of trigrams. The index
lists, for every such trigram, the texts that hold it. A text is searched for
a rule only if the postings of all trigrams of an alternative hold it. Rules
that force no trigram (such as long hexadecimal runs) are searched everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm.corpus import documents, packed, restored


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``value`` has ``least`` characters or more."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0


#: Quantifiers with a minimum find what ``+`` with a later length test finds:
#: a run too short from its start is too short from every later place.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}+"),
)
#: A private key up to its END line. Where that is missing, its header lines and base64 text:
#: long runs, and shorter ones before a long one or the end of their line.
#: Line breaks may be escaped; possessive groups keep the search linear and off the stack.
_BREAK = r"""(?:[\s"'+,>]|\\[nrt])"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:(?=[\s\S]{0,100000}?-----END )[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:{_BREAK}*+[A-Za-z]++-[A-Za-z]++:[^\r\n\\]*+)*+"
    rf"(?:{_BREAK}++(?:[A-Za-z0-9+/=]{{16,}}+|[A-Za-z0-9+/=]++(?=[\x20\"']*+(?:[\r\n\\]|\Z|[A-Za-z0-9+/]{{16}}))))*+)"
)
MORE_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES

SPAN = "array<struct<start:int,stop:int,place:int,kind:string>>"

#: Where a pattern would get more alternatives than this, those so far stay and free text follows.
MOST_ALTERNATIVES = 64

# An alternative is a tuple of literal runs with unknown text between them.
_EMPTY, _GAP = [("",)], [("", "")]


def _join(left: list[tuple], right: list[tuple]) -> list[tuple]:
    if len(left) * len(right) > MOST_ALTERNATIVES:
        if len(left) > MOST_ALTERNATIVES:
            return _GAP
        right = _GAP
    return [a[:-1] + (a[-1] + b[0],) + b[1:] for a in left for b in right]


def _runs(items) -> list[tuple]:
    """The literal runs that every match of a parsed pattern holds, by alternative."""
    found = _EMPTY
    for op, arg in items:
        if op is sre.LITERAL:
            part = [(chr(arg),)]
        elif op is sre.IN and len(arg) <= 5 and all(o is sre.LITERAL for o, _ in arg):
            part = [(chr(c),) for _, c in arg]
        elif op is sre.SUBPATTERN:
            part = _runs(arg[3])
        elif op is sre.BRANCH:
            part = [run for branch in arg[1] for run in _runs(branch)]
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT):
            least, most, inner = arg
            once = _runs(inner)
            part = _GAP if least == 0 else once if most == 1 else _join(once, _GAP)
            if (least, most) == (0, 1):
                part = _EMPTY + once
        elif op is sre.AT:
            part = _EMPTY
        else:
            part = _GAP
        found = _join(found, part)
    return found


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives, one of which every text with a match holds in full, in lower case.

    Empty if some match needs no trigram at all.
    """
    alternatives = {
        frozenset(run[i : i + 3].lower() for run in runs for i in range(len(run) - 2))
        for runs in _runs(_parser.parse(pattern))
    }
    if frozenset() in alternatives:
        return []
    return sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted)


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: one row (``trigram``, ``text_key``) for each trigram that a text holds."""
    held = F.array_compact(F.array(*(F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams)))
    return (
        texts.select("text_key", F.lower("text").alias("folded"))
        .select("text_key", F.explode(held).alias("trigram"))
        .distinct()
    )


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``text_key`` and the indexed rules (``kinds``) that its text may match."""
    terms = [
        (rule.kind, number, trigram, len(alternative))
        for rule in rules
        for number, alternative in enumerate(required_trigrams(rule.pattern))
        for trigram in sorted(alternative)
    ]
    wanted = texts.sparkSession.createDataFrame(terms, "kind string, number int, trigram string, needed int")
    return (
        trigram_postings(texts, sorted({t[2] for t in terms}))
        .join(F.broadcast(wanted), "trigram")  # a few rows for each rule
        .groupBy("text_key", "kind", "number", "needed")
        .count()
        .where("count = needed")
        .groupBy("text_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(rule: Rule, place: int, matches: Column, values: Column, gaps: Column) -> Column:
    """Start and stop of each match, from the lengths of the matches and of the text between them."""
    pairs = F.arrays_zip(matches.alias("m"), values.alias("v"), F.slice(gaps, 1, F.size(matches)).alias("g"))
    start = lambda at, x: at["stop"] + F.length(x["g"])
    span = lambda at, x: F.struct(
        start(at, x).alias("start"), (start(at, x) + F.length(x["m"])).alias("stop"),
        F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"),
    )
    step = lambda at, x: F.struct(
        (start(at, x) + F.length(x["m"])).alias("stop"),
        F.when(F.length(x["v"]) >= rule.least, F.concat(at["found"], F.array(span(at, x))))
        .otherwise(at["found"]).alias("found"),
    )
    zero = F.struct(F.lit(0).alias("stop"), F.array().cast(SPAN).alias("found"))
    return F.aggregate(pairs, zero, step, lambda at: at["found"])


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the column ``secrets``: every match of every rule in ``text``.

    A span has ``start`` and ``stop`` in code points (``stop`` exclusive), and
    the rule's ``place`` in the list and ``kind``. Spans are in order of start,
    then place; matches of one rule don't overlap. Null and empty texts have
    none. Other columns stay; a column named ``secrets`` is replaced.
    """
    keyed = packed(docs, ["text"]).withColumn("__key", F.md5(F.coalesce("text", F.lit(""))))
    indexed = [r.kind for r in rules if required_trigrams(r.pattern)]
    if indexed:
        hits = candidates(keyed.select(F.col("__key").alias("text_key"), "text"), rules)
        keyed = keyed.join(hits.select(F.col("text_key").alias("__key"), F.col("kinds").alias("__kinds")), "__key", "left")
    none = F.array().cast("array<string>")
    pattern = {r.kind: F.lit(r.pattern) for r in rules}
    matches = {
        r.kind: F.when(
            F.array_contains("__kinds", r.kind) if r.kind in indexed else F.col("text").isNotNull(),
            F.regexp_extract_all("text", pattern[r.kind], F.lit(0)),
        )
        for r in rules
    }
    found = keyed.withColumns({f"__m_{k}": F.coalesce(m, none) for k, m in matches.items()})
    some = {r.kind: F.size(f"__m_{r.kind}") > 0 for r in rules}
    found = found.withColumns(
        {f"__g_{r.kind}": F.when(some[r.kind], F.split("text", r.pattern)).otherwise(none) for r in rules}
        | {
            f"__v_{r.kind}": F.when(some[r.kind], F.regexp_extract_all("text", pattern[r.kind], F.lit(r.value))).otherwise(none)
            for r in rules
            if r.value
        }
    )
    column = lambda letter, r: F.col(f"__{letter}_{r.kind}")
    spans = [
        F.when(some[r.kind], _spans(r, i, column("m", r), column("v" if r.value else "m", r), column("g", r)))
        .otherwise(F.array().cast(SPAN))
        for i, r in enumerate(rules)
    ]
    everything = F.array_sort(reduce(F.concat, spans))
    kept = [c for c in docs.columns if c != "secrets"]
    return found.withColumn("secrets", everything).select(*restored(kept, ["text"]), "secrets")


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping secrets become one mark.

    Texts without secrets stay as they are. ``n_chars``, if there, is counted anew.
    """
    used = [c for c in ("text", "n_chars") if c in docs.columns]
    found = with_secrets(packed(docs, used), rules)

    def step(at: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), at["stop"] + 1, span["start"] - at["stop"])
        return F.struct(
            F.greatest(at["stop"], span["stop"]).alias("stop"),
            F.when(span["start"] >= at["stop"], F.concat(at["out"], between, F.lit(mark))).otherwise(at["out"]).alias("out"),
        )

    zero = F.struct(F.lit(0).alias("stop"), F.lit("").alias("out"))
    rest = lambda at: F.concat(at["out"], F.substring(F.col("text"), at["stop"] + 1, F.length("text")))
    clean = found.withColumn("text", F.when(F.size("secrets") == 0, F.col("text")).otherwise(F.aggregate("secrets", zero, step, rest)))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("secrets") == 0, F.col("n_chars")).otherwise(F.length("text"))
        clean = clean.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return clean.select(*restored(docs.columns, used))


def _listed(spans: Column) -> Column:
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every whole document: counts and a digest of the base rules, and all spans."""
    found = with_secrets(documents(spark, folder).select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(r.kind) for r in BASE_RULES),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
