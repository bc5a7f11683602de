"""Personal data in texts: patterns propose, checksums confirm, context scores.

A regular expression proposes the spans of each kind. Spans that fail the kind's
check (Luhn for cards, mod 97 for bank accounts, value ranges, numbers of digits)
are dropped. Words shortly before a span raise or lower its score, which callers
may cut at. All steps are Spark SQL functions on whole texts.

Patterns use possessive repeats and only start where a run of their characters
starts, so long runs without a match take linear time. Account numbers have the
length that their country gives them, so words of capitals after or before them do
not become part of them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jacquard.sources.tables import read_table

#: Countries with account numbers of each length, spaces not counted.
ACCOUNT_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Takes up the first four characters only and captures the whole number, so
    that a number is also found where another seems to begin shortly before."""
    numbers = []
    for length, countries in ACCOUNT_COUNTRIES.items():
        groups, rest = divmod(length - 4, 4)
        tail = f"(?: ?[A-Z0-9]{{{rest}}})" if rest else ""
        numbers.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{tail}")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({'|'.join(numbers)})(?![A-Za-z0-9])).{{4}}"


#: Kinds in the order in which spans with the same start are listed, with their patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": _account_pattern(),
}
BASE_KINDS = ("email", "ip", "card", "phone")
#: A text without this has no span of the kind.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: Scores without context, and the words that raise or lower them.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8}
RAISE = {
    "email": r"\b(?:e-?mail|contact|write to)\b", "ip": r"\b(?:ip|address|host|client|login)\b",
    "card": r"\b(?:card|visa|credit|debit|payment)\b", "phone": r"\b(?:phone|tel|call|mobile|fax)\b",
    "iban": r"\b(?:iban|account|bank|transfer)\b",
}
LOWER = {"ip": r"\b(?:version|release|section|chapter)\b", "card": r"\b(?:isbn|serial|order|invoice)\b"}
#: Characters before a span that are searched for those words, and what a word adds or takes.
CONTEXT, ADJUST = 40, 0.2
#: Matches whose spans gather in one list, and code points of the blocks that masking cuts texts into.
RUN, BLOCK = 512, 1024

_SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"

_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def luhn_valid(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def mod97_valid(account: Column) -> Column:
    """Whether an account number without spaces leaves 1 when its first four
    characters move to the end, letters count from 10 and all is divided by 97."""
    moved = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), add) == 1


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$")
    if kind == "card":
        digits = F.translate(found, " -", "")
        return F.when(F.length(digits).between(12, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(F.regexp_replace(found, "[^0-9]", "")).between(9, 15)
    if kind == "iban":
        return mod97_valid(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _collect(items: Column, state: Column, out_type: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """All that ``step`` gives for the items in order. It gets the state and an
    item and returns the next state and an array of results.

    Appending copies a list, so results gather in lists for ``RUN`` items each,
    which are joined at the end: long texts take nearly linear time."""
    none, lists = F.array().cast(f"array<{out_type}>"), F.array().cast(f"array<array<{out_type}>>")

    def one(done: Column, item: Column) -> Column:
        after, results = step(done["state"], item)
        return F.struct(after.alias("state"), F.concat(done["out"], results).alias("out"))

    def run(done: Column, part: Column) -> Column:
        first = F.struct(done["state"].alias("state"), none.alias("out"))
        return _with(F.aggregate(part, first, one), lambda r: F.struct(
            r["state"].alias("state"), F.concat(done["out"], F.array(r["out"])).alias("out")))
    runs = _with(items, lambda x: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(x) / RUN).cast("int")), lambda i: F.slice(x, i * RUN + 1, F.lit(RUN))))
    return F.flatten(F.aggregate(runs, F.struct(state.alias("state"), lists.alias("out")), run)["out"])


def _spans_of(kind: str, text: Column) -> Column:
    """Valid spans of one kind, in code points. The pieces between matches
    tell where the matches lie."""
    pattern, ahead = PATTERNS[kind], kind == "iban"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(int(ahead)))
    pairs = F.zip_with(found, F.split(text, pattern, -1), lambda f, b: F.struct(f.alias("found"), b.alias("between")))
    pairs = F.filter(pairs, lambda x: x["found"].isNotNull())
    rank = list(PATTERNS).index(kind)

    def last(*parts: Column) -> Column:
        return F.substring(F.concat(*parts), -CONTEXT, CONTEXT)

    def step(state: Column, piece: Column) -> tuple[Column, Column]:
        start, match = state["at"] + F.length(piece["between"]), piece["found"]
        passed = F.substring(match, 1, 4) if ahead else match
        near = F.lower(last(state["near"], piece["between"]))
        score = F.lit(SCORES[kind]) + F.when(near.rlike(RAISE[kind]), ADJUST).otherwise(0.0)
        if kind in LOWER:
            score = score - F.when(near.rlike(LOWER[kind]), ADJUST).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match)).alias("end"),
                        F.lit(kind).alias("kind"), F.round(F.least(score, F.lit(1.0)), 2).alias("score"))
        after = F.struct((start + F.length(passed)).alias("at"), last(state["near"], piece["between"], passed).alias("near"))
        return after, F.when(_valid(kind, match), F.array(span)).otherwise(F.array().cast(f"array<{_SPAN}>"))
    spans = _collect(pairs, F.struct(F.lit(0).alias("at"), F.lit("").alias("near")), _SPAN, step)
    if kind in _NEEDS:
        spans = F.when(F.contains(text, F.lit(_NEEDS[kind])), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))
    return spans


def _all_spans(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans_of(kind, text) for kind in PATTERNS]))


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "pii_spans") -> DataFrame:
    """``docs`` with an array of ``(start, rank, end, kind, score)`` for each
    row, by start and then kind. Positions count code points from 0, the end is
    exclusive. Spans of different kinds may overlap, and so may account numbers
    that are both valid; other spans of one kind do not.
    Null and empty texts have no spans. A column named ``spans_col`` is replaced."""
    return docs.withColumn(spans_col, _all_spans(F.col(text_col)))


def mask_personal_data(docs: DataFrame, text_col: str = "text", min_score: float = 0.0) -> DataFrame:
    """``docs`` with every span that scores ``min_score`` or more replaced by
    its kind in brackets, such as ``[EMAIL]``. Of overlapping spans the first
    is named and all are removed. Null texts stay null, texts without spans as
    they are."""
    text = F.col(text_col)

    def between(blocks: Column, low: Column, high: Column) -> Column:
        """Code points ``low`` to ``high`` of a text cut into blocks."""
        first, last = F.floor(low / BLOCK).cast("int"), F.floor(high / BLOCK).cast("int")
        head, tail = F.coalesce(F.get(blocks, first), F.lit("")), F.coalesce(F.get(blocks, last), F.lit(""))
        return F.when(first == last, F.substring(head, low % BLOCK + 1, high - low)).otherwise(F.concat(
            F.substring(head, low % BLOCK + 1, F.lit(BLOCK)),
            F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
            F.substring(tail, F.lit(1), high % BLOCK)))

    def masked(spans: Column, blocks: Column) -> Column:
        def step(at: Column, s: Column) -> tuple[Column, Column]:
            name = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
            parts = F.when(s["start"] >= at, F.array(between(blocks, at, s["start"]), name))
            return F.greatest(at, s["end"]), parts.otherwise(F.array().cast("array<string>"))
        # A last span without a kind brings the text after all others.
        rest = F.struct(F.length(text).alias("start"), F.lit(0).alias("rank"), F.length(text).alias("end"),
                        F.lit(None).cast("string").alias("kind"), F.lit(1.0).alias("score"))
        return F.array_join(_collect(F.concat(spans, F.array(rest)), F.lit(0), "string", step), "")
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    chosen = F.filter(_all_spans(text), lambda s: s["score"] >= min_score)
    return docs.withColumn(text_col, _with(chosen, lambda spans: F.when(F.size(spans) == 0, text).otherwise(
        _with(blocks, lambda b: masked(spans, b)))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the common kinds, a digest of
    their spans, and all spans with their scores."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("pii_spans")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"),
                        F.transform(spans, lambda s: s["score"]).alias("scores"))
