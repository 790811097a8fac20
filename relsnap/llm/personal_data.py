"""Find personal data: by format, and by the words around it.

Four kinds have a format of their own: e-mail addresses, IP addresses, payment card numbers and
telephone numbers. These finds are the seeds of a bootstrapped search for identifiers that no format
covers, such as a telephone number without a country code. The words before a seed are its context. Contexts
and the identifiers found in them form a graph, in which both are scored in turn: a context by how many of
its identifiers are known to be of a kind and how many can't be, an identifier by the contexts it occurs in.
Identifiers that may be of the kind but aren't known count neither way, as they are what is looked for. What
stands in contexts of high confidence is reported as well.

Everything is expressed in Spark's own functions, so texts never leave the JVM. The patterns use possessive
quantifiers: they give the same matches, but in linear time and without recursion on very long runs.

Null texts count as empty. Every row of the input gives one row, repeated rows included. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from relsnap.session import cut_lineage

#: Kinds in the order of reporting. A match begins where a run of its characters begins, or where the
#: match before it ended.
KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a kind to be looked for.
_MARKS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Words with a digit or an @, with their neighbours of that sort: possible identifiers.
_CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+"

#: Dates, also with a time, and numbers with decimals or thousands.
_DATE_OR_AMOUNT = (
    r"^(?:(?:1[89]|20)[0-9]{2}([-/.])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-/.])[0-3]?[0-9]\2(?:(?:1[89]|20)[0-9]{2}|[0-9]{2}))(?:[ T].*)?$"
    r"|^[0-9]+\.[0-9]+$|^[0-9]{1,3}(?:\.[0-9]{3})+$|^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$|^(?:1[89]|20)[0-9]{2} ?[-/] ?(?:1[89]|20)[0-9]{2}$")

ROUNDS = 3
#: A context counts from this share of known identifiers among the known and the contradicting ones on, and with so many
#: different known ones.
MIN_CONFIDENCE = 0.9
MIN_SEEDS = 5
CONTEXT_CHARS = 60
SPAN = "array<struct<kind:int,start:int,end:int>>"


def _matches(text: Column, pattern: str) -> Column:
    """(start, value) of every match, counted in code points: the text between matches tells where they lie."""
    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern, -1)
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string>>").alias("found"))
    placed = F.aggregate(F.arrays_zip(values.alias("v"), F.slice(gaps, 1, F.size(values)).alias("g")), state, lambda s, m: F.struct(
        (s["at"] + F.length(m["g"]) + F.length(m["v"])).alias("at"),
        F.concat(s["found"], F.array(F.struct((s["at"] + F.length(m["g"])).alias("start"), m["v"].alias("value")))).alias("found")))
    return placed["found"]


def _passes_luhn(digits: Column) -> Column:
    def value(at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at, F.lit(1)).cast("int")
        return F.when(at % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, at: s + value(at)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        short = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(short, lambda p: F.when(F.length(p) <= 3, F.coalesce(F.try_to_number(p, F.lit("999")), F.lit(0)) <= 255).otherwise(False))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def formatted_spans(text: Column) -> Column:
    """Spans (kind, start, end) found by format, by kind and start; kind is the place in KINDS."""
    def of_kind(number: int, kind: str) -> Column:
        valid = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        spans = F.transform(valid, lambda m: F.struct(
            F.lit(number).alias("kind"), m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("end")))
        return F.when(text.contains(_MARKS[kind]), spans).otherwise(F.array().cast(SPAN))

    found = [of_kind(number, kind) for number, kind in enumerate(KINDS)]
    return F.when(text.rlike("[0-9@]"), F.concat(*found)).otherwise(F.array().cast(SPAN))


def _candidates(text: Column) -> Column:
    """Possible identifiers: start, value without surrounding punctuation, and the one and two words before it."""
    def described(m: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT_CHARS))))
        value = F.regexp_extract(m["value"], r"^[\"'(\[<]*+(.*?)[\"')\]>.,;:!?]*+$", 1)
        return F.struct(
            (m["start"] + F.instr(m["value"], value) - 1).alias("start"), value.alias("value"),
            F.array_distinct(F.array(F.regexp_extract(before, r"(\S+)\s+$", 1), F.regexp_extract(before, r"(\S+\s+\S+)\s+$", 1))).alias("contexts"))

    return F.when(text.rlike("[0-9@]"), F.transform(_matches(text, _CANDIDATE), described))


def _plausible(value: Column) -> Column:
    """For each kind, whether a value without its format may still be of it."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    number = value.rlike(r"^[(+]?[0-9][0-9 ()./-]*$") & ~value.rlike(_DATE_OR_AMOUNT)
    address = value.rlike(r"(?i)^[0-9a-f]*([.:])[0-9a-f]*\1[0-9a-f.:]*$") & ~value.rlike(_DATE_OR_AMOUNT)
    return F.array(value.contains("@"), address & (digits >= 4), number & digits.between(12, 19), number & digits.between(7, 15))


def _score_contexts(candidates: DataFrame) -> DataFrame:
    """(context, kind) of high confidence, from rows of value, contexts and kind (null: not known)."""
    edges = cut_lineage(candidates.select(F.explode("contexts").alias("context"), "value", "kind").where("context != ''").distinct())
    seeds = edges.where("kind is not null").select("value", "kind").distinct().withColumn("score", F.lit(1.0))
    links = edges.select("context", "value").distinct()
    known = seeds.groupBy("value").agg(F.collect_set("kind").alias("kinds"))
    # Known identifiers of other kinds speak against a kind, and so do values that can't be of it.
    possible = F.when(F.col("kinds").isNull(), _plausible(F.col("value"))).otherwise(
        F.array(*(F.array_contains("kinds", kind) for kind in range(len(KINDS)))))
    against = cut_lineage(links.join(known, "value", "left").select("context", possible.alias("possible")).groupBy("context").agg(
        F.array(*(F.count_if(~F.col("possible")[kind]) for kind in range(len(KINDS)))).alias("against")))
    scores = seeds
    for _ in range(ROUNDS):
        contexts = cut_lineage(links.join(scores, "value").groupBy("context", "kind").agg(
            F.sum("score").alias("known"), F.count(F.lit(1)).alias("n")).join(against, "context").where(
            F.col("n") >= MIN_SEEDS).select("context", "kind", (F.col("known") / (F.col("known") + F.col("against")[F.col("kind")])).alias("confidence")).where(
            F.col("confidence") >= MIN_CONFIDENCE))
        # An identifier is in doubt only as far as all of its contexts are.
        reached = links.join(contexts, "context").groupBy("value", "kind").agg(
            (1 - F.exp(F.sum(F.log(1.0001 - F.col("confidence"))))).alias("score"))
        scores = reached.join(seeds.select("value", "kind"), ["value", "kind"], "left_anti").unionByName(seeds)
    return contexts.select("context", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, formatted (spans found by format) and spans (those and the ones found by context) of each row."""
    text = F.coalesce("text", F.lit(""))
    searched = docs.select("doc_id", text.alias("text")).select(
        "doc_id", formatted_spans(F.col("text")).alias("formatted"), _candidates(F.col("text")).alias("candidates"))
    searched = cut_lineage(searched.withColumn("row", F.monotonically_increasing_id()))

    each = searched.where(F.size("candidates") > 0).select("row", "formatted", F.explode("candidates").alias("c")).select(
        "row", "c.*", (F.col("c.start") + F.length("c.value")).alias("end"), "formatted")
    inside = F.filter("formatted", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    each = each.withColumn("kind", F.get(inside, 0)["kind"]).drop("formatted")
    contexts = _score_contexts(each)
    unseen = each.where("kind is null and value != ''").select("row", "start", "end", "value", F.explode("contexts").alias("context"))
    found = unseen.join(contexts.withColumnRenamed("kind", "found"), "context").where(_plausible(F.col("value"))[F.col("found")]).groupBy("row").agg(
        F.collect_set(F.struct(F.col("found").alias("kind"), "start", "end")).alias("unseen"))
    return searched.join(found, "row", "left").select(
        "doc_id", "formatted", F.array_sort(F.concat("formatted", F.coalesce("unseen", F.array().cast(SPAN)))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, separated by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
