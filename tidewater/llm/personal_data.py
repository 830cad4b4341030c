"""Personal data in whole texts, in built-in Spark functions.

Four kinds follow fixed formats: e-mail addresses, IPv4 addresses, payment
cards and phone numbers. Others are found by their context. Known entities
that stand behind a label, as in ``password=...`` or ``contact: ...``, make the
label a pattern; patterns and the values behind them score each other over a
few rounds, and labels that score high mark values of any format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import save

LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: What parts one run of digits, joined by single blanks or hyphens, from the next.
BETWEEN_CARDS = r"[^0-9]{2,}|[^0-9\x20-]|\A[^0-9]|[^0-9]\z"
BYTE = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
#: A label that may be in quotes, its sign and an opening quote, then the value behind them.
LABEL = r"(?<![A-Za-z0-9_])[A-Za-z][A-Za-z0-9_-]{1,40}[\"']?\x20?[:=]\x20?[\"']?"
VALUE = r"[^\s\"',;<>]{4,}"
#: Values that are entities by their format alone and so can seed patterns.
SEED = (
    r"^(?:[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}|\+?[0-9][0-9().-]{7,20}[0-9]|AKIA[0-9A-Z]{16}"
    r"|(?=[0-9a-f]*[a-f])(?=[0-9a-f]*[0-9])[0-9a-f]{16,128})[.)]?$"
)
KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind:int,start:bigint,end:bigint,value:string>>"
LEAST_VALUES = 3
CONFIDENT = 0.8
ROUNDS = 3


def _placed(kind: int, before: Column, values: Column) -> Column:
    """Spans of ``values`` in a text where each follows the piece of ``before`` at its place."""
    pairs = F.zip_with(before, values, lambda gap, value: F.struct(F.length(gap).cast("long").alias("gap"), value.alias("value")))

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.length(item["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), item["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(pairs, empty, add, lambda state: state["spans"])


def matches(kind: int, text: Column, pattern: str, likely: Column) -> Column:
    """Spans of all matches of ``pattern``; texts that are not ``likely`` are not searched."""
    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    found = _placed(kind, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values)
    return F.when(likely, found).otherwise(F.array().cast(SPANS))


def _card_runs(text: Column) -> Column:
    before = F.concat(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(BETWEEN_CARDS), 0))
    likely = text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}")
    return F.when(likely, _placed(2, before, F.split(text, BETWEEN_CARDS, -1))).otherwise(F.array().cast(SPANS))


def _is_card(value: Column) -> Column:
    """16 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.regexp_replace(value, r"[\x20-]", "")

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(place % 2 == 1, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(False)


def fixed_spans(text: Column) -> Column:
    """Spans of the fixed kinds and of access keys, ordered by kind and start."""
    digits = text.rlike("[0-9]")
    address = F.filter(matches(1, text, ADDRESS, digits), lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.rlike(BYTE)))
    phone = F.filter(
        matches(3, text, PHONE, text.contains("+") & digits),
        lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", "")).between(8, 15),
    )
    card = F.filter(_card_runs(text), lambda s: _is_card(s["value"]))
    return F.concat(matches(0, text, EMAIL, text.contains("@")), address, card, phone, matches(4, text, ACCESS_KEY, text.contains("AKIA")))


def labelled_values(text: Column) -> Column:
    """Spans of ``label value`` pairs, in texts that hold a sign of one.

    A value may itself begin with or hold a label, as in ``config: pin=...``;
    both pairs are returned.
    """
    pattern = f"{LABEL}(?={VALUE})"
    labels = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern, -1)
    behind = F.zip_with(labels, F.slice(gaps, F.lit(2), F.size(labels)), lambda label, gap: F.struct(label.alias("label"), gap.alias("gap")))

    def add(pairs: Column, item: Column) -> Column:
        value = F.regexp_extract(F.concat(item["gap"], F.coalesce(F.get(pairs, F.lit(0)), F.lit(""))), f"^{VALUE}", 0)
        return F.concat(F.array(F.concat(item["label"], value)), pairs)

    pairs = F.aggregate(F.reverse(behind), F.array().cast("array<string>"), add)
    placed = _placed(4, F.slice(gaps, F.lit(1), F.size(labels)), labels)
    whole = lambda at, pair: F.struct(at["kind"].alias("kind"), at["start"].alias("start"), (at["start"] + F.length(pair)).alias("end"), pair.alias("value"))
    likely = text.contains("=") | text.contains(":")
    return F.when(likely, F.zip_with(placed, pairs, whole)).otherwise(F.array().cast(SPANS))


def _label(value: Column) -> Column:
    return F.regexp_extract(value, f"^{LABEL}", 0)


def confident_labels(pairs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Labels that mark entities, from distinct ``pairs(label, value)``.

    A value starts at 1 if its format is that of an entity and at 0 if not.
    In each round a label gets the mean of its values, and a value the best
    score of its labels if that is higher. Labels with ``LEAST_VALUES``
    different values and a score of ``CONFIDENT`` or more are returned.
    """
    scored = pairs.withColumn("score", F.col("value").rlike(SEED).cast("double"))
    for step in range(rounds):
        labels = scored.groupBy("label").agg(F.avg("score").alias("mean"), F.count("*").alias("values"))
        labels = save(labels.filter(F.col("values") >= LEAST_VALUES), "label-scores")
        if step + 1 < rounds:
            best = save(scored.join(labels, "label").groupBy("value").agg(F.max("mean").alias("best")), "value-scores")
            scored = save(
                scored.join(best, "value", "left").select("label", "value", F.greatest("score", F.when(F.col("best") >= CONFIDENT, F.col("best"))).alias("score")),
                "label-values",
            )
    return labels.filter(F.col("mean") >= CONFIDENT).select("label")


def personal_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: kind (a place in ``KINDS``), start, end and value of all personal data.

    Offsets count code points from 0, ends exclusive. A null or empty text has
    no spans. All rows and columns are kept; a column ``spans`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    hinted = body.rlike(LABEL + VALUE)
    fixed = docs.withColumn("spans", fixed_spans(body))
    texts = docs.filter(hinted).select(F.md5(body.cast("binary")).alias("_name"), body.alias("_body")).withColumn("_found", F.explode(labelled_values(F.col("_body"))))
    split = texts.select("_name", _label(F.col("_found.value")).alias("label"), F.col("_found").alias("_at"))
    value = F.substr(F.col("_at.value"), F.length("label") + 1)
    found = save(split.select("_name", F.lower("label").alias("label"), value.alias("value"), (F.col("_at.start") + F.length("label")).alias("start"), F.col("_at.end").alias("end")).distinct(), "labelled-values")
    labels = confident_labels(save(found.select("label", "value").distinct(), "label-values"))
    span = F.struct(F.lit(4).alias("kind"), "start", "end", "value")
    extra = found.join(labels, "label").groupBy("_name").agg(F.array_sort(F.collect_set(span)).cast(SPANS).alias("_extra"))
    extra = save(extra, "labelled-spans")
    plain = fixed.filter(~hinted)
    named = fixed.filter(hinted).withColumn("_name", F.md5(body.cast("binary"))).join(extra, "_name", "left")
    every = F.concat("spans", F.coalesce("_extra", F.array().cast(SPANS)))
    return plain.unionByName(named.withColumn("spans", every).select(plain.columns))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span by kind and start, joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(F.array_distinct(spans)), one), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    tags = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    cut = lambda start, end: F.substr(text, (start + 1).cast("int"), (end - start).cast("int"))

    def add(state: Column, s: Column) -> Column:
        piece = F.when(s["start"] >= state["at"], F.concat(cut(state["at"], s["start"]), F.get(tags, s["kind"]))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["text"], piece).alias("text"))

    done = F.aggregate(ordered, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")), add, lambda s: F.concat(s["text"], F.substr(text, (s["at"] + 1).cast("int"))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
