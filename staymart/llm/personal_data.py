"""Personal data and credentials in texts.

Spans of four kinds follow fixed patterns and are always reported: email
addresses, IPv4 addresses, payment cards and phone numbers. Credentials, names
of people, postal addresses and national numbers have no form that settles the
matter. Wide patterns propose candidates for them, and labelers vote on each: its
form, word lists and the words before it. Expectation-maximisation estimates how
far each labeler can be trusted, without any labelled example, and a classifier
trained on the resulting probabilities decides. All of it runs as DataFrame
operations.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.common import read_documents, saved, texts
from staymart.llm.gazetteers import CITIES, GIVEN_NAMES, SECRET_WORDS, THING_WORDS

LOCAL, DOMAIN = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

NAME_WORD = r"\p{Lu}[\p{L}'-]++"
SECRET = f"(?i:{'|'.join(SECRET_WORDS)})"
VALUE = r"""[^\s"'<>,;]"""
STREET = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Way|Square|Sq|Terrace|Place"
TITLE = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Sr|Sra"

# Possessive forms of the patterns. A match starts where a run of its characters
# starts or where the match before it ended, so long runs are read only once.
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{DOMAIN}++(?:\.{DOMAIN}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # shorter runs of digits can't be valid
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # any value that is assigned to a secret word, and long strings with a digit
    "credential": rf"""(?<=[:=] ?["']?|\bis ["']?)(?<={SECRET}["']? ?(?:[:=]|is) ?["']?){VALUE}{{3,}}[^\s"'<>,;.!?)]"""
                  r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+",
    "person": rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:(?:{'|'.join(GIVEN_NAMES)})(?: \p{{Lu}}\.)?|(?<=\b(?:{TITLE})\.? ){NAME_WORD})(?: {NAME_WORD}){{1,2}}+",
    "address": rf"(?<![\p{{L}}\p{{N}}])(?:[0-9]{{1,5}}[A-Za-z]? (?:{NAME_WORD} ){{1,4}}?(?:{STREET})\b|\p{{Lu}}\p{{Ll}}{{2,30}}?(?:straße|strasse|gasse|platz) [0-9]{{1,4}}\b)"
               rf"(?:,? (?:[0-9]{{5}} )?(?:{'|'.join(CITIES)})\b(?:,? [A-Z]{{2}})?(?: [0-9]{{5}}\b)?)?",
    "national_number": r"(?<![0-9A-Za-z-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2} ?[0-9]{2} ?[0-9]{2} ?[0-9]{2} ?[A-D])(?![0-9A-Za-z-])",
}
# A character without which a pattern cannot match.
NEEDED = {"email": "@", "phone": "+"}
BASE_KINDS = ["email", "ip", "card", "phone"]
LEARNT_KINDS = ["credential", "person", "address", "national_number"]

# Keys of known services, and letters mixed with digits that are no path, date or file name.
KNOWN_FORMS = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|eyJ[A-Za-z0-9_.-]+|(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[^\s/_-]{8,})$"
LABELERS = ["form", "listed", "context", "plausible"]
FEATURES = [*LABELERS, "length"]
CONTEXT = 24
ROUNDS = 15
# Matches whose places are added up together.
GROUPED = 64


def spans(gaps: str, values: str) -> Column:
    """Matches as (start, end, value, before) from the texts between and in them;
    positions count code points, and the end is exclusive.

    Lengths are added up within groups of matches and then over the groups: a
    fold over all matches would copy its list of results at every step.
    """
    def members(group: Column) -> Column:
        return F.sequence(group * GROUPED, F.least(group * GROUPED + GROUPED, F.size(values)) - 1)

    def total(group: Column) -> Column:
        return F.aggregate(members(group), F.lit(0), lambda so_far, i: so_far + F.length(F.get(gaps, i)) + F.length(F.get(values, i)))

    def add(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(F.get(gaps, i))
        end = start + F.length(F.get(values, i))
        span = F.struct(start.alias("start"), end.alias("end"), F.get(values, i).alias("value"), F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    kind = "array<struct<start:int,end:int,value:string,before:string>>"
    last = F.floor((F.size(values) - 1) / GROUPED).cast("int")
    totals = F.transform(F.filter(F.sequence(F.lit(0), last), lambda group: group < last), total)
    starts = F.aggregate(totals, F.array(F.lit(0)), lambda done, more: F.concat(done, F.array(F.element_at(done, -1) + more)))
    grouped = F.transform(starts, lambda at, group: F.aggregate(
        members(group), F.struct(at.alias("at"), F.array().cast(kind).alias("spans")), add, lambda state: state["spans"]))
    return F.when(F.size(values) > 0, F.flatten(grouped)).otherwise(F.array().cast(kind))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(number, -i, F.lit(1)).cast("int")
        double = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda value: F.when(F.length(digits(value)).between(16, 19), passes_luhn(digits(value))).otherwise(F.lit(False)),
    "phone": lambda value: F.length(digits(value)).between(8, 15),
}


def labels(kind: str, value: Column, before: Column) -> list[Column]:
    """What each labeler says of a candidate: its form, the word lists, the words before it, and whether it looks like its kind at all."""
    if kind == "credential":
        cue = before.rlike(rf"{SECRET}[^\p{{L}}]*(?:is )?[\"']?$")
        return [value.rlike(KNOWN_FORMS), cue, before.rlike(r"[=:] ?[\"']?$"), value.rlike("[A-Za-z]") & value.rlike("[^a-z]")]
    if kind == "person":
        return [value.rlike(r" \p{Lu}\p{Ll}+$"), F.substring_index(value, " ", 1).isin(GIVEN_NAMES),
                before.rlike(rf"(?:\b(?:{TITLE})\.?|(?i:name is|named|i am|contact|signed|dear|sincerely|regards|written by)[:,]?)\s$"),
                ~F.substring_index(value, " ", -1).isin(THING_WORDS)]
    if kind == "address":
        return [value.rlike(rf"\b(?:{STREET})\b|(?:stra(?:ß|ss)e|gasse|platz) [0-9]"), value.rlike(rf"\b(?:{'|'.join(CITIES)})\b"),
                before.rlike(r"(?i:address|lives? (?:at|in)|living at|located at|ship to|deliver to|resid\w+ at|wohnt in)[: ]*$"),
                F.lit(True)]
    return [value.rlike("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)|^(?![DFIQUV])[A-Z](?![DFIQUVO])[A-Z]"),
            before.rlike(r"(?i:ssn|social security|national insurance|nino|tax id|passport)"),
            before.rlike(r"(?i:number|no\.?|id|ssn|#)(?: is)?[: ]*$"), F.lit(True)]


def votes(kind: str, span: Column) -> Column:
    """A candidate's place with what each labeler says of it, and its length."""
    says = zip(LABELERS, labels(kind, span["value"], span["before"]))
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), *[said.cast("double").alias(name) for name, said in says],
                    (F.least(F.length(span["value"]), F.lit(64)) / 64).alias("length"))


def matches(docs: DataFrame) -> DataFrame:
    """doc_id with an array of places for each kind of span."""
    def found(kind: str) -> Column:
        values = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
        none = F.array().cast("array<string>")
        return F.when(F.contains("text", F.lit(NEEDED[kind])), values).otherwise(none) if kind in NEEDED else values

    read = docs.select("doc_id", "text", *[found(kind).alias(kind) for kind in PATTERNS])
    gaps = [F.when(F.size(kind) > 0, F.split("text", PATTERNS[kind], -1)).otherwise(F.array().cast("array<string>")).alias(f"{kind}_gaps")
            for kind in PATTERNS]
    read = read.select("doc_id", *PATTERNS, *gaps)
    read = read.select("doc_id", *[spans(f"{kind}_gaps", kind).alias(kind) for kind in PATTERNS])

    def places(kind: str) -> Column:
        if kind in LEARNT_KINDS:
            return F.transform(kind, lambda span: votes(kind, span)).alias(kind)
        return F.transform(F.filter(kind, lambda span: VALID[kind](span["value"])), place).alias(kind)

    return read.select("doc_id", *[places(kind) for kind in PATTERNS])


def place(span: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["end"].alias("end"))


def log_odds(rates: dict[str, tuple[float, float]], prior: float) -> Column:
    """Log odds that a candidate is true, from each labeler's rates of yes among true and false candidates."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for name, (true, false) in rates.items():
        odds += F.when(F.col(name) > 0, math.log(true / false)).otherwise(math.log((1 - true) / (1 - false)))
    return odds


def estimated(patterns: DataFrame) -> DataFrame:
    """Add each vote pattern's probability, by expectation-maximisation for each kind.

    ``patterns`` has at most one row for each kind and combination of votes and
    length. It starts from the share of labelers that say yes.
    """
    probability = (sum(F.col(name) for name in LABELERS) + 0.5) / (len(LABELERS) + 1)
    p, n = F.col("p"), F.col("n")
    sums = [F.sum(n * p).alias("true"), F.sum(n * (1 - p)).alias("false")]
    sums += [F.sum(n * w * F.col(name)).alias(f"{side}_{name}") for name in LABELERS for side, w in (("true", p), ("false", 1 - p))]
    for _ in range(ROUNDS):
        odds = F.lit(None).cast("double")
        for row in patterns.withColumn("p", probability).groupBy("kind").agg(*sums).collect():
            rates = {name: tuple((row[f"{side}_{name}"] + 1) / (row[side] + 2) for side in ("true", "false")) for name in LABELERS}
            own = log_odds(rates, (row["true"] + 1) / (row["true"] + row["false"] + 2))
            odds = F.when(F.col("kind") == row["kind"], own).otherwise(odds)
        probability = 1 / (1 + F.exp(-odds))
    return patterns.withColumn("p", probability)


def trained_classifiers(found: DataFrame) -> dict[str, dict[str, float]]:
    """For each kind with candidates: weights of the features and the bias ('')."""
    each = F.explode(F.concat(*[F.transform(kind, lambda c: F.struct(F.lit(kind).alias("kind"), *[c[name].alias(name) for name in FEATURES]))
                                for kind in LEARNT_KINDS]))
    counted = found.select(each.alias("c")).groupBy("c").agg(F.count("*").alias("n")).select("c.*", "n")
    # a few thousand rows at most, whatever the number of documents
    patterns = saved(estimated(saved(counted, "vote-patterns").coalesce(1)), "vote-patterns").coalesce(1)
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("p")).alias("weight")),
                              F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("p"))).alias("weight"))))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        patterns.select("kind", *FEATURES, sides.alias("side")).select("kind", *FEATURES, "side.*"))
    weights = {}
    for row in patterns.select("kind").distinct().collect():
        model = LogisticRegression(weightCol="weight", maxIter=50, regParam=1e-4).fit(rows.where(F.col("kind") == row["kind"]))
        weights[row["kind"]] = dict(zip([*FEATURES, ""], [*map(float, model.coefficients), float(model.intercept)]))
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of each kind in every text: doc_id, and for each of email, ip, card,
    phone, credential, person, address and national_number an array of (start, end).

    One row per input row; null and empty texts have no spans. Spans of one kind
    never overlap; those of different kinds may. Matches of the fixed patterns
    that are no valid address or number are left out. Texts of any length are
    searched whole.
    """
    found = saved(matches(texts(docs)), "personal-data")
    weights = trained_classifiers(found)

    def sure(kind: str) -> Column:
        if kind not in weights:
            return F.array().cast("array<struct<start:int,end:int>>")
        own = weights[kind]
        return F.transform(F.filter(kind, lambda c: sum((c[name] * own[name] for name in FEATURES), F.lit(own[""])) >= 0), place)

    return found.withColumns({kind: sure(kind) for kind in LEARNT_KINDS})


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in all of ``documents``; counts, a checksum of the
    fixed kinds, all spans as kind:start:end, and their number."""
    found = find_personal_data(read_documents(spark, root))

    def places(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    def written(kinds: list[str]) -> Column:
        return F.array_join(F.concat(*map(places, kinds)), ",")

    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(written(BASE_KINDS).cast("binary"), 256).alias("base_sha256"), written([*BASE_KINDS, *LEARNT_KINDS]).alias("spans"),
                        sum(F.size(kind) for kind in PATTERNS).cast("long").alias("n_spans"))
