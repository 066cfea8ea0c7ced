"""Personal data in texts: exact rules, and more spans chosen from broad candidates by boosted trees.

Everything runs as Spark SQL expressions and Spark's own tree ensemble.
Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.jaccard_join import _stored

KINDS = ("email", "ip", "card", "phone")

# A match may only start where an earlier start cannot take the same
# characters, which keeps long runs from being searched again and again.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Broad proposals, by the kind that they may turn out to be.
CANDIDATES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++\x20?(?:@|\((?:at|AT)\)|\[(?:at|AT)\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\((?:dot|DOT)\)|\[(?:dot|DOT)\])\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:\x20?[.,]\x20?[0-9]{1,3}+){3}+(?![0-9])",
    "card": r"[0-9](?:[\x20._/-]{0,2}[0-9])++",
    "phone": r"(?<![0-9])(?:\+|00|\()?[0-9](?:[\x20()./-]{0,3}[0-9])++",
}
CONTEXT = {
    "email": "mail|write|contact|schreib|correo|courriel",
    "ip": "address|host|server| ip",
    "card": "card|visa|credit|karte|carte|tarjeta",
    "phone": "phone|call|tel|fax|mobil|llam",
}
_MARK = "\u0001"
_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, with their places and the 24 characters before each."""
    # The text is cut at marks around each match, so every second part is one.
    parts = F.split(F.regexp_replace(F.translate(text, _MARK, "\u0002"), pattern, f"{_MARK}$0{_MARK}"), _MARK)

    def step(s: Column, part: Column) -> Column:
        end = s.at + F.length(part)
        match = F.struct(s.at.alias("start"), end.alias("end"), part.alias("value"), s.before.alias("before"))
        return F.struct(
            end.alias("at"),
            (~s.match).alias("match"),
            F.right(part, F.lit(24)).alias("before"),
            F.when(s.match, F.concat(s.found, F.array(match))).otherwise(s.found).alias("found"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"), F.lit("").alias("before"), F.array().cast(_FOUND).alias("found"))
    return F.aggregate(parts, start, step, lambda s: s.found)


def _row_key() -> Column:
    """A row's key that does not depend on where the row lies when it is read again."""
    return F.xxhash64("doc_id", "text")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Every second digit from the right is doubled, its digits added up; the total ends in 0."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.ascii(d) - 48)
    total = F.aggregate(
        F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)), F.lit(0), lambda a, b: a + b
    )
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(size.between(12, 19), _luhn(value)).otherwise(F.lit(False))
    if kind == "phone":
        return size.between(9, 15)
    return F.lit(True)


def _all(text: Column, patterns: dict[str, str]) -> Column:
    """Matches of every kind in one array, with ``kind`` as its place in KINDS."""
    found = []
    for k, kind in enumerate(KINDS):
        possible = text.contains("@") | text.rlike(r"\[at\]|\(at\)|\[AT\]|\(AT\)") if kind == "email" else text.rlike("[0-9]{2}|[0-9][ .,()/+_-]{1,3}[0-9]")
        if kind == "phone" and patterns is RULES:
            possible = text.rlike(r"\+[0-9]")  # its digits may lie any number of marks apart
        matches = F.when(possible, _matches(text, patterns[kind])).otherwise(F.array().cast(_FOUND))
        if patterns is RULES:
            matches = F.filter(matches, lambda m: _valid(kind, m.value))
        else:
            matches = F.filter(matches, lambda m: F.lit(kind in ("email", "ip")) | (F.length(_digits(m.value)) >= 7))
        found.append(F.transform(matches, lambda m: F.struct(m.start.alias("start"), F.lit(k).alias("kind"), m.end.alias("end"), m.value.alias("value"), m.before.alias("before"))))
    return F.concat(*found)


def _features(c: DataFrame) -> DataFrame:
    """Format and context of each candidate as numbers."""
    value, before = F.col("c.value"), F.lower("c.before")
    context = F.lit(False)
    for k, kind in enumerate(KINDS):
        context = context | ((F.col("c.kind") == k) & before.rlike(CONTEXT[kind]))
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    numbers = {
        "kind": F.col("c.kind"),
        "length": F.length(value),
        "digits": F.length(_digits(value)),
        "groups": count("[0-9]+"),
        "spaces": count(" "),
        "dots": count("[.]"),
        "dashes": count("-"),
        "plus": value.startswith("+").cast("int"),
        "at": value.contains("@").cast("int"),
        "checksum": F.when(F.length(_digits(value)).between(12, 19), _luhn(value)).otherwise(F.lit(False)).cast("int"),
        "small_parts": _valid("ip", value).cast("int"),
        "named": context.cast("int"),
        "after_equals": before.rlike("[=:#\"'] ?$").cast("int"),
        "inside_word": before.rlike("[a-z0-9]$").cast("int"),
    }
    return VectorAssembler(inputCols=list(numbers), outputCol="features").transform(
        c.select("*", *(x.cast("double").alias(name) for name, x in numbers.items()))
    )


def _refuted(kind: Column, value: Column, before: Column) -> Column:
    """Whether its format alone shows that a candidate is not of its kind."""
    size = F.length(_digits(value))
    # Lists and sentences have a space after their marks, but none before.
    uneven = value.rlike(r"[^\x20][.,]\x20")
    address = _valid("ip", F.regexp_replace(value, r"\x20?[.,]\x20?", "."))
    date = value.rlike(r"^\(?(?:[12][0-9]{3}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2[12][0-9]{3})(?![0-9])")
    checks = {
        "email": uneven | ~value.rlike("[A-Za-z]{2}$"),
        "ip": uneven | ~address,
        "card": ~_valid("card", value),
        "phone": ~size.between(9, 15) | address | date | before.rlike("[A-Za-z0-9]$"),
    }
    return F.coalesce(*(F.when(kind == k, checks[name]) for k, name in enumerate(KINDS)))


def _rewritten(kind: Column, value: Column) -> Column:
    """A span of the exact rules in the broader forms that people also write."""
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    plain = F.regexp_replace(value, r"^\+", "")
    forms = {
        "email": [F.concat(name, F.lit(" (at) "), F.replace(host, F.lit("."), F.lit(" (dot) "))), F.concat(name, F.lit("(at)"), host)],
        "ip": [F.replace(value, F.lit("."), F.lit(" . "))],
        "card": [F.regexp_replace(_digits(value), "([0-9]{4})(?=[0-9])", "$1.")],
        "phone": [plain, F.concat(F.lit("00"), plain), F.regexp_replace(plain, "^[0-9]{1,3}[^0-9]+(?=(?:[^0-9]*[0-9]){9})", "")],
    }
    return F.coalesce(*(F.when(kind == k, F.array(*forms[name])) for k, name in enumerate(KINDS)))


def _threshold(levels: list, precision: float) -> float:
    """Lowest score, in hundredths, down to which every level by itself is right often enough."""
    threshold = 1.01
    for level in sorted(levels, key=lambda x: -x.level):
        if level.right < precision * level.n:
            break
        threshold = level.level / 100
    return threshold


def _chosen(candidates: DataFrame, precision: float) -> DataFrame | None:
    """Candidates outside the exact spans that score like them; None if there is nothing to learn from."""
    overlaps = F.exists("base", lambda b: (b.start < F.col("c.end")) & (b.end > F.col("c.start")) & (b.kind == F.col("c.kind")))
    touched = F.exists("base", lambda b: (b.start < F.col("c.end")) & (b.end > F.col("c.start")))
    judged = candidates.select("row", "c", overlaps.alias("right"), touched.alias("touched"), _refuted(F.col("c.kind"), F.col("c.value"), F.col("c.before")).alias("refuted"))
    # What no rule finds and no check refutes is open: it teaches nothing.
    known = judged.where("touched or refuted").select("row", "c", F.col("right").cast("double").alias("label"))
    known = _stored(known, "span-known")
    broader = known.where("label = 1").withColumn("value", F.explode(_rewritten(F.col("c.kind"), F.col("c.value"))))
    broader = broader.select("row", F.col("c").withField("value", F.col("value")).alias("c"), "label")
    learned = _stored(_features(known.unionByName(broader)).select("row", "features", "label"), "span-features")
    fold = F.pmod(F.xxhash64("row"), F.lit(3)) == 0
    if learned.where(~fold).select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=5).fit(learned.where(~fold))
    score = lambda df: model.transform(df).withColumn("score", vector_to_array("probability")[1])
    levels = score(learned.where(fold)).groupBy(F.floor(F.col("score") * 100).alias("level")).agg(F.sum("label").alias("right"), F.count("*").alias("n"))
    new = _features(judged.where("not touched and not refuted").select("row", "c"))
    return score(new).where(F.col("score") >= _threshold(levels.collect(), precision)).select("row", "c")


def find_personal_data(docs: DataFrame, precision: float = 0.98) -> DataFrame:
    """Spans of email addresses, IP addresses, card and phone numbers in every text.

    ``base`` holds the spans that the exact rules find.  ``spans`` adds
    candidates that the rules miss and no format check refutes.  Trees score
    them, trained on the candidates of two thirds of the rows: those that a
    rule confirms (also rewritten in broader forms) or that a rule of another
    kind or a check refutes.  Taken are those down to the lowest score at
    which each level above is ``precision`` right on the last third.

    Returns a row per input row: ``row`` (a hash of id and text, shared by equal
    rows), ``doc_id``, ``base`` and ``spans``, ordered by start, then kind.  Null and
    empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    found = _stored(
        docs.select(_row_key().alias("row"), "doc_id", F.array_sort(_all(text, RULES)).alias("base"), _all(text, CANDIDATES).alias("candidates")),
        "span-candidates",
    )
    extra = _chosen(found.select("row", "base", F.explode("candidates").alias("c")), precision)
    if extra is None:
        return found.select("row", "doc_id", "base", F.col("base").alias("spans"))
    extra = extra.groupBy("row").agg(F.collect_set("c").alias("extra"))
    return found.join(extra, "row", "left").select(
        "row", "doc_id", "base", F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "extra"))).alias("spans")
    )


def written_spans(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")


def redact(docs: DataFrame, **options) -> DataFrame:
    """The same rows and columns, with every span in ``text`` replaced by its kind in square brackets."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    spans = find_personal_data(docs, **options).where(F.size("spans") > 0).select(F.col("row").alias("_row"), F.col("spans").alias("_spans")).dropDuplicates(["_row"])

    def step(s: Column, x: Column) -> Column:
        kept = F.substring(F.col("text"), s.at + 1, F.greatest(x.start - s.at, F.lit(0)))
        piece = F.when(x.start >= s.at, F.concat(kept, names[x.kind])).otherwise(F.lit(""))
        return F.struct(F.greatest(s.at, x.end).alias("at"), F.concat(s.out, piece).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("_spans", start, step, lambda s: F.concat(s.out, F.substring(F.col("text"), s.at + 1, F.length("text"))))
    joined = docs.withColumn("_row", _row_key()).join(spans, "_row", "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)
