"""Find and redact personal data in documents.

Checked patterns give four kinds of span: e-mail addresses, IP addresses,
payment card numbers that pass the Luhn test, and international phone numbers.
They are always reported.

A second search adds spans the patterns miss.  Broad generators propose
candidates, which may overlap: words around an ``@`` or a spelled-out "at", and
runs of digits with separators between them.  Boosted trees score each candidate by
its format and its surroundings (kind ``other``).

The trees learn from the corpus itself.  Checked spans, rewritten into forms that no
pattern covers (``ann at mail dot org``, ``10[.]0[.]0[.]1``, ``0044/20/7946``), are
the examples of personal data.  Counter-examples are the corpus's candidates away
from any checked span, and ordinary numbers such as dates and table rows put in the
place of checked spans.  Candidates that look exactly like a rewritten span are no
counter-examples, since they may be personal data nobody marked.  The score above
which a candidate is reported lets through at most a set share of all
counter-examples that the trees have not learned from.  A corpus without any checked
span teaches nothing, so only the patterns apply there.

Everything runs inside the document's row with SQL functions, without a
shuffle, in time linear in the text.  A null text counts as empty and has no spans;
repeated rows and rows with a null key each get their own result; other columns pass
through, but for one with the name of the result, which it replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.common import read_table, saved, text_or_empty
from pitchframe.llm.spans import bound, clear_of, found_spans, in_blocks, labelled, leftmost
from pitchframe.llm.trees import fit_trees, margin

KINDS = ("email", "ip", "card", "phone")

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: What may be personal data, by what it looks like at a glance.  A plain "at" with a full stop after the
#: next word is prose.
GENERATORS = {
    "at": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?!\x20at\x20[A-Za-z0-9-]++\.)"
    r"\x20?[\[(]?(?:@|at(?![a-z]))[\])]?\x20?[A-Za-z0-9-]++"
    r"(?:\x20?[\[(]?(?:\.|dot(?![a-z]))[\])]?\x20?[A-Za-z0-9-]++)++",
    "numbers": r"[+(]?[0-9](?:[\x20()\[\]./_-]{0,3}[0-9]){3,}+",
    "groups": r"(?<![0-9])[0-9]{1,4}(?:[\x20()\[\]./_-]{1,3}[0-9]{1,4}){3}(?![0-9])",
}
CANDIDATE = "struct<start:int,end:int,features:array<double>,shape:string>"
PLACE = "struct<start:int,end:int>"
#: How often one checked span of a rare kind is rewritten.
MOST_FORMS = 20


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn test."""
    n = F.length(digits)

    def weighed(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when((n - i) % 2 == 1, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), weighed) % 10 == 0


def checked_spans(text: Column, has_at: Column) -> dict[str, Column]:
    """The spans of each kind that pass its check.

    ``has_at`` says whether the text has an ``@``; texts without skip the search
    for addresses.
    """

    def card_ok(s: Column) -> Column:
        digits = F.translate(s["match"], " -", "")
        return F.when(F.length(digits).between(13, 19), luhn_valid(digits)).otherwise(False)

    return {
        "email": found_spans(text, EMAIL, has_at),
        "ip": F.filter(
            found_spans(text, IP, text.rlike(r"[0-9]\.[0-9]")),
            lambda s: s["match"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        ),
        "card": F.filter(found_spans(text, CARD, text.rlike(r"[0-9][\x20-]?[0-9]")), card_ok),
        "phone": F.filter(
            found_spans(text, PHONE, F.contains(text, F.lit("+"))),
            lambda s: F.length(F.regexp_replace(s["match"], "[^0-9]", "")).between(9, 15),
        ),
    }


def _count(part: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(part, f"[^{characters}]", "")).cast("double")


def _described(span: Column) -> Column:
    """A candidate with its format, what stands beside it, and its shape."""
    part, before, after = span["match"], span["before"], span["after"]
    digits = F.regexp_replace(part, "[^0-9]", "")
    card = F.when(F.length(digits).between(13, 19), luhn_valid(digits)).otherwise(False)
    octets = F.regexp_replace(part, r"[\x20()\[\]]", "").rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    features = F.array(
        F.length(part).cast("double"),
        F.length(digits).cast("double"),
        _count(part, "A-Za-z"),
        _count(part, "@"),
        _count(part, "."),
        _count(part, r"\[\]()"),
        _count(part, r"\x20"),
        _count(part, "/_-"),
        part.rlike(r"[\x20\])]dot[\x20\[(]|[\[(]dot[\])]").cast("double"),
        part.rlike(r"^(?:\+|00)").cast("double"),
        F.length(F.regexp_extract(part, "^[^0-9]*([0-9]+)", 1)).cast("double"),
        card.cast("double"),
        octets.cast("double"),
        before.rlike("[=:\"'] ?$").cast("double"),
        before.rlike("[0-9] ?$").cast("double"),
        after.rlike(r"^[ .,;]?\s?(?:\p{L}|$)").cast("double"),
    )
    shape = F.regexp_replace(F.regexp_replace(F.lower(part), "(?<!^0?)[0-9]", "9"), r"\b(?!(?:at|dot)\b)[a-z][a-z9%+-]*", "a")
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"), features.alias("features"),
        F.concat(card.cast("string"), octets.cast("string"), shape).alias("shape"),
    )


def _candidates(text: Column, worth: bool = True) -> Column:
    """What the generators propose; ``worth`` skips texts without a sign of any."""
    spelled = F.contains(text, F.lit("dot")) | F.contains(text, F.lit("at]")) | F.contains(text, F.lit("at)"))
    number = text.rlike(r"[0-9][\x20()\[\]./_-]{0,3}[0-9][\x20()\[\]./_-]{0,3}[0-9]")
    signs = {"at": F.contains(text, F.lit("@")) | spelled, "numbers": number, "groups": number}
    found = F.concat(*[found_spans(text, p, signs[k] if worth else None) for k, p in GENERATORS.items()])
    return F.transform(found, _described)


def _with_candidates(docs: DataFrame, text: str, found: str) -> DataFrame:
    """Add ``found``: checked spans by kind, and the candidates that overlap none of them."""
    body = text_or_empty(text)
    spans = checked_spans(body, F.contains(body, F.lit("@")))

    def free(t: Column) -> Column:
        taken = F.transform(F.concat(*[t[k] for k in KINDS]), lambda s: F.struct(s["start"], s["end"]).cast(PLACE))
        return F.struct(
            F.struct(*[t[k].alias(k) for k in KINDS]).alias("checked"),
            clear_of(t["candidates"], taken, CANDIDATE).alias("candidates"),
        )

    both = F.struct(*[spans[k].alias(k) for k in KINDS], _candidates(body).alias("candidates"))
    return docs.withColumn(found, bound(both, free))


class PersonalDataModel:
    """Trees that score candidates, and the score from which one is reported."""

    def __init__(self, trees=None, threshold: float = float("inf")):
        self.trees, self.threshold = trees, threshold

    def extra_spans(self, found: Column) -> Column:
        """Candidates from the threshold up; of overlapping ones the leftmost, then the longest."""
        if self.trees is None or self.threshold == float("inf"):
            return F.array().cast(f"array<{PLACE}>")
        good = F.filter(found["candidates"], lambda c: margin(self.trees, c["features"]) >= self.threshold)
        ordered = F.array_sort(F.transform(good, lambda c: F.struct(c["start"].alias("start"), (-c["end"]).alias("end"))))
        places = F.transform(ordered, lambda c: F.struct(c["start"].alias("start"), (-c["end"]).alias("end")))
        return F.when(F.size(good) > 0, leftmost(places, PLACE)).otherwise(F.array().cast(f"array<{PLACE}>"))


def _one_of(draw: Column, salt: int, forms: list[Column]) -> Column:
    return F.get(F.array(*forms), F.pmod(F.xxhash64(draw, F.lit(salt)), F.lit(len(forms))).cast("int"))


def rewritten(kind: Column, match: Column, draw: Column) -> Column:
    """A checked span in a form that its pattern misses."""
    # Names with and without digits and dots, hosts of all their parts or the last two.
    name, host = F.regexp_extract(match, "^(.*)@", 1), F.regexp_extract(match, "@(.*)$", 1)
    name = _one_of(draw, 16, [name, F.concat(F.lit("a"), F.regexp_replace(name, "[^A-Za-z]", ""))])
    host = _one_of(draw, 17, [host, F.regexp_replace(F.substring_index(host, ".", -2), "[0-9]", "")])
    email = [
        F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot)))
        for at, dot in ((" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", "."), ("@", " dot "))
    ]
    ip = [F.replace(match, F.lit("."), F.lit(dot)) for dot in ("[.]", "(.)", " . ")]
    digits = F.regexp_replace(match, "[^0-9]", "")
    card = [F.regexp_replace(digits, "(.{4})(?=.)", f"$1{sep}") for sep in (".", "/", "_", "  ", " - ")]
    bare = F.regexp_replace(F.regexp_replace(match, r"^\+", ""), r"[\x20().-]+", " ")
    phone = [F.concat(F.lit("00"), F.replace(bare, F.lit(" "), F.lit(sep))) for sep in (" ", "-", "/", ".")]
    return (
        F.when(kind == "email", _one_of(draw, 1, email)).when(kind == "ip", _one_of(draw, 1, ip))
        .when(kind == "card", _one_of(draw, 1, card)).otherwise(_one_of(draw, 1, phone))
    )


def ordinary_number(draw: Column) -> Column:
    """A date, range, amount, version or row of numbers such as texts hold."""

    def number(salt: int, low: int, high: int) -> Column:
        return F.pmod(F.xxhash64(draw, F.lit(salt)), F.lit(high - low)) + low

    year, month, day = number(2, 1900, 2100), number(3, 10, 13), number(4, 10, 29)
    return _one_of(draw, 5, [
        F.format_string("%d-%d", year, year + day),
        F.format_string("%d-%d-%d", year, month, day),
        F.format_string("%d.%d.%d %d.%d", day, month, year, month, day),
        F.format_string("%d/%d/%d", day, month, year),
        F.format_string("%d %d %d", day, number(6, 100, 1000), number(7, 100, 1000)),
        F.format_string("%d.%d.%d.%d", month, day % 3, number(8, 10_000, 30_000), day),
        F.format_string("%d %d %d %d %d %d", *[number(i, 1, 1000) for i in range(10, 16)]),
        number(9, 10**6, 10**12).cast("string"),
        F.format_string("%08d", number(18, 1, 10**6)),
        F.format_string("%016d", number(19, 1, 10**14)),
    ])


def fit_personal_data(
    docs: DataFrame, text: str = "text", max_examples: int = 20_000, false_share: float = 0.001
) -> PersonalDataModel:
    """Learn what personal data looks like from the checked spans of ``docs``.

    ``max_examples`` bounds the spans and the counter-examples that the trees learn
    from, half each, drawn by a hash of the document and the place in it.  All other
    counter-examples set the threshold: at most ``false_share`` of them reach it.
    """
    key = [F.col("doc_id")] if "doc_id" in docs.columns else []
    document = F.xxhash64(*key, F.col(text)).alias("_document")
    found = _with_candidates(docs.select(text, document), text, "_found").select("_document", "_found")
    item = (
        "struct<kind:string,start:int,match:string,before:string,after:string,features:array<double>,shape:string>"
    )
    nothing = F.lit(None)

    def known(kind: str) -> Column:
        return F.transform(F.col("_found.checked")[kind], lambda s: F.struct(
            F.lit(kind), s["start"], s["match"], s["before"], s["after"], nothing, nothing).cast(item))

    others = F.transform(F.col("_found.candidates"), lambda c: F.struct(
        nothing, c["start"], nothing, nothing, nothing, c["features"], c["shape"]).cast(item))
    rows = saved(
        found.select("_document", F.explode(F.concat(*map(known, KINDS), others)).alias("e"))
        .select("e.*", F.xxhash64("_document", "e.start", "e.kind").alias("draw"))
    )
    half = max_examples // 2
    checked = saved(rows.where("kind is not null").orderBy("draw").limit(half))
    # Rare kinds are rewritten several times, so that the trees learn all kinds.
    counts = {r["kind"]: r["count"] for r in checked.groupBy("kind").count().collect()}
    times = F.lit(1)
    for k, n in counts.items():
        times = F.when(F.col("kind") == k, min(max(half // (len(counts) * n), 1), MOST_FORMS)).otherwise(times)
    checked = checked.withColumn("form_no", F.explode(F.sequence(F.lit(1), times))).withColumn(
        "draw", F.xxhash64("draw", "form_no")
    )

    def placed(form: Column, label: float) -> DataFrame:
        """Candidates that cover a form put in the place of a checked span."""
        texts = checked.select("draw", "before", "after", form.alias("form"))
        start, size = F.length("before"), F.length("form")
        return texts.select("draw", start.alias("at"), size.alias("size"), F.explode(
            _candidates(F.concat("before", "form", "after"), worth=False)
        ).alias("c")).where("c.start <= at and c.end >= at + size").select(
            "c.features", "c.shape", F.lit(label).alias("label"), "draw"
        )

    right = saved(placed(rewritten(F.col("kind"), F.col("match"), F.col("draw")), 1.0))
    if right.isEmpty():
        return PersonalDataModel()
    # At most one shape for each example, so the table of shapes is small.
    shapes = F.broadcast(right.select("shape").distinct())
    wrong = rows.where("kind is null").select("features", "shape", F.lit(0.0).alias("label"), "draw")
    wrong = saved(wrong.union(placed(ordinary_number(F.col("draw")), 0.0)).join(shapes, "shape", "left_anti"))
    held = F.pmod("draw", F.lit(5)) == 0
    learned = saved(wrong.where(~held).orderBy("draw").limit(half))
    last = learned.agg(F.max("draw")).first()[0]
    if last is None:
        return PersonalDataModel()
    trees = fit_trees(right.unionByName(learned).select("features", "label"), depth=4, step=0.4)
    scores = (
        wrong.where(held | (F.col("draw") > last))
        .groupBy(F.ceil(margin(trees, F.col("features")) * 100).alias("score"))
        .count().orderBy(F.desc("score")).collect()
    )
    # A margin below zero speaks against personal data, whatever the share.
    threshold, allowed = 0.0, false_share * sum(r["count"] for r in scores)
    for r in scores:
        allowed -= r["count"]
        if allowed < 0:
            threshold = max(threshold, (r["score"] + 1) / 100)
            break
    return PersonalDataModel(trees, threshold)


def find_personal_data(
    docs: DataFrame, model: PersonalDataModel | None = None, text: str = "text", into: str = "personal_data"
) -> DataFrame:
    """Add a column with the spans of each kind: ``email``, ``ip``, ``card``, ``phone``, ``other``."""
    model = model or fit_personal_data(docs, text)
    found = _with_candidates(docs, text, into)
    spans = [F.col(into)["checked"][k].alias(k) for k in KINDS]
    return found.withColumn(into, F.struct(*spans, model.extra_spans(F.col(into)).alias("other")))


def _without_spans(body: Column, marks: Column) -> Column:
    """The text with each marked span replaced; ``marks`` are in order of place."""

    def step(piece: Column, first: Column) -> Callable[[Column, Column], Column]:
        def put(state: Column, span: Column) -> Column:
            kept = F.substring(piece, state["at"] - first + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
            inside = span["end"] <= state["at"]
            return F.struct(
                F.greatest(state["at"], span["end"]).alias("at"),
                F.when(inside, state["out"]).otherwise(F.concat(state["out"], kept, span["mark"])).alias("out"),
            )

        return put

    def block_step(state: Column, block: Column) -> Column:
        # Spans of a block read a piece of the text of their own.
        end = F.coalesce(F.array_max(F.transform(block, lambda s: s["end"])), state["at"])
        piece = F.substring(body, state["at"] + 1, F.greatest(end - state["at"], F.lit(0)))
        return bound(piece, lambda p: F.aggregate(
            block, F.struct(state["at"].alias("at"), F.lit("").alias("out")), step(p, state["at"]),
            lambda s: F.struct(s["at"].alias("at"), F.concat(state["out"], F.array(s["out"])).alias("out")),
        ))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(in_blocks(marks), start, block_step, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(body, s["at"] + 1, F.length(body))
    ))


def redact_personal_data(docs: DataFrame, model: PersonalDataModel | None = None, text: str = "text") -> DataFrame:
    """Replace each span by its kind in brackets, such as ``[EMAIL]``.

    Where spans of several kinds overlap, all their characters go.
    """
    into = "_personal_data"
    while into in docs.columns:
        into = "_" + into
    found = find_personal_data(docs, model, text, into)
    body = F.col(text)

    def marked(kind: str) -> Column:
        return F.transform(F.col(into)[kind], lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("mark")
        ))

    clean = bound(F.array_sort(F.concat(*[marked(k) for k in (*KINDS, "other")])), lambda marks: F.when(
        F.size(marks) > 0, _without_spans(body, marks)
    ).otherwise(body))
    return found.withColumn(text, clean).drop(into)


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the checked spans, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs)
    spans = F.col("personal_data")
    checked = F.concat(*[labelled(k, spans[k]) for k in KINDS])
    return found.select(
        "doc_id",
        *[F.size(spans[k]).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.concat_ws(",", checked), 256).alias("base_sha256"),
        F.concat_ws(",", checked, labelled("other", spans["other"])).alias("spans"),
        F.size(spans["other"]).cast("long").alias("n_other"),
    )
